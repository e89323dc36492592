"""Merge each series' snapshots into a full history and track changes between snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.operators.evaluation import evaluate_once, spread
from macroseries.plans.bronze.snapshots import (
    SNAPSHOT_KEY,
    decode,
    snapshot_recency_key,
    explode_records,
)
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake
from macroseries.sources.workspace import checkpoint


def merge_snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Return the latest available value for each series and date across all snapshots.

    The `snapshots` column counts snapshots containing the date; `versions` counts distinct values.
    A series' snapshots are in different files, so map-side aggregation would not help. Both
    aggregations share one shuffle by series and date, with at most one row per key and fetch day.
    """
    versions = (
        explode_records(
            decode(spread(snapshots)), "observations", *SNAPSHOT_KEY, "modified_at"
        )
        .repartition("series_id", "obs_date")
        .groupBy("series_id", "obs_date", "value")
        .agg(
            F.count("*").alias("snapshots"),
            F.max(snapshot_recency_key()).alias("newest"),
        )
    )
    return versions.groupBy("series_id", "obs_date").agg(
        F.max_by("value", "newest").alias("value"),
        F.max("newest")["snapshot_date"].alias("snapshot_date"),
        F.sum("snapshots").alias("snapshots"),
        F.count("*").alias("versions"),
    )


def diff_consecutive_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return observations added, removed or revised between consecutive snapshots of a series.

    Snapshots with no valid records are skipped. Consecutive snapshots are paired using only their
    keys and then compared pairwise, so a series with many snapshots is distributed across the
    cluster and only the differences are exploded into rows.
    """
    decoded = evaluate_once(decode(spread(snapshots)), valid=F.col("observations"))
    values_by_date = F.map_from_arrays("valid.obs_date", "valid.value")
    snapshot_maps = checkpoint(
        decoded.filter(F.size("valid") > 0).select(*SNAPSHOT_KEY, values_by_date)
    )
    prev_date = F.lag("snapshot_date").over(
        Window.partitionBy("series_id").orderBy("snapshot_date")
    )
    prev_snapshot_key = ["series_id", "previous_snapshot"]
    changes = (
        snapshot_maps.select(*SNAPSHOT_KEY, prev_date.alias("previous_snapshot"))
        .join(snapshot_maps.toDF(*SNAPSHOT_KEY, "new").hint("merge"), SNAPSHOT_KEY)
        .join(
            snapshot_maps.toDF(*prev_snapshot_key, "old").hint("merge"),
            prev_snapshot_key,
        )
        .select(
            "*", F.explode(_diff_observations("old", "new")).alias("obs_date", "pair")
        )
    )
    change_kind = (
        F.when(F.col("pair.old_value").isNull(), "added")
        .when(F.col("pair.new_value").isNull(), "removed")
        .otherwise("revised")
    )
    return changes.select(
        *SNAPSHOT_KEY,
        "obs_date",
        "previous_snapshot",
        change_kind.alias("change_kind"),
        "pair.*"
    )


def _diff_observations(old_col: str, new_col: str) -> Column:
    value_pairs = F.map_zip_with(
        old_col,
        new_col,
        lambda _, old, new: F.struct(old.alias("old_value"), new.alias("new_value")),
    )
    return F.map_filter(
        value_pairs, lambda _, pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each series' full known history to retain dates outside the lookback window."""
    history = merge_snapshot_history(read_table(spark, data_dir, "bronze_snapshots"))
    return Lake.for_run(spark, "backfill_history").save("silver/history", history)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of added, removed and revised observations between consecutive snapshots."""
    return diff_consecutive_snapshots(read_table(spark, data_dir, "bronze_snapshots"))
