"""Enforce retention in silver using each series' lookback window."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.dates import lookback_start
from macroseries.kinds import SERIES_KEYS
from macroseries.plans.bronze.fetching import DEFAULT_RUN_DAY
from macroseries.sources.inputs import SERIES_PARTITIONS, read_table
from macroseries.sources.lake import Lake
from macroseries.sources.workspace import checkpoint


def trim_to_lookback(lake: Lake, registry: DataFrame, as_of: date) -> DataFrame:
    """Delete rows outside each registered series' lookback window and return a retention summary.

    Unregistered series keep all their rows. Only partitions with deleted rows are rewritten.
    This modifies silver only; `republish` propagates the changes to staging and the fact tables.
    """
    lookbacks = registry.select(
        "series_id",
        *SERIES_KEYS,
        lookback_start(as_of, "lookback_years").alias("window_start")
    )
    window_start = F.col("window_start")
    is_expired = window_start.isNotNull() & ~F.col("obs_date").between(
        window_start, F.lit(as_of)
    )
    expired_by_partition = checkpoint(
        lake.silver.read()
        .join(lookbacks, SERIES_KEYS)
        .filter(is_expired)
        .groupBy(*SERIES_KEYS, *SERIES_PARTITIONS)
        .count()
    )
    lake.silver.rewrite(
        expired_by_partition,
        lambda df: df.join(lookbacks, SERIES_KEYS, "left").filter(~is_expired),
    )
    dropped_counts = expired_by_partition.groupBy(*SERIES_KEYS).agg(
        F.sum("count").alias("dropped_rows")
    )
    retained_stats = (
        lake.silver.read()
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("kept_rows"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
    return (
        lookbacks.join(retained_stats, SERIES_KEYS, "left")
        .join(dropped_counts, SERIES_KEYS, "left")
        .select(
            "series_id",
            window_start,
            "kept_rows",
            "dropped_rows",
            "first_date",
            "last_date",
        )
        .fillna(0, ["kept_rows", "dropped_rows"])
    )


def lookback_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Apply lookback retention to silver as of a date, and report kept and dropped row counts."""
    lake = Lake.for_run(spark, "lookback_retention", start_from=data_dir)
    return trim_to_lookback(lake, read_table(spark, data_dir, "series_registry"), as_of)
