"""Upsert feed observations into silver without refetching full histories."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import SERIES_KEYS
from macroseries.plans.feed.records import get_latest_records, parse_registered_records
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake
from macroseries.sources.workspace import checkpoint

_KEY = [*SERIES_KEYS, "obs_date"]
_ACTIONS = ("inserted", "updated", "unchanged")


def latest_by_market(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the latest feed value per registered series and observation date, in long format."""
    latest = get_latest_records(parse_registered_records(feed, registry))
    return latest.join(registry.select("series_id", *SERIES_KEYS), "series_id").select(
        *_KEY, "value"
    )


def merge_observations(lake: Lake, observations: DataFrame) -> DataFrame:
    """Upsert `observations` into silver and return the change log. No rows are deleted.

    The log lists each observation's `action` and `old_value`. It is written to the `upsert_changes`
    report and its totals to `upsert_counts`. Only the observations' partitions are read, and only
    those with changed rows are rewritten, so repeating a merge writes nothing to silver.
    """
    observations = checkpoint(observations)
    existing = lake.silver.read(
        lake.silver.partitions_of(lake.with_partition(observations))
    )
    existing = existing.select(*_KEY, F.col("value").alias("old_value"))
    action = (
        F.when(F.col("old_value").isNull(), "inserted")
        .when(F.col("old_value") != F.col("value"), "updated")
        .otherwise("unchanged")
    )
    action_counts = Observation()
    classified = (
        observations.join(existing, _KEY, "left")
        .withColumn("action", action)
        .observe(
            action_counts,
            *[F.count_if(F.col("action") == name).alias(name) for name in _ACTIONS]
        )
    )
    change_log = lake.write_report("upsert_changes", classified)
    lake.write_counts("upsert_counts", action_counts.get)
    changed_rows = change_log.filter(F.col("action") != "unchanged").select(
        *_KEY, "value", F.lit(None).cast("date").alias("snapshot_date")
    )
    lake.silver.upsert(lake.with_partition(changed_rows), _KEY)
    return change_log


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised feed values into silver, and return every row with its action."""
    lake = Lake.for_run(spark, "silver_upsert", start_from=data_dir)
    lake.silver.store_initial()
    feed = read_table(spark, data_dir, "observation_feed")
    observations = latest_by_market(
        feed, read_table(spark, data_dir, "series_registry")
    )
    change_log = merge_observations(lake, observations)
    merged = lake.silver.read().join(change_log.drop("value"), _KEY, "left")
    old_value = F.when(F.col("action").isNull(), F.col("value")).otherwise(
        F.col("old_value")
    )
    action = F.coalesce("action", F.lit("kept"))
    return merged.select(
        *_KEY, "value", old_value.alias("old_value"), action.alias("action")
    )
