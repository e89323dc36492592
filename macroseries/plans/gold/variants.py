"""Fact table variants: with bad prints (outlier quotes) repaired, or as of a past point in time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import FX, MARKET_KEYS
from macroseries.plans.gold.daily import with_daily_measures
from macroseries.plans.gold.monthly import publish_monthly_fact
from macroseries.plans.silver.checks import flag_bad_prints
from macroseries.plans.silver.upsert import latest_by_market
from macroseries.sources.inputs import read_series, read_table
from macroseries.sources.lake import Lake
from macroseries.sources.tables import ParquetTable

DEFAULT_VINTAGE = datetime(2024, 11, 15, 19)


def publish_repaired_fact(lake: Lake, quotes: DataFrame) -> DataFrame:
    """Write and return the daily fact for `quotes`, replacing bad prints with their local median.

    The result is a separate table with additional `raw_value` and `repaired` columns. Outlier
    detection and the daily measures share one shuffle.
    """
    repaired_quotes = flag_bad_prints(quotes, MARKET_KEYS).select(
        *MARKET_KEYS,
        "obs_date",
        F.when(F.col("is_bad"), F.col("local_median"))
        .otherwise(F.col("value"))
        .alias("value"),
        F.col("value").alias("raw_value"),
        F.col("is_bad").alias("repaired"),
    )
    table = ParquetTable(
        lake.spark,
        f"{lake.root}/gold/repaired_daily_fact",
        f"{lake.daily_fact.schema}, raw_value double, repaired boolean",
        partition_by=["year"],
        sort_by=["month", *MARKET_KEYS, "obs_date"],
        published=True,
    )
    table.overwrite(with_daily_measures(repaired_quotes))
    return table.read()


def rebuild_vintage(
    lake: Lake, feed: DataFrame, registry: DataFrame, instant: datetime
) -> Lake:
    """Return a nested lake with silver and the monthly fact rebuilt from the feed as of `instant`.

    `instant` is a naive datetime interpreted as UTC. Records fetched after it are ignored, even
    for earlier observation dates, and the current silver table is not read.
    """
    vintage = Lake(lake.spark, f"{lake.root}/vintages/{instant:%Y%m%dT%H%M%S.%f}")
    vintage.size_for(registry)
    feed_as_of = feed.filter(
        F.col("fetched_at") <= F.lit(instant.isoformat()).cast("timestamp_ntz")
    )
    latest_values = latest_by_market(feed_as_of, registry).withColumn(
        "snapshot_date", F.lit(None).cast("date")
    )
    vintage.silver.overwrite(vintage.with_partition(latest_values))
    publish_monthly_fact(vintage, vintage.silver.read())
    return vintage


def repaired_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily fact with bad prints repaired, so entry errors do not appear as shocks."""
    lake = Lake.for_run(spark, "repaired_daily_fact")
    return publish_repaired_fact(lake, read_series(spark, data_dir, FX))


def silver_vintage(
    spark: SparkSession, data_dir: str, instant: datetime = DEFAULT_VINTAGE
) -> DataFrame:
    """Return the monthly fact table as of `instant`, to reproduce historical reports."""
    feed = read_table(spark, data_dir, "observation_feed")
    registry = read_table(spark, data_dir, "series_registry")
    vintage = rebuild_vintage(
        Lake.for_run(spark, "silver_vintage"), feed, registry, instant
    )
    return vintage.monthly_fact.read()
