"""Point-in-time availability of monthly values, which are published weeks after month end."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.dates import calendar_date, days_between
from macroseries.kinds import ACTIVITY, FX, INFLATION, MARKET_KEYS
from macroseries.operators.asof import asof_join_ranked
from macroseries.plans.feed.records import (
    record_precedence_key,
    parse_registered_records,
)
from macroseries.sources.inputs import filter_by_kind, read_series, read_table


def measure_publication_lag(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarise the days from month end to first delivery in the feed, per monthly series.

    Months first seen on a series' first polling date are excluded, since they may have been
    published long before polling began.
    """
    monthly_series = filter_by_kind(registry, INFLATION, ACTIVITY).select(
        "series_id", "series_kind"
    )
    first_deliveries = (
        parse_registered_records(feed, monthly_series)
        .groupBy("series_id", F.last_day("obs_date").alias("month_end"))
        .agg(calendar_date(F.min("fetched_at")).alias("first_seen"))
        .withColumn(
            "polling_began", F.min("first_seen").over(Window.partitionBy("series_id"))
        )
        .filter(F.col("first_seen") > F.col("polling_began"))
    )
    lag_days = days_between("month_end", "first_seen")
    lag_stats = first_deliveries.groupBy("series_id").agg(
        F.count("*").alias("months"),
        F.min(lag_days).alias("min_lag"),
        F.median(lag_days).alias("median_lag"),
        F.max(lag_days).alias("max_lag"),
    )
    return monthly_series.join(lag_stats, "series_id")


def with_known_inflation(
    quotes: DataFrame, feed: DataFrame, registry: DataFrame
) -> DataFrame:
    """As-of join each quote to the latest inflation value fetched on or before the quote date."""
    inflation_series = filter_by_kind(registry, INFLATION).select(
        "series_id", *MARKET_KEYS
    )
    latest_per_day = (
        parse_registered_records(feed, inflation_series)
        .groupBy("series_id", calendar_date("fetched_at").alias("fetched_on"))
        .agg(
            F.max(F.struct("obs_date", record_precedence_key().alias("record"))).alias(
                "figure"
            )
        )
        .join(inflation_series, "series_id")
    )
    joined = asof_join_ranked(
        quotes,
        "obs_date",
        latest_per_day,
        MARKET_KEYS,
        F.col("fetched_on"),
        F.col("figure"),
    )
    return joined.select(
        *MARKET_KEYS,
        "obs_date",
        F.col("value").alias("fx_quote"),
        F.col("known.obs_date").alias("inflation_date"),
        F.col("known.record.value").alias("inflation"),
        F.col("known.record.fetched_at").alias("known_at"),
    )


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly series' publication lag, in days from month end to first delivery."""
    feed = read_table(spark, data_dir, "observation_feed")
    return measure_publication_lag(feed, read_table(spark, data_dir, "series_registry"))


def inflation_known_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quotes with point-in-time inflation, for backtests without look-ahead bias."""
    return with_known_inflation(
        read_series(spark, data_dir, FX),
        read_table(spark, data_dir, "observation_feed"),
        read_table(spark, data_dir, "series_registry"),
    )
