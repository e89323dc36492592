"""Aggregate ticks into the daily closes stored in silver."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import rounded_percent_change
from macroseries.functions.dates import calendar_date
from macroseries.kinds import FX, MARKET_KEYS
from macroseries.sources.inputs import read_series, read_table
from macroseries.sources.lake import Lake

TICK_ORDER = ["quoted_at", "tick_id"]


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a timestamp and a finite, positive price. Duplicates are not removed."""
    price = F.col("price")
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return ticks.filter(
        F.col("quoted_at").isNotNull() & (price > 0) & (price < math.inf)
    )


def sortable_tick_struct() -> Column:
    """Build a tick struct that sorts by time, so `min` and `max` give the first and last tick."""
    return F.struct(*TICK_ORDER, "price")


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and mean price per market and day."""
    first_tick = F.min(sortable_tick_struct())
    last_tick = F.max(sortable_tick_struct())
    return (
        filter_valid_ticks(ticks)
        .distinct()
        .groupBy(*MARKET_KEYS, calendar_date("quoted_at").alias("obs_date"))
        .agg(
            first_tick["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            last_tick["price"].alias("close_price"),
            F.avg("price").alias("mean_price"),
            last_tick["quoted_at"].alias("closed_at"),
            F.count("*").alias("ticks"),
        )
    )


def store_closes(lake: Lake, ticks: DataFrame) -> DataFrame:
    """Write and return the daily bars. Their closes are also written in the `silver_fx` schema."""
    bars = lake.save("ticks/daily_bars", daily_bars(ticks))
    closes = bars.select(
        *MARKET_KEYS, "obs_date", F.col("close_price").alias(FX.value_column)
    )
    lake.save("ticks/silver_fx.parquet", closes)
    return bars


def find_out_of_range_closes(
    quotes: DataFrame, ticks: DataFrame, tolerance_pct: float = 0.5
) -> DataFrame:
    """Return official closes at least `tolerance_pct` outside that day's tick price range.

    `distance_pct` is measured from the nearest bound of the range. Duplicates do not affect min or
    max, so the ticks are aggregated map-side without deduplication.
    """
    join_keys = [*MARKET_KEYS, "obs_date"]
    daily_ranges = (
        filter_valid_ticks(ticks)
        .groupBy(*MARKET_KEYS, calendar_date("quoted_at").alias("obs_date"))
        .agg(F.min("price").alias("low_price"), F.max("price").alias("high_price"))
    )
    clamped_close = F.greatest("low_price", F.least("high_price", "value"))
    return (
        quotes.select(*join_keys, "value")
        .join(daily_ranges, join_keys)
        .withColumn("distance_pct", rounded_percent_change("value", clamped_close))
        .filter(F.abs("distance_pct") >= tolerance_pct)
    )


def daily_close_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks to one row per market and day, and write the closes in the silver schema."""
    lake = Lake.for_run(spark, "daily_close_from_ticks")
    return store_closes(lake, read_table(spark, data_dir, "fx_ticks"))


def unsupported_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return official closes outside that day's tick price range, using the default tolerance."""
    ticks = read_table(spark, data_dir, "fx_ticks")
    return find_out_of_range_closes(read_series(spark, data_dir, FX), ticks)
