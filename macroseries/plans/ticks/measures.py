"""Rolling measures, volatility and approximate tail percentiles of tick prices per market."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.dates import calendar_date
from macroseries.kinds import MARKET_KEYS
from macroseries.operators.distributions import TAILS
from macroseries.operators.long_series import Windows, apply_per_series
from macroseries.operators.windows import LONG_WINDOW_ROWS, rolling_measures
from macroseries.plans.ticks.closes import (
    TICK_ORDER,
    sortable_tick_struct,
    filter_valid_ticks,
)
from macroseries.sources.inputs import read_table


def with_tick_measures(ticks: DataFrame) -> DataFrame:
    """Return valid, deduplicated ticks with their per-market `position` and rolling measures."""
    return apply_per_series(
        filter_valid_ticks(ticks), MARKET_KEYS, _compute_tick_measures
    ).drop("series_rows")


def _compute_tick_measures(ticks: DataFrame, windows: Windows) -> DataFrame:
    measures = partial(rolling_measures, "price")
    deduplicated = ticks.select(
        "tick_id", *MARKET_KEYS, "quoted_at", "price"
    ).distinct()
    return windows(
        deduplicated, MARKET_KEYS, TICK_ORDER, measures, before=LONG_WINDOW_ROWS - 1
    )


def estimate_price_percentiles(
    ticks: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate tail price percentiles per market, each within `rank_error` of its true rank.

    Each task shuffles one small quantile sketch per market, regardless of the market's tick count.
    """
    percentiles = F.approx_percentile(
        "price", list(TAILS.values()), round(1 / rank_error)
    )
    return (
        filter_valid_ticks(ticks)
        .distinct()
        .groupBy(*MARKET_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.min("price").alias("min_price"),
            *[percentiles[i].alias(name) for i, name in enumerate(TAILS)],
            F.max("price").alias("max_price"),
        )
    )


def measure_intraday_volatility(ticks: DataFrame, bar_minutes: int = 5) -> DataFrame:
    """Compute realized volatility per market and day, in percent.

    This is the square root of the sum of squared log returns between bars, each priced at its last
    tick. Fixed-interval sampling filters out tick-to-tick noise and bounds the daily row count of
    even the busiest market. Overnight returns are excluded, so a day needs at least two bars.
    """
    day_keys = [*MARKET_KEYS, "obs_date"]
    bar_index = F.floor(
        (F.hour("quoted_at") * 60 + F.minute("quoted_at")) / bar_minutes
    )
    previous_price = F.lag("price").over(Window.partitionBy(*day_keys).orderBy("bar"))
    return (
        filter_valid_ticks(ticks)
        .groupBy(
            *MARKET_KEYS,
            calendar_date("quoted_at").alias("obs_date"),
            bar_index.alias("bar"),
        )
        .agg(F.max(sortable_tick_struct())["price"].alias("price"))
        .withColumn("move", 100 * F.ln(F.col("price") / previous_price))
        .filter(F.col("move").isNotNull())
        .groupBy(*day_keys)
        .agg(
            F.count("*").alias("returns"),
            F.sqrt(F.sum(F.pow("move", 2))).alias("volatility"),
            F.max(F.abs("move")).alias("largest_move"),
        )
    )


def tick_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fact table's rolling measures per tick, exactly at any series length."""
    return with_tick_measures(read_table(spark, data_dir, "fx_ticks"))


def approx_tick_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate tail percentiles of each market's tick prices."""
    return estimate_price_percentiles(read_table(spark, data_dir, "fx_ticks"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from five-minute intraday returns."""
    return measure_intraday_volatility(read_table(spark, data_dir, "fx_ticks"))
