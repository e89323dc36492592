"""The daily exchange-rate fact table and the reports built on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import rounded_percent_change
from macroseries.functions.dates import calendar_parts
from macroseries.functions.regimes import ELEVATED, classify_regime, stress_flag
from macroseries.kinds import FX, MARKET_KEYS
from macroseries.operators.windows import date_ordered_window, rolling_measures
from macroseries.sources.inputs import read_series
from macroseries.sources.lake import Lake


def with_daily_measures(quotes: DataFrame) -> DataFrame:
    """Add the daily fact columns: percent change, rolling measures, regime and stress flag.

    They share one window, so only one shuffle and one sort are needed. The regime is classified
    from the rounded change, so a rise of 1.996% counts as a shock.
    """
    window = date_ordered_window(MARKET_KEYS)
    change_pct = rounded_percent_change("value", F.lag("value").over(window))
    enriched = quotes.withColumns(
        {"change_pct": change_pct, **rolling_measures("value", window)}
    )
    return enriched.drop("year", "month").select(
        "*",
        *calendar_parts("obs_date"),
        classify_regime("change_pct").alias("regime"),
        stress_flag("change_pct").alias("stress_flag"),
    )


def publish_daily_fact(lake: Lake, quotes: DataFrame) -> None:
    """Fully rebuild the daily fact table from `quotes`."""
    lake.daily_fact.overwrite(with_daily_measures(quotes))


def report_period(fact: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Aggregate fact rows per market over an inclusive date range, pruning partitions by year."""
    period_rows = fact.filter(
        F.col("year").between(first_day.year, last_day.year)
        & F.col("obs_date").between(first_day, last_day)
    )
    return period_rows.groupBy(*MARKET_KEYS).agg(
        F.count("*").alias("days"),
        F.min_by("value", "obs_date").alias("first_value"),
        F.max_by("value", "obs_date").alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("stress_flag").alias("stress_days"),
        F.count_if(F.col("regime") == ELEVATED).alias("elevated_days"),
        F.max("volatility_30").alias("max_volatility"),
    )


def daily_fx_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily fact: changes, moving averages, volatility, extremes, regime and stress."""
    lake = Lake.for_run(spark, "daily_fx_fact")
    publish_daily_fact(lake, read_series(spark, data_dir, FX))
    return lake.daily_fact.read()


def gold_period_report(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 10, 15),
    last_day: date = date(2024, 3, 15),
) -> DataFrame:
    """Publish the daily fact table and summarise it over a date range."""
    return report_period(daily_fx_fact(spark, data_dir), first_day, last_day)
