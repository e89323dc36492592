"""Detect stale series: overdue observations and quotes that have stopped changing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.dates import days_between
from macroseries.kinds import FX, MARKET_KEYS, MONTHLY_KIND_NAMES, SERIES_KEYS
from macroseries.operators.evaluation import repartition_by_keys
from macroseries.operators.windows import (
    date_ordered_window,
    unbounded_window,
    with_previous,
    with_run_number,
)
from macroseries.plans.bronze.fetching import DEFAULT_RUN_DAY
from macroseries.sources.inputs import read_series, read_silver, read_table


def check_freshness(
    silver: DataFrame,
    registry: DataFrame,
    as_of: date,
    daily_grace_days: int = 5,
    monthly_grace_days: int = 60,
) -> DataFrame:
    """Classify each registered series as 'fresh', 'overdue' or 'absent' on the `as_of` date.

    Cleaning keeps a series' existing rows when its snapshot is invalid, so a source can fail for
    weeks without failing a run. The next value is due after a grace period, counted from the last
    observation or, for a monthly series, from the end of the following month.
    """
    by_series = silver.filter(F.col("obs_date") <= as_of).groupBy(*SERIES_KEYS)
    is_monthly = F.col("series_kind").isin(MONTHLY_KIND_NAMES)
    next_month_end = F.last_day(F.add_months("last_date", 1))
    due_date = F.when(
        is_monthly, F.date_add(next_month_end, monthly_grace_days)
    ).otherwise(F.date_add("last_date", daily_grace_days))
    days_overdue = days_between(due_date, F.lit(as_of))
    status = (
        F.when(days_overdue > 0, "overdue")
        .when(days_overdue <= 0, "fresh")
        .otherwise("absent")
    )
    return registry.join(
        by_series.agg(F.max("obs_date").alias("last_date")), SERIES_KEYS, "left"
    ).select(
        "series_id",
        status.alias("status"),
        "last_date",
        due_date.alias("due_date"),
        F.when(days_overdue > 0, days_overdue).alias("days_overdue"),
    )


def find_stale_quote_runs(quotes: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Return runs of at least `min_quotes` identical quotes, flagging those still ongoing.

    A traded currency rarely closes at the same price twice. Such a run indicates a currency peg or
    a stale source, and either one understates the market's volatility.
    """
    window = date_ordered_window(MARKET_KEYS)
    has_changed = F.col("value") != F.col("previous_value")
    return (
        with_run_number(
            with_previous(repartition_by_keys(quotes, MARKET_KEYS), MARKET_KEYS),
            window,
            has_changed,
        )
        .withColumn(
            "is_last",
            F.col("obs_date") == F.max("obs_date").over(unbounded_window(window)),
        )
        .groupBy(*MARKET_KEYS, "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("quotes"),
            F.max("value").alias("value"),
            F.max("is_last").alias("ongoing"),
        )
        .filter(F.col("quotes") >= min_quotes)
        .drop("run")
    )


def series_freshness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Check the freshness of each registered series in silver against its publication frequency."""
    registry = read_table(spark, data_dir, "series_registry")
    return check_freshness(read_silver(spark, data_dir), registry, as_of)


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a market's quote was unchanged for at least a trading week."""
    return find_stale_quote_runs(read_series(spark, data_dir, FX))
