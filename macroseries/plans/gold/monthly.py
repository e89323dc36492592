"""The monthly fact table, which aligns all four series of a market by month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import round_half_away, rounded_percent_change
from macroseries.functions.dates import calendar_parts, month_start
from macroseries.kinds import (
    ACTIVITY,
    FX,
    INFLATION,
    MARKET_KEYS,
    MONTHLY_KIND_NAMES,
    RATE,
    SERIES_KEYS,
    SeriesKind,
)
from macroseries.operators.resample import when_kind
from macroseries.operators.windows import moving_sum
from macroseries.sources.inputs import read_silver
from macroseries.sources.lake import Lake


def align_months(silver: DataFrame) -> DataFrame:
    """Pivot silver to one row per market and month with any data, leaving missing series null.

    Daily series are aggregated by month. Monthly series are kept as is, so a second date within
    a month produces another row for that month, numbered by `seq`, for the data quality checks to
    detect. The result matches a chain of full outer joins but needs only two shuffles: one of
    partial sums and one of monthly rows, whose partitioning the downstream windows reuse.
    """
    is_monthly = F.col("series_kind").isin(MONTHLY_KIND_NAMES)
    period = F.when(is_monthly, F.col("obs_date")).otherwise(month_start("obs_date"))
    period_totals = silver.groupBy(*SERIES_KEYS, period.alias("period")).agg(
        F.sum("value").alias("total"), F.count("*").alias("days")
    )
    pivoted = (
        period_totals.withColumn("mean", F.col("total") / F.col("days"))
        .repartition(*MARKET_KEYS)
        .groupBy(*MARKET_KEYS, month_start("period").alias("month_start"))
        .agg(
            round_half_away(F.max(when_kind(FX, "mean")), 4).alias("fx_avg"),
            F.max(when_kind(FX, "days")).alias("fx_days"),
            round_half_away(F.max(when_kind(RATE, "mean")), 4).alias("rate_avg"),
            round_half_away(F.max(when_kind(RATE, "total")), 4).alias("rate_sum"),
            _collect_monthly_values(INFLATION).alias("inflations"),
            _collect_monthly_values(ACTIVITY).alias("activities"),
        )
    )
    combinations = pivoted.select(
        "*", F.posexplode_outer("inflations").alias("inflation_place", "inflation")
    ).select("*", F.posexplode_outer("activities").alias("activity_place", "activity"))
    rows_per_inflation = F.greatest(F.array_size("activities"), F.lit(1))
    seq = (
        F.zeroifnull("inflation_place") * rows_per_inflation
        + F.zeroifnull("activity_place")
        + 1
    )
    return combinations.select(
        *MARKET_KEYS,
        "month_start",
        seq.cast("long").alias("seq"),
        *calendar_parts("month_start"),
        "fx_avg",
        "fx_days",
        "rate_avg",
        "rate_sum",
        round_half_away("inflation", 2).alias("inflation"),
        round_half_away("activity", 2).alias("activity"),
    )


def _collect_monthly_values(kind: SeriesKind) -> Column:
    """Collect a month's values for a monthly `kind` in date order (usually one, at most 31)."""
    dated_value = F.when(F.col("series_kind") == kind.name, F.struct("period", "total"))
    return F.sort_array(F.collect_list(dated_value))["total"]


def build_monthly_fact(silver: DataFrame) -> DataFrame:
    """Build the monthly fact table from long-format silver data."""
    return with_monthly_measures(align_months(silver))


def with_monthly_measures(aligned_months: DataFrame) -> DataFrame:
    """Add 12-month inflation, real rates and growth to aligned months.

    The measures use the rounded columns and row-based windows, not calendar months.
    `inflation_12m` sums fewer values while the latest months are unpublished.
    `real_rate_annual_est` subtracts it from the mean daily rate and is kept for existing reports;
    the `annualised_real_rate` and `real_rate_12m` jobs compute real rates in consistent units.
    """
    window = Window.partitionBy(*MARKET_KEYS).orderBy("month_start", "seq")

    def pct_change(column: str, offset: int) -> Column:
        return rounded_percent_change(column, F.lag(column, offset).over(window))

    def rounded_difference(left: str, right: str) -> Column:
        return round_half_away(F.col(left) - F.col(right), 2)

    trends = {
        "inflation_12m": round_half_away(moving_sum("inflation", window, 12), 2),
        "activity_mom_pct": pct_change("activity", 1),
        "activity_yoy_pct": pct_change("activity", 12),
        "fx_mom_pct": pct_change("fx_avg", 1),
    }
    real_rates = {
        "real_rate": rounded_difference("rate_sum", "inflation"),
        "real_rate_annual_est": rounded_difference("rate_avg", "inflation_12m"),
    }
    return aligned_months.withColumns(trends).withColumns(real_rates)


def publish_monthly_fact(lake: Lake, silver: DataFrame) -> None:
    """Fully rebuild the monthly fact table from long-format silver data."""
    lake.monthly_fact.overwrite(build_monthly_fact(silver))


def monthly_macro_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly fact: quotes, rates, inflation and activity, real rates and growth."""
    lake = Lake.for_run(spark, "monthly_macro_fact")
    publish_monthly_fact(lake, read_silver(spark, data_dir))
    return lake.monthly_fact.read()
