"""Calendar-period profiling: recent months, seasonality, roll-ups and forward filling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import round_half_away
from macroseries.functions.dates import calendar_parts, month_start
from macroseries.functions.statistics import sample_stddev
from macroseries.kinds import FX, MARKET_KEYS, MONTHLY_KIND_NAMES, SERIES_KEYS
from macroseries.operators.ranking import latest_rows
from macroseries.operators.resample import forward_fill, roll_up
from macroseries.sources.inputs import read_series, read_silver


def summarise_recent_months(quotes: DataFrame, count: int = 6) -> DataFrame:
    """Return the mean quote and quote count for each market's latest `count` months with data."""
    monthly_df = quotes.groupBy(
        *MARKET_KEYS, month_start("obs_date").alias("month_start")
    ).agg(F.avg("value").alias("fx_avg"), F.count("value").alias("fx_days"))
    latest_df = latest_rows(monthly_df, MARKET_KEYS, count, "month_start")
    return latest_df.select(
        *MARKET_KEYS, "month_start", "position", "fx_avg", "fx_days"
    )


def describe_seasonality(silver: DataFrame) -> DataFrame:
    """Compute summary statistics per series and calendar month across all years."""
    return (
        silver.select("*", *calendar_parts("obs_date"))
        .groupBy(*SERIES_KEYS, "month")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("year").alias("years"),
            round_half_away(F.avg("value"), 6).alias("mean_value"),
            sample_stddev("value").alias("stddev_value"),
        )
    )


def last_fx_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean quote and trading-day count for each market's six most recent months."""
    return summarise_recent_months(read_series(spark, data_dir, FX))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile seasonality using the mean and standard deviation per series and calendar month."""
    return describe_seasonality(read_silver(spark, data_dir))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to months, quarters and years in a single table."""
    rounded_cols = {
        name: round_half_away(name, 4) for name in ("sum_value", "mean_value")
    }
    return roll_up(read_silver(spark, data_dir), SERIES_KEYS).withColumns(rounded_cols)


def fill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the missing days or months in each series."""
    is_monthly = F.col("series_kind").isin(MONTHLY_KIND_NAMES)
    return forward_fill(read_silver(spark, data_dir), SERIES_KEYS, is_monthly)
