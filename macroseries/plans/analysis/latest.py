"""Market snapshots as of each series' latest observation, independent of the system clock."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import round_half_away
from macroseries.functions.dates import days_between, month_start
from macroseries.kinds import FX, INFLATION, KINDS, MARKET_KEYS, RATE
from macroseries.operators.ranking import latest_rows
from macroseries.operators.resample import (
    calendar_month_window,
    when_kind,
    monthly_panel,
)
from macroseries.sources.inputs import (
    filter_by_kind,
    read_series,
    read_silver,
    read_table,
)

_LONGEST_MONTH_DAYS = 31


def _filter_trailing_days(series: DataFrame, days: int) -> DataFrame:
    """Return each market's rows in the `days` calendar days ending on its `last_date`.

    That range holds at most `days` rows per market, a limit that Spark applies before the shuffle.
    """
    last_date = F.max("obs_date").over(Window.partitionBy(*MARKET_KEYS))
    candidates = latest_rows(series, MARKET_KEYS, days).withColumn(
        "last_date", last_date
    )
    return candidates.filter(days_between("obs_date", "last_date") < days)


def latest_rates(rates: DataFrame) -> DataFrame:
    """Return each market's latest rate with its trailing 30-day mean and uncompounded sum."""
    return (
        _filter_trailing_days(rates, 30)
        .groupBy(*MARKET_KEYS, "last_date")
        .agg(
            F.max_by("value", "obs_date").alias("last_rate"),
            F.count("*").alias("observations"),
            round_half_away(F.avg("value"), 6).alias("mean_30d"),
            round_half_away(F.sum("value"), 6).alias("sum_30d"),
        )
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each market's latest quote, month-to-date high and low, and the earliest date of each."""
    return (
        _filter_trailing_days(quotes, _LONGEST_MONTH_DAYS)
        .filter(F.col("obs_date") >= month_start("last_date"))
        .groupBy(*MARKET_KEYS, "last_date")
        .agg(
            F.max_by("value", "obs_date").alias("last_quote"),
            F.max("value").alias("month_high"),
            F.min_by("obs_date", F.struct(-F.col("value"), "obs_date")).alias(
                "high_date"
            ),
            F.min("value").alias("month_low"),
            F.min_by("obs_date", F.struct("value", "obs_date")).alias("low_date"),
        )
    )


def latest_inflation(silver: DataFrame) -> DataFrame:
    """Return each market's latest published inflation with its uncompounded trailing 12-month sum."""
    panel = monthly_panel(filter_by_kind(silver, INFLATION))
    window_12m = calendar_month_window(-11, 0)
    totals = panel.withColumn("inflation", round_half_away("inflation", 2)).select(
        *MARKET_KEYS,
        "month_start",
        "inflation",
        round_half_away(F.sum("inflation").over(window_12m), 2).alias("inflation_12m"),
        F.count("inflation").over(window_12m).alias("months"),
    )
    return latest_rows(totals, MARKET_KEYS, 1, "month_start").drop("position")


def build_overview(silver: DataFrame, markets: DataFrame) -> DataFrame:
    """Return one row per market with the latest date and value of each series.

    `fx_stale_days` is the number of days its latest quote lags the latest quote across all markets.
    """
    columns = {}
    for kind in KINDS:
        columns[f"{kind.name}_date"] = F.max(when_kind(kind, "obs_date"))
        columns[kind.value_column] = F.max_by("value", when_kind(kind, "obs_date"))
    latest = silver.groupBy(*MARKET_KEYS).agg(
        *[expr.alias(name) for name, expr in columns.items()]
    )
    max_fx_date = filter_by_kind(silver, FX).agg(F.max("obs_date")).scalar()
    staleness = days_between("fx_date", max_fx_date).alias("fx_stale_days")
    return markets.join(latest, MARKET_KEYS, "full").select(
        *MARKET_KEYS, "market_name", *columns, staleness
    )


def current_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest policy rate with its trailing 30-day mean and sum."""
    return latest_rates(read_series(spark, data_dir, RATE))


def current_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest quote with the high and low of that month."""
    return latest_quotes(read_series(spark, data_dir, FX))


def recent_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest published inflation with its trailing 12-month sum."""
    return latest_inflation(read_silver(spark, data_dir, INFLATION))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard row per market with the latest value and date of all four series."""
    return build_overview(
        read_silver(spark, data_dir), read_table(spark, data_dir, "markets")
    )
