"""Policy rate analysis: trends, cycles, real returns, and responses to rate changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import (
    growth_factor,
    percent_change,
    round_half_away,
    rounded_percent_change,
)
from macroseries.functions.statistics import correlation
from macroseries.kinds import ACTIVITY, FX, INFLATION, MARKET_KEYS, RATE
from macroseries.operators.asof import asof_join_ranked
from macroseries.operators.ranking import latest_rows
from macroseries.operators.resample import (
    calendar_month_window,
    monthly_panel,
    lag_months,
    lead_months,
)
from macroseries.operators.windows import (
    date_ordered_window,
    with_previous,
    with_run_number,
)
from macroseries.sources.inputs import filter_by_kind, read_series, read_silver

# Day-count convention for compounding a daily rate to an annual rate.
TRADING_DAYS_PER_YEAR = 252


def classify_rate_trend(
    silver: DataFrame, months: int = 6, tolerance: float = 0.0005
) -> DataFrame:
    """Classify each market's rate as tightening, easing or stable over its last `months` months.

    The trend is stable if the monthly mean rate changed by less than `tolerance`.
    """
    recent = latest_rows(
        monthly_panel(filter_by_kind(silver, RATE)), MARKET_KEYS, months, "month_start"
    )
    change = F.col("rate_change")
    trajectory = (
        F.when(change >= tolerance, "tightening")
        .when(change <= -tolerance, "easing")
        .otherwise("stable")
    )
    return (
        recent.groupBy(*MARKET_KEYS)
        .agg(
            F.count("*").alias("months"),
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.min_by("rate_avg", "month_start").alias("first_rate"),
            F.max_by("rate_avg", "month_start").alias("last_rate"),
        )
        .withColumn(
            "rate_change", round_half_away(F.col("last_rate") - F.col("first_rate"), 4)
        )
        .withColumn("trajectory", trajectory)
    )


def _rate_changes(rates: DataFrame) -> DataFrame:
    """Return rows whose rate differs from the previous row, with the `direction` of the change."""
    rate = F.col("value")
    prev_rate = F.col("previous_value")
    direction = F.when(rate > prev_rate, "tightening").otherwise("easing")
    return (
        with_previous(rates, MARKET_KEYS)
        .filter(rate != prev_rate)
        .withColumn("direction", direction)
    )


def find_rate_cycles(rates: DataFrame) -> DataFrame:
    """Group consecutive rate changes in the same direction into cycles.

    A period with an unchanged rate does not end a cycle.
    """
    window = date_ordered_window(MARKET_KEYS)
    direction = F.col("direction")
    return (
        with_run_number(
            _rate_changes(rates), window, direction != F.lag(direction).over(window)
        )
        .groupBy(*MARKET_KEYS, "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.any_value(direction).alias("direction"),
            F.count("*").alias("moves"),
            F.min_by("previous_value", "obs_date").alias("rate_before"),
            F.max_by("value", "obs_date").alias("rate_after"),
        )
        .drop("run")
    )


def _months_with_rate_and_inflation(silver: DataFrame) -> DataFrame:
    return monthly_panel(filter_by_kind(silver, RATE, INFLATION)).dropna(
        subset=["rate_sum", "inflation"]
    )


def annual_real_rates(silver: DataFrame) -> DataFrame:
    """Compute simple and compounded real returns over each complete 12-calendar-month window."""
    window_12m = calendar_month_window(-11, 0)
    interest = F.sum("rate_sum").over(window_12m)
    inflation = F.sum("inflation").over(window_12m)
    price_factor = F.product(growth_factor("inflation")).over(window_12m)
    return (
        _months_with_rate_and_inflation(silver)
        .select(
            *MARKET_KEYS,
            "month_start",
            round_half_away(interest, 6).alias("rate_12m"),
            round_half_away(inflation, 6).alias("inflation_12m"),
            round_half_away(interest - inflation, 6).alias("real_rate_12m"),
            F.try_divide(F.product("rate_factor").over(window_12m), price_factor).alias(
                "real_growth_factor"
            ),
            (F.count("*").over(window_12m) == 12).alias("complete"),
        )
        .filter("complete")
        .drop("complete")
    )


def annualise_rates(silver: DataFrame) -> DataFrame:
    """Annualise each month's mean daily rate, in nominal and real terms, as a percentage.

    Inflation is compounded over the trailing 12 months and is null if any month is missing.
    The real rate uses the ratio of the two growth factors, which, unlike their difference, stays
    accurate when inflation is high.
    """
    window_12m = calendar_month_window(-11, 0)
    price_factor = F.product(growth_factor("inflation")).over(window_12m)
    factors = monthly_panel(filter_by_kind(silver, RATE, INFLATION)).withColumns(
        {
            "wealth": F.pow(growth_factor("rate_mean"), TRADING_DAYS_PER_YEAR),
            "prices": F.when(F.count("inflation").over(window_12m) == 12, price_factor),
        }
    )
    return factors.filter(F.col("wealth").isNotNull()).select(
        *MARKET_KEYS,
        "month_start",
        percent_change("wealth", F.lit(1.0)).alias("annual_rate"),
        percent_change("prices", F.lit(1.0)).alias("annual_inflation"),
        percent_change("wealth", "prices").alias("annual_real_rate"),
    )


def build_chained_indexes(silver: DataFrame) -> DataFrame:
    """Build monthly chained indexes (base 100) of policy rate returns, prices and real returns.

    Months missing either the rate or inflation are excluded from all three indexes.
    """
    cumulative_window = calendar_month_window(Window.unboundedPreceding, 0)
    indexes = _months_with_rate_and_inflation(silver).select(
        *MARKET_KEYS,
        "month_start",
        F.count("*").over(cumulative_window).alias("months"),
        (100 * F.product("rate_factor").over(cumulative_window)).alias("rate_index"),
        (100 * F.product(growth_factor("inflation")).over(cumulative_window)).alias(
            "price_index"
        ),
    )
    return indexes.withColumn(
        "real_index", 100 * F.try_divide("rate_index", "price_index")
    )


def correlate_with_activity(silver: DataFrame, max_lag: int = 12) -> DataFrame:
    """Correlate monthly rate changes with subsequent activity growth, per market and lag."""
    changes = monthly_panel(filter_by_kind(silver, RATE, ACTIVITY)).withColumns(
        {
            "rate_change": round_half_away(
                F.col("rate_avg") - lag_months("rate_avg"), 4
            ),
            "growth": rounded_percent_change("activity", lag_months("activity")),
        }
    )
    growth_leads = F.array(*[lead_months("growth", lag) for lag in range(max_lag + 1)])
    return (
        changes.withColumn("ahead", growth_leads)
        .select(
            *MARKET_KEYS,
            "rate_change",
            F.posexplode("ahead").alias("lag", "later_growth"),
        )
        .dropna()
        .groupBy(*MARKET_KEYS, F.col("lag").cast("long").alias("lag_months"))
        .agg(
            F.count("*").alias("n"),
            round_half_away(correlation("rate_change", "later_growth"), 6).alias(
                "correlation"
            ),
        )
    )


def measure_fx_response(rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the FX percent change at horizons of 1, 5 and 20 quotes for each rate change.

    The baseline is the last quote before the day of the rate change. Horizons beyond the available
    quotes are null, and rate changes with no earlier quote are dropped.
    """
    window = date_ordered_window(MARKET_KEYS)
    forward_returns = [
        rounded_percent_change(F.lead("value", n).over(window), "value").alias(
            f"fx_change_{n}"
        )
        for n in (1, 5, 20)
    ]
    fx_paths = quotes.withColumn(
        "path", F.struct(F.col("obs_date").alias("base_date"), *forward_returns)
    )
    moves = _rate_changes(rates).select(
        *MARKET_KEYS,
        F.col("obs_date").alias("move_date"),
        "direction",
        round_half_away(F.col("value") - F.col("previous_value"), 6).alias(
            "rate_change"
        ),
    )
    available_from = F.date_add("obs_date", 1)
    joined = asof_join_ranked(
        moves, "move_date", fx_paths, MARKET_KEYS, available_from, F.col("path")
    )
    return joined.filter(F.col("known").isNotNull()).select(*moves.columns, "known.*")


def rate_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each market's six-month policy rate trend as tightening, stable or easing."""
    return classify_rate_trend(read_silver(spark, data_dir, RATE))


def rate_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each market's policy rate history into tightening and easing cycles."""
    return find_rate_cycles(read_series(spark, data_dir, RATE))


def real_rate_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and compounded real returns over complete 12-month windows."""
    return annual_real_rates(read_silver(spark, data_dir, RATE, INFLATION))


def real_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain daily rates and monthly inflation into nominal return, price and real return indexes."""
    return build_chained_indexes(read_silver(spark, data_dir, RATE, INFLATION))


def rate_activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate policy rate changes with activity growth up to 12 months later."""
    return correlate_with_activity(read_silver(spark, data_dir, RATE, ACTIVITY))


def annualised_real_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised nominal and real policy rate for each month."""
    return annualise_rates(read_silver(spark, data_dir, RATE, INFLATION))


def rate_move_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the FX response over the day, week and month after each policy rate change."""
    return measure_fx_response(
        read_series(spark, data_dir, RATE), read_series(spark, data_dir, FX)
    )
