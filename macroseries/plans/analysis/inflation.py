"""Inflation peaks and exchange-rate pass-through."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import round_half_away, rounded_percent_change
from macroseries.functions.regimes import SHOCK_PCT
from macroseries.functions.statistics import correlation, slope
from macroseries.kinds import FX, INFLATION, MARKET_KEYS
from macroseries.operators.ranking import top_rows
from macroseries.operators.resample import monthly_panel, lag_months, lead_months
from macroseries.sources.inputs import filter_by_kind, read_silver

# Minimum number of months, and maximum absolute correlation between predictors, to fit a model.
MIN_EXAMPLES = 12
MAX_COLLINEARITY = 0.999


def find_inflation_peaks(silver: DataFrame, count: int = 5) -> DataFrame:
    """Return each market's top `count` months by inflation 'level' and by 'acceleration'."""
    level = F.col("inflation")
    panel = (
        monthly_panel(filter_by_kind(silver, INFLATION))
        .withColumn("inflation", round_half_away(level, 2))
        .withColumn("acceleration", round_half_away(level - lag_months(level), 2))
    )
    rankings = F.create_map(
        F.lit("level"), level, F.lit("acceleration"), "acceleration"
    )
    scores = panel.select(
        *MARKET_KEYS,
        "month_start",
        level,
        F.explode(rankings).alias("ranking", "score")
    ).dropna()
    peaks = top_rows(
        scores, [*MARKET_KEYS, "ranking"], [F.desc("score"), "month_start"], count
    )
    return peaks.select(
        *MARKET_KEYS, "ranking", "position", "month_start", "inflation", "score"
    )


def _months_with_next_inflation(silver: DataFrame) -> DataFrame:
    """Return months that have both `fx_change` and `next_inflation` (the following month's value)."""
    panel = monthly_panel(filter_by_kind(silver, FX, INFLATION)).withColumns(
        {
            "fx_change": rounded_percent_change("fx_avg", lag_months("fx_avg")),
            "next_inflation": lead_months("inflation", 1),
        }
    )
    return panel.dropna(subset=["fx_change", "next_inflation"])


def measure_pass_through(silver: DataFrame) -> DataFrame:
    """Relate next month's inflation to this month's change in the mean FX quote, per market."""
    panel = _months_with_next_inflation(silver).withColumn(
        "next_inflation", round_half_away("next_inflation", 2)
    )
    fx_change = F.col("fx_change")
    next_inflation = F.col("next_inflation")
    is_shock = fx_change >= SHOCK_PCT
    return panel.groupBy(*MARKET_KEYS).agg(
        F.count("*").alias("n"),
        round_half_away(correlation(fx_change, next_inflation), 6).alias("correlation"),
        round_half_away(slope(fx_change, next_inflation), 6).alias("slope"),
        F.count_if(is_shock).alias("shock_months"),
        round_half_away(F.avg(F.when(is_shock, next_inflation)), 6).alias(
            "after_shock"
        ),
        round_half_away(F.avg(F.when(~is_shock, next_inflation)), 6).alias(
            "after_other"
        ),
    )


def fit_pass_through(silver: DataFrame) -> DataFrame:
    """Fit a per-market OLS regression of inflation on the previous month's inflation and FX change.

    With two predictors the normal equations have a closed-form solution in terms of covariances,
    so all markets are fitted in one aggregation.
    """
    inflation = "inflation"
    fx_change = "fx_change"
    target = "next_inflation"
    predictor_cov = F.covar_pop(inflation, fx_change)
    determinant = (
        F.var_pop(inflation) * F.var_pop(fx_change) - predictor_cov * predictor_cov
    )
    can_fit = (F.count("*") >= MIN_EXAMPLES) & (
        F.abs(correlation(inflation, fx_change)) <= MAX_COLLINEARITY
    )

    def estimate_coef(x1: str, x2: str) -> Column:
        numerator = (
            F.covar_pop(x1, target) * F.var_pop(x2)
            - F.covar_pop(x2, target) * predictor_cov
        )
        return F.when(can_fit, F.try_divide(numerator, determinant))

    persistence = estimate_coef(inflation, fx_change)
    pass_through = estimate_coef(fx_change, inflation)
    intercept = (
        F.avg(target) - persistence * F.avg(inflation) - pass_through * F.avg(fx_change)
    )
    return (
        _months_with_next_inflation(silver)
        .dropna(subset=[inflation])
        .groupBy(*MARKET_KEYS)
        .agg(
            F.count("*").alias("n"),
            intercept.alias("intercept"),
            persistence.alias("persistence"),
            pass_through.alias("pass_through"),
        )
    )


def inflation_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top five months by inflation level and top five by acceleration."""
    return find_inflation_peaks(read_silver(spark, data_dir, INFLATION))


def fx_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pass-through of exchange-rate changes to the next month's inflation."""
    return measure_pass_through(read_silver(spark, data_dir, FX, INFLATION))


def pass_through_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model per market that separates exchange-rate effects from inflation persistence."""
    return fit_pass_through(read_silver(spark, data_dir, FX, INFLATION))
