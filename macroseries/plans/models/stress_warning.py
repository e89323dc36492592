"""Early warning of exchange-rate stress."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import clip
from macroseries.functions.regimes import stress_flag
from macroseries.kinds import FX, MARKET_KEYS
from macroseries.operators.windows import earlier, date_ordered_window, with_previous
from macroseries.plans.models.fitting import DEFAULT_TEST_START, fit_logistic
from macroseries.sources.inputs import read_series

# Priors for a market with no history: its share of stress days and its absolute daily return.
_PRIOR_STRESS_SHARE = 0.02
_PRIOR_MOVE_PCT = 0.5


def forecast_stress(
    quotes: DataFrame, test_start: date = DEFAULT_TEST_START, move_limit: float = 6.0
) -> DataFrame:
    """Predict the stress `probability` of each quote from `test_start` onwards, given earlier quotes.

    To capture volatility clustering, a logistic model pooled across markets uses the mean absolute
    return over the last week, the last month and the market's full history. Returns are clipped to
    `move_limit` percent so that one bad quote does not inflate volatility for weeks.
    Pass infinity to disable clipping.
    """
    window = date_ordered_window(MARKET_KEYS)
    features = {
        "week": _log_mean_move(window.rowsBetween(-5, -1)),
        "month": _log_mean_move(window.rowsBetween(-21, -1)),
        "past": _log_mean_move(earlier(window)),
    }

    def build_features(df: DataFrame) -> DataFrame:
        return (
            with_previous(df, MARKET_KEYS)
            .withColumn("move", F.abs(clip("change_pct", move_limit)))
            .withColumns({**features, "stress_flag": stress_flag("change_pct")})
        )

    is_test = F.col("obs_date") >= test_start
    train_df = build_features(quotes.filter(~is_test))
    probability = fit_logistic(
        train_df, list(features), "stress_flag", _PRIOR_STRESS_SHARE
    )
    test_df = build_features(quotes).filter(is_test)
    return test_df.select(
        *MARKET_KEYS, "obs_date", "stress_flag", probability.alias("probability")
    )


def _log_mean_move(window: WindowSpec) -> Column:
    total = F.zeroifnull(F.sum("move").over(window)) + _PRIOR_MOVE_PCT
    return F.ln(total / (F.count("change_pct").over(window) + 1))


def stress_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each quote date is a stress day, using earlier quotes."""
    return forecast_stress(read_series(spark, data_dir, FX))
