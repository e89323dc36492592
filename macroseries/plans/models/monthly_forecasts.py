"""One-month-ahead inflation and activity forecasts from linear models pooled across markets.

Each example is anchored on the last published month and targets the following month. Market-specific
level and seasonality are captured by features of each market's history, so a single small model
covers all markets, including those with little history. Features and targets are clipped so that
outliers such as misplaced decimal points do not distort the fit. The limits are in percent:
`surprise_limit` for monthly inflation surprises, `move_limit` for FX and activity changes, and
`rate_limit` for changes in the daily rate. Set a limit to infinity to disable it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import clip, percent_change
from macroseries.kinds import ACTIVITY, FX, INFLATION, MARKET_KEYS, RATE
from macroseries.operators.resample import (
    calendar_month_window,
    monthly_panel,
    lag_months,
    lead_months,
)
from macroseries.operators.windows import earlier
from macroseries.plans.models.fitting import DEFAULT_TEST_START, fit_linear
from macroseries.sources.inputs import filter_by_kind, read_silver
from macroseries.sources.lake import Lake
from macroseries.sources.workspace import checkpoint


def forecast_inflation(
    silver: DataFrame,
    test_start: date = DEFAULT_TEST_START,
    surprise_limit: float = 1.5,
    move_limit: float = 10.0,
) -> DataFrame:
    """Forecast inflation for each month from `test_start` onwards, using only earlier months.

    The model predicts the deviation from the market's trailing 12-month median, using inflation
    persistence, long-run level, seasonality and the latest FX change.
    """
    latest = F.col("baseline")
    median = F.col("median")
    monthly_df = monthly_panel(filter_by_kind(silver, FX, INFLATION)).withColumns(
        {
            "baseline": F.col("inflation"),
            "actual": lead_months("inflation", 1),
            "median": F.percentile("inflation", 0.5).over(
                calendar_month_window(-11, 0)
            ),
            "quarter_mean": F.avg("inflation").over(calendar_month_window(-2, 0)),
            "long_mean": F.avg("inflation").over(calendar_month_window(-59, 0)),
            "fx_change": percent_change("fx_avg", lag_months("fx_avg")),
        }
    )
    surprise = F.col("actual") - median
    features = {
        "persistence": clip(latest - median, surprise_limit),
        "recent_level": clip(F.col("quarter_mean") - median, surprise_limit),
        "long_level": clip(F.col("long_mean") - median, surprise_limit),
        "pass_through": clip("fx_change", move_limit),
        "coming_season": _seasonal_mean(surprise, surprise_limit),
        "past_season": _seasonal_mean(latest - median, surprise_limit),
    }
    predictions_df = _fit_and_predict(
        monthly_df, features, clip(surprise, surprise_limit), test_start
    )
    forecast = median + F.col("prediction")
    return predictions_df.select(
        *MARKET_KEYS, "month_start", "baseline", "actual", forecast.alias("forecast")
    )


def nowcast_activity(
    silver: DataFrame,
    test_start: date = DEFAULT_TEST_START,
    move_limit: float = 10.0,
    rate_limit: float = 0.02,
) -> DataFrame:
    """Nowcast activity as of month end for each month from `test_start` onwards.

    The model predicts month-over-month growth from seasonality, recent growth, the month's
    FX change and rate changes over the last three quarters.
    """
    is_valid = (F.col("series_kind") == RATE.name) | (F.col("value") > 0)
    monthly_df = monthly_panel(
        filter_by_kind(silver, FX, RATE, ACTIVITY).filter(is_valid)
    ).withColumns(
        {
            "baseline": F.col("activity"),
            "actual": lead_months("activity", 1),
            "growth": _log_growth(F.col("activity"), lag_months("activity")),
        }
    )

    def compute_rate_change(start_offset: int, end_offset: int) -> Column:
        return clip(
            lead_months("rate_avg", end_offset) - lead_months("rate_avg", start_offset),
            rate_limit,
        )

    next_month_growth = _log_growth(F.col("actual"), F.col("baseline"))
    features = {
        "momentum": clip("growth", move_limit),
        "drift": F.sum(clip("growth", move_limit)).over(calendar_month_window(-11, 0))
        / 12,
        "fx_move": clip(percent_change(lead_months("fx_avg", 1), "fx_avg"), move_limit),
        "latest_rate_move": compute_rate_change(-1, 1),
        "earlier_rate_move": compute_rate_change(-4, -1),
        "earliest_rate_move": compute_rate_change(-7, -4),
        "coming_season": _seasonal_mean(next_month_growth, move_limit),
        "past_season": _seasonal_mean(F.col("growth"), move_limit),
    }
    predictions_df = _fit_and_predict(
        monthly_df, features, clip(next_month_growth, move_limit), test_start
    )
    nowcast = F.col("baseline") * F.exp(clip("prediction", move_limit) / 100)
    return predictions_df.select(
        *MARKET_KEYS, "month_start", "baseline", "actual", nowcast.alias("nowcast")
    )


def compute_backtest_errors(
    predictions_df: DataFrame, prediction_col: str
) -> DataFrame:
    """Return one row with the count of actuals and the model and baseline mean absolute errors."""
    return predictions_df.agg(
        F.count("actual").alias("months"),
        F.avg(F.abs(F.col(prediction_col) - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )


def _log_growth(level: Column, base: Column) -> Column:
    return 100 * (F.ln(level) - F.ln(base))


def _seasonal_mean(value: Column, limit: float) -> Column:
    """Return the mean for the same month in prior years, shrunk towards 0 for small samples."""
    prior_years = earlier(
        Window.partitionBy(*MARKET_KEYS, "season").orderBy("month_start")
    )
    return F.zeroifnull(F.sum(clip(value, limit)).over(prior_years)) / (
        F.count(value).over(prior_years) + 0.5
    )


def _fit_and_predict(
    monthly_df: DataFrame, features: dict[str, Column], target: Column, test_start: date
) -> DataFrame:
    """Train on rows before `test_start` and return the test rows with a `prediction` column.

    In the result, `month_start` is the month being predicted.
    """
    features_df = checkpoint(
        monthly_df.withColumn("season", F.month("month_start"))
        .withColumns(features)
        .filter(F.col("baseline").isNotNull())
        .withColumn("month_start", F.add_months("month_start", 1))
    )
    is_test = F.col("month_start") >= test_start
    train_df = features_df.filter(~is_test & F.col("actual").isNotNull())
    prediction = fit_linear(train_df, list(features), target)
    return features_df.filter(is_test).withColumn("prediction", prediction)


def inflation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-month-ahead inflation forecasts per market and write a backtest error report."""
    forecasts_df = forecast_inflation(read_silver(spark, data_dir, FX, INFLATION))
    lake = Lake.for_run(spark, "inflation_forecast")
    lake.write_report(
        "forecast_errors", compute_backtest_errors(forecasts_df, "forecast")
    )
    return forecasts_df


def activity_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate activity ahead of publication from its history and the more timely daily series."""
    return nowcast_activity(read_silver(spark, data_dir, FX, RATE, ACTIVITY))
