"""Decomposition of the activity index into trend, seasonal and cyclical components."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.kinds import ACTIVITY, MARKET_KEYS
from macroseries.operators.resample import calendar_month_window, monthly_panel
from macroseries.operators.sequences import map_sequences
from macroseries.sources.inputs import filter_by_kind, read_silver

# The conventional Hodrick-Prescott smoothing parameter for monthly data.
HP_LAMBDA_MONTHLY = 14_400.0


def monthly_activity(silver: DataFrame) -> DataFrame:
    """Build the monthly panel for activity only, dropping non-positive levels as invalid."""
    return monthly_panel(filter_by_kind(silver, ACTIVITY).filter(F.col("value") > 0))


def seasonally_adjust(silver: DataFrame) -> DataFrame:
    """Seasonally adjust each market's activity using classical multiplicative decomposition.

    The trend is the centred 2x12 moving average. Each calendar month's seasonal factor is its mean
    ratio to the trend, normalized so the twelve average 1. A market needs all twelve to be adjusted.
    """
    outer_window = calendar_month_window(-6, 6)
    inner_window = calendar_month_window(-5, 5)
    weighted_mean = (
        F.sum("activity").over(outer_window) + F.sum("activity").over(inner_window)
    ) / 24
    market_window = Window.partitionBy(*MARKET_KEYS)
    season_window = Window.partitionBy(*MARKET_KEYS, F.month("month_start"))
    raw_factor = F.avg(F.col("activity") / F.col("trend")).over(season_window)
    is_first_in_season = F.col("month_start") == F.min("month_start").over(
        season_window
    )
    mean_factor = F.when(
        F.count("factor_once").over(market_window) == 12,
        F.avg("factor_once").over(market_window),
    )
    return (
        monthly_activity(silver)
        .withColumn(
            "trend", F.when(F.count("*").over(outer_window) == 13, weighted_mean)
        )
        .withColumns(
            {
                "raw_factor": raw_factor,
                "factor_once": F.when(is_first_in_season, raw_factor),
            }
        )
        .withColumn("seasonal_factor", F.col("raw_factor") / mean_factor)
        .select(*MARKET_KEYS, "month_start", "activity", "trend", "seasonal_factor")
        .withColumn("adjusted", F.col("activity") / F.col("seasonal_factor"))
    )


def hodrick_prescott(levels: np.ndarray, smoothing: float) -> list[np.ndarray]:
    """Compute the Hodrick-Prescott trend of each column of `levels`.

    With D the second-difference matrix, the cycle is D'z where (I / smoothing + DD') z = D levels.
    DD' has the constant bands 1, -4, 6, -4, 1, so Gaussian elimination takes linear time and uses
    the same coefficients for series of any length.
    """
    diagonal = 6.0 + 1.0 / smoothing
    zeros = np.zeros(levels.shape[1])
    # After forward elimination, each row has the form z[i] + a * z[i + 1] + b * z[i + 2] = rhs.
    rows = [(0.0, 0.0, zeros), (0.0, 0.0, zeros)]
    for second_diff in np.diff(levels, 2, axis=0):
        (a_prev2, b_prev2, rhs_prev2), (a_prev1, b_prev1, rhs_prev1) = rows[-2:]
        lower = -4.0 - a_prev2
        pivot = diagonal - b_prev2 - lower * a_prev1
        rhs = second_diff - rhs_prev2 - lower * rhs_prev1
        rows.append(((-4.0 - lower * b_prev1) / pivot, 1.0 / pivot, rhs / pivot))
    # Padding z with two rows of zeros at each end lets D'z be computed as a second difference.
    z = np.zeros((len(levels) + 2, len(zeros)))
    for i in range(len(rows) - 1, 1, -1):
        a, b, rhs = rows[i]
        z[i] = np.where(np.isnan(rhs), 0.0, rhs - a * z[i + 1] - b * z[i + 2])
    return [levels - np.diff(z, 2, axis=0)]


def apply_hp_filter(
    silver: DataFrame, smoothing: float = HP_LAMBDA_MONTHLY
) -> DataFrame:
    """Return monthly activity with its Hodrick-Prescott `trend` and its ratio to that trend."""
    kernel = partial(hodrick_prescott, smoothing=smoothing)
    panel = monthly_activity(silver)
    smoothed = map_sequences(
        panel, MARKET_KEYS, "month_start", "activity", kernel, ["trend"]
    )
    return smoothed.withColumn("cycle_ratio", F.try_divide("activity", "trend"))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's activity with its trend, seasonal factor and seasonally adjusted level."""
    return seasonally_adjust(read_silver(spark, data_dir, ACTIVITY))


def activity_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each market's activity into a smooth trend and a cycle to identify slowdowns."""
    return apply_hp_filter(read_silver(spark, data_dir, ACTIVITY))
