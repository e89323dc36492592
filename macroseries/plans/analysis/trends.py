"""FX trend indicators per market: moving averages, crossovers and breakouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import round_half_away, round_half_even
from macroseries.kinds import FX, MARKET_KEYS
from macroseries.operators.windows import (
    LONG_WINDOW_ROWS,
    SHORT_WINDOW_ROWS,
    earlier,
    date_ordered_window,
    moving_average,
    rolling_measures,
)
from macroseries.sources.inputs import read_series


def with_strict_moving_averages(quotes: DataFrame) -> DataFrame:
    """Add `ma_7` and `ma_30`, each rounded half to even and null until its window is full."""
    window = date_ordered_window(MARKET_KEYS)
    averages = {
        f"ma_{window_size}": moving_average(
            "value", window, window_size, full_only=True
        )
        for window_size in (SHORT_WINDOW_ROWS, LONG_WINDOW_ROWS)
    }
    rounded = {name: round_half_even(name, 4) for name in averages}
    return quotes.withColumns(averages).withColumns(rounded)


def find_ma_crossovers(quotes: DataFrame) -> DataFrame:
    """Compute the short-minus-long moving average `spread`, its sign and a crossover flag.

    Days with a zero spread are never crossovers; other days are compared with the last nonzero sign.
    """
    window = date_ordered_window(MARKET_KEYS)
    trend = F.col("trend")
    last_trend = F.last(F.nullifzero(trend), ignorenulls=True).over(earlier(window))
    return (
        quotes.withColumns(rolling_measures("value", window))
        .select(*MARKET_KEYS, "obs_date", "ma_7", "ma_30")
        .withColumn("spread", round_half_away(F.col("ma_7") - F.col("ma_30"), 4))
        .withColumn("trend", F.signum("spread").cast("long"))
        .withColumn("crossed", (trend * last_trend).eqNullSafe(-1))
    )


def find_breakouts(
    quotes: DataFrame, lookback_rows: int = LONG_WINDOW_ROWS
) -> DataFrame:
    """Return quotes outside the min-max range of the preceding `lookback_rows` quotes.

    `held` indicates whether the quote five rows later is also beyond the breached level.
    """
    window = date_ordered_window(MARKET_KEYS)
    lookback_window = window.rowsBetween(-lookback_rows, -1)
    with_bands = quotes.withColumns(
        {
            "warmed_up": F.row_number().over(window) > lookback_rows,
            "support": F.min("value").over(lookback_window),
            "resistance": F.max("value").over(lookback_window),
            "value_after_5": F.lead("value", 5).over(window),
        }
    )
    support = F.col("support")
    resistance = F.col("resistance")
    lead_value = F.col("value_after_5")
    above_resistance = F.col("value") > resistance
    below_support = F.col("value") < support
    return with_bands.filter(
        F.col("warmed_up") & (above_resistance | below_support)
    ).select(
        *MARKET_KEYS,
        "obs_date",
        "value",
        F.when(above_resistance, "up").otherwise("down").alias("direction"),
        support,
        resistance,
        lead_value,
        F.when(above_resistance, lead_value > resistance)
        .otherwise(lead_value < support)
        .alias("held"),
    )


def moving_average_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7- and 30-row moving averages of FX quotes, null until the window is full."""
    return with_strict_moving_averages(read_series(spark, data_dir, FX))


def moving_average_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the short and long moving averages of FX quotes and flag crossovers."""
    return find_ma_crossovers(read_series(spark, data_dir, FX))


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support and resistance breakouts, each with the quote five rows later."""
    return find_breakouts(read_series(spark, data_dir, FX))
