"""Window functions for series with at most one row per date.

The date range bounds the length of such a series (a century is 36,525 rows), so tables grow by
adding series and a window partitioned by series cannot be skewed. For unbounded event logs, such
as ticks, see `long_series`.

The DataFrame operators expect the key columns, `obs_date` and `value`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import (
    percent_change,
    round_half_away,
    rounded_percent_change,
)
from macroseries.functions.columns import ColumnOrName, as_column
from macroseries.functions.dates import days_between

# Short and long window sizes, in rows, for the rolling measures.
SHORT_WINDOW_ROWS = 7
LONG_WINDOW_ROWS = 30


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by ascending `obs_date`."""
    return Window.partitionBy(*keys).orderBy("obs_date")


def trailing(window: WindowSpec, rows: int) -> WindowSpec:
    """Return a frame of the last `rows` rows, up to and including the current row."""
    return window.rowsBetween(1 - rows, Window.currentRow)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame. Keeping the ordering lets it share a sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def moving_average(
    value: ColumnOrName, window: WindowSpec, rows: int, full_only: bool = False
) -> Column:
    """Average the last `rows` rows. With `full_only`, return null unless all of them have a value."""
    mean = F.avg(value).over(trailing(window, rows))
    return _when_window_full(mean, value, window, rows) if full_only else mean


def moving_sum(
    value: ColumnOrName, window: WindowSpec, rows: int, full_only: bool = False
) -> Column:
    """Sum the last `rows` rows. With `full_only`, return null unless all of them have a value."""
    total = F.sum(value).over(trailing(window, rows))
    return _when_window_full(total, value, window, rows) if full_only else total


def _when_window_full(
    measure: Column, value: ColumnOrName, window: WindowSpec, rows: int
) -> Column:
    return F.when(F.count(value).over(trailing(window, rows)) == rows, measure)


def rolling_measures(value: ColumnOrName, window: WindowSpec) -> dict[str, Column]:
    """Return price change, moving averages, volatility and rolling min/max, keyed by column name.

    Frames are row-based and may be partial. Volatility is the sample standard deviation of the price
    itself, not of its returns. The maximum lookback is `LONG_WINDOW_ROWS - 1` rows.
    """
    long_window = trailing(window, LONG_WINDOW_ROWS)
    return {
        "change_abs": round_half_away(as_column(value) - F.lag(value).over(window), 4),
        "ma_7": round_half_away(moving_average(value, window, SHORT_WINDOW_ROWS), 4),
        "ma_30": round_half_away(moving_average(value, window, LONG_WINDOW_ROWS), 4),
        "volatility_30": round_half_away(F.stddev_samp(value).over(long_window), 4),
        "min_30": F.min(value).over(long_window),
        "max_30": F.max(value).over(long_window),
    }


def with_previous(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `previous_date` and `previous_value`, plus `gap_days` and `change_pct` since that row."""
    window = date_ordered_window(keys)
    return series.withColumns(
        {
            "previous_date": F.lag("obs_date").over(window),
            "previous_value": F.lag("value").over(window),
        }
    ).withColumns(
        {
            "gap_days": days_between("previous_date", "obs_date"),
            "change_pct": rounded_percent_change("value", "previous_value"),
        }
    )


def returns(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the unrounded `return_pct` between consecutive prices where both are positive."""
    lagged = prices.withColumn(
        "previous_value", F.lag("value").over(date_ordered_window(keys))
    )
    return lagged.filter((F.col("value") > 0) & (F.col("previous_value") > 0)).select(
        *keys, "obs_date", percent_change("value", "previous_value").alias("return_pct")
    )


def with_run_number(
    rows: DataFrame, window: WindowSpec, is_run_start: Column
) -> DataFrame:
    """Add `run`, a counter that increments at each row where `is_run_start` is true."""
    flagged = rows.withColumn("run", is_run_start)
    return flagged.withColumn("run", F.count_if("run").over(expanding_window(window)))


def with_exponential_mean(
    series: DataFrame, keys: Sequence[str], output_col: str, value: Column, decay: float
) -> DataFrame:
    """Add an exponentially weighted moving average (EWMA), initialized with the first `value`.

    `decay` is the weight of the previous average. The recurrence is computed as a cumulative sum of
    the values, each divided by `decay ** position`. This would overflow on a long series, so the
    exponent resets in each block and the contributions of completed blocks are carried forward.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_rows = max(1, int(-100 / math.log10(decay)))
    window = date_ordered_window(keys)
    position = F.col("_position")
    offset = F.col("_position") % block_rows
    weight = F.when(position == 0, 1.0).otherwise(1.0 - decay)
    block_window = expanding_window(date_ordered_window([*keys, "_block"]))
    block_totals = F.collect_list(F.when(offset == block_rows - 1, F.col("_own"))).over(
        earlier(window)
    )
    carryover = F.aggregate(
        "_finished", F.lit(0.0), lambda acc, x: acc * decay**block_rows + x
    )
    return (
        series.withColumn("_position", F.row_number().over(window) - 1)
        .withColumn("_block", F.floor(position / block_rows))
        .withColumn(
            "_own",
            F.sum(weight * value / F.pow(decay, offset)).over(block_window)
            * F.pow(decay, offset),
        )
        .withColumn("_finished", block_totals)
        .withColumn(output_col, F.col("_own") + carryover * F.pow(decay, offset + 1))
        .drop("_position", "_block", "_own", "_finished")
    )
