"""Rounding and ratios that are deterministic regardless of Spark's summation order.

Means of four-decimal prices often fall exactly on a rounding tie, where the last bit of a
floating-point sum would decide the result. Both rounding modes therefore first round to six guard
digits to remove that noise. They use `rint`, a machine instruction, because `round` builds a
BigDecimal for every value and is ten times slower.
"""

import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName, as_column, bind

_GUARD_SCALE = 1e6
# At or above this scaled magnitude, a double cannot distinguish a tie from nearby values.
_MAX_UNITS = 2.0**47
# These factors change only the last bit, which is just enough to break a tie. This also works
# for values so large that a double has no precision left for the guard digits.
_AWAY_FROM_ZERO = 1.0 + sys.float_info.epsilon
_TOWARDS_ZERO = 1.0 - sys.float_info.epsilon


def round_half_away(value: ColumnOrName, decimals: int) -> Column:
    """Round to `decimals` places, with ties away from zero."""
    return _round(value, decimals, lambda scaled: scaled * _AWAY_FROM_ZERO)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round to `decimals` places, with ties to even (banker's rounding)."""

    def round_unless_tie(scaled: Column) -> Column:
        return (F.rint(scaled * _AWAY_FROM_ZERO) + F.rint(scaled * _TOWARDS_ZERO)) / 2

    return _round(value, decimals, round_unless_tie)


def _round(
    value: ColumnOrName, decimals: int, tie_breaker: Callable[[Column], Column]
) -> Column:
    """Round to `decimals` places. Values too large for that precision are returned unchanged."""
    scale = 10.0**decimals

    def apply_rounding(number: Column) -> Column:
        scaled = F.rint(number * scale * _GUARD_SCALE) / _GUARD_SCALE
        # Adding zero turns -0.0 into 0.0.
        rounded = F.rint(tie_breaker(scaled)) / scale + 0.0
        return F.when(F.abs(number) < _MAX_UNITS / scale, rounded).otherwise(number)

    # Bind the expression, or Spark would recompute a window function for each reference to it.
    return (
        apply_rounding(F.col(value))
        if isinstance(value, str)
        else bind(value, apply_rounding)
    )


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from `base` to `value`; null if either is null or `base` is 0."""
    return F.try_divide((as_column(value) - as_column(base)) * 100.0, base)


def rounded_percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change rounded to its published precision of two decimals."""
    return round_half_away(percent_change(value, base), 2)


def growth_factor(percent: ColumnOrName) -> Column:
    """Convert a percent change to a multiplicative growth factor."""
    return 1.0 + as_column(percent) / 100.0


def clip(value: ColumnOrName, limit: float) -> Column:
    """Clip `value` to the range [-limit, limit], treating null as 0."""
    return F.greatest(
        F.lit(-limit), F.least(F.lit(limit), F.coalesce(value, F.lit(0.0)))
    )
