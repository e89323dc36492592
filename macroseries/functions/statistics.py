"""Aggregates that stay well defined on constant series, such as a pegged quote or a fixed rate.

Merging partial moments can leave a variance of 1e-30 where the true value is 0, so constant series
are detected by comparing the min and max instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName

MIN_PAIRS = 3


def has_variance(value: ColumnOrName) -> Column:
    """Return whether a group has at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for all-equal values."""
    return F.when(has_variance(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of complete pairs; null if too few or a column is constant."""
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        (F.count(x) >= MIN_PAIRS) & has_variance(x) & has_variance(y), pearson
    )


def slope(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the least-squares slope of `y` on `x`; null for too few pairs or a constant `x`."""
    ols_slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    return F.when((F.count(x) >= MIN_PAIRS) & has_variance(x), ols_slope)


def array_mean(numbers: Column) -> Column:
    """Return the mean of an array that contains no nulls; null if it is empty."""
    total = F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.array_size(numbers))


def median_of_sorted(numbers: Column, count: Column | None = None) -> Column:
    """Return the median of a sorted array, or of its first `count` elements; null if empty."""
    count = F.array_size(numbers) if count is None else count
    return (
        F.get(numbers, F.shiftright(count - 1, 1))
        + F.get(numbers, F.shiftright(count, 1))
    ) / 2
