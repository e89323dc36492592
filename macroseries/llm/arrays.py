"""Column expressions for array columns."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.functions.columns import bind

_SCAN_BLOCK_SIZE = 128


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the running sums of a non-negative integer array, or running maxima with `F.greatest`.

    Appending copies the array, so a single fold would be quadratic. This scans in blocks instead.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda b: F.aggregate(b, zero, lambda acc, x: combine(acc, x))
        )
        scanned = F.zip_with(
            blocks,
            F.slice(scan(totals, zero), 1, F.size(blocks)),
            lambda block, initial: F.slice(scan(block, initial), 2, _SCAN_BLOCK_SIZE),
        )
        return F.flatten(scanned)

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return bind(bind(values, split_into_blocks), scan_blocks)
