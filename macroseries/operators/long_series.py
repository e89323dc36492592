"""Exact row numbering and row-frame window functions for series of any length.

A window processes a whole series in one task, which fails when one market holds a third of all
ticks. `blockwise_windows` computes the same result from blocks of bounded size. `apply_per_series`
uses it for heavy keys and the cheaper standard window for all others.

Keys must be non-null, and `order` must be unique within a series.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macroseries.operators.evaluation import repartition_by_keys
from macroseries.operators.skew import (
    get_heavy_key_threshold,
    find_heavy_keys,
    split_by_keys,
)
from macroseries.operators.windows import expanding_window, unbounded_window
from macroseries.sources.workspace import checkpoint

# Use several blocks per task to reduce imbalance from hash partitioning.
_BLOCKS_PER_TASK = 16

Measures = Callable[[WindowSpec], dict[str, Column]]


class Windows(Protocol):
    """Adds a 0-based `position`, `series_rows` and the window columns returned by `measures`.

    The measures may reference at most `before` preceding rows and `after` following rows.
    """

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        measures: Measures,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame: ...


def apply_per_series(
    log_df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Windows], DataFrame],
) -> DataFrame:
    """Apply `transform(rows, windows)`, choosing the `Windows` implementation by series size.

    Non-skewed series are shuffled by `keys` once, into partitions of bounded size; the
    transform's aggregations and windows then reuse that partitioning.
    """
    heavy_keys = find_heavy_keys(log_df, keys)
    if heavy_keys is None:
        return transform(repartition_by_keys(log_df, keys), whole_series_windows)
    light_rows, heavy_rows = split_by_keys(log_df, heavy_keys)
    light_result = transform(
        repartition_by_keys(light_rows, keys, log_df.count()), whole_series_windows
    )
    return light_result.unionByName(transform(heavy_rows, blockwise_windows))


def whole_series_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Implement `Windows` with one window partition per series, ignoring `before` and `after`."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            "position": F.row_number().over(window).cast("long") - 1,
            "series_rows": F.count("*").over(unbounded_window(window)),
            **measures(window),
        }
    )


def blockwise_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Implement `Windows` over equal-size blocks, replicating boundary rows to adjacent blocks."""
    block_size = max(
        get_heavy_key_threshold(rows.sparkSession) // _BLOCKS_PER_TASK,
        before + after,
        1,
    )

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col("position") + offset) / block_size)

    block_ids = F.explode(F.sequence(get_block_id(-after), get_block_id(before)))
    replicated = with_position(rows, keys, order).withColumn("_block", block_ids)
    windowed = replicated.withColumns(
        measures(Window.partitionBy(*keys, "_block").orderBy("position"))
    )
    return windowed.filter(F.col("_block") == get_block_id(0)).drop("_block")


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based `position` in its series, and the series length as `series_rows`.

    Range partitioning splits the sorted rows evenly, even if they are skewed in time. The window
    then processes only one row per series and partition. Range boundaries are sampled and could
    change on recomputation, so the partitions are checkpointed.
    """
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    partitioned = checkpoint(
        ordered.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial")
    )
    series_window = Window.partitionBy(*keys)
    last_position = (
        F.sum("_rows").over(expanding_window(series_window.orderBy("_slice"))) - 1
    )
    offsets = partition_stats.select(
        *keys,
        "_slice",
        (last_position - F.col("_last_serial")).alias("_shift"),
        F.sum("_rows").over(series_window).alias("series_rows"),
    )
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *rows.columns,
        (F.col("_serial") + F.col("_shift")).alias("position"),
        "series_rows",
    )
