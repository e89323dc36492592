"""Select the top N rows per group.

Spark also applies the limit on the map side, so a large group shuffles only a few rows
per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName
from macroseries.operators.skew import broadcast_if_small
from macroseries.sources.workspace import checkpoint


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows of each group with their 1-based `position`."""
    ranked = _with_row_number(rows, keys, order).filter(F.col("_rank") <= count)
    return ranked.withColumn("position", F.col("_rank").cast("long")).drop("_rank")


def first_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return _with_row_number(rows, keys, order).filter(F.col("_rank") == 1).drop("_rank")


def first_row_with_narrow_shuffle(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Eagerly select the first row of each small group, shuffling only the ranking columns."""
    checkpointed = checkpoint(rows.withColumn("_row", F.monotonically_increasing_id()))
    duplicate_ids = checkpoint(
        _with_row_number(checkpointed, keys, order)
        .filter(F.col("_rank") > 1)
        .select("_row")
    )
    return checkpointed.join(
        broadcast_if_small(duplicate_ids), "_row", "left_anti"
    ).drop("_row")


def latest_rows(
    rows: DataFrame, keys: Sequence[str], count: int, date_col: str = "obs_date"
) -> DataFrame:
    """Return the `count` most recent rows of each series; `position` 1 is the latest."""
    return top_rows(rows, keys, [F.desc(date_col)], count)


def _with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    return rows.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
