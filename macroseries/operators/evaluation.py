"""Helpers that control expression evaluation, partitioning and concurrency of Spark actions."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

TASK_ROWS_SETTING = "spark.macroseries.taskRows"

_DEFAULT_TASK_ROWS = 500_000


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive `columns`, ensuring that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter on it, which would parse
    a payload several times. Generator output is not inlined.
    """
    aliased = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*aliased))))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its input partitions would leave most of them idle.

    JSON compresses about 20x, so a file that Spark reads as one small partition can take minutes
    to parse. Partitions can also be empty, so row counts are checked when there are only a few.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions >= 2 * num_cores:
        return df
    if 2 * num_partitions >= num_cores:
        partition_counts = (
            df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
        )
        sizes = [count for _, count in partition_counts.collect()]
        if max(sizes, default=0) * num_cores <= 2 * sum(sizes):
            return df
    return df.repartition(num_cores)


def estimate_num_partitions(spark: SparkSession, count: int) -> int:
    """Return the number of partitions needed to process `count` narrow rows in bounded memory."""
    return math.ceil(
        count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], count: int | None = None
) -> DataFrame:
    """Hash-partition by `keys`, scaling the partition count to keep partition sizes bounded.

    Spark sizes tasks by compressed bytes, but series need many times that much memory in sorts
    and aggregations. Pass an upper bound as `count` if counting the rows is expensive.
    """
    spark = rows.sparkSession
    num_partitions = estimate_num_partitions(
        spark, rows.count() if count is None else count
    )
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
