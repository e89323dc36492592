"""Load silver into the staging tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import KINDS, MARKET_KEYS, SeriesKind
from macroseries.operators.evaluation import run_concurrently
from macroseries.sources.inputs import filter_by_kind
from macroseries.sources.lake import Lake
from macroseries.sources.staging import Staging


def staged_rows(silver: DataFrame, kind: SeriesKind) -> DataFrame:
    """Filter silver to one kind and rename `value` to match that kind's staging schema."""
    return filter_by_kind(silver, kind).withColumnRenamed("value", kind.value_column)


def reload_staging(lake: Lake) -> dict[str, int]:
    """Overwrite each staging table from silver. Readers see the old data until it is replaced.

    Returns the row count per table, which is also written to the `staging_counts` report.
    """
    silver = lake.silver.read()

    def load_table(kind: SeriesKind) -> int:
        table = lake.staging.table(kind)
        # Once written, silver is already partitioned like staging and needs no reclustering.
        table.overwrite(
            staged_rows(silver, kind), recluster=not lake.silver.is_written()
        )
        return table.read().count()

    tasks = [partial(load_table, kind) for kind in KINDS]
    counts = dict(
        zip(
            [kind.staging_table for kind in KINDS], run_concurrently(lake.spark, *tasks)
        )
    )
    lake.write_counts("staging_counts", counts)
    return counts


def update_staging(lake: Lake, observations: DataFrame) -> None:
    """Update staging incrementally, copying only the silver partitions containing `observations`."""
    affected_partitions = lake.silver.partitions_of(lake.with_partition(observations))

    def update_table(kind: SeriesKind) -> None:
        table = lake.staging.table(kind)
        prefix = f"series_kind={kind.name}/"
        if not table.is_written():
            table.overwrite(staged_rows(lake.silver.read(), kind))
            return
        kind_partitions = [
            name for name in affected_partitions if name.startswith(prefix)
        ]
        rows = staged_rows(lake.silver.read(kind_partitions), kind)
        table.rewrite(
            [name.removeprefix(prefix) for name in kind_partitions], lambda _: rows
        )

    run_concurrently(lake.spark, *(partial(update_table, kind) for kind in KINDS))


def summarise_staging(staging: Staging) -> DataFrame:
    """Return the row count, date range and value range per staging table and market."""

    def summarise_table(kind: SeriesKind) -> DataFrame:
        by_market = staging.read(kind).groupBy(
            F.lit(kind.staging_table).alias("table_name"),
            *MARKET_KEYS,
            F.lit(kind.value_column).alias("value_column"),
        )
        return by_market.agg(
            F.count("*").alias("row_count"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.min(kind.value_column).alias("min_value"),
            F.max(kind.value_column).alias("max_value"),
        )

    return reduce(DataFrame.unionByName, map(summarise_table, KINDS))


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the four staging tables from silver, and return a summary of each."""
    lake = Lake.for_run(spark, "load_staging", start_from=data_dir)
    reload_staging(lake)
    return summarise_staging(lake.staging)
