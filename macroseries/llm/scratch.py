"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from macroseries.sources import files
from macroseries.sources.workspace import new_run_folder

_WRITE_CONF = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size, since both the JVM and the Python worker hold copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table and clean up the shuffle files used to compute it."""
    with _override_conf(rows.sparkSession, _WRITE_CONF):
        rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")


class ScratchSpace:
    """Manages the intermediate tables of one job run, in a new folder in shared storage."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = new_run_folder(spark, job)
        self._paths: dict[str, str] = {}

    def folder(self, name: str) -> str:
        """Register a subfolder called `name` and return its path."""
        return self._paths.setdefault(name, f"{self._folder}/{name}")

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and return a DataFrame that reads them back from storage."""
        write_table(rows, self.folder(name))
        return self._spark.read.schema(rows.schema).parquet(self.folder(name))

    def drop(self, *names: str) -> None:
        """Delete the named intermediate tables of this run."""
        for name in names:
            files.delete_run_folder(self._spark, self._paths.pop(name))
