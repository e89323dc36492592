"""Catalog names and comments that expose a lake's published tables to SQL users."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


class Database(NamedTuple):
    """A catalog database and the location to use if it has to be created."""

    name: str
    folder: str


@dataclass(frozen=True)
class CatalogTable:
    """An external table in the session catalog, backed by a directory in the lake.

    Attributes:
        columns: the columns exposed in SQL, mapped to their comments.
        partition_by: the subset of `columns` used as partition columns.
    """

    database: Database
    table: str
    description: str
    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()

    def __str__(self) -> str:
        return f"{self.database.name}.{self.table}"

    def point_to(self, spark: SparkSession, location: str, schema: StructType) -> None:
        """Atomically set the table's location, creating the table first if it does not exist."""
        params = {"name": str(self), "folder": location}
        if not spark.catalog.tableExists(str(self)):
            self._declare(spark, schema, params)
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", params)
        spark.catalog.refreshTable(str(self))

    def _declare(
        self, spark: SparkSession, schema: StructType, params: dict[str, str]
    ) -> None:
        # Tables created in this session discover their partitions from the filesystem. Partitions
        # tracked in the metastore could only be relocated one at a time.
        session = spark.newSession()
        session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        session.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            self.database._asdict(),
        )
        columns_ddl = ", ".join(
            f"{column} {schema[column].dataType.simpleString()} COMMENT :about_{column}"
            for column in self.columns
        )
        if self.partition_by:
            layout = f"PARTITIONED BY ({', '.join(self.partition_by)})"
        else:
            layout = "OPTIONS (recursiveFileLookup true)"
        comment_params = {
            f"about_{column}": comment for column, comment in self.columns.items()
        }
        session.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet {layout}"
            " LOCATION :folder COMMENT :about",
            {**params, **comment_params, "about": self.description},
        )
