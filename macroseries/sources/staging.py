"""Staging tables, one per series kind, registered in the catalog for SQL users."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from macroseries.kinds import KINDS, SeriesKind
from macroseries.sources.inputs import union_series_kinds, staging_table
from macroseries.sources.sql_names import Database, CatalogTable
from macroseries.sources.tables import ParquetTable


@dataclass(frozen=True)
class Staging:
    """The `<database>.stg_<kind>` tables, stored under `path`."""

    spark: SparkSession
    path: str
    database: Database

    def table(self, kind: SeriesKind) -> ParquetTable:
        """Return the table for `kind`. It uses silver's partition columns, hidden from SQL."""
        column_comments = {
            "market_id": "The market.",
            "obs_date": "The date of the observation, unique within a market.",
            kind.value_column: "The observed value, unrounded.",
        }
        description = (
            f"The {kind.name} series of every market, as last loaded from silver."
        )
        sql_name = CatalogTable(
            self.database, kind.staging_table, description, column_comments
        )
        return replace(staging_table(self.spark, self.path, kind), sql_name=sql_name)

    def read(self, kind: SeriesKind) -> DataFrame:
        """Read the table for `kind` through the catalog, with its kind-specific value column."""
        return self.table(kind).read_by_name()

    def read_long(self) -> DataFrame:
        """Union all four tables in long format."""
        return union_series_kinds(
            {
                k: self.table(k).read().withColumnRenamed(k.value_column, "value")
                for k in KINDS
            }
        )
