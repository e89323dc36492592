"""Data lake layout: the location and partitioning of each layer under a single root."""

import hashlib
import logging
import math
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import MONTHLY_KIND_NAMES
from macroseries.sources import fact_columns, files
from macroseries.sources.inputs import (
    SCHEMAS,
    SERIES_PARTITION_SCHEMA,
    SERIES_PARTITIONS,
    read_silver,
    read_table,
)
from macroseries.sources.sql_names import Database, CatalogTable
from macroseries.sources.staging import Staging
from macroseries.sources.tables import ParquetTable
from macroseries.sources.workspace import new_run_folder

BRONZE_SCHEMA = f"{SCHEMAS['bronze_snapshots']}, origin string"
SILVER_SCHEMA = (
    "market_id bigint, series_kind string, obs_date date, value double, snapshot_date date, "
    + SERIES_PARTITION_SCHEMA
)
# Gives about 650,000 rows per quarterly partition of a daily kind, the most one change rewrites.
MARKETS_PER_BUCKET = 10_000

_log = logging.getLogger(__name__)


class Lake:
    """The bronze, silver, staging and gold layers and job reports under a single root path.

    Args:
        root: any path writable by all executors.
        start_from: a read-only directory of input tables. Its snapshots and silver series seed
            bronze and silver until those tables are first written.
        buckets: the number of market hash buckets in silver and staging. Derived from the registry
            size by default; see `size_for`. It cannot change after first use.
        database: the catalog database for the staging and fact tables. The default name is derived
            from the root, so that two lakes never share tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start_from: str | None = None,
        buckets: int | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._start_from = start_from
        self._wanted_buckets = buckets
        database = (
            database or f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.database = Database(database, f"{self.root}/database")
        self.staging = Staging(spark, f"{self.root}/staging", self.database)

    @classmethod
    def for_run(
        cls, spark: SparkSession, job_name: str, start_from: str | None = None
    ) -> "Lake":
        """Create a lake in the shared working directory for a job with no output location."""
        return cls(spark, new_run_folder(spark, job_name), start_from)

    @cached_property
    def bronze(self) -> ParquetTable:
        """One JSON payload per series and day, partitioned by day and sorted by series.

        Payloads are a few kilobytes each, so they are packed into Parquet files rather than stored
        as billions of small objects. `origin` is 'kept' for the seed snapshots.
        """
        initial_df = None
        if self._start_from:
            snapshots = read_table(self.spark, self._start_from, "bronze_snapshots")
            initial_df = snapshots.withColumn("origin", F.lit("kept"))
        return ParquetTable(
            self.spark,
            f"{self.root}/bronze/snapshots",
            BRONZE_SCHEMA,
            partition_by=["snapshot_date"],
            sort_by=["series_id"],
            initial=initial_df,
            # With small row groups, a series lookup reads 1 MB and a scan buffers few payloads.
            row_group_bytes=1 << 20,
        )

    @cached_property
    def silver(self) -> ParquetTable:
        """The typed series in long format. `snapshot_date` identifies a row's source snapshot."""
        initial_df = None
        if self._start_from:
            series = read_silver(self.spark, self._start_from)
            null_date = F.lit(None).cast("date")
            initial_df = self.with_partition(
                series.withColumn("snapshot_date", null_date)
            )
        return ParquetTable(
            self.spark,
            f"{self.root}/silver/series",
            SILVER_SCHEMA,
            partition_by=["series_kind", *SERIES_PARTITIONS],
            sort_by=["market_id", "obs_date"],
            initial=initial_df,
        )

    @cached_property
    def standing_snapshots(self) -> ParquetTable:
        """The snapshot last applied to each series in silver, by a batch or streaming job."""
        return ParquetTable(
            self.spark,
            f"{self.root}/silver/standing_snapshots",
            "series_id bigint, snapshot_date date, modified_at timestamp_ntz, bucket int",
            partition_by=["bucket"],
            sort_by=["series_id"],
        )

    @cached_property
    def daily_fact(self) -> ParquetTable:
        """The daily exchange-rate fact table, partitioned by year and clustered by month."""
        return self._fact(
            "daily_fx_fact",
            fact_columns.DAILY_FACT_DESCRIPTION,
            fact_columns.DAILY_FACT_COLUMNS,
            cluster_by=["month"],
            sort_by=["market_id", "obs_date"],
        )

    @cached_property
    def monthly_fact(self) -> ParquetTable:
        """The monthly fact table of all four series, partitioned by year."""
        return self._fact(
            "monthly_macro_fact",
            fact_columns.MONTHLY_FACT_DESCRIPTION,
            fact_columns.MONTHLY_FACT_COLUMNS,
            cluster_by=[],
            sort_by=["market_id", "month_start", "seq"],
        )

    @property
    def facts(self) -> list[ParquetTable]:
        """The daily and monthly fact tables."""
        return [self.daily_fact, self.monthly_fact]

    @cached_property
    def buckets(self) -> int:
        """The number of market buckets in silver and staging, as persisted in the lake."""
        registry_path = f"{self._start_from}/series_registry.parquet"
        if self._start_from and files.exists(self.spark, registry_path):
            return self.size_for(
                read_table(self.spark, self._start_from, "series_registry")
            )
        return self.size_for(None)

    def size_for(self, registry: DataFrame | None) -> int:
        """Return the bucket count. A new lake persists it, sized from `registry` by default."""
        marker_path = f"{self.root}/silver/_BUCKETS"
        if stored_buckets := files.read_marker(self.spark, marker_path):
            if self._wanted_buckets not in (None, int(stored_buckets)):
                raise ValueError(
                    f"The lake at {self.root} already has {stored_buckets} buckets."
                )
            return int(stored_buckets)
        buckets = self._wanted_buckets
        if buckets is None and registry is not None:
            market_count = registry.select("market_id").distinct().count()
            buckets = math.ceil(market_count / MARKETS_PER_BUCKET)
        files.write_marker(self.spark, marker_path, str(buckets or 1))
        return buckets or 1

    def bucket(self) -> Column:
        """Return the hash bucket of each row's `market_id`."""
        return F.pmod(F.xxhash64("market_id"), self.buckets).cast("int").alias("bucket")

    def with_partition(self, rows: DataFrame) -> DataFrame:
        """Add partition columns to long-format rows. Monthly kinds always use quarter 1."""
        is_monthly = F.col("series_kind").isin(MONTHLY_KIND_NAMES)
        quarter = F.when(is_monthly, 1).otherwise(F.quarter("obs_date"))
        partition_cols = {
            "bucket": self.bucket(),
            "year": F.year("obs_date"),
            "quarter": quarter,
        }
        return rows.withColumns(partition_cols)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the unpartitioned table `name` with `rows` and read it back."""
        path = f"{self.root}/{name}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def report_path(self, name: str) -> str:
        """Return the directory of the named report."""
        return f"{self.root}/reports/{name}"

    def write_report(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a job's report and read it back."""
        return self.save(f"reports/{name}", rows)

    def write_counts(self, name: str, counts: Mapping[str, int]) -> None:
        """Log a job's counts and write them as a single-row report."""
        _log.info("%s: %s", name, dict(counts))
        columns = [
            F.lit(count).cast("long").alias(label) for label, count in counts.items()
        ]
        self.write_report(name, self.spark.range(1, numPartitions=1).select(columns))

    def read_report(self, name: str) -> DataFrame:
        """Read the latest version of the named report."""
        return self.spark.read.parquet(self.report_path(name))

    def _fact(
        self,
        name: str,
        description: str,
        columns: Mapping[str, tuple[str, str]],
        cluster_by: list[str],
        sort_by: list[str],
    ) -> ParquetTable:
        comments = {column: comment for column, (_, comment) in columns.items()}
        return ParquetTable(
            self.spark,
            f"{self.root}/gold/{name}",
            ", ".join(
                f"{column} {type_name}" for column, (type_name, _) in columns.items()
            ),
            partition_by=["year"],
            cluster_by=cluster_by,
            sort_by=sort_by,
            published=True,
            sql_name=CatalogTable(
                self.database, name, description, comments, partition_by=["year"]
            ),
        )
