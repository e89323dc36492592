"""Input table schemas and readers. Each is a `<table>.parquet` file or directory in `data_dir`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import KINDS, SeriesKind
from macroseries.sources import files
from macroseries.sources.tables import ParquetTable

SCHEMAS = {
    "markets": "market_id bigint, market_name string, bloc_id bigint, calendar_code string",
    "holidays": "calendar_code string, holiday_date date, holiday_name string",
    "series_registry": (
        "series_id bigint, market_id bigint, series_kind string, series_code string,"
        " lookback_years int, source_url string, title string"
    ),
    "api_responses": (
        "response_id bigint, series_id bigint, run_at timestamp_ntz, requested_at timestamp_ntz,"
        " http_status int, wait_ms int, body string"
    ),
    "bronze_snapshots": (
        "object_key string, series_id bigint, snapshot_date date, modified_at timestamp_ntz,"
        " payload string"
    ),
    "observation_feed": (
        "record_id bigint, series_id bigint, fetched_at timestamp_ntz, raw_date string,"
        " raw_value string"
    ),
    "fx_ticks": "tick_id bigint, market_id bigint, quoted_at timestamp_ntz, price double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    **{
        kind.silver_table: f"market_id bigint, obs_date date, {kind.value_column} double"
        for kind in KINDS
    },
}

# Partition columns within each series kind in the lake's silver and staging tables.
SERIES_PARTITIONS = ["bucket", "year", "quarter"]
SERIES_PARTITION_SCHEMA = ", ".join(f"{name} int" for name in SERIES_PARTITIONS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_series(spark: SparkSession, data_dir: str, kind: SeriesKind) -> DataFrame:
    """Read the silver series of one kind as `market_id`, `obs_date`, `value`.

    `data_dir` can also be a lake's staging directory, so analyses can run on a refreshed lake.
    """
    staging = staging_table(spark, data_dir, kind)
    is_staging = files.exists(spark, staging.path)
    df = (
        staging.read() if is_staging else read_table(spark, data_dir, kind.silver_table)
    )
    return df.select("market_id", "obs_date", F.col(kind.value_column).alias("value"))


def staging_table(
    spark: SparkSession, staging_dir: str, kind: SeriesKind
) -> ParquetTable:
    """Return the table for `kind` in a lake's staging directory."""
    return ParquetTable(
        spark,
        f"{staging_dir}/{kind.staging_table}",
        f"{SCHEMAS[kind.silver_table]}, {SERIES_PARTITION_SCHEMA}",
        partition_by=SERIES_PARTITIONS,
        sort_by=["market_id", "obs_date"],
        published=True,
    )


def read_silver(spark: SparkSession, data_dir: str, *kinds: SeriesKind) -> DataFrame:
    """Read the silver series of the given kinds (all four by default) in long format."""
    return union_series_kinds(
        {kind: read_series(spark, data_dir, kind) for kind in kinds or KINDS}
    )


def union_series_kinds(series_by_kind: dict[SeriesKind, DataFrame]) -> DataFrame:
    """Union the series into long format: `market_id`, `series_kind`, `obs_date`, `value`."""
    labelled_series = (
        series.select(
            "market_id", F.lit(kind.name).alias("series_kind"), "obs_date", "value"
        )
        for kind, series in series_by_kind.items()
    )
    return reduce(DataFrame.unionByName, labelled_series)


def filter_by_kind(rows: DataFrame, *kinds: SeriesKind) -> DataFrame:
    """Filter long-format or registry rows to the given series kinds."""
    return rows.filter(F.col("series_kind").isin([kind.name for kind in kinds]))
