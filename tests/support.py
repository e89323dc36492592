"""Helpers for building small input tables and comparing results with their reference SQL."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from macroseries import catalog
from macroseries.kinds import FX, KINDS
from macroseries.plans.gold.daily import with_daily_measures
from macroseries.plans.gold.monthly import build_monthly_fact
from macroseries.plans.silver.loading import staged_rows
from macroseries.sources.inputs import SCHEMAS, filter_by_kind
from macroseries.sources.lake import BRONZE_SCHEMA, Lake

SERIES_SCHEMA = "market_id bigint, obs_date date, value double"
LONG_SCHEMA = "market_id bigint, series_kind string, obs_date date, value double"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedInterrupt(BaseException):
    """Simulates the process being killed in the middle of a job."""


def interrupt(*_: object) -> None:
    raise SimulatedInterrupt


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`; `schema` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_inputs(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_registry(spark: SparkSession, kind: str, ids: Iterable[int]) -> DataFrame:
    """Create a registry of `kind` series with a one-year lookback and market_id = series_id."""
    rows = [(n, n, kind, f"{kind}_{n}", 1, None, None) for n in ids]
    return make_df(spark, rows, "series_registry")


def store_snapshots(lake: Lake, payloads: Mapping[int, str]) -> None:
    """Overwrite the lake's bronze table with one snapshot per series."""
    modified_at = datetime(2025, 1, 10, 19)
    rows = [
        (str(n), n, modified_at.date(), modified_at, payload, "kept")
        for n, payload in payloads.items()
    ]
    lake.bronze.overwrite(make_df(lake.spark, rows, BRONZE_SCHEMA))


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = rows.select(*columns) if columns else rows
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and float summation error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual_sorted = actual.sort_by(sort_keys)
    expected_sorted = expected.sort_by(sort_keys)
    for field in actual.schema:
        tolerance = {"rtol": 1e-10, "atol": 1e-10}
        pd.testing.assert_series_equal(
            actual_sorted[field.name].to_pandas(integer_object_nulls=True),
            expected_sorted[field.name].to_pandas(integer_object_nulls=True),
            obj=field.name,
            **(
                tolerance if pa.types.is_floating(field.type) else {"check_exact": True}
            ),
        )


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    assert_same_rows(result_df.toArrow(), query_duckdb(data_dir, catalog.sql(job_name)))


def assert_published_from_silver(lake: Lake) -> None:
    """Assert that the staging and fact tables, read by SQL name, match a rebuild from silver."""
    silver_df = lake.silver.read()
    for table, rebuilt_df in [
        (lake.daily_fact, with_daily_measures(filter_by_kind(silver_df, FX))),
        (lake.monthly_fact, build_monthly_fact(silver_df)),
        *((lake.staging.table(kind), staged_rows(silver_df, kind)) for kind in KINDS),
    ]:
        published_df = lake.spark.table(str(table.sql_name))
        assert_same_rows(
            published_df.toArrow(), rebuilt_df.select(published_df.columns).toArrow()
        )


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def data_files(table_path: str) -> set[str]:
    """Return the relative paths of a table's Parquet files. Rewritten files get new names."""
    root = local_path(table_path)
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def count_rows_in_files(folder: str, file_names: Iterable[str]) -> int:
    """Count the rows in the given subset of a directory's `data_files`."""
    return sum(
        pq.read_metadata(local_path(folder) / name).num_rows for name in file_names
    )


@contextmanager
def unreadable(folder: str, *spared: str) -> Iterator[None]:
    """Temporarily corrupt data files so reads fail, skipping paths with a `spared` substring."""
    file_names = [
        name for name in data_files(folder) if not any(part in name for part in spared)
    ]
    original_contents = {
        path: path.read_bytes() for path in map(local_path(folder).joinpath, file_names)
    }
    assert original_contents
    for path in original_contents:
        # Simulate file corruption.
        path.write_bytes(b"damaged")
    try:
        yield
    finally:
        for path, content in original_contents.items():
            assert path.exists()
            path.write_bytes(content)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
