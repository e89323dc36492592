"""Tests for SQL and analysis read consistency while staging and fact tables are replaced."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from macroseries.kinds import FX, KINDS
from macroseries.plans.analysis.latest import current_fx
from macroseries.plans.gold.dictionary import describe_table, publish_gold_catalog
from macroseries.plans.gold.quality import publish_facts
from macroseries.plans.refresh.full import republish
from macroseries.plans.silver.loading import reload_staging
from macroseries.sources.tables import ParquetTable
from tests.support import (
    LONG_SCHEMA,
    assert_matches_sql,
    assert_published_from_silver,
    make_df,
    tuples,
)


def store_silver(lake, *years):
    rows = [
        (1, kind.name, date(year, 1, 1), 5.0, None) for kind in KINDS for year in years
    ]
    series_df = make_df(lake.spark, rows, f"{LONG_SCHEMA}, snapshot_date date")
    lake.silver.overwrite(lake.with_partition(series_df))


def inject_write_failure(lake, monkeypatch):
    original_writer = ParquetTable._writer
    fail_expr = F.assert_true(
        F.rand() > 2 * F.rand() + 1, "made-up disk fault"
    ).isNull()
    with monkeypatch.context() as patch:
        patch.setattr(
            ParquetTable,
            "_writer",
            lambda self, df: original_writer(self, df.where(fail_expr)),
        )
        with pytest.raises(Exception, match="disk fault"):
            reload_staging(lake)
        with pytest.raises(Exception, match="disk fault"):
            publish_facts(lake, lake.silver.read())


def test_reads_return_previous_rows_after_failed_write(spark, lake, monkeypatch):
    def collect_visible_rows():
        tables = [*lake.facts, *map(lake.staging.table, KINDS)]
        catalog_dfs = [spark.sql(f"SELECT * FROM {table.sql_name}") for table in tables]
        path_dfs = [
            current_fx(spark, lake.staging.path),
            *(table.read() for table in tables),
        ]
        return list(map(tuples, catalog_dfs + path_dfs))

    for years in [(2022, 2023), (2023, 2024)]:
        store_silver(lake, *years)
        republish(lake)
        assert_published_from_silver(lake)
        before = collect_visible_rows()
        store_silver(lake, 2030)
        inject_write_failure(lake, monkeypatch)
        assert all(before) and collect_visible_rows() == before


def test_reads_raise_after_failed_initial_write(spark, lake, monkeypatch):
    store_silver(lake, 2024)
    inject_write_failure(lake, monkeypatch)
    for table in [*lake.facts, lake.staging.table(FX)]:
        assert not spark.catalog.tableExists(str(table.sql_name))
        with pytest.raises(FileNotFoundError):
            table.read_by_name()
    with pytest.raises(FileNotFoundError):
        current_fx(spark, lake.staging.path)


def test_read_reregisters_table_missing_from_catalog(spark, lake):
    store_silver(lake, 2024)
    assert reload_staging(lake) == dict.fromkeys(
        (kind.staging_table for kind in KINDS), 1
    )
    spark.sql(f"DROP TABLE {lake.database.name}.stg_fx")
    assert tuples(lake.staging.read(FX)) == [(1, date(2024, 1, 1), 5.0)]


def test_rebuild_preserves_descriptions(spark, lake):
    dictionaries = []
    for years in [(2022, 2023), ()]:
        store_silver(lake, *years)
        publish_facts(lake, lake.silver.read())
        dictionaries.append(
            tuples(describe_table(spark, f"{lake.database.name}.daily_fx_fact"))
        )
    before, after = dictionaries
    assert [row[:6] for row in before] == [row[:6] for row in after]
    assert {row[6] for row in before} == {2}
    assert {row[6:] for row in after} == {(0, 0)}


def test_data_dictionary_matches_published_fact_tables(spark, lake, awkward_dir):
    dictionary = publish_gold_catalog(spark, awkward_dir, database="macro").toPandas()
    assert len(dictionary) == 31
    assert list(dictionary.column_name[dictionary.partitioned]) == ["year", "year"]
    assert dictionary.table_description.nunique() == 2
    assert dictionary.column_description.str.len().min() > 5
    for fact in lake.facts:
        name = fact.sql_name.table
        fact_df = spark.sql(
            f"SELECT {', '.join(fact.sql_name.columns)} FROM macro.{name}"
        )
        assert_matches_sql(fact_df, name, awkward_dir)
        entries = dictionary[dictionary.table_name == name]
        fact_pdf = fact_df.toPandas()
        assert dict(zip(entries.column_name, entries.type_name)) == dict(fact_df.dtypes)
        assert (
            dict(zip(entries.column_name, entries.non_null))
            == fact_pdf.count().to_dict()
        )
        assert set(entries.row_count) == {len(fact_pdf)}
