"""Tests for Parquet tables, the lake layout and working directories."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from macroseries.operators.skew import KeyFilter
from macroseries.sources.lake import MARKETS_PER_BUCKET, Lake
from macroseries.sources.snapshot_files import list_files, with_payloads, write_files
from macroseries.sources.tables import ParquetTable
from macroseries.sources.workspace import new_run_folder, shared_folder
from tests.support import SimulatedInterrupt, data_files, make_df, interrupt, tuples

SCHEMA = "key bigint, value string, part int"
FILE_SCHEMA = "object_key string, modified_at timestamp_ntz, payload string"
INITIAL_ROWS = [(1, "a", 1), (2, "b", 2), (3, "c", 2), (4, "d", 3)]


@pytest.fixture
def table(spark, tmp_path):
    parquet_table = ParquetTable(
        spark, str(tmp_path / "table"), SCHEMA, ["part"], sort_by=["key"]
    )
    parquet_table.overwrite(make_df(spark, INITIAL_ROWS, SCHEMA))
    return parquet_table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    before = data_files(table.folder())
    table.upsert(make_df(spark, [(2, "B", 2), (9, "new", 7)], SCHEMA), ["key"])
    assert tuples(table.read()) == [
        INITIAL_ROWS[0],
        (2, "B", 2),
        *INITIAL_ROWS[2:],
        (9, "new", 7),
    ]
    changed_files = before ^ data_files(table.folder())
    assert {name.split("/")[0] for name in changed_files} == {"part=2", "part=7"}


def test_rewrite_clears_partitions_with_no_remaining_rows(spark, table):
    table.rewrite(["part=1", "part=2"], lambda df: df.filter("key = 3"))
    assert tuples(table.read()) == INITIAL_ROWS[2:]
    table.rewrite(["part=2", "part=3"], lambda df: df.limit(0))
    assert tuples(table.read()) == tuples(spark.read.parquet(table.folder())) == []


def test_interrupted_partition_swap_loses_no_data(spark, table, monkeypatch):
    def wipe_one_partition(self, df, mode):
        spark.range(0).write.parquet(f"{table.folder()}/part=2", mode="overwrite")
        interrupt()

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(ParquetTable, "_publish", wipe_one_partition)
        table.upsert(make_df(spark, [(2, "B", 2)], SCHEMA), ["key"])
    expected = [INITIAL_ROWS[0], (2, "B", 2), *INITIAL_ROWS[2:]]
    files_at_failure = data_files(table.path)
    assert tuples(table.read()) == expected
    assert data_files(table.path) == files_at_failure
    table.upsert(make_df(spark, INITIAL_ROWS[:1], SCHEMA), ["key"])
    assert tuples(spark.read.parquet(table.folder())) == expected


def test_read_concurrent_with_two_upserts_returns_all_rows(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(ParquetTable, "_publish", interrupt)
        table.upsert(make_df(spark, [(1, "A", 1)], SCHEMA), ["key"])
    pending_updates = [(2, "B", 2), (4, "D", 3)]

    class SlowReader(ParquetTable):
        def _scan(self, root, partitions):
            while pending_updates:
                table.upsert(make_df(spark, [pending_updates.pop()], SCHEMA), ["key"])
            return super()._scan(root, partitions)

    reader_df = SlowReader(spark, table.path, SCHEMA, ["part"]).read()
    assert (
        tuples(reader_df)
        == tuples(table.read())
        == [(1, "A", 1), (2, "B", 2), INITIAL_ROWS[2], (4, "D", 3)]
    )


def test_replace_rewrites_only_changed_partitions(spark, table):
    before = data_files(table.folder())
    keys_df = make_df(spark, [(1,), (2,), (4,)], "key bigint")
    table.replace(
        KeyFilter(keys_df), make_df(spark, [INITIAL_ROWS[0], (2, None, 2)], SCHEMA)
    )
    assert tuples(table.read()) == [INITIAL_ROWS[0], (2, None, 2), INITIAL_ROWS[2]]
    assert {name[:6] for name in before & data_files(table.folder())} == {"part=1"}


def test_replace_across_all_partitions_writes_once_and_bounds_file_count(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(
        spark, str(tmp_path / "table"), SCHEMA, ["part"], sort_by=["key"]
    )
    values = dict.fromkeys(range(5), "old")

    def make_rows(keys):
        return [(key, values[key], part) for key in keys for part in (1, 2)]

    table.overwrite(make_df(spark, make_rows(values), SCHEMA))
    monkeypatch.setattr(
        ParquetTable, "_publish", lambda *_: pytest.fail("Written twice.")
    )
    for key in range(4):
        values[key] = "new"
        table.replace(
            KeyFilter(make_df(spark, [(key,)], "key bigint")),
            make_df(spark, make_rows([key]), SCHEMA),
        )
        assert tuples(table.read()) == make_rows(values)
    assert len(data_files(table.folder())) == 2


def test_interrupted_replace_across_all_partitions_keeps_previous_rows(
    spark, table, monkeypatch
):
    updates_df = make_df(
        spark, [(key, "new", part) for key, _, part in INITIAL_ROWS], SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(ParquetTable, "_mark_complete", interrupt)
        table.replace(KeyFilter(updates_df.select("key")), updates_df)
    assert tuples(table.read()) == INITIAL_ROWS


def test_rewrite_with_failing_transform_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="out of disk"):
        table.rewrite(
            ["part=2"], lambda df: df.filter("raise_error('out of disk') IS NULL")
        )
    assert tuples(table.read()) == INITIAL_ROWS


def test_read_ignores_uncommitted_initial_write(spark, table, monkeypatch):
    new_table = replace(
        table,
        path=f"{table.path}-new",
        initial=make_df(spark, INITIAL_ROWS[:1], SCHEMA),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(ParquetTable, "_mark_complete", interrupt)
        new_table.upsert(make_df(spark, INITIAL_ROWS[1:], SCHEMA), ["key"])
    assert data_files(new_table.path)
    assert tuples(new_table.read()) == INITIAL_ROWS[:1]


def test_bucket_count_is_persisted_and_immutable(spark, lake):
    assert lake.buckets == Lake(spark, lake.root).buckets == 4
    with pytest.raises(ValueError, match="already has 4 buckets"):
        Lake(spark, lake.root, buckets=5).bucket()


@pytest.mark.parametrize(("markets", "buckets"), [(0, 1), (1, 1), (2.5, 3)])
def test_bucket_count_scales_with_registry_size(spark, tmp_path, markets, buckets):
    registry = spark.range(int(markets * MARKETS_PER_BUCKET)).toDF("market_id")
    assert Lake(spark, str(tmp_path)).size_for(registry) == buckets
    assert Lake(spark, str(tmp_path)).buckets == buckets


def test_snapshot_payloads_round_trip_byte_for_byte(spark, tmp_path):
    root = tmp_path / "with space"
    monday = datetime(2025, 1, 6)
    tuesday = datetime(2025, 1, 7)
    indented_json = '[\n  {"note": "é"}\n]'
    rows = [
        ("_top", monday, ""),
        ("a/b/c/d.gz", monday, indented_json),
        ("z/1", monday, "{}"),
    ]
    assert write_files(make_df(spark, rows, FILE_SCHEMA), str(root)) == 3
    updated_rows = [("z/1", tuesday.replace(microsecond=9), "[1]")]
    write_files(make_df(spark, updated_rows, FILE_SCHEMA), str(root))
    files_df = with_payloads(list_files(spark, str(root)), str(root))
    assert tuples(files_df) == [*rows[:2], ("z/1", tuesday, "[1]")]
    assert (root / rows[1][0]).read_bytes() == rows[1][2].encode()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    traversal_df = make_df(
        spark, [("../outside", datetime(2025, 1, 6), "[]")], FILE_SCHEMA
    )
    with pytest.raises(Exception, match="no plain path"):
        write_files(traversal_df, str(tmp_path / "tree"))
    assert not (tmp_path / "outside").exists()


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    folders = {Path(new_run_folder(spark, "job")) for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for folder in folders
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
