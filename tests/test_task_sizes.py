"""Tests that task count, not task size, grows with the input. All data is synthetic."""

from datetime import date, datetime

import pytest

from macroseries.operators.evaluation import TASK_ROWS_SETTING
from macroseries.plans.analysis import ledger
from macroseries.plans.bronze import trees
from macroseries.plans.bronze.snapshots import get_latest_snapshots
from macroseries.plans.feed.revisions import versions
from macroseries.plans.silver.staleness import find_stale_quote_runs
from macroseries.sources.snapshot_files import with_payloads, write_files
from macroseries.sources.workspace import checkpoint
from tests.support import (
    LONG_SCHEMA,
    SERIES_SCHEMA,
    make_df,
    make_registry,
    settings,
    tuples,
)

TASK_ROWS = 500
DAY = date(2024, 1, 2)


@pytest.fixture
def tasks(spark):
    """Limit tasks to `TASK_ROWS` rows and yield a task count greater than the core count."""
    with settings(spark, {TASK_ROWS_SETTING: TASK_ROWS}):
        yield 3 * spark.sparkContext.defaultParallelism


def test_ledger_factor_computation_bounds_task_size(spark, tasks, monkeypatch):
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(ledger, "checkpoint", checkpoint_spy)
    silver_df = make_df(
        spark, [(n, "fx", DAY, 4.0) for n in range(tasks * TASK_ROWS)], LONG_SCHEMA
    )
    payments_df = make_df(
        spark, [(1, DAY, 10.0)] * 2, "market_id bigint, paid_on date, amount double"
    )
    assert (
        tuples(ledger.with_restated_amounts(payments_df, silver_df), "foreign_amount")
        == [(2.5,)] * 2
    )
    assert checkpointed_dfs[0].rdd.getNumPartitions() >= tasks


def test_file_reading_and_decoding_bound_task_size(
    spark, tasks, lake, tmp_path, monkeypatch
):
    partition_counts = []

    def with_payloads_spy(files_df, root):
        partition_counts.append(files_df.rdd.getNumPartitions())
        return with_payloads(files_df, root)

    monkeypatch.setattr(trees, "with_payloads", with_payloads_spy)
    ids = range(2 * tasks)
    root = str(tmp_path / "tree")
    rows = [
        (f"bronze/fx_{n}/fx_{n}_{DAY}.json", n, DAY, datetime(2024, 1, 2), "[]")
        for n in ids
    ]
    write_files(make_df(spark, rows, "bronze_snapshots"), root)
    trees.import_tree(lake, root, make_registry(spark, "fx", ids))
    latest_df = get_latest_snapshots(lake.bronze.read())
    assert tuples(latest_df, "series_id", "payload") == [(n, "[]") for n in ids]
    assert partition_counts == [tasks]
    assert latest_df.rdd.getNumPartitions() == tasks


def test_stale_quote_detection_bounds_task_size(spark, tasks):
    markets = range(tasks * TASK_ROWS // 5)
    quotes = [
        (market, date(2024, 1, day), 5.0) for market in markets for day in range(1, 6)
    ]
    stale_runs_df = find_stale_quote_runs(make_df(spark, quotes, SERIES_SCHEMA))
    assert stale_runs_df.rdd.getNumPartitions() == tasks
    assert tuples(stale_runs_df, "market_id", "quotes") == [
        (market, 5) for market in markets
    ]


def test_version_history_bounds_task_size(spark, tasks):
    ids = range(tasks * TASK_ROWS)
    records = [(n, n // 2, datetime(2024, 1, 3, n % 2), "02/01/2024", "5") for n in ids]
    history_df = versions(make_df(spark, records, "observation_feed"))
    assert history_df.rdd.getNumPartitions() == tasks
    assert tuples(history_df, "series_id", "deliveries") == [
        (n // 2, 2) for n in ids[::2]
    ]
