"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date, datetime

import pytest

from macroseries import catalog
from macroseries.kinds import FX
from macroseries.operators.evaluation import spread
from macroseries.operators.skew import BROADCAST_ROWS_SETTING
from macroseries.plans.bronze.snapshots import decode_latest_snapshots
from macroseries.plans.gold.daily import with_daily_measures
from macroseries.plans.gold.monthly import build_monthly_fact
from macroseries.plans.silver.loading import reload_staging
from macroseries.plans.silver.upsert import merge_observations
from macroseries.sources.inputs import read_series, read_silver
from macroseries.sources.lake import BRONZE_SCHEMA
from macroseries.sources.tables import ParquetTable
from tests.support import (
    LONG_SCHEMA,
    make_df,
    physical_plan,
    make_registry,
    settings,
    tuples,
)

JOBS_BY_SHUFFLE_COUNT = {
    0: ["request_plan"],
    1: [
        *[
            "bad_print_screen",
            "band_breakouts",
            "cadence_range",
            "current_fx",
            "current_rate",
        ],
        *[
            "describe_series",
            "ewma_volatility",
            "fill_calendar",
            "fx_stress_days",
            "long_gaps",
        ],
        *[
            "moving_average_strict",
            "moving_average_trend",
            "rate_cycles",
            "regime_outlook",
        ],
        *[
            "stress_episodes",
            "tick_rolling_metrics",
            "top_gaps",
            "missing_trading_days",
        ],
        *["frozen_quotes", "series_freshness", "unsupported_closes"],
    ],
    2: [
        *["fx_pass_through", "inflation_peaks", "last_fx_months"],
        *["pass_through_regression", "period_rollup", "rate_activity_correlation"],
        *["rate_trajectory", "real_rate_12m", "real_return_index", "recent_inflation"],
        *[
            "revision_summary",
            "seasonal_adjustment",
            "seasonal_profile",
            "silver_quality_checks",
        ],
        *["annualised_real_rate", "realized_volatility"],
    ],
    3: ["bloc_stress_breadth"],
}


def count(node_pattern, plan):
    return len(re.findall(rf"\b{node_pattern}\b", plan))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [(name, n) for n, names in JOBS_BY_SHUFFLE_COUNT.items() for name in names],
)
def test_reports_have_expected_shuffle_count_and_run_in_jvm(
    spark, sample_dir, name, shuffles
):
    plan = physical_plan(catalog.jobs()[name](spark, sample_dir))
    assert count("Exchange", plan) == shuffles
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Arrow|Pandas", plan
    )


def test_daily_fact_uses_one_shuffle_one_sort_and_one_window(spark, sample_dir):
    plan = physical_plan(with_daily_measures(read_series(spark, sample_dir, FX)))
    assert [count(node, plan) for node in ("Exchange", "Sort", "Window")] == [1, 1, 1]


def test_monthly_fact_uses_no_joins(spark, sample_dir):
    plan = physical_plan(build_monthly_fact(read_silver(spark, sample_dir)))
    assert [count(node, plan) for node in ("Exchange", r"\w+Join", "Window")] == [
        2,
        0,
        1,
    ]


def test_staging_loads_from_silver_without_shuffle(spark, lake, monkeypatch):
    rows = [
        (market, "fx", date(2024, month, 2), 5.0)
        for market in range(4)
        for month in (1, 7)
    ]
    merge_observations(lake, make_df(spark, rows, LONG_SCHEMA))
    plans, original_writer = [], ParquetTable._writer

    def writer_spy(table, df):
        plans.append(physical_plan(df))
        return original_writer(table, df)

    monkeypatch.setattr(ParquetTable, "_writer", writer_spy)
    reload_staging(lake)
    assert [count("Exchange", plan) for plan in plans] == [0] * 4
    assert tuples(lake.staging.read_long()) == rows


def test_spread_repartitions_only_skewed_input(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(100 * cores, numPartitions=cores)
    assert count("Exchange", physical_plan(spread(balanced_df))) == 0
    assert count("Exchange", physical_plan(spread(balanced_df.where("id < 100")))) == (
        cores > 2
    )


def test_payloads_and_feed_strings_are_parsed_once(spark, sample_dir):
    jobs = catalog.jobs()
    assert (
        count(
            "from_json", physical_plan(jobs["layer_reconciliation"](spark, sample_dir))
        )
        == 1
    )
    assert (
        count(
            "regexp_replace", physical_plan(jobs["revision_summary"](spark, sample_dir))
        )
        == 1
    )


def test_latest_snapshot_selection_prunes_payload_column(spark, sample_dir):
    plan = physical_plan(catalog.jobs()["snapshot_status"](spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*payload", plan)) == 1


@pytest.mark.parametrize("broadcast_rows", [0, 1, 1000])
def test_payload_scans_prune_partitions_and_shuffle_at_most_once(
    spark, lake, broadcast_rows
):
    last_days = {0: 2, 1: 9, 2: 9, 7: 5}
    bronze_rows = [
        (
            f"{series}/{day}",
            series,
            date(2025, 1, day),
            datetime(2025, 1, day),
            "[]",
            "kept",
        )
        for series, last_day in last_days.items()
        for day in range(1, last_day + 1)
    ]
    lake.bronze.overwrite(make_df(spark, bronze_rows, BRONZE_SCHEMA))
    conf = {
        BROADCAST_ROWS_SETTING: broadcast_rows,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf):
        latest_df = decode_latest_snapshots(
            make_registry(spark, "fx", range(4)), lake.bronze.read()
        )
        plan = latest_df._jdf.queryExecution().executedPlan().initialPlan()
        partition_counts, exchange_sort_counts = zip(*payload_scans(plan))
        assert sum(partition_counts) == 2
        assert max(exchange_sort_counts) <= 1
        assert tuples(latest_df, "series_id", "snapshot_date") == [
            *((series, date(2025, 1, last_days[series])) for series in range(3)),
            (3, None),
        ]


def payload_scans(node, exchange_sort_count=0):
    """Yield (partitions read, number of ancestor exchanges and sorts) for each payload scan."""
    exchange_sort_count += node.nodeName() in ("Exchange", "BroadcastExchange", "Sort")
    children = [node.children().apply(n) for n in range(node.children().size())]
    if not children and "payload" in node.schema().fieldNames():
        yield node.selectedPartitions().partitionCount(), exchange_sort_count
    for child in children:
        yield from payload_scans(child, exchange_sort_count)
