"""Tests that incremental updates read and rewrite only the affected partitions.

To verify partition pruning, files that a job should skip are made unreadable while it runs.
"""

from datetime import date, datetime, time, timedelta

import pytest

from macroseries.kinds import FX
from macroseries.plans.gold.incremental import apply_feed_updates
from macroseries.plans.refresh.full import republish
from macroseries.plans.silver.upsert import merge_observations
from macroseries.streaming.feed import CleanFeed, MonthlyTotals
from macroseries.streaming.snapshots import SnapshotRefresh
from macroseries.streaming.ticks import DailyRegime, QuoteSessions, StressAlerts
from tests.awkward import payload, weekdays
from tests.support import (
    LONG_SCHEMA,
    SERIES_SCHEMA,
    assert_published_from_silver,
    data_files,
    make_df,
    make_registry,
    count_rows_in_files,
    tuples,
    unreadable,
)

MARKETS = range(8)
DAYS = weekdays(date(2023, 7, 3), 385)
DAYS_OF_2024 = sum(day.year == 2024 for day in DAYS)
TICK_DAYS = weekdays(date(2024, 11, 4), 25)


def written_since(before, folder):
    return count_rows_in_files(folder, data_files(folder) - before)


def make_feed(spark, *records, first_id=0):
    rows = [
        (
            n,
            series_id,
            datetime(2025, 1, 1) + timedelta(seconds=n),
            f"{day:%d/%m/%Y}",
            str(value),
        )
        for n, (series_id, day, value) in enumerate(records, first_id)
    ]
    return make_df(spark, rows, "observation_feed")


def ticks(spark, *quotes):
    rows = [
        (
            hash((market, day.toordinal(), hour)),
            market,
            datetime.combine(day, time(hour)),
            price,
        )
        for market, day, hour, price in quotes
    ]
    return make_df(spark, rows, "fx_ticks")


@pytest.fixture
def tick_history(spark):
    return ticks(
        spark, *((market, day, 9, 5.0) for market in MARKETS for day in TICK_DAYS)
    )


def test_new_quote_rewrites_one_bucket_quarter_and_one_fact_year(spark, lake):
    history = [
        (m, "fx", day, 5 + n % 7 / 10) for m in MARKETS for n, day in enumerate(DAYS)
    ]
    merge_observations(lake, make_df(spark, history, LONG_SCHEMA))
    republish(lake)
    table_dirs = [
        table.folder()
        for table in (lake.silver, lake.staging.table(FX), lake.daily_fact)
    ]
    files_before = list(map(data_files, table_dirs))
    (bucket,) = spark.range(3, 4).toDF("market_id").select(lake.bucket()).first()
    quarter_partition = f"bucket={bucket}/year=2024/quarter=4"
    with (
        unreadable(table_dirs[0], quarter_partition),
        unreadable(table_dirs[1], quarter_partition),
        unreadable(table_dirs[2], "year=2024"),
    ):
        quote_df = make_feed(spark, (3, date(2024, 12, 23), 9))
        apply_feed_updates(lake, quote_df, make_registry(spark, "fx", MARKETS))
    silver_count, staging_count, fact_count = map(
        written_since, files_before, table_dirs
    )
    assert 60 <= silver_count == staging_count <= 4 * 60
    assert fact_count == len(MARKETS) * DAYS_OF_2024 + 1
    assert_published_from_silver(lake)


def test_snapshot_with_new_day_rewrites_one_fact_year(spark, lake):
    def make_snapshot_df(days):
        body = payload(*((f"{day:%d/%m/%Y}", "5") for day in days))
        row = ("key", 1, days[-1], datetime.combine(days[-1], time()), body)
        return make_df(spark, [row], "bronze_snapshots")

    job = SnapshotRefresh(lake, make_registry(spark, "fx", [1]))
    job.apply(make_snapshot_df(DAYS[:-1]), 0)
    files_before = data_files(lake.daily_fact.path)
    job.apply(make_snapshot_df(DAYS), 1)
    assert written_since(files_before, lake.daily_fact.path) == DAYS_OF_2024


def test_feed_record_writes_one_row_and_one_month_of_totals(spark, lake):
    job = MonthlyTotals(lake)
    job.apply(
        make_feed(
            spark, *((series_id, day, 5) for series_id in MARKETS for day in DAYS)
        ),
        0,
    )
    files_before = data_files(job.folder)
    with unreadable(job.folder, "month_start=2024-12-01"):
        job.apply(make_feed(spark, (3, DAYS[-1], 20), first_id=10_000), 1)
    assert written_since(files_before, job.folder) == 1 + len(MARKETS)
    assert tuples(job.result().filter("mean_value <> 5"), "series_id", "sum_value") == [
        (3, 90)
    ]


def test_compaction_keeps_only_latest_records(spark, lake):
    job = CleanFeed(lake)
    job.compact_every = 3
    for batch_id in range(3):
        assert job.observations.read().count() == batch_id
        job.apply(make_feed(spark, (1, DAYS[0], batch_id), first_id=batch_id), batch_id)
    assert (
        tuples(job.observations.read(), "value")
        == tuples(job.result(), "value")
        == [(2,)]
    )


def test_late_tick_rewrites_two_days_of_closes(spark, lake, tick_history):
    job = DailyRegime(lake)
    job.apply(tick_history, 0)
    files_before = data_files(job.folder)
    with unreadable(job.folder, *map(str, TICK_DAYS[-10:])):
        job.apply(ticks(spark, (3, TICK_DAYS[-5], 10, 4.0)), 1)
    assert written_since(files_before, job.folder) == 2 * len(MARKETS)
    assert tuples(job.result().filter("stress_flag = 1"), "change_pct") == [
        (-20,),
        (25,),
    ]


def test_late_tick_rewrites_one_day_of_sessions(spark, lake, tick_history):
    job = QuoteSessions(lake)
    job.apply(tick_history, 0)
    files_before = data_files(job.sessions.path)
    with unreadable(job.folder, *map(str, TICK_DAYS[3:])):
        job.apply(ticks(spark, (3, TICK_DAYS[3], 10, 4.0)), 1)
    assert written_since(files_before, job.sessions.path) == len(MARKETS)
    assert tuples(job.result().filter("ticks = 2"), "market_id", "low_price") == [
        (3, 4.0)
    ]


def test_alerts_reload_close_history_only_for_very_late_ticks(spark, lake):
    closes = [(1, day, 5.0 if day.year == 2024 else 2.0) for day in DAYS]
    job = StressAlerts(lake, lake.save("closes", make_df(spark, closes, SERIES_SCHEMA)))
    job.apply(ticks(spark, (1, DAYS[-2], 9, 5.0)), 0)
    with unreadable(f"{lake.root}/closes"):
        job.apply(ticks(spark, (1, DAYS[-1], 9, 6.0), (1, DAYS[-5], 9, 6.0)), 1)
    job.apply(ticks(spark, (1, DAYS[9], 9, 6.0)), 2)
    assert tuples(job.result(), "base_quote") == [(2.0,), (5.0,), (5.0,)]
