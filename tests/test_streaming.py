"""Tests for streaming jobs with out-of-order data, replayed batches and interruptions."""

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from macroseries import cli
from macroseries.plans.refresh.full import republish
from macroseries.plans.silver.cleaning import clean
from macroseries.plans.silver.retention import trim_to_lookback
from macroseries.sources.lake import Lake
from macroseries.sources.tables import ParquetTable
from macroseries.streaming.feed import CleanFeed, FeedHealth, MonthlyTotals
from macroseries.streaming.runner import follow
from macroseries.streaming.snapshots import SnapshotRefresh
from macroseries.streaming.ticks import DailyRegime, QuoteSessions, StressAlerts
from tests import awkward
from tests.support import (
    SimulatedInterrupt,
    assert_matches_sql,
    assert_published_from_silver,
    data_files,
    make_df,
    interrupt,
    make_registry,
    store_snapshots,
    tuples,
)

STREAM_TASKS = {
    "stream_clean_feed": CleanFeed,
    "stream_monthly_totals": MonthlyTotals,
    "stream_feed_health": FeedHealth,
    "stream_daily_regime": DailyRegime,
    "stream_stress_alerts": StressAlerts,
    "stream_quote_sessions": QuoteSessions,
    "refresh_on_new_snapshot": SnapshotRefresh,
}


def make_shuffled_batches(spark, source, count=3):
    rows = awkward.generate_tables()[source]
    Random(2).shuffle(rows)
    return [make_df(spark, rows[start::count], source) for start in range(count)]


def ticks(spark, *quotes):
    """Build ticks for one market from (minutes since 2024-12-09 00:00, price) pairs."""
    start = datetime(2024, 12, 9)
    rows = [
        (minute, 1, start + timedelta(minutes=minute), price)
        for minute, price in quotes
    ]
    return make_df(spark, rows, "fx_ticks")


def snapshots(spark, day, payloads):
    """Build snapshots for a day in January 2025 from a mapping of series ID to payload."""
    modified_at = datetime(2025, 1, day)
    rows = [
        (f"{n}/{day}", n, modified_at.date(), modified_at, body)
        for n, body in payloads.items()
    ]
    return make_df(spark, rows, "bronze_snapshots")


@pytest.mark.parametrize("name", STREAM_TASKS)
def test_handles_out_of_order_data_failures_and_replays(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = STREAM_TASKS[name].from_inputs(
        Lake(spark, str(tmp_path), awkward_dir), awkward_dir
    )
    first_batch, second_batch, third_batch = make_shuffled_batches(spark, job.source)
    job.apply(first_batch, 0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(ParquetTable, "_publish", interrupt)
        job.apply(second_batch, 1)
    job.apply(second_batch, 1)
    job.apply(third_batch, 2)
    job.apply(third_batch, 2)
    job.apply(third_batch.limit(0), 3)
    assert_matches_sql(job.result(), name, awkward_dir)


def test_stream_recovers_from_failure_after_write(spark, lake, awkward_dir, tmp_path):
    class FailingFeedHealth(FeedHealth):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise OSError("power cut")

    inbox = str(tmp_path / "inbox")
    for batch in make_shuffled_batches(spark, FeedHealth.source):
        batch.coalesce(1).write.mode("append").parquet(inbox)
    job = FailingFeedHealth.from_inputs(lake, awkward_dir)
    with pytest.raises(StreamingQueryException, match="power cut"):
        follow(job, inbox, files_per_batch=1).awaitTermination()
    cli.main(
        [
            "follow",
            job.name,
            "--inputs",
            awkward_dir,
            "--lake",
            lake.root,
            "--inbox",
            inbox,
        ]
    )
    assert_matches_sql(job.result(), "stream_feed_health", awkward_dir)


def test_facts_stay_in_sync_with_silver_and_idle_run_writes_nothing(
    spark, awkward_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"), awkward_dir)
    inbox = str(tmp_path / "inbox")
    job = SnapshotRefresh.from_inputs(lake, awkward_dir)
    for batch in make_shuffled_batches(spark, job.source, count=2):
        batch.write.mode("append").parquet(inbox)
        follow(job, inbox).awaitTermination()
    assert_published_from_silver(lake)
    before = data_files(lake.root)
    follow(job, inbox).awaitTermination()
    assert data_files(lake.root) == before


def test_snapshot_without_valid_records_clears_only_its_series(spark, lake):
    job = SnapshotRefresh(lake, make_registry(spark, "fx", range(8)))
    job.apply(
        snapshots(
            spark, 6, {n: awkward.payload((f"1/6/201{n}", "5")) for n in range(8)}
        ),
        0,
    )
    silver_before = data_files(lake.silver.path)
    fact_before = data_files(lake.daily_fact.path)
    # Synthetic snapshot whose only value cannot be parsed.
    job.apply(snapshots(spark, 7, {3: awkward.payload(("1/6/2013", "5,0"))}), 1)
    remaining_ids = [(n,) for n in range(8) if n != 3]
    for table in (lake.silver, lake.daily_fact, lake.monthly_fact):
        assert tuples(table.read(), "market_id") == remaining_ids
    assert len(silver_before - data_files(lake.silver.path)) == 1
    assert len(fact_before - data_files(lake.daily_fact.path)) == 1


def test_latest_snapshot_takes_precedence_across_streaming_and_batch(spark, lake):
    def make_payloads(value):
        return {1: awkward.payload(("2/1/2024", value))}

    registry = make_registry(spark, "fx", [1])
    store_snapshots(lake, make_payloads("5"))
    clean(lake, registry)
    republish(lake)
    job = SnapshotRefresh(lake, registry)
    before = data_files(lake.root)
    job.apply(snapshots(spark, 2, make_payloads("1")), 0)
    assert {name.split("/")[0] for name in before ^ data_files(lake.root)} == {"bronze"}

    job.apply(snapshots(spark, 20, make_payloads("7")), 1)
    clean(lake, registry)
    assert tuples(lake.silver.read(), "value", "snapshot_date") == [
        (7.0, date(2025, 1, 20))
    ]
    assert_published_from_silver(lake)


def test_facts_after_trim_are_independent_of_batch_boundaries(spark, tmp_path):
    registry = make_registry(spark, "fx", range(3))
    facts = []
    old_payload = awkward.payload(("2/1/2020", "4"), ("2/1/2025", "5"))
    new_payload = awkward.payload(("3/1/2025", "6"))
    for batches in [
        [{0: new_payload, 1: new_payload}],
        [{0: new_payload}, {1: new_payload}],
    ]:
        lake = Lake(spark, str(tmp_path / str(len(batches))))
        job = SnapshotRefresh(lake, registry)
        job.apply(snapshots(spark, 6, dict.fromkeys(range(3), old_payload)), 0)
        trim_to_lookback(lake, registry, date(2025, 1, 13))
        for batch_id, payloads in enumerate(batches, 1):
            job.apply(snapshots(spark, 7, payloads), batch_id)
        facts.append([tuples(fact.read()) for fact in lake.facts])
    assert facts[0] == facts[1]


def test_processing_time_trigger_picks_up_new_files(spark, lake, tmp_path):
    job = DailyRegime(lake)
    inbox = str(tmp_path / "inbox")
    ticks(spark, (600, 5.0)).write.parquet(inbox)
    query = follow(job, inbox, every="200 milliseconds")
    try:
        query.processAllAvailable()
        ticks(spark, (700, 5.5)).coalesce(1).write.mode("append").parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(job.result(), "close_price") == [(5.5,)]


def test_late_tick_updates_its_day_and_next_day_with_ticks(spark, lake):
    job = DailyRegime(lake)
    later_minute = 60 * 24 * 60
    job.apply(ticks(spark, (600, 5.0), (later_minute, 5.0)), 0)
    job.apply(ticks(spark, (601, 4.0)), 1)
    daily_rows = tuples(job.result(), "close_price", "change_pct", "regime")
    assert daily_rows == [(4.0, None, "normal"), (5.0, 25.0, "shock_up")]


def test_late_tick_merges_sessions_across_midnight(spark, lake):
    job = QuoteSessions(lake)
    job.apply(ticks(spark, (1400, 5.0), (1520, 6.0), (1581, 7.0)), 0)
    assert job.result().count() == 3
    job.apply(ticks(spark, (1460, 4.0), (1400, 5.0)), 1)
    sessions = tuples(job.result(), "low_price", "high_price", "ticks")
    assert sessions == [(4.0, 6.0, 3), (7.0, 7.0, 1)]
