"""Tests for silver layer updates. The malformed payloads are synthetic."""

from datetime import date

import pyarrow.parquet as pq

from macroseries.plans.feed.records import split_feed_by_validity
from macroseries.plans.silver.cleaning import clean
from macroseries.plans.silver.loading import reload_staging
from macroseries.plans.silver.retention import trim_to_lookback
from macroseries.plans.silver.upsert import merge_observations
from macroseries.sources.inputs import read_table
from tests.awkward import payload
from tests.support import (
    LONG_SCHEMA,
    data_files,
    make_df,
    local_path,
    make_registry,
    store_snapshots,
    tuples,
)

OLD_DAY = date(2020, 1, 1)


def observations(spark, *rows):
    return make_df(
        spark, [(market, "fx", day, value) for market, day, value in rows], LONG_SCHEMA
    )


def collect_silver_quotes(lake):
    return tuples(lake.silver.read(), "market_id", "obs_date", "value")


def test_clean_keeps_first_valid_record_per_date(spark, lake):
    dirty_payload = payload(
        *[("03/01/2024", "4.9200"), ("02/01/2024", "n/a"), ("02/01/2024", "4.8900")],
        *[
            ("2/1/2024", "1.0"),
            ("04/01/2024", ""),
            (None, "5.0"),
            ("05/01/2024", "4,91"),
        ],
        *[("8/1/2024", 4.88), ("09/01/2024", "NaN")],
    )
    store_snapshots(lake, {1: dirty_payload})
    clean(lake, make_registry(spark, "fx", [1]))
    (file_name,) = data_files(lake.silver.path)
    columns = (
        pq.ParquetFile(local_path(lake.silver.path) / file_name).read().to_pydict()
    )
    assert columns["obs_date"] == [date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 8)]
    assert columns["value"] == [4.89, 4.92, 4.88]


def test_clean_applies_and_reports_outcome_per_series(spark, lake):
    merge_observations(
        lake, observations(spark, *[(market, OLD_DAY, 1.0) for market in range(7)])
    )
    valid_json = payload(("02/01/2024", "2"))
    payloads = [
        valid_json,
        payload(("02/01/2024", "2,5")),
        "[]",
        valid_json[:-1],
        payload(("31/02/2024", "2")),
    ]
    store_snapshots(lake, {**dict(enumerate(payloads)), 6: valid_json})
    for _ in range(2):
        clean(lake, make_registry(spark, "fx", range(6)))
        unchanged_rows = [(market, OLD_DAY, 1.0) for market in range(2, 7)]
        assert collect_silver_quotes(lake) == [
            (0, date(2024, 1, 2), 2.0),
            *unchanged_rows,
        ]
    assert tuples(lake.read_report("cleaning"), "series_id", "outcome", "reason") == [
        (0, "refreshed", "ok"),
        (1, "emptied", "no_valid_record"),
        (2, "skipped", "empty"),
        (3, "rejected", "unreadable"),
        (4, "rejected", "bad_date"),
        (5, "skipped", "missing"),
    ]


def test_merge_reports_upsert_counts_and_rerun_writes_nothing(spark, lake):
    merge_observations(
        lake, observations(spark, *[(market, OLD_DAY, 1.0) for market in range(3)])
    )
    incoming_rows = [
        (1, OLD_DAY, 1.0),
        (2, OLD_DAY, 2.0),
        (3, OLD_DAY, 3.0),
        (4, OLD_DAY, 4.0),
    ]
    merge_observations(lake, observations(spark, *incoming_rows))
    counts = lake.read_report("upsert_counts").first().asDict()
    assert counts == {"inserted": 2, "updated": 1, "unchanged": 1}
    before = data_files(lake.silver.path)
    merge_observations(lake, observations(spark, *incoming_rows))
    assert data_files(lake.silver.path) == before
    assert collect_silver_quotes(lake) == [(0, OLD_DAY, 1.0), *incoming_rows]


def test_trim_uses_inclusive_bounds_and_keeps_unregistered_series(spark, lake):
    days = [date(2024, 1, 13), date(2024, 1, 14), date(2025, 1, 13), date(2025, 1, 14)]
    merge_observations(
        lake, observations(spark, *[(m, day, 1.0) for m in (1, 2) for day in days])
    )
    registry = make_registry(spark, "fx", [1, 3])
    for dropped_count in (2, 0):
        assert tuples(trim_to_lookback(lake, registry, days[2])) == [
            (1, days[1], 2, dropped_count, days[1], days[2]),
            (3, days[1], 0, 0, None, None),
        ]
    assert [market for market, *_ in collect_silver_quotes(lake)] == [1, 1, 2, 2, 2, 2]


def test_each_record_id_appears_once_across_valid_and_quarantine(
    spark, lake, awkward_dir
):
    feed_df = read_table(spark, awkward_dir, "observation_feed")
    valid_ids, quarantined_ids = (
        tuples(df, "record_id") for df in split_feed_by_validity(lake, feed_df)
    )
    assert sorted(valid_ids + quarantined_ids) == tuples(
        feed_df.select("record_id").distinct()
    )
    assert tuples(lake.read_report("feed_counts")) == [
        (len(valid_ids), len(quarantined_ids))
    ]


def test_missing_silver_loads_empty_staging_tables(lake):
    assert set(reload_staging(lake).values()) == {0}
    assert lake.staging.read_long().isEmpty()
