"""Test audits and revision history on synthetic payloads and polls against hand-calculated rows."""

from datetime import date, datetime

from macroseries.plans.bronze.audits import audit_activity, audit_rates
from macroseries.plans.bronze.history import diff_consecutive_snapshots
from macroseries.plans.bronze.shapes import detect_schema_drift
from macroseries.plans.feed.revisions import versions
from macroseries.plans.gold.variants import rebuild_vintage
from tests.awkward import payload
from tests.support import make_df, make_registry, store_snapshots, tuples


def jan_date(day):
    return date(2024, 1, day)


def poll_timestamp(hour):
    return datetime(2024, 2, 1, hour)


def make_daily_snapshots(spark, *payloads):
    rows = [
        (str(day), 1, jan_date(day), poll_timestamp(0), body)
        for day, body in enumerate(payloads, 1)
    ]
    return make_df(spark, rows, "bronze_snapshots")


def test_rate_audit_allows_zero_rate_and_single_missing_date(spark, lake):
    payloads = [
        payload(("1/1/2024", "0"), (None, "1"), ("2/1/2024", "2"), ("3/1/2024", "9")),
        payload(("1/1/2024", "-1"), ("01/01/2024", "x"), ("", "1"), (None, "3")),
        payload(("1/1/2024", None)),
        payload(("2024-01-01", "1")),
    ]
    store_snapshots(lake, dict(enumerate(payloads)))
    assert tuples(
        audit_rates(lake, make_registry(spark, "rate", range(5))).findings
    ) == [
        (0, "passed", 4, 0, 0, 0, 3.0, 0.0, 1.5, 9.0),
        (1, "failed", 4, 2, 1, 1, 1.0, -1.0, 1.0, 3.0),
        (2, "failed", 1, 0, 1, 0, *[None] * 4),
        (3, "unreadable", *[None] * 8),
        (4, "missing", *[None] * 8),
    ]


def test_activity_audit_rounds_growth_half_even_across_missing_months(spark, lake):
    payloads = [
        payload(("20/3/2024", "100.125"), ("1/1/2024", "100")),
        payload(("1/1/2024", "0")),
        payload(("1/1/2024", "1"), ("31/1/2024", "2")),
    ]
    store_snapshots(lake, dict(enumerate(payloads)))
    assert tuples(
        audit_activity(lake, make_registry(spark, "activity", range(3))).exported
    ) == [
        (0, jan_date(1), 100.0, None),
        (0, date(2024, 3, 1), 100.125, 0.12),
    ]


def test_snapshot_diff_compares_values_and_ignores_formatting(spark):
    snapshots_df = make_daily_snapshots(
        spark,
        payload(("1/1/2024", "1"), ("2/1/2024", "2"), ("3/1/2024", "3")),
        payload(("1/1/2024", "n/a")),
        payload(
            ("4/1/2024", "4"),
            ("3/1/2024", "3.5"),
            ("3/1/2024", "3"),
            ("02/01/2024", "2.0"),
        ),
    )
    assert tuples(diff_consecutive_snapshots(snapshots_df)) == [
        (1, jan_date(3), jan_date(1), jan_date(1), "removed", 1.0, None),
        (1, jan_date(3), jan_date(3), jan_date(1), "revised", 3.0, 3.5),
        (1, jan_date(3), jan_date(4), jan_date(1), "added", None, 4.0),
    ]


def test_schema_drift_distinguishes_strings_from_other_json_types(spark):
    snapshots_df = make_daily_snapshots(
        spark,
        '[{"v": "1"}, {"v": 1, "v": "true"}, {"\\u0076": 1e999, "": null}]',
        '[{"v": 1}, 2]',
        '[{"v": "\\"[", " V": {"k": 1, "k": "]"}}, {"v": [], " V": false}]',
        "[{}]",
    )
    actual = {
        (row[1].day, *row[2:]) for row in tuples(detect_schema_drift(snapshots_df))
    }
    added_fields = [("v", "array"), (" V", "object"), (" V", "boolean")]
    assert actual == {
        (1, "v", "string", 3, 2, "first"),
        (1, "v", "number", 3, 1, "first"),
        (1, "", "null", 3, 1, "first"),
        (3, "v", "string", 2, 1, "stable"),
        (3, "v", "number", 2, 0, "vanished"),
        (3, "", "null", 2, 0, "vanished"),
        *((3, *field, 2, 1, "appeared") for field in added_fields),
        *((4, *field, 1, 0, "vanished") for field in [*added_fields, ("v", "string")]),
    }


def test_reverting_to_earlier_value_creates_new_version(spark):
    polls = [(1, "5"), (2, "5.0"), (2, "9"), (3, "junk"), (4, "6"), (5, "5")]
    rows = [
        (i, 1, poll_timestamp(hour), "2/1/2024", value)
        for i, (hour, value) in enumerate(polls)
    ]
    assert tuples(versions(make_df(spark, [*rows, rows[0]], "observation_feed"))) == [
        (1, jan_date(2), 1, 5.0, poll_timestamp(1), poll_timestamp(4), 2),
        (1, jan_date(2), 2, 6.0, poll_timestamp(4), poll_timestamp(5), 1),
        (1, jan_date(2), 3, 5.0, poll_timestamp(5), None, 1),
    ]


def test_vintage_includes_as_of_timestamp_and_excludes_later_revisions(spark, lake):
    polls = [
        (1, "2/1/2024", "4"),
        (2, "2/1/2024", "5"),
        (3, "2/1/2024", "9"),
        (1, "3/1/2024", "6"),
    ]
    rows = [
        (i, 1, poll_timestamp(hour), raw_date, value)
        for i, (hour, raw_date, value) in enumerate(polls)
    ]
    feed_df = make_df(spark, rows, "observation_feed")
    registry_df = make_registry(spark, "fx", [1])
    vintage = rebuild_vintage(lake, feed_df, registry_df, poll_timestamp(2))
    assert tuples(vintage.monthly_fact.read(), "fx_avg", "fx_days") == [(5.5, 2)]
    assert not lake.silver.is_written()
