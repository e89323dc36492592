"""Tests for both fact tables: hand-computed values, layout, incremental updates and data quality."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from macroseries.plans.gold.daily import (
    publish_daily_fact,
    report_period,
    with_daily_measures,
)
from macroseries.plans.gold.incremental import update_daily_fact
from macroseries.plans.gold.monthly import build_monthly_fact
from macroseries.plans.gold.quality import (
    DataTestsFailed,
    check_facts,
    read_failed_checks,
    gold_quality_report,
    publish_facts,
    raise_failures,
)
from tests.awkward import month_starts, weekdays
from tests.support import (
    LONG_SCHEMA,
    SERIES_SCHEMA,
    data_files,
    make_df,
    local_path,
    tuples,
)

MONTHS = month_starts(date(2023, 1, 1), 13)
DAYS = [date(2024, 1, 2), date(2024, 1, 3), date(2024, 2, 1)]
MACRO_SERIES_ROWS = [
    *[(1, "inflation", month, 0.5) for month in MONTHS],
    *[(1, "activity", month, 100.0 + i) for i, month in enumerate(MONTHS)],
    *[(1, "rate", day, rate) for day, rate in zip(DAYS, [0.04, 0.06, 0.05])],
    *[(1, "fx", day, quote) for day, quote in zip(DAYS, [4.9, 5.1, 5.25])],
]


def partition_years(files):
    return {int(name[len("year=") :][:4]) for name in files}


def make_quotes_df(spark, quotes):
    return make_df(
        spark, [(*key, value) for key, value in quotes.items()], SERIES_SCHEMA
    )


@pytest.fixture
def quotes(spark, lake):
    """Publish 2021-2024 quotes to the daily fact table and return them keyed by (market, date)."""
    days = weekdays(date(2021, 11, 1), 620)
    values = {
        (m, day): 5 + (i * m) % 17 / 100 for m in (1, 2) for i, day in enumerate(days)
    }
    publish_daily_fact(lake, make_quotes_df(spark, values))
    return values


def test_rolling_measures_use_partial_windows_at_series_start(spark):
    rows = [(1, day, i + 1.0) for i, day in enumerate(weekdays(date(2024, 1, 1), 31))]
    fact_df = with_daily_measures(make_df(spark, rows, SERIES_SCHEMA))
    measures = tuples(fact_df, "max_30", "min_30", "ma_7", "ma_30", "volatility_30")
    assert [measures[row_number - 1] for row_number in (1, 2, 7, 30, 31)] == [
        (1.0, 1.0, 1.0, 1.0, None),
        (2.0, 1.0, 1.5, 1.5, 0.7071),
        (7.0, 1.0, 4.0, 4.0, 2.1602),
        (30.0, 1.0, 27.0, 15.5, 8.8034),
        (31.0, 2.0, 28.0, 16.5, 8.8034),
    ]


def test_unpublished_months_are_null_and_reduce_12_month_total(spark):
    fact_rows = (
        build_monthly_fact(make_df(spark, MACRO_SERIES_ROWS, LONG_SCHEMA))
        .orderBy("month_start")
        .collect()
    )
    expected = {
        "fx_avg": [None, 5.0, 5.25],
        "fx_days": [None, 2, 1],
        "rate_avg": [None, 0.05, 0.05],
        "rate_sum": [None, 0.1, 0.05],
        "inflation": [0.5, 0.5, None],
        "activity": [100.0, 112.0, None],
        "inflation_12m": [0.5, 6.0, 5.5],
        "real_rate": [None, -0.4, None],
        "real_rate_annual_est": [None, -5.95, -5.45],
        "activity_mom_pct": [None, 0.9, None],
        "activity_yoy_pct": [None, 12.0, None],
        "fx_mom_pct": [None, None, 5.0],
    }
    assert len(fact_rows) == 14
    assert {
        name: [fact_rows[i][name] for i in (0, 12, 13)] for name in expected
    } == expected


def test_yoy_growth_uses_row_based_lag(spark):
    missing_month_df = make_df(
        spark, [row for row in MACRO_SERIES_ROWS if row[2] != MONTHS[5]], LONG_SCHEMA
    )
    assert (
        build_monthly_fact(missing_month_df)
        .filter("activity_yoy_pct IS NOT NULL")
        .isEmpty()
    )


def test_duplicate_month_fails_unique_check_but_stays_published(spark, lake):
    rows = [*MACRO_SERIES_ROWS, (1, "inflation", date(2024, 1, 15), 0.7)]
    publish_facts(lake, make_df(spark, rows, LONG_SCHEMA))
    check_facts(lake)
    assert read_failed_checks(lake) == [
        "monthly_macro_fact.month_start fails 'unique' 1 time(s)"
    ]
    assert lake.monthly_fact.read().count() == 15
    publish_facts(lake, make_df(spark, MACRO_SERIES_ROWS, LONG_SCHEMA))
    check_facts(lake)
    assert read_failed_checks(lake) == []


def test_strict_quality_report_raises_on_failure(spark, awkward_dir):
    with pytest.raises(DataTestsFailed, match="month_start"):
        gold_quality_report(spark, awkward_dir, on_failure=raise_failures)


def test_checking_or_updating_unpublished_fact_raises(spark, lake):
    with pytest.raises(FileNotFoundError):
        check_facts(lake)
    with pytest.raises(FileNotFoundError):
        update_daily_fact(lake, make_quotes_df(spark, {(1, DAYS[0]): 5.0}))


def test_each_month_is_stored_in_a_single_sorted_file(spark, lake, quotes):
    update_daily_fact(lake, make_quotes_df(spark, {(2, date(2022, 6, 1)): 9.0}))
    months = []
    for name in data_files(lake.daily_fact.folder()):
        file_rows = (
            pq.ParquetFile(local_path(lake.daily_fact.folder()) / name)
            .read()
            .to_pylist()
        )
        sort_keys = [
            (row["month"], row["market_id"], row["obs_date"]) for row in file_rows
        ]
        assert sort_keys == sorted(sort_keys)
        months += {day.replace(day=1) for *_, day in sort_keys}
    assert len(months) == len(set(months))


def test_rebuild_drops_stale_year_partitions(spark, lake, quotes):
    recent_quotes = {key: value for key, value in quotes.items() if key[1].year > 2022}
    publish_daily_fact(lake, make_quotes_df(spark, recent_quotes))
    assert partition_years(data_files(lake.daily_fact.folder())) == {2023, 2024}


def test_period_report_prunes_other_year_partitions(lake, quotes):
    for name in data_files(lake.daily_fact.folder()):
        if not name.startswith("year=2023"):
            # Corrupt the file so that any attempt to read it fails.
            (local_path(lake.daily_fact.folder()) / name).write_bytes(b"damaged")
    report_df = report_period(
        lake.daily_fact.read(), date(2023, 3, 6), date(2023, 3, 12)
    )
    assert tuples(report_df, "market_id", "days") == [(1, 5), (2, 5)]


@pytest.mark.parametrize(
    ("changes", "reached_years"),
    [
        ({(1, date(2022, 6, 1)): 9.0}, {2022}),
        ({(1, date(2022, 12, 20)): 9.0}, {2022, 2023}),
        ({(2, date(2022, 1, 1)): 9.0, (2, date(2024, 2, 1)): 0.0}, {2022, 2024}),
        ({(1, date(2027, 1, 4)): 6.0, (3, date(2021, 5, 3)): 1.0}, {2021, 2027}),
    ],
)
def test_incremental_update_matches_rebuild_and_rewrites_only_affected_years(
    spark, lake, quotes, changes, reached_years
):
    merged_df = make_quotes_df(spark, {**quotes, **changes})
    files_before = data_files(lake.daily_fact.folder())
    update_daily_fact(lake, make_quotes_df(spark, changes))
    files_after = data_files(lake.daily_fact.folder())
    fact_df = lake.daily_fact.read()
    assert tuples(fact_df) == tuples(with_daily_measures(merged_df), *fact_df.columns)
    assert partition_years(files_before ^ files_after) == reached_years
    update_daily_fact(lake, merged_df)
    assert data_files(lake.daily_fact.folder()) == files_after
