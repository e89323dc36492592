"""Test the analyses on small synthetic series against hand-calculated expected rows."""

import math
from datetime import date, datetime

import pytest

from macroseries.plans.analysis.inflation import (
    find_inflation_peaks,
    measure_pass_through,
)
from macroseries.plans.analysis.latest import (
    latest_inflation,
    latest_quotes,
    latest_rates,
)
from macroseries.plans.analysis.ledger import orders_as_payments, with_restated_amounts
from macroseries.plans.analysis.rates import (
    annual_real_rates,
    annualise_rates,
    correlate_with_activity,
    classify_rate_trend,
    measure_fx_response,
)
from macroseries.plans.analysis.risk import run_kupiec_test
from macroseries.plans.analysis.stress import find_sharp_rises
from macroseries.plans.analysis.trends import find_ma_crossovers
from macroseries.plans.gold.variants import publish_repaired_fact
from macroseries.plans.profiling.periods import describe_seasonality, fill_calendar
from macroseries.plans.silver.staleness import find_stale_quote_runs, check_freshness
from macroseries.plans.ticks.closes import find_out_of_range_closes
from macroseries.plans.ticks.measures import measure_intraday_volatility
from tests.awkward import month_starts
from tests.support import LONG_SCHEMA, SERIES_SCHEMA, make_df, tuples, write_inputs

MONTH_STARTS = month_starts(date(2023, 1, 1), 24)


def jan_date(day):
    return date(2024, 1, day)


def daily(market_id, *values):
    return [(market_id, jan_date(day), value) for day, value in enumerate(values, 1)]


def monthly(market_id, kind, *values):
    """Build one row per month from January 2023, skipping months whose value is None."""
    return [
        (market_id, kind, MONTH_STARTS[i], value)
        for i, value in enumerate(values)
        if value is not None
    ]


def about(expected):
    return pytest.approx(expected, abs=5e-5)


def test_latest_rates_use_thirty_day_window(spark):
    rows = [
        (1, jan_date(1), 9.0),
        (1, jan_date(2), 0.000001),
        (1, jan_date(31), 0.0),
        (2, jan_date(5), -0.01),
    ]
    assert tuples(latest_rates(make_df(spark, rows, SERIES_SCHEMA))) == [
        (1, jan_date(31), 0.0, 2, 0.000001, 0.000001),
        (2, jan_date(5), -0.01, 1, -0.01, -0.01),
    ]


def test_latest_quotes_report_earliest_high_and_low_of_latest_month(spark):
    extra_rows = [
        (1, date(2023, 1, 9), 9.0),
        (1, date(2023, 12, 31), 9.0),
        (1, jan_date(31), 5.0),
    ]
    quotes_df = make_df(
        spark, [*daily(1, 6.0, 0.0, 6.0, 0.0), *extra_rows], SERIES_SCHEMA
    )
    assert tuples(latest_quotes(quotes_df)) == [
        (1, jan_date(31), 5.0, 6.0, jan_date(1), 0.0, jan_date(2))
    ]


def test_latest_inflation_sums_rounded_values_over_twelve_calendar_months(spark):
    rows = monthly(1, "inflation", 9.0, 0.125, *[None] * 10, 0.305)
    rows.append((1, "inflation", jan_date(15), 7.0))
    assert tuples(latest_inflation(make_df(spark, rows, LONG_SCHEMA))) == [
        (1, jan_date(1), 0.31, 0.44, 2)
    ]


def test_crossover_detection_ignores_equal_moving_averages(spark):
    quotes_df = make_df(spark, daily(1, *[5.0] * 7, 6.0, 4.0, 3.0), SERIES_SCHEMA)
    assert tuples(find_ma_crossovers(quotes_df))[6:] == [
        (1, jan_date(7), 5.0, 5.0, 0.0, 0, False),
        (1, jan_date(8), 5.1429, 5.125, 0.0179, 1, False),
        (1, jan_date(9), 5.0, 5.0, 0.0, 0, False),
        (1, jan_date(10), 4.7143, 4.8, -0.0857, -1, True),
    ]


def test_rate_trend_threshold_is_inclusive(spark):
    rows = monthly(1, "rate", 0.9, 0.04, None, 0.04, 0.04, 0.04, 0.04, 0.0405)
    rows += monthly(2, "rate", 0.04, 0.0396) + monthly(3, "rate", 0.04, 0.0395)
    rows += monthly(4, "rate", 0.04)
    assert tuples(classify_rate_trend(make_df(spark, rows, LONG_SCHEMA))) == [
        (1, 6, MONTH_STARTS[1], MONTH_STARTS[7], 0.04, 0.0405, 0.0005, "tightening"),
        (2, 2, MONTH_STARTS[0], MONTH_STARTS[1], 0.04, 0.0396, -0.0004, "stable"),
        (3, 2, MONTH_STARTS[0], MONTH_STARTS[1], 0.04, 0.0395, -0.0005, "easing"),
        (4, 1, MONTH_STARTS[0], MONTH_STARTS[0], 0.04, 0.04, 0.0, "stable"),
    ]


def test_real_rate_requires_twelve_complete_months(spark):
    rows = monthly(1, "rate", *[1.0] * 13) + monthly(
        1, "inflation", *[0.5] * 12, -100.0
    )
    rows += monthly(2, "rate", *[1.0] * 6, None, *[1.0] * 6) + monthly(
        2, "inflation", *[0.5] * 13
    )
    assert tuples(annual_real_rates(make_df(spark, rows, LONG_SCHEMA))) == [
        (1, MONTH_STARTS[11], 12.0, 6.0, 6.0, about(1.06136)),
        (1, MONTH_STARTS[12], 12.0, -94.5, 106.5, None),
    ]


def test_correlates_rate_changes_with_activity_growth_at_each_lag(spark):
    # The rate changes by 0.01, 0.02 and 0.03, and activity grows by 10, 30, 20 and 10 percent.
    activity = (100.0, 110.0, 143.0, 171.6, 188.76)
    rows = monthly(1, "rate", 0.0, 0.01, 0.03, 0.06) + monthly(1, "activity", *activity)
    rows += monthly(2, "rate", *[0.04] * 4) + monthly(2, "activity", *activity[:4])
    assert tuples(correlate_with_activity(make_df(spark, rows, LONG_SCHEMA))) == [
        *[(1, 0, 3, 0.5), (1, 1, 3, -1.0), (1, 2, 2, None), (1, 3, 1, None)],
        *[(2, 0, 3, None), (2, 1, 2, None), (2, 2, 1, None)],
    ]


def test_pass_through_counts_exactly_two_percent_fx_change_as_shock(spark):
    # The FX quote changes by 2, 0 and 1 percent, and next-month inflation is 0.6, 0.2 and 0.4.
    rows = monthly(1, "fx", 100.0, 102.0, 102.0, 103.02)
    rows += monthly(1, "inflation", 9.0, 9.0, 0.6, 0.2, 0.4)
    rows += monthly(2, "fx", 0.0, 5.0, 5.0) + monthly(2, "inflation", *[0.3] * 4)
    assert tuples(measure_pass_through(make_df(spark, rows, LONG_SCHEMA))) == [
        (1, 3, 1.0, 0.2, 1, 0.6, 0.3),
        (2, 1, None, None, 0, None, 0.3),
    ]


def test_sharp_rise_must_exceed_two_percent_after_rounding(spark):
    rows = daily(1, 100.0, 102.004, 100.0, 102.005, 0.0, 50.0) + [
        (1, date(2025, 1, 1), 75.0)
    ]
    rises_df = find_sharp_rises(make_df(spark, rows, SERIES_SCHEMA))
    assert tuples(
        rises_df, "obs_date", "previous_date", "previous_value", "change_pct"
    ) == [
        (jan_date(4), jan_date(3), 100.0, 2.01),
        (date(2025, 1, 1), jan_date(6), 50.0, 50.0),
    ]


def test_inflation_peaks_break_ties_by_earliest_month(spark):
    rows = monthly(1, "inflation", 0.496, 0.504, 0.1, None, 0.9)
    assert tuples(find_inflation_peaks(make_df(spark, rows, LONG_SCHEMA), count=3)) == [
        (1, "acceleration", 1, MONTH_STARTS[1], 0.5, 0.0),
        (1, "acceleration", 2, MONTH_STARTS[2], 0.1, -0.4),
        (1, "level", 1, MONTH_STARTS[4], 0.9, 0.9),
        (1, "level", 2, MONTH_STARTS[0], 0.5, 0.5),
        (1, "level", 3, MONTH_STARTS[1], 0.5, 0.5),
    ]


def test_seasonality_aggregates_across_years(spark):
    rows = monthly(1, "inflation", 1.0, 0.1, 7.0, *[None] * 9, 2.0, 0.1)
    rows.append((1, "inflation", jan_date(15), 3.0))
    assert tuples(describe_seasonality(make_df(spark, rows, LONG_SCHEMA))) == [
        (1, "inflation", 1, 3, 2, 2.0, 1.0),
        (1, "inflation", 2, 2, 2, 0.1, 0.0),
        (1, "inflation", 3, 1, 1, 7.0, None),
    ]


def test_calendar_is_forward_filled_only_within_series_date_range(spark, tmp_path):
    inflation_rows = [(1, jan_date(15), 0.5), (1, date(2024, 3, 1), 0.7)]
    fx_rows = [(1, jan_date(5), 5.0), (1, jan_date(7), 6.0)]
    data_dir = write_inputs(
        tmp_path, silver_fx=fx_rows, silver_inflation=inflation_rows
    )
    assert tuples(fill_calendar(spark, data_dir)) == [
        (1, "fx", jan_date(5), 5.0, jan_date(5), False),
        (1, "fx", jan_date(6), 5.0, jan_date(5), True),
        (1, "fx", jan_date(7), 6.0, jan_date(7), False),
        (1, "inflation", jan_date(15), 0.5, jan_date(15), False),
        (1, "inflation", date(2024, 2, 1), 0.5, jan_date(15), True),
        (1, "inflation", date(2024, 3, 1), 0.7, date(2024, 3, 1), False),
    ]


def test_annual_rates_compound_and_require_full_year_of_inflation(spark):
    rows = monthly(1, "rate", *[None] * 10, 0.0, 0.04) + monthly(
        1, "inflation", *[0.5] * 12
    )
    assert tuples(annualise_rates(make_df(spark, rows, LONG_SCHEMA))) == [
        (1, MONTH_STARTS[10], 0.0, None, None),
        (1, MONTH_STARTS[11], about(10.6033), about(6.1678), about(4.17785)),
    ]


def test_fx_response_uses_last_quote_before_rate_change_as_baseline(spark):
    rates_df = make_df(spark, daily(1, 0.05, 0.04, 0.04, 0.06), SERIES_SCHEMA)
    quotes_df = make_df(
        spark, daily(1, 0.0, 9.0, 5.0, 5.1, 5.0, 5.0, 5.0, 4.0)[1:], SERIES_SCHEMA
    )
    assert tuples(measure_fx_response(rates_df, quotes_df)) == [
        (1, jan_date(4), "tightening", 0.02, jan_date(3), 2.0, -20.0, None)
    ]


def test_kupiec_accepts_one_to_six_breaches_in_250_days(spark):
    rows = [
        (breach_count, day < breach_count)
        for breach_count in (0, 1, 6, 7)
        for day in range(250)
    ]
    verdicts_df = run_kupiec_test(
        spark.createDataFrame(rows, "market_id long, breach boolean")
    )
    assert tuples(verdicts_df, "breaches", "likelihood_ratio", "verdict") == [
        (0, about(5.0252), "too_high"),
        (1, about(1.1765), "sound"),
        (6, about(3.55535), "sound"),
        (7, about(5.4970), "too_low"),
    ]


def test_stale_run_requires_five_consecutive_equal_quotes(spark):
    quotes_df = make_df(
        spark, daily(1, *[5.0] * 5, *[6.0] * 4, *[5.0] * 6), SERIES_SCHEMA
    )
    assert tuples(find_stale_quote_runs(quotes_df)) == [
        (1, jan_date(1), jan_date(5), 5, 5.0, False),
        (1, jan_date(10), jan_date(15), 6, 5.0, True),
    ]


def test_series_is_fresh_through_due_date(spark):
    kinds = ["fx", "rate", "inflation", "activity"]
    registry_rows = [(i, 1, kind, kind, 3, None, None) for i, kind in enumerate(kinds)]
    obs_dates = [jan_date(15), jan_date(14), date(2023, 10, 1), jan_date(21)]
    silver_df = make_df(
        spark, [(1, *pair, 1.0) for pair in zip(kinds, obs_dates)], LONG_SCHEMA
    )
    assert tuples(
        check_freshness(
            silver_df, make_df(spark, registry_rows, "series_registry"), jan_date(20)
        )
    ) == [
        (0, "fresh", jan_date(15), jan_date(20), None),
        (1, "overdue", jan_date(14), jan_date(19), 1),
        (2, "fresh", date(2023, 10, 1), jan_date(29), None),
        (3, "absent", None, None, None),
    ]


def test_flags_closes_at_least_half_a_percent_outside_tick_range(spark):
    prices = [
        (day, price) for day in range(1, 5) for price in (100.0, 200.0, 0.0, math.nan)
    ]
    ticks = [
        (i, 1, datetime(2024, 1, day), price) for i, (day, price) in enumerate(prices)
    ]
    closes_df = make_df(spark, daily(1, 150.0, 200.98, 201.0, 99.5, 1.0), SERIES_SCHEMA)
    assert tuples(
        find_out_of_range_closes(closes_df, make_df(spark, ticks, "fx_ticks"))
    ) == [
        (1, jan_date(3), 201.0, 100.0, 200.0, 0.5),
        (1, jan_date(4), 99.5, 100.0, 200.0, -0.5),
    ]


def test_volatility_uses_last_tick_per_bar_and_excludes_overnight_returns(spark):
    quotes = [(1, 0, 7.0), (1, 4, 8.0), (1, 4, 1.0), (1, 5, math.exp(0.03))]
    quotes += [(1, 59, math.exp(-0.01)), (2, 0, 9.0)]
    ticks = [
        (i, 1, datetime(2024, 1, day, 9, minute), price)
        for i, (day, minute, price) in enumerate(quotes)
    ]
    volatility_df = measure_intraday_volatility(make_df(spark, ticks, "fx_ticks"))
    assert tuples(volatility_df) == [(1, jan_date(1), 2, about(5), about(4))]


def test_repair_clears_stress_flags_caused_by_outlier_quote(spark, lake):
    # Not repaired: the first quote has too few neighbours, and the third deviates by exactly 25%.
    quotes_df = make_df(
        spark, daily(1, 40.0, 4.0, 5.0, 4.0, 4.0, 4.0, 0.4, 4.0), SERIES_SCHEMA
    )
    fact_df = publish_repaired_fact(lake, quotes_df)
    assert tuples(fact_df.filter("repaired"), "obs_date", "raw_value", "value") == [
        (jan_date(7), 0.4, 4.0)
    ]
    assert tuples(fact_df.filter("stress_flag = 1"), "obs_date") == [
        (jan_date(2),),
        (jan_date(3),),
        (jan_date(4),),
    ]


def test_amounts_are_restated_from_payment_date_and_month_inclusive(spark):
    series = [
        ("fx", jan_date(2), 4.0),
        ("fx", jan_date(10), 0.0),
        ("rate", jan_date(9), 50.0),
    ]
    series += [
        ("rate", jan_date(10), 10.0),
        ("rate", jan_date(20), 10.0),
        ("inflation", jan_date(5), 2.0),
    ]
    series += [
        ("inflation", jan_date(15), 70.0),
        ("inflation", date(2024, 2, 1), -50.0),
    ]
    payment_dates = [jan_date(1), jan_date(10), date(2024, 3, 1)]
    schema = "market_id bigint, paid_on date, amount double"
    payments_df = make_df(
        spark, [(1, paid_on, 100.0) for paid_on in payment_dates], schema
    )
    assert tuples(
        with_restated_amounts(
            payments_df, make_df(spark, [(1, *row) for row in series], LONG_SCHEMA)
        )
    ) == [
        (1, payment_dates[0], 100.0, None, None, None, None),
        (1, payment_dates[1], 100.0, jan_date(2), 25.0, about(121), about(51)),
        (1, payment_dates[2], 100.0, jan_date(2), 25.0, 100.0, 100.0),
    ]


def test_orders_map_cyclically_to_markets_and_three_year_date_range(spark):
    orders = [
        (1, -1, 5.0, datetime(1969, 12, 31, 23)),
        (2, 3, -5.0, datetime(1973, 1, 1)),
    ]
    orders += [
        (3, None, 5.0, datetime(1970, 1, 1)),
        (4, 0, math.nan, datetime(1970, 1, 1)),
    ]
    markets_df = make_df(spark, [(30,), (-10,), (20,)], "market_id bigint")
    assert tuples(orders_as_payments(make_df(spark, orders, "orders"), markets_df)) == [
        (1, 30, date(2024, 12, 31), 5.0),
        (2, -10, date(2022, 1, 1), -5.0),
    ]
