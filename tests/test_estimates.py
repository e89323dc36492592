"""Tests that sketch-based estimates match exact results within their stated error bounds."""

import numpy as np
import pytest

from macroseries import catalog
from macroseries.operators.distributions import TAILS
from macroseries.plans.analysis.risk import approx_change_tails
from macroseries.plans.feed.coverage import approx_feed_coverage
from macroseries.plans.ticks.measures import approx_tick_tails
from tests.support import query_duckdb

RANK_ERROR = 0.005


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.1")


def query_exact_by_key(data_dir, query):
    """Run a DuckDB query and return its rows keyed by the first column."""
    columns = query_duckdb(data_dir, query).to_pydict().values()
    return {key: values for key, *values in zip(*columns)}


def assert_within_rank_error(row, values):
    values = np.array(values)
    quantile_names = [name for name in TAILS if name in row]
    assert row.n == len(values)
    for name in quantile_names:
        assert (values < row[name] - 1e-9).sum() <= (
            TAILS[name] + RANK_ERROR
        ) * row.n + 1
        assert (values <= row[name] + 1e-9).sum() >= (
            TAILS[name] - RANK_ERROR
        ) * row.n - 1
    quantiles = [
        values.min() - 1e-9,
        *(row[name] for name in quantile_names),
        values.max() + 1e-9,
    ]
    assert quantiles == sorted(quantiles)


def test_tick_tails_are_within_rank_error(spark, data_dir):
    ticks_sql = catalog.sql("distinct_ticks")
    prices_by_market = query_exact_by_key(
        data_dir, f"SELECT market_id, list(price) FROM ({ticks_sql}) GROUP BY 1"
    )
    for row in approx_tick_tails(spark, data_dir).collect():
        (prices,) = prices_by_market.pop(row.market_id)
        assert (row.min_price, row.max_price) == (min(prices), max(prices))
        assert_within_rank_error(row, prices)
    assert not prices_by_market


def test_change_tails_are_within_rank_error(spark, data_dir):
    returns_by_period = query_exact_by_key(
        data_dir,
        f"""SELECT grain || date_trunc(grain, obs_date)::DATE, list(return_pct)
        FROM (SELECT *, unnest(['month', 'year']) AS grain FROM ({catalog.sql("quote_changes")}))
        WHERE return_pct IS NOT NULL GROUP BY 1""",
    )
    for row in approx_change_tails(spark, data_dir).collect():
        assert_within_rank_error(
            row, *returns_by_period.pop(f"{row.grain}{row.period_start}")
        )
    assert not returns_by_period


def test_feed_coverage_is_within_tolerance(spark, data_dir):
    counts_by_period = query_exact_by_key(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT series_id),
            count(DISTINCT (series_id, obs_date))
        FROM (
            SELECT *, unnest([fetched_at.strftime('%Y-%m-%d'), fetched_at.strftime('%Y-%m'), 'all'])
                AS period
            FROM ({catalog.sql("valid_feed")}) JOIN observation_feed USING (record_id, fetched_at)
        ) GROUP BY 1""",
    )
    for row in approx_feed_coverage(spark, data_dir).collect():
        row_count, *distinct_counts = counts_by_period.pop(row.period)
        assert row.valid_rows == row_count
        assert [row.series_count, row.observation_count] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
    assert not counts_by_period
