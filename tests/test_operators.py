"""Tests for the generic operators against brute-force and hand-computed results."""

import math
from datetime import date, timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from macroseries.kinds import MARKET_KEYS
from macroseries.operators.asof import asof_join_ranked, prune_asof_history
from macroseries.operators.components import connected_components
from macroseries.operators.correlations import (
    find_top_correlated,
    find_local_links,
    tile_series,
)
from macroseries.operators.distributions import QUARTILES, TAILS, describe, describe_log
from macroseries.operators.long_series import (
    blockwise_windows,
    whole_series_windows,
    with_position,
)
from macroseries.operators.quality import Check, run_checks
from macroseries.operators.skew import (
    BROADCAST_ROWS_SETTING,
    HEAVY_KEY_ROWS_SETTING,
    find_heavy_keys,
    lookup_join,
)
from macroseries.operators.windows import with_exponential_mean, with_previous
from tests.support import SERIES_SCHEMA, assert_same_rows, make_df, settings, tuples

# Disable AQE coalescing so small test shuffles span multiple partitions, as large ones would.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


@pytest.fixture
def log(spark):
    """Return a skewed log: key 0 has about half the rows, nearly all at the same instant."""
    rng = Random(3)
    rows = [
        (rng.choice([0, rng.randrange(1, 40)]), i // 1900, i, rng.randrange(50) / 4)
        for i in range(2000)
    ]
    return make_df(spark, rows, "key bigint, instant bigint, id bigint, value double")


@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_windows_match_whole_series_windows(spark, log, keys):
    def measures(window):
        return {"total": F.sum("value").over(window.rowsBetween(-9, 2))}

    args = (log, keys, ["instant", "id"], measures, 9, 2)
    with settings(spark, {**NO_COALESCE_SETTINGS, HEAVY_KEY_ROWS_SETTING: 10}):
        blockwise = blockwise_windows(*args).toArrow()
    assert_same_rows(blockwise, whole_series_windows(*args).toArrow())


def test_positions_survive_loss_of_shuffle_output_and_cache(spark, log):
    with settings(spark, NO_COALESCE_SETTINGS):
        indexed_df = with_position(log, [], ["id"])
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert tuples(indexed_df, "id", "position") == [(n, n) for n in range(2000)]


def test_find_heavy_keys_returns_only_keys_above_threshold(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key")
    with settings(spark, {HEAVY_KEY_ROWS_SETTING: 100_000}):
        assert tuples(find_heavy_keys(df, ["key"])) == [(-1,)]
        assert find_heavy_keys(df.where("key >= 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, log, how):
    lookup_df = spark.range(0, 40, 2).selectExpr("id AS key", "id * 10 AS extra")
    with settings(spark, {BROADCAST_ROWS_SETTING: 5, HEAVY_KEY_ROWS_SETTING: 100}):
        joined_df = lookup_join(log, lookup_df, ["key"], how)
    assert tuples(joined_df) == tuples(log.join(lookup_df, "key", how))


def test_percentiles_are_exact_for_skewed_groups(spark, log):
    with settings(spark, {**NO_COALESCE_SETTINGS, HEAVY_KEY_ROWS_SETTING: 50}):
        stats = describe_log(log.union(log), ["key"], "id", TAILS).collect()
    groups = log.toPandas().groupby("key")["value"]
    assert len(stats) == groups.ngroups
    for row in stats:
        values = groups.get_group(row.key)
        assert row.n == len(values)
        expected = np.quantile(values, list(TAILS.values()))
        assert [row[name] for name in TAILS] == pytest.approx(expected)


def test_describe_interpolates_quartiles(spark):
    df = make_df(spark, [(1, day(i), i + 1.0) for i in range(4)], SERIES_SCHEMA)
    expected = (1, 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0)
    assert tuples(describe(df, MARKET_KEYS, QUARTILES)) == [pytest.approx(expected)]


def test_gaps_count_calendar_days(spark):
    df = make_df(spark, [(1, day(i), 1.0) for i in (0, 1, 4, 7, 11, 18)], SERIES_SCHEMA)
    gaps = tuples(with_previous(df, MARKET_KEYS), "obs_date", "gap_days")
    assert [gap for _, gap in gaps] == [None, 1, 3, 3, 4, 7]


@pytest.mark.parametrize("decay", [0.1, 0.94])
def test_exponential_mean_matches_pandas_ewm_on_long_series(spark, decay):
    rng = Random(5)
    values = [rng.random() for _ in range(12_000)] + [0.0] * 250
    df = make_df(
        spark, [(1, day(i), value) for i, value in enumerate(values)], SERIES_SCHEMA
    )
    ewma_df = with_exponential_mean(df, MARKET_KEYS, "mean", F.col("value"), decay)
    expected = pd.Series(values).ewm(alpha=1 - decay, adjust=False).mean()
    np.testing.assert_allclose(
        ewma_df.orderBy("obs_date").toPandas()["mean"], expected, rtol=1e-10
    )


def test_asof_join_ignores_future_records(spark):
    left_df = make_df(
        spark, [(m, day(i), 0.0) for m in (1, 2) for i in (0, 2, 5, 9)], SERIES_SCHEMA
    )
    right_df = make_df(
        spark, [(1, day(2), 7.0), (1, day(4), 3.0), (1, day(6), 8.0)], SERIES_SCHEMA
    )
    joined_df = asof_join_ranked(
        left_df, "obs_date", right_df, MARKET_KEYS, F.col("obs_date"), F.struct("value")
    )
    actual = [
        value for *_, value in tuples(joined_df, "market_id", "obs_date", "known.value")
    ]
    assert actual == [None, 7.0, 7.0, 8.0, None, None, None, None]


def test_prune_asof_history_collapses_rows_before_cutoff_to_latest(spark):
    offsets = {1: (0, 3, 5, 8), 2: (1, 2), 3: (9,)}
    df = make_df(
        spark,
        [(m, day(i), float(i)) for m in offsets for i in offsets[m]],
        SERIES_SCHEMA,
    )
    actual = tuples(prune_asof_history(df, MARKET_KEYS, day(5)), "market_id", "value")
    assert actual == [(1, 3.0), (1, 5.0), (1, 8.0), (2, 2.0), (3, 9.0)]


def test_quality_checks_report_failure_counts(spark):
    values = [(day(1), 5.0), (day(1), 0.0), (day(2), None), (None, -1.0), (None, 5.0)]
    rows = [(1, *pair) for pair in values] + [(2, day(1), math.nan)]
    expected = {
        Check("unique", "obs_date"): 1,
        Check("unique", "value"): 1,
        Check("not_null", "market_id"): 0,
        Check("not_null", "obs_date"): 2,
        Check("not_null", "value"): 2,
        Check("positive", "value"): 4,
        Check("non_negative", "value"): 3,
    }
    report_df = run_checks(
        "t", make_df(spark, rows, SERIES_SCHEMA), MARKET_KEYS, list(expected)
    )
    assert tuples(report_df) == sorted(
        ("t", c.name, c.column, n, n == 0) for c, n in expected.items()
    )


def test_connected_components_handles_long_chains(spark):
    nodes = list(range(-100, 200))
    Random(7).shuffle(nodes)
    chain, star = nodes[:200], nodes[200:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        (500, 500),
        chain[1::-1],
    ]
    components_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    expected = [
        (node, min(group))
        for group in (chain, star)
        for node in group
        if node != min(group)
    ]
    assert tuples(components_df) == sorted(expected)


@pytest.fixture(scope="module")
def gappy_series():
    """Return two groups of series with missing dates.

    Includes duplicate series, a constant series, and one that is constant only on shared dates.
    """
    rng = Random(11)
    base_signal = [rng.gauss(0, 1) for _ in range(30)]
    series = {
        n: {
            i: x + rng.gauss(0, 0.2 + n / 15)
            for i, x in enumerate(base_signal)
            if rng.random() < 0.8
        }
        for n in range(20)
    }
    series[20] = series[22] = series[0]
    series[24] = dict.fromkeys(range(30), 0.1)
    series[26] = {
        **dict.fromkeys(range(30), 0.3),
        **{i: 1e6 + i for i in range(30, 90)},
    }
    series[28] = {**series[2], **{i: 1e9 - i for i in range(100, 160)}}
    series[30] = {0: 1.0, 1: 2.0}
    return series


def brute_force_correlations(series, min_common):
    for a, b in combinations(series, 2):
        days = sorted(series[a].keys() & series[b].keys())
        x, y = ([series[n][i] for i in days] for n in (a, b))
        if (
            a % 2 == b % 2
            and len(days) >= min_common
            and len(set(x)) > 1
            and len(set(y)) > 1
        ):
            correlation = round(float(np.corrcoef(x, y)[0, 1]), 6)
            yield from [(a, b, len(days), correlation), (b, a, len(days), correlation)]


@pytest.mark.parametrize("tile_size", [2, 5, 100])
def test_tiled_correlations_match_brute_force(spark, gappy_series, tile_size):
    rows = [
        (n, day(i), value)
        for n, points in gappy_series.items()
        for i, value in points.items()
    ]
    tiles = tile_series(
        make_df(spark, rows, "id bigint, obs_date date, value double"),
        make_df(spark, [(n, n % 2) for n in gappy_series], "id bigint, group bigint"),
        tile_size,
    )
    pairs = sorted(
        brute_force_correlations(gappy_series, 10), key=lambda p: (-p[3], p[1])
    )
    expected = [
        (n, rank, *pair[1:])
        for n in sorted(gappy_series)
        for rank, pair in enumerate(
            [pair for pair in pairs if pair[0] == n][:3], start=1
        )
    ]
    top_df = find_top_correlated(tiles, 3, 10)
    assert (
        tuples(top_df, "id", "position", "partner", "common", "correlation") == expected
    )

    edges_df = make_df(
        spark, [pair[:2] for pair in pairs if pair[3] >= 0.8], "id bigint, other bigint"
    )
    links_df = find_local_links(tiles, 0.8, 10)
    assert tuples(links_df.groupBy("id").sum("links")) == tuples(
        edges_df.groupBy("id").count()
    )
    assert tuples(connected_components(links_df.drop("links"))) == tuples(
        connected_components(edges_df)
    )
