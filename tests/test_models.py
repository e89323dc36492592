"""Tests for the fitted models: holdout accuracy, no look-ahead bias and ground-truth recovery."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from macroseries.kinds import ACTIVITY, FX
from macroseries.plans.analysis.activity import HP_LAMBDA_MONTHLY, apply_hp_filter
from macroseries.plans.models.hidden_states import fit_states, fit_volatility_hmm
from macroseries.plans.models.market_types import cluster_markets, market_clusters
from macroseries.plans.models.monthly_forecasts import (
    compute_backtest_errors,
    forecast_inflation,
    nowcast_activity,
)
from macroseries.plans.models.stress_warning import forecast_stress
from macroseries.sources.inputs import read_series, read_silver
from tests.awkward import month_starts, weekdays
from tests.support import (
    LONG_SCHEMA,
    SERIES_SCHEMA,
    assert_same_rows,
    make_df,
    query_duckdb,
    tuples,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def perturb_values(df, condition):
    return df.withColumn(
        "value", F.when(condition, F.col("value") * 1.5).otherwise(F.col("value"))
    )


def test_inflation_forecast_beats_naive_baseline(spark, sample_dir):
    forecasts_df = forecast_inflation(read_silver(spark, sample_dir))
    errors = compute_backtest_errors(forecasts_df, "forecast").first()
    assert errors.months >= 300
    assert errors.model_error <= 0.85 * errors.baseline_error


def test_activity_nowcast_beats_naive_baseline(spark, sample_dir):
    nowcasts = nowcast_activity(read_silver(spark, sample_dir)).dropna().toPandas()
    errors = (
        nowcasts[["nowcast", "baseline"]]
        .div(nowcasts.actual, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert len(nowcasts) >= 300
    assert errors.nowcast <= 0.5 * errors.baseline


@pytest.mark.parametrize(
    ("predict", "table"),
    [
        (forecast_inflation, "SELECT *, inflation_pct AS value FROM silver_inflation"),
        (
            nowcast_activity,
            "SELECT *, activity_index AS value FROM silver_activity WHERE value > 0",
        ),
    ],
)
def test_predicts_next_month_for_every_published_month(
    spark, awkward_dir, predict, table
):
    expected_sql = f"""
        WITH months AS (
            SELECT market_id, date_trunc('month', obs_date) AS month,
                arg_min(value, obs_date) AS value
            FROM ({table}) GROUP BY ALL
        )
        SELECT p.market_id, (p.month + INTERVAL 1 MONTH)::DATE AS month_start, p.value AS baseline,
            m.value AS actual
        FROM months p
        LEFT JOIN months m ON m.market_id = p.market_id AND m.month = p.month + INTERVAL 1 MONTH
        WHERE year(month_start) >= 2024"""
    predictions = predict(read_silver(spark, awkward_dir)).toArrow()
    assert_same_rows(
        predictions.remove_column(4), query_duckdb(awkward_dir, expected_sql)
    )
    assert np.isfinite(predictions.column(4).to_numpy()).all()


def test_inflation_forecast_has_no_lookahead_bias(spark, sample_dir):
    silver_df = read_silver(spark, sample_dir)
    original, perturbed = (
        tuples(
            forecast_inflation(df).where(F.col("month_start") <= MARCH).drop("actual")
        )
        for df in (silver_df, perturb_values(silver_df, F.col("obs_date") >= MARCH))
    )
    assert original == perturbed


def test_activity_nowcast_has_no_lookahead_bias(spark, sample_dir):
    silver_df = read_silver(spark, sample_dir)
    cutoff_date = F.when(F.col("series_kind") == ACTIVITY.name, MARCH).otherwise(APRIL)
    original, perturbed = (
        tuples(nowcast_activity(df).where(F.col("month_start") <= MARCH).drop("actual"))
        for df in (
            silver_df,
            perturb_values(silver_df, F.col("obs_date") >= cutoff_date),
        )
    )
    assert original == perturbed


def test_stress_forecast_meets_auc_threshold_without_lookahead_bias(spark, sample_dir):
    quotes_df = read_series(spark, sample_dir, FX)
    original, perturbed = (
        forecast_stress(df).orderBy("market_id", "obs_date").toPandas()
        for df in (quotes_df, perturb_values(quotes_df, F.col("obs_date") >= MARCH))
    )
    is_stressed = original.stress_flag == 1
    mean_rank = original.probability.rank()[is_stressed].mean()
    assert (mean_rank - (is_stressed.sum() + 1) / 2) / (~is_stressed).sum() >= 0.75
    assert 0.7 < original.probability.mean() / is_stressed.mean() < 1.4
    assert original.probability[original.obs_date <= MARCH].equals(
        perturbed.probability[perturbed.obs_date <= MARCH]
    )


@pytest.mark.parametrize("first_day", [date(2023, 11, 1), date(2024, 1, 1)])
def test_models_handle_constant_or_empty_history(spark, first_day):
    kinds = ["fx", "rate", "inflation", "activity"]
    rows = [
        (1, kind, month, 2.0) for kind in kinds for month in month_starts(first_day, 5)
    ]
    silver_df = make_df(spark, rows, LONG_SCHEMA)
    assert set(tuples(forecast_inflation(silver_df), "forecast")) == {(2.0,)}
    assert set(tuples(nowcast_activity(silver_df), "nowcast")) == {(2.0,)}
    probabilities = tuples(
        forecast_stress(silver_df.where("series_kind = 'fx'")), "probability"
    )
    assert probabilities and all(
        0 <= probability < 0.1 for (probability,) in probabilities
    )
    assert tuples(cluster_markets(silver_df)) == [(1, 0.0, 2.0, 2.0, 0)]


def test_clusters_converge_with_low_inertia(spark, sample_dir):
    markets = market_clusters(spark, sample_dir).toPandas()
    features = markets.filter(like="typical")
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(markets.cluster).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == markets.cluster).all()
    assert distances.min(axis=1).sum() <= 0.3 * scaled_features.size


def test_four_distinct_markets_with_duplicates_yield_four_clusters(spark):
    rows = [
        (market, kind, month, 1.0 + max(0, market - 36) ** 2)
        for market in range(40)
        for kind in ("fx", "rate", "inflation")
        for month in (MARCH, APRIL)
    ]
    clusters_df = cluster_markets(make_df(spark, rows, LONG_SCHEMA)).select(
        "cluster", "typical_rate"
    )
    assert tuples(clusters_df.distinct(), "cluster") == [(0,), (1,), (2,), (3,)]


def test_hp_filter_trend_solves_normal_equations(spark):
    rng = np.random.default_rng(4)
    lengths = [1, 2, 3, 4, 5, 40, 61, 300]
    levels = {n: 100 + rng.normal(0, 1, n).cumsum() for n in lengths}
    rows = [
        (n, "activity", month, float(level))
        for n in lengths
        for month, level in zip(month_starts(date(1970, 1, 1), 2 * n)[::2], levels[n])
    ]
    ignored_rows = [
        (40, "activity", date(1970, 2, 1), 0.0),
        (40, "activity", date(1970, 3, 9), 5.0),
    ]
    result_df = apply_hp_filter(make_df(spark, rows + ignored_rows, LONG_SCHEMA))
    trends = result_df.orderBy("month_start").toPandas().groupby("market_id").trend
    for n in lengths:
        second_diff = np.diff(np.eye(n), 2, axis=0)
        system_matrix = np.eye(n) + HP_LAMBDA_MONTHLY * second_diff.T @ second_diff
        expected = np.linalg.solve(system_matrix, levels[n])
        np.testing.assert_allclose(trends.get_group(n), expected, rtol=1e-9)


def test_hmm_recovers_simulated_volatility_regimes(spark):
    is_turbulent = np.arange(900) % 150 >= 100
    returns = np.random.default_rng(6).normal(0, np.where(is_turbulent, 0.015, 0.004))
    levels = 5 * np.cumprod(1 + returns)
    levels[420] *= 10
    days = weekdays(date(2021, 1, 4), 900)
    rows = [(1, day, float(level)) for day, level in zip(days, levels)]
    other_rows = [
        *((2, day, 3.0) for day in days[:600]),
        (3, days[0], 1.0),
        (3, days[1], 1.1),
    ]
    all_states, standalone_states = (
        fit_volatility_hmm(make_df(spark, quotes, SERIES_SCHEMA))
        .orderBy("obs_date")
        .toPandas()
        for quotes in (rows + other_rows, rows)
    )
    market_states = all_states[all_states.market_id == 1]
    assert ((market_states.state == "turbulent") == is_turbulent[1:]).mean() > 0.95
    assert market_states.calm_volatility.iloc[0] == pytest.approx(0.4, rel=0.15)
    assert market_states.turbulent_volatility.iloc[0] == pytest.approx(1.5, rel=0.15)
    assert set(all_states[all_states.market_id == 2].state) == {"calm"}
    assert all_states.filter(like="p_").stack(future_stack=True).between(0, 1).all()
    np.testing.assert_allclose(
        market_states.p_turbulent, standalone_states.p_turbulent, atol=1e-9
    )


def test_batched_hmm_fit_matches_single_market_fit():
    changes = np.random.default_rng(8).standard_t(3, (101, 400))
    for batched, standalone in zip(
        fit_states(changes, 5), fit_states(changes[:, :1], 5)
    ):
        np.testing.assert_allclose(batched[:, :1], standalone, atol=1e-12)
