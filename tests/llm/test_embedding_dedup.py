import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from macroseries.llm.embedding_dedup import (
    Calibration,
    count_collisions,
    group_near_vectors,
)
from macroseries.llm.queries import embedding_groups
from tests.llm.corpora import (
    LARGE_SCALE_SETTINGS,
    sort_rows,
    reference_components,
    row_tuples,
    sample_rows,
    with_extra_columns,
)
from tests.support import settings


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(noise - (noise * vectors).sum(1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_groups(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = l2_normalise(np.array([vector for _, vector in rows]))
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    roots = reference_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    degrees = zip(ids, adjacency.sum(1).tolist(), strict=True)
    return sort_rows((n, degree, roots[n], roots[n] == n) for n, degree in degrees)


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = reference_groups(
        sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    assert row_tuples(embedding_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("cell_size", "session"), [(1024, {}), (24, LARGE_SCALE_SETTINGS)]
)
def test_groups_exact_duplicates_chains_and_dense_clusters(spark, cell_size, session):
    rng = np.random.default_rng(0)
    base = l2_normalise(rng.standard_normal((150, 32)))
    chain = [base[:1]]
    for _ in range(6):
        chain.append(vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = vectors_at_cosine(base[[1] * 120], 0.975, rng)
    dense_clusters = [
        vectors_at_cosine(centre[[0] * 90], 0.996, rng)
        for centre in (base[1:], cluster, chain[3])
    ]
    duplicates = [cluster[[0] * 40], dense_clusters[0][:5], 3 * base[2:5]]
    vectors = np.vstack([base, *chain, cluster, *dense_clusters, *duplicates])
    rows = list(enumerate(rng.permutation(vectors).tolist(), -9))
    with settings(spark, session):
        groups = group_near_vectors(
            make_vectors_df(spark, rows), recall=1 - 1e-7, cell_size=cell_size
        )
        assert row_tuples(groups) == reference_groups(rows)


@pytest.mark.parametrize(("recall", "least"), [(0.9, 0.87), (0.999, 0.99)])
def test_meets_recall_just_above_threshold_with_no_links_just_below(
    spark, recall, least
):
    rng = np.random.default_rng(1)
    anchors = l2_normalise(rng.standard_normal((1200, 64)))
    neighbours = [
        vectors_at_cosine(anchors[:1000], 0.950001, rng),
        vectors_at_cosine(anchors[1000:], 0.949999, rng),
    ]
    rows = list(enumerate(np.vstack([anchors, *neighbours]).tolist()))
    groups = group_near_vectors(
        make_vectors_df(spark, rows), recall=recall, cell_size=100
    )
    linked_ids = [
        row.vec_id for row in groups.filter("n_links > 0 AND vec_id < 1200").collect()
    ]
    assert max(linked_ids) < 1000
    assert len(linked_ids) >= least * 1000


def test_links_are_independent_of_rounds_at_once(spark):
    rng = np.random.default_rng(3)
    anchors = l2_normalise(rng.standard_normal((200, 32)))
    rows = list(
        enumerate(np.vstack([anchors, vectors_at_cosine(anchors, 0.951, rng)]).tolist())
    )
    search = partial(
        group_near_vectors, make_vectors_df(spark, rows), recall=0.9, cell_size=50
    )
    assert row_tuples(search(rounds_at_once=1)) == row_tuples(
        search(rounds_at_once=100)
    )
    with pytest.raises(ValueError, match="at least one round"):
        search(rounds_at_once=0)


def test_link_counts_are_exact_for_very_large_cluster(spark):
    # Brute force would need about 20 billion pairwise comparisons.
    coordinates = [F.lit(1.0), *(F.rand(seed) / 20 for seed in range(7))]
    cluster_df = spark.range(200_000).select(
        F.col("id").alias("vec_id"), F.array(coordinates)
    )
    vectors_df = make_vectors_df(spark, [(-1, [-1.0] * 8)]).union(cluster_df)
    counts_df = (
        group_near_vectors(vectors_df).groupBy("n_links", "component_id").count()
    )
    assert row_tuples(counts_df) == [(0, -1, 1), (199_999, 0, 200_000)]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), (None, [1.0, 1.0])]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, None),
        (2, [1e300] * 2),
        (3, [1e-300] * 2),
    ]
    rows += [(4, [1.0, 1.0, 0.0]), (5, [1.0, 1.0]), (5, [-1.0, 1.0])]
    groups = group_near_vectors(
        with_extra_columns(make_vectors_df(spark, rows), "id", "kept", "digest")
    )
    singletons = [(n, 0, n, True) for n in [4, 5, *range(10, 22), None]]
    assert row_tuples(groups) == sort_rows(
        [*((n, 2, 1, n == 1) for n in (1, 2, 3)), *singletons]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_vectors(make_vectors_df(spark, [])).collect() == []


def test_collision_counts_are_exact_with_low_false_positive_rate():
    calibration = Calibration.for_recall(0.95, 0.999, cells=1, seed=0)
    projections = calibration.project(
        l2_normalise(np.random.default_rng(2).standard_normal((556, 64)))
    )
    queries = projections[:, :300]
    candidates = projections[:, 300:]
    counts = count_collisions(queries, candidates, calibration.half_window)
    distances = np.abs(queries[:, :, None] - candidates[:, None, :])
    assert np.array_equal(counts, (distances <= calibration.half_window).sum(0))
    assert (counts >= calibration.min_collisions).mean() < 0.001
