import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from macroseries.llm import bk_tree
from macroseries.llm.queries import simhash_groups
from macroseries.llm.shingles import shingle_hashes
from macroseries.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    reference_components,
    generate_text,
    deterministic_settings,
    row_tuples,
    sample_rows,
    with_extra_columns,
)
from tests.support import settings


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42) for n in starts]
    bits = np.array(hashes, np.uint64)
    return sum(1 << n for n in range(64) if 2 * (bits >> n & 1).sum() > len(hashes))


def reference_groups(rows, max_distance):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(rows_with_id, 2)
        if (x ^ y).bit_count() <= max_distance
    ]
    roots = reference_components([doc_id for doc_id, _ in rows_with_id], edges)
    return sort_rows(
        (doc_id, value, roots.get(doc_id)) for doc_id, value in fingerprints
    )


def collect_unsigned_groups(groups):
    return sort_rows((n, value % 2**64, root) for n, value, root in groups.collect())


def generate_near_duplicates(count):
    rng = random.Random(0)
    original = generate_text(0, 400).split()
    for _ in range(count):
        words = list(original)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = str(rng.random())
        yield " ".join(words)


def test_sample_groups_match_brute_force(spark, sample_dir):
    groups = simhash_groups(spark, sample_dir).collect()
    actual = sort_rows(
        (doc_id, int(hex_value, 16), root) for doc_id, hex_value, root in groups
    )
    assert actual == reference_groups(
        sample_rows(sample_dir, "documents", "doc_id", "text"), 2
    )


@pytest.mark.parametrize(
    ("distance", "session"), [(0, {}), (2, LARGE_SCALE_SETTINGS), (3, {})]
)
def test_oversized_shards_preserve_all_links(spark, distance, session):
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(150),
                *(generate_text(n, 30) for n in range(1, 50)),
            ],
            -20,
        )
    )
    with settings(spark, session):
        groups = group_near_duplicates(
            documents(spark, rows), max_distance=distance, tree_size=4
        )
        assert collect_unsigned_groups(groups) == reference_groups(rows, distance)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 400_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, long_text + " more"]),
        (None, "one"),
        (4, "one"),
        (5, "ONE"),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "fingerprint", "component_id", "id"
    )
    assert collect_unsigned_groups(group_near_duplicates(docs)) == reference_groups(
        rows, 2
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (1, "A  b c"),
        (1, "A  b c"),
        (2, "d"),
        (4, None),
        (5, ""),
        (None, "d"),
    ]
    docs = with_extra_columns(documents(spark, rows), "dropped", "row")
    docs = docs.select(docs.columns[::-1])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert row_tuples(deduplicated, "doc_id", "text") == [
        (1, "A  b c"),
        (2, "d"),
        (4, None),
        (None, "d"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_shingle_hashes_match_spark_xxhash64(spark):
    (hashes,) = shingle_hashes("Tö  B\nc".encode(), 3)
    assert (
        hashes.view(np.int64)[0]
        == spark.range(1).select(F.xxhash64(F.lit("tö b c"))).first()[0]
    )


@deterministic_settings
@given(
    values=st.sets(st.integers(-64, 255), min_size=1),
    probes=st.lists(st.integers(-64, 255)),
    radius=st.integers(0, 4),
)
def test_bk_tree_returns_exactly_the_values_within_hamming_radius(
    values, probes, radius
):
    nodes = np.array(list(values), np.int64)
    queries = np.array(probes, np.int64)
    batches = bk_tree.search(nodes, bk_tree.build(nodes), queries, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch, strict=True)) == [
        (p, n)
        for p, probe in enumerate(probes)
        for n, node in enumerate(nodes.tolist())
        if ((probe ^ node) % 2**64).bit_count() <= radius
    ]
