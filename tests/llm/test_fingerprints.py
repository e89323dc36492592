import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from macroseries.llm.fingerprints import (
    ScaledSketch,
    containment,
    fingerprint_documents,
    resemblance,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    row_tuples,
    with_extra_columns,
)
from tests.support import make_df, physical_plan


def reference_sketch(*texts):
    hashes = set()
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, min(len(words), 1)))
        hashes |= {
            xxh64_intdigest(b" ".join(words[n : n + 5]), 42) >> 1 for n in starts
        }
    return sorted(value for value in hashes if value < 2**60) or sorted(hashes)[:1]


def sketch_pairs(spark, pairs):
    texts = make_df(spark, pairs, "left string, right string")
    return texts.select(
        *(ScaledSketch().of(column).alias(column) for column in texts.columns)
    )


def test_sketch_contains_every_hash_below_threshold(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 300_000), "same " * 99]),
        (None, "one"),
        (4, "one"),
    ]
    result = fingerprint_documents(
        with_extra_columns(documents(spark, rows), "fingerprint", "other")
    )
    assert result.columns == ["doc_id", "text", "fingerprint", "other"]
    expected = sort_rows((doc_id, reference_sketch(text)) for doc_id, text in rows)
    assert row_tuples(result, "doc_id", "fingerprint") == expected


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage = generate_text(1, 2000)
    unrelated = generate_text(2, 2000)
    long_text = f"{generate_text(3, 100_000)} {passage} {generate_text(4, 100_000)}"
    pairs = sketch_pairs(
        spark,
        [
            (passage, long_text),
            (passage + unrelated, long_text),
            (unrelated, long_text),
        ],
    )
    estimates = pairs.select(containment("left", "right"), resemblance("left", "right"))
    full_overlap, half_overlap, no_overlap = estimates.collect()
    assert tuple(full_overlap) == (1.0, pytest.approx(0.01, abs=0.003))
    assert half_overlap[0] == pytest.approx(0.5, abs=0.07)
    assert no_overlap[0] < 0.01


def test_merged_sketch_equals_sketch_of_union(spark):
    texts = ["", "a", "b c", generate_text(1, 8), generate_text(2, 500)]
    pairs = [(left, right) for left in texts for right in texts]
    merged = sketch_pairs(spark, pairs).select(ScaledSketch().merge("left", "right"))
    assert [row[0] for row in merged.collect()] == [
        reference_sketch(*pair) for pair in pairs
    ]


def test_similarity_of_empty_and_short_texts(spark):
    pairs = sketch_pairs(
        spark, [(None, ""), ("", "a"), ("a", ""), ("a", "A"), ("a", "b")]
    )
    actual = pairs.select(
        containment("left", "right"), resemblance("left", "right")
    ).collect()
    assert list(map(tuple, actual)) == [(1, 1), (1, 0), (0, 0), (1, 1), (0, 0)]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    result = fingerprint_documents(
        spark.range(0).withColumn("text", F.col("id").cast("string"))
    )
    assert result.collect() == []
    assert "Exchange" not in physical_plan(result)
