import hashlib
import random
import re
from pathlib import Path

import pytest

from macroseries.llm.queries import repeat_report
from macroseries.llm.repeats import (
    with_repeated_spans_from_matches,
    with_repeated_spans,
    remove_repeats,
)
from macroseries.llm.suffix_index import IndexLayout, SuffixIndex
from tests.llm.corpora import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    row_tuples,
    sample_rows,
    with_extra_columns,
)
from tests.support import make_df, settings


def reference_cuts(rows, width=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[offset : offset + width], doc_id)
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for offset in range(0 if doc_id is None else len(data) - width + 1):
            if first_doc_ids[data[offset : offset + width]] < doc_id:
                removal_mask[offset : offset + width] = b"x" * width
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained,
            )
        )
    return sort_rows(results)


def collect_cuts(result):
    rows = result.select("doc_id", "removed", "kept").collect()
    return sort_rows(
        (n, list(map(tuple, spans)), bytes(retained)) for n, spans, retained in rows
    )


def generate_overlapping_texts(seed, count):
    """Generate texts from substrings of a few passages, many close to the minimum match length."""
    rng = random.Random(seed)
    passages = [generate_text(n, 30) for n in range(3)] + [
        "ab" * 80,
        "\x00" * 120,
        "é😀" * 40,
    ]

    def sample_substring():
        passage = rng.choice([*passages, generate_text(rng.getrandbits(30), 9)])
        start = rng.randrange(len(passage))
        return passage[start : start + rng.choice([5, 44, 47, 48, 49, 50, 51, 90])]

    ids = rng.sample(range(-count, count), count)
    return [
        (n * 2**40, "".join(sample_substring() for _ in range(rng.randint(0, 8))))
        for n in ids
    ]


def test_sample_repeat_report_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, spans, retained in reference_cuts(
        sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained).hexdigest()
        expected.append(
            (doc_id, len(retained) + n_removed, n_removed, len(spans), digest)
        )
    assert row_tuples(repeat_report(spark, sample_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("width", "batches", "session"),
    [(50, 1, {}), (50, 5, LARGE_SCALE_SETTINGS), (17, 3, {})],
)
def test_result_is_independent_of_batching_and_prefix_skew(
    spark, width, batches, session
):
    rows = generate_overlapping_texts(batches, 120)
    with settings(spark, session):
        result = with_repeated_spans(documents(spark, rows), width, batches)
        assert collect_cuts(result) == reference_cuts(rows, width)


def test_handles_edge_case_rows(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    long_text = generate_text(3, 60_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text[1000:],
                "z" * 300_000,
                "y" + "z" * 400_000,
            ]
        )
    ]
    rows += [
        (None, text_a),
        (20, text_a),
        (20, text_a),
        (20, text_a + text_b),
        (21, text_b),
        (21, "x" + text_a),
    ]
    # These would match only if the two halves were concatenated across a document boundary.
    rows += [(30, "q" * 25), (31, "r" * 25), (32, "q" * 25 + "r" * 25)]
    docs = with_extra_columns(
        documents(spark, rows), "kept", "removed", "repeats", "checksum", "spans"
    )
    result = with_repeated_spans(docs)
    assert result.columns == docs.columns
    assert collect_cuts(result) == reference_cuts(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_removal_respects_character_boundaries_and_drops_emptied_documents(spark):
    shared = "s" * 49
    rows = [
        ("é" + shared + "é", 1),
        ("A" + shared + "èB", 2),
        (shared + "é", 3),
        (None, 4),
    ]
    schema = "text string, doc_id int, n_chars bigint, kept string"
    docs = make_df(spark, [(*row, 0, "x") for row in rows], schema)
    result = remove_repeats(docs)
    assert result.dtypes == docs.dtypes
    assert row_tuples(result) == [
        ("", 4, 0, "x"),
        ("AB", 2, 2, "x"),
        (rows[0][0], 1, 51, "x"),
    ]


def test_index_merges_equal_levels_and_resumes_when_reopened(spark, tmp_path):
    rows = generate_overlapping_texts(9, 60)
    index_dir = str(tmp_path / "index")
    layout = IndexLayout(shards=3)
    index = SuffixIndex(spark, index_dir, layout)
    level_history = []
    for start in range(0, 60, 10):
        if start == 40:
            assert len(list(Path(index_dir).glob("*/is_level=true"))) == 1
            index = SuffixIndex(spark, index_dir, layout)
        index.add(documents(spark, rows[start : start + 10]))
        level_history.append(list(index.levels))
    assert level_history == [[0], [1], [0, 1], [2], [0, 2], [1, 2]]
    assert collect_cuts(
        with_repeated_spans_from_matches(
            documents(spark, rows), index.matches(), layout
        )
    ) == reference_cuts(rows)
    with pytest.raises(ValueError, match="layout"):
        SuffixIndex(spark, index_dir, IndexLayout(shards=4))
