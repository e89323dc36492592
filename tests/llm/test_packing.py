import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macroseries.llm.packing import (
    AttentionCost,
    assemble_sequences,
    plan_balanced_packing,
    pack_documents,
)
from macroseries.llm.queries import PACKING_TOKENIZER, packed_pieces
from macroseries.llm.token_ids import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    deterministic_settings,
    row_tuples,
    sample_rows,
    with_extra_columns,
)

TOKENIZER_PATH = resolve_tokenizer_path(PACKING_TOKENIZER)


def reference_token_ids(texts, path=TOKENIZER_PATH):
    tokenizer = Tokenizer.from_file(str(path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def filled(spans):
    """Return the total span length per key, asserting spans start at zero with no gaps or overlaps."""
    ends = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == ends[key] and length > 0
        ends[key] += length
    return ends


def test_sample_tokens_are_packed_exactly_once_with_minimal_padding(spark, sample_dir):
    doc_ids, texts = zip(
        *sample_rows(sample_dir, "documents", "doc_id", "text"), strict=True
    )
    ids = {
        n: [*tokens, 0]
        for n, tokens in zip(doc_ids, reference_token_ids(texts), strict=True)
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        piece_ids = np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_ids),
            len(ids[piece.doc_id]),
        )
    assert filled((p.doc_id, p.start, p.length) for p in pieces) == {
        n: len(ids[n]) for n in ids
    }
    lengths = filled((p.sequence_id, p.offset, p.length) for p in pieces).values()
    assert max(lengths) == 1024
    assert 1024 * len(lengths) - sum(lengths) < 1024


def test_assigns_longest_piece_to_lowest_cost_sequence_with_capacity():
    quadratic_cost = AttentionCost(linear=0, quadratic=1)
    assignments = [
        (p.document, p.sequence)
        for p in plan_balanced_packing([3, 6, 4, 2, 3], 10, quadratic_cost)
    ]
    assert assignments == [(1, 0), (2, 1), (0, 1), (4, 1), (3, 0)]


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    lengths = [
        int(n) + 1 for n in np.random.default_rng(0).exponential(90, 3000).clip(max=600)
    ]
    cost = AttentionCost()
    balanced_costs = defaultdict(float)
    for piece in plan_balanced_packing(lengths, 1024, cost):
        balanced_costs[piece.sequence] += cost(piece.length)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 1024))
    sequential_costs = np.bincount(boundaries[:-1] // 1024, cost(np.diff(boundaries)))[
        :-1
    ]
    assert np.var(list(balanced_costs.values())) < 0.6 * np.var(sequential_costs)


@deterministic_settings
@given(st.lists(st.integers(1, 60)), st.integers(1, 20))
def test_packing_uses_minimum_number_of_sequences(lengths, capacity):
    plan = list(plan_balanced_packing(lengths, capacity, AttentionCost()))
    assert filled((p.document, p.start, p.length) for p in plan) == dict(
        enumerate(lengths)
    )
    sequence_lengths = filled((p.sequence, p.offset, p.length) for p in plan)
    assert len(sequence_lengths) == math.ceil(sum(lengths) / capacity)
    assert all(length <= capacity for length in sequence_lengths.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "\n",
        " ",
        " ",
        "\x85",
        "a",
        "é",
        "漢",
        "'s",
        "1",
        ".",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    encoder = Encoder(resolve_tokenizer_path(name).read_text("utf-8"))
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        texts, resolve_tokenizer_path(name)
    )


def test_packs_edge_case_rows_across_pools_regardless_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)]),
        (None, "no id"),
        (4, "one"),
        (4, "other"),
    ]
    rows += [(100 + n, generate_text(n, 300)) for n in range(200)]
    docs = with_extra_columns(documents(spark, rows), "ids", "start", "length")
    input_dfs = [docs, docs.coalesce(1)]
    packed_dfs = [
        pack_documents(df, TOKENIZER_PATH, 100, end_id=7, pool_bytes=90_000)
        for df in input_dfs
    ]
    assert row_tuples(packed_dfs[0]) == row_tuples(packed_dfs[1].coalesce(1))
    pieces = packed_dfs[0].collect()
    actual = [
        (str(piece.doc_id), pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ]
    tokenized_rows = zip(
        rows, reference_token_ids(text for _, text in rows), strict=True
    )
    assert sorted(actual) == sorted(
        (str(doc_id), pos, token)
        for (doc_id, _), ids in tokenized_rows
        for pos, token in enumerate([*ids, 7])
    )
    assert (
        max(filled((p.sequence_id, p.offset, p.length) for p in pieces).values()) == 100
    )


@pytest.mark.parametrize(("texts", "padding"), [(["a b", ""], 0), (["a b", "c"], 3)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, texts, padding
):
    pieces = pack_documents(
        documents(spark, list(enumerate(texts))), TOKENIZER_PATH, capacity=8
    )
    (sequence,) = assemble_sequences(pieces, capacity=8, pad_id=9).collect()
    first, second = reference_token_ids(texts)
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *first,
        0,
        *second,
        0,
        *[9] * padding,
    ]
    assert sequence.piece_lengths == [len(first) + 1, len(second) + 1]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH).collect() == []
