import random
from functools import cache
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from macroseries.llm.lattice import segment_words
from macroseries.llm.long_runs import LongRunSplitter
from macroseries.llm.piece_coding import decode_pieces, encode_pieces
from macroseries.llm.piece_model import MAX_WORD_BYTES, PieceModel
from macroseries.llm.queries import PIECE_MODEL, piece_round_trip
from macroseries.llm.token_ids import resolve_tokenizer_path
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
from tests.support import make_df, physical_plan, settings

TOKENIZER_PATH = resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(TOKENIZER_PATH))


def test_sample_matches_sentencepiece_and_round_trips(spark, sample_dir, library):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    actual = row_tuples(
        piece_round_trip(spark, sample_dir), "doc_id", "ids", "round_trip"
    )
    assert actual == sort_rows(
        (doc_id, library.encode(text), True) for doc_id, text in rows
    )


@pytest.mark.parametrize(("frequent", "session"), [(0, {}), (40, LARGE_SCALE_SETTINGS)])
def test_handles_edge_case_rows_and_all_piece_types(
    spark, model, library, frequent, session
):
    rng = random.Random(frequent)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        "a ▁ sign",
        "<s></s><unk><0x41>",
        "🜲 𓀀",
    ]
    texts += ["".join(rng.choices(model.pieces, k=12)) for _ in range(600)]
    texts += [
        unit * n + "x" for unit in [" ", "a", "=", "ab", "-"] for n in range(1, 40)
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one"), (4, "other")]
    docs = with_extra_columns(documents(spark, rows), "ids", "word", "key", "rare")
    with settings(spark, session):
        encoded = encode_pieces(docs, model, frequent)
        assert encoded.columns == docs.drop("text").columns
        actual = row_tuples(
            encoded.select("doc_id", "ids", decode_pieces("ids", model))
        )
    assert actual == sort_rows(
        (doc_id, library.encode(text or ""), (text or "").replace("▁", " "))
        for doc_id, text in rows
    )


def test_very_long_words_match_sentencepiece_and_round_trip(spark, model, library):
    texts = [
        "a" * 100_000,
        "é" * 3001,
        " " * 2000,
        generate_text(0, 900).replace(" ", ""),
    ]
    texts += [generate_text(1, 900).replace(" ", "").replace(".", ""), "ст" * 700]
    texts += [
        f"a rule {unit * n} ends" for unit in ["-", "=", "ha"] for n in (511, 512, 1031)
    ]
    rows = list(enumerate(texts))
    encoded = encode_pieces(documents(spark, rows), model)
    actual = row_tuples(encoded.select("doc_id", "ids", decode_pieces("ids", model)))
    assert actual == sort_rows(
        (doc_id, library.encode(text), text) for doc_id, text in rows
    )


@pytest.mark.parametrize("letters", ["ab", "etaoin", " ", "-=", "-= *", "остан", "é🜲e"])
def test_long_runs_split_into_bounded_chunks_at_piece_boundaries(
    model, library, letters
):
    rng = random.Random(letters)
    splitter = LongRunSplitter(model)
    for max_repeats in (1, 3, 40):
        text = "".join(
            rng.choice(letters) * rng.randint(1, max_repeats) for _ in range(900)
        )
        piece_bytes = model.spellings().take(library.encode(text)).to_pylist()
        split_offsets = sorted(splitter(f" {text}".encode()))
        assert set(split_offsets) <= set(accumulate(map(len, piece_bytes)))
        assert all(
            0 < end - start <= MAX_WORD_BYTES
            for start, end in pairwise([0, *split_offsets])
        )


def test_lattice_plan_uses_broadcast_join_and_arrow_udf_without_gains(
    spark, model, library
):
    segmented = segment_words(make_df(spark, [(" unsegmented",)], "word string"), model)
    plan = physical_plan(segmented)
    assert "BroadcastHashJoin" in plan
    # A column-expression fold would be interpreted per edge and need the gains copied to every edge.
    assert "ArrowEvalPython" in plan
    assert "gains" not in plan
    assert segmented.first().ids == library.encode("unsegmented")


@pytest.mark.parametrize("longest", [6, 250])
def test_words_with_few_or_hundreds_of_merges_match_sentencepiece(
    spark, model, library, longest
):
    rng = random.Random(longest)
    texts = {"a" * n for n in range(1, longest)} | {" " * n for n in range(1, longest)}
    for letters in ["etaoin", "-= *", "остан", "é🜲e"]:
        texts |= {
            "".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(100)
        }
    words = make_df(spark, [(f" {text}",) for text in texts], "word string")
    actual = dict(segment_words(words, model).collect())
    assert actual == {f" {text}": library.encode(text) for text in texts}


@pytest.mark.parametrize("is_bpe", [False, True])
@pytest.mark.parametrize("pieces", [["a"], ["a", "bb"]])
def test_words_without_lattice_edges_fall_back_to_characters_and_bytes(
    spark, pieces, is_bpe
):
    small_model = PieceModel(
        [*[""] * 256, *pieces], [-1.0] * (256 + len(pieces)), 0, is_bpe
    )
    words = make_df(spark, [("a",), ("é",), ("aéa",)], "word string")
    actual = dict(segment_words(words, small_model).collect())
    assert actual == {"a": [256], "é": [0xC3, 0xA9], "aéa": [256, 0xC3, 0xA9, 256]}


def test_unigram_tie_break_prefers_later_start_of_last_long_piece(spark):
    pieces, scores = ["a", "aaa"], [-2.5, -1.5]
    unigram = PieceModel(
        [*pieces, *[""] * 256], [*scores, *[0.0] * 256], len(pieces), False
    )
    words = make_df(spark, [("a" * 4,), ("a" * 8,)], "word string")
    assert dict(segment_words(words, unigram).collect()) == {
        "a" * 4: [0, 1],
        "a" * 8: [0, 0, 1, 1],
    }


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("a b"), None, -1, 10**6, 2],
        [model.first_byte_id + 255],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = ids_df.select(decode_pieces("ids", model)).collect()
    assert [row[0] for row in decoded] == ["", "", "a b", "�"]


def test_empty_input_returns_no_rows(spark, model):
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(0)
    pieces = ["a", "b", "c", "ab", "bc", "ca", "aa", "abc", "bca", "cab", "abca"]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    unigram = PieceModel(
        [*pieces, *[""] * 256], [*scores.values(), *[0] * 256], len(pieces), False
    )

    @cache
    def best_score(word):
        prefixes = [piece for piece in pieces if word.startswith(piece)]
        return max(
            (scores[piece] + best_score(word[len(piece) :]) for piece in prefixes),
            default=0,
        )

    words = {("".join(rng.choices("abc", k=rng.randint(1, 14))),) for _ in range(300)}
    segmented = segment_words(make_df(spark, list(words), "word string"), unigram)
    assert segmented.select(F.count("*")).first()[0] == len(words)
    for word, ids in segmented.collect():
        assert "".join(pieces[n] for n in ids) == word
        assert sum(scores[pieces[n]] for n in ids) == pytest.approx(best_score(word))


def test_unigram_model_preserves_most_likely_segmentation_of_very_long_word(spark):
    pieces = [" ", "a", "aaa"]
    scores = [-1.0, -2.5, -1.5]
    unigram = PieceModel(
        [*pieces, *[""] * 256], [*scores, *[0.0] * 256], len(pieces), False
    )
    encoded = encode_pieces(documents(spark, [(1, "aaa" * 1000)]), unigram)
    assert encoded.first().ids == [0, *[2] * 1000]
