"""Tests for toxicity filtering. The insults and their obfuscated variants are synthetic test data."""

import math
import random
from collections import Counter

import pytest

from macroseries.llm.folding import normalize_words
from macroseries.llm.queries import is_held_out, toxicity_scores
from macroseries.llm.toxicity import Lexicon, TermMatcher, drop_toxic, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    row_tuples,
    sample_rows,
    with_extra_columns,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("You IDIOT!!", "you idiot"),
        ("1d10t, $tup!d l0$3r", "idiot stupid loser"),
        ("іdіоt ΜΟRΟΝ ｆｏｏｌ", "idiot moron fool"),
        ("id​i­ot", "idiot"),
        ("fool$$$ lam3", "fool lame"),
        ("costs $5 or 1337", "costs $5 or 1337"),
        ("Résumé_x\n漢字", "résumé x 漢字"),
    ],
)
def test_normalizes_words(text, words):
    assert normalize_words(text) == words.split()


def test_term_matcher_matches_brute_force_search():
    terms = ["a", "a b", "b b", "ab*"]
    exceptions = ["a c", "c a b"]
    matcher = TermMatcher(terms, exceptions)
    rng = random.Random(0)
    for _ in range(500):
        words = rng.choices(["a", "b", "c", "ab", "abc"], k=rng.randrange(12))
        spans = [
            (n, end) for n in range(len(words)) for end in range(n + 1, len(words) + 1)
        ]
        exception_spans = [
            (n, end) for n, end in spans if " ".join(words[n:end]) in exceptions
        ]
        match_counts = Counter(
            term_id
            for n, end in spans
            for term_id, term in enumerate(terms)
            if (
                term == " ".join(words[n:end])
                or (end == n + 1 and term == f"{words[n][:2]}*")
            )
            and not any(a <= n and end <= b for a, b in exception_spans)
        )
        expected = {
            term_id: count / (1 + len(words) / 200)
            for term_id, count in match_counts.items()
        }
        assert matcher.densities(", ".join(words)) == expected


def test_scores_account_for_weights_length_and_exceptions(spark):
    weighted_densities = {
        "Tr4sh!": 2 / 1.005,
        "trash and fool": 2.5 / 1.015,
        "trash " + "word " * 199: 2 / 2,
        "the trash  can": 0,
        "trash can trash": 2 / 1.015,
        "trashy foolish": 0,
        "word " * 999_999 + "fool": 0.5 / 5001,
    }
    docs = documents(spark, list(enumerate(weighted_densities)))
    scored = score_toxicity(docs, Lexicon({"trash": 2, "fool": 0.5})).orderBy("doc_id")
    actual = [row.score for row in scored.select("score").collect()]
    assert actual == pytest.approx(
        [1 - math.exp(-density) for density in weighted_densities.values()]
    )


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_held_out_f1_score_meets_minimum(spark, samples, size, least):
    labels = dict(sample_rows(str(samples / size), "labels", "doc_id", "toxic"))
    scored = toxicity_scores(spark, str(samples / size)).filter("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in scored if row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= least
    )


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    source_dir = samples / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    labels = spark.read.parquet(str(source_dir / "labels.parquet"))
    flipped = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    scores = [
        row_tuples(toxicity_scores(spark, str(data_dir)))
        for data_dir in (source_dir, tmp_path)
    ]
    assert scores[0] == scores[1]


def test_rare_words_in_duplicated_toxic_text_do_not_cause_false_positives(spark):
    duplicated_text = "dolt oaf " + " ".join(f"rare{letter}" for letter in "abcdefghij")
    toxic_texts = [
        f"{generate_text(n, 60)} dolt {generate_text(-n, 9)} oaf" for n in range(30)
    ] + [duplicated_text] * 30
    rows = list(
        enumerate([*toxic_texts, *(generate_text(n, 70) for n in range(100, 400))])
    )
    labels = [(n, int(n < 60)) for n, _ in rows] + [
        (None, 1),
        (70, None),
        (0, 0),
        (1, 1),
    ]
    lexicon = Lexicon.learn(
        documents(spark, rows), make_df(spark, labels, LABEL_SCHEMA)
    )
    unseen_docs = documents(
        spark,
        [(1, f"{generate_text(500, 60)} d0lt"), (2, f"{generate_text(501, 60)} rareb")],
    )
    assert row_tuples(drop_toxic(unseen_docs, lexicon), "doc_id") == [(2,)]


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (4, "one")]
    docs = with_extra_columns(
        documents(spark, [*rows, (None, "fool"), (4, "fool")]), "score", "toxic"
    )
    filtered = drop_toxic(docs, Lexicon({"fool": 1, "": 1, "?": 1}))
    assert row_tuples(filtered) == row_tuples(
        with_extra_columns(documents(spark, rows), "score", "toxic")
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_keeps_all_documents_when_training_data_is_empty(spark, rows):
    docs = documents(spark, rows)
    lexicon = Lexicon.learn(
        docs, make_df(spark, [(n, n % 2) for n, _ in rows], LABEL_SCHEMA), ()
    )
    assert lexicon.weights == {}
    assert row_tuples(drop_toxic(docs, lexicon)) == rows
