import math
from collections import Counter, defaultdict

import pytest

from macroseries.llm.kneser_ney import (
    BEGIN,
    END,
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from macroseries.llm.quality_filter import score_quality
from macroseries.llm.queries import quality_ratings
from tests.llm.corpora import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_extra_columns,
)
from tests.support import make_df, settings

SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = (
                0,
                *estimate_discounts([counts_of_counts[k] for k in range(1, 5)]),
            )
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        data = bytes([BEGIN] * (self.order - 1)) + (text or "").encode() + bytes([END])
        return [data[n : n + self.order] for n in range(len(data) - self.order + 1)]

    def chance(self, ngram):
        if not ngram:
            return 1 / 255
        backoff_prob = self.chance(ngram[1:])
        next_counts = self.after[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not next_counts:
            return backoff_prob
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in next_counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        log_probs = (
            count * math.log(self.chance(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(-sum(log_probs) / ngram_counts.total())


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([60, 20, 10, 5]) == pytest.approx((0.6, 1.1, 1.8))
    assert estimate_discounts([60, 20, 0, 0]) == FALLBACK_DISCOUNTS
    assert estimate_discounts([60, 1, 50, 5]) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize(
    ("order", "session"), [(1, {}), (3, LARGE_SCALE_SETTINGS), (7, {})]
)
def test_perplexities_match_reference_model(spark, order, session):
    train_texts = [*(generate_text(n, 150) for n in range(20)), *EDGE_CASE_TEXTS[:6]]
    reference = ReferenceNgramModel(train_texts, order)
    context = b" the re"[: order - 1]
    symbols = [bytes([n]) for n in range(256) if n != BEGIN]
    assert sum(
        reference.chance(context + symbol) for symbol in symbols
    ) == pytest.approx(1)

    texts = [
        *EDGE_CASE_TEXTS,
        train_texts[0],
        generate_text(50, 300) * 700,
        *(generate_text(n, 20) for n in range(60, 90)),
    ]
    with settings(spark, session):
        model = KneserNeyModel.train(
            documents(spark, list(enumerate(train_texts))), order
        )
        scored = model.score(documents(spark, list(enumerate(texts))), ["doc_id"])
        actual = [row.perplexity for row in scored.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-6
    )


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = dict(sample_rows(data_dir, "labels", "doc_id", "quality"))
    scored = quality_ratings(spark, data_dir).filter("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in scored if row.doc_id in labels
    )
    assert confusion[1, True] >= 0.99 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] >= 0.8 * (confusion[0, True] + confusion[0, False])


def test_applies_per_language_thresholds_with_edge_case_rows(spark):
    repetitive = [(n, "la li la lu " * (20 + n), "plain") for n in range(60)]
    varied = [(n, generate_text(n, 200), None) for n in range(100, 160)]
    untrusted = [
        (200, generate_text(200, 200), "plain"),
        (201, generate_text(200, 200), None),
        (202, None, None),
    ]
    untrusted += [(203, "#$%&", "unknown"), (None, "#$%&", None), (None, "#$%&", None)]
    docs = make_df(spark, repetitive + varied + untrusted, SCHEMA)
    trusted_ids = make_df(
        spark, [(None,), *((n,) for n in [*range(160), 1])], "doc_id bigint"
    )
    scored = score_quality(
        with_extra_columns(docs, "kept", "trusted", "row", "block"), trusted_ids
    ).collect()
    assert len(scored) == docs.count()
    assert Counter(row.doc_id for row in scored if not row.kept) == {
        200: 1,
        202: 1,
        None: 2,
    }
    assert [row.threshold for row in scored if row.lang == "unknown"] == [None]
    tier_counts = Counter(row.tier for row in scored if row.lang is None)
    assert all(18 <= tier_counts[tier] <= 25 for tier in ["head", "middle", "tail"])


@pytest.mark.parametrize("rows", [[], [(1, "text", "en")]])
def test_keeps_all_documents_when_trusted_set_is_empty(spark, rows):
    scored = score_quality(
        make_df(spark, rows, SCHEMA), make_df(spark, [], "doc_id bigint")
    ).collect()
    assert [(row.perplexity, row.kept) for row in scored] == [(255, True)] * len(rows)
