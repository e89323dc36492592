"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

A text's rate is the total weight of its matched terms, normalized by length, and its score is
1 - exp(-rate). This is a noisy-OR model: the probability of a toxic label if each match is an
independent cause of one. The weights are fitted under the same model.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.llm.buffers import iter_text_slices
from macroseries.llm.corpus import (
    document_id,
    sample_by_hash,
    unique_column_name,
    text_or_empty,
)
from macroseries.llm.folding import normalize_words
from macroseries.llm.scratch import ScratchSpace

TOXICITY_THRESHOLD = 0.3
# Harmless English phrases that contain an abusive word.
EXCEPTION_PHRASES = (
    "blue tit",
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

# Length smoothing: added to every word count so that one match cannot dominate a short text.
_LENGTH_UNIT = 200
_STEM_CHARS = 5
_WORD_COUNT_BATCH_BYTES = 8 << 20
# Minimum ratio of a candidate term's density in toxic texts to its density in clean texts.
_MIN_LIFT = 8
# Pseudo-counts added to each term's clean density to shrink the weights of rare terms. Stems
# get a stronger prior because they also match words not seen in training.
_WORD_PRIOR, _STEM_PRIOR = 1.0, 4.0
# Base rate used during fitting, so that a toxic label with no matches has non-zero probability.
_BACKGROUND_RATE = 0.002
# Early stopping keeps weight on all predictive terms; convergence would concentrate it on a few.
_EM_ITERATIONS = 15
_MIN_WEIGHT = 0.01


def _length_norm(word_count: int | np.ndarray) -> float | np.ndarray:
    return 1 + word_count / _LENGTH_UNIT


class TermMatcher:
    """Finds terms in a single pass over a text. A term ending in `*` matches as a prefix."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := " ".join(normalize_words(phrase)):
                pattern = (
                    f" {normalized}" if phrase.endswith("*") else f" {normalized} "
                )
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def densities(self, text: str) -> dict[int, float]:
        """Return length-normalized match counts by term index, skipping exception phrases."""
        words, counts = normalize_words(text), Counter()
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        exception_end = -1
        # Sort by start offset, then longest first, so a phrase precedes the terms it contains.
        for end, (term_id, _) in sorted(matches, key=lambda m: (m[0] - m[1][1], -m[0])):
            if term_id is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term_id] += 1
        return {
            term_id: count / _length_norm(len(words))
            for term_id, count in counts.items()
        }


@dataclass(frozen=True)
class Lexicon:
    """Words, phrases and stems with positive weights, plus phrases in which matches are ignored."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        exceptions: Sequence[str] = EXCEPTION_PHRASES,
        max_examples: int = 200_000,
        max_terms: int = 20_000,
    ) -> Self:
        """Learn words and stems from the documents that `labels` marks as `toxic` (1) or not (0).

        Samples at most `max_examples` labelled ids by hash and fits at most `max_terms`
        candidate terms. Duplicate texts count once. Null labels and ids are ignored, and an id
        with conflicting labels is treated as toxic. Without toxic examples the lexicon is empty.
        """
        doc_labels = labels.select(
            document_id(), (F.col("toxic") == 1).alias("toxic")
        ).dropna()
        doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        sample = F.broadcast(sample_by_hash(doc_labels, "doc_id", max_examples))
        texts = docs.select(
            document_id(), F.make_valid_utf8(text_or_empty()).alias("text")
        )
        scratch = ScratchSpace(docs.sparkSession, "lexicon")
        examples = scratch.store(
            "examples", texts.join(sample, "doc_id").drop("doc_id").distinct()
        )
        candidates = _select_candidate_terms(examples, max_terms)
        terms = candidates["term"].to_pylist()
        toxic_matches = _match_terms(examples.filter("toxic"), terms, exceptions)
        scratch.drop("examples")
        weights = fit_weights(toxic_matches, candidates["clean"].to_numpy())
        term_weights = zip(terms, weights.round(4).tolist(), strict=True)
        return cls(
            {term: weight for term, weight in term_weights if weight >= _MIN_WEIGHT},
            exceptions,
        )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1. It depends only on the text and needs no shuffle.

    Texts with no matches, including empty ones, score 0. Null ids and duplicate rows are kept.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    exceptions = list(lexicon.exceptions)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms, exceptions)
        for texts in batches:
            matches = (matcher.densities(text.as_py()).items() for text in texts)
            rates = (
                sum(weights[term_id] * density for term_id, density in hits)
                for hits in matches
            )
            yield pa.array([1 - math.exp(-rate) for rate in rates], pa.float64())

    return docs.withColumn(output_col, score(F.make_valid_utf8(text_or_empty())))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving the input schema."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, lexicon, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def fit_weights(toxic_matches: pa.Table, clean_densities: np.ndarray) -> np.ndarray:
    """Fit term weights to the labels by expectation maximization (EM).

    Responsibility for each toxic label is split among the text's terms by their current weights.
    Terms that merely co-occur with abusive ones, such as rare words in a heavily duplicated toxic
    text, lose their weight.
    """
    term_lists = toxic_matches["terms"].combine_chunks()
    text_ids = term_lists.value_parent_indices().to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    densities = toxic_matches["densities"].combine_chunks().flatten().to_numpy()
    weights = np.ones(len(clean_densities))
    exposure = np.bincount(term_ids, densities, len(weights)) + clean_densities
    for _ in range(_EM_ITERATIONS):
        contributions = weights[term_ids] * densities
        scores = -np.expm1(
            -np.bincount(text_ids, contributions, len(term_lists)) - _BACKGROUND_RATE
        )
        weights = (
            np.bincount(term_ids, contributions / scores[text_ids], len(weights))
            / exposure
        )
    return weights


def _count_words(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Sum each `word`'s density in `toxic` and `clean` texts, and count its `toxic_texts`."""
    normalized = (normalize_words(text.as_py()) for text in examples["text"])
    word_lists = pa.concat_arrays(
        [pa.array([words], pa.list_(pa.string())) for words in normalized]
    )
    words = word_lists.flatten().dictionary_encode()
    text_ids = word_lists.value_parent_indices().to_numpy()
    word_ids = words.indices.to_numpy()
    vocab_size = len(words.dictionary)
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)[text_ids]
    densities = 1 / _length_norm(word_lists.value_lengths().to_numpy())[text_ids]
    distinct_per_text = np.unique(text_ids[is_toxic] << 32 | word_ids[is_toxic]).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "word": words.dictionary,
            "toxic": np.bincount(word_ids, densities * is_toxic, vocab_size).astype(
                float
            ),
            "clean": np.bincount(word_ids, densities * ~is_toxic, vocab_size).astype(
                float
            ),
            "toxic_texts": np.bincount(distinct_per_text, minlength=vocab_size),
        }
    )


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Return the words and stems with high lift in toxic texts, with smoothed `clean` densities."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _WORD_COUNT_BATCH_BYTES):
                yield _count_words(batch[row_slice])

    word_stats = examples.mapInArrow(
        count_partition, "word string, toxic double, clean double, toxic_texts long"
    )
    stem = F.concat(F.left("word", F.lit(_STEM_CHARS)), F.lit("*"))
    word_forms = F.array_compact(
        F.array("word", F.when(F.length("word") >= _STEM_CHARS, stem))
    )
    sums = (
        F.round(F.sum(name), 6).alias(name)
        for name in ["toxic", "clean", "toxic_texts"]
    )
    term_stats = (
        word_stats.withColumn("term", F.explode(word_forms)).groupBy("term").agg(*sums)
    )
    num_toxic, num_clean = examples.select(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    candidates = term_stats.filter(
        (F.col("toxic_texts") > 1)
        & (F.col("toxic") * num_clean > _MIN_LIFT * F.col("clean") * num_toxic)
    )
    prior = F.when(F.col("term").endswith("*"), _STEM_PRIOR).otherwise(_WORD_PRIOR)
    smoothed = candidates.withColumn("clean", F.col("clean") + prior)
    return (
        smoothed.orderBy(F.col("clean") / F.col("toxic"), "term")
        .limit(max_terms)
        .toArrow()
    )


def _match_terms(
    examples: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> pa.Table:
    """Return the indices of the matched `terms` and their `densities` for each example."""
    schema = pa.schema(
        {"terms": pa.list_(pa.int32()), "densities": pa.list_(pa.float64())}
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, exceptions)
        for batch in batches:
            matches = [matcher.densities(text.as_py()) for text in batch["text"]]
            columns = [list(hits) for hits in matches], [
                list(hits.values()) for hits in matches
            ]
            yield pa.record_batch(list(columns), schema=schema)

    return examples.mapInArrow(
        match_partition, "terms array<int>, densities array<double>"
    ).toArrow()
