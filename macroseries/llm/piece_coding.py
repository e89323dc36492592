"""SentencePiece encoding and decoding of a corpus.

Texts are split into *words* wherever no piece can span two adjacent characters, and each distinct
word is segmented once. A bounded number of frequent words is broadcast, and only the rare words
are joined back to their documents, so frequent words never become skewed join keys.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName
from macroseries.llm.buffers import (
    sliding_byte_view,
    to_binary_array,
    byte_view,
    split_words,
    concat_lists,
    lengths_to_offsets,
    iter_row_slices,
    iter_text_slices,
)
from macroseries.llm.compression import compress_zstd, decompress
from macroseries.llm.corpus import unique_column_name, text_or_empty
from macroseries.llm.lattice import segment_words
from macroseries.llm.long_runs import LongRunSplitter
from macroseries.llm.piece_model import MAX_WORD_BYTES, METASPACE, PieceModel
from macroseries.llm.scratch import ScratchSpace
from macroseries.llm.word_index import WordIndex

_TEXT_BYTES_PER_BATCH = 4 << 20
_IDS_PER_BATCH = 1 << 18


class PreTokenizer:
    """Splits texts into words that can be segmented independently."""

    def __init__(self, model: PieceModel) -> None:
        self._separable = model.separable_pairs()
        self._cut_run = LongRunSplitter(model)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array, np.ndarray]]:
        """Yield the row slice, words and per-text word offsets for each batch of texts."""
        for rows in iter_text_slices(texts, _TEXT_BYTES_PER_BATCH):
            starts_word = partial(
                self._starts_word, text_offsets=byte_view(texts[rows])[1]
            )
            yield rows, *split_words(texts[rows], starts_word)

    def _starts_word(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._separable.take(sliding_byte_view(data, ">u2"))
        is_start[text_offsets] = True
        boundaries = np.flatnonzero(is_start)
        for word_idx in np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES):
            start, end = boundaries[word_idx : word_idx + 2]
            is_start[start:][self._cut_run(data[start:end].tobytes())] = True
        return is_start[:-1]


class PieceDecoder:
    """Decodes lists of piece ids to bytes."""

    def __init__(self, model: PieceModel) -> None:
        self._spellings = pa.concat_arrays(
            [model.spellings(), pa.array([b""], pa.large_binary())]
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        pieces = self._spellings.take(
            np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        )
        data, offsets = byte_view(pieces)
        texts = to_binary_array(
            data, offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0))]
        )
        return texts.cast(pa.binary())


class FrequentWordCache:
    """Broadcast lookup of piece ids for up to `count` of a lexicon's most frequent words."""

    def __init__(
        self, lexicon: DataFrame, count: int, pre_tokenizer: PreTokenizer
    ) -> None:
        # Find the cutoff with a histogram. A sort would send each partition's top words to one task.
        bucket = F.floor(8 * F.log2("uses"))
        histogram = sorted(lexicon.groupBy(bucket).count().collect(), reverse=True)
        n_buckets = sum(
            n_words <= count for n_words in accumulate(size for _, size in histogram)
        )
        top_words = lexicon.filter(
            bucket.isin([b for b, _ in histogram[:n_buckets]])
        ).drop("uses")
        self._table = lexicon.sparkSession.sparkContext.broadcast(
            top_words.toArrow().combine_chunks()
        )
        self._cut = pre_tokenizer

    def list_rare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each uncached `word` in `text` with its row's `key` and its position, `place`."""
        for batch in batches:
            for rows, words, offsets in self._cut(batch["text"]):
                rare_idx = np.flatnonzero(self._index(words) < 0)
                text_idx = np.searchsorted(offsets, rare_idx, "right") - 1
                yield pa.record_batch(
                    {
                        "key": batch["key"][rows].take(text_idx),
                        "place": (rare_idx - offsets[text_idx]).astype(np.int32),
                        "word": words.take(rare_idx).cast(pa.string()),
                    }
                )

    def encode(self, texts: pa.Array, rare_ids: pa.Array) -> Iterator[pa.ListArray]:
        """Yield piece ids in batches, given the ids of each text's rare words in order."""
        cached_ids = self._table.value["ids"].combine_chunks()
        for rows, words, offsets in self._cut(texts):
            indices = self._index(words)
            indices[indices < 0] = len(cached_ids) + np.arange((indices < 0).sum())
            entries = pa.concat_arrays(
                [cached_ids, rare_ids[rows].flatten().cast(cached_ids.type)]
            )
            yield concat_lists(entries.take(indices), offsets)

    @cached_property
    def _index(self) -> WordIndex:
        return WordIndex(self._table.value["word"].combine_chunks())


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    max_frequent_words: int = 300_000,
    decode: bool = False,
) -> DataFrame:
    """Replace `text` with its piece `ids`, matching the output of SentencePiece.

    The ids match for words of any length, and an empty text has no ids. All rows are returned,
    including duplicates and rows with a null id.

    `max_frequent_words` limits the broadcast size and does not affect the result. If `decode` is
    set, the ids are also decoded into a `decoded` column in the same task, for round-trip checks.
    """
    scratch = ScratchSpace(docs.sparkSession, "pieces")
    pre_tokenizer = PreTokenizer(model)
    lexicon = scratch.store(
        "lexicon", segment_words(_count_words(docs, pre_tokenizer), model)
    )
    cache = FrequentWordCache(lexicon, max_frequent_words, pre_tokenizer)
    decoder = PieceDecoder(model)

    @F.arrow_udf("ids array<int>, spelt binary")
    def encode_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, rare_ids in batches:
            for ids in cache.encode(decompress(texts), rare_ids):
                decoded_bytes = (
                    decoder(ids) if decode else pa.nulls(len(ids), pa.binary())
                )
                yield pa.StructArray.from_arrays([ids, decoded_bytes], ["ids", "spelt"])

    # Identical texts have the same rare words, but keying on text alone would skew on duplicates.
    join_key = F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64(text_or_empty()).alias("text")
    )
    text = _normalize_text()
    rare_words = docs.select(join_key.alias("key"), text.alias("text")).mapInArrow(
        cache.list_rare, "key struct<id: long, text: long>, place int, word string"
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"].alias(
        "ids"
    )
    rare_lookup = scratch.store(
        "rare", rare_words.join(lexicon, "word").groupBy("key").agg(ordered_ids)
    )
    scratch.drop("lexicon")
    rare_col = unique_column_name(docs, "rare")
    texts = docs.withColumn(
        "text", F.struct(join_key.alias("key"), compress_zstd(text).alias("packed"))
    )
    join_condition = F.col("text.key") == F.col(rare_col)["key"]
    joined = texts.join(
        rare_lookup.select(F.struct("*").alias(rare_col)), join_condition, "left"
    )
    encoded = joined.withColumn(
        "text", encode_texts("text.packed", F.col(rare_col)["ids"])
    )
    decoded_cols = {"decoded": _bytes_to_text(F.col("text.spelt"))} if decode else {}
    return encoded.withColumns({"ids": F.col("text.ids"), **decoded_cols}).drop(
        "text", rare_col
    )


def decode_pieces(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode piece ids to the original text, with any `▁` replaced by a space.

    Null arrays decode to an empty string. Null, control and unknown ids are skipped, and byte ids
    that are not valid UTF-8 decode to U+FFFD.
    """
    decoder = PieceDecoder(model)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in iter_row_slices(
                id_lists.value_lengths().fill_null(0), _IDS_PER_BATCH
            ):
                yield decoder(id_lists[rows])

    return _bytes_to_text(decode_ids(ids))


def _bytes_to_text(decoded_bytes: Column) -> Column:
    return F.regexp_replace(F.make_valid_utf8(decoded_bytes.cast("string")), r"\A ", "")


def _normalize_text() -> Column:
    text = F.replace(F.make_valid_utf8(text_or_empty()), F.lit(METASPACE), F.lit(" "))
    return F.concat(F.when(text_or_empty() == "", "").otherwise(" "), text).cast(
        "binary"
    )


def _count_words(docs: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [words for _, words, _ in pre_tokenizer(batch["text"])]
            unique_words, freqs = (
                pa.chunked_array(chunks, pa.large_binary()).value_counts().flatten()
            )
            yield pa.record_batch(
                {"word": unique_words.cast(pa.string()), "uses": freqs}
            )

    counts = docs.select(_normalize_text().alias("text")).mapInArrow(
        count_per_batch, "word string, uses long"
    )
    return counts.repartition("word").groupBy("word").agg(F.sum("uses").alias("uses"))
