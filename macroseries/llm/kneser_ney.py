"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) in Spark tables.

The model operates on UTF-8 bytes, so it needs no word segmentation or vocabulary, supports every
script, and detects malformed spacing, case and punctuation that a word-level model would miss.

The counts stay distributed. Documents are partitioned into blocks, each block's distinct n-grams
are joined to the counts, which are sharded by n-gram, and the matches are shuffled back to the
block. Even the most frequent n-gram thus occurs only once per block in the join.

An n-gram is encoded as an integer: a leading 1 followed by its bytes. Dropping the last byte gives
its context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macroseries.llm.buffers import sliding_byte_view, byte_view
from macroseries.llm.compression import compress_zstd, decompress
from macroseries.llm.corpus import count_blocks, text_bytes
from macroseries.llm.scratch import ScratchSpace

# Start and end sentinels. These bytes never occur in valid UTF-8.
BEGIN, END = 0xFE, 0xFF
# Every byte except BEGIN can be predicted.
VOCAB_SIZE = 255
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_NGRAM_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: the n-gram `counts` table and the `discounts` per order, starting at 1.

    For each `gram`, the table holds its own `count` and, as a context, the `total` count of its
    continuations and the discounted mass `reserved` for lower orders.
    """

    counts: DataFrame
    discounts: list[tuple[float, float, float]]

    @classmethod
    def train(cls, docs: DataFrame, order: int = 5) -> Self:
        """Train on all n-grams in the documents. An empty corpus gives a uniform distribution."""
        if not 1 <= order <= 7:
            raise ValueError("The order must lie between 1 and 7.")
        scratch = ScratchSpace(docs.sparkSession, "kneser-ney")

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                chunks = _iter_ngrams(byte_view(batch["text"])[0], order)
                chunk_counts = [pa.array(ngrams).value_counts() for ngrams in chunks]
                table = pa.Table.from_struct_array(pa.chunked_array(chunk_counts))
                totals = table.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                yield from totals.rename_columns(["gram", "count"]).to_batches()

        texts = docs.select(_pad_text(order).alias("text"))
        by_ngram = texts.mapInArrow(count_ngrams, "gram long, count long").groupBy(
            "gram"
        )
        highest_order = scratch.store(
            "highest", by_ngram.agg(F.sum("count").alias("count"))
        )
        # Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
        orders = [highest_order.withColumn("n", F.lit(order))]
        for n in range(order - 1, 0, -1):
            suffix = (F.col("gram") % 256**n + 256**n).alias("gram")
            orders.append(orders[-1].groupBy(suffix).count().withColumn("n", F.lit(n)))
        ngrams = scratch.store("grams", reduce(DataFrame.unionByName, orders))

        rare = (
            ngrams.where(F.col("count") <= 4)
            .groupBy("n", "count")
            .agg(F.count("*"))
            .collect()
        )
        count_freqs = {(n, count): freq for n, count, freq in rare}
        discounts = [
            estimate_discounts(
                [count_freqs.get((n, count), 0) for count in range(1, 5)]
            )
            for n in range(1, order + 1)
        ]
        discount = F.lit([list(values) for values in discounts])[F.col("n") - 1]
        contexts = ngrams.select(
            F.shiftright("gram", 8).alias("gram"),
            F.col("count").alias("total"),
            discount[F.least("count", F.lit(3)).cast("int") - 1].alias("reserved"),
        )
        combined = (
            ngrams.drop("n").unionByName(contexts, allowMissingColumns=True).fillna(0)
        )
        sums = (F.sum(name).alias(name) for name in ["count", "total", "reserved"])
        counts = scratch.store("counts", combined.groupBy("gram").agg(*sums))
        scratch.drop("highest", "grams")
        return cls(counts, discounts)

    def score(
        self, docs: DataFrame, keep: list[str], block_bytes: int = 32 << 20
    ) -> DataFrame:
        """Return each row's `keep` columns and the `perplexity` of its bytes and end sentinel."""
        order = len(self.discounts)
        discounts = self.discounts

        def list_ngrams(key: tuple, block: pa.Table) -> pa.Table:
            ngrams = _distinct_ngrams(byte_view(decompress(block["text"]))[0], order)
            join_keys = [
                np.array([_encode_ngram(bytes([BEGIN]) * n) for n in range(order)])
            ]
            for n in range(order, 0, -1):
                join_keys.append(ngrams := pd.unique(_ngram_suffixes(ngrams, n)))
            ngrams = np.sort(np.concatenate(join_keys))
            return pa.table(
                {
                    "gram": ngrams,
                    "block": np.full(len(ngrams), key[0].as_py(), np.int32),
                }
            )

        def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
            perplexities = _compute_perplexities(
                *byte_view(decompress(block["text"])), counts, discounts
            )
            return block.select(["row", "copies"]).append_column(
                "perplexity", [perplexities]
            )

        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(count_blocks(docs, block_bytes), parallelism)
        rows = docs.select(
            F.struct(*keep).alias("row"), compress_zstd(_pad_text(order)).alias("text")
        )
        rows = rows.withColumn("block", F.pmod(F.hash("row", "text"), F.lit(n_blocks)))
        blocks = rows.repartitionById(n_blocks, "block").groupBy("block", "row", "text")
        blocks = blocks.agg(F.count("*").alias("copies")).groupBy("block")
        matched = blocks.applyInArrow(list_ngrams, "gram long, block int").join(
            self.counts, "gram"
        )
        schema = (
            StructType([rows.schema["row"]])
            .add("copies", "long")
            .add("perplexity", "double")
        )
        counts_by_block = matched.repartitionById(n_blocks, "block").groupBy("block")
        scored = blocks.cogroup(counts_by_block).applyInArrow(score_block, schema)
        exploded = scored.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        )
        return exploded.select("row.*", "perplexity")


def estimate_discounts(count_freqs: list[int]) -> tuple[float, float, float]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = tuple(
        k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _pad_text(order: int) -> Column:
    return F.concat(
        F.lit(bytes([BEGIN]) * (order - 1)), text_bytes(), F.lit(bytes([END]))
    )


def _encode_ngram(symbols: bytes) -> int:
    return int.from_bytes(b"\x01" + symbols)


def _ngram_suffixes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (256**n - 1) | 256**n


def _iter_ngrams(data: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each predicted symbol of the padded texts, in bounded batches."""
    for start in range(0, len(data) - order + 1, _NGRAM_BATCH_SIZE):
        chunk = data[start : start + _NGRAM_BATCH_SIZE + order - 1]
        windows = sliding_byte_view(np.pad(chunk, (8 - order, 0)), ">i8").astype(
            np.int64
        )
        yield _ngram_suffixes(windows[chunk[order - 1 :] != BEGIN], order)


def _distinct_ngrams(data: np.ndarray, order: int) -> np.ndarray:
    return pd.unique(
        np.concatenate([pd.unique(ngrams) for ngrams in _iter_ngrams(data, order)])
    )


def _compute_perplexities(
    data: np.ndarray, offsets: np.ndarray, counts: pa.Table, discounts: list[tuple]
) -> np.ndarray:
    order = len(discounts)
    index = pd.Index(counts["gram"].to_numpy())
    # Unseen n-grams get index -1, which selects the appended zero.
    count, total, reserved = (
        np.append(counts[name], 0) for name in ["count", "total", "reserved"]
    )

    def compute_log_probs(ngrams: np.ndarray) -> np.ndarray:
        probs = np.full(len(ngrams), 1 / VOCAB_SIZE)
        for n, discount in enumerate(discounts, 1):
            suffixes = _ngram_suffixes(ngrams, n)
            freq = count[index.get_indexer(suffixes)]
            context = index.get_indexer(suffixes >> 8)
            mass = (
                freq
                - np.array([0, *discount])[freq.clip(max=3)]
                + reserved[context] * probs
            )
            np.divide(mass, total[context], out=probs, where=total[context] > 0)
        return np.log(probs)

    distinct = pd.Index(_distinct_ngrams(data, order))
    log_probs = compute_log_probs(distinct.to_numpy())
    ends = offsets - (order - 1) * np.arange(len(offsets))
    log_likelihoods = np.zeros(len(offsets) - 1)
    n_processed = 0
    for ngrams in _iter_ngrams(data, order):
        prefix_sums = np.concatenate(
            [[0], np.cumsum(log_probs[distinct.get_indexer(ngrams)])]
        )
        log_likelihoods += np.diff(
            prefix_sums[(ends - n_processed).clip(0, len(ngrams))]
        )
        n_processed += len(ngrams)
    return np.exp(-log_likelihoods / np.diff(ends))
