"""Pack documents into full training sequences with balanced compute cost.

Attention does not cross piece boundaries, so a sequence with one long piece costs more than one
with many short pieces. Pieces are therefore assigned longest first, each to the lowest-cost
sequence with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.llm.buffers import iter_text_slices
from macroseries.llm.corpus import count_blocks, document_id, text_bytes
from macroseries.llm.token_ids import Encoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " cost double, ids binary"
)
_PIECES_PER_BATCH = 1024
_SEQUENCE_BITS_PER_TASK = 36


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens: `linear * n + quadratic * n * n`.

    A transformer layer of width d takes about 24 d² n operations for its projections and 4 d n²
    for attention. The defaults use their ratio at a width of 768.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def __call__(self, n_tokens: int | np.ndarray) -> float | np.ndarray:
        return self.linear * n_tokens + self.quadratic * n_tokens * n_tokens


class Placement(NamedTuple):
    """Assignment of `length` tokens, from `start` in a document, to `offset` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def plan_balanced_packing(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[Placement]:
    """Yield placements that pack documents of the given lengths into the fewest sequences.

    Each document is first split into pieces of `capacity` tokens plus a remainder. If a piece does
    not fit in any sequence, it fills the one with the most free space and the overflow is requeued.
    Ties go to the lowest document and sequence index.
    """
    pending = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(pending)
    # Piece lengths never increase, so a sequence that fits this piece also fits any later one.
    unavailable = [
        (0, 0.0, sequence) for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    available: list[tuple[float, int, int]] = []
    while pending:
        negative_length, document, start = heapq.heappop(pending)
        length = -negative_length
        while unavailable and (unavailable[0][0] + length <= capacity or not available):
            n_used, total_cost, sequence = heapq.heappop(unavailable)
            heapq.heappush(available, (total_cost, sequence, n_used))
        total_cost, sequence, n_used = heapq.heappop(available)
        n_placed = min(length, capacity - n_used)
        yield Placement(document, start, n_placed, sequence, n_used)
        heapq.heappush(
            unavailable, (n_used + n_placed, total_cost + cost(n_placed), sequence)
        )
        if n_placed < length:
            heapq.heappush(pending, (n_placed - length, document, start + n_placed))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 1024,
    end_id: int = 0,
    cost: AttentionCost | None = None,
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`,
    `sequence_id`, `offset` within that sequence, `cost`, and `ids` as little-endian 32-bit integers.

    Documents are hash-partitioned into pools of at most about `pool_bytes` of text. Each pool is
    balanced independently and wastes less than one sequence. The result does not depend on the
    input partitioning. Sequence ids are unique but not consecutive. All rows are packed, including
    duplicates and rows with a null id. An empty text produces only `end_id`.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    cost = cost or AttentionCost()
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value)
        n_sequences = 0
        for pool in _pool_batches(batches, pool_bytes):
            base_sequence_id = (
                pool["task"][0].as_py() << _SEQUENCE_BITS_PER_TASK
            ) + n_sequences
            ids = encoder.encode(pool["text"])
            lengths = ids.value_lengths().to_numpy().astype(np.int64) + 1
            plan = np.array(
                list(plan_balanced_packing(lengths.tolist(), capacity, cost))
            )
            for batch_start in range(0, len(plan), _PIECES_PER_BATCH):
                document, start, length, sequence, offset = plan[batch_start:][
                    :_PIECES_PER_BATCH
                ].T
                pieces = zip(document, start, length, strict=True)
                yield pa.record_batch(
                    {
                        "doc_id": pool["doc_id"].take(document),
                        "start": start,
                        "length": length,
                        "doc_tokens": lengths[document],
                        "sequence_id": base_sequence_id + sequence,
                        "offset": offset,
                        "cost": cost(length.astype(float)),
                        "ids": [
                            _serialize_piece(ids[d], s, n, end_id) for d, s, n in pieces
                        ],
                    }
                )
            n_sequences += math.ceil(lengths.sum() / capacity)

    # Leave 10% headroom so that almost every partition fits in a single pool.
    n_partitions = count_blocks(docs, math.ceil(0.9 * pool_bytes))
    texts = docs.select(document_id(), text_bytes().alias("text"))
    texts = texts.withColumn(
        "task", F.pmod(F.hash("doc_id", "text"), F.lit(n_partitions))
    )
    partitioned = texts.repartitionById(n_partitions, "task").sortWithinPartitions(
        "doc_id", "text"
    )
    return partitioned.mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `ids`, `piece_lengths` (for the attention mask) and `cost`.

    Sequences are padded to `capacity` unless their length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("piece_lengths"),
        "cost",
        padded_ids.alias("ids"),
    )


def _pool_batches(
    batches: Iterator[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    remainder: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*remainder, batch]) if remainder else batch
        *full_slices, last_slice = iter_text_slices(rows["text"], pool_bytes)
        yield from (rows[pool_slice] for pool_slice in full_slices)
        remainder = [rows[last_slice]]
    yield from remainder


def _serialize_piece(ids: pa.ListScalar, start: int, length: int, end_id: int) -> bytes:
    piece = ids.values.to_numpy()[start : start + length].astype("<u4").tobytes()
    return piece if len(piece) == 4 * length else piece + end_id.to_bytes(4, "little")
