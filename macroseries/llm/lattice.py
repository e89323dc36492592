"""Optimal segmentation of words into pieces, using a vocabulary join and Viterbi decoding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.llm.buffers import (
    byte_view,
    split_words,
    lengths_to_offsets,
    iter_row_slices,
)
from macroseries.llm.piece_model import MAX_WORD_BYTES, PieceModel
from macroseries.operators.skew import broadcast_if_small

# Each edge is packed into one long for cheap aggregation: start in the high bits, piece id below.
_ID_BITS = 32
_STEPS_PER_BATCH = 1 << 15


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece `ids` for each `word`. Rows must be distinct and words must be non-empty.

    Substrings up to the maximum piece length are joined to the piece table. The matches form the
    edges of the word's lattice, and the Viterbi algorithm finds the best path. Single-character
    steps are always valid and have zero gain, so they need no edge. Input that is already
    partitioned by `word` is not shuffled again.
    """
    piece_table = model.table()
    decoder = _ViterbiDecoder(model, piece_table)

    @F.arrow_udf("array<int>")
    def find_best_path(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, edges in batches:
            step_counts = pc.add(edges.value_lengths(), pc.binary_length(texts))
            for rows in iter_row_slices(step_counts, _STEPS_PER_BATCH):
                yield decoder(texts[rows], edges[rows])

    pieces = broadcast_if_small(
        words.sparkSession.createDataFrame(piece_table.select(["piece", "id"]))
    )
    max_piece_len = max(map(len, model.pieces))
    word_len = F.greatest(F.length("word"), F.lit(2))
    # Spark uses sort-based aggregation for the edges, which is cheap on presorted input.
    sorted_words = words.filter(F.col("word").isNotNull()).sortWithinPartitions(
        *words.columns
    )
    ends = sorted_words.withColumn("end", F.explode(F.sequence(F.lit(2), word_len)))
    starts = F.sequence(
        F.greatest(F.col("end") - max_piece_len, F.lit(0)), F.col("end") - 2
    )
    substrings = ends.withColumn("start", F.explode(starts)).withColumn(
        "piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start"))
    )
    # Always keep the first substring so that words with no edges are not dropped.
    is_edge = F.col("id").isNotNull()
    matches = substrings.join(pieces, "piece", "left").filter(
        is_edge | (F.col("end") == 2)
    )
    edges = F.collect_list(
        F.shiftleft(F.col("start").cast("long"), _ID_BITS) + F.col("id")
    )
    lattices = matches.groupBy(*words.columns).agg(edges.alias("edges"))
    return lattices.withColumn("ids", find_best_path("word", "edges")).drop("edges")


class _ViterbiDecoder:
    """Computes the best-path piece ids for a batch of words from their lattice edges."""

    def __init__(self, model: PieceModel, piece_table: pa.Table) -> None:
        char_to_id = {
            piece: i for i, piece in enumerate(model.pieces) if len(piece) == 1
        }
        self._characters = pa.array(list(char_to_id), pa.large_binary())
        self._character_ids = pa.array(list(char_to_id.values()), pa.int32())
        self._first_byte_id = np.int32(model.first_byte_id)
        self._is_bpe = model.is_bpe
        self._sizes = np.array([len(piece) for piece in model.pieces], np.int16)
        gains = piece_table["gains"].combine_chunks()
        if model.is_bpe:
            gains = pa.array(
                map(_break_gain_ties, gains.to_pylist()), pa.list_(pa.int64())
            )
        self._gains = gains.take(
            pc.index_in(np.arange(len(model.pieces)), piece_table["id"])
        )

    def __call__(self, words: pa.Array, edges: pa.Array) -> pa.ListArray:
        characters, offsets = split_words(words, lambda data: data & 0xC0 != 0x80)
        word_idx = np.arange(len(words)).repeat(edges.value_lengths())
        starts, ids = np.divmod(edges.flatten().to_numpy(), 1 << _ID_BITS)
        first_pos, sizes = offsets[word_idx] + starts, self._sizes[ids]
        order = np.argsort((first_pos << _ID_BITS) + sizes)
        starts, ids, first_pos, sizes = (
            column[order] for column in (starts, ids, first_pos, sizes)
        )
        last_pos = first_pos + sizes - 1
        gains = self._gains.take(ids)
        scores = (
            _score_bpe_edges(gains, word_idx, starts)
            if self._is_bpe
            else gains.flatten().to_numpy()
        )
        is_best = _viterbi_forward(first_pos, last_pos, scores, offsets)

        # The step ending at each character is its best edge, or else the single character.
        char_ids = self._character_ids.take(pc.index_in(characters, self._characters))
        step_ids = char_ids.fill_null(-1).to_numpy().copy()
        step_sizes = np.ones(len(char_ids), int)
        step_ids[last_pos[is_best]], step_sizes[last_pos[is_best]] = (
            ids[is_best],
            sizes[is_best],
        )
        on_path = _viterbi_backtrack(step_sizes, offsets)

        # Byte fallback: an out-of-vocabulary character gets one id per byte.
        data, byte_offsets = byte_view(characters)
        token_ids = step_ids.repeat(np.diff(byte_offsets))
        mask = on_path.repeat(np.diff(byte_offsets)) & (token_ids < 0)
        mask[byte_offsets[:-1]] = on_path
        token_ids = np.where(token_ids < 0, data + self._first_byte_id, token_ids)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(mask)[byte_offsets[offsets]], token_ids[mask]
        )


def _break_gain_ties(gains: list[float]) -> list[int]:
    """Scale up a BPE piece's gains and decrement repeated values to make them distinct."""
    return [
        int(gain) * MAX_WORD_BYTES - gains[:i].count(gain)
        for i, gain in enumerate(gains)
    ]


def _score_bpe_edges(
    gains: pa.ListArray, word_idx: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Score each BPE edge as a bitmask with one bit per merge, ranked by gain within the word.

    Each bit exceeds all lower bits combined, so comparing summed scores is equivalent to comparing
    sorted lists of gains. Uses arbitrary-precision integers if a word needs more than 64 bits.
    """
    merge_counts = gains.value_lengths().to_numpy()
    merge_word_idx = word_idx.repeat(merge_counts)
    merge_gains = gains.flatten().to_numpy() - (starts * MAX_WORD_BYTES).repeat(
        merge_counts
    )
    merge_gains -= merge_gains.min(initial=0)
    base_keys = np.arange(word_idx.max(initial=0) + 1) * (
        merge_gains.max(initial=0) + 1
    )
    unique_keys, ranks = np.unique(
        base_keys[merge_word_idx] + merge_gains, return_inverse=True
    )
    ranks -= np.searchsorted(unique_keys, base_keys)[merge_word_idx]
    n_bits = int(ranks.max(initial=0)) + 1
    bits = np.array(
        [1 << rank for rank in range(n_bits)], np.uint64 if n_bits <= 64 else object
    )
    return np.add.reduceat(bits[ranks], lengths_to_offsets(merge_counts)[:-1])


def _viterbi_forward(
    first_pos: np.ndarray, last_pos: np.ndarray, scores: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the edges that end the best path up to their last character.

    `first_pos`, `last_pos` and the word `offsets` index into the concatenated characters of all
    words. Ties are broken in favour of the path whose last edge appears later in the input.
    """
    lengths = np.diff(offsets)
    pos_in_word = np.arange(offsets[-1]) - offsets[:-1].repeat(lengths)
    # The sentinel at index -1 holds the score of the empty path before each word.
    best = np.zeros(len(pos_in_word) + 1, scores.dtype)
    last_edge = np.full(len(pos_in_word), -1)
    prev_pos = np.where(pos_in_word[first_pos] > 0, first_pos - 1, -1)
    ends = pos_in_word[last_pos]
    for pos in range(1, lengths.max()):
        current = offsets[:-1][lengths > pos] + pos
        edges = np.flatnonzero(ends == pos)
        path_scores = best[prev_pos[edges]] + scores[edges]
        best[current] = best[current - 1]
        np.maximum.at(best, last_pos[edges], path_scores)
        last_edge[current] = np.where(
            best[current] == best[current - 1], last_edge[current - 1], -1
        )
        best_edges = edges[path_scores == best[last_pos[edges]]]
        np.maximum.at(last_edge, last_pos[best_edges], best_edges)
    return last_edge[last_pos] == np.arange(len(last_pos))


def _viterbi_backtrack(step_sizes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that end a step on their word's best path."""
    on_path = np.zeros(len(step_sizes), bool)
    word_starts = offsets[:-1]
    pos = offsets[1:] - 1
    while (active := pos >= word_starts).any():
        word_starts = word_starts[active]
        pos = pos[active]
        on_path[pos] = True
        pos -= step_sizes[pos]
    return on_path
