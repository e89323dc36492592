"""Split runs that are too long for a single lattice, such as a line of a thousand dashes.

Every subpath of an optimal path is also optimal, so splitting a run only at piece boundaries on
that path preserves its segmentation. A single linear-time pass finds these boundaries.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import pyarrow as pa

from macroseries.llm.piece_model import (
    MAX_WORD_BYTES,
    UNKNOWN_SCORE,
    PieceModel,
    merge_greedily,
)

_PAIR_CACHE_SIZE = 1 << 16


class LongRunSplitter:
    """Finds byte offsets of piece boundaries in a run, at most `MAX_WORD_BYTES` apart."""

    def __init__(self, model: PieceModel) -> None:
        weights = model.weights()
        # Few tasks see a long run, so keep the vocabulary in Arrow arrays until it is needed.
        self._packed = pa.array(list(weights)), pa.array(list(weights.values()))
        self._longest = max(map(len, weights))
        self._is_bpe = model.is_bpe

    def __call__(self, run: bytes) -> list[int]:
        text = run.decode()
        last_lengths = (
            self._last_merged(text) if self._is_bpe else self._last_likeliest(text)
        )
        boundaries = [len(run)]
        end = len(text)
        offset = len(run)
        while end:
            piece_bytes = len(text[end - last_lengths[end] : end].encode())
            if boundaries[-1] - offset + piece_bytes > MAX_WORD_BYTES:
                boundaries.append(offset)
            end = end - last_lengths[end]
            offset = offset - piece_bytes
        return boundaries

    @cached_property
    def _weights(self) -> dict[str, float]:
        return dict(zip(*(column.to_pylist() for column in self._packed), strict=True))

    def _starts(self, text: str, end: int) -> Iterator[int]:
        """Yield the start of each edge ending at `end`. A single-character step is always valid."""
        for start in range(max(end - self._longest, 0), end - 1):
            if text[start:end] in self._weights:
                yield start
        yield end - 1

    def _last_merged(self, text: str) -> Sequence[int]:
        """Return the length of the last BPE piece of every prefix.

        A path is the BPE segmentation if and only if BPE encodes every pair of adjacent pieces
        back into the same two pieces.
        """

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_valid_pair(left: str, right: str) -> bool:
            boundaries, _ = merge_greedily(left + right, self._weights)
            return set(boundaries) == {0, len(left), len(left + right)}

        last_lengths = array("H", [0])
        for end in range(1, len(text) + 1):
            starts = self._starts(text, end)
            start = next(
                i
                for i in starts
                if is_valid_pair(text[i - last_lengths[i] : i], text[i:end])
            )
            last_lengths.append(end - start)
        return last_lengths

    def _last_likeliest(self, text: str) -> Sequence[int]:
        """Return the length of the last unigram piece of every prefix."""
        last_lengths = array("H", [0])
        best_scores = array("d", [0])
        for end in range(1, len(text) + 1):
            score, start = max(
                (best_scores[i] + self._weights.get(text[i:end], UNKNOWN_SCORE), i)
                for i in self._starts(text, end)
            )
            best_scores.append(score)
            last_lengths.append(end - start)
        return last_lengths
