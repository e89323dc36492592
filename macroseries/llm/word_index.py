"""Hash index for repeated lookups against a fixed vocabulary within a task."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from macroseries.llm.buffers import sliding_byte_view, byte_view

# Multiplying by an odd number mixes the key bits without introducing collisions.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordIndex:
    """Maps each word to its index in the distinct `words`, or -1. Words must be non-empty.

    Equivalent to Arrow's `index_in`, but avoids rehashing the vocabulary on every lookup.
    """

    def __init__(self, words: pa.Array) -> None:
        self._words = words.cast(pa.large_binary())
        keys = pd.Index(_keys(self._words))
        is_collision = keys.duplicated()
        self._keys = keys[~is_collision]
        self._slots = np.append(np.flatnonzero(~is_collision), -1)
        self._others = self._words.filter(is_collision)
        self._other_slots = np.append(np.flatnonzero(is_collision), -1)

    def __call__(self, words: pa.Array) -> np.ndarray:
        slots = self._slots[self._keys.get_indexer(_keys(words))]
        to_verify = np.flatnonzero(
            (slots >= 0) & (pc.binary_length(words).to_numpy() >= 8)
        )
        is_mismatch = pc.not_equal(
            words.take(to_verify), self._words.take(slots[to_verify])
        )
        mismatches = to_verify[is_mismatch.to_numpy(zero_copy_only=False)]
        fallback_indices = pc.index_in(words.take(mismatches), self._others)
        slots[mismatches] = self._other_slots[fallback_indices.fill_null(-1).to_numpy()]
        return slots


def _keys(words: pa.Array) -> np.ndarray:
    """Hash each word to a 64-bit key. Only words of eight bytes or more can collide."""
    data, offsets = byte_view(words)
    byte_windows = sliding_byte_view(np.pad(data, (0, 8)), "<u8")
    lengths = np.diff(offsets).view(np.uint64)
    keys = byte_windows[offsets[:-1]] << (64 - 8 * np.minimum(lengths, 8))
    keys += lengths
    long_idx = np.flatnonzero(lengths >= 8)
    keys[long_idx] = (
        keys[long_idx] * _HASH_MULTIPLIER + byte_windows[offsets[long_idx + 1] - 8]
    ) | 8
    keys *= _HASH_MULTIPLIER
    return keys
