"""Hashing of word shingles (n-grams)."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
SEED = 42

_CHUNK_BYTES = 1 << 20
_WHITESPACE_PATTERN = re.compile(rb"\s")


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hash of each space-joined shingle of `width` words, in bounded-size arrays.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `width` words produces a single shingle, and a text with no words produces none.
    """
    words: list[bytes] = []
    word_count = start = 0
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES)
        end = boundary.end() if boundary else len(text)
        new_words = text[start:end].lower().split()
        words = words[max(len(words) - width + 1, 0) :] + new_words
        shingles = map(b" ".join, zip(*(words[n:] for n in range(width)), strict=False))
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        word_count = word_count + len(new_words)
        start = end
    if 0 < word_count < width:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
