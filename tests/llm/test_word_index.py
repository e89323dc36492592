import random

import pyarrow as pa
import pytest

from macroseries.llm.word_index import WordIndex


def binary(words):
    return pa.array(words, pa.large_binary())


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_lookup_requires_exact_byte_match(share):
    rng = random.Random(0)
    words = {
        bytes(rng.choices(b"\0\x08a\xff", k=rng.randint(1, 20))) for _ in range(5000)
    }
    words |= {b"\0" * n for n in range(1, 20)}
    words |= {b"same head %03d same tail" % n for n in range(99)}
    vocabulary = rng.sample(sorted(words), int(share * len(words)))
    positions = {word: n for n, word in enumerate(vocabulary)}
    index = WordIndex(binary(vocabulary))
    for queries in ([], sorted(words), rng.choices(sorted(words), k=9000)):
        actual = index(binary([b"sliced off", *queries])[1:])
        assert actual.tolist() == [positions.get(word, -1) for word in queries]
