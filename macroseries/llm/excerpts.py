"""Fixed-width document excerpts and their serialization into compressed blocks for shuffling.

A corpus yields roughly one excerpt per dozen bytes. One row per excerpt would be several times the
size of the text, so each task batches its excerpts by shard into sorted, compressed blocks.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard

# An odd constant with well-mixed bits, 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_EXCERPTS_PER_BLOCK = 1 << 15


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as strings, which NumPy sorts bytewise."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute a non-negative 32-bit hash of each row of a byte matrix."""
    hashes = np.zeros(len(matrix), np.uint64)
    for word in np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % 8)]).view("<u8").T:
        hashes = ((hashes >> 29) ^ hashes ^ word) * HASH_MULTIPLIER
    return (hashes >> 33).astype(np.int32)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


@dataclass(frozen=True)
class Excerpts:
    """A byte matrix `content` with each row's document id and position in that document."""

    content: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, indexer: np.ndarray) -> Self:
        rows = np.flatnonzero(indexer) if indexer.dtype == bool else indexer
        return type(self)(
            self.content.take(rows, 0), self.doc_ids[rows], self.places[rows]
        )

    @property
    def strings(self) -> np.ndarray:
        """The content as one string per excerpt."""
        return as_strings(self.content)

    def sorted(self) -> Self:
        """Return the excerpts sorted bytewise. Presorted runs only need to be merged."""
        return self[np.argsort(self.strings, kind="stable")]

    @classmethod
    def concat(cls, parts: Sequence[Self]) -> Self:
        """Concatenate one or more batches of excerpts."""
        columns = zip(
            *((part.content, part.doc_ids, part.places) for part in parts), strict=True
        )
        return cls(*map(np.concatenate, columns))

    def pack(self, shards: np.ndarray) -> dict[str, pa.Array]:
        """Serialize excerpts by shard into `shard` and `block` columns. Blocks preserve order."""
        order = np.argsort(shards, kind="stable")
        by_shard, shards = self[order], shards[order]
        starts = run_start_mask(shards)
        starts[::_EXCERPTS_PER_BLOCK] = True
        # Store the integers by byte plane, since their high bytes rarely vary.
        metadata = (
            np.stack([by_shard.doc_ids, by_shard.places], 1)
            .astype("<i8")
            .view(np.uint8)
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(
                by_shard.content[start:end].tobytes() + metadata[start:end].T.tobytes()
            )
            for start, end in pairwise([*np.flatnonzero(starts), len(shards)])
        ]
        return {
            "shard": pa.array(shards[starts], pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }

    @classmethod
    def unpack(cls, blocks: Iterable[pa.BinaryScalar], width: int) -> Self:
        """Deserialize excerpts of `width` bytes from zero or more blocks."""
        parts = [
            cls(
                np.empty((0, width), np.uint8),
                np.empty(0, np.int64),
                np.empty(0, np.int64),
            )
        ]
        decompress = zstandard.ZstdDecompressor().decompress
        for block in blocks:
            data = np.frombuffer(decompress(block.as_buffer()), np.uint8)
            content, planes = np.split(data, [len(data) // (width + 16) * width])
            metadata = np.ascontiguousarray(planes.reshape(16, -1).T).view("<i8")
            parts.append(cls(content.reshape(-1, width), *metadata.T))
        return cls.concat(parts)
