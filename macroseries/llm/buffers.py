"""Flat NumPy views of Arrow columns, so tasks can process whole batches instead of single rows."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets."""
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `byte_view`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view with one fixed-width `dtype` value starting at each byte."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(1,))


def iter_row_slices(lengths: np.ndarray | pa.Array, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total length exceeds `limit` by at most one row.

    Arrow's memory pool retains freed memory, so unused memory is released after the last slice.
    """
    block_ids = lengths_to_offsets(lengths)[:-1] // limit
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(block_ids)]):
        yield slice(start, end)
    pa.default_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of `texts` with about `limit` bytes each."""
    return iter_row_slices(pc.binary_length(texts).to_numpy() + 1, limit)


def split_words(
    texts: pa.Array, is_word_start: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split before each byte flagged by `is_word_start`; return all words and per-text offsets."""
    data, offsets = byte_view(texts)
    start_mask = np.append(is_word_start(data), True)
    start_mask[offsets] = True
    word_offsets = np.flatnonzero(start_mask)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def build_null_padded_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array | list
) -> pa.RecordBatch:
    """Build a record batch with missing columns set to null, for tasks with multiple outputs."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
