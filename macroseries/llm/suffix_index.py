"""An incremental suffix index of a corpus, stored as log-structured levels of sparse suffix arrays.

Each batch of documents gets a suffix array, which is merge-scanned against every level of the
index. Levels with the same number of batches are then merged, like carries in a binary counter
(Bentley and Saxe, 1980), so n batches produce at most log2(n) + 1 levels.

The arrays are sparse (Grabowski and Raniszewski, "Sampled suffix array with minimizers", 2017).
Suffixes are sorted by their *head*, a prefix of about half the minimum match length. In each window
of the minimum match length, the head with the smallest hash (the minimizer) is indexed. Identical
windows have the same minimizer, so no match is lost, yet only about one suffix in fourteen is
stored. The arrays are sharded by head hash, and each task holds one shard of every array.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from macroseries.llm.buffers import (
    sliding_byte_view,
    byte_view,
    build_null_padded_batch,
    iter_text_slices,
)
from macroseries.llm.corpus import document_id, text_bytes
from macroseries.llm.excerpts import (
    HASH_MULTIPLIER,
    Excerpts,
    hash_rows,
    run_start_mask,
)
from macroseries.llm.scratch import write_table
from macroseries.sources import files

_SORT_BATCH_BYTES = 6 << 20
_HASH_BATCH_BYTES = 1 << 16

# Sentinel values for a block's `origin`, which is otherwise the height of its level.
_NEW, _MATCHED = -1, -2

_STEP_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.binary(),
        "doc_id": pa.int64(),
        "position": pa.int32(),
        "head_hash": pa.int32(),
    }
)


@dataclass(frozen=True)
class IndexLayout:
    """Settings fixed for the lifetime of an index. Allow one shard per 8 MB of expected text."""

    shards: int
    min_bytes: int = 50

    def __post_init__(self) -> None:
        if self.min_bytes < 16 or self.shards < 1:
            raise ValueError(
                "An index needs a shard, and matches of at least 16 bytes."
            )

    @property
    def head_bytes(self) -> int:
        """The length of the prefix used as the sort key for suffixes."""
        return self.min_bytes // 16 * 8

    @property
    def reach(self) -> int:
        """The number of bytes a minimum-length match can extend on either side of its head."""
        return self.min_bytes - self.head_bytes


class SuffixIndex:
    """A suffix index persisted in shared storage. Reopening it resumes after the last batch.

    A merge deletes the superseded levels that this instance wrote. Superseded levels from earlier
    runs remain in the folder but are no longer read.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: IndexLayout) -> None:
        self.layout = layout
        self._spark = spark
        self._folder = folder
        self._written: dict[int, str] = {}
        self._steps: list[str] = []
        while marker := files.read_marker(
            spark, self._record_path(len(self._steps) + 1)
        ):
            metadata = json.loads(marker)
            if metadata["layout"] != asdict(layout):
                raise ValueError(
                    f"The index in {folder} has the layout {metadata['layout']}."
                )
            self._steps.append(f"{folder}/{metadata['name']}")

    @property
    def levels(self) -> dict[int, int]:
        """The batch number that wrote each level, keyed by height. Height h holds 2^h batches."""
        count = len(self._steps)
        return {h: count >> h << h for h in range(count.bit_length()) if count >> h & 1}

    def add(self, docs: DataFrame) -> None:
        """Scan a batch against the index, record its matches, and merge it into the levels."""
        batch_number = len(self._steps) + 1
        old_levels = self.levels
        merge_heights = [
            height for height in old_levels if batch_number % (2 << height) == 0
        ]
        name = f"batch-{batch_number}-{uuid.uuid4().hex}"
        path = self._written[batch_number] = f"{self._folder}/{name}"
        step_df = self._step(docs, merge_heights)
        write_table(
            step_df.withColumn("is_level", F.col("block").isNotNull()),
            path,
            ["is_level"],
        )
        marker = json.dumps({"name": name, "layout": asdict(self.layout)})
        files.write_marker(self._spark, self._record_path(batch_number), marker)
        self._steps.append(path)
        for merged_batch in {
            old_levels[height] for height in merge_heights
        } & self._written.keys():
            files.delete_run_folder(
                self._spark, f"{self._written[merged_batch]}/is_level=true"
            )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return the `matches` that a batch would add, without modifying the index."""
        return self._step(docs, None).select("doc_id", "position", "head_hash")

    def matches(self) -> DataFrame:
        """Return `doc_id`, `position` and `head_hash` for each indexed suffix with a repeated head.

        A suffix may be listed more than once.
        """
        batch_matches = [self._read(path, False) for path in self._steps]
        empty_df = self._spark.createDataFrame(_STEP_SCHEMA.empty_table())
        return reduce(DataFrame.union, batch_matches, empty_df).select(
            "doc_id", "position", "head_hash"
        )

    def _record_path(self, batch_number: int) -> str:
        return f"{self._folder}/batch-{batch_number}.json"

    def _read(self, path: str, is_level: bool) -> DataFrame:
        schema = from_arrow_schema(_STEP_SCHEMA).add("is_level", "boolean")
        step_df = self._spark.read.schema(schema).parquet(path)
        return step_df.where(F.col("is_level") == is_level).drop("is_level")

    def _step(self, docs: DataFrame, merge_heights: list[int] | None) -> DataFrame:
        layout = self.layout
        texts = docs.select(document_id(), text_bytes().alias("text")).dropna()
        # Sort so that a retried task produces identical blocks.
        blocks = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
            lambda batches: _sort_suffixes(batches, layout),
            "shard int, block binary, origin int",
        )
        for height, batch_number in self.levels.items():
            level = self._read(self._steps[batch_number - 1], True)
            blocks = blocks.union(level.select("shard", "block", F.lit(height)))
        shards = blocks.repartitionById(layout.shards, "shard").groupBy("shard")
        return shards.applyInArrow(
            lambda shard: _scan_and_merge(shard, layout, merge_heights),
            from_arrow_schema(_STEP_SCHEMA),
        )


def _sliding_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over `width` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def sample_positions(
    data: np.ndarray, offsets: np.ndarray, layout: IndexLayout
) -> np.ndarray:
    """Return the start offsets of the heads that are minimizers of a `min_bytes` window of a text."""
    heads_per_match = layout.reach + 1
    in_bounds = np.ones(len(data) + 1, bool)
    in_bounds[(offsets[1:, None] - np.arange(1, layout.min_bytes)).clip(0)] = False
    is_sampled = np.zeros(len(data), bool)
    for start in range(0, len(data) - layout.min_bytes + 1, _HASH_BATCH_BYTES):
        chunk = data[start : start + _HASH_BATCH_BYTES + layout.min_bytes - 1]
        words = sliding_byte_view(chunk, "<u8").copy()
        num_heads = len(chunk) - layout.head_bytes + 1
        hashes = np.zeros(num_heads, np.uint64)
        for shift in range(0, layout.head_bytes, 8):
            hashes = (hashes ^ words[shift : shift + num_heads]) * HASH_MULTIPLIER
        # Force hashes to be odd, reserving zero for windows that cross a text boundary.
        hashes = (hashes >> 32).astype(np.uint32) | 1
        window_minima = _sliding_reduce(np.minimum, hashes, heads_per_match)
        window_minima *= in_bounds[start : start + len(window_minima)]
        minimizer_hashes = _sliding_reduce(
            np.maximum, np.pad(window_minima, layout.reach), heads_per_match
        )
        is_sampled[start : start + num_heads] |= minimizer_hashes == hashes
    return np.flatnonzero(is_sampled)


def _deduplicate_heads(suffixes: Excerpts) -> tuple[Excerpts, Excerpts]:
    """Return a suffix array with one entry per head, and all suffixes with a repeated head."""
    suffixes = suffixes.sorted()
    is_first = run_start_mask(suffixes.strings)
    return suffixes[is_first], suffixes[~(is_first & np.roll(is_first, -1))]


def _sort_suffixes(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout
) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs per shard, deduplicated by head so frequent heads do not cause skew."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _SORT_BATCH_BYTES):
            data, offsets = byte_view(batch["text"][row_slice])
            starts = sample_positions(data, offsets, layout)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            heads = sliding_byte_view(data, f"S{layout.head_bytes}")[starts]
            distinct, matched = _deduplicate_heads(
                Excerpts(
                    heads.view(np.uint8).reshape(-1, layout.head_bytes),
                    batch["doc_id"][row_slice].to_numpy()[text_indices],
                    starts - offsets[text_indices],
                )
            )
            for origin, suffixes, partition_keys in [
                (_NEW, distinct, hash_rows(distinct.content)),
                (_MATCHED, matched, matched.doc_ids + matched.places // 4096),
            ]:
                blocks = suffixes.pack(partition_keys % layout.shards)
                origins = np.full(len(blocks["shard"]), origin, np.int32)
                yield pa.record_batch({**blocks, "origin": origins})


def _scan_and_merge(
    shard: pa.Table, layout: IndexLayout, merge_heights: list[int] | None
) -> pa.Table:
    """Return one shard's matches and, unless `merge_heights` is None, its part of the new level."""

    def read_suffixes(origin: int) -> Excerpts:
        blocks = shard["block"].filter(pc.equal(shard["origin"], origin))
        return Excerpts.unpack(blocks, layout.head_bytes)

    new_suffixes, batch_matches = _deduplicate_heads(read_suffixes(_NEW))
    match_chunks = [read_suffixes(_MATCHED), batch_matches]
    levels_to_merge = []
    for height in sorted(set(shard["origin"].to_pylist()) - {_NEW, _MATCHED}):
        level = read_suffixes(height).sorted()
        # Both arrays are sorted, so this is a single pass over the level.
        level_indices = np.searchsorted(level.strings, new_suffixes.strings).clip(
            max=len(level) - 1
        )
        is_match = level.strings[level_indices] == new_suffixes.strings
        match_chunks += [new_suffixes[is_match], level[level_indices[is_match]]]
        new_suffixes = new_suffixes[~is_match]
        if merge_heights and height in merge_heights:
            levels_to_merge.append(level)
    matches = Excerpts.concat(match_chunks)
    output = [
        build_null_padded_batch(
            _STEP_SCHEMA,
            doc_id=matches.doc_ids,
            position=matches.places,
            head_hash=hash_rows(matches.content),
        )
    ]
    if merge_heights is not None:
        level = Excerpts.concat([new_suffixes, *levels_to_merge]).sorted()
        shard_ids = np.full(len(level), shard["shard"][0].as_py())
        output.append(build_null_padded_batch(_STEP_SCHEMA, **level.pack(shard_ids)))
    return pa.Table.from_batches(output)
