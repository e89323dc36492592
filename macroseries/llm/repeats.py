"""Substring deduplication: remove passages that already occur in an earlier document.

The suffix index finds every candidate position for a long match. A context window, or *frame*, is
extracted around each candidate, wide enough to hold every minimum-length match that contains its
head (the indexed prefix of the suffix). Sorting the frames forwards and backwards from the head
then verifies the matches byte for byte and determines how far they extend.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from macroseries.llm.buffers import (
    sliding_byte_view,
    byte_view,
    build_null_padded_batch,
)
from macroseries.llm.corpus import (
    count_blocks,
    document_id,
    unique_column_name,
    text_bytes,
    with_text,
)
from macroseries.llm.excerpts import Excerpts, as_strings, hash_rows, run_start_mask
from macroseries.llm.scratch import ScratchSpace
from macroseries.llm.suffix_index import IndexLayout, SuffixIndex
from macroseries.operators.skew import find_heavy_keys

_FRAMES_PER_BATCH = 1 << 17
# Pads a frame beyond the ends of its text. Never occurs in valid UTF-8 and never counts as a match.
_BLANK_BYTE = 0xFF

# Each row is a block of frames, a repeated span, or a duplicate (at `echo_at`) of an earlier frame
# in the same text. `place` packs the text's checksum into the bits above the position, to
# distinguish texts that share an id.
_FRAME_RESULT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.binary(),
        "doc_id": pa.int64(),
        "place": pa.int64(),
        "before": pa.int32(),
        "after": pa.int32(),
        "echo_at": pa.int32(),
    }
)
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SPAN_REMOVAL_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    num_batches: int = 4,
    whole_characters: bool = False,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Add `removed`, the maximal repeated spans of UTF-8 bytes, and `kept`, the remaining bytes.

    A byte is removed if it is part of a substring of length `min_bytes` that also occurs in a
    document with a smaller id. Substrings are matched against the original input and never cross
    document boundaries. With `whole_characters`, a character is removed if any of its bytes is.

    Documents are added to a new index in `num_batches` id ranges. The index has one shard per
    `shard_bytes` of text, and a task needs about fifteen times that much memory. Neither setting
    affects the result.

    Every input row is returned. Rows that share an id are not deduplicated against each other, and
    rows with a null id are excluded from matching.
    """
    spark = docs.sparkSession
    scratch = ScratchSpace(spark, "repeats")
    num_shards = _choose_num_shards(docs, count_blocks(docs, shard_bytes))
    index = SuffixIndex(
        spark, scratch.folder("index"), IndexLayout(num_shards, min_bytes)
    )
    *earlier_batches, last_batch = _split_by_id_range(docs, num_batches)
    for batch in earlier_batches:
        index.add(batch)
    matches = scratch.store("matches", index.matches().union(index.scan(last_batch)))
    scratch.drop("index")
    result = with_repeated_spans_from_matches(
        docs, matches, index.layout, whole_characters
    )
    scratch.drop("matches")
    return result


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated passages, dropping any document whose entire text is removed."""
    row_col = unique_column_name(docs, "row")
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias(row_col)
    )
    annotated = with_repeated_spans(packed, min_bytes, whole_characters=True)
    retained = annotated.where((F.length("kept") > 0) | (F.size("removed") == 0))
    rewritten = retained.select(f"{row_col}.*", F.col("kept").alias("text"))
    return docs.limit(0).unionByName(with_text(rewritten, F.col("text").cast("string")))


def with_repeated_spans_from_matches(
    docs: DataFrame,
    matches: DataFrame,
    layout: IndexLayout,
    whole_characters: bool = False,
) -> DataFrame:
    """Like `with_repeated_spans`, but use the `matches` of an index that already has all `docs`."""
    scratch = ScratchSpace(docs.sparkSession, "repeats")
    num_shards = _choose_num_shards(
        docs, math.ceil(matches.count() / _FRAMES_PER_BATCH)
    )
    frame_results = scratch.store(
        "frames", _build_frame_blocks(docs, matches, layout, num_shards)
    )
    blocks = (
        frame_results.select("shard", "block")
        .dropna()
        .repartitionById(num_shards, "shard")
    )
    shard_extents = blocks.groupBy("shard").applyInArrow(
        lambda shard: _compute_match_extents(shard, layout), frame_results.schema
    )
    extents = scratch.store("verdicts", shard_extents)
    spans = scratch.store(
        "spans", _collect_repeated_spans(frame_results.union(extents))
    )
    scratch.drop("frames", "verdicts")

    @F.arrow_udf(from_arrow_schema(pa.schema(_SPAN_REMOVAL_TYPE)))
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts, starts, ends, strict=True)
        return pa.array(
            [_remove_spans(*row, whole_characters) for row in rows], _SPAN_REMOVAL_TYPE
        )

    temp_name = unique_column_name(docs, "repeats")
    repeats = F.col(temp_name)
    same_text = (docs["doc_id"] == repeats["doc_id"]) & (
        F.crc32(text_bytes()) == repeats["checksum"]
    )
    joined = docs.join(spans.select(F.struct("*").alias(temp_name)), same_text, "left")
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each field or filter.
    removal = remove_spans_udf.asNondeterministic()(
        text_bytes(), repeats["spans"]["start"], repeats["spans"]["end"]
    )
    result = joined.withColumn(temp_name, removal)
    return result.withColumns(
        {"removed": repeats["removed"], "kept": repeats["kept"]}
    ).drop(temp_name)


def _choose_num_shards(docs: DataFrame, min_shards: int) -> int:
    return max(min_shards, docs.sparkSession.sparkContext.defaultParallelism)


def _split_by_id_range(docs: DataFrame, count: int) -> list[DataFrame]:
    """Split documents with a non-null id into up to `count` id ranges with similar row counts."""
    fractions = [n / count for n in range(1, count)]
    quantiles = (
        docs.select(F.percentile_approx("doc_id", fractions)).first()[0]
        if fractions
        else None
    )
    bounds = [
        F.lit(False),
        *(F.col("doc_id") <= q for q in sorted(set(quantiles or []))),
    ]
    return [docs.where(~low & high) for low, high in pairwise([*bounds, F.lit(True)])]


def _build_frame_blocks(
    docs: DataFrame, matches: DataFrame, layout: IndexLayout, num_shards: int
) -> DataFrame:
    """Return per-shard blocks of the frames around all matches, plus locally resolved duplicates."""
    heavy_keys = find_heavy_keys(matches, ["head_hash"])
    heavy_hashes = np.array(
        [] if heavy_keys is None else heavy_keys.toArrow()["head_hash"], np.int32
    )
    positions = matches.groupBy("doc_id").agg(
        F.collect_set("position").alias("positions")
    )
    padding = F.lit(bytes([_BLANK_BYTE]) * layout.reach)
    texts = docs.select(document_id(), text_bytes().alias("text"))
    candidates = texts.where(F.length("text") >= layout.min_bytes).join(
        positions, "doc_id"
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frames in _extract_frames(batch, layout):
                yield from _partition_frames(frames, layout, num_shards, heavy_hashes)

    return candidates.select(
        "doc_id",
        F.crc32("text").alias("checksum"),
        F.concat(padding, "text", padding).alias("text"),
        "positions",
    ).mapInArrow(build_blocks, from_arrow_schema(_FRAME_RESULT_SCHEMA))


def _extract_frames(batch: pa.RecordBatch, layout: IndexLayout) -> Iterator[Excerpts]:
    width = layout.min_bytes + layout.reach
    data, offsets = byte_view(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    checksums = batch["checksum"].to_numpy()
    all_positions = batch["positions"].flatten().to_numpy()
    all_text_indices = batch["positions"].value_parent_indices().to_numpy()
    for start in range(0, len(all_positions), _FRAMES_PER_BATCH):
        chunk = slice(start, start + _FRAMES_PER_BATCH)
        # A position may be out of bounds if it came from a longer text with the same id.
        in_bounds = (
            all_positions[chunk] + width <= np.diff(offsets)[all_text_indices[chunk]]
        )
        text_indices = all_text_indices[chunk][in_bounds]
        positions = all_positions[chunk][in_bounds]
        content = sliding_byte_view(data, f"S{width}")[
            offsets[text_indices] + positions
        ]
        places = checksums[text_indices] << _POSITION_BITS | positions
        yield Excerpts(
            content.view(np.uint8).reshape(-1, width), doc_ids[text_indices], places
        )


def _partition_frames(
    frames: Excerpts, layout: IndexLayout, num_shards: int, heavy_hashes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Resolve duplicate frames map-side and partition the remaining frames by head hash.

    A heavy head would skew its shard, so its frames are split into one frame per minimum-length
    match, and those are partitioned by a hash of their full content.
    """
    frames = frames[np.argsort(frames.doc_ids, kind="stable")].sorted()
    checksums = frames.places >> _POSITION_BITS
    is_first = (
        run_start_mask(frames.strings)
        | run_start_mask(frames.doc_ids)
        | run_start_mask(checksums)
    )
    yield build_null_padded_batch(
        _FRAME_RESULT_SCHEMA,
        doc_id=frames.doc_ids[~is_first],
        place=frames.places[is_first][np.cumsum(is_first) - 1][~is_first],
        echo_at=frames.places[~is_first] & _POSITION_MASK,
    )
    frames, duplicate_spans = _deduplicate_frames(frames[is_first], layout)
    yield duplicate_spans
    head_hashes = hash_rows(frames.content[:, layout.reach : layout.min_bytes])
    is_heavy = np.isin(head_hashes, heavy_hashes)
    yield build_null_padded_batch(
        _FRAME_RESULT_SCHEMA,
        **frames[~is_heavy].pack(head_hashes[~is_heavy] % num_shards),
    )
    if is_heavy.any():
        frames = frames[is_heavy]
        frames = frames[np.argsort(frames.doc_ids, kind="stable")]
        for start in range(layout.reach + 1):
            window = slice(start, start + layout.min_bytes)
            content = np.full_like(frames.content, _BLANK_BYTE)
            content[:, window] = frames.content[:, window]
            in_text = (content[:, window] != _BLANK_BYTE).all(1)
            subframes = Excerpts(content, frames.doc_ids, frames.places)[
                in_text
            ].sorted()
            subframes, duplicate_spans = _deduplicate_frames(subframes, layout)
            yield duplicate_spans
            yield build_null_padded_batch(
                _FRAME_RESULT_SCHEMA,
                **subframes.pack(hash_rows(subframes.content) % num_shards),
            )


def _deduplicate_frames(
    frames: Excerpts, layout: IndexLayout
) -> tuple[Excerpts, pa.RecordBatch]:
    """Return the frames with the smallest id for their content, and the spans of the duplicates.

    `frames` must be sorted by content and id.
    """
    is_first = run_start_mask(frames.strings)
    is_duplicate = frames.doc_ids > frames.doc_ids[is_first][np.cumsum(is_first) - 1]
    duplicates = frames[is_duplicate]
    in_text = duplicates.content != _BLANK_BYTE
    return frames[~is_duplicate], build_null_padded_batch(
        _FRAME_RESULT_SCHEMA,
        doc_id=duplicates.doc_ids,
        place=duplicates.places,
        before=in_text[:, : layout.reach].sum(1),
        after=in_text[:, layout.reach :].sum(1),
    )


def _make_prefix_grouper(rows: np.ndarray) -> Callable[[int], np.ndarray]:
    """Return a function that assigns group ids to byte rows by their prefix of a given length."""
    order = np.argsort(as_strings(rows), kind="stable")
    sorted_rows = rows[order]
    ranks = np.argsort(order)
    is_equal = (sorted_rows[1:] == sorted_rows[:-1]) & (sorted_rows[1:] != _BLANK_BYTE)
    lcp_lengths = np.concatenate(
        [[0], np.where(is_equal.all(1), rows.shape[1], is_equal.argmin(1))]
    )
    return lambda prefix_length: np.cumsum(lcp_lengths < prefix_length)[ranks]


def _compute_match_extents(shard: pa.Table, layout: IndexLayout) -> pa.Table:
    """Compute how far `before` and `after` its position each frame matches a lower-id document."""
    frames = Excerpts.unpack(shard["block"], layout.min_bytes + layout.reach)
    frames = frames[np.argsort(frames.doc_ids)]
    group_forward = _make_prefix_grouper(frames.content[:, layout.reach :])
    group_backward = _make_prefix_grouper(frames.content[:, layout.min_bytes - 1 :: -1])
    before, after = np.zeros((2, len(frames)), np.int32)
    for offset in range(layout.reach + 1):
        match_keys = group_forward(layout.min_bytes - offset) << 32 | group_backward(
            layout.head_bytes + offset
        )
        # Dictionary codes are assigned in order of first appearance, and frames are sorted by id.
        codes = pa.array(match_keys).dictionary_encode().indices.to_numpy()
        min_ids = frames.doc_ids[run_start_mask(np.maximum.accumulate(codes))]
        is_repeated = frames.doc_ids > min_ids[codes]
        before[is_repeated] = offset
        after[is_repeated & (after == 0)] = layout.min_bytes - offset
    extents = build_null_padded_batch(
        _FRAME_RESULT_SCHEMA,
        doc_id=frames.doc_ids,
        place=frames.places,
        before=before,
        after=after,
    )
    return pa.Table.from_batches([extents.filter(after > 0)])


def _collect_repeated_spans(frame_results: DataFrame) -> DataFrame:
    """Collect each text's repeated `spans` by `doc_id` and `checksum`. Spans may overlap."""
    extents = frame_results.select("doc_id", "place", "before", "after").dropna()
    duplicates = frame_results.select("doc_id", "place", "echo_at").dropna()
    shared_extents = extents.join(
        duplicates.select("doc_id", "place").distinct(), ["doc_id", "place"]
    )
    max_extents = shared_extents.groupBy("doc_id", "place").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    occurrences = extents.withColumn(
        "at", F.col("place").bitwiseAND(_POSITION_MASK).cast("int")
    )
    occurrences = occurrences.unionByName(
        max_extents.join(duplicates, ["doc_id", "place"]).withColumnRenamed(
            "echo_at", "at"
        )
    )
    span = F.struct(
        (F.col("at") - F.col("before")).alias("start"),
        (F.col("at") + F.col("after")).alias("end"),
    )
    checksum = F.shiftright("place", _POSITION_BITS).alias("checksum")
    return occurrences.groupBy("doc_id", checksum).agg(
        F.collect_set(span).alias("spans")
    )


def _remove_spans(
    text: pa.BinaryScalar,
    starts: pa.ListScalar,
    ends: pa.ListScalar,
    whole_characters: bool,
) -> tuple[bytes, list[tuple[int, int]]]:
    data = text.as_py()
    if not starts.is_valid:
        return data, []
    starts = np.sort(starts.values)
    ends = np.sort(ends.values)
    if whole_characters:
        is_continuation = np.frombuffer(data + b" ", np.uint8) >> 6 == 2
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    is_new_span = np.concatenate([[True], starts[1:] > ends[:-1]])
    starts = starts[is_new_span].tolist()
    ends = ends[np.roll(is_new_span, -1)].tolist()
    gaps = zip([0, *ends], [*starts, len(data)], strict=True)
    return b"".join(data[a:b] for a, b in gaps), list(zip(starts, ends, strict=True))
