"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within Hamming distance r are identical in at least one of r + 1 bit bands. Each
distinct fingerprint is therefore assigned to one shard per band and probes only those shards'
trees. The search is exact, and the cost per fingerprint does not grow with the number of shards.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.llm import bk_tree
from macroseries.llm.corpus import document_id, unique_column_name, text_bytes
from macroseries.llm.links import union_components, with_components
from macroseries.llm.scratch import ScratchSpace
from macroseries.llm.shingles import shingle_hashes
from macroseries.operators.skew import broadcast_rows, lookup_join

_TREE_SCHEMA = "shard long, part long, part_bits int, nodes array<long>, ids array<long>, parents array<int>"


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of UTF-8 bytes: the bits set in over half of the shingle hashes."""

    def compute_fingerprint(data: bytes) -> int:
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for hashes in shingle_hashes(data, shingle_words):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
            )
            num_shingles += len(hashes)
        return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(value.as_py()) for value in texts], pa.int64()
        )

    return fingerprint_udf(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 2048,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents share an edge if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Texts with no words have
    fingerprint zero and are matched like any other. Rows that share an id are treated as one
    document with all of their edges. A row with a null id has no edges and a null component.

    `tree_size` is the target number of fingerprints per tree and only affects performance.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must lie between 0 and 63 bits.")
    scratch = ScratchSpace(docs.sparkSession, "simhash")
    fingerprint = simhash(text_bytes(), shingle_words).alias("fingerprint")
    hashed_docs = scratch.store("fingerprints", docs.select(document_id(), fingerprint))
    docs_with_id = hashed_docs.filter(F.col("doc_id").isNotNull())
    distinct_fingerprints = scratch.store(
        "distinct",
        docs_with_id.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("rows")
        ),
    )
    duplicates = lookup_join(
        docs_with_id, distinct_fingerprints.filter(F.col("rows") > 1), ["fingerprint"]
    )
    forest = scratch.store(
        "forest", _build_bk_trees(distinct_fingerprints, max_distance, tree_size)
    )
    edges = _query_bk_trees(forest, max_distance).union(
        duplicates.select("doc_id", "id")
    )
    return with_components(hashed_docs, "doc_id", edges, scratch)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id are
    always kept.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    dropped_col = unique_column_name(docs, "dropped")
    row_col = unique_column_name(docs, "row")
    id_counts = groups.groupBy("doc_id", "component_id").count()
    duplicate_flags = id_counts.filter(
        (F.col("doc_id") != F.col("component_id")) | (F.col("count") > 1)
    ).select("doc_id", (F.col("doc_id") != F.col("component_id")).alias(dropped_col))
    flagged = lookup_join(docs, duplicate_flags, ["doc_id"], "left")
    unflagged_rows = flagged.filter(F.col(dropped_col).isNull()).drop(dropped_col)
    shared_id_rows = flagged.filter(~F.col(dropped_col)).drop(dropped_col)
    deduplicated = shared_id_rows.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), text_bytes()).alias(row_col)
    )
    return (
        docs.limit(0)
        .unionByName(unflagged_rows)
        .unionByName(deduplicated.select(f"{row_col}.*"))
    )


def _band_masks(num_bands: int) -> list[int]:
    masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_bk_trees(
    distinct_fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Build one BK-tree per shard, or one per subpartition of a skewed shard.

    The subpartition key, `part`, is the fingerprint XOR-folded to `part_bits` bits. Folding never
    increases Hamming distance, so similar fingerprints get similar keys and a subpartition does
    not need to probe all the others.
    """
    num_shards = (
        math.ceil(distinct_fingerprints.count() * (radius + 1) / tree_size) or 1
    )
    band_shards = [
        F.pmod(
            F.xxhash64(F.col("fingerprint").bitwiseAND(mask), F.lit(mask)),
            F.lit(num_shards),
        )
        for mask in _band_masks(radius + 1)
    ]
    sharded = distinct_fingerprints.select(
        "fingerprint",
        "id",
        F.explode(F.array_distinct(F.array(*band_shards))).alias("shard"),
    )
    skewed_shards = (
        sharded.groupBy("shard").count().filter(F.col("count") > 2 * tree_size)
    )
    splits = skewed_shards.select(
        "shard",
        F.ceil(F.log2(F.col("count") / tree_size)).cast("int").alias("part_bits"),
    )
    part_key = F.expr(
        "aggregate(sequence(0, 63, part_bits), 0L,"
        " (part, shift) -> part ^ shiftrightunsigned(fingerprint, shift))"
        " & (shiftleft(1L, part_bits) - 1)"
    )
    partitioned = lookup_join(sharded, splits, ["shard"], "left").withColumn(
        "part", part_key
    )

    def build_tree(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("fingerprint", "ascending")])
        nodes = group["fingerprint"].to_numpy()
        tree = {
            "nodes": nodes,
            "ids": group["id"].to_numpy(),
            "parents": bk_tree.build(nodes),
        }
        key_fields = dict(zip(["shard", "part", "part_bits"], key, strict=True))
        return pa.Table.from_pylist([key_fields | tree])

    grouped = partitioned.fillna(0, ["part", "part_bits"]).groupBy(
        "shard", "part", "part_bits"
    )
    return grouped.applyInArrow(build_tree, _TREE_SCHEMA)


def _query_bk_trees(forest: DataFrame, radius: int) -> DataFrame:
    """Return edges, as two id columns, that connect all fingerprints within `radius` of each other.

    The trees are broadcast if their total node count is within the broadcast threshold. Otherwise
    they are joined to their probes with a shuffle.
    """
    num_nodes, max_part_bits = forest.select(
        F.sum(F.size("parents")), F.max("part_bits")
    ).first()
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(max_part_bits or 0), distance)
    ]
    neighbor_parts = F.transform(
        F.lit(flip_masks), lambda mask: F.col("part").bitwiseXOR(mask)
    )
    probes = forest.select(
        "shard",
        F.explode(
            F.filter(neighbor_parts, lambda neighbor: neighbor <= F.col("part"))
        ).alias("part"),
        F.col("nodes").alias("probes"),
        F.col("ids").alias("probe_ids"),
    )
    trees = (
        F.broadcast(forest)
        if (num_nodes or 0) <= broadcast_rows(forest.sparkSession)
        else forest
    )
    columns = ["nodes", "parents", "ids", "probes", "probe_ids"]

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                yield _find_links_in_tree(
                    *(cell.values.to_numpy() for cell in row), radius
                )

    joined = probes.join(trees, ["shard", "part"]).select(*columns)
    return joined.mapInArrow(search_trees, "id long, root long")


def _find_links_in_tree(
    nodes: np.ndarray,
    parents: np.ndarray,
    node_ids: np.ndarray,
    probes: np.ndarray,
    probe_ids: np.ndarray,
    radius: int,
) -> pa.RecordBatch:
    ids, id_indices = np.unique(
        np.concatenate([node_ids, probe_ids]), return_inverse=True
    )
    roots = np.arange(len(ids))
    for probe_indices, node_indices in bk_tree.search(nodes, parents, probes, radius):
        union_components(
            roots, id_indices[len(nodes) + probe_indices], id_indices[node_indices]
        )
    is_non_root = ids != ids[roots]
    return pa.record_batch({"id": ids[is_non_root], "root": ids[roots][is_non_root]})
