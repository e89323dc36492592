"""Near-duplicate detection for embeddings by collision counting on random projections.

Two vectors collide on a projection if one falls into a window centred on the other (Huang et al.,
"Query-aware locality-sensitive hashing", 2015). Similar vectors collide on most projections, so
cosine similarity is only computed for pairs with enough collisions.

A window contains a fixed fraction of all vectors, so counting over the full table would be
quadratic. The table is therefore partitioned into task-sized cells (LSH buckets) by the signs of
additional projections, over several independent rounds, and collisions are counted within cells.
The number of rounds and the minimum collision count are both derived from the target recall.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.llm.corpus import sample_by_hash
from macroseries.llm.links import union_components, with_components
from macroseries.llm.scratch import ScratchSpace
from macroseries.llm.unit_vectors import (
    DenseClusters,
    as_matrix,
    group_by_dimension,
    unit_vectors,
)
from macroseries.operators.skew import lookup_join

_NUM_PROJECTIONS = 32
# Window half-width as a multiple of the threshold distance. Best separates near from far pairs.
_WINDOW_RADII = 1.75
# Sample size for detecting dense clusters. Missing a cluster costs time but loses no links.
_CLUSTER_SAMPLE_SIZE = 3000
_CELL_KEYS = ["round", "cell"]


@dataclass(frozen=True)
class Calibration:
    """LSH parameters for finding a pair at the `threshold` with a given probability."""

    threshold: float
    half_window: float
    min_collisions: int
    cell_bits: int
    rounds: int
    seed: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, cells: float, seed: int
    ) -> Self:
        """Split the false negative budget evenly between bucketing and collision counting."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        miss_rate = (1 - recall) / 2
        p_hit = math.erf(_WINDOW_RADII / math.sqrt(2))
        collision_cdf = accumulate(
            math.comb(_NUM_PROJECTIONS, n)
            * p_hit**n
            * (1 - p_hit) ** (_NUM_PROJECTIONS - n)
            for n in range(_NUM_PROJECTIONS)
        )
        cell_bits = math.ceil(math.log2(max(cells, 1)))
        p_same_cell = (1 - math.acos(threshold) / math.pi) ** cell_bits
        return cls(
            threshold=threshold,
            half_window=_WINDOW_RADII * math.sqrt(2 - 2 * threshold),
            min_collisions=sum(prob <= miss_rate for prob in collision_cdf),
            cell_bits=cell_bits,
            rounds=(
                math.ceil(math.log(miss_rate) / math.log1p(-p_same_cell))
                if cell_bits
                else 1
            ),
            seed=seed,
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors for collision counting, returning shape (projections, vectors)."""
        return self._directions(0, _NUM_PROJECTIONS, vectors.shape[1]) @ vectors.T

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell per round. Vectors of different dimensions never share one."""
        count, dimensions = vectors.shape
        signs = (
            vectors @ self._directions(1, self.rounds * self.cell_bits, dimensions).T
            > 0
        )
        codes = signs.reshape(count, self.rounds, self.cell_bits) @ (
            1 << np.arange(self.cell_bits)
        )
        return codes | dimensions << self.cell_bits

    def _directions(self, stream_id: int, count: int, dimensions: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (count, dimensions)
        )


def group_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    cell_size: int = 1024,
    seed: int = 0,
    rounds_at_once: int = 2,
) -> DataFrame:
    """Link rows of `vec_id` and `embedding` whose cosine similarity is at least `threshold`.

    Returns one row per id with `n_links`, `component_id` (the minimum id in its connected
    component) and `kept` (whether it is that minimum id). There are no false positives. A pair
    exactly at the threshold is found with probability `recall`; exact duplicates are always found.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are pairs of different dimensions. Rows that share an id are deduplicated to their minimum
    valid vector. Rows with a null id produce a single unlinked row.

    Every round shuffles all distinct vectors. `rounds_at_once` limits how many of these copies are
    on disk at the same time and does not affect the result.
    """
    if min(cell_size, rounds_at_once) < 1:
        raise ValueError(
            "A cell needs a vector, and at least one round must run at a time."
        )
    scratch = ScratchSpace(vectors.sparkSession, "embeddings")
    valid = F.when(
        F.col("vec_id").isNotNull() & _is_valid_embedding("embedding"),
        F.col("embedding"),
    )
    by_id = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    rows = by_id.agg(F.min(valid).alias("embedding"))
    rows = scratch.store(
        "rows", rows.withColumn("digest", F.sha2(F.to_json("embedding"), 256))
    )
    deduped = rows.dropna().groupBy("digest", "embedding")
    deduped = deduped.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    deduped = scratch.store("classes", deduped)
    digests = scratch.store("digests", rows.drop("embedding"))
    scratch.drop("rows")

    calibration = Calibration.for_recall(
        threshold, recall, deduped.count() / cell_size, seed
    )
    sample = (
        sample_by_hash(deduped, "id", _CLUSTER_SAMPLE_SIZE)
        .select("embedding")
        .toArrow()
    )
    clusters = DenseClusters.in_sample(sample["embedding"].combine_chunks(), threshold)
    assigned = scratch.store(
        "placed", _assign_cells_and_clusters(deduped, calibration, clusters)
    )
    scratch.drop("classes")
    links = _link_within_cells(
        assigned, calibration, cell_size, rounds_at_once, scratch
    )
    links = links.union(_link_within_clusters(assigned))

    duplicate_counts = assigned.filter(F.col("copies") > 1).select(
        "id", F.col("copies") - 1
    )
    counts = links.select("id", "n_links").union(duplicate_counts)
    counts = counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked = with_components(counts, "id", links.select("id", "root"), scratch)
    linked = scratch.store(
        "linked", linked.join(assigned.select("id", "digest"), "id").drop("id")
    )
    scratch.drop("placed")
    component = F.coalesce("component_id", "vec_id")
    return lookup_join(digests, linked, ["digest"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_embedding(embedding: str) -> Column:
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(embedding, lambda value: value != 0)


def _assign_cells_and_clusters(
    deduped: DataFrame, calibration: Calibration, clusters: DenseClusters
) -> DataFrame:
    """Add each vector's `cells` (one per round) and its dense cluster id (`crowd`)."""

    @F.arrow_udf("cells array<long>, crowd int")
    def assign(embeddings: pa.Array) -> pa.Array:
        cells = np.empty((len(embeddings), calibration.rounds), np.int64)
        cluster_ids = np.empty(len(embeddings), np.int32)
        for rows, vectors in group_by_dimension(embeddings):
            cells[rows], cluster_ids[rows] = calibration.cells(vectors), clusters.of(
                vectors
            )
        columns = [pa.array(list(cells), pa.list_(pa.int64())), pa.array(cluster_ids)]
        return pa.StructArray.from_arrays(columns, ["cells", "crowd"])

    assigned = deduped.withColumn("place", assign("embedding"))
    return assigned.select(*deduped.columns, "place.*")


def _link_within_clusters(assigned: DataFrame) -> DataFrame:
    """Link each vector to the rest of its dense cluster, using the `_link_tile` output schema."""
    members = assigned.filter(F.col("crowd") >= 0)
    stats = members.groupBy("crowd").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    n_links = (F.col("size") - F.col("copies")).alias("n_links")
    return lookup_join(members, stats, ["crowd"]).select("id", "root", n_links)


def _link_within_cells(
    df: DataFrame,
    calibration: Calibration,
    cell_size: int,
    batch_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the links in all tiles, materializing each batch of rounds before starting the next."""
    members = df.drop("digest").select("*", F.posexplode("cells").alias(*_CELL_KEYS))
    tiles = _assign_tiles(
        members, scratch.store("splits", _plan_cell_splits(members, cell_size))
    )
    results = []
    for start in range(0, calibration.rounds, batch_size):
        batch = tiles.filter(F.col("round").between(start, start + batch_size - 1))
        batch = batch.withColumn("cells", F.slice("cells", 1, start + batch_size))
        links = batch.groupBy(*_CELL_KEYS, "low", "high").applyInArrow(
            lambda tile: _link_tile(tile, calibration),
            "id long, root long, n_links long",
        )
        results.append(scratch.store(f"found-{start}", links))
    return reduce(DataFrame.union, results)


def _plan_cell_splits(members: DataFrame, cell_size: int) -> DataFrame:
    """Find each oversized cell's `largest` cluster and the partition counts for it and the rest."""
    cluster_size = F.when(F.col("crowd") >= 0, F.col("count"))
    max_cluster_size = F.zeroifnull(F.max(cluster_size))
    sizes = members.groupBy(*_CELL_KEYS, "crowd").count().groupBy(_CELL_KEYS)
    splits = sizes.agg(
        F.sum("count").alias("size"),
        F.max(F.when(F.col("crowd") >= 0, F.struct("count", "crowd")))["crowd"].alias(
            "largest"
        ),
        F.ceil((F.sum("count") - max_cluster_size) / cell_size).alias("mixed_parts"),
        F.ceil(max_cluster_size / cell_size).alias("crowd_parts"),
    )
    return splits.filter(F.col("size") > 2 * cell_size)


def _assign_tiles(members: DataFrame, splits: DataFrame) -> DataFrame:
    """Replicate each cell member to every tile in which it is compared.

    An oversized cell is hash-partitioned, and a tile pairs two partitions, `low` and `high`. The
    cell's largest cluster gets dedicated partitions that are never paired with each other, so the
    number of tiles grows only linearly with its size.
    """
    joined = lookup_join(members, splits, _CELL_KEYS, "left")
    n_mixed = F.coalesce("mixed_parts", F.lit(1))
    n_dense = F.zeroifnull("crowd_parts")
    in_largest = F.col("crowd") == F.col("largest")
    salt = F.xxhash64("id")
    part = F.when(in_largest, n_mixed + F.pmod(salt, n_dense)).otherwise(
        F.pmod(salt, n_mixed)
    )
    n_tiles = F.when(in_largest, n_mixed).otherwise(n_mixed + n_dense)
    other = F.explode(F.when(n_tiles > 0, F.sequence(F.lit(0), n_tiles - 1)))
    columns = {
        "part": part,
        "low": F.least(part, "other"),
        "high": F.greatest(part, "other"),
    }
    return (
        joined.withColumn("other", other)
        .withColumns(columns)
        .select(*members.columns, *columns)
    )


def count_collisions(
    queries: np.ndarray, candidates: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the projections (rows of both inputs) on which each query and candidate collide."""
    counts = np.zeros((queries.shape[1], candidates.shape[1]), np.uint8)
    rank_type = np.min_scalar_type(candidates.shape[1])
    for centres, values in zip(queries, candidates, strict=True):
        order = np.argsort(values)
        ranks = np.argsort(order).astype(rank_type)
        start = np.searchsorted(values[order], centres - half_window, "left").astype(
            rank_type
        )
        end = np.searchsorted(values[order], centres + half_window, "right").astype(
            rank_type
        )
        counts += ((start[:, None] <= ranks) & (ranks < end[:, None])).view(np.uint8)
    return counts


def _link_tile(tile: pa.Table, calibration: Calibration) -> pa.Table:
    """Return each linked vector's link count and minimum connected id within this tile."""
    tile = tile.sort_by("id").combine_chunks().to_batches()[0]
    ids, copies, parts, clusters = (
        tile[n].to_numpy() for n in ["id", "copies", "part", "crowd"]
    )
    current_round, low, high = (
        tile[name][0].as_py() for name in ["round", "low", "high"]
    )
    left, right = np.flatnonzero(parts == low), np.flatnonzero(parts == high)

    # Count each pair once: in its dense cluster, or else in the first round where it shares a cell.
    pairs = (clusters[left, None] != clusters[right]) | (clusters[right] < 0)
    if low == high:
        pairs &= left[:, None] < right
    for cell in as_matrix(tile["cells"]).T[:current_round]:
        pairs &= cell[left, None] != cell[right]
    vectors = unit_vectors(tile["embedding"])
    projected = calibration.project(vectors)
    collisions = count_collisions(
        projected[:, left], projected[:, right], calibration.half_window
    )
    pairs &= collisions >= calibration.min_collisions

    row_mask, col_mask = pairs.any(1), pairs.any(0)
    left, right, pairs = (
        left[row_mask],
        right[col_mask],
        pairs[np.ix_(row_mask, col_mask)],
    )
    row, column = np.nonzero(
        pairs & (vectors[left] @ vectors[right].T >= calibration.threshold)
    )
    left, right = left[row], right[column]
    n_links = sum(
        np.bincount(a, copies[b], len(ids)) for a, b in [(left, right), (right, left)]
    )
    roots = np.arange(len(ids))
    union_components(roots, left, right)
    links = pa.table(
        {"id": ids, "root": ids[roots], "n_links": n_links.astype(np.int64)}
    )
    return links.filter(n_links > 0)
