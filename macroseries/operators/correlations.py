"""Exact pairwise correlations within groups of series, without materializing a row per pair.

Each series is packed into one row and each group is split into tiles of bounded size. A task
correlates a tile with itself or another tile using matrix multiplication, and emits only each
series' top-k partners, or its link count and local component. A small group fits in a single tile
and is shuffled once; a large one is distributed across many tasks.

Series can have gaps, so each pair is correlated over its overlapping dates.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.operators.ranking import top_rows
from macroseries.operators.sequences import pack
from macroseries.operators.skew import lookup_join

TILE_SERIES = 512
DECIMALS = 6
# A variance below this fraction of the sum of squares suffers from catastrophic cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-6


class _Tile(NamedTuple):
    """A matrix with one row per series, sorted by id, and NaN for missing dates."""

    ids: np.ndarray
    values: np.ndarray


def tile_series(
    series: DataFrame, members: DataFrame, tile_size: int = TILE_SERIES
) -> DataFrame:
    """Pack `series` (`id`, `obs_date`, `value`) and hash `members` (`id`, `group`) into tiles."""
    tile_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    assignments = lookup_join(members, tile_counts, ["group"]).withColumn(
        "tile", F.pmod(F.xxhash64("id"), F.col("tiles"))
    )
    # Force a sort-merge join: Spark underestimates the packed series' size and may broadcast them.
    return (
        pack(series, ["id"], "obs_date", "value").hint("merge").join(assignments, "id")
    )


def find_top_correlated(tiled: DataFrame, count: int, min_common: int) -> DataFrame:
    """For each series, find the `count` most correlated other series in its group.

    Returns `id`, `position`, `partner`, `common` (number of overlapping dates) and `correlation`.
    Ties in the rounded correlation are broken by ascending partner id.
    """
    candidates = _map_tile_pairs(
        tiled,
        partial(_top_k_in_tiles, count=count, min_common=min_common),
        "id bigint, partner bigint, common bigint, correlation double",
    )
    return top_rows(candidates, ["id"], [F.desc("correlation"), "partner"], count)


def find_local_links(tiled: DataFrame, threshold: float, min_common: int) -> DataFrame:
    """Link series with a correlation of at least `threshold` within each tile pair.

    Returns one row per tile pair and linked series: `id`, its number of `links` in that pair, and
    `root`, the smallest id in its local component. The edges from `id` to `root` have the same
    connected components as the full link graph.
    """
    kernel = partial(_find_links_in_tiles, threshold=threshold, min_common=min_common)
    return _map_tile_pairs(tiled, kernel, "id bigint, root bigint, links bigint")


def _map_tile_pairs(
    tiled: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    replicated = tiled.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    paired = replicated.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    return paired.groupBy("group", "low", "high").applyInArrow(
        lambda rows: kernel(rows), schema
    )


def _top_k_in_tiles(rows: pa.Table, count: int, min_common: int) -> pa.Table:
    left, right = _build_tile_pair(rows)
    scores, overlap = _correlate(left, right, min_common)
    top_k_tables = [_top_k_per_row(left.ids, right.ids, scores, overlap, count)]
    if left is not right:
        top_k_tables.append(
            _top_k_per_row(right.ids, left.ids, scores.T, overlap.T, count)
        )
    return pa.concat_tables(top_k_tables)


def _top_k_per_row(
    ids: np.ndarray,
    partner_ids: np.ndarray,
    scores: np.ndarray,
    overlap: np.ndarray,
    count: int,
) -> pa.Table:
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    row, rank = np.nonzero(~np.isnan(np.take_along_axis(scores, top_indices, axis=1)))
    column = top_indices[row, rank]
    return pa.table(
        {
            "id": ids[row],
            "partner": partner_ids[column],
            "common": overlap[row, column].astype(np.int64),
            "correlation": scores[row, column],
        }
    )


def _find_links_in_tiles(rows: pa.Table, threshold: float, min_common: int) -> pa.Table:
    left, right = _build_tile_pair(rows)
    adjacency = _correlate(left, right, min_common)[0] >= threshold
    row, column = np.nonzero(np.triu(adjacency) if left is right else adjacency)
    ids, endpoints = np.unique([left.ids[row], right.ids[column]], return_inverse=True)
    endpoints = endpoints.reshape(2, len(row))
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        root = root[root]
    degrees = np.bincount(endpoints.ravel(), minlength=len(ids))
    return pa.table({"id": ids, "root": ids[root], "links": degrees})


def _build_tile_pair(rows: pa.Table) -> tuple[_Tile, _Tile]:
    """Build both tiles over dates shared by two or more series. A self-pair is one tile twice."""
    rows = rows.sort_by("id")
    dates = rows["obs_date"].combine_chunks()
    values = rows["value"].combine_chunks()
    days = dates.flatten().cast(pa.int32()).to_numpy()
    _, day_idx, series_per_day = np.unique(
        days, return_inverse=True, return_counts=True
    )
    is_shared = series_per_day > 1
    row = dates.value_parent_indices().to_numpy()
    column = is_shared.cumsum() - 1
    mask = is_shared[day_idx]
    matrix = np.full((len(rows), is_shared.sum()), np.nan)
    matrix[row[mask], column[day_idx[mask]]] = values.flatten().to_numpy()[mask]
    ids = rows["id"].to_numpy()
    is_left = rows["tile"].to_numpy() == rows["low"].to_numpy()
    left = _Tile(ids[is_left], matrix[is_left])
    return left, (
        left
        if rows["low"][0] == rows["high"][0]
        else _Tile(ids[~is_left], matrix[~is_left])
    )


def _correlate(
    left: _Tile, right: _Tile, min_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rounded correlation matrix (NaN where undefined) and overlapping date counts."""
    (x, has_x), (y, has_y) = _centre_on_median(left.values), _centre_on_median(
        right.values
    )
    overlap = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        scores = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)
    is_defined = (overlap >= min_common) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_defined &= left.ids[:, None] != right.ids
    is_ill_conditioned = (sq_dev_x < _ILL_CONDITIONED_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _ILL_CONDITIONED_THRESHOLD * sum_sq_y
    )
    for row, column in np.argwhere(is_defined & is_ill_conditioned):
        scores[row, column] = _correlate_pair(left.values[row], right.values[column])
    return np.where(is_defined, scores.round(DECIMALS) + 0.0, np.nan), overlap


def _centre_on_median(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the median-centred series with gaps filled by 0, and a 0/1 mask of observed values.

    Unlike the mean, the median is robust to outliers and centres a pegged period at exactly zero.
    """
    is_present = ~np.isnan(values)
    if not is_present.any():
        return np.zeros_like(values), np.zeros_like(values)
    median = np.take_along_axis(
        np.sort(values), is_present.sum(axis=1, keepdims=True) // 2, axis=1
    )
    return np.where(is_present, values - median, 0.0), is_present.astype(float)


def _correlate_pair(x: np.ndarray, y: np.ndarray) -> float:
    both_present = ~np.isnan(x) & ~np.isnan(y)
    if np.ptp(x[both_present]) == 0 or np.ptp(y[both_present]) == 0:
        return np.nan
    return np.corrcoef(x[both_present], y[both_present])[0, 1]
