"""An array-backed Burkhard-Keller tree (BK-tree) for Hamming distance search on 64-bit values."""

from collections.abc import Iterator

import numpy as np

_FINGERPRINT_BITS = 64
_PROBE_BATCH_SIZE = 512


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build(values: np.ndarray) -> np.ndarray:
    """Return the parent index of each distinct value. The first value is the root, with parent -1.

    No two children of a node are at the same distance from it. Values are inserted together, level
    by level, and the first value to reach a missing edge becomes the child on that edge.
    """
    parents = np.full(len(values), -1, np.int32)
    pending = np.arange(1, len(values))
    nodes = np.zeros(len(pending), np.int64)
    while len(pending):
        edges = nodes * (_FINGERPRINT_BITS + 1) + _hamming_distances(
            values[pending], values[nodes]
        )
        _, first_idx, edge_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        parents[pending[first_idx]] = nodes[first_idx]
        children = pending[first_idx][edge_idx]
        pending, nodes = pending[pending != children], children[pending != children]
    return parents


def search(
    values: np.ndarray, parents: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, value indices) for pairs within Hamming distance `radius`.

    By the triangle inequality, a probe at distance d from a node can only have matches under the
    edges from d - radius to d + radius, so all other edges are pruned.
    """
    # Edge e is stored in column e + radius; the padding keeps lookups in bounds at both ends.
    children = np.full((len(values), _FINGERPRINT_BITS + 1 + 2 * radius), -1, np.int32)
    edges = _hamming_distances(values[1:], values[parents[1:]])
    children[parents[1:], edges + radius] = np.arange(1, len(values))
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
        nodes = np.zeros(len(probe_idx), np.int32)
        while len(probe_idx):
            distances = _hamming_distances(probes[probe_idx], values[nodes])
            is_match = distances <= radius
            yield probe_idx[is_match], nodes[is_match]
            candidates = child_windows[nodes, distances]
            row_idx, edge_idx = np.nonzero(candidates >= 0)
            probe_idx = probe_idx[row_idx]
            nodes = candidates[row_idx, edge_idx]
