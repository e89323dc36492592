"""Convert embeddings to matrices of unit vectors and find dense clusters among them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

_MIN_SAMPLED_MEMBERS = 8
# Keeps two vectors on opposite edges of a cluster above the threshold despite rounding error.
_MARGIN = 1e-9


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize embeddings as float64. They must be finite, non-zero and of equal dimension."""
    vectors = as_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def group_by_dimension(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the corresponding unit vectors for each distinct embedding size."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, unit_vectors(embeddings.filter(dims == dim))


@dataclass(frozen=True)
class DenseClusters:
    """Clusters whose angular radius is half the angle of the cosine similarity threshold.

    By the triangle inequality, every pair within a cluster meets the threshold, so its members
    need no pairwise comparison regardless of cluster size.
    """

    centres: list[np.ndarray]
    min_cosine: float

    @classmethod
    def in_sample(cls, embeddings: pa.Array, threshold: float) -> Self:
        """Greedily cluster a sample's densest regions. Placement never causes false matches."""
        min_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN
        centres = []
        for _, vectors in group_by_dimension(embeddings):
            adjacency = vectors @ vectors.T >= min_cosine
            unassigned = np.ones(len(vectors), bool)
            neighbour_counts = adjacency.sum(1)
            while neighbour_counts.max() >= _MIN_SAMPLED_MEMBERS:
                members = adjacency[neighbour_counts.argmax()] & unassigned
                centre = vectors[members].sum(0)
                centres.append(centre / np.linalg.norm(centre))
                assigned = members | (
                    unassigned & (vectors @ centres[-1] >= min_cosine)
                )
                unassigned = unassigned & ~assigned
                neighbour_counts = neighbour_counts - adjacency[assigned].sum(0)
        return cls(centres, min_cosine)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first cluster containing each unit vector, or -1 if none does."""
        cluster_ids = np.full(len(vectors), -1, np.int32)
        for cluster_id, centre in enumerate(self.centres):
            if len(centre) == vectors.shape[1]:
                cluster_ids[
                    (cluster_ids < 0) & (vectors @ centre >= self.min_cosine)
                ] = cluster_id
        return cluster_ids
