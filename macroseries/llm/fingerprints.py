"""Document fingerprints based on FracMinHash (scaled) sketches.

A sketch holds every shingle hash below a fixed fraction of the hash range (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). All documents thus
sample the same shingles, and a sketch grows with its text. Unlike fixed-size sketches, they can
estimate containment between texts of very different sizes, and can be merged by set union.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName, as_column, bind
from macroseries.llm.shingles import shingle_hashes


@dataclass(frozen=True)
class ScaledSketch:
    """Builds sketches that retain a `fraction` of a text's `shingle_words`-word shingles.

    A sketch is an ascending array of distinct 63-bit hashes. If a text has no hash below the
    threshold, its minimum hash is kept, so only texts without words have an empty sketch.
    """

    fraction: float = 0.125
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The fraction must lie in (0, 1] and a shingle needs a word."
            )

    @property
    def greatest_hash(self) -> int:
        """The maximum hash value below the threshold."""
        return int(self.fraction * 2**63) - 1

    def of(self, text: ColumnOrName) -> Column:
        """Compute the sketch of a text. Null text produces an empty sketch."""

        @F.arrow_udf("array<long>")
        def sketch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._sketch(text.as_py()) for text in texts], pa.list_(pa.int64())
            )

        return sketch(F.coalesce(as_column(text), F.lit("")).cast("binary"))

    def merge(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        union = F.sort_array(F.array_union(left, right))
        return F.filter(
            union, lambda value, rank: (value <= self.greatest_hash) | (rank == 0)
        )

    def _sketch(self, text: bytes) -> np.ndarray:
        parts = [np.empty(0, np.int64)]
        for hashes in shingle_hashes(text, self.shingle_words):
            parts.append(self._retain((hashes >> 1).view(np.int64)))
        return np.unique(self._retain(np.concatenate(parts)))

    def _retain(self, hashes: np.ndarray) -> np.ndarray:
        return (
            hashes[hashes <= max(self.greatest_hash, hashes.min())]
            if len(hashes)
            else hashes
        )


def fingerprint_documents(
    docs: DataFrame, sketch: ScaledSketch | None = None
) -> DataFrame:
    """Add each text's sketch as `fingerprint`, without a shuffle.

    Equal texts get equal sketches. Ids are ignored, so null ids and duplicate rows pass through.
    """
    return docs.withColumn("fingerprint", (sketch or ScaledSketch()).of("text"))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; 1 if `query` is empty."""
    intersection_size = F.size(F.array_intersect(query, reference))
    return F.coalesce(F.try_divide(intersection_size, F.size(query)), F.lit(1.0))


def resemblance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
    jaccard = bind(
        F.size(F.array_intersect(left, right)),
        lambda overlap: F.try_divide(overlap, F.size(left) + F.size(right) - overlap),
    )
    return F.coalesce(jaccard, F.lit(1.0))
