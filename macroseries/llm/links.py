"""Group near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.llm.scratch import ScratchSpace
from macroseries.operators.components import connected_components
from macroseries.operators.skew import lookup_join


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components joined by edges from `left` to `right`, updating `roots` in place.

    `roots` maps each node to the smallest node in its component. Tasks emit these roots instead of
    the edges they found, which preserves connectivity with one row per node even in dense graphs.
    """
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]


def with_components(
    rows: DataFrame, key: str, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add `component_id`, the smallest id connected to `key` through `edges` (two id columns)."""
    components = connected_components(scratch.store("links", edges)).toDF(
        key, "component_id"
    )
    labelled = lookup_join(rows, components, [key], "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", key))
