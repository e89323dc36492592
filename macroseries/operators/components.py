"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations grows only logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.operators.skew import lookup_join
from macroseries.sources.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node `id` to its `root`, the smallest id in its component. Root nodes are omitted.

    `edges` has two columns of node ids and is treated as undirected.
    """
    endpoint_cols = edges.columns
    stars = edges.select(
        F.greatest(*endpoint_cols).alias("id"), F.least(*endpoint_cols).alias("root")
    )
    stars = stars.filter(F.col("id") != F.col("root")).distinct()
    while not _is_star_forest(stars):
        stars = checkpoint(_small_star(checkpoint(_large_star(stars))))
    return stars


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("id", "root")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("id", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges, "id"), ["id"])
    source_id = F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(
        F.col("root")
    )
    return joined.select(source_id.alias("id"), F.col("least").alias("root")).distinct()
