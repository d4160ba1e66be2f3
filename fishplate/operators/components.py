"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with
the logarithm of a component's size rather than with its diameter, and no step increases the edge count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.operators.joins import Lookup
from fishplate.runtime.storage import checkpoint


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, returned as ``root``.

    ``edges`` holds undirected edges between ``node`` and ``root``. The minimum nodes themselves are omitted
    from the result. Each group of the ``within`` columns is treated as a separate graph.
    """
    oriented_cols = F.greatest("node", "root").alias("node"), F.least(
        "node", "root"
    ).alias("root")
    edges = edges.select(*within, *oriented_cols)
    while True:
        edges = checkpoint(edges.filter(F.col("node") != F.col("root")).distinct())
        if _is_star_forest(edges, within):
            return edges
        edges = _small_star(checkpoint(_large_star(edges, within)), within)


def _is_star_forest(edges: DataFrame, within: Sequence[str]) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        *within, F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees = endpoints.groupBy(*within, "end").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND degree > 1").isEmpty()


def _get_min_neighbours(edges: DataFrame, within: Sequence[str]) -> Lookup:
    return Lookup.of(edges.groupBy(*within, "node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges, within).select(
        *within, F.col("node").alias("root"), "lowest"
    )
    joined_df = min_neighbours.join_onto(edges, [*within, "root"])
    return joined_df.select(*within, "node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = _get_min_neighbours(edges, within).join_onto(edges, [*within, "node"])
    return joined_df.select(
        *within,
        F.explode(F.array("node", "root")).alias("node"),
        F.col("lowest").alias("root")
    )
