"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a chain of n nodes takes about log n iterations. Each step is an aggregation and a join,
so no task has to hold a node's adjacency list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.keyed import lookup_join
from shelfcast.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to the smallest node (``root``) in its connected component.

    Root nodes have no output row of their own.
    """
    pairs = edges.toDF("a", "b").filter("a <> b")
    directed_edges = checkpoint(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS other").distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        F.least("node", F.min("other")).alias("lowest")
    )
    return lookup_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    reversed_edges = edges.selectExpr("other AS node", "node AS other")
    return (
        _with_min_neighbour(reversed_edges, _symmetrize_edges(edges))
        .selectExpr("other AS node", "lowest AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    updated_edges = _with_min_neighbour(edges, edges).selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )
    return updated_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbours."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("min(other) < node AND count(*) > 1 AS unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
