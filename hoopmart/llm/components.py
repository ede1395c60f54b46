"""Distributed connected components, using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the
edge count. A node's neighbours are only aggregated to their minimum or joined to it, so high-degree
nodes are handled by partial aggregation or AQE skew splitting instead of landing in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.lineage import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `input_edges` has the columns `a` and `b`. Edge direction, duplicates, self-loops and edges with
    a null endpoint are ignored. Each step's output, including the result, is stored in `scratch`.
    """
    oriented_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = scratch.write(oriented_edges.distinct())
    while not _is_forest_of_stars(edges):
        for step in (_large_star, _small_star):
            edges = scratch.write(step(edges), replacing=edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_root(edges, of="root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_root = _with_min_root(edges, of="node")
    return with_min_root.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _with_min_root(edges: DataFrame, of: str) -> DataFrame:
    """Add `lowest`, the minimum `root` over the outgoing edges of the endpoint in column `of`."""
    min_roots = edges.groupBy(F.col("node").alias("source")).agg(
        F.min("root").alias("lowest")
    )
    # A null-safe join key forces a separate shuffle of the aggregate, which AQE needs to split skew.
    return edges.join(min_roots, F.col(of).eqNullSafe(F.col("source")), "left")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge appears in no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").count() == 0
