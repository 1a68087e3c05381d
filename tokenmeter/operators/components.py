"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.operators.skew import with_group_minimum
from tokenmeter.sources.folders import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component, from ``(node, peer)`` edges.

    Root nodes have no row of their own. Each iteration is checkpointed to truncate the lineage and
    let the job recover from executor loss.
    """
    oriented_edges = edges.filter(F.col("node") != F.col("peer")).select(
        F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer")
    )
    current_edges = checkpointed(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpointed(_small_star(_large_star(current_edges)))
    return current_edges.withColumnRenamed("peer", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.unionByName(
        edges.select("peer", "node").toDF("node", "peer")
    )
    return (
        _with_min_peer(symmetric_edges)
        .filter(F.col("peer") > F.col("node"))
        .select(
            F.col("peer").alias("node"), F.least("node", "least_peer").alias("peer")
        )
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    source = F.when(F.col("peer") == F.col("least_peer"), F.col("node")).otherwise(
        F.col("peer")
    )
    new_edges = _with_min_peer(edges).select(source, "least_peer").toDF("node", "peer")
    return new_edges.distinct()


def _with_min_peer(edges: DataFrame) -> DataFrame:
    return with_group_minimum(
        edges, ["node"], "peer", spread_by=["peer"], name="least_peer"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    edge_nodes = edges.select(
        F.posexplode(F.array("node", "peer")).alias("end", "node")
    )
    degrees = edge_nodes.groupBy("node").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
