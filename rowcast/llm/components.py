"""Distributed connected components using alternating large-star and small-star operations.

Each iteration links nodes to the smallest id in their neighbourhood, so even a long chain converges
to stars in a few iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
A node's edges only go through aggregations and salted joins, so high-degree nodes cause no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.llm.joins import join_group_aggregates
from rowcast.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list; ``root`` is the component's smallest id.

    Root nodes have no row of their own. Self-loops, duplicate edges and edges with a null endpoint
    are ignored.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    while True:
        edges = checkpoint(edges.distinct())
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbour_stats = checkpoint(_aggregate_neighbours(symmetric_edges))
        if neighbour_stats.filter("least < node AND n_rows > 1").count() == 0:
            return edges.toDF("node", "root")
        large_star_edges = checkpoint(
            join_group_aggregates(
                symmetric_edges.filter("other > node"), neighbour_stats, "node"
            ).selectExpr("other AS node", "least AS other")
        )
        edges = join_group_aggregates(
            large_star_edges, _aggregate_neighbours(large_star_edges), "node"
        ).selectExpr("if(other = least, node, other) AS node", "least AS other")


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    min_id = F.least(F.min("other"), "node").alias("least")
    return edges.groupBy("node").agg(min_id, F.count("*").alias("n_rows"))
