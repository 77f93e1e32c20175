"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from tableguard.operators.joins import lookup_join
from tableguard.sources.scratch import materialize, materialize_and_count


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with ``component``, its smallest reachable node.

    Self-loops and edges with a null endpoint are ignored. Large-star and small-star steps alternate
    (Kiveris et al., 2014) until every component is a star; the number of iterations grows with the
    logarithm of the longest path. Both steps use a partial aggregation and a splittable join, so
    high-degree nodes do not cause straggler tasks.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("other"),
    )
    edges = edges.where("node != other")
    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.union(edges.select("other", "node"))
        nodes = symmetric_edges.groupBy("node").agg(
            least(F.min("other"), col("node")).alias("component"),
            count("*").alias("degree"),
        )
        nodes, n_unconverged = materialize_and_count(
            nodes, expr("component < node AND degree > 1")
        )
        if not n_unconverged:
            return nodes.select("node", "component")
        edges = _small_star(_large_star(edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbors."""
    joined = lookup_join(
        edges, nodes.select("node", "component"), {"other": "node"}, "inner"
    )
    return joined.select("node", col("component").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    min_neighbors = edges.groupBy("node").agg(F.min("other").alias("least"))
    larger_endpoint = expr("if(other = least, node, other)").alias("node")
    return lookup_join(edges, min_neighbors, "node", "inner").select(
        larger_endpoint, col("least").alias("other")
    )
