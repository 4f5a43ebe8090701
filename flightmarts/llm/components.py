"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.llm.tasks import materialize
from flightmarts.operators.joins import join_aggregate


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) rows mapping each node to the smallest reachable node.

    ``input_edges`` is an undirected edge list with two columns of the same orderable type. The
    smallest node of each component has no output row. Self-loops, duplicate edges and edges with
    a null endpoint are ignored. A chain of n nodes takes about log n iterations, each of which is
    materialized, and no task holds all neighbours of a node.
    """
    endpoint_columns = input_edges.columns
    oriented_edges = input_edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("component"),
    )
    edges = materialize(oriented_edges.where("node > component").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "component")
    joined = join_aggregate(edges, min_neighbours, ["component"], "left")
    return joined.select("node", F.coalesce("least", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _get_min_neighbours(edges), ["node"])
    source_node = F.coalesce(F.nullif("component", "least"), "node")
    return joined.select(
        source_node.alias("node"), F.col("least").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "component")).alias("side", "end")
    )
    node_degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return node_degrees.where("side = 0 AND edges > 1").count() == 0
