"""Graph traversals as iterative joins, checkpointed so that executor loss costs one iteration."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.operators.conform import union_all
from flightmarts.operators.ordered import OrderedGroups, row_number
from flightmarts.storage.scratch import truncate_lineage


def compute_reachability(edges_df: DataFrame) -> DataFrame:
    """Summarise the shortest paths from each ``node``, given distinct (``source``, ``target``) edges.

    Returns ``reachable`` (the count of other nodes reached), ``total_hops`` and ``max_hops``. Runs
    a multi-source breadth-first search without materializing node pairs: each row holds a bitmask
    of the targets a node reaches in a block of 64. Each iteration propagates the newly set bits
    one edge upstream, until convergence. Every iteration reads the edges, so materialize them first.
    """
    nodes_df = edges_df.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    indexed_nodes_df = (
        OrderedGroups.of(nodes_df, [], ["node"]).scan(number=row_number()).rows()
    )
    node_bit = F.expr("shiftleft(1L, int(number & 63))")
    state_df = indexed_nodes_df.select(
        "node",
        F.shiftright("number", 6).alias("block"),
        node_bit.alias("reached"),
        node_bit.alias("gained"),
        F.lit(0).cast("bigint").alias("total_hops"),
        F.lit(None).cast("int").alias("max_hops"),
    )
    for hops in count(1):
        state_df = truncate_lineage(_expand_frontier(state_df, edges_df, hops))
        if state_df.where("gained != 0").isEmpty():
            break
    return state_df.groupBy("node").agg(
        (F.sum(F.bit_count("reached")) - 1).alias("reachable"),
        F.sum("total_hops").alias("total_hops"),
        F.max("max_hops").alias("max_hops"),
    )


def find_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Follow (``node``, ``next``) pointers and return each path's terminal node as ``end``.

    Every pointer must reference an existing node, and terminal nodes must point to themselves.
    Uses pointer jumping, so a path of n nodes takes log n iterations.
    """
    pointers_df = truncate_lineage(edges_df.select("node", F.col("next").alias("end")))
    while True:
        successors_df = pointers_df.select(
            F.col("node").alias("end"), F.col("end").alias("beyond")
        )
        joined_df = truncate_lineage(pointers_df.join(successors_df, "end"))
        pointers_df = joined_df.select("node", F.col("beyond").alias("end"))
        if joined_df.where(F.col("beyond") != F.col("end")).isEmpty():
            return pointers_df


def _expand_frontier(state_df: DataFrame, edges_df: DataFrame, hops: int) -> DataFrame:
    messages_df = (
        state_df.where("gained != 0")
        .join(edges_df, F.col("node") == F.col("target"))
        .select(
            F.col("source").alias("node"), "block", F.col("gained").alias("offered")
        )
    )
    merged_df = (
        union_all([state_df.withColumn("offered", F.col("reached")), messages_df])
        .groupBy("node", "block")
        .agg(
            F.bit_or("reached").alias("before"),
            F.bit_or("offered").alias("reached"),
            F.max("total_hops").alias("total_hops"),
            F.max("max_hops").alias("max_hops"),
        )
        .fillna(0, ["before", "total_hops"])
    )
    new_bits = F.col("reached").bitwiseXOR(F.col("before"))
    return merged_df.select(
        "node",
        "block",
        "reached",
        new_bits.alias("gained"),
        (F.col("total_hops") + F.bit_count(new_bits) * hops).alias("total_hops"),
        F.when(new_bits != 0, hops).otherwise(F.col("max_hops")).alias("max_hops"),
    )
