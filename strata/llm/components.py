"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (columns ``a`` and ``b``), as ``node`` and ``root``.

    In each round every node moves to the node of lowest random rank within
    two steps, and the edges between the nodes that are left form the next
    graph. Stars collapse in one round and long chains shrink by a constant
    factor, so few rounds are needed. All state is in written tables; nodes
    with very many edges are only ever aggregated or joined, never collected.
    An empty graph has no components; loops and repeated edges change nothing.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels, rounds = None, 0
    while not edges.isEmpty():
        rounds += 1
        both = edges.union(edges.select("b", "a"))
        rank = F.struct(F.xxhash64("b", F.lit(rounds)).alias("rank"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a", F.lit(rounds)).alias("rank"), F.col("a").alias("node"))
        near = stored(both.groupBy("a").agg(F.min(rank).alias("low"))
                      .select(F.col("a").alias("node"), F.least(own, F.col("low")).alias("low")), "near")
        reached = (both.join(near.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("low").alias("far"))
                   .withColumnRenamed("a", "node"))
        moves = stored(reached.join(near, "node").select("node", F.least("low", "far")["node"].alias("root")), "moves")
        ends = [moves.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
        edges = stored(edges.join(ends[0], "a").join(ends[1], "b")
                       .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                       .where("a <> b").distinct(), "edges")
        if labels is None:
            labels = moves
        else:
            next_root = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = stored(labels.join(next_root, "root", "left")
                            .select("node", F.coalesce("next", "root").alias("root")), "labels")
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
