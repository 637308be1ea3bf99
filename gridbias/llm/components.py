"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbias.session import materialize


def _hang(edges: DataFrame, towards_smaller: bool) -> DataFrame:
    """Hang neighbours of every node on its smallest one.

    Either the neighbours larger than the node, or the node and those smaller than it.  The
    smallest neighbour is a partial aggregate, and the join back can be split where a node has
    very many neighbours, so no task has to hold one node's neighbourhood.
    """
    if towards_smaller:
        near = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        least = near.groupBy("node").agg(F.min("near").alias("least"))
        moved = near.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("node", "least"))
    else:
        near = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        least = near.groupBy("node").agg(F.min("near").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        moved = near.join(least, "node").where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``, where root is its component's smallest node.

    Alternates two steps that hang nodes on smaller neighbours until each component is a star.
    Roots themselves have no row.  Each round is written to shared storage, so lost executors
    never replay earlier rounds.
    """
    state = F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))
    now = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while (mark := tuple(now.agg(*state).first())) != seen and mark[0]:
        seen = mark
        now = materialize(_hang(_hang(now, False), True), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
