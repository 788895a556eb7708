"""Connected components of a graph held as an edge table.

Edges are re-linked in passes (alternating "large star" and "small star")
until each component is one star around its smallest node. A pass is a few
aggregates and two joins over the edges; the number of passes grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``edges`` has the integer columns ``a`` and ``b`` in either order; loops
    and repeats are ignored. Nodes that are the smallest of their component
    have no row, nor have nodes without a link.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        edges = staged(_small_star(_large_star(edges)), "components")
        if _unfinished(edges).isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _unfinished(edges: DataFrame) -> DataFrame:
    """Nodes that link to several smaller ones, or to a smaller and a larger one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
    return edges.join(lowest, "a").select(moved.alias("a"), F.col("low").alias("b")).distinct()
