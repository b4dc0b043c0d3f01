"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges (a, b)``; a component is named by its smallest node.

    Large-star and small-star steps alternate until all edges form stars.  Each step is a minimum
    per node, stored and joined back to the edges, so a node with very many neighbours is
    aggregated before the shuffle, can be split in the join and is never gathered in one row.  Edges from a node to itself are
    ignored; without edges the result is empty.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    while not _are_stars(edges):
        edges = stored(_small_star(_large_star(edges)), "edges")
    # Now each edge leads from the smallest node of a component to another one.
    pairs = edges.select(F.least("a", "b").alias("component"), F.greatest("a", "b").alias("node"))
    roots = pairs.select("component").distinct().select("component", F.col("component").alias("node"))
    return pairs.unionByName(roots).select("node", "component")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node is either the smaller end of its edges or the larger end of only one."""
    ends = edges.select(F.explode(F.array(F.struct(F.greatest("a", "b").alias("node"), F.lit(1).alias("up")), F.struct(F.least("a", "b").alias("node"), F.lit(0).alias("up")))).alias("end")).select("end.*")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where("up > 1 or (up = 1 and low = 0)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each larger neighbour of a node to the smallest one around that node."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
    return both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = stored(down.groupBy("u").agg(F.min("v").alias("m")), "least")
    moved = down.join(least, "u").where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("u", "m")).distinct()
