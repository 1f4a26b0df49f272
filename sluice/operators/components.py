"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import saved


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """Of each node, the smallest of itself and its neighbours in (node, other)."""
    return saved(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least_neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    moved = both.filter("other > node").join(_least_neighbours(both), "node")
    return moved.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = _least_neighbours(edges)
    moved = edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.filter("node > other").unionByName(least.select("node", F.col("least").alias("other"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node reaches, as (node, root), from edges (node, other).

    Only nodes with an edge to another node are returned. The two steps take
    turns until nothing changes, which needs a number of rounds that grows with
    the logarithm of the longest path. Each round is written to the shared
    folder. A node with very many edges is never gathered in one place: its
    smallest neighbour is found by a combined minimum and joined back.
    """
    # Each edge goes from its larger to its smaller node.
    edges = saved(edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).filter("node > other").distinct(), "edges")
    before = None
    while True:
        edges = saved(_small_star(_large_star(edges)), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return edges.select("node", F.col("other").alias("root")).unionByName(roots)
