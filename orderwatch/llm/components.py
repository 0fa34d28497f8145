"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.storage import settled


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (x, y) with ``least``: the smallest among x and all its y. The
    smallest ones are written first, so the join can split a node with many edges."""
    least = settled(edges.groupBy("x").agg(F.least("x", F.min("y")).alias("least")))
    return edges.join(least, "x")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest reachable id) of every node that can
    reach a smaller one over ``edges`` (a, b).

    Each round links the larger neighbours of every node to its smallest one,
    then the smaller ones, until every component is a star around its smallest
    node. The number of rounds grows with the logarithm of the nodes.
    """
    pairs = settled(edges.where("a != b").select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct())
    state = None
    while True:
        both = pairs.union(pairs.select("y", "x"))
        large = settled(_to_smallest(both).where("y > x").select(F.col("y").alias("x"), F.col("least").alias("y")).distinct())
        small = _to_smallest(large)
        pairs = settled(small.select("x", F.col("least").alias("y")).union(
            small.where("y != least").select("y", "least")).distinct())
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("x", "y"))).first()
        if now == state:
            return pairs.select(F.col("x").alias("id"), F.col("y").alias("component"))
        state = now
