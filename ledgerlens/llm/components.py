"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("__least"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("__least", "a").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of a node, and the node, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("__least"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("__least")).select(
        F.col("b").alias("a"), F.col("__least").alias("b"))
    return moved.union(least.select("a", F.col("__least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``edges`` has columns ``a`` and ``b`` of one sortable type. Returns ``node`` and
    ``root``; a component's smallest node is its own root. Every round handles as many
    rows as there are links, and the number of rounds grows with the logarithm of the
    largest component.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        edges = saved(_small_star(_large_star(edges)).distinct(), "links")
        # Rounds end when the links, counted and hashed, stay the same.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
