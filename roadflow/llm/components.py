"""Connected components of a large graph by alternating star contractions.

Each contraction is a grouped minimum and a join, so no neighbor list is ever
gathered in one task; a node with very many neighbors is split by adaptive
skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import stage, unstage


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges (a long, b long)``.

    Returns ``(node, component)``, where the component is its smallest node.
    Self-loops, repeated edges and either direction are allowed; edges with a
    null end are ignored; an empty table gives an empty result.
    """
    links = stage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    state = _state(links)
    while state[0]:
        following = stage(_small_star(_large_star(links)), "links")
        unstage(links)
        links, before, state = following, state, _state(following)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple[int, int]:
    """Number of links and an order-free digest; equal states mean no change."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbor of a node to the node's smallest neighbor."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbors to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
