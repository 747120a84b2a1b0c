"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import materialize


def component_of_nodes(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links (a long, b long)``; a component is its smallest node.

    In every round each node's neighbors are tied to the smallest of them, which shortens
    the longest path by a constant factor. A round is a grouped minimum and a join, so no
    neighbor list is gathered.
    """
    links = materialize(links.where("a <> b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("node"), F.least("a", "m").alias("root"))
        state = least.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        # A node points to its smallest neighbor; the others are tied to that one as well.
        tied = both.join(least, both.a == least.node).select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = materialize(tied.unionByName(least.select(F.col("node").alias("a"), F.col("root").alias("b")))
                            .where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        if state == before:
            return least.select("node", F.col("root").alias("component"))
        before = state
