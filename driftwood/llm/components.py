"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.storage import Scratch


def _stars(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it.

    ``links`` has both directions of each link. The minimum is aggregated
    before the shuffle and joined back, so a node with very many neighbours is
    split like any skewed join key.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return links.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``. Each round links the larger
    neighbours of every node to the smallest node around it, then the smaller
    neighbours likewise, until all links lead straight to the smallest node.
    The number of rounds grows with the logarithm of the longest chain.
    """
    edge = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    current = scratch.keep(links.filter("a != b").select(*edge).distinct())
    mark = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        following = scratch.keep(small.distinct())
        scratch.drop(current)
        current = following
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = state
