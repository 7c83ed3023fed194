"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.llm import common


def _least(edges: DataFrame) -> DataFrame:
    """For every node ``a`` the least of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every node that ``links`` (a, b) joins to another.

    Alternates large-star and small-star steps, which halve the distances in each round. Only sums of a round's
    edges go to the driver, to see when nothing changes. Each round is written out, so a lost executor costs one.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(pairs.join(_least(both), "a").select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        least = _least(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
        pairs = common.stored(small.where("a <> b").distinct(), job)
        now = tuple(pairs.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
