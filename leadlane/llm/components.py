"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlane.llm.common import scratch_table


def _hook(links: DataFrame) -> DataFrame:
    """Per row (u, v) with a group's smallest v: attach v, and u itself, to that smallest one."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every value in ``edges (a, b)`` to the smallest value it can reach.

    Alternates the large-star and small-star steps until the edges stop
    changing; the number of steps grows with the logarithm of the longest
    chain. Both steps are an aggregate and a join that adaptive execution
    can split, so a node with very many edges is no single task's work.
    Each step's edges are a table in the shared folder.

    Returns (node, root) for every node but the roots themselves. Edges with
    a null end or two equal ends are ignored.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    now = scratch_table(now.distinct(), "links")
    seen = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: neighbours above u point to the smallest of u and its neighbours.
        large = (
            _hook(both)
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
            .distinct()
        )
        # Small star: u and its smaller neighbours point to the smallest of them.
        hooked = _hook(large)
        small = hooked.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        now = scratch_table(small.union(hooked.select("u", F.col("m").alias("v"))).distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
