"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (``a``, ``b``).

    Each round hangs the neighbours of every node on the smallest of them,
    first the larger and then the smaller ones. The rounds end when nothing
    changes; their number grows with the logarithm of the longest chain.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                   .where(F.col("node") != F.col("component")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.unionByName(edges.select(F.col("component").alias("node"), "component")).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("least"))
        larger = (both.join(least, "node").where(F.col("component") > F.col("node"))
                  .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = (larger.join(least, "node")
                   .select(F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
                   .where(F.col("node") != F.col("component")).distinct())
        edges = stored(smaller, "edges")
