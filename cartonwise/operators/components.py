"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.checkpoints import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (src, dst); the component is its smallest node.

    Every round links each node's larger neighbours, then its smaller ones, to the smallest node
    around it, until no edge changes. The number of rounds grows with the logarithm of the longest
    path, and each round is two aggregations and joins over the edges, none of which gathers a node's
    neighbours in one place. Self-loops and null nodes are passed over.
    """
    pairs = edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    pairs = materialize(pairs.filter("src IS NOT NULL AND dst IS NOT NULL AND high > low").distinct())
    before = None
    while True:
        # Larger neighbours go to the smallest node around, itself included.
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = large.distinct()
        # A node and its smaller neighbours go to the smallest of those.
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = materialize(small.union(lowest.select("high", F.col("least").alias("low"))).distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct())
