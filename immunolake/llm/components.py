"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolake.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, from ``edges`` (a, b: long).

    Returns (node, root) for all nodes but the roots themselves. Every turn
    points the neighbours of a node at the smallest one among them, first the
    larger neighbours and then the smaller ones, until only stars are left; the
    turns grow with the logarithm of the longest chain. Each turn is written to
    shared storage, so a lost executor costs no earlier turn."""
    pairs = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a and b <> least")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        larger = stage(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").where("b <> least")
                   .select(F.col("b").alias("a"), F.col("least").alias("b")))
        pairs = stage(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
