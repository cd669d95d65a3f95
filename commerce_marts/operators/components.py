"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has one row per link: ``a``, ``b`` (of one orderable type, in any order, repeats allowed).
    Each round first hangs every node's larger neighbours on its smallest neighbour, then
    every node and its smaller neighbours on the smallest of these. Chains halve with each
    pair of steps, and the graph ends as stars. Rounds are checkpointed to shared storage.
    Returns ``node`` and ``component`` for every node that has a link.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        parents = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(parents, "a").where("b <> least").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        edges = checkpointed(small.unionByName(parents.withColumnRenamed("least", "b")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
