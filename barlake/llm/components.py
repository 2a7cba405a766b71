"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """node and root (the smallest node of its component) for every node of `edges` (a, b) but the roots.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Only
    minima are aggregated, so a node with many neighbours is no burden. Every
    round is written under `path`, which cuts the lineage and survives the
    loss of executors.
    """
    spark, before, turn = edges.sparkSession, None, 0
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges.write.parquet(f"{path}/{turn}")
        edges = spark.read.parquet(f"{path}/{turn}")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(least.select("a", "low")).distinct()
