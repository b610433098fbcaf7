"""Connected components of an undirected graph held as DataFrames, by alternating star steps.

One step hangs every larger neighbour of a node under the smallest node it can see, the other does
the same for its smaller neighbours. The graph turns into stars around the smallest node of each
component in a number of rounds that grows with the logarithm of its size, not with its longest
chain. Each step is one map-side combined minimum and one join, which Spark splits where a node has
very many neighbours. Every round is written to the run's folder, so no plan grows and a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hang(links: DataFrame) -> DataFrame:
    """links(a, b) -> for each a, all its b and a itself hung under the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, scratch: str) -> DataFrame:
    """nodes(node), edges(a, b) -> (node, component) with component = smallest node of its set."""
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, number = None, 0
    while True:
        links.distinct().write.parquet(f"{scratch}/links-{number}")
        links = spark.read.parquet(f"{scratch}/links-{number}")
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state, number = found, number + 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _hang(larger.distinct())
        own = smaller.select("a", F.col("least").alias("b"))
        others = smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = own.union(others)
    named = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = F.coalesce("component", "node").alias("component")
    return nodes.select("node").distinct().join(named, "node", "left").select("node", alone)
