"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of ``edges`` (a long, b long).

    Every round links each node's larger neighbours to its smallest one, then each node's smaller
    neighbours, until only stars are left. The number of rounds grows with the logarithm of the
    longest path. Rounds are cut from each other with checkpoints. The minima are joined by a negated
    key, which gives both sides a shuffle of their own, so that Spark can split a node with many links.
    """
    same = F.bitwise_not("a") == F.col("negated")
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.bitwise_not("a").alias("negated"), F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, same).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low")).select(F.bitwise_not("a").alias("negated"), "low")
        smaller = larger.join(least, same)
        links = smaller.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).where("a > b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
