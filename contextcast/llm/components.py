"""Connected components of a link table, labelled by their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contextcast.llm.common import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to the smaller ones. Each step is an
    aggregate and a join, so a node with very many links is spread over tasks,
    and the number of rounds grows with the logarithm of the longest chain.
    """
    def arcs(df: DataFrame) -> DataFrame:
        return df.select("a", "b").unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def large_star(df: DataFrame) -> DataFrame:
        both = arcs(df)
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()

    def small_star(df: DataFrame) -> DataFrame:
        # Every row points from a node to a smaller one.
        least = df.groupBy("a").agg(F.min("b").alias("m"))
        return (df.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                           F.col("m").alias("b")).distinct())

    now = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        now = stored(small_star(large_star(now)), "links")
        # Stars are the end state: the sum of hashes stays the same once no row changes.
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
