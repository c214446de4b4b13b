"""Connected components of a graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node is connected with.

    links: a and b, any order, repeats allowed. folder: a new shared folder;
    each round is written there. Returns (node, root) for every node of a link
    that is not its own root.

    Each round points the larger neighbours of a node at its smallest one, then
    the smaller neighbours likewise. The graph turns into stars around the
    roots in few rounds, and it never has more links than at the start.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    for n in range(1 << 30):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Every node also keeps its own smallest neighbour.
        larger = larger.unionByName(least.select("a", F.col("low").alias("b"))).where("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller.unionByName(least.select("a", F.col("low").alias("b"))).where("a > b").distinct().write.parquet(f"{folder}/{n}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/{n}")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
