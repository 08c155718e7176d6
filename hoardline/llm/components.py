"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links in a partition, about.  Every shuffle writes files for each partition it reads, however few rows they hold.
LINKS_A_PARTITION = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each step points a node's larger neighbours, then its smaller ones, at the smallest
    node it knows, which halves distances, so even long chains take few steps.  Only the
    links are shuffled, in as many partitions as their number asks for, and a node with
    very many of them is reduced by partial minima.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    parts = 1 + edges.count() // LINKS_A_PARTITION
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(parts)
        larger = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        near = smallest(larger)
        edges = (larger.join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(near.select("a", F.col("m").alias("b"))).where("a <> b").coalesce(parts).distinct().checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
