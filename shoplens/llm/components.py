"""Connected components of a graph given by its edges, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node.

    Each round ties the larger neighbours of every node to its smallest neighbour, then the
    smaller ones too, until every edge leads straight to its component. The number of rounds
    grows with the logarithm of a component's size. Each round is written to shared storage.
    """
    edges, before = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("root").alias("a"), "b").distinct()
        least = larger.groupBy("b").agg(F.min("a").alias("root"))
        smaller = larger.join(least, "b").where("a > root").select(F.col("root"), F.col("a").alias("b"))
        edges = saved(least.select("root", "b").unionByName(smaller).distinct().withColumnRenamed("root", "a"), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        before = now
