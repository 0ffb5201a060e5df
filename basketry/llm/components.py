"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketry.functions.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), a component being
    named by its smallest node.

    Alternates the large-star and small-star steps: every node hangs its
    larger, then its smaller neighbours on the smallest neighbour, until only
    stars are left. Each step is a minimum per node (partial before the
    shuffle) and a join; the edge table is saved after each round and never
    grows. Self-loops, repeated and reversed edges make no difference.
    """
    edges = materialize(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        stars = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.filter("m < a")).distinct())
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(stars.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(least.select("a", "m")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
