"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.scratch import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id: (id, component), for ids that have a link.

    ``links`` has (a, b). Alternates two steps until nothing changes: every node hangs
    its larger neighbours onto its smallest one, then its smaller ones. Trees get
    flat within a few rounds, also long chains. A node's neighbours are only
    reduced to their minimum, so no task holds all links of one node.
    """
    # Links point from the larger id (a) to the smaller one (b).
    edges = written(spark, links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        large = written(spark, large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        edges = written(spark, small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy("a").agg(F.min("b").alias("component")).select(
                F.col("a").alias("id"), "component").union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
