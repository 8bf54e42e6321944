"""Connected components of a table of links, as a union-find over distributed stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage


def are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (``a > b``) either hangs under one node or carries others, never both."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("carries")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("carries"))
    )
    uses = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("carries").alias("carries"))
    return uses.where("hangs > 1 or hangs = 1 and carries = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it can reach.

    Returns ``node, root``.  Each pass hangs a node's larger neighbours, then
    its smaller ones, under the smallest node it knows, until every component
    is one star.  Minima are taken before the shuffle, and the joins that follow
    let adaptive execution split a node with very many links.
    """
    edges = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Each node's own smallest neighbour keeps it in its component.
        own = low.where("low < a").select("a", F.col("low").alias("b"))
        larger = stage(larger.unionByName(own).distinct(), "large-star")
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        edges = stage(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "small-star")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
