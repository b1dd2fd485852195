"""Connected components of a large undirected graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Move each node's neighbours (the larger ones, or the smaller ones and itself) to its least neighbour."""
    if large:
        pairs = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    moved = pairs.where("b > a") if large else pairs
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not large:
        linked = linked.union(least.select("a", F.col("root").alias("b")))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge; the component is its smallest node.

    ``edges`` has two long columns, the ends of each link; self-links, repeats
    and nulls don't count. Steps alternate until the edges stay as they are,
    which takes a number of rounds logarithmic in the size of a component.
    """
    a, b = edges.columns
    now = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    sign = None
    while True:
        digest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == sign or not digest[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        sign = digest
        now = stored(_star(_star(now, large=True), large=False), "links")
