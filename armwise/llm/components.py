"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwise.session import cut_lineage


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link each node's neighbours (the smaller ones, or the larger ones) to the least node around it.

    Only one least node per node is joined back, so the edges of a hub may be split over tasks.
    """
    if not small:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = edges.join(least, "a")
    if not small:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        least.select("a", F.col("low").alias("b"))).where("a != b").distinct()


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """(node, component) for every node of `edges`; a component is named by its least node.

    Edges with a null end and loops are left out; repeated edges count once.  Rounds grow with the logarithm of the
    largest component's size, and each ends in a checkpoint.
    """
    edges = cut_lineage(edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                        .where(F.col(first).isNotNull() & F.col(second).isNotNull()).where("a != b").distinct())
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            break
        mark = state
        edges = cut_lineage(_star(_star(edges, small=False), small=True))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
