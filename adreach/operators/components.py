"""Connected components of a link table, in rounds that grow with the logarithm of a chain's length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.session import cut_lineage


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``least``: the smallest of ``a`` and everything linked from it."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Members of every component of the undirected ``links`` (columns ``a``, ``b``).

    Returns one row per linked node: ``node`` and ``component``, the smallest
    node it is connected to. Nulls and links of a node to itself are ignored.

    Each round links every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours likewise, until each component is a
    star around its smallest node. The table never holds more rows than links.
    """
    links = links.select("a", "b").where("a is not null and b is not null and a <> b")
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        seen = state
        both = stars.union(stars.select("b", "a"))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = _least_neighbour(large)
        stars = cut_lineage(near.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                          F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
                            .select("x.*").where("a <> b").distinct())
