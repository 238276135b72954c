"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; ``root`` is its component's least node.

    Every round hangs each node's larger neighbours, then its smaller ones, on the least node it
    knows, which at least halves the depth of the trees. Links are stored between rounds and never
    leave the cluster; a node with very many links is spread by the partial aggregation.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        larger = larger.union(least.where("a > root").select("a", F.col("root").alias("b"))).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = (larger.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                   .union(smallest.select("a", F.col("root").alias("b"))).distinct())
        after = stored(smaller, "links")
        # Done once each node hangs on one root and no root hangs on another.
        heads = after.select(F.col("b").alias("a")).distinct()
        if after.join(heads, "a", "left_semi").isEmpty() and after.groupBy("a").count().where("count > 1").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                heads.select(F.col("a").alias("node"), F.col("a").alias("root")))
        edges = after
