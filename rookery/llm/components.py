"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the long pairs ``(a, b)``; a
    component is named by its smallest node.

    Each pass links every node's neighbours to the smallest node around it,
    first upwards and then downwards, which turns any component into a star
    within a number of passes that grows with the logarithm of its size.
    Edges are the only state; they stay distributed and are stored after each
    pass.
    """
    now = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = (both.where("v > u").join(least, "u")
              .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = (up.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .where("u <> v").unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        now = stored(down)
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
