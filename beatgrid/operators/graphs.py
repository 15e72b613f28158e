"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links ``a``, ``b`` between numbers.

    Each round links the larger neighbours of every node to the smallest one (large
    star), then the smaller ones and the node itself (small star), until only stars are
    left. All of it is joins and minima, so no component is ever gathered.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stage(large.where("a > b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        new = stage(small.where("a > b").distinct())
        if new.count() == edges.count() and new.exceptAll(edges).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(new.select("b", "b").distinct())
        edges = new
