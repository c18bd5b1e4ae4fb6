"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscrub.plans.scratch import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` (any order, repeats allowed): each linked ``node`` and the smallest one it reaches, ``root``.

    Each round points the larger neighbours of a node to its smallest neighbour,
    then a node's smaller neighbours to the smallest of them, until every
    component is a star.  The number of rounds grows with the logarithm of the
    longest path.  A node with very many neighbours costs one row for each task
    in the grouping, and its join partitions can be split.  Joins are merge joins, so
    that no table of nodes goes through the driver.
    """
    edges = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        large = materialise(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(least.hint("merge"), "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
        small = materialise(small.where("a <> b").distinct(), "links")
        # A star: no node is both pointed to and pointing, and none points twice.
        roots = small.select(F.col("b").alias("a")).distinct()
        if small.join(roots.hint("merge"), "a", "left_semi").isEmpty() and small.groupBy("a").count().where("count > 1").isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select(F.col("a").alias("node"), F.col("a").alias("root")))
        edges = small
