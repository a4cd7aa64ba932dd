"""Connected components of a link table, by alternating star contraction.

Every step is a grouped minimum and a join, so neither links nor labels leave
the executors.  The number of steps grows with the logarithm of the longest
chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.storage import stored


def _under_least(near: DataFrame) -> DataFrame:
    """Rows (u, v, m) of neighbours v of u, with m the smallest node u knows, itself included."""
    least = stored(near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return near.join(least, "u")


def _contracted(links: DataFrame) -> DataFrame:
    """Links (u > v) after one large-star and one small-star step."""
    both = stored(links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v"))))
    large = stored(_under_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    small = _under_least(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return stored(small.where("u <> v").distinct())


def _is_star(links: DataFrame) -> bool:
    """Whether every node hangs under one node that hangs under none."""
    ends = links.select("u", F.lit(1).alias("below")).union(links.select("v", F.lit(0)).distinct())
    return ends.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b: bigint) with the smallest node it is connected to.

    Returns node, component for all nodes but the smallest of each component.
    Links may repeat, point either way or join a node to itself; links with a
    null end are ignored.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    stars = stored(ordered.distinct())
    while not _is_star(stars):
        stars = _contracted(stars)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
