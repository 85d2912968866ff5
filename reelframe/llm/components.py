"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest_root(links: DataFrame) -> DataFrame:
    """(node, low): the smallest neighbour of each node, or the node itself if that is smaller."""
    lows = links.groupBy("node").agg(F.min("other").alias("low"))
    # Written out, so that joins with it can split the links of a hub.
    return lows.select("node", F.least("node", "low").alias("low")).checkpoint()


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node of the component of every node in `links` (a, b).

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours to its smallest one, then hands its smaller neighbours
    and itself to the smallest. Components become stars around their smallest
    node in logarithmically many rounds, and the number of links never grows.
    """
    down = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    while True:
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            both.join(_nearest_root(both), "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .distinct()
            .checkpoint()
        )
        low = _nearest_root(larger)
        smaller = larger.join(low, "node").where(F.col("other") != F.col("low")).select(F.col("other").alias("node"), F.col("low").alias("other"))
        after = smaller.unionByName(low.select("node", F.col("low").alias("other"))).distinct().checkpoint()
        if after.exceptAll(down).isEmpty() and down.exceptAll(after).isEmpty():
            return after.select("node", F.col("other").alias("root")).unionByName(
                after.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
            )
        down = after
