"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (columns ``a`` and ``b``): ``node`` and ``component``, its smallest reachable node.

    Alternates two steps that hang every node's neighbours below the smallest
    one, until each node hangs directly below its component's smallest node. The
    number of rounds grows with the logarithm of the longest path. Each round is
    checkpointed to the shared folder, and only a checksum reaches the driver.
    Repeated links and links of a node to itself change nothing.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct().checkpoint()
    seen = None
    while True:
        edges = _hang_below(edges)
        count, total = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if (count, total) == seen:
            return edges.select("node", F.col("up").alias("component")).union(
                edges.select("up", "up").distinct())
        seen = (count, total)


def _hang_below(edges: DataFrame) -> DataFrame:
    """One round: larger neighbours below the smallest neighbour, then smaller ones, too."""
    both = edges.union(edges.select("up", "node")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("up"))
    large = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), "up").distinct()
    lowest = large.groupBy("node").agg(F.min("up").alias("root"))
    small = large.join(lowest, "node").select(F.explode(F.array(
        F.struct("node", F.col("root").alias("up")), F.struct(F.col("up").alias("node"), F.col("root").alias("up"))
    )).alias("e")).select("e.*")
    return small.where("node <> up").distinct().checkpoint()
