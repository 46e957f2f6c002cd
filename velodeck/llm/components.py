"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from velodeck.llm.scratch import Scratch


def _attach_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _attach_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links point from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``; links to itself and repeated ones do no harm.
    The graph is turned into stars around the smallest nodes by steps that each use only a
    node's neighbours, so no component is ever gathered in one place.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, state = scratch.keep(links), None
    while True:
        seen = Observation()
        checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = scratch.keep(_attach_smaller(_attach_larger(now)).observe(seen, F.count(F.lit(1)).alias("links"), checksum.alias("checksum")))
        if seen.get == state:
            break
        state = seen.get
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
