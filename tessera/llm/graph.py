"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import settle
from tessera.operators.relational import shuffled_apart


def _largest_first(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of links (a, b).

    Each round hangs all neighbours of a node below the smallest of them, first the larger
    neighbours, then the smaller ones, until every node hangs directly below its smallest.
    The number of rounds grows with the logarithm of the longest chain, and each round
    handles one row per link; a node's links are never gathered in one place.  Links of a
    node to itself are ignored.
    """
    links = settle(_largest_first(links))
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("lowest"))
        larger = both.where("b > a").join(shuffled_apart(lowest, "a"), "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        links = _largest_first(larger)
        lowest = links.groupBy("a").agg(F.min("b").alias("lowest"))
        smaller = links.join(shuffled_apart(lowest, "a"), "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        links = settle(_largest_first(smaller.unionByName(lowest.select("a", F.col("lowest").alias("b")))))
