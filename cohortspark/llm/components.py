"""Connected components of a large graph by alternating star contractions.

Each round points every node at the smallest neighbour it knows, first from the larger side of each
link and then from the smaller, until the links form stars around the smallest node of each component.
The links live in Spark throughout; only their count and checksum reach the driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import checkpoint, drop_stages


def components(links: DataFrame) -> DataFrame:
    """``links`` has two long columns, a and b, in any order and with repeats. Returns one row (node,
    component) for each node that has a link to another; component is the smallest node reachable."""
    links = checkpoint(links.toDF("a", "b").filter("a <> b")
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(links)
    while before[0]:
        nxt = checkpoint(_small_star(_large_star(links)))
        after = _state(nxt)
        drop_stages(links)
        links = nxt
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around that node."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
