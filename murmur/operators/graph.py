"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import written


def _lower(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns id and component (the smallest id that can be reached) of every node with an edge to another.

    `edges` has columns a and b of one type, longs or strings. Each round ties the larger neighbours of every
    node, then its smaller ones, to the smallest of them, until only stars are left; rounds grow with the
    logarithm of the nodes. Every step is an aggregate or a join to one row for each node, so hubs can be split.
    """
    edges, before = written(_lower(edges)), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        larger = written(_lower(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))))
        least = written(larger.groupBy("a").agg(F.min("b").alias("least")))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(_lower(smaller.union(least.select("a", "least"))))
