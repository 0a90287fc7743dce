"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.tables import stored


def connected(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (columns a, b: non-null longs) with `root`, the smallest node it can reach.

    Alternates two steps until nothing changes: link a node's larger neighbours to its
    smallest one, then its smaller neighbours to the smallest. Every round is written to
    shared storage; the number of rounds grows with the logarithm of the graph's size.
    """
    edges, before = stored(edges.select("a", "b").where("a <> b").distinct(), "edges"), None
    while (state := _state(edges)) != before:
        edges, before = stored(_towards_smaller(_towards_smallest(edges)), "edges"), state
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    return down.union(down.select(F.col("root").alias("node"), "root").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _towards_smallest(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _towards_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()
