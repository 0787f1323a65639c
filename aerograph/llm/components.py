"""Connected components by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.scans import fixed


def _to_least(edges: DataFrame) -> DataFrame:
    """Each ``a`` with its least ``b``, next to every edge of it."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one other, which hangs on none."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("on")).union(edges.select("b", F.lit(None)))
    hung = ends.groupBy("node").agg(F.min("on").alias("least"), F.max("on").alias("most"), F.count_if(F.col("on").isNull()).alias("holds"))
    return hung.where("least < most OR (least IS NOT NULL AND holds > 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one type, in any order, repeated or not; links with a null are passed over. Returns
    ``node`` and ``component``, the least node that it is connected to.

    Every round hangs each node's neighbours on the least of them, first the larger ones, then the smaller
    ones, until all hang on their component's least node. Rounds grow with the logarithm of the longest chain.
    Neighbours are never gathered: the least comes from a grouped minimum, so a node with a large part of all
    links is no obstacle.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = fixed(pairs.where("a != b").distinct())
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = _to_least(larger)
        edges = fixed(smaller.select("a", F.col("least").alias("b"))
                      .union(smaller.where("b != least").select("b", "least")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", F.col("b").alias("component")).distinct())
