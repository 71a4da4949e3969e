"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that reaches a smaller one.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of
    a node to itself do not matter.  Returns ``node`` and ``component``, the
    smallest node that it reaches; that node itself has no row.

    Each round joins every node's larger neighbours, then its smaller ones, to
    the smallest node next to it, until only stars are left.  The number of
    rounds grows with the logarithm of the longest path, and no step gathers a
    component or a node's neighbours in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = stored(edges, "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outer = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        joined = stored(inner.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        if not _differ(edges, joined):
            return joined.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = joined


def _differ(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables of distinct links differ, by their counts and sums of hashes."""
    total = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return left.agg(*total).first() != right.agg(*total).first()
