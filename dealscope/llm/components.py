"""Connected components of an edge list, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Returns
    ``node`` and ``component``, the smallest node it is connected to.

    Each pass points every node at the smallest node among its neighbours and
    itself and replaces each link by links to that smallest node, which halves
    long chains.  It stops once all links lead to a component's root.  Sums
    and minima are combined before each shuffle, so a node with very many links
    stays cheap.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Large star: a node's larger neighbours link to the smallest of its neighbourhood.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        # Small star: a node and its smaller neighbours link to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        merged = small.union(lowest.select("a", F.col("root").alias("b"))).where("a <> b").distinct()
        merged = staged(merged, "links")
        if edges.exceptAll(merged).isEmpty() and merged.exceptAll(edges).isEmpty():
            roots = merged.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return merged.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        edges = merged
