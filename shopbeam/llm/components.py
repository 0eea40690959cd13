"""Connected components of a graph given as a table of links.

Each round joins every node's links with the smallest label among its
neighbours and then looks up that label's own label, so labels travel twice
as far each round. Nodes with many links are only ever aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeam.llm.common import staged


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node reachable, for every node in ``links`` (columns a, b).

    Alternates two steps until no link changes: every node hands the smallest
    of its neighbourhood to its larger neighbours, then to its smaller ones.
    What is left are stars around the smallest node of each component.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(tops)


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node with the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    # Each link is seen from its smaller end, whose larger neighbour is the other.
    seen = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    met = seen.join(least.withColumnRenamed("a", "node"), "node")
    return met.select(F.col("other").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours with the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    met = edges.join(least, "a")
    ties = met.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return ties.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
