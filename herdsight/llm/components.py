"""Connected components of a graph too large for one machine.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014).  The edge table is the only state; it is written to the
shared folder after each round, and a chain of n links needs about log n rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdsight.llm.shared import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    Self-links and links with a null end are ignored.
    """
    edges = materialize(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"),
                     (F.col(a) != F.col(b)).alias("differ")).where("differ").drop("differ").distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before, edges = now, materialize(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(smallest, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.union(smallest).distinct()


def _signature(edges: DataFrame) -> tuple:
    part = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(part)).first())
