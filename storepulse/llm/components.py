"""Connected components of a graph held in a DataFrame.

Every pass hangs the larger neighbours of a node on its smallest one, then its
smaller neighbours.  Paths shrink to stars in a logarithmic number of passes,
and no pass gathers a node's neighbours in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Null ends, loops and repeated edges are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = _hang(_hang(edges, larger=True), larger=False).checkpoint()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Links the larger (or smaller) neighbours of every node to the smallest node around it."""
    around = edges.union(edges.select("b", "a")) if larger else edges
    least = around.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    joined = around.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a <> b").distinct()
