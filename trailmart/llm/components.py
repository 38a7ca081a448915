"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.session import materialize


def _point_to_smallest(edges: DataFrame) -> DataFrame:
    """Each node's neighbours, and the node itself, linked to the smallest of them instead."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = both.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("b"), F.col("low").alias("a"))
    return moved.where("a < b").select("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its smallest node.

    Edges are rewired towards the smallest node in reach until all are stars,
    which takes a number of rounds that grows with the logarithm of the
    longest path. Every round is stored, so its plan does not grow.
    """
    current = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    while True:
        # In a forest of stars no node is both a centre and a leaf, and no leaf has two centres.
        current = materialize(current, "edges")
        leaves = current.groupBy("b").agg(F.count("*").alias("centres"))
        unfinished = leaves.where("centres > 1").select("b").unionByName(
            current.select(F.col("a").alias("b")).join(leaves, "b", "left_semi"))
        if unfinished.isEmpty():
            break
        current = _point_to_smallest(current)
    stars = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
