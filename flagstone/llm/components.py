"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.shared import store_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b``: the smallest node that it reaches.

    Each round ties the larger neighbours of a node, then the smaller ones, to
    its smallest neighbour.  That keeps components whole and ends, after few
    rounds, with every node tied to the smallest node of its component.
    """
    now = store_table(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _settled(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _tied(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        tied = _tied(large)
        now = store_table(tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            tied.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return roots.unionByName(now.select(F.col("a").alias("node"), F.col("b").alias("component")))


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of n nodes reaches over the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _tied(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))
    return edges.join(least, "a")


def _settled(edges: DataFrame) -> bool:
    """Is every ``a`` tied to one ``b`` only, and no ``b`` tied further?"""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("ties"), F.lit(0).alias("roots")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("ties"), F.lit(1).alias("roots")))
    open_ends = ends.groupBy("node").agg(F.sum("ties").alias("ties"), F.max("roots").alias("roots")).where("ties + roots > 1 AND ties > 0")
    return open_ends.agg(F.count(F.lit(1))).first()[0] == 0
