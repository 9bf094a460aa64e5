"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowfold.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is its smallest node.

    Alternating star steps: every node links its larger, then its smaller neighbours to the
    smallest node it knows. Each round is two aggregations over narrow rows, and the number of
    rounds grows with the logarithm of the longest path. Edges that already lead from every
    component's smallest node to its others need no round at all.
    """
    stars = stored(_ordered(edges), "edges")
    while not _settled(stars):
        around = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # Edges from the smaller node already; repeated ones change no minimum and end below.
        larger = around.join(least, "a").where("b > a").select(F.col("least").alias("a"), "b")
        lowest = larger.groupBy("b").agg(F.min("a").alias("least"))
        below = larger.join(lowest, "b")
        smaller = below.select("a", F.col("least").alias("b")).unionAll(below.select("b", "least"))
        stars = stored(_ordered(smaller), "edges")
    return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(stars.select("a", "a").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Edges once each, from the smaller to the larger node."""
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour and no larger one, or larger ones alone."""
    ends = edges.select(F.col("b").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionAll(edges.select("a", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.agg(F.coalesce(F.max(F.col("smaller") + F.when(F.col("smaller") > 0, F.col("larger")).otherwise(0)), F.lit(0))).first()[0] <= 1


def from_smallest(roots: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of whole stars (root, other), led from each star's smallest node instead of its root."""
    centres, star = np.unique(roots, return_inverse=True)
    least = centres.copy()
    np.minimum.at(least, star, others)
    return np.concatenate([least[star], least]), np.concatenate([others, centres])
