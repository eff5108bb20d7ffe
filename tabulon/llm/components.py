"""Connected components of large link sets, and links inside one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import materialize


def merge_labels(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Join the components of positions u[i] and v[i]; labels point to the smallest member."""
    while len(u):
        a, b = labels[u], labels[v]
        low, high = np.minimum(a, b), np.maximum(a, b)
        apart = low != high
        if not apart.any():
            break
        u, v = u[apart], v[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels = jumped
    return labels


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest reachable node.

    Each round hooks all parents of a node to its smallest one, then halves the
    paths to the roots, so the number of rounds grows with the logarithm of the
    longest path. Rounds are written to the shared checkpoint folder: lineage
    stays short, a lost executor costs one round at most, and both sides of the
    joins are plain exchanges, which adaptive execution can split at hot nodes.
    Links to oneself and NULL ends are ignored.
    """
    low, high = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    edges = materialize(
        links.filter(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("parent")).distinct(), "links"
    )
    while True:
        first = materialize(edges.groupBy("node").agg(F.min("parent").alias("first")), "parents")
        hooked = (
            edges.join(first, "node")
            .filter(F.col("parent") > F.col("first"))
            .select(F.col("parent").alias("node"), F.col("first").alias("parent"), F.lit(True).alias("moved"))
        )
        above = first.select(F.col("node").alias("first"), F.col("first").alias("root"))
        jumped = first.join(above, "first", "left").select(
            "node", F.coalesce("root", "first").alias("parent"), F.col("root").isNotNull().alias("moved")
        )
        rounds = hooked.union(jumped).groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        edges = materialize(rounds, "links")
        if edges.filter("moved").isEmpty():
            break
        edges = edges.drop("moved")
    flat = edges.select("node", F.col("parent").alias("component"))
    roots = flat.select(F.col("component").alias("node"), "component").distinct()
    return flat.union(roots)
