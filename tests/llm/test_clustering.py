"""Centroid clustering against a plain computation."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from tabulon.llm.clustering import cluster_vectors, moved_products
from tabulon.llm.queries import vector_clusters


def plain_clusters(rows: list, clusters: int, rounds: int, width: int, scale: float) -> tuple[dict, list]:
    """Cluster and squared distance by id, and the centroids, with nothing but Python integers."""
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())
    centroids = [p for _, p in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids)) for _, p in points]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [p for (_, p), (_, c) in zip(points, found) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (k, d) for (i, _), (d, k) in zip(points, assign())}, centroids


def test_clusters_of_odd_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=4)]) for i in range(200)]
    rows += [(200 + i, list(rows[i][1])) for i in range(50)]
    odd = [(900, None), (901, []), (902, [1.0, 2.0, None, 1.0]), (903, [1.0, math.nan, 0.0, 0.0]),
           (904, [math.inf, 0.0, 0.0, 0.0]), (905, [0.0] * 5), (906, [0.0] * 4), (907, [-1e-9] * 4)]
    table = spark.createDataFrame(rows + odd, "vec long, components array<double>").withColumn("cluster", F.lit("name"))
    found, centroids = cluster_vectors(table, "vec", "components", clusters=5, rounds=3, dimensions=4, scale=8)
    want, means = plain_clusters(rows + odd, 5, 3, 4, 8)
    assert {r["vec"]: (r["cluster"], r["distance"]) for r in found.collect()} == want
    assert centroids.tolist() == means


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5]), (None, [0.5, -0.5]), (1, [0.5, 0.5])], "i int, v array<float>")
    found, centroids = cluster_vectors(few, "i", "v", clusters=9, dimensions=2)
    assert sorted((r["i"] or 0, r["distance"]) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert len(centroids) == 3
    none, centroids = cluster_vectors(few.limit(0), "i", "v", dimensions=2)
    assert none.columns == ["i", "cluster", "distance"] and none.isEmpty() and len(centroids) == 0


def test_products_follow_the_centroids():
    draw = np.random.default_rng(5)
    points, old = draw.integers(-99, 99, (50, 6)), draw.integers(-99, 99, (3, 6))
    new = old.copy()
    new[1, 2] += 7
    new[2] = -new[2]
    assert (moved_products(points, points @ old.T, old, new) == points @ new.T).all()


def test_embeddings_query(spark, sf_dir):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()]
    want, centroids = plain_clusters(rows, 16, 3, 64, 64)
    found = vector_clusters(spark, sf_dir).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == want and len(found) == len(want)
    assert {r["inertia"] for r in found} == {sum(d for _, d in want.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for k, d in want.values() if k == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
