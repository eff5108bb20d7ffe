"""Centroid clustering of integer vectors with an incremental distance matrix.

Every vector keeps its exact dot products with all centroids. When the
centroids move, a product changes only by the components that changed: those
terms are added, and the nearest centroid is read off the stored products.
All sums are of integers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.session import fresh_dir, remove_dir

# Larger components would take squared distances out of 64 bits.
LARGEST = 1 << 26


def usable(vector: Column, dimensions: int, scale: float) -> Column:
    """Whether a vector has the right number of components, all of them finite and small enough to scale."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` values, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def nearest(norms: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    distances = norms[:, None] - 2 * products + (centroids * centroids).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(found)), found]


def moved_products(points: np.ndarray, products: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Dot products with the new centroids, from those with the old ones and the components that changed."""
    products = products.copy()
    for k, change in enumerate(new - old):
        at = np.flatnonzero(change)
        if len(at):
            products[:, k] += points[:, at] @ change[at]
    return products


def _with_distances(ids: pa.Array, points: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> pa.RecordBatch:
    cluster, distance = nearest((points * points).sum(axis=1), products, centroids)
    return pa.RecordBatch.from_arrays(
        [ids, _lists(points.astype(np.int32)), _lists(products), pa.array(cluster.astype(np.int32)), pa.array(distance)],
        ["id", "point", "products", "cluster", "distance"],
    )


def _cluster_means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise floored mean of every cluster; an empty cluster keeps its centroid.

    Each task adds up its own vectors, so only sums are shuffled.
    """
    k, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), dtype=np.int64)
        for batch in batches:
            cluster, points = batch.column(0).to_numpy(), _rows(batch.column(1), width)
            order = np.argsort(cluster, kind="stable")
            first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            if len(first):
                sums[cluster[order][first], :width] += np.add.reduceat(points[order].astype(np.int64), first, axis=0)
                sums[:, width] += np.bincount(cluster, minlength=k)
        at = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), _lists(sums[at])], ["cluster", "sums"])

    partial = state.select("cluster", "point").mapInArrow(add_up, "cluster int, sums array<bigint>")
    added = partial.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    totals = np.zeros((k, width + 1), dtype=np.int64)
    for row in added.collect():
        totals[row["cluster"], row["pos"]] = row["total"]
    count = totals[:, width:]
    return np.where(count > 0, totals[:, :width] // np.maximum(count, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
    scale: float = 64.0,
) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` moves of them.

    A component x counts as the integer floor(scale * x). The first centroids
    are the vectors whose ids come first by hash. Returns (id, ``cluster``,
    ``distance``), the distance squared, and the centroids, one per row.

    Vectors that are NULL or have another number of components, or one that is
    NULL, not finite or beyond 2**26 when scaled, are left out. Repeated rows are
    vectors of their own. Ties go to the centroid with the smaller number. With
    fewer vectors than ``clusters`` there are as many centroids as vectors, and
    an empty table gives an empty result. Other columns, whatever their names,
    are ignored.
    """
    spark = vectors.sparkSession
    x = F.col(f"`{vector_col}`")
    kept = vectors.filter(usable(x, dimensions, scale)).select(
        F.col(f"`{id_col}`").alias("id"), x.cast("array<double>").alias("vector"))
    draw = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = kept.select(draw.alias("draw"), "vector").orderBy(F.asc_nulls_last("draw"), "vector").limit(clusters).collect()
    id_type = kept.schema["id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"id {id_type}, cluster int, distance bigint").withColumnRenamed("id", id_col), \
            np.zeros((0, dimensions), dtype=np.int64)
    centroids = np.floor(np.array([r["vector"] for r in first]) * scale).astype(np.int64)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.floor(_rows(batch.column(1), dimensions) * scale).astype(np.int64)
            yield _with_distances(batch.column(0), points, points @ centroids.T, centroids)

    def move(old: np.ndarray, new: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _rows(batch.column(1), dimensions).astype(np.int64)
                products = moved_products(points, _rows(batch.column(2), len(old)), old, new)
                yield _with_distances(batch.column(0), points, products, new)
        return moved

    schema = f"id {id_type}, point array<int>, products array<bigint>, cluster int, distance bigint"
    state, stored = kept.mapInArrow(start, schema), None
    for left in range(rounds, -1, -1):
        # Every state is written once; the one before it is then no longer needed.
        path = fresh_dir(spark, "cluster-state")
        (state if left else state.select("id", "cluster", "distance")).write.parquet(path)
        if stored:
            remove_dir(spark, stored)
        stored, state = path, spark.read.parquet(path)
        if left:
            means = _cluster_means(state, centroids)
            state = state.select("id", "point", "products").mapInArrow(move(centroids, means), schema)
            centroids = means
    return state.withColumnRenamed("id", id_col), centroids
