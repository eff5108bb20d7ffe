"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors whose cosine reaches a bound lie within some distance epsilon.
Vectors are projected on the leading principal dimensions of the data, put in
grid cells of side epsilon and sorted by cell. The sorted sequence is cut into
blocks. A recursive join of sequence intervals then finds the pairs of blocks
whose bounding boxes come within epsilon of each other; all other pairs are
provably distant and are never compared. Every step runs as a Spark job. A task
compares two runs of neighbouring blocks of bounded size, so a vector travels
once to each run and not once to each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.components import connected_components, merge_labels
from tabulon.session import materialize

GRID_DIMS = 8
BLOCK = 1024
# Blocks are sent to their partners in runs of at most so many bytes, and in this number of runs if these are smaller.
RUN_BYTES = 8 << 20
RUNS = 8
FAN_OUT = 8
# Room for rounding: projections are kept in double precision.
SLACK = 1e-6
# More than a product of two unit vectors can differ between ways to add it up.
ROUNDING = 1e-12


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length one, in double precision; not finite where that can't be done."""
    out = vectors.astype(np.float64)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        # Scaled by the largest component first, so that squares can't overflow.
        out /= np.abs(out).max(axis=1, initial=0.0, keepdims=True)
        out /= np.sqrt((out * out).sum(axis=1, keepdims=True))
    return out


def unit_vectors(vectors: list, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors, and these scaled to length one, in ``size`` columns."""
    lengths = np.array([-1 if v is None else len(v) for v in vectors])
    out = np.zeros((len(vectors), size))
    for n in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n)
        out[rows, :n] = np.array([vectors[i] for i in rows], dtype=np.float64)
    out = unit_length(out)
    usable = np.flatnonzero(np.isfinite(out).all(axis=1) & (lengths > 0))
    return usable, out[usable]


def principal_dimensions(vectors: DataFrame, size: int, dims: int) -> np.ndarray:
    """The leading principal directions of all unit vectors, from one sum of products per task."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            _, unit = unit_vectors(batch["vector"].tolist(), size)
            unit = np.hstack([unit, np.ones((len(unit), 1))])
            total += unit.T @ unit
        yield pd.DataFrame({"row": np.arange(size + 1), "sums": list(total)})

    summed = (
        vectors.select("vector").mapInPandas(products, "row int, sums array<double>")
        .select("row", F.posexplode("sums").alias("column", "value"))
        .groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas()
    )
    total = np.zeros((size + 1, size + 1))
    total[summed["row"], summed["column"]] = summed["value"]
    mean = total[-1, :-1] / max(total[-1, -1], 1.0)
    spread = total[:-1, :-1] / max(total[-1, -1], 1.0) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :dims]


def in_grid_order(vectors: DataFrame, axes: np.ndarray, epsilon: float, precision: str) -> DataFrame:
    """Usable vectors sorted by grid cell: node, times, length, components as bytes, projection and block."""
    id_type = vectors.schema["node"].dataType.simpleString()
    width = len(axes) * np.dtype(precision).itemsize

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["vector"].tolist()
            rows, unit = unit_vectors(values, len(axes))
            points = unit @ axes
            yield pd.DataFrame({
                "node": batch["node"].iloc[rows].to_numpy(),
                "times": batch["times"].iloc[rows].to_numpy(),
                "length": np.array([len(values[i]) for i in rows], dtype=np.int32),
                "unit": [np.asarray(values[i], precision).tobytes().ljust(width, b"\0") for i in rows],
                "point": list(points),
                "cell": list(np.floor(points / epsilon).astype(np.int32)),
            })

    cells = vectors.mapInPandas(
        projected,
        f"node {id_type}, times bigint, length int, unit binary, point array<double>, cell array<int>",
    )
    # The hash spreads a cell that holds very many vectors over several tasks.
    row = F.monotonically_increasing_id()
    ordered = materialize(
        cells.orderBy("length", "cell", F.xxhash64("node"), "node").drop("cell").withColumn("row", row), "grid-order"
    )
    # Blocks run over the borders of range partitions, so their number follows from the rows alone.
    parts = ordered.groupBy(F.shiftright("row", 33).alias("part")).agg(F.count(F.lit(1)).alias("rows")).collect()
    first, offsets = 0, []
    for part in sorted(parts):
        offsets.append((part["part"], first))
        first += part["rows"]
    starts = vectors.sparkSession.createDataFrame(offsets, "part bigint, first bigint")
    place = F.col("first") + F.col("row").bitwiseAND((1 << 33) - 1)
    return (
        ordered.withColumn("part", F.shiftright("row", 33)).join(F.broadcast(starts), "part")
        .withColumn("block", F.floor(place / BLOCK)).drop("part", "first", "row")
    )


def near_blocks(ordered: DataFrame, dims: int, epsilon: float) -> DataFrame:
    """Pairs of blocks (a <= b) that may hold vectors within epsilon, by recursive interval joins."""
    low = F.array(*[F.min(F.get("point", F.lit(i))) for i in range(dims)])
    high = F.array(*[F.max(F.get("point", F.lit(i))) for i in range(dims)])
    ends = [F.min("length").alias("shortest"), F.max("length").alias("longest")]
    levels = [materialize(ordered.groupBy("block").agg(low.alias("low"), high.alias("high"), *ends), "boxes")]
    blocks = levels[0].count()
    low = F.array(*[F.min(F.get("low", F.lit(i))) for i in range(dims)])
    high = F.array(*[F.max(F.get("high", F.lit(i))) for i in range(dims)])
    ends = [F.min("shortest").alias("shortest"), F.max("longest").alias("longest")]
    while blocks > 1:
        wider = levels[-1].groupBy(F.floor(F.col("block") / FAN_OUT).alias("block"))
        levels.append(materialize(wider.agg(low.alias("low"), high.alias("high"), *ends), "boxes"))
        blocks = math.ceil(blocks / FAN_OUT)
    pairs = levels[-1].select(F.col("block").alias("a"), F.col("block").alias("b"))
    for boxes in levels[-2::-1]:
        inner = [F.explode(F.sequence(F.col(c) * FAN_OUT, F.col(c) * FAN_OUT + FAN_OUT - 1)).alias(c) for c in "ab"]
        pairs = pairs.select(inner[0], "b").select("a", inner[1]).filter("a <= b")
        for c in "ab":
            pairs = pairs.join(boxes.select(F.col("block").alias(c), F.struct(*boxes.columns[1:]).alias(f"box_{c}")), c)
        gaps = F.transform(
            F.arrays_zip("box_a.low", "box_a.high", F.col("box_b.low").alias("from"), F.col("box_b.high").alias("to")),
            lambda x: F.greatest(F.lit(0.0), x["from"] - x["high"], x["low"] - x["to"]),
        )
        distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
        same_length = (F.col("box_a.shortest") <= F.col("box_b.longest")) & (
            F.col("box_b.shortest") <= F.col("box_a.longest"))
        pairs = materialize(
            pairs.filter(same_length & (distance <= (epsilon + SLACK) ** 2)).select("a", "b"), "near-blocks"
        )
    return pairs


def compare_blocks(bound: float, axes: np.ndarray | None = None, precision: str = "f8"):
    """For applyInPandas: links counted for each vector of two runs of blocks, and a link to its group's first.

    ``unit`` holds the components of a vector in ``precision``. With ``axes``,
    blocks whose projections lie too far apart are skipped. Products in single
    precision find the blocks' rows that may have links; double precision decides.
    """
    epsilon = math.sqrt(2.0 - 2.0 * bound)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        vectors = np.frombuffer(b"".join(rows["unit"]), precision).reshape(len(rows), -1)
        length, right, times = (rows[c].to_numpy() for c in ("length", "right", "times"))
        own = bool((rows["a"] == rows["b"]).all())
        node = rows["node"].to_numpy()
        del rows
        size = vectors.shape[1]
        directions = np.zeros((size, 1)) if axes is None else axes
        single, points = np.empty(vectors.shape, np.float32), np.empty((len(node), directions.shape[1]))
        for i in range(0, len(node), BLOCK):
            unit = unit_length(vectors[i:i + BLOCK])
            single[i:i + BLOCK], points[i:i + BLOCK] = unit, unit @ directions
        order = np.lexsort(np.floor(points / epsilon).T[::-1])
        sides = [order, order] if own else [order[~right[order]], order[right[order]]]
        left, other = ([side[i:i + BLOCK] for i in range(0, len(side), BLOCK)] for side in sides)
        low, high = (np.array([f(points[p], axis=0) for p in other]) for f in (np.min, np.max))
        # More than a product in single precision can be off.
        maybe = bound - (size + 8) * 2.0 ** -23
        links, labels = np.zeros(len(node), np.int64), np.arange(len(node))
        for i, p in enumerate(left):
            gaps = np.maximum(0, np.maximum(low - points[p].max(axis=0), points[p].min(axis=0) - high))
            for j in np.flatnonzero((gaps * gaps).sum(axis=1) <= (epsilon + SLACK) ** 2):
                if own and j < i:
                    continue
                hit = single[p] @ single[other[j]].T >= maybe
                if own and i == j:
                    hit = np.triu(hit, 1)
                if not hit.any():
                    continue
                x, y = np.flatnonzero(hit.any(axis=1)), np.flatnonzero(hit.any(axis=0))
                a, b = p[x], other[j][y]
                one, two = unit_length(vectors[a]), unit_length(vectors[b])
                cosine = one @ two.T
                # Products this close to the bound are added up again, component by component and some rows at a time.
                u, v = np.nonzero(np.abs(cosine - bound) <= ROUNDING)
                for k in range(0, len(u), BLOCK):
                    c, d = u[k:k + BLOCK], v[k:k + BLOCK]
                    cosine[c, d] = np.einsum("ij,ij->i", one[c], two[d])
                near = (cosine >= bound) & (length[a][:, None] == length[b]) & hit[np.ix_(x, y)]
                links[a] += near @ times[b]
                links[b] += times[a] @ near
                u, v = np.nonzero(near)
                labels = merge_labels(labels, a[u], b[v])
        linked = np.flatnonzero(links)
        return pd.DataFrame({"node": node[linked], "first": node[labels[linked]], "links": links[linked]})

    return compare


def near_duplicate_vectors(
    table: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links between vectors whose cosine, in double precision, is at least ``cosine`` (above 0).

    One row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (the id is
    that one). Vectors that are NULL, empty or zero, or that hold NULL or
    non-finite components, link with nothing, and vectors of different lengths
    never link. Equal vectors are compared once and counted as often as they
    occur. Rows without an id link with nothing and are not kept.
    """
    rows = table.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    distinct = rows.filter("id IS NOT NULL AND vector IS NOT NULL").groupBy("vector")
    vectors = materialize(distinct.agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("times")), "vectors")
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    epsilon = math.sqrt(2.0 - 2.0 * cosine)
    axes = principal_dimensions(vectors, size, min(size, GRID_DIMS))
    precision = "f4" if vectors.schema["vector"].dataType.elementType.typeName() == "float" else "f8"
    ordered = in_grid_order(vectors, axes, epsilon, precision)
    pairs = near_blocks(ordered, axes.shape[1], epsilon)
    blocks = (ordered.agg(F.max("block")).first()[0] or 0) + 1
    together = max(1, min(math.ceil(blocks / RUNS), RUN_BYTES // (BLOCK * size * np.dtype(precision).itemsize)))
    run = {c: F.floor(F.col(c) / together) for c in ("a", "b", "block")}
    pairs = materialize(pairs.select(run["a"].alias("a"), run["b"].alias("b")).distinct(), "near-runs")
    sides = pairs.select("a", "b", F.col("a").alias("run"), F.lit(False).alias("right")).union(
        pairs.filter("a < b").select("a", "b", F.col("b").alias("run"), F.lit(True).alias("right"))
    )
    id_type = rows.schema["id"].dataType.simpleString()
    found = materialize(
        sides.join(ordered.select(run["block"].alias("run"), "node", "times", "length", "unit"), "run").drop("run")
        .groupBy("a", "b")
        .applyInPandas(compare_blocks(cosine, axes, precision), f"node {id_type}, first {id_type}, links bigint"),
        "vector-links",
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "first")
    named = (
        ordered.select("node", "times").join(counts, "node", "left").join(groups, "node", "left")
        .select(
            F.col("node").alias("_node"),
            (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    named = materialize(
        vectors.select("vector", "node").join(named, F.col("node") == F.col("_node")).drop("node", "_node"), "named"
    )
    # A NaN or an id of NULL finds no partner here, or one that links with nothing.
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
