"""Sparse matrix products in coordinate form (``row, col, val``).

Entries are summed per coordinate before the join, so repeated entries add
up and the join sees each coordinate once. The product is one equi-join on
the inner index and one grouped sum; the sum runs partially in every task
before the shuffle. A widely shared inner index makes one join key hot; its
left entries are salted over several tasks and only its right entries are
copied to each, so no task holds the whole hot index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.relational import salted_join
from tabulon.session import materialize


def combine_entries(m: DataFrame) -> DataFrame:
    """Add up repeated entries of one matrix."""
    return m.groupBy("row", "col").agg(F.sum("val").alias("val"))


def split_sides(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed tagged entries (``side, i, j, val``) to the two operands."""
    a = entries.filter(F.col("side") == "A").select(
        F.col("i").alias("row"), F.col("j").alias("col"), "val"
    )
    b = entries.filter(F.col("side") == "B").select(
        F.col("i").alias("row"), F.col("j").alias("col"), "val"
    )
    return a, b


def _stored(m: DataFrame) -> DataFrame:
    """Summed entries, written once: the product looks for hot indices before it joins, so it reads them several times."""
    return materialize(combine_entries(m), "matrix")


def _product(a: DataFrame, b: DataFrame, salt_buckets: int = 32) -> DataFrame:
    left = a.select(F.col("row"), F.col("col").alias("k"), F.col("val").alias("av"))
    right = b.select(F.col("row").alias("k"), F.col("col"), F.col("val").alias("bv"))
    return (
        salted_join(left, right, "k", buckets=salt_buckets)
        .groupBy("row", "col")
        .agg(F.sum(F.col("av") * F.col("bv")).alias("val"))
    )


def sparse_matmul(a: DataFrame, b: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """C(r, c) = sum over k of A(r, k) * B(k, c).

    A cell appears only when some inner index matches, even if its sum is 0.
    An inner index shared by a large share of A's entries is split over
    ``salt_buckets`` tasks (``salted_join``); the products of one bucket are
    summed per cell inside the task before the final shuffle.
    """
    return _product(_stored(a), _stored(b), salt_buckets)


def dimensioned_matmul(a: DataFrame, b: DataFrame, m: int, n: int, p: int) -> DataFrame:
    """Product with explicit zeros over declared dimensions.

    Cells are every row of some A entry times ``[0, p)``, plus ``[0, m)``
    times every column of some B entry. Only inner indices in ``[0, n)``
    contribute. Each cell set is generated by ``explode(sequence)`` on the
    distinct rows or columns, which is linear in the output.
    """
    a, b = _stored(a), _stored(b)
    inner_a = a.filter((F.col("col") >= 0) & (F.col("col") < n))
    inner_b = b.filter((F.col("row") >= 0) & (F.col("row") < n))
    product = _product(inner_a, inner_b)
    by_row = a.select("row").distinct().select(
        "row", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(p - 1).cast("bigint"))).alias("col")
    ) if p > 0 else None
    by_col = b.select("col").distinct().select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(m - 1).cast("bigint"))).alias("row"), "col"
    ) if m > 0 else None
    parts = [x for x in (by_row, by_col) if x is not None]
    if not parts:
        return product.limit(0)
    cells = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]).distinct()
    return cells.join(product, ["row", "col"], "left").select(
        "row", "col", F.coalesce("val", F.lit(0.0)).alias("val")
    )
