"""Keyed tables: upserts, partial updates, added columns and key lookups.

A keyed table is a DataFrame with a primary-key column. Changes never modify
files in place: every operation returns a new snapshot, which a job writes as
a new table version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_column(table: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add a column that is NULL in existing rows."""
    return table.withColumn(name, F.lit(None).cast(dtype))


def reject_null_keys(rows: DataFrame, key: str) -> DataFrame:
    """Rows with a key; a NULL key is not a valid row of a keyed table."""
    return rows.filter(F.col(key).isNotNull())


def upsert(base: DataFrame, rows: DataFrame, key: str, seq: str | Column | None = None) -> DataFrame:
    """Insert rows, keeping one row per key; the latest change wins.

    Within ``rows`` the row with the largest ``seq`` wins per key (any row
    when no ``seq`` is given). Base rows whose key is changed are replaced.
    """
    rows = reject_null_keys(rows, key)
    cols = [c for c in base.columns]
    if seq is not None:
        order = F.col(seq) if isinstance(seq, str) else seq
        latest = rows.groupBy(key).agg(
            F.max_by(F.struct(*[F.col(c) for c in cols if c != key]), order).alias("_r")
        ).select(key, "_r.*")
    else:
        latest = rows.dropDuplicates([key])
    kept = base.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*cols))


def update_by_key(base: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                  seq: str | Column | None = None) -> DataFrame:
    """Set the named columns for the given keys and leave the others.

    A change may set a value to NULL, so matches are detected with a flag
    rather than by ``coalesce``. Keys absent from the base are created with
    their other columns NULL. When a key has several change rows, the one
    with the largest ``seq`` applies (any one without ``seq``), so the
    result keeps one row per key.
    """
    changes = reject_null_keys(changes, key)
    if seq is not None:
        order = F.col(seq) if isinstance(seq, str) else seq
        changes = changes.groupBy(key).agg(
            F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_r")
        ).select(key, "_r.*")
    else:
        changes = changes.dropDuplicates([key])
    ch = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = base.join(ch, key, "full_outer")
    out = []
    for c in base.columns:
        if c == key:
            out.append(F.col(key))
        elif c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def write_version(snapshot: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """Store a snapshot as a new table, bucketed and sorted by its key; return it.

    The next change feed joins this table by key: Spark then shuffles only
    the (small, aggregated) feed into the table's buckets, never the base.
    Rows go to their bucket's task first, so every bucket is one file.
    """
    placed = snapshot.repartition(buckets, key)
    placed.write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(table)
    return snapshot.sparkSession.table(table)


def touches(column: str, by_insert: bool = True) -> Column:
    """Whether a change sets a column: an update sets those that it lists, an insert all."""
    listed = F.coalesce(F.array_contains("set_columns", F.lit(column)), F.lit(False))
    updated = (F.col("op") == "update") & listed
    return updated | (F.col("op") == "insert") if by_insert else updated


def change_history(
    base: DataFrame, feed: DataFrame, key: str, columns: Sequence[str], time: str, change_id: str
) -> DataFrame:
    """Every version of every row, with ``valid_from`` and ``valid_to``.

    A base row is its key's first version (``valid_from`` NULL). Every distinct
    time among a key's changes starts another one: the row after all changes up
    to then, by the rules of ``apply_change_feed``. Changes of one time are
    merged before the versions of a key are put in order. Repeated deliveries
    change nothing, as the last change that touches a column decides.
    """
    def last_set(c: str) -> Column:
        return F.max_by(F.struct(F.col(c).alias("v")), F.when(touches(c), F.col(change_id))).alias(c)

    changed = reject_null_keys(feed, key).groupBy(key, F.col(time).alias("valid_from")).agg(*[last_set(c) for c in columns])
    first = base.select(
        key, F.lit(None).cast(feed.schema[time].dataType).alias("valid_from"),
        *[F.struct(F.col(c).alias("v")).alias(c) for c in base.columns if c != key],
    )
    versions = first.unionByName(changed, allowMissingColumns=True)
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return versions.select(
        key, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        *[F.last(c, ignorenulls=True).over(so_far)["v"].alias(c) for c in base.columns if c != key],
    )


def lookup(df: DataFrame, key: str, keys: DataFrame | Sequence[object], cols: Sequence[str]) -> DataFrame:
    """Chosen columns by primary key.

    A short literal list becomes a filter that reaches the scan; a DataFrame
    of keys becomes a semi-join.
    """
    if isinstance(keys, DataFrame):
        return df.join(keys.select(key).distinct(), key, "left_semi").select(key, *cols)
    return df.filter(F.col(key).isin(list(keys))).select(key, *cols)


def apply_change_feed(
    base: DataFrame,
    feed: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str],
    keep_on_insert: Sequence[str] = (),
) -> DataFrame:
    """Apply a feed of inserts and partial updates; return the new snapshot.

    The feed has ``op`` (``'insert'`` or ``'update'``), ``set_columns`` (for
    updates) and one column per settable column. NULL keys are rejected.
    Changes apply in ``order``; a change delivered again, with the same values
    and place in the order, makes no difference.

    Each column's final value comes from the last change that touches it: an
    insert touches every settable column, an update only those it lists. So
    the whole feed reduces in one grouped pass with ``max_by`` per column,
    which Spark runs partially before the shuffle. Columns in
    ``keep_on_insert`` are set by updates only. Replaying the feed yields the
    same snapshot.
    """
    feed = reject_null_keys(feed, key)
    ordering = F.struct(*[F.col(o) for o in order])
    aggs = [
        F.max_by(F.struct(F.col(c).alias("v")), F.when(touches(c, c not in keep_on_insert), ordering)).alias(f"_set_{c}")
        for c in columns
    ]
    changed = feed.groupBy(key).agg(*aggs)
    joined = base.join(changed, key, "full_outer")
    out = []
    for c in base.columns:
        if c == key:
            out.append(F.col(key))
        elif c in columns:
            out.append(
                F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v")).otherwise(F.col(c)).alias(c)
            )
        else:
            out.append(F.col(c))
    return joined.select(*out)
