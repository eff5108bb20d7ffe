"""Wide-column tables as a long cell table.

A cell table has ``row_key, family, qualifier, ts, seq, value``: one row per
put. ``ts`` can tie or go backwards, so versions order by ``(ts, seq)``.
Reads resolve versions first and filter values afterwards; filtering a value
before resolving would let an old version match.

For point reads, store the table partitioned by family and sorted by row key
so Parquet statistics prune row groups; the operators below only add plain
filters that Catalyst pushes into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import materialize

CELL_KEY = ["row_key", "family", "qualifier"]


def put_cells(
    rows: DataFrame,
    key: str,
    families: dict[str, Sequence[str]],
    ts: int | None = None,
    seq_start: int = 0,
) -> DataFrame:
    """Rows to cells under declared families; NULL values store no cell.

    ``families`` maps a family to its columns. Values are stored as text
    (dates as ``yyyy-MM-dd``). Every cell gets the put time ``ts`` (the
    current time in epoch milliseconds by default) and a unique, increasing
    ``seq`` from ``seq_start``.
    """
    cols = [c for fam in families.values() for c in fam]
    fam_of = {c: f for f, fs in families.items() for c in fs}
    as_text = rows.select(
        F.col(key).cast("string").alias("row_key"), *[F.col(c).cast("string").alias(c) for c in cols]
    )
    long = as_text.unpivot(["row_key"], cols, "qualifier", "value").filter(F.col("value").isNotNull())
    family = F.lit(None).cast("string")
    for c, f in fam_of.items():
        family = F.when(F.col("qualifier") == c, F.lit(f)).otherwise(family)
    put_ts = F.lit(ts).cast("bigint") if ts is not None else F.unix_millis(F.current_timestamp())
    return long.select(
        "row_key",
        family.alias("family"),
        "qualifier",
        put_ts.alias("ts"),
        (F.monotonically_increasing_id() + F.lit(seq_start)).alias("seq"),
        "value",
    )


def store_cells(cells: DataFrame, path: str, mode: str = "append") -> None:
    """Write cells in the layout point reads want.

    Folders per family let a family filter skip the others entirely; within
    a family, cells are range-partitioned and sorted by row key, so each
    file and row group covers a narrow key range and Parquet statistics
    skip the rest for a row-key filter. The number of files follows from the
    amount of data; a row with very many cells is split by qualifier.
    """
    (
        cells.repartitionByRange(*(F.col(c) for c in ("family", "row_key", "qualifier")))
        .sortWithinPartitions("family", "row_key", "qualifier")
        .write.mode(mode)
        .partitionBy("family")
        .parquet(path)
    )


def append_cells(cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """The cell table after a batch of puts."""
    return cells.unionByName(new_cells.select(*cells.columns))


def latest_cells(cells: DataFrame) -> DataFrame:
    """The current version of every cell: largest ``ts``, then largest ``seq``.

    One grouped ``max_by``, which aggregates partially before the shuffle, so
    a cell overwritten many times costs one row per task.
    """
    return (
        cells.groupBy(*CELL_KEY)
        .agg(F.max_by(F.struct("ts", "seq", "value"), F.struct("ts", "seq")).alias("_v"))
        .select(*CELL_KEY, "_v.ts", "_v.seq", "_v.value")
    )


def retain_versions(cells: DataFrame, n: int = 3) -> DataFrame:
    """The newest n versions of every cell, ``version`` 1 being current.

    Spark plans a per-partition group limit before the shuffle, so at most n
    rows per cell and task are exchanged.
    """
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("ts").desc(), F.col("seq").desc())
    return (
        cells.withColumn("version", F.row_number().over(w))
        .filter(F.col("version") <= n)
        .select(*CELL_KEY, F.col("version").cast("int"), "ts", "seq", "value")
    )


def get_row(cells: DataFrame, key: str) -> DataFrame:
    """All current cells of one row."""
    return latest_cells(cells.filter(F.col("row_key") == key))


def get_family(cells: DataFrame, key: str, family: str) -> DataFrame:
    """Current cells of one family of one row."""
    return latest_cells(cells.filter((F.col("row_key") == key) & (F.col("family") == family)))


def split_column(column: str) -> tuple[str, str]:
    """``'family:qualifier'`` to its two parts; a bare family has an empty qualifier."""
    fam, _, qual = column.partition(":")
    return fam, qual


def get_cell(cells: DataFrame, column: str, key: str | None = None) -> DataFrame:
    """Current value of one ``family:qualifier`` cell, for one row or every row."""
    fam, qual = split_column(column)
    cond = (F.col("family") == fam) & (F.col("qualifier") == qual)
    if key is not None:
        cond = cond & (F.col("row_key") == key)
    return latest_cells(cells.filter(cond)).select("row_key", "value")


def scan_cells(cells: DataFrame) -> DataFrame:
    """All current cells ordered by row key, family and qualifier."""
    return latest_cells(cells).orderBy(*CELL_KEY)


def scan_where(cells: DataFrame, column: str, value: str, keep_missing: bool) -> DataFrame:
    """Whole rows whose current value in one column equals a constant.

    With ``keep_missing`` a row without that column qualifies too; a row
    whose current value differs never does. Qualifying keys come from the
    current cells of that one column; the rows are then a semi-join (or an
    anti-join of the mismatching keys) on ``row_key``.
    """
    current = latest_cells(cells)
    fam, qual = split_column(column)
    # Within one column a cell is identified by its row key alone. The keys are
    # stored before the join, so that a row with very many cells can be split.
    in_column = (
        cells.filter((F.col("family") == fam) & (F.col("qualifier") == qual))
        .groupBy("row_key")
        .agg(F.max_by("value", F.struct("ts", "seq")).alias("value"))
    )
    if keep_missing:
        mismatched = in_column.filter(F.col("value") != F.lit(value)).select("row_key")
        chosen = current.join(materialize(mismatched, "other-rows"), "row_key", "left_anti")
    else:
        matched = in_column.filter(F.col("value") == F.lit(value)).select("row_key")
        chosen = current.join(materialize(matched, "chosen-rows"), "row_key", "left_semi")
    return chosen.select("row_key", "family", "qualifier", "value")


def family_edges(cells: DataFrame, family: str) -> DataFrame:
    """Qualifiers of one family read as links: ``src, dst, label``."""
    current = latest_cells(cells.filter(F.col("family") == family))
    return current.select(
        F.col("row_key").alias("src"), F.col("qualifier").alias("dst"), F.lit(family).alias("label")
    )


def row_maps(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """One row per row key with a ``qualifier -> value`` map per family.

    Versions are resolved first, since duplicate map keys are an error. A
    family without cells in a row gives NULL.
    """
    current = latest_cells(cells.filter(F.col("family").isin(list(families))))
    aggs = [
        F.map_from_entries(
            F.collect_list(F.when(F.col("family") == f, F.struct("qualifier", "value")))
        ).alias(f)
        for f in families
    ]
    grouped = current.groupBy("row_key").agg(*aggs)
    return grouped.select(
        "row_key", *[F.when(F.size(f) > 0, F.col(f)).alias(f) for f in families]
    )
