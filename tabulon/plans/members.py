"""Member jobs over a wide-column cell table.

``member_cells`` holds every put: ``row_key, family, qualifier, ts, seq,
value``. Families are ``user_details``, ``user_activity``, ``friend`` (a
qualifier per linked member) and ``course`` (a qualifier per course).
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.cells import (
    CELL_KEY,
    family_edges,
    get_cell,
    get_family,
    get_row,
    latest_cells,
    put_cells,
    retain_versions,
    row_maps,
    scan_where,
    store_cells,
)
from tabulon.ml.patterns import frequent_sets
from tabulon.ml.suggestions import suggest_items
from tabulon.operators.relational import with_position
from tabulon.session import fresh_dir, fresh_name
from tabulon.sources.catalog import create_database, create_keyed_table, create_table_as, drop_table, load_into
from tabulon.sources.files import read_table

MEMBER_FAMILIES = ["user_details", "user_activity", "friend", "course"]
SUBSCRIBER_FAMILIES = {
    "user_details": ["user_name", "user_type", "country", "genre"],
    "user_activity": ["joined_date", "last_activity", "last_watched"],
}
SHARED_ROW = "5000000000000000001"


def cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "member_cells")


def put_subscribers(spark: SparkSession, folder: str, cell_table: str | None = None) -> tuple[str, int]:
    """Append the subscriber rows to a stored cell table; returns its folder and the first new ``seq``.

    ``cell_table`` is a folder written by ``store_cells``. By default a new one
    is filled with the existing cells first. The new cells take the current
    time, or the largest stored one if that is later, and sequence numbers
    above all existing ones, so they hide older versions.
    """
    if cell_table is None:
        cell_table = fresh_dir(spark, "member-cells")
        store_cells(cells(spark, folder), cell_table)
    last = spark.read.parquet(cell_table).agg(F.max("seq").alias("seq"), F.max("ts").alias("ts")).first()
    start = (last["seq"] if last["seq"] is not None else -1) + 1
    put_time = max(int(time.time() * 1000), last["ts"] or 0)
    rows = read_table(spark, folder, "subscribers")
    store_cells(put_cells(rows, "user_id", SUBSCRIBER_FAMILIES, ts=put_time, seq_start=start), cell_table)
    return cell_table, start


def member_cells_put(spark: SparkSession, folder: str, cell_table: str | None = None) -> DataFrame:
    """Write subscriber rows as cells, append them to the cell table and return them."""
    table, start = put_subscribers(spark, folder, cell_table)
    return spark.read.parquet(table).filter(F.col("seq") >= start).select(*CELL_KEY, "value")


def member_cells_after_put(spark: SparkSession, folder: str, cell_table: str | None = None) -> DataFrame:
    """Current cells, read back from the stored table after the subscriber rows were put on top."""
    table, _ = put_subscribers(spark, folder, cell_table)
    return latest_cells(spark.read.parquet(table)).select(*CELL_KEY, "value")


def member_row_cells_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every current cell with its row key, family, qualifier and value: the row view in long form."""
    return latest_cells(cells(spark, folder)).select(*CELL_KEY, "value")


def courses_taken_together(spark: SparkSession, folder: str, min_members: int = 2) -> DataFrame:
    """Sets of courses that at least ``min_members`` members take, with the number of those members."""
    # Any version of a cell shows that the member takes the course, so versions needn't be told apart.
    taken = cells(spark, folder).filter("family = 'course'")
    return frequent_sets(taken, "row_key", "qualifier", min_members).toDF("courses", "members")


def course_suggestions(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """The ``count`` courses that suit each member best, among those that only others take."""
    taken = cells(spark, folder).filter("family = 'course'")
    return suggest_items(taken, "row_key", "qualifier", count).withColumnRenamed("qualifier", "course")


MEMBER_ROW_CELLS_LONG_SQL = """
SELECT row_key, family, qualifier, arg_max(value, (ts, seq)) AS value
FROM member_cells
GROUP BY ALL
"""


def member_cells_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current value of every cell: the put with the largest (ts, seq) wins."""
    return latest_cells(cells(spark, folder))


def member_cells_versions(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The newest n versions of every cell, version 1 being current."""
    return retain_versions(cells(spark, folder), n)


def member_row_get(spark: SparkSession, folder: str, row_key: str = SHARED_ROW) -> DataFrame:
    """All current cells of one row by family and qualifier."""
    row = get_row(cells(spark, folder), row_key).select("family", "qualifier", "value")
    return with_position(row, [F.col("family"), F.col("qualifier")], dtype="int")


def member_family_get(spark: SparkSession, folder: str, row_key: str = SHARED_ROW,
                      family: str = "friend") -> DataFrame:
    """Current cells of one family of one row; the filters reach the scan."""
    return get_family(cells(spark, folder), row_key, family).select("qualifier", "value")


def member_cell_get(spark: SparkSession, folder: str, column: str = "user_details:user_type") -> DataFrame:
    """Current value of one family:qualifier cell for every row that has it."""
    return get_cell(cells(spark, folder), column)


def member_cells_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All current cells with their position in row, family, qualifier order."""
    current = latest_cells(cells(spark, folder)).select(*CELL_KEY, "value")
    return with_position(current, [F.col(c) for c in CELL_KEY])


def member_scan_where(spark: SparkSession, folder: str, column: str = "user_details:user_type",
                      value: str = "trial") -> DataFrame:
    """Every current cell of rows whose current value in one column equals a constant."""
    return scan_where(cells(spark, folder), column, value, keep_missing=False)


def member_scan_where_or_missing(spark: SparkSession, folder: str, column: str = "user_details:user_type",
                                 value: str = "trial") -> DataFrame:
    """As ``member_scan_where``, also keeping rows that lack the column."""
    return scan_where(cells(spark, folder), column, value, keep_missing=True)


def member_friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Current friend cells read as directed links between member rows."""
    return family_edges(cells(spark, folder), "friend")


def member_row_maps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per member with a qualifier-to-value map per family."""
    return row_maps(cells(spark, folder), MEMBER_FAMILIES)


# --- the same results as DuckDB SQL over the raw tables, used by the tests ---

_VERSIONS_SQL = """
SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS version
FROM member_cells
"""

MEMBER_CELLS_CURRENT_SQL = f"""
SELECT row_key, family, qualifier, ts, seq, value FROM ({_VERSIONS_SQL}) WHERE version = 1
"""

MEMBER_CELLS_VERSIONS_SQL = f"""
SELECT row_key, family, qualifier, CAST(version AS INTEGER) AS version, ts, seq, value
FROM ({_VERSIONS_SQL}) WHERE version <= 3
"""

MEMBER_ROW_GET_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY family, qualifier) AS INTEGER) AS position, family, qualifier, value
FROM ({MEMBER_CELLS_CURRENT_SQL}) WHERE row_key = '{SHARED_ROW}'
"""

MEMBER_FAMILY_GET_SQL = f"""
SELECT qualifier, value FROM ({MEMBER_CELLS_CURRENT_SQL}) WHERE row_key = '{SHARED_ROW}' AND family = 'friend'
"""

MEMBER_CELL_GET_SQL = f"""
SELECT row_key, value FROM ({MEMBER_CELLS_CURRENT_SQL}) WHERE family = 'user_details' AND qualifier = 'user_type'
"""

MEMBER_CELLS_SCAN_SQL = f"""
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS position, row_key, family, qualifier, value
FROM ({MEMBER_CELLS_CURRENT_SQL})
"""

_TYPE_CELLS = f"""
SELECT row_key, value FROM ({MEMBER_CELLS_CURRENT_SQL}) WHERE family = 'user_details' AND qualifier = 'user_type'
"""

MEMBER_SCAN_WHERE_SQL = f"""
SELECT row_key, family, qualifier, value FROM ({MEMBER_CELLS_CURRENT_SQL})
WHERE row_key IN (SELECT row_key FROM ({_TYPE_CELLS}) WHERE value = 'trial')
"""

MEMBER_SCAN_WHERE_OR_MISSING_SQL = f"""
SELECT row_key, family, qualifier, value FROM ({MEMBER_CELLS_CURRENT_SQL})
WHERE row_key NOT IN (SELECT row_key FROM ({_TYPE_CELLS}) WHERE value <> 'trial')
"""

MEMBER_FRIEND_EDGES_SQL = f"""
SELECT row_key AS src, qualifier AS dst, 'friend' AS label FROM ({MEMBER_CELLS_CURRENT_SQL}) WHERE family = 'friend'
"""

MEMBER_CELLS_PUT_SQL = " UNION ALL ".join(
    f"SELECT CAST(user_id AS VARCHAR) AS row_key, '{fam}' AS family, '{c}' AS qualifier, "
    + (f"strftime({c}, '%Y-%m-%d')" if c.endswith("_date") or c == "last_activity" else c)
    + f" AS value FROM subscribers WHERE {c} IS NOT NULL"
    for fam, cols in SUBSCRIBER_FAMILIES.items()
    for c in cols
)

MEMBER_CELLS_AFTER_PUT_SQL = f"""
WITH put AS ({MEMBER_CELLS_PUT_SQL})
SELECT row_key, family, qualifier, value FROM put
UNION ALL
SELECT row_key, family, qualifier, value FROM ({MEMBER_CELLS_CURRENT_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM put p WHERE p.row_key = c.row_key AND p.family = c.family
                  AND p.qualifier = c.qualifier)
"""


MIGRATED = {
    "user_type": "user_details", "user_name": "user_details", "joined_date": "user_activity",
    "last_activity": "user_activity", "last_watched": "user_activity", "country": "user_details",
    "genre": "user_details", "trial_end_date": "user_activity",
}
MIGRATED_DATES = ("joined_date", "last_activity", "trial_end_date")


def member_number() -> Column:
    """The number that a row key stands for; NULL if it is no plain number."""
    return F.when(F.col("row_key").rlike(r"\A(0|-?[1-9][0-9]*)\z"), F.col("row_key").try_cast("bigint"))


def typed_members(stored: DataFrame) -> DataFrame:
    """One typed row per member from stored cells; ``user_id`` is NULL where the row key is no plain number.

    Every column takes the value of its newest put, in the same grouped pass
    that turns cells into columns. A value that is no date gives NULL.
    """
    def current(name: str, family: str):
        mine = (F.col("family") == family) & (F.col("qualifier") == name)
        value = F.max_by("value", F.when(mine, F.struct("ts", "seq")))
        if name in MIGRATED_DATES:
            value = F.when(value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), value.try_cast("date"))
        return value.alias(name)

    moved = F.concat_ws(":", "family", "qualifier").isin([f"{f}:{c}" for c, f in MIGRATED.items()])
    rows = stored.filter(moved).groupBy("row_key").agg(*[current(c, f) for c, f in MIGRATED.items()])
    return rows.select(member_number().alias("user_id"), *rows.columns)


def member_table_migration(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Move the members from a wide-column table into a typed keyed table, then drop the old table.

    The cells are first stored as a table of the job's own. Cells of rows whose
    key is no number go to the folder ``quarantine``, by default a new one. The
    old table is dropped last: a job that fails before leaves it whole.
    """
    db = fresh_name("members")
    create_database(spark, db, fresh_dir(spark, "members-db"))
    old, new = f"`{db}`.`member_cells`", f"`{db}`.`members`"
    stored = create_table_as(cells(spark, folder), old)
    rows = typed_members(stored)
    create_keyed_table(
        spark, new, "user_id bigint, " + ", ".join(f"{c} {'date' if c in MIGRATED_DATES else 'string'}" for c in MIGRATED),
        "user_id",
    )
    load_into(spark, new, rows.filter("user_id IS NOT NULL").select("user_id", *MIGRATED))
    stored.filter(member_number().isNull()).write.parquet(quarantine or fresh_dir(spark, "members-quarantine"))
    drop_table(spark, old)
    return spark.table(new)


def _member_table_migration_sql() -> str:
    columns = []
    for name, family in MIGRATED.items():
        value = f"max(value) FILTER (family = '{family}' AND qualifier = '{name}')"
        if name in MIGRATED_DATES:
            value = f"CASE WHEN regexp_full_match({value}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({value} AS DATE) END"
        columns.append(f"{value} AS {name}")
    wanted = ", ".join(f"('{f}', '{c}')" for c, f in MIGRATED.items())
    return (
        f"SELECT TRY_CAST(row_key AS BIGINT) AS user_id, {', '.join(columns)} FROM ({MEMBER_CELLS_CURRENT_SQL}) "
        f"WHERE (family, qualifier) IN ({wanted}) AND TRY_CAST(row_key AS BIGINT)::VARCHAR = row_key GROUP BY row_key"
    )


MEMBER_TABLE_MIGRATION_SQL = _member_table_migration_sql()

COURSES_TAKEN_TOGETHER_SQL = f"""
WITH RECURSIVE taken AS (SELECT DISTINCT row_key, qualifier FROM ({MEMBER_CELLS_CURRENT_SQL}) WHERE family = 'course'),
sets AS (SELECT row_key, [qualifier] AS courses FROM taken
  UNION ALL SELECT s.row_key, list_append(s.courses, t.qualifier) FROM sets s
  JOIN taken t ON t.row_key = s.row_key AND t.qualifier > s.courses[-1])
SELECT courses, COUNT(*) AS members FROM sets GROUP BY courses HAVING COUNT(*) >= 2
"""
