"""Fuel distribution jobs over comma-delimited distributor lines.

Each file starts with a header line, and a warehouse text table loads it as
data; the typed view keeps such rows, with NULL in the numeric fields. All
jobs read the raw ``fuel_lines`` table and type it with the same rules as
the view, so they never need the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.relational import (
    count_by,
    filter_range,
    largest_k,
    bottom_k,
    sum_by,
    with_position,
)
from tabulon.plans.warehouse import declare_text_table, load_lines
from tabulon.sources.files import field_counts, parse_lines, read_table

FUEL_FIELDS = ["distributer_id", "distributer_name", "amt_in", "amy_out", "vol_in", "vol_out", "year"]
FUEL_TYPES = {"vol_in": "int", "vol_out": "int", "year": "int"}


def fuel_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fuel_lines")


def fuel_rows(lines: DataFrame, col: str = "line") -> DataFrame:
    """Type fuel lines by position; header lines stay as rows."""
    return parse_lines(lines, FUEL_FIELDS, ",", header=None, col=col, types=FUEL_TYPES)


def fuel_load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the typed fuel table, append the files, read it back."""
    raw, view = declare_text_table(spark, "fuel", ",", FUEL_FIELDS, FUEL_TYPES)
    load_lines(spark, raw, fuel_lines(spark, folder))
    return spark.table(view)


def fuel_volume_by_distributor(spark: SparkSession, folder: str) -> DataFrame:
    """Total outgoing volume per distributor name (exact text)."""
    rows = fuel_rows(fuel_lines(spark, folder))
    return sum_by(rows, ["distributer_name"], F.col("vol_out").cast("bigint"), "total_vol_out")


def fuel_top_volume(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k records with the largest outgoing volume, NULLs last."""
    rows = fuel_rows(fuel_lines(spark, folder)).select("distributer_id", "vol_out")
    top = largest_k(rows, "vol_out", k, ["distributer_id"])
    return top.select(F.col("rank").cast("int"), "distributer_id", "vol_out")


def fuel_bottom_volume(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k records with the smallest outgoing volume, NULLs first."""
    rows = fuel_rows(fuel_lines(spark, folder)).select("distributer_id", "vol_out")
    bottom = bottom_k(rows, "vol_out", k, ["distributer_id"])
    return bottom.select(F.col("rank").cast("int"), "distributer_id", "vol_out")


def fuel_low_margin(spark: SparkSession, folder: str, limit: int = 500) -> DataFrame:
    """Name and year of records whose incoming minus outgoing volume is below a limit."""
    rows = fuel_rows(fuel_lines(spark, folder))
    margin = F.col("vol_in").cast("bigint") - F.col("vol_out").cast("bigint")
    return filter_range(rows, margin, hi=limit).select("distributer_name", "year")


def distributor_top_volume(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Total outgoing volume per distributor id, the k largest totals."""
    rows = fuel_rows(fuel_lines(spark, folder))
    totals = sum_by(rows, ["distributer_id"], F.col("vol_out").cast("bigint"), "total_vol_out")
    top = largest_k(totals, "total_vol_out", k, ["distributer_id"])
    return top.select(F.col("rank").cast("int"), "distributer_id", "total_vol_out")


def fuel_volume_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total incoming and outgoing volume per year of the typed fuel table.

    Header rows and bad years form the NULL-year group; each sum is NULL when
    all of its values are.
    """
    rows = fuel_rows(fuel_lines(spark, folder))
    return rows.groupBy("year").agg(
        F.sum(F.col("vol_in").cast("bigint")).alias("total_vol_in"),
        F.sum(F.col("vol_out").cast("bigint")).alias("total_vol_out"),
    )


def fuel_total_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total of outgoing volume."""
    rows = fuel_rows(fuel_lines(spark, folder))
    return rows.agg(F.sum(F.col("vol_out").cast("bigint")).alias("total_vol_out"))


def fuel_stable_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sorted by distributor id, ties in input order.

    Input order is file name, then row position within the file, both read
    from the scan's metadata, so it does not depend on how Spark splits or
    schedules the files.
    """
    lines = fuel_lines(spark, folder).select(
        "line",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    key = F.substring_index(F.col("line"), ",", 1)
    keyed = lines.withColumn("_key", key)
    ranked = with_position(keyed, [F.col("_key"), F.col("_file"), F.col("_row")])
    return ranked.select("position", "line")


def fuel_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct comma-field counts per line, to spot ragged lines."""
    return field_counts(fuel_lines(spark, folder), ",", col="line").select(
        F.col("fields").cast("int"), F.col("lines").cast("bigint")
    )


def fuel_line_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """How often each distinct line occurs."""
    return count_by(fuel_lines(spark, folder).select("line"), ["line"], "occurrences")


# --- the same results as DuckDB SQL over the raw tables, used by the tests ---

def _typed_fields_sql(fields: list[str], types: dict[str, str], sep_sql: str, table: str) -> str:
    cols = []
    for i, name in enumerate(fields, start=1):
        v = f"string_split(line, {sep_sql})[{i}]"
        if types.get(name) == "int":
            v = f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
        cols.append(f"{v} AS {name}")
    return f"SELECT {', '.join(cols)} FROM {table}"


FUEL_ROWS_SQL = _typed_fields_sql(FUEL_FIELDS, FUEL_TYPES, "','", "fuel_lines")

FUEL_LOAD_TABLE_SQL = FUEL_ROWS_SQL

FUEL_VOLUME_BY_DISTRIBUTOR_SQL = f"""
WITH fuel AS ({FUEL_ROWS_SQL})
SELECT distributer_name, CAST(SUM(vol_out) AS BIGINT) AS total_vol_out FROM fuel GROUP BY distributer_name
"""

FUEL_TOP_VOLUME_SQL = f"""
WITH fuel AS ({FUEL_ROWS_SQL}),
r AS (SELECT row_number() OVER (ORDER BY vol_out DESC NULLS LAST, distributer_id ASC NULLS FIRST) AS rn,
             distributer_id, vol_out FROM fuel)
SELECT CAST(rn AS INTEGER) AS rank, distributer_id, vol_out FROM r WHERE rn <= 10
"""

FUEL_BOTTOM_VOLUME_SQL = f"""
WITH fuel AS ({FUEL_ROWS_SQL}),
r AS (SELECT row_number() OVER (ORDER BY vol_out ASC NULLS FIRST, distributer_id ASC NULLS FIRST) AS rn,
             distributer_id, vol_out FROM fuel)
SELECT CAST(rn AS INTEGER) AS rank, distributer_id, vol_out FROM r WHERE rn <= 10
"""

FUEL_LOW_MARGIN_SQL = f"""
WITH fuel AS ({FUEL_ROWS_SQL})
SELECT distributer_name, year FROM fuel WHERE CAST(vol_in AS BIGINT) - CAST(vol_out AS BIGINT) < 500
"""

DISTRIBUTOR_TOP_VOLUME_SQL = f"""
WITH fuel AS ({FUEL_ROWS_SQL}),
t AS (SELECT distributer_id, CAST(SUM(vol_out) AS BIGINT) AS total_vol_out FROM fuel GROUP BY distributer_id),
r AS (SELECT row_number() OVER (ORDER BY total_vol_out DESC NULLS LAST, distributer_id ASC NULLS FIRST) AS rn, *
      FROM t)
SELECT CAST(rn AS INTEGER) AS rank, distributer_id, total_vol_out FROM r WHERE rn <= 10
"""

FUEL_VOLUME_BY_YEAR_SQL = f"""
WITH fuel AS ({FUEL_ROWS_SQL})
SELECT year, CAST(SUM(vol_in) AS BIGINT) AS total_vol_in, CAST(SUM(vol_out) AS BIGINT) AS total_vol_out
FROM fuel GROUP BY year
"""

FUEL_TOTAL_VOLUME_SQL = f"""
WITH fuel AS ({FUEL_ROWS_SQL})
SELECT CAST(SUM(vol_out) AS BIGINT) AS total_vol_out FROM fuel
"""

FUEL_STABLE_SORT_SQL = """
WITH n AS (SELECT line, row_number() OVER () AS rn FROM fuel_lines)
SELECT row_number() OVER (ORDER BY split_part(line, ',', 1), rn) AS position, line FROM n
"""

FUEL_FIELD_COUNTS_SQL = """
SELECT CAST(len(string_split(line, ',')) AS INTEGER) AS fields, COUNT(*) AS lines FROM fuel_lines GROUP BY 1
"""

FUEL_LINE_MULTIPLICITY_SQL = """
SELECT line, COUNT(*) AS occurrences FROM fuel_lines GROUP BY line
"""
