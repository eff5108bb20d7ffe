"""Consumer complaint jobs.

Complaint ids are text holding integers; "first n complaints" means the
smallest ids read as 64-bit integers. Repeated records are exact copies.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions import casefold, decimal_or_null, long_or_null, unicode_words
from tabulon.ml.topics import find_topics
from tabulon.operators.relational import (
    count_by,
    drop_duplicates,
    head,
    inner_join,
    nth_row,
    union_all,
    with_position,
)
from tabulon.session import fresh_dir, fresh_name, materialize
from tabulon.sources.catalog import create_database, create_table_as, describe_schema, list_tables
from tabulon.sources.files import read_table

log = logging.getLogger(__name__)

COMPLAINT_COLUMNS = [
    "complaint_id", "date_received", "product", "issue", "company", "state",
    "zip_code", "submitted_via", "company_response", "consumer_disputed", "narrative",
]


def complaints(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "complaint_rows")


def id_order():
    return [long_or_null("complaint_id").asc_nulls_last(), F.col("complaint_id").asc()]


def first_n(df: DataFrame, n: int) -> DataFrame:
    """The n complaints with the smallest ids (a per-partition top-n, then a merge)."""
    return head(df, n, id_order())


def complaint_slices_union(spark: SparkSession, folder: str) -> DataFrame:
    """First five and first ten complaints, duplicates kept, ordered by company."""
    cols = ["complaint_id", "company", "zip_code", "product"]
    df = complaints(spark, folder).select(*cols)
    a = first_n(df, 5).withColumn("_side", F.lit(0))
    b = first_n(df, 10).withColumn("_side", F.lit(1))
    both = union_all(a, b)
    # At most fifteen rows, so a single ordered window is cheap.
    w = Window.orderBy(F.col("company").asc_nulls_first(), long_or_null("complaint_id"), F.col("_side"))
    return both.select(F.row_number().over(w).cast("int").alias("position"), *cols)


def complaint_slices_join(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs from the first five and first ten complaints that share a company."""
    df = complaints(spark, folder).select("complaint_id", "company")
    a = first_n(df, 5)
    b = first_n(df, 10)
    j = inner_join(a, b, [("company", "company")], ("_l", "_r"))
    return j.select(
        F.col("complaint_id_l").alias("left_complaint_id"),
        F.col("complaint_id_r").alias("right_complaint_id"),
        F.col("company_l").alias("company"),
    )


def complaint_sorted_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Every complaint in zip code order as text, NULLs first, then by id."""
    df = complaints(spark, folder).select("complaint_id", "zip_code", "company")
    ranked = with_position(
        df, [F.col("zip_code").asc_nulls_first(), long_or_null("complaint_id").asc_nulls_last()]
    )
    return ranked.select("position", "complaint_id", "zip_code", "company")


def complaint_zip_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Largest zip code as text and the mean of the numeric ones."""
    z = complaints(spark, folder).select("zip_code")
    return z.agg(F.max("zip_code").alias("max_zip"), F.avg(decimal_or_null("zip_code")).alias("avg_zip"))


def complaint_counts_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct complaints and complaint records per company.

    Repeated records are copies of one complaint, so ``complaints`` counts
    distinct ids and ``records`` counts rows. Both counts aggregate within
    every task before the shuffle, so the company holding a tenth of all
    rows sends one partial row per task for ``records`` and its distinct
    ids once per task for ``complaints``.
    """
    df = complaints(spark, folder).select("company", "complaint_id")
    return df.groupBy("company").agg(
        F.count_distinct("complaint_id").alias("complaints"),
        F.count(F.lit(1)).alias("records"),
    )


def complaint_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints with exact repeated records removed."""
    return drop_duplicates(complaints(spark, folder).select(*COMPLAINT_COLUMNS))


def complaint_row_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """How many times each distinct record occurs."""
    counted = count_by(complaints(spark, folder).select(*COMPLAINT_COLUMNS), COMPLAINT_COLUMNS, "occurrences")
    return counted.select("complaint_id", "company", "occurrences")


def complaint_thirteenth_row(spark: SparkSession, folder: str, n: int = 13) -> DataFrame:
    """The n-th complaint in id order."""
    return nth_row(complaints(spark, folder).select(*COMPLAINT_COLUMNS), n, id_order())


def complaint_table_save(spark: SparkSession, folder: str) -> DataFrame:
    """Store the complaints as a table in a database of their own.

    Lists the database's tables and describes the new table's columns, then
    returns the stored table.
    """
    db = fresh_name("complaints")
    create_database(spark, db, fresh_dir(spark, "complaints-db"))
    name = f"`{db}`.`complaints`"
    stored = create_table_as(complaints(spark, folder).select(*COMPLAINT_COLUMNS), name)
    tables = [r.tableName for r in list_tables(spark, db).collect()]
    columns = [(r.col_name, r.data_type) for r in describe_schema(spark, name).collect()]
    log.info("tables in %s: %s; columns: %s", db, tables, columns)
    return stored


def complaint_topics(spark: SparkSession, folder: str, topics: int = 8, words: str | None = None) -> DataFrame:
    """What each complaint is mostly about: the largest of some topics that are learned from the narratives.

    Repeated records count once; complaints without a word in their narrative
    are left out. The ten weightiest words of each topic are written to the
    folder ``words``, a new one by default.
    """
    said = F.transform(unicode_words("narrative"), lambda w: casefold(w)).alias("said")
    told = complaints(spark, folder).select("complaint_id", said).filter(F.size("said") > 0)
    found, listed = find_topics(told.dropDuplicates(["complaint_id"]), "said", topics)
    listed.write.parquet(words or fresh_dir(spark, "topic-words"))
    return found.select("complaint_id", "topic", "weight")


# --- the same results as DuckDB SQL over the raw tables, used by the tests ---

_FIRST_TEN = """
WITH o AS (SELECT complaint_id, company, zip_code, product,
                  row_number() OVER (ORDER BY TRY_CAST(complaint_id AS BIGINT) NULLS LAST, complaint_id) AS rn
           FROM complaint_rows),
a AS (SELECT * FROM o WHERE rn <= 5), b AS (SELECT * FROM o WHERE rn <= 10)
"""

COMPLAINT_SLICES_UNION_SQL = _FIRST_TEN + """,
u AS (SELECT *, 0 AS side FROM a UNION ALL SELECT *, 1 AS side FROM b)
SELECT CAST(row_number() OVER (ORDER BY company NULLS FIRST, TRY_CAST(complaint_id AS BIGINT), side) AS INTEGER)
       AS position, complaint_id, company, zip_code, product FROM u
"""

COMPLAINT_SLICES_JOIN_SQL = _FIRST_TEN + """
SELECT a.complaint_id AS left_complaint_id, b.complaint_id AS right_complaint_id, a.company
FROM a JOIN b ON a.company = b.company
"""

COMPLAINT_SORTED_BY_ZIP_SQL = """
SELECT row_number() OVER (ORDER BY zip_code ASC NULLS FIRST, TRY_CAST(complaint_id AS BIGINT) NULLS LAST)
       AS position, complaint_id, zip_code, company FROM complaint_rows
"""

COMPLAINT_ZIP_STATS_SQL = """
SELECT MAX(zip_code) AS max_zip,
  AVG(CASE WHEN regexp_full_match(zip_code, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
           THEN TRY_CAST(zip_code AS DOUBLE) END) AS avg_zip
FROM complaint_rows
"""

COMPLAINT_DISTINCT_SQL = f"SELECT DISTINCT {', '.join(COMPLAINT_COLUMNS)} FROM complaint_rows"

COMPLAINT_ROW_MULTIPLICITY_SQL = f"""
SELECT complaint_id, company, COUNT(*) AS occurrences FROM complaint_rows GROUP BY {', '.join(COMPLAINT_COLUMNS)}
"""

COMPLAINT_THIRTEENTH_ROW_SQL = f"""
SELECT {', '.join(COMPLAINT_COLUMNS)} FROM complaint_rows
ORDER BY TRY_CAST(complaint_id AS BIGINT) NULLS LAST, complaint_id LIMIT 1 OFFSET 12
"""

COMPLAINT_TABLE_SAVE_SQL = f"SELECT {', '.join(COMPLAINT_COLUMNS)} FROM complaint_rows"

COMPLAINT_COUNTS_BY_COMPANY_SQL = """
SELECT company, COUNT(DISTINCT complaint_id) AS complaints, COUNT(*) AS records FROM complaint_rows GROUP BY company
"""


def complaint_monthly_trend(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Complaints per product and month, without gaps, with the change from the month before.

    Repeated records count once. Records whose date is no valid MM/DD/YYYY are
    written to ``quarantine``, a new folder beside the job's other data by default.
    """
    received = F.when(
        F.col("date_received").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
        F.try_to_timestamp("date_received", F.lit("MM/dd/yyyy")),
    )
    dated = complaints(spark, folder).withColumn("month", F.trunc(received, "month"))
    # Few records lack a date, so only their narratives are compared; the others need no more than four columns.
    undated = dated.filter("month IS NULL").drop("month").dropDuplicates(["complaint_id"])
    undated.write.parquet(quarantine or fresh_dir(spark, "undated-complaints"))
    records = dated.select("complaint_id", "product", "month", "consumer_disputed").filter(
        "month IS NOT NULL").dropDuplicates(["complaint_id"])
    counts = materialize(
        records.groupBy("product", "month").agg(
            F.count(F.lit(1)).alias("complaints"), F.count_if(F.col("consumer_disputed") == "Yes").alias("disputed")
        ),
        "monthly-complaints",
    )
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    months = F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    grid = counts.select("product", F.lit(first).alias("first"), F.lit(last).alias("last")).distinct()
    filled = grid.select("product", months).join(counts, ["product", "month"], "left").fillna(0)
    before = F.lag("complaints").over(Window.partitionBy("product").orderBy("month"))
    return filled.withColumn("change", F.col("complaints") - before)


COMPLAINT_MONTHLY_TREND_SQL = """
WITH dated AS (
    SELECT product, consumer_disputed, date_trunc('month', try_strptime(date_received, '%m/%d/%Y'))::DATE AS month
    FROM (SELECT DISTINCT ON (complaint_id) * FROM complaint_rows)
    WHERE regexp_full_match(date_received, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
),
months AS (
    SELECT unnest(range(min(month), max(month) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month FROM dated
),
filled AS (
    SELECT p.product, m.month, count(d.month) AS complaints,
           count(*) FILTER (d.consumer_disputed = 'Yes') AS disputed
    FROM (SELECT DISTINCT product FROM dated WHERE month IS NOT NULL) AS p CROSS JOIN months AS m
    LEFT JOIN dated AS d ON d.product = p.product AND d.month = m.month
    GROUP BY ALL
)
SELECT *, complaints - lag(complaints) OVER (PARTITION BY product ORDER BY month) AS change FROM filled
"""
