"""Medal jobs over tab-delimited athlete lines.

The header line recurs once per loaded file and stays as a data row whose
numeric fields are NULL (its country reads ``'country'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.relational import (
    collect_by,
    expand_range,
    facet_counts,
    filter_multiple,
    parity_count as parity_of_tokens,
    sum_by_where,
    with_position,
)
from tabulon.operators.text import integer_tokens
from tabulon.plans.warehouse import declare_text_table, load_lines
from tabulon.sources.files import parse_lines, read_table

MEDAL_FIELDS = ["athlete", "age", "country", "year", "closing", "sport", "gold", "silver", "bronze", "total"]
MEDAL_TYPES = {"age": "int", "gold": "int", "silver": "int", "bronze": "int", "total": "int"}


def medal_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "medal_lines")


def medal_rows(lines: DataFrame, col: str = "line") -> DataFrame:
    """Type medal lines by position; text fields kept exactly."""
    return parse_lines(lines, MEDAL_FIELDS, "\t", header=None, col=col, types=MEDAL_TYPES)


def medal_load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the typed medal table, append the files, read it back."""
    raw, view = declare_text_table(spark, "medal", "\t", MEDAL_FIELDS, MEDAL_TYPES)
    load_lines(spark, raw, medal_lines(spark, folder))
    return spark.table(view)


def medal_sport_totals_by_country(spark: SparkSession, folder: str, sport: str = "Swimming") -> DataFrame:
    """Total medals per country in one sport; the filter runs first."""
    rows = medal_rows(medal_lines(spark, folder))
    return sum_by_where(rows, F.col("sport") == sport, ["country"], F.col("total").cast("bigint"), "total")


def medal_country_totals_by_year(spark: SparkSession, folder: str, country: str = "Doanulora") -> DataFrame:
    """Total medals per games year for one country."""
    rows = medal_rows(medal_lines(spark, folder))
    return sum_by_where(rows, F.col("country") == country, ["year"], F.col("total").cast("bigint"), "total")


def medal_totals_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Total and gold medals per country over all sports and years."""
    rows = medal_rows(medal_lines(spark, folder))
    return rows.groupBy("country").agg(
        F.sum(F.col("total").cast("bigint")).alias("total"),
        F.sum(F.col("gold").cast("bigint")).alias("gold"),
    )


def medal_sport_years(spark: SparkSession, folder: str, sport: str = "Shooting") -> DataFrame:
    """Country and year of every record in one sport, by year."""
    rows = medal_rows(medal_lines(spark, folder)).filter(F.col("sport") == sport)
    ranked = with_position(
        rows.select("country", "year", "athlete"),
        [F.col("year").asc_nulls_first(), F.col("country").asc_nulls_first(), F.col("athlete").asc_nulls_first()],
    )
    return ranked.select("position", "country", "year")


def medal_athletes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """All athlete names per country, repeats kept, sorted."""
    rows = medal_rows(medal_lines(spark, folder))
    return collect_by(rows, ["country"], "athlete", "athletes")


def medal_athletes_by_country_long(spark: SparkSession, folder: str) -> DataFrame:
    """Athletes of each country with the number of their medal records, one row per country and athlete."""
    rows = medal_rows(medal_lines(spark, folder)).filter("athlete IS NOT NULL")
    return rows.groupBy("country", "athlete").count()


def medal_facets(spark: SparkSession, folder: str, fields: tuple[str, ...] = ("sport", "country", "year"),
                 min_gold: int = 1) -> DataFrame:
    """Value counts of several fields over records with at least one gold."""
    rows = medal_rows(medal_lines(spark, folder))
    return facet_counts(rows, list(fields), F.col("gold") >= min_gold)


def medal_total_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Squares of medal totals, the even ones, and the ranges 0..x-1 they expand to."""
    rows = medal_rows(medal_lines(spark, folder)).select("total").filter(F.col("total").isNotNull())
    squared = rows.withColumn("square", F.col("total").cast("bigint") * F.col("total").cast("bigint"))
    even = filter_multiple(squared, "square", 2)
    return expand_range(even, "total", "r").select("total", "square", F.col("r").cast("int"))


def parity_count(spark: SparkSession, folder: str) -> DataFrame:
    """Even and odd integer tokens among the medal file's whitespace tokens."""
    return parity_of_tokens(medal_lines(spark, folder), "line")


def sort_integer_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All integer tokens of the medal file, sorted numerically."""
    values = integer_tokens(medal_lines(spark, folder), "line")
    return with_position(values, [F.col("value")]).select("position", "value")


# --- the same results as DuckDB SQL over the raw tables, used by the tests ---

def _medal_rows_sql() -> str:
    cols = []
    for i, name in enumerate(MEDAL_FIELDS, start=1):
        v = f"string_split(line, chr(9))[{i}]"
        if MEDAL_TYPES.get(name) == "int":
            v = f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
        cols.append(f"{v} AS {name}")
    return f"SELECT {', '.join(cols)} FROM medal_lines"


MEDAL_ROWS_SQL = _medal_rows_sql()

MEDAL_LOAD_TABLE_SQL = MEDAL_ROWS_SQL

MEDAL_SPORT_TOTALS_BY_COUNTRY_SQL = f"""
WITH m AS ({MEDAL_ROWS_SQL})
SELECT country, CAST(SUM(total) AS BIGINT) AS total FROM m WHERE sport = 'Swimming' GROUP BY country
"""

MEDAL_COUNTRY_TOTALS_BY_YEAR_SQL = f"""
WITH m AS ({MEDAL_ROWS_SQL})
SELECT year, CAST(SUM(total) AS BIGINT) AS total FROM m WHERE country = 'Doanulora' GROUP BY year
"""

MEDAL_TOTALS_BY_COUNTRY_SQL = f"""
WITH m AS ({MEDAL_ROWS_SQL})
SELECT country, CAST(SUM(total) AS BIGINT) AS total, CAST(SUM(gold) AS BIGINT) AS gold FROM m GROUP BY country
"""

MEDAL_SPORT_YEARS_SQL = f"""
WITH m AS ({MEDAL_ROWS_SQL})
SELECT row_number() OVER (ORDER BY year, country, athlete) AS position, country, year
FROM m WHERE sport = 'Shooting'
"""

MEDAL_ATHLETES_BY_COUNTRY_SQL = f"""
WITH m AS ({MEDAL_ROWS_SQL})
SELECT country, coalesce(list_sort(list(athlete) FILTER (WHERE athlete IS NOT NULL)), []) AS athletes
FROM m GROUP BY country
"""

MEDAL_FACETS_SQL = f"""
WITH m AS ({MEDAL_ROWS_SQL} ), g AS (SELECT * FROM m WHERE gold >= 1),
f AS (SELECT 'sport' AS field, sport AS value FROM g
      UNION ALL SELECT 'country', country FROM g
      UNION ALL SELECT 'year', year FROM g)
SELECT field, value, COUNT(*) AS count FROM f GROUP BY field, value
"""

MEDAL_TOTAL_SQUARES_SQL = f"""
WITH m AS ({MEDAL_ROWS_SQL}),
s AS (SELECT total, CAST(total AS BIGINT) * total AS square FROM m WHERE total IS NOT NULL)
SELECT total, square, CAST(unnest(range(CAST(total AS BIGINT))) AS INTEGER) AS r FROM s WHERE square % 2 = 0
"""

_INT_TOKENS_SQL = """
WITH t AS (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS tok FROM medal_lines),
n AS (SELECT TRY_CAST(tok AS BIGINT) AS value FROM t WHERE regexp_full_match(tok, '-?[0-9]+'))
"""

PARITY_COUNT_SQL = _INT_TOKENS_SQL + """
SELECT CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS parity, COUNT(*) AS count
FROM n WHERE value IS NOT NULL GROUP BY 1
"""

SORT_INTEGER_TOKENS_SQL = _INT_TOKENS_SQL + """
SELECT row_number() OVER (ORDER BY value) AS position, value FROM n WHERE value IS NOT NULL
"""

MEDAL_ATHLETES_BY_COUNTRY_LONG_SQL = f"""
WITH lists AS ({MEDAL_ATHLETES_BY_COUNTRY_SQL}),
long AS (SELECT country, unnest(athletes) AS athlete FROM lists)
SELECT country, athlete, count(*) AS count FROM long GROUP BY ALL
"""
