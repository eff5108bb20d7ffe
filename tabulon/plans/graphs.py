"""Friend-graph and sparse-matrix jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.graph import friend_influence as influence
from tabulon.operators.graph import friend_suggestions as suggestions
from tabulon.operators.graph import mutual_friends_compact as mutual_friends_of_characters
from tabulon.operators.graph import mutual_friends_from_lines
from tabulon.operators.matrix import dimensioned_matmul as dim_product
from tabulon.operators.matrix import sparse_matmul as sparse_product
from tabulon.operators.matrix import split_sides
from tabulon.session import fresh_dir, materialize
from tabulon.sources.files import parse_adjacency, parse_matrix_entries, read_table, write_single_file


def mutual_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual friends of every linked pair, from ``id<TAB>f1,f2`` lines."""
    return mutual_friends_from_lines(read_table(spark, folder, "adjacency_lines"), "line")


def matrix_operands(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The left and right matrices of the tagged entry lines.

    The parsed entries are written once as Parquet: the product reads its
    operands several times (hot-index detection, the join, the cell set),
    and each read then scans compact numeric columns instead of text.
    """
    entries = parse_matrix_entries(read_table(spark, folder, "matrix_lines"), "line")
    return split_sides(materialize(entries, "matrix-entries"))


def sparse_matmul(spark: SparkSession, folder: str) -> DataFrame:
    """Product cells that have at least one shared inner index."""
    a, b = matrix_operands(spark, folder)
    return sparse_product(a, b)


def dimensioned_matmul(spark: SparkSession, folder: str, m: int = 64, n: int = 64, p: int = 64) -> DataFrame:
    """Product over declared dimensions, explicit zeros included."""
    a, b = matrix_operands(spark, folder)
    return dim_product(a, b, m, n, p)


def mutual_friend_lines(result: DataFrame) -> DataFrame:
    """``a,b<TAB>f1,f2`` text lines; an empty list keeps its tab."""
    key = F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string"))
    return result.select(
        F.concat(key, F.lit("\t"), F.array_join(F.col("mutual").cast("array<string>"), ",")).alias("value")
    )


# --- the same results as DuckDB SQL over the raw tables, used by the tests ---

_ADJ = """
WITH p AS (SELECT string_split(line, chr(9)) AS f FROM adjacency_lines),
ok AS (SELECT TRY_CAST(f[1] AS BIGINT) AS u, f[2] AS fs FROM p
       WHERE len(f) = 2 AND regexp_full_match(f[1], '-?[0-9]+')),
links AS (SELECT DISTINCT u, TRY_CAST(x AS BIGINT) AS v
          FROM (SELECT u, unnest(string_split(fs, ',')) AS x FROM ok)
          WHERE regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) <> u),
pairs AS (SELECT least(u, v) AS a, greatest(u, v) AS b, COUNT(*) = 2 AS both_sides FROM links GROUP BY 1, 2)
"""

MUTUAL_FRIENDS_SQL = _ADJ + """
SELECT pairs.a AS user_a, pairs.b AS user_b,
       CASE WHEN both_sides THEN
         coalesce((SELECT list_sort(list(l1.v)) FROM links l1 JOIN links l2 ON l1.v = l2.v
                   WHERE l1.u = pairs.a AND l2.u = pairs.b), [])
       ELSE [] END AS mutual
FROM pairs
"""

_ENTRIES = """
WITH p AS (SELECT string_split(line, ',') AS f FROM matrix_lines),
e AS (SELECT CASE WHEN trim(f[1]) = 'M' THEN 'A' ELSE 'B' END AS side,
             TRY_CAST(trim(f[2]) AS BIGINT) AS i, TRY_CAST(trim(f[3]) AS BIGINT) AS j,
             TRY_CAST(trim(f[4]) AS DOUBLE) AS val
      FROM p WHERE len(f) = 4 AND regexp_full_match(trim(f[2]), '-?[0-9]+')
        AND regexp_full_match(trim(f[3]), '-?[0-9]+')
        AND regexp_full_match(trim(f[4]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')),
a AS (SELECT i AS row, j AS col, SUM(val) AS val FROM e WHERE side = 'A' GROUP BY ALL),
b AS (SELECT i AS row, j AS col, SUM(val) AS val FROM e WHERE side = 'B' GROUP BY ALL)
"""

SPARSE_MATMUL_SQL = _ENTRIES + """
SELECT a.row, b.col, SUM(a.val * b.val) AS val FROM a JOIN b ON a.col = b.row GROUP BY a.row, b.col
"""

DIMENSIONED_MATMUL_SQL = _ENTRIES + """,
prod AS (SELECT a.row, b.col, SUM(a.val * b.val) AS val FROM a JOIN b ON a.col = b.row
         WHERE a.col >= 0 AND a.col < 64 GROUP BY a.row, b.col),
cells AS (SELECT DISTINCT row, unnest(range(64)) AS col FROM a
          UNION SELECT unnest(range(64)) AS row, col FROM (SELECT DISTINCT col FROM b))
SELECT cells.row, cells.col, coalesce(prod.val, 0.0) AS val
FROM cells LEFT JOIN prod ON prod.row = cells.row AND prod.col = cells.col
"""


def product_lines(result: DataFrame) -> DataFrame:
    """``row,col<TAB>value`` text lines."""
    return result.select(
        F.concat(
            F.col("row").cast("string"), F.lit(","), F.col("col").cast("string"),
            F.lit("\t"), F.col("val").cast("string"),
        ).alias("value")
    )


def compact_mutual_friends(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Mutual friends from lines in which every character is one user, also written as one text file.

    ``output`` is the folder for the file, a new one beside the job's other data by default.
    """
    found = materialize(mutual_friends_of_characters(read_table(spark, folder, "compact_friend_lines"), "line"), "pairs")
    lines = found.select(F.concat_ws("\t", "pair", "mutual").alias("value"))
    write_single_file(lines, output or fresh_dir(spark, "mutual-friends"), "text")
    return found


COMPACT_MUTUAL_FRIENDS_SQL = """
WITH fields AS (SELECT string_split(line, ' ') AS f FROM compact_friend_lines),
links AS (
    SELECT DISTINCT a, b FROM (
        SELECT f[1] AS a, unnest(regexp_extract_all(f[2], '(?s).')) AS b
        FROM fields WHERE length(f[1]) = 1 AND len(f) > 1 AND f[2] <> ''
    ) WHERE a <> b
),
pairs AS (SELECT DISTINCT least(a, b) AS a, greatest(a, b) AS b FROM links),
common AS (
    SELECT p.a, p.b, string_agg(x.b, '' ORDER BY x.b) AS mutual
    FROM pairs AS p JOIN links AS x ON x.a = p.a JOIN links AS y ON y.a = p.b AND y.b = x.b
    WHERE (p.a, p.b) IN (SELECT (a, b) FROM links) AND (p.b, p.a) IN (SELECT (a, b) FROM links)
    GROUP BY ALL
)
SELECT p.a || p.b AS pair, coalesce(mutual, '') AS mutual FROM pairs AS p LEFT JOIN common USING (a, b)
"""


def friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """People you may know: the ten users not yet listed who are friends of the most friends."""
    return suggestions(parse_adjacency(read_table(spark, folder, "adjacency_lines"))).select(
        F.col("user").alias("user_id"), "position", F.col("suggested").alias("suggested_id"), "shared_friends"
    )


FRIEND_SUGGESTIONS_SQL = _ADJ + """,
shared AS (
    SELECT x.u, y.v AS w, COUNT(*) AS n FROM links x JOIN links y ON y.u = x.v
    WHERE y.v <> x.u AND (x.u, y.v) NOT IN (SELECT (u, v) FROM links) GROUP BY ALL
)
SELECT u AS user_id, CAST(row_number() OVER (PARTITION BY u ORDER BY n DESC, w) AS INTEGER) AS position,
       w AS suggested_id, n AS shared_friends
FROM shared QUALIFY position <= 10
"""


def friend_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How influential each user is: one whom influential users list is influential too."""
    return influence(parse_adjacency(read_table(spark, folder, "adjacency_lines"))).withColumnRenamed("user", "user_id")
