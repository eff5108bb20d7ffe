"""Readers and writers for files and lines of text.

Readers return lazy DataFrames: nothing is read until an action runs, so
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions import int_or_null, long_or_null, decimal_or_null, split_fields


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table by name from a folder of tables."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line of a file or folder, in a column named ``value``."""
    return spark.read.text(path if isinstance(path, str) else list(path))


def read_csv(spark: SparkSession, path: str, sep: str = ",", line_breaks: bool = False) -> DataFrame:
    """Header CSV; names come from the header and every column is a string.

    ``line_breaks``: quoted fields may hold line breaks, and a doubled quote
    stands for one. A file is then read by one task.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
    if line_breaks:
        reader = reader.option("multiLine", True).option("escape", '"')
    return reader.csv(path)


def read_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = "|",
    header: bool = True,
) -> DataFrame:
    """Bulk load of a delimited file into declared, typed columns.

    Quoting is off and blanks are kept: fields are taken as written between
    separators. An empty field reads as NULL; dates use ``yyyy-MM-dd``.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_lenient(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = ",",
    header: bool = False,
) -> DataFrame:
    """Delimited text typed on read; unparsable fields become NULL, rows stay.

    A header line is data unless ``header`` is set, as warehouse text tables
    behave.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_json_paths(
    spark: SparkSession, path: str, mapping: dict[str, tuple[str, str]]
) -> DataFrame:
    """JSON lines to typed columns, one JSON path per column.

    ``mapping`` is ``{column: (json_path, spark_type)}``.
    """
    lines = spark.read.text(path)
    return json_paths(lines, "value", mapping)


def json_paths(df: DataFrame, col: str, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Project JSON text in ``col`` to typed columns by path."""
    return df.select(
        *[
            F.get_json_object(F.col(col), p).try_cast(t).alias(name)
            for name, (p, t) in mapping.items()
        ]
    )


def from_rows(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """Small local collection to a table with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def parse_lines(
    lines: DataFrame,
    names: Sequence[str],
    sep: str,
    header: str | None = None,
    col: str = "value",
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Split delimited lines into named fields by position.

    Every line equal to ``header`` is dropped (a header can recur when files
    are concatenated). Fields are split without quote handling and empty
    fields are kept; missing fields are NULL and extra ones are ignored.
    ``types`` may ask for ``int``, ``bigint`` or ``double`` per name, using
    the strict conversions.
    """
    src = lines
    if header is not None:
        src = src.filter(F.col(col) != F.lit(header))
    parts = split_fields(col, sep)
    conv = {"int": int_or_null, "bigint": long_or_null, "double": decimal_or_null}
    out: list[Column] = []
    for i, n in enumerate(names):
        v = F.get(parts, i)
        t = (types or {}).get(n)
        out.append((conv[t](v) if t else v).alias(n))
    return src.select(*out)


def field_counts(lines: DataFrame, sep: str, col: str = "value") -> DataFrame:
    """Distinct numbers of fields per line, with the number of lines having each."""
    return (
        lines.select(F.size(split_fields(col, sep)).alias("fields"))
        .groupBy("fields")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def parse_matrix_entries(lines: DataFrame, col: str = "line") -> DataFrame:
    """``tag,i,j,value`` lines to ``side, i, j, val``.

    Fields are trimmed of spaces. Tag ``M`` is the left matrix (side ``A``),
    any other tag the right (side ``B``). Lines without exactly four fields or
    whose indices or value do not parse are skipped.
    """
    parts = F.split(F.col(col), ",", -1)
    f = [F.trim(F.get(parts, k)) for k in range(4)]
    parsed = lines.select(
        F.size(parts).alias("_n"),
        F.when(f[0] == "M", F.lit("A")).otherwise(F.lit("B")).alias("side"),
        long_or_null(f[1]).alias("i"),
        long_or_null(f[2]).alias("j"),
        decimal_or_null(f[3]).alias("val"),
    )
    return parsed.filter(
        (F.col("_n") == 4) & F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("val").isNotNull()
    ).drop("_n")


def parse_adjacency(lines: DataFrame, col: str = "line") -> DataFrame:
    """``id<TAB>f1,f2,...`` lines to ``id bigint, friends array<bigint>``.

    A line is used only when it has exactly two tab-separated fields and the
    first is an integer; friendless lines (``id`` alone or ``id<TAB>``) and
    non-integer friends are skipped.
    """
    parts = F.split(F.col(col), "\t", -1)
    friends = F.filter(
        F.transform(F.split(F.get(parts, 1), ",", -1), lambda x: long_or_null(x)),
        lambda x: x.isNotNull(),
    )
    return (
        lines.select(
            F.size(parts).alias("_n"),
            long_or_null(F.get(parts, 0)).alias("id"),
            friends.alias("friends"),
        )
        .filter((F.col("_n") == 2) & F.col("id").isNotNull() & (F.size("friends") > 0))
        .drop("_n")
    )


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per row, one file per partition; fails if the path exists.

    Several columns are joined with tabs, a NULL written as an empty field so
    every field keeps its position.
    """
    if len(df.columns) != 1:
        fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns]
        df = df.select(F.concat_ws("\t", *fields).alias("value"))
    df.write.mode(mode).text(path)


def write_key_value(
    df: DataFrame, key: str | None, value: str, path: str, mode: str = "errorifexists"
) -> None:
    """``key<TAB>value`` lines, sorted by key as text within each file.

    An empty value keeps its tab. Without a key only the value is written.
    Sorting is per partition, so no total-order shuffle is added.
    """
    if key is None:
        out = df.select(F.col(value).cast("string").alias("value"))
    else:
        k = F.col(key).cast("string")
        out = df.select(
            k.alias("_k"),
            F.concat(k, F.lit("\t"), F.coalesce(F.col(value).cast("string"), F.lit(""))).alias("value"),
        ).sortWithinPartitions("_k").select("value")
    out.write.mode(mode).text(path)


def write_single_file(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """A small result as one part file; upstream work stays parallel."""
    w = df.repartition(1).write.mode(mode)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.format(fmt).save(path)
