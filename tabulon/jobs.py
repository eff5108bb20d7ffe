"""Standalone batch jobs: read lines from an input path, write text lines to a new folder.

Usage::

    python -m tabulon.jobs word_count INPUT OUTPUT
    python -m tabulon.jobs parity_count INPUT OUTPUT
    python -m tabulon.jobs mutual_friends INPUT OUTPUT
    python -m tabulon.jobs sparse_matmul INPUT OUTPUT
    python -m tabulon.jobs dimensioned_matmul INPUT OUTPUT --m 64 --n 64 --p 64

INPUT is a text file or folder (one record per line), or a Parquet table
with a string column named ``line`` (``--format parquet``, the default for
paths ending in ``.parquet``). OUTPUT must not exist yet; each job writes
plain text lines there, one file per partition. The master and other
settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.graph import mutual_friends_from_lines
from tabulon.operators.matrix import dimensioned_matmul, sparse_matmul, split_sides
from tabulon.operators.relational import parity_count
from tabulon.operators.text import word_count
from tabulon.plans.graphs import mutual_friend_lines, product_lines
from tabulon.plans.messages import parse_messages
from tabulon.session import build_session
from tabulon.sources.files import parse_matrix_entries, write_key_value, write_text


def read_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Input lines in a column named ``line``."""
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "text")
    if fmt == "parquet":
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).select(F.col("value").alias("line"))


def run_word_count(lines: DataFrame, output: str, messages: bool = False) -> None:
    """Counts of single-space tokens as ``word<TAB>count`` lines.

    With ``messages`` each line is a JSON message and its ``text`` is
    counted; otherwise the line itself is.
    """
    src = parse_messages(lines, "line") if messages else lines.withColumnRenamed("line", "text")
    write_key_value(word_count(src, "text"), "word", "count", output)


def run_parity_count(lines: DataFrame, output: str) -> None:
    """``parity<TAB>count`` lines."""
    write_key_value(parity_count(lines, "line"), "parity", "count", output)


def run_mutual_friends(lines: DataFrame, output: str) -> None:
    """``a,b<TAB>f1,f2`` lines; pairs without mutual friends keep the tab."""
    write_text(mutual_friend_lines(mutual_friends_from_lines(lines, "line")), output)


def run_sparse_matmul(lines: DataFrame, output: str) -> None:
    """``row,col<TAB>value`` lines of the product cells."""
    a, b = split_sides(parse_matrix_entries(lines, "line"))
    write_text(product_lines(sparse_matmul(a, b)), output)


def run_dimensioned_matmul(lines: DataFrame, output: str, m: int, n: int, p: int) -> None:
    """``row,col<TAB>value`` lines over the declared dimensions, zeros included."""
    a, b = split_sides(parse_matrix_entries(lines, "line"))
    write_text(product_lines(dimensioned_matmul(a, b, m, n, p)), output)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command line and run one job; ``spark`` reuses an existing session."""
    ap = argparse.ArgumentParser(prog="python -m tabulon.jobs", description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=["word_count", "parity_count", "mutual_friends", "sparse_matmul",
                                    "dimensioned_matmul"])
    ap.add_argument("input")
    ap.add_argument("output")
    ap.add_argument("--format", choices=["text", "parquet"], default=None)
    ap.add_argument("--messages", action="store_true", help="word_count: lines are JSON messages")
    ap.add_argument("--m", type=int, default=64)
    ap.add_argument("--n", type=int, default=64)
    ap.add_argument("--p", type=int, default=64)
    args = ap.parse_args(argv)
    spark = spark or build_session(app=f"tabulon-{args.job}")
    lines = read_lines(spark, args.input, args.format)
    if args.job == "word_count":
        run_word_count(lines, args.output, args.messages)
    elif args.job == "parity_count":
        run_parity_count(lines, args.output)
    elif args.job == "mutual_friends":
        run_mutual_friends(lines, args.output)
    elif args.job == "sparse_matmul":
        run_sparse_matmul(lines, args.output)
    else:
        run_dimensioned_matmul(lines, args.output, args.m, args.n, args.p)


if __name__ == "__main__":
    main(sys.argv[1:])
