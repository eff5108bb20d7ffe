"""Tabulon: analytics jobs for tables, text, graphs and streams on Spark.

Operators are plain functions from DataFrames to DataFrames built from
Spark's built-in expressions; Catalyst plans them and adaptive execution
sizes shuffles and joins at run time.

Packages:

- ``tabulon.functions``: scalar column functions (strict parsing, tokens).
- ``tabulon.sources``: readers, writers and catalog tables.
- ``tabulon.operators``: relational, text, graph, matrix, keyed-table and
  wide-column operators, plus user-function surfaces.
- ``tabulon.ml``: features, splits, classifiers and metrics.
- ``tabulon.streaming``: Structured Streaming sources and idempotent sinks.
- ``tabulon.plans``: the jobs, each a function of ``(spark, folder)``.
"""

__version__ = "0.1.0"
