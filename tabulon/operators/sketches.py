"""Distinct counts from small stored summaries that merge.

A summary (a HyperLogLog sketch) has a bounded size however many values it
covers, and the union of two summaries is the summary of both sets. So any
span of days is answered from one summary a day, without the rows behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Registers per summary, as a power of two. The standard error is 0.8 %, so an error of 5 % is six times as much.
REGISTERS = 14


def summarize_distinct(rows: DataFrame, day: Column, value: Column) -> DataFrame:
    """One row per day: ``day`` and ``summary``, at most some 16 KB. NULL values don't count; days without any are left out."""
    known = rows.select(day.alias("day"), value.alias("value")).filter("day IS NOT NULL AND value IS NOT NULL")
    return known.groupBy("day").agg(F.hll_sketch_agg("value", F.lit(REGISTERS)).alias("summary"))


def distinct_over_spans(summaries: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Distinct values of each day together with the days before it: ``day, span_days, distinct``.

    ``spans`` are numbers of calendar days, the day itself included. Only days
    with a summary are reported.
    """
    days = summaries.select("day")
    span = F.explode(F.array(*[F.lit(int(s)) for s in sorted(set(spans))])).alias("span_days")
    # A summary counts for its own day and the ones after it, as far as the span reaches.
    reached = summaries.select("day", "summary", span).select(
        F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1))).alias("day"), "span_days", "summary")
    return reached.join(days, "day", "left_semi").groupBy("day", "span_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double").alias("distinct"))
