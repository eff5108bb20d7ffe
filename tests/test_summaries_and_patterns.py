"""Merging summaries, frequent sets and joins with a small side. All rows are made up."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tabulon.ml.patterns import frequent_sets
from tabulon.operators.relational import broadcast_join
from tabulon.operators.sketches import distinct_over_spans, summarize_distinct
from tabulon.plans import messages
from tabulon.sources.files import from_rows

from support import assert_same_bag, duck_rows, spark_rows


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_active_authors_are_close_to_the_exact_numbers(spark, request, tables):
    names = ("sf_dir", "duck") if tables == "sf" else ("odd_dir", "odd_duck")
    folder, con = map(request.getfixturevalue, names)
    want = {(d, s): n for d, s, n in duck_rows(con, messages.MESSAGE_EXACT_ACTIVE_AUTHORS_SQL)}
    got = {(r.day, r.span_days): r.authors for r in messages.message_active_authors(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_spans_cover_calendar_days_and_summaries_stay_small(spark):
    many = spark.range(200_000).select(F.lit(date(2024, 2, 28)).alias("d"), "id")
    rows = many.union(from_rows(spark, [(date(2024, 3, 1), 5), (date(2024, 3, 1), -1), (date(2024, 3, 2), None), (None, 1)],
                                "d date, id long"))
    stored = summarize_distinct(rows, F.col("d"), F.col("id"))
    assert stored.agg(F.max(F.length("summary"))).first()[0] < 20_000
    got = {(r.day.isoformat(), r.span_days): r["distinct"] for r in distinct_over_spans(stored, [1, 2, 3]).collect()}
    assert set(got) == {(d, s) for d in ("2024-02-28", "2024-03-01") for s in (1, 2, 3)}
    assert got["2024-03-01", 1] == got["2024-03-01", 2] == 2
    assert got["2024-03-01", 3] == pytest.approx(200_001, rel=0.05)


@pytest.mark.parametrize("least", [1, 2, 3, 7])
def test_frequent_sets_equal_counting_every_subset(spark, least):
    held = {"a": "xyz", "b": "xyzw", "c": "xw", "d": "w", "e": "xyw", "f": "é", "g": "xyzwé"}
    rows = [(g, i) for g, items in held.items() for i in items] * 2 + [("h", None), (None, "x")]
    want = Counter(s for items in held.values() for n in range(1, 6) for s in combinations(sorted(items), n))
    got = frequent_sets(from_rows(spark, rows, "g string, i string"), "g", "i", least).collect()
    assert {tuple(r["items"]): r["groups"] for r in got} == {s: n for s, n in want.items() if n >= least}


def test_frequent_sets_of_few_groups(spark):
    one = from_rows(spark, [("a", "x")], "g string, i string")
    assert frequent_sets(one, "g", "i").count() == 0
    assert frequent_sets(one.filter("g = 'b'"), "g", "i").count() == 0


def test_a_side_is_sent_to_every_task_only_if_it_is_small(spark):
    left = from_rows(spark, [(i % 5, i) for i in range(20)], "k int, v int")
    right = from_rows(spark, [(i, str(i)) for i in range(4)], "k int, w string")
    want = [(i % 5, i, str(i % 5)) for i in range(20) if i % 5 < 4]
    for most, hint in ((4, True), (3, False)):
        joined = broadcast_join(left, right, "k", most=most)
        assert_same_bag(spark_rows(joined), want)
        assert ("strategy=broadcast" in joined._jdf.queryExecution().logical().toString()) == hint


def test_rows_get_the_declared_types(spark):
    made = from_rows(spark, iter([(1, None), (2, "b")]), "n smallint, s string")
    assert made.dtypes == [("n", "smallint"), ("s", "string")]
    assert spark_rows(made) == [(1, None), (2, "b")]
    assert from_rows(spark, [], "n smallint").count() == 0
