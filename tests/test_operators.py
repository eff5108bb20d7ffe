"""Operators on small hand-built inputs with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulon.operators import cells, graph, keyed, matrix, relational, text
from tabulon.sources import files

from support import assert_same_bag, spark_rows


ENTRY = "row long, col long, val double"


def test_sparse_matmul_has_a_cell_where_an_index_matches_even_if_it_sums_to_zero(spark):
    a = spark.createDataFrame([(5, 0, 2.0), (5, 1, -1.0), (6, 9, 4.0)], ENTRY)
    b = spark.createDataFrame([(0, 7, 3.0), (1, 7, 6.0), (1, 8, 0.5), (2, 7, 1.0)], ENTRY)
    assert_same_bag(spark_rows(matrix.sparse_matmul(a, b)), [(5, 7, 0.0), (5, 8, -0.5)])


def test_sparse_matmul_adds_repeated_entries(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 0, 2.0)], "row long, col long, val double")
    b = spark.createDataFrame([(0, 5, 10.0)], "row long, col long, val double")
    assert_same_bag(spark_rows(matrix.sparse_matmul(a, b)), [(0, 5, 30.0)])


def test_dimensioned_matmul_with_an_empty_side_gives_zeros(spark):
    one = spark.createDataFrame([(4, 0, 2.5)], ENTRY)
    none = one.filter("false")
    assert_same_bag(spark_rows(matrix.dimensioned_matmul(one, none, 5, 1, 2)), [(4, 0, 0.0), (4, 1, 0.0)])
    assert_same_bag(spark_rows(matrix.dimensioned_matmul(none, one, 2, 5, 1)), [(0, 0, 0.0), (1, 0, 0.0)])


def test_dimensioned_matmul_leaves_out_inner_indices_beyond_the_dimension(spark):
    a = spark.createDataFrame([(0, 0, 2.0), (0, 2, 100.0), (0, -1, 100.0)], ENTRY)
    b = spark.createDataFrame([(0, 1, 5.0), (2, 1, 100.0), (-1, 1, 100.0)], ENTRY)
    assert_same_bag(spark_rows(matrix.dimensioned_matmul(a, b, 2, 2, 2)), [(0, 0, 0.0), (0, 1, 10.0), (1, 1, 0.0)])


def test_mutual_friends_keeps_empty_and_one_sided_pairs(spark):
    lines = spark.createDataFrame(
        [("1\t2,3,10",), ("2\t1,3",), ("3\t1,2",), ("10\t1",), ("7\t1,2",), ("8",), ("8\t",), ("x\t1,2",)],
        "line string",
    )
    got = {(r.user_a, r.user_b): list(r.mutual) for r in graph.mutual_friends_from_lines(lines).collect()}
    assert got == {(1, 2): [3], (1, 3): [2], (2, 3): [1], (1, 10): [], (1, 7): [], (2, 7): []}


def test_mutual_friends_merges_lines_and_drops_self_links(spark):
    lines = spark.createDataFrame(
        [("1\t2,1",), ("1\t3",), ("2\t1,3,3",), ("3\t1,2",)], "line string"
    )
    got = {(r.user_a, r.user_b): list(r.mutual) for r in graph.mutual_friends_from_lines(lines).collect()}
    assert got == {(1, 2): [3], (1, 3): [2], (2, 3): [1]}


def test_mutual_friends_matches_python_sets(spark):
    import random

    rnd = random.Random(7)
    adj: dict[int, set[int]] = {}
    rows = []
    for u in range(40):
        fs = rnd.sample(range(40), rnd.randint(0, 12))
        rows.append((f"{u}\t" + ",".join(map(str, fs)),))
        adj.setdefault(u, set()).update(x for x in fs if x != u)
    # A hub everybody lists, whose own line lists only two users.
    for u in range(40):
        adj[u].add(99)
        rows.append((f"{u}\t99",))
    rows.append(("99\t0,1",))
    adj[99] = {0, 1}
    want = {}
    for u, fs in adj.items():
        for v in fs:
            a, b = min(u, v), max(u, v)
            two_sided = b in adj.get(a, set()) and a in adj.get(b, set())
            want[(a, b)] = sorted(adj[a] & adj[b]) if two_sided else []
    got = graph.mutual_friends_from_lines(spark.createDataFrame(rows, "line string"))
    assert {(r.user_a, r.user_b): list(r.mutual) for r in got.collect()} == want


def test_compact_mutual_friends(spark):
    lines = spark.createDataFrame([("P QR",), ("Q PR",), ("R PQS",), ("S R",)], "value string")
    got = {r.pair: r.mutual for r in graph.mutual_friends_compact(lines).collect()}
    assert got == {"PQ": "R", "PR": "Q", "QR": "P", "RS": ""}
    # Characters beyond one byte, one of them beyond the basic plane.
    lines = spark.createDataFrame(
        [("Ω ΨΣ😀",), ("Ψ ΩΣ ignored",), ("Σ ΩΨ",), ("Σ 😀",), ("😀 ΣΩ",), ("A ",), ("AB C",)], "value string")
    got = {r.pair: r.mutual for r in graph.mutual_friends_compact(lines).collect()}
    assert got == {"ΣΨ": "Ω", "ΣΩ": "Ψ😀", "ΨΩ": "Σ", "Σ😀": "Ω", "Ω😀": "Σ"}


def test_parity_count_takes_whole_numbers_only(spark):
    df = spark.createDataFrame([("0 -7",), ("18 x 2.5 31",), ("-40",), (None,)], "line string")
    got = dict((r.parity, r["count"]) for r in relational.parity_count(df, "line").collect())
    assert got == {"even": 3, "odd": 2}


def test_square_filter_and_range(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    squares = relational.derive(df, {"sq": F.col("x") * F.col("x")})
    assert sorted(r.sq for r in squares.collect()) == [1, 4, 9]
    assert [r.sq for r in relational.filter_multiple(squares, "sq", 2).collect()] == [4]
    got = sorted((r.x, r.r) for r in relational.expand_range(df, "x").collect())
    assert got == [(1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]
    none = spark.createDataFrame([(0,), (-2,)], "x int")
    assert relational.expand_range(none, "x").count() == 0


def test_sum_and_collect_by_key(spark):
    df = spark.createDataFrame([("cat", 1), ("dog", 1), ("cat", 2)], "k string, v int")
    assert_same_bag(spark_rows(relational.sum_by(df, ["k"], "v")), [("cat", 3), ("dog", 1)])
    assert_same_bag(spark_rows(relational.collect_by(df, ["k"], "v")), [("cat", [1, 2]), ("dog", [1])])


def test_lenient_read_keeps_header_as_data(spark, tmp_path):
    p = tmp_path / "vol.txt"
    p.write_text("id,vol\na,1\na,2\n")
    df = files.read_lenient(spark, str(p), "id string, vol int")
    assert_same_bag(spark_rows(relational.sum_by(df, ["id"], "vol")), [("a", 3), ("id", None)])
    bottom = relational.bottom_k(df, "vol", 1, ["id"], rank=None).collect()
    assert [tuple(r) for r in bottom] == [("id", None)]


def test_text_statistics_follow_the_column_type(spark):
    df = spark.createDataFrame([("9",), ("10",), ("1X",)], "v string")
    assert relational.global_max(df, "v").first()[0] == "9"
    assert relational.global_avg(df, "v").first()[0] == pytest.approx(9.5)


def test_rows_at_max_returns_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 7), ("d", None)], "k string, v int")
    assert sorted(r.k for r in relational.rows_at_max(df, "v").collect()) == ["b", "c"]


def test_stable_sort_keeps_input_order_of_ties(spark):
    df = spark.createDataFrame([(2, "x", 0), (1, "y", 1), (2, "z", 2), (1, "w", 3)], "k int, v string, pos int")
    assert [r.v for r in relational.stable_sort(df, ["k"], "pos").collect()] == ["y", "w", "x", "z"]


def test_with_position_numbers_a_total_order_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = relational.with_position(df, [F.col("v")]).collect()
    assert sorted((r.position, r.v) for r in got) == [(i + 1, i) for i in range(5000)]


def test_word_count_keeps_case_and_empty_tokens(spark):
    df = spark.createDataFrame([("a",), ("  ",), ("A a",)], "t string")
    got = dict((r.word, r["count"]) for r in text.word_count(df, "t").collect())
    # '  ' splits into three empty tokens; 'a' appears twice.
    assert got == {"a": 2, "A": 1, "": 3}


def test_word_count_splits_lines_then_single_spaces(spark):
    df = spark.createDataFrame([("x y\nx\ty",), (None,)], "t string")
    got = dict((r.word, r["count"]) for r in text.word_count(df, "t").collect())
    assert got == {"x": 1, "y": 1, "x\ty": 1}


def test_words_by_length(spark):
    df = spark.createDataFrame([("to be or to see",)], "t string")
    got = {r.length: list(r.words) for r in text.words_by_length(df, "t").collect()}
    assert got == {2: ["be", "or", "to", "to"], 3: ["see"]}


def test_char_count_counts_code_points(spark):
    df = spark.createDataFrame([("a\U0001F600 a\tb\n",)], "t string")
    got = dict((r.character, r["count"]) for r in text.char_count(df, "t").collect())
    assert got == {"a": 2, "\U0001F600": 1, "\t": 1, "b": 1}


def test_token_stats(spark):
    df = spark.createDataFrame([(1, " a  b\tc\n"), (2, None), (3, "")], "id long, t string")
    got = {r.id: (r.tokens, r.chars) for r in text.token_stats(df, "t", keys=("id",)).collect()}
    assert got == {1: (3, 8), 2: (None, None), 3: (0, 0)}


def test_upsert_and_update_by_key(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    rows = spark.createDataFrame([(2, "c", 1), (3, "d", 1)], "k int, v string, s int")
    up = keyed.upsert(base, rows.drop("s"), "k")
    changes = spark.createDataFrame([(1, None)], "k int, v string")
    out = keyed.update_by_key(up, changes, "k", ["v"])
    assert_same_bag(spark_rows(out), [(1, None), (2, "c"), (3, "d")])
    again = keyed.update_by_key(out, changes, "k", ["v"])
    assert_same_bag(spark_rows(again), spark_rows(out))


def test_update_by_key_keeps_one_row_per_key(spark):
    base = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    ch = spark.createDataFrame([(1, "p", 1), (1, "q", 2), (3, None, 1)], "k int, v string, s int")
    got = keyed.update_by_key(base, ch, "k", ["v"], seq="s")
    assert_same_bag(spark_rows(got), [(1, "q", "x"), (2, "b", "y"), (3, None, None)])


def test_change_feed_applies_in_order_and_twice_is_once(spark):
    base = spark.createDataFrame([(1, "a", "x")], "k int, v string, w string")
    feed = spark.createDataFrame(
        [
            (10, 1, 2, "update", ["v"], "b", None),
            (11, 1, 1, "update", ["w"], None, None),
            (12, 2, 1, "update", ["v"], "n", "ignored"),
            (12, 2, 1, "update", ["v"], "n", "ignored"),
            (13, 3, 1, "insert", None, "i", "j"),
            (14, 3, 2, "update", ["w"], None, None),
        ],
        "change_id int, k int, ts int, op string, set_columns array<string>, v string, w string",
    )
    out = keyed.apply_change_feed(base, feed, "k", ["v", "w"], ["ts", "change_id"])
    want = [(1, "b", None), (2, "n", None), (3, "i", None)]
    assert_same_bag(spark_rows(out), want)
    twice = keyed.apply_change_feed(out, feed, "k", ["v", "w"], ["ts", "change_id"])
    assert_same_bag(spark_rows(twice), want)


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, seq long, value string")


def test_latest_and_retained_versions(spark):
    c = _cells(spark, [("r", "f", "q", t, t, f"v{t}") for t in (1, 2, 3, 4)] + [("r", "f", "p", 5, 9, "a"),
                                                                            ("r", "f", "p", 5, 8, "b")])
    cur = {(r.qualifier): r.value for r in cells.latest_cells(c).collect()}
    assert cur == {"q": "v4", "p": "a"}
    kept = sorted((r.version, r.value) for r in cells.retain_versions(c, 3).filter("qualifier = 'q'").collect())
    assert kept == [(1, "v4"), (2, "v3"), (3, "v2")]


def test_scan_where_uses_current_values_only(spark):
    c = _cells(spark, [
        ("1", "d", "type", 1, 1, "trial"), ("1", "d", "type", 2, 2, "paid"), ("1", "d", "name", 1, 3, "n1"),
        ("2", "d", "type", 1, 4, "trial"), ("2", "a", "x", 1, 5, "y"),
        ("3", "d", "name", 1, 6, "n3"),
    ])
    strict = {r.row_key for r in cells.scan_where(c, "d:type", "trial", keep_missing=False).collect()}
    loose = {r.row_key for r in cells.scan_where(c, "d:type", "trial", keep_missing=True).collect()}
    assert strict == {"2"}
    assert loose == {"2", "3"}
    assert cells.scan_where(c, "d:type", "trial", keep_missing=False).count() == 2


def test_row_maps_and_edges(spark):
    c = _cells(spark, [("1", "friend", "2", 1, 1, "1"), ("1", "info", "n", 1, 2, "x"), ("1", "info", "n", 2, 3, "y")])
    m = cells.row_maps(c, ["info", "friend", "course"]).first()
    assert m.info == {"n": "y"} and m.friend == {"2": "1"} and m.course is None
    assert [tuple(r) for r in cells.family_edges(c, "friend").collect()] == [("1", "2", "friend")]


def test_put_cells_skips_nulls_and_formats_dates(spark):
    import datetime

    rows = spark.createDataFrame([(7, "ann", None, datetime.date(2020, 1, 2))], "id long, name string, g string, d date")
    got = cells.put_cells(rows, "id", {"info": ["name", "g"], "act": ["d"]}, ts=5)
    assert_same_bag([(r.row_key, r.family, r.qualifier, r.ts, r.value) for r in got.collect()],
                    [("7", "info", "name", 5, "ann"), ("7", "act", "d", 5, "2020-01-02")])


def test_stored_cells_prune_by_family_and_row_key(spark, sf_dir, tmp_path):
    import contextlib
    import io

    src = spark.read.parquet(f"{sf_dir}/member_cells.parquet")
    path = str(tmp_path / "cells")
    cells.store_cells(src, path)
    stored = spark.read.parquet(path)
    assert_same_bag(spark_rows(stored.select(*src.columns)), spark_rows(src))
    got = cells.get_family(stored, "5000000000000000001", "friend")
    want = cells.get_family(src, "5000000000000000001", "friend")
    assert_same_bag(spark_rows(got), spark_rows(want))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain("formatted")
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(family" in plan and "EqualTo(row_key,5000000000000000001)" in plan


def test_crosstab_fills_zeros_and_labels_null(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None)], "s string, t string")
    got = {(r.s, r.t): r["count"] for r in relational.crosstab(df, "s", "t").collect()}
    assert got == {("a", "x"): 1, ("a", "y"): 1, ("a", "null"): 0, ("b", "x"): 0, ("b", "y"): 0, ("b", "null"): 1}


def test_describe_uses_text_order_for_extremes(spark):
    df = spark.createDataFrame([("9",), ("10",), ("x",), (None,)], "a string")
    r = relational.describe(df, F.col("a")).first()
    assert (r["count"], r["min"], r["max"]) == (3, "10", "x")
    assert r["mean"] == pytest.approx(9.5)


def test_parse_matrix_entries_skips_bad_lines(spark):
    lines = spark.createDataFrame([("M,1, 2,3.5",), ("N,2,3,-1",), ("M,x,1,1",), ("M,1,1",), ("Q,0,0,2",)], "line string")
    got = [tuple(r) for r in files.parse_matrix_entries(lines).collect()]
    assert sorted(got) == [("A", 1, 2, 3.5), ("B", 0, 0, 2.0), ("B", 2, 3, -1.0)]


def test_parse_lines_drops_every_header_copy(spark):
    lines = spark.createDataFrame([("a,b",), ("1,2,3",), ("a,b",), ("4",)], "value string")
    got = [tuple(r) for r in files.parse_lines(lines, ["a", "b"], ",", header="a,b", types={"b": "int"}).collect()]
    assert sorted(got, key=str) == [("1", 2), ("4", None)]


def test_lower_word_count_equals_lowering_texts_first(spark, sf_dir):
    from tabulon.plans import messages

    m = messages.messages(spark, sf_dir).select("text")
    # Made-up Greek text: a capital sigma is final only at the end of a word.
    extra = spark.createDataFrame([("ΟΔΟΣ ΚΑΙ ΣΟΦΙΑ\nΑΣ\tΑ",), ("Straße STRASSE İ",)], "text string")
    src = m.unionByName(extra)
    got = text.word_count(src, "text", lower=True)
    want = (
        src.select(F.explode(F.split(F.lower("text"), "[ \n]", -1)).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    )
    assert_same_bag(spark_rows(got), spark_rows(want))


def test_salted_join_spreads_a_hot_key_and_keeps_every_pair(spark):
    left = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("a"))
    right = spark.createDataFrame([(7, "x"), (7, "y"), (1, "z"), (4000, "w")], "k long, b string")
    got = relational.salted_join(left, right, "k", buckets=8, share=0.05)
    want = left.join(right, "k")
    assert_same_bag(spark_rows(got.select("k", "a", "b")), spark_rows(want.select("k", "a", "b")))
    # Small inputs would be merged into one partition by adaptive execution;
    # keep the join's partitions apart to see how the hot key spreads.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        hot = relational.salted_join(left, right, "k", buckets=8, share=0.05).filter("k = 7")
        per_task = hot.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(key, before)
    assert max(r["count"] for r in per_task) < 1000
    # The same key hot on the right side only.
    swapped = relational.salted_join(right, left, "k", buckets=8, share=0.05)
    assert_same_bag(spark_rows(swapped.select("k", "a", "b")), spark_rows(want.select("k", "a", "b")))


def test_sparse_matmul_with_a_shared_inner_index_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    a = np.zeros((30, 20))
    b = np.zeros((20, 25))
    entries_a, entries_b = [], []
    for _ in range(400):
        i, k = int(rng.integers(30)), int(rng.integers(20))
        k = 5 if rng.random() < 0.5 else k  # half of all entries share inner index 5
        v = float(rng.integers(-9, 10))
        a[i, k] += v
        entries_a.append((i, k, v))
    for _ in range(300):
        k, j = int(rng.integers(20)), int(rng.integers(25))
        k = 5 if rng.random() < 0.5 else k
        v = float(rng.integers(-9, 10))
        b[k, j] += v
        entries_b.append((k, j, v))
    da = spark.createDataFrame(entries_a, "row long, col long, val double")
    db = spark.createDataFrame(entries_b, "row long, col long, val double")
    got = {(r.row, r.col): r.val for r in matrix.sparse_matmul(da, db, salt_buckets=4).collect()}
    c = a @ b
    touched = {(i, j) for (i, k, _) in entries_a for (k2, j, _) in entries_b if k == k2}
    assert set(got) == touched
    assert all(abs(got[(i, j)] - c[i, j]) < 1e-9 for (i, j) in touched)
