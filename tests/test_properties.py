"""Property tests: Spark expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulon.functions import int_or_null, single_space_tokens, whitespace_tokens
from tabulon.operators import text

# Strings that look like numbers or text with awkward whitespace and symbols;
# lone surrogates are left out because they cannot be encoded as UTF-8.
ALPHABET = st.one_of(
    st.sampled_from(list("0123456789-+ .\t\n\r\f,aZßéſＧ​")),
    st.characters(blacklist_categories=("Cs",)),
)
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _py_int(s: str):
    if re.fullmatch(r"-?[0-9]+", s) is None:
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


@SETTINGS
@given(TEXTS)
def test_strict_integers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(int_or_null("t")).collect()]
    assert got == [_py_int(v) for v in values]


@SETTINGS
@given(TEXTS)
def test_token_splits(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(whitespace_tokens("t"), single_space_tokens("t"), F.length("t")).collect()
    for v, (ws, single, n) in zip(values, rows):
        assert list(ws) == re.findall(r"[^ \t\n\r\f]+", v)
        assert list(single) == [tok for line in v.split("\n") for tok in line.split(" ")]
        assert n == len(v)


COLUMNS = ["v", "w"]
CHANGES = st.lists(
    st.tuples(
        st.integers(0, 5),                      # key
        st.integers(0, 3),                      # time; ties are common
        st.sampled_from(["insert", "update"]),
        st.lists(st.sampled_from(COLUMNS), max_size=2, unique=True),
        st.one_of(st.none(), st.sampled_from(["a", "b"])),
        st.one_of(st.none(), st.sampled_from(["c", "d"])),
        st.booleans(),                          # delivered twice
    ),
    max_size=25,
)


def _apply_in_order(base: dict, feed: list) -> dict:
    rows = {k: dict(r) for k, r in base.items()}
    for _, key, _, op, set_cols, values in sorted(feed, key=lambda c: (c[2], c[0])):
        if op == "insert":
            kept = rows.get(key, {}).get("j")
            rows[key] = {"j": kept, **values}
        else:
            row = rows.setdefault(key, {"j": None, "v": None, "w": None})
            for c in set_cols:
                row[c] = values[c]
    return rows


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(0, 5), st.tuples(st.sampled_from(["x", "y"]), st.sampled_from(["p", "q"])),
                       max_size=4), CHANGES)
def test_change_feed_equals_sequential_application(spark, base_rows, changes):
    from tabulon.operators import keyed

    base = {k: {"j": f"j{k}", "v": v, "w": w} for k, (v, w) in base_rows.items()}
    feed, rows = [], []
    for i, (key, t, op, cols, v, w, twice) in enumerate(changes):
        entry = (i, key, t, op, cols if op == "update" else None, {"v": v, "w": w})
        feed.append(entry)
        for _ in range(2 if twice else 1):
            rows.append((i, key, t, op, entry[4], v, w))
    base_df = spark.createDataFrame([(k, r["j"], r["v"], r["w"]) for k, r in base.items()],
                                    "k int, j string, v string, w string")
    feed_df = spark.createDataFrame(rows, "change_id int, k int, t int, op string, set_columns array<string>, "
                                          "v string, w string")
    got = keyed.apply_change_feed(base_df, feed_df, "k", COLUMNS, ["t", "change_id"])
    want = _apply_in_order(base, feed)
    assert {r.k: {"j": r.j, "v": r.v, "w": r.w} for r in got.collect()} == want


PUTS = st.lists(
    st.tuples(st.sampled_from(["r1", "r2", "r3"]), st.sampled_from(["d", "a"]), st.sampled_from(["type", "x"]),
              st.integers(0, 3), st.sampled_from(["trial", "paid", "other"])),
    min_size=1, max_size=30,
)


@SETTINGS
@given(PUTS)
def test_cell_versions_and_filtered_scans(spark, puts):
    from tabulon.operators import cells

    rows = [(r, f, q, ts, seq, v) for seq, (r, f, q, ts, v) in enumerate(puts)]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, seq long, value string")
    by_cell: dict = {}
    for r in rows:
        by_cell.setdefault(r[:3], []).append(r)
    ordered = {k: sorted(v, key=lambda x: (x[3], x[4]), reverse=True) for k, v in by_cell.items()}
    current = {k: v[0][5] for k, v in ordered.items()}
    assert {tuple(r[:3]): r.value for r in cells.latest_cells(df).collect()} == current
    kept = {(k, i + 1): v[i][5] for k, v in ordered.items() for i in range(min(3, len(v)))}
    assert {(tuple(r[:3]), r.version): r.value for r in cells.retain_versions(df, 3).collect()} == kept
    for keep_missing in (False, True):
        rows_ok = set()
        for rk in {k[0] for k in current}:
            v = current.get((rk, "d", "type"))
            if v == "trial" or (keep_missing and v is None):
                rows_ok.add(rk)
        want = {(k, v) for k, v in current.items() if k[0] in rows_ok}
        got = {(tuple(r[:3]), r.value) for r in cells.scan_where(df, "d:type", "trial", keep_missing).collect()}
        assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=200), st.integers(1, 7))
def test_positions_number_a_total_order(spark, values, parts):
    from tabulon.operators import relational

    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = relational.with_position(df, [F.col("v").asc_nulls_first()]).collect()
    assert sorted(r.position for r in got) == list(range(1, len(values) + 1))
    by_position = [r.v for r in sorted(got, key=lambda r: r.position)]
    assert by_position == sorted(values, key=lambda v: (v is not None, v if v is not None else 0))


PAIRS = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("xyz")), st.one_of(st.none(), st.sampled_from("pq"))),
                 min_size=1, max_size=40)


@SETTINGS
@given(PAIRS)
def test_crosstab_and_lists_by_key(spark, pairs):
    from tabulon.operators import relational

    df = spark.createDataFrame(pairs, "r string, c string")
    got = {(x.r, x.c): x["count"] for x in relational.crosstab(df, "r", "c").collect()}
    label = [(a if a is not None else "null", b if b is not None else "null") for a, b in pairs]
    counts = Counter(label)
    rows, cols = {a for a, _ in label}, {b for _, b in label}
    assert got == {(a, b): counts.get((a, b), 0) for a in rows for b in cols}
    lists = {x.r: list(x["values"]) for x in relational.collect_by(df, ["r"], "c").collect()}
    want = {}
    for a, b in pairs:
        want.setdefault(a, [])
        if b is not None:
            want[a].append(b)
    assert lists == {a: sorted(v) for a, v in want.items()}


ID = st.sampled_from(["1", "2", "3", "4", "5", "x", "", " 2", "-1"])
LINES = st.lists(
    st.one_of(
        st.builds(lambda u, fs: f"{u}\t{','.join(fs)}", ID, st.lists(ID, max_size=5)),
        st.builds(lambda u, fs: f"{u}\t{','.join(fs)}\textra", ID, st.lists(ID, max_size=3)),
        ID,
    ),
    min_size=1, max_size=25,
)


@SETTINGS
@given(LINES)
def test_mutual_friends_from_messy_lines(spark, lines):
    from tabulon.operators import graph

    def as_int(s):
        return int(s) if re.fullmatch(r"-?[0-9]+", s) else None

    adj: dict = {}
    for line in lines:
        parts = line.split("\t")
        if len(parts) != 2 or as_int(parts[0]) is None:
            continue
        u = as_int(parts[0])
        for f in parts[1].split(","):
            v = as_int(f)
            if v is not None and v != u:
                adj.setdefault(u, set()).add(v)
    want = {}
    for u, fs in adj.items():
        for v in fs:
            a, b = min(u, v), max(u, v)
            both = b in adj.get(a, set()) and a in adj.get(b, set())
            want[(a, b)] = sorted(adj[a] & adj[b]) if both else []
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {(r.user_a, r.user_b): list(r.mutual) for r in graph.mutual_friends_from_lines(df).collect()}
    assert got == want


FUEL_TEXT = st.lists(st.text(alphabet=st.sampled_from(list("0123456789,,,- .xD\t")), max_size=40), min_size=1,
                     max_size=30)


@SETTINGS
@given(FUEL_TEXT)
def test_typed_view_and_dataframe_parser_agree(spark, lines):
    from tabulon.plans.fuel import FUEL_FIELDS, FUEL_TYPES, fuel_rows
    from tabulon.plans.warehouse import typed_view_sql

    df = spark.createDataFrame([(x,) for x in lines], "line string")
    df.createOrReplaceTempView("fuel_text_lines")
    via_sql = spark.sql(typed_view_sql("fuel_text_lines", "line", ",", FUEL_FIELDS, FUEL_TYPES))
    assert Counter(tuple(r) for r in via_sql.collect()) == Counter(tuple(r) for r in fuel_rows(df).collect())


RECORDS = st.lists(st.tuples(st.sampled_from(["d1", "d2", "d3", "D1"]), st.one_of(st.none(), st.integers(-2, 5))),
                   min_size=1, max_size=30)


@SETTINGS
@given(RECORDS, st.integers(1, 12))
def test_top_and_bottom_k(spark, records, k):
    from tabulon.operators import relational

    df = spark.createDataFrame(records, "id string, vol int").repartition(3)
    top = [(r["rank"], r.id, r.vol) for r in relational.largest_k(df, "vol", k, ["id"]).collect()]
    bottom = [(r["rank"], r.id, r.vol) for r in relational.bottom_k(df, "vol", k, ["id"]).collect()]
    desc_nulls_last = sorted(records, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    asc_nulls_first = sorted(records, key=lambda x: (x[1] is not None, x[1] or 0, x[0]))
    assert sorted(top) == [(i + 1, *x) for i, x in enumerate(desc_nulls_last[:k])]
    assert sorted(bottom) == [(i + 1, *x) for i, x in enumerate(asc_nulls_first[:k])]


ENTRIES = st.lists(st.tuples(st.integers(-1, 5), st.integers(-1, 5), st.integers(-5, 5)), max_size=20)


@SETTINGS
@given(ENTRIES, ENTRIES, st.integers(1, 4), st.integers(1, 4), st.integers(1, 4))
def test_dimensioned_product_matches_brute_force(spark, ea, eb, m, n, p):
    from tabulon.operators import matrix

    schema = "row long, col long, val double"
    a = spark.createDataFrame([(i, j, float(v)) for i, j, v in ea], schema)
    b = spark.createDataFrame([(i, j, float(v)) for i, j, v in eb], schema)
    got = {(r.row, r.col): r.val for r in matrix.dimensioned_matmul(a, b, m, n, p).collect()}
    cells = {(r, c) for r, _, _ in ea for c in range(p)} | {(r, c) for r in range(m) for _, c, _ in eb}
    want = {}
    for r, c in cells:
        want[(r, c)] = float(sum(va * vb for ra, ka, va in ea for kb, cb, vb in eb
                                 if ra == r and cb == c and ka == kb and 0 <= ka < n))
    assert got == want


@SETTINGS
@given(TEXTS)
def test_words_by_length_lists(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r.length: list(r.words) for r in text.words_by_length(df, "t").collect()}
    toks = [t for v in values for line in v.split("\n") for t in line.split(" ") if t]
    want: dict = {}
    for t in toks:
        want.setdefault(len(t), []).append(t)
    assert got == {k: sorted(v) for k, v in want.items()}


@SETTINGS
@given(TEXTS)
def test_character_and_word_counts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    chars = {r.character: r["count"] for r in text.char_count(df, "t").collect()}
    assert chars == dict(Counter(ch for v in values for ch in v if ch not in " \n"))
    words = {r.word: r["count"] for r in text.word_count(df, "t").collect()}
    assert words == dict(Counter(tok for v in values for line in v.split("\n") for tok in line.split(" ")))
