"""Terms of messages and header files, checked against plain Python on rows made up for the tests."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tabulon.functions import casefold, unicode_words
from tabulon.operators.custom import merge_by_key
from tabulon.operators.keyed import apply_change_feed
from tabulon.plans import cup, members, messages, streams, subscribers
from tabulon.session import fresh_dir

from support import assert_same_bag, spark_rows


def test_spellings_of_a_term_are_merged(spark):
    # Made-up texts: four spellings of one term, and another term.
    texts = spark.createDataFrame([("Goal GOAL!! #goal Ｇｏａｌ",), ("goalie  Goal\n--",), (None,), ("",)], "text string")
    got = {tuple(r) for r in messages.term_spellings(texts, "text").collect()}
    assert got == {("goal", 5, 4, "Goal"), ("goalie", 1, 1, "goalie")}


def test_message_spellings_match_plain_python(spark, sf_dir):
    tokens = Counter()
    for row in messages.messages(spark, sf_dir).select("text").filter("text IS NOT NULL").collect():
        tokens.update(t for t in row.text.replace("\n", " ").split(" ") if t)
    spellings = defaultdict(list)
    for token, n in tokens.items():
        spellings[messages.fold_token(token)].append((-n, token))
    want = [(t, -sum(n for n, _ in found), len(found), min(found)[1]) for t, found in spellings.items() if t]
    assert_same_bag(spark_rows(messages.message_term_spellings(spark, sf_dir)), want)


def test_key_terms_match_plain_python(spark, sf_dir):
    words = messages.messages(spark, sf_dir).filter("user_id IS NOT NULL").select(
        "user_id", F.explode(F.transform(unicode_words(F.col("text")), lambda w: casefold(w))).alias("term")
    )
    uses = defaultdict(Counter)
    for row in words.collect():
        uses[row.user_id][row.term] += 1
    spread = Counter(term for terms in uses.values() for term in terms)
    want = []
    for user, terms in uses.items():
        scored = [(float(f"{n * math.log(len(uses) / spread[t]):.9e}"), t, n) for t, n in terms.items()]
        best = sorted(scored, key=lambda s: (-s[0], s[1]))[:10]
        want += [(user, i + 1, t, n, n * math.log(len(uses) / spread[t])) for i, (_, t, n) in enumerate(best)]
    assert_same_bag(spark_rows(messages.message_key_terms(spark, sf_dir)), want)


def test_merge_by_key_keeps_null_keys_and_large_numbers(spark):
    rows = [("a", 2**60 + 1), (None, 1), ("a", 1), (None, 2), ("b", None)] * 3
    df = spark.createDataFrame(rows, "k string, n bigint").repartition(4)
    got = merge_by_key(df, ["k"], lambda a, b: (max(a[0] or 0, b[0] or 0),))
    assert {tuple(r) for r in got.collect()} == {("a", 2**60 + 1), (None, 2), ("b", 0)}
    assert merge_by_key(df.limit(0), ["k"], lambda a, b: a).count() == 0


def test_header_files_keep_quotes_breaks_and_spaces(spark):
    path = fresh_dir(spark, "header-file")
    spark.createDataFrame([(",".join(f'"{name}"' for name in cup.MATCH_HEADER) + '\n"1930"," a ","b ""c"", \\d","e\r\nf",,"é","2","x",'
                            '"",,"7"\n',)], "value string").coalesce(1).write.text(path)
    row = cup.import_match_files(spark, path).first()
    assert tuple(row) == ("1930", " a ", 'b "c", \\d', "e\r\nf", None, "é", 2.0, None, None, None, "7")


def test_migration_sets_aside_rows_without_a_plain_number(spark):
    puts = [
        ("7", "user_activity", "joined_date", 1, 1, "2020-01-02"),
        ("7", "user_activity", "joined_date", 2, 2, "2020-02-30"),
        ("7", "user_details", "genre", 1, 3, " drama "),
        ("8", "friend", "genre", 1, 4, "1"),
        *[(key, "user_details", "genre", 1, 5 + i, "x") for i, key in enumerate(["07", "+7", "7 ", "9" * 19, "-0"])],
    ]
    stored = spark.createDataFrame(puts, "row_key string, family string, qualifier string, ts long, seq long, value string")
    got = {r.row_key: (r.user_id, r.joined_date, r.genre) for r in members.typed_members(stored).collect()}
    assert got == {"7": (7, None, " drama "), **{k: (None, None, "x") for k in ["07", "+7", "7 ", "9" * 19, "-0"]}}


def test_migration_keeps_no_old_table_and_fills_the_quarantine(spark, sf_dir):
    quarantine = fresh_dir(spark, "quarantine")
    moved = members.member_table_migration(spark, sf_dir, quarantine)
    assert moved.count() > 0 and spark.read.parquet(quarantine).columns == members.cells(spark, sf_dir).columns
    names = [t.name for d in spark.catalog.listDatabases("members_*") for t in spark.catalog.listTables(d.name)]
    assert "members" in names and "member_cells" not in names


def test_migration_loses_no_cells_of_unusable_keys(spark):
    folder, quarantine = fresh_dir(spark, "cells"), fresh_dir(spark, "quarantine")
    rows = [("abc", "friend", "7", 1, 1, "1"), ("12", "user_details", "user_name", 1, 2, "Ada"), ("012", "friend", "7", 1, 3, "1")]
    spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, seq long, value string").write.parquet(
        f"{folder}/member_cells.parquet")
    assert [r["user_id"] for r in members.member_table_migration(spark, folder, quarantine).collect()] == [12]
    assert {r["row_key"] for r in spark.read.parquet(quarantine).collect()} == {"abc", "012"}


def test_open_versions_equal_the_snapshot(spark, sf_dir):
    history = subscribers.subscriber_history(spark, sf_dir).filter("valid_to IS NULL").drop("valid_from", "valid_to")
    assert_same_bag(spark_rows(history), spark_rows(subscribers.subscriber_apply_changes(spark, sf_dir)))


def test_every_bucket_of_a_version_is_one_file(spark, sf_dir):
    stored = subscribers.subscriber_apply_changes(spark, sf_dir, rows_per_bucket=100)
    buckets = subscribers.subscribers(spark, sf_dir).count() // 100 + 1
    assert 1 < buckets and len(stored.inputFiles()) <= buckets


def test_columns_kept_on_insert_can_still_be_updated(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    feed = spark.createDataFrame(
        [(1, "insert", None, "x", 1), (2, "update", ["v"], "y", 2)], "k int, op string, set_columns array<string>, v string, t int"
    )
    got = apply_change_feed(base, feed, "k", ["v"], ["t"], keep_on_insert=["v"])
    assert {tuple(r) for r in got.collect()} == {(1, "a"), (2, "y")}


def test_live_counts_replace_earlier_ones_after_a_restart(spark, tmp_path):
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")

    def land(second: int, lang: str) -> None:
        # A made-up message that arrives a second after it was written.
        line = f'{{"id":1,"created_at":"Sun Mar 01 00:01:{second:02d} +0000 2026","text":"x","user":{{"lang":"{lang}"}}}}'
        spark.sql(f"SELECT timestamp_ntz'2026-03-01 00:01:{second + 1:02d}' AS received_at, '{line}' AS line").write.mode(
            "append"
        ).parquet(os.path.join(landing, "msg_lines.parquet"))

    land(20, "en")
    first = streams.message_live_language_windows(spark, landing, work).collect()
    land(21, "en")
    land(22, "de")
    second = streams.message_live_language_windows(spark, landing, work).collect()
    assert sorted((r.user_lang, r.messages) for r in first) == [("en", 1)] * 4
    assert sorted((r.user_lang, r.messages) for r in second) == [("de", 1)] * 4 + [("en", 2)] * 4
