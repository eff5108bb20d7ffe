"""Strict text conversions, and the shape of the jobs' physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tabulon.functions import decimal_or_null, int_or_null, long_or_null, trimmed_decimal_or_null
from tabulon.plans import complaints, cup, fuel, graphs, medals, members, messages, subscribers
from tabulon.streaming import tracked


@pytest.mark.parametrize(
    "text,want",
    [("12", 12), ("-3", -3), ("007", 7), (" 300", None), ("300 ", None), ("+5", None), ("1.5", None),
     ("n/a", None), ("-", None), ("", None), ("20l9", None), ("2147483647", 2147483647), ("2147483648", None),
     ("12\n", None), (None, None)],
)
def test_int_or_null_is_strict(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(int_or_null("t")).first()[0] == want


def test_long_and_decimal_conversions(spark):
    df = spark.createDataFrame(
        [("9223372036854775807", "1.5"), ("9223372036854775808", "1.5d"), ("-1", "NaN"), ("x", " 2.5 "), ("4", ".5")],
        "a string, b string",
    )
    got = [tuple(r) for r in df.select(long_or_null("a"), decimal_or_null("b"), trimmed_decimal_or_null("b")).collect()]
    assert got == [
        (9223372036854775807, 1.5, 1.5),
        (None, None, None),
        (-1, None, None),
        (None, None, 2.5),
        (4, 0.5, 0.5),
    ]


def test_only_lines_with_one_json_object_are_messages(spark):
    # Made-up message lines for the test.
    good = ['{"id": 1}', "{} ", ' {"id": "2", "user": 5, "other": [1]}', '{"text": "a } ] {"}', '{"user": {"id": 3}}']
    bad = ['{"id": 1', "", " ", "[1]", '"x"', "null", "5", '{"id": 1} junk', '{"id": 1} junk}', '{"id": 1}{"id": 2}',
           "{'id': 3}", '{"id": 1}, {"id": 2}', '{"id": 1}]', '{"id": 1}],[{"id": 2}', '[{"id": 1}]']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "received_at long, line string")
    loaded = {r[0] for r in messages.parse_messages(df, keep=("received_at",)).select("received_at").collect()}
    assert {(good + bad)[i] for i in loaded} == set(good)
    assert sorted(r["line"] for r in messages.malformed_lines(df).collect()) == sorted(bad)


def test_tracked_words_fold_case_in_full(spark):
    texts = ["Straße zu", "the \ufb01nal", "finals", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"] for r in tracked(df, ["strasse", "final"]).collect()} == set(texts[:2])


def test_a_put_hides_values_with_a_later_time(spark, tmp_path):
    subs = spark.createDataFrame(
        [(7, "paid", "Ann", None, None, None, "fr", None)],
        "user_id long, user_type string, user_name string, joined_date date, last_activity date, last_watched string,"
        "country string, genre string")
    subs.write.parquet(str(tmp_path / "subscribers.parquet"))
    future = 9_000_000_000_000
    old = [("7", "user_details", "user_name", future, 5, "Old"), ("7", "friend", "8", future, 6, "1")]
    spark.createDataFrame(old, "row_key string, family string, qualifier string, ts long, seq long, value string"
                          ).write.parquet(str(tmp_path / "member_cells.parquet"))
    found = {(r["qualifier"], r["value"]) for r in members.member_cells_after_put(spark, str(tmp_path)).collect()}
    assert found == {("user_name", "Ann"), ("user_type", "paid"), ("country", "fr"), ("8", "1")}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [
    fuel.fuel_volume_by_distributor, fuel.distributor_top_volume, medals.medal_totals_by_country,
    medals.parity_count, cup.cup_matches_with_host, cup.cup_stage_team_crosstab, complaints.complaint_distinct,
    messages.message_word_count, messages.message_char_count, members.member_cells_current,
    members.member_scan_where, subscribers.subscriber_lookup, graphs.sparse_matmul, graphs.dimensioned_matmul,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jobs_stay_in_the_jvm(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize(
    "job,pushed",
    [
        (subscribers.subscribers_of_type, "EqualTo(user_type,inactive)"),
        (members.member_family_get, "EqualTo(family,friend)"),
        (members.member_cell_get, "EqualTo(qualifier,user_type)"),
    ],
)
def test_filters_reach_the_scan(spark, sf_dir, job, pushed):
    plan = _plan(job(spark, sf_dir))
    assert "PushedFilters" in plan and pushed in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(cup.cup_matches_with_host(spark, sf_dir))
    assert "ReadSchema: struct<year:string,home_team:string,away_team:string,match_id:string>" in plan
    plan = _plan(subscribers.subscriber_paid_activity(spark, sf_dir))
    assert "ReadSchema: struct<user_id:bigint,user_type:string,last_activity:date,genre:string>" in plan


def test_top_k_never_sorts_the_whole_input(spark, sf_dir):
    plan = _plan(fuel.fuel_top_volume(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
