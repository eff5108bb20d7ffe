"""Standalone jobs, user-function surfaces and restartable streams."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulon import jobs
from tabulon.operators import custom
from tabulon.plans import messages, streams
from tabulon.sources.files import from_rows
from tabulon.streaming import batch_word_counts, parts_for, sliding_windows, sum_partials

from support import assert_same_bag, data_dir, spark_rows


def _read_lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_word_count_job_writes_tab_lines(spark, tmp_path):
    src = tmp_path / "in.txt"
    src.write_text("a b a\n\nb  c\n")
    out = str(tmp_path / "out")
    jobs.main(["word_count", str(src), out], spark=spark)
    # The empty line and the doubled space each give one empty token.
    assert _read_lines(spark, out) == ["\t2", "a\t2", "b\t2", "c\t1"]


def test_parity_and_matrix_jobs(spark, tmp_path):
    src = tmp_path / "nums.txt"
    src.write_text("123456 12345678\n123456789\n")
    jobs.main(["parity_count", str(src), str(tmp_path / "parity")], spark=spark)
    assert _read_lines(spark, str(tmp_path / "parity")) == ["even\t2", "odd\t1"]
    m = tmp_path / "m.txt"
    m.write_text("M,1,1,10\nM,1,2,9\nM,1,3,9\nN,1,1,1\nN,1,2,9\nN,1,3,9\n")
    jobs.main(["dimensioned_matmul", str(m), str(tmp_path / "dim"), "--m", "3", "--n", "3", "--p", "3"], spark=spark)
    got = _read_lines(spark, str(tmp_path / "dim"))
    assert len(got) == 10 and "1,2\t90.0" in got and "0,1\t0.0" in got
    jobs.main(["sparse_matmul", str(m), str(tmp_path / "sparse")], spark=spark)
    assert _read_lines(spark, str(tmp_path / "sparse")) == ["1,1\t10.0", "1,2\t90.0", "1,3\t90.0"]


def test_mutual_friends_job_keeps_tab_of_empty_lists(spark, tmp_path):
    src = tmp_path / "adj.txt"
    src.write_text("1\t2,3\n2\t1,3\n3\t1,2\n4\t1\n")
    out = str(tmp_path / "mf")
    jobs.main(["mutual_friends", str(src), out], spark=spark)
    assert _read_lines(spark, out) == ["1,2\t3", "1,3\t2", "1,4\t", "2,3\t1"]


def test_user_functions(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 4), ("a", 8)], "k string, v int").repartition(3)
    squared = custom.map_column(df, "v", lambda s: s * s, "int", "sq")
    assert sorted(r.sq for r in squared.collect()) == [1, 4, 16, 64]
    words = spark.createDataFrame([("x y",), ("z",)], "t string")
    exploded = custom.flat_map(
        words, lambda pdf: pd.DataFrame({"w": [w for t in pdf["t"] for w in t.split(" ")]}), "w string"
    )
    assert sorted(r.w for r in exploded.collect()) == ["x", "y", "z"]

    def bit_or(s):
        out = 0
        for x in s:
            out |= int(x)
        return out

    got = {r.k: r.v for r in custom.reduce_by_key(df, ["k"], "v", bit_or, "bigint").collect()}
    assert got == {"a": 13, "b": 2}


def _parts(spark, n_files):
    """The smallest message landing cut into arrival-ordered parts, as a relay lands files."""
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "msg_lines.parquet"))
    ordered = lines.withColumn("_part", F.ntile(n_files).over(Window.orderBy("received_at")))
    return lines, [ordered.filter(F.col("_part") == i).drop("_part") for i in range(1, n_files + 1)]


def _land(part, table):
    part.coalesce(1).write.mode("append").parquet(table)


def test_stream_landing_survives_restart(spark, tmp_path):
    lines, parts = _parts(spark, 3)
    folder = str(tmp_path / "landing")
    table = os.path.join(folder, "msg_lines.parquet")
    work = str(tmp_path / "work")
    _land(parts[0], table)
    first = streams.stream_message_landing(spark, folder, work=work).count()
    for p in parts[1:]:
        _land(p, table)
    resumed = streams.stream_message_landing(spark, folder, work=work)
    again = streams.stream_message_landing(spark, folder, work=work)
    want = messages.parse_messages(lines, keep=("received_at",))
    assert 0 < first < resumed.count()
    assert_same_bag(spark_rows(resumed), spark_rows(want))
    assert_same_bag(spark_rows(again), spark_rows(want))


def test_failed_batch_is_replayed_without_duplicates(spark, tmp_path):
    from tabulon.streaming import read_batches

    lines, parts = _parts(spark, 2)
    folder = str(tmp_path / "landing")
    for p in parts:
        _land(p, os.path.join(folder, "msg_lines.parquet"))
    work = str(tmp_path / "work")
    attempts = []

    def second_output(batch):
        attempts.append(1)
        if len(attempts) == 1:
            raise RuntimeError("simulated failure after the first output was written")
        return batch.select("received_at")

    outputs = {"first": lambda b: b.select("received_at", "line"), "second": second_output}
    q = streams.start_stream(spark, folder, outputs, work, max_files_per_trigger=1)
    with pytest.raises(Exception):
        q.awaitTermination()
    q = streams.start_stream(spark, folder, outputs, work, max_files_per_trigger=1)
    q.awaitTermination()
    got = read_batches(spark, os.path.join(work, "sink"), "first", "received_at timestamp_ntz, line string")
    assert_same_bag(spark_rows(got.drop("batch_id")), spark_rows(lines.select("received_at", "line")))


def test_live_trigger_runs_until_stopped(spark, tmp_path):
    lines, parts = _parts(spark, 1)
    folder = str(tmp_path / "landing")
    _land(parts[0], os.path.join(folder, "msg_lines.parquet"))
    work = str(tmp_path / "work")
    q = streams.start_stream(spark, folder, streams.counts_outputs(5), work,
                             trigger={"processingTime": "1 second"})
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    assert not q.isActive


def test_stream_counts_equal_the_batch_counts(spark, tmp_path):
    lines, parts = _parts(spark, 4)
    folder = str(tmp_path / "landing")
    for p in parts:
        _land(p, os.path.join(folder, "msg_lines.parquet"))
    got = streams.stream_word_count_per_batch(spark, folder)
    parsed = messages.parse_messages(lines, keep=("received_at",))
    want = batch_word_counts(parsed, 5)
    assert_same_bag(spark_rows(got), spark_rows(want))


def test_live_window_counts_and_batch_preview(spark, tmp_path):
    from tabulon.streaming import preview_each_batch, stream_files, stream_windowed_count

    lines, parts = _parts(spark, 2)
    folder = str(tmp_path / "landing")
    for p in parts:
        _land(p, folder)
    src = stream_files(spark, folder, max_files_per_trigger=1)
    parsed = messages.parse_messages(src, keep=("received_at",)).withColumn(
        "lang", F.coalesce("user_lang", F.lit("?")))
    counts = stream_windowed_count(parsed, "received_at", "lang", "20 seconds", "5 seconds", "1 hour")
    seen = []
    q = (counts.writeStream.outputMode("update").foreachBatch(lambda b, i: seen.append(b.count()))
         .option("checkpointLocation", str(tmp_path / "ck1")).trigger(availableNow=True).start())
    q.awaitTermination()
    # Two data batches; a trailing batch may only advance the watermark.
    assert len(seen) >= 2 and seen[0] > 0 and seen[1] > 0
    shown = []
    q = preview_each_batch(src, 3, emit=lambda i, rows: shown.append(len(rows)),
                           checkpoint=str(tmp_path / "ck2"))
    q.awaitTermination()
    assert shown == [3, 3]


def test_each_interval_is_counted_alone(spark, tmp_path):
    import datetime

    # Made-up messages for the test: 'a b a' and, ten seconds later, 'a c'.
    t0 = datetime.datetime(2026, 3, 1, 0, 0, 1)
    t1 = t0 + datetime.timedelta(seconds=10)
    lines = spark.createDataFrame(
        [(t0, '{"id": 1, "text": "a b a"}'), (t1, '{"id": 2, "text": "a c"}')],
        "received_at timestamp_ntz, line string",
    )
    folder = str(tmp_path / "landing")
    _land(lines.filter(F.col("received_at") == t0), os.path.join(folder, "msg_lines.parquet"))
    _land(lines.filter(F.col("received_at") == t1), os.path.join(folder, "msg_lines.parquet"))
    got = streams.stream_word_count_per_batch(spark, folder)
    s0, s1 = datetime.datetime(2026, 3, 1, 0, 0, 0), datetime.datetime(2026, 3, 1, 0, 0, 10)
    assert_same_bag(spark_rows(got), [(s0, "a", 2), (s0, "b", 1), (s1, "a", 1), (s1, "c", 1)])


def test_socket_source_plan_is_built_without_connecting(spark):
    from tabulon.streaming import stream_socket

    # Nothing is started, so no connection is made and no port is opened.
    df = stream_socket(spark, "localhost", 9)
    assert df.isStreaming
    assert df.schema.simpleString() == "struct<value:string>"


def test_tracked_messages_match_whole_words_ignoring_case(spark):
    # Made-up messages for the test.
    rows = [
        ("2026-03-01 00:00:01", '{"id": 1, "text": "Goal now", "user": {"id": 5}}'),
        ("2026-03-01 00:00:02", '{"id": 2, "text": "goalie", "user": {"id": 5}}'),
        ("2026-03-01 00:00:03", '{"id": 3, "text": "#GOAL!"'),
        ("2026-03-01 00:00:04", '{"id": 4, "user": {"id": 5}}'),
        ("2026-03-01 00:00:05", '{"id": "6", "text": "a #goal", "user": null}'),
    ]
    df = spark.createDataFrame(rows, "received_at string, line string").withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))
    parsed = messages.parse_messages(df, keep=("received_at",))
    got = sorted((r.tweet_id, r.text) for r in streams.tracked(parsed, ["goal"]).collect())
    assert got == [(1, "Goal now"), (6, "a #goal")]


def test_words_are_dealt_out_to_windows_after_they_travelled(spark):
    start = datetime(1969, 12, 31, 23, 59)
    # Some panes have several partial counts of a word.
    panes = [(start + timedelta(seconds=5 * p), w, n) for p, w, n in
             [(0, "a", 1), (1, "a", 2), (1, "a", 3), (4, "a", 1), (9, "a", 7), (10, "a", 1), (10, "b", 1), (30, "b", 2)]]
    want = Counter()
    for at, word, n in panes:
        for back in range(4):
            want[at - timedelta(seconds=5 * back), word] += n
    table = from_rows(spark, panes, "batch_start timestamp_ntz, word string, count bigint")
    for stretch in (1, 3, 720):
        found = sliding_windows(table, 20, 5, stretch)
        rows = found.collect()
        assert {(r["window_start"], r["word"]): r["count"] for r in rows} == want and len(rows) == len(want)
        assert {r["window_end"] - r["window_start"] for r in rows} == {timedelta(seconds=20)}
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.index("Generate") < plan.index("Exchange")


def test_texts_are_dealt_out_in_parts_that_grow_in_number(spark, tmp_path):
    panes = from_rows(spark, [(datetime(2026, 3, 1), "a", 1)], "batch_start timestamp_ntz, word string, count bigint")
    # The size of rows in memory isn't known, so each of their tasks gets sixteen parts.
    assert [parts_for(panes.repartition(tasks).localCheckpoint()) for tasks in (1, 3)] == [16, 48]
    spark.range(0, 2_000_000, 1, 4).write.parquet(str(tmp_path / "numbers"))
    files = spark.read.parquet(str(tmp_path / "numbers"))
    assert 1 < parts_for(files) < parts_for(files.union(files))
    texts = spark.createDataFrame([], "received_at timestamp_ntz, text string")
    counted = batch_word_counts(texts)._jdf.queryExecution().executedPlan().toString()
    assert counted.index("REPARTITION_BY_NUM") < counted.index("explode") < counted.rindex("REPARTITION_BY_NUM")
    assert "ENSURE_REQUIREMENTS" not in counted


def test_messages_of_one_interval_read_by_several_tasks_are_counted_once(spark):
    # Made-up messages for the test; one has no text, one no arrival time, and one comes twice.
    at = datetime(2026, 3, 1, 0, 0, 2)
    rows = [(at, "a  b"), (at, "a  b"), (at + timedelta(seconds=1), "b\nc"), (at, None), (at, ""), (None, "a")]
    parsed = from_rows(spark, rows, "received_at timestamp_ntz, text string").repartition(4)
    start = datetime(2026, 3, 1)
    assert_same_bag(spark_rows(batch_word_counts(parsed)), [(start, "a", 2), (start, "", 3), (start, "b", 3), (start, "c", 1)])


def test_only_intervals_that_micro_batches_share_are_added_up(spark):
    start = datetime(2026, 3, 1)
    # The second micro-batch begins in the last interval of the first; the third lies inside the fourth; the fifth is alone.
    spans = {0: (0, 1, 2), 1: (2, 3), 2: (6, 7), 3: (5, 6, 8), 4: (20,)}
    rows = [(start + timedelta(seconds=5 * i), w, n + 1, n) for n, held in spans.items() for i in held for w in ("a", "")]
    schema = "batch_start timestamp_ntz, word string, count bigint, batch_id bigint"
    for some in (rows, [r for r in rows if r[3] == 0], []):
        found = sum_partials(spark.createDataFrame(some, schema), ["batch_start", "word"])
        assert_same_bag(spark_rows(found), [(*k, sum(r[2] for r in some if r[:2] == k)) for k in {r[:2] for r in some}])
    assert found.columns == ["batch_start", "word", "count"]
    plan = sum_partials(spark.createDataFrame(rows, schema), ["batch_start", "word"])._jdf.queryExecution().optimizedPlan()
    assert plan.toString().startswith("Union")


def test_top_words_sort_counts_in_parts_of_whole_intervals(spark, tmp_path):
    # Made-up messages for the test: words that tie, an empty word, and one without text.
    at = datetime(2026, 3, 1)
    texts = ['"b a b  c"', '"a"', "null", '"B"']
    rows = [(at + timedelta(seconds=3 * i), f'{{"id": {i}, "text": {text}}}') for i, text in enumerate(texts)]
    _land(from_rows(spark, rows, "received_at timestamp_ntz, line string"), str(tmp_path / "msg_lines.parquet"))
    top = streams.stream_batch_top_words(spark, str(tmp_path), 3)
    want = [(at, 1, "a", 2), (at, 2, "b", 2), (at, 3, "", 1), (at + timedelta(seconds=5), 1, "B", 1)]
    assert_same_bag(spark_rows(top), want)
    exchange = next(x for x in top._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x)
    assert "REPARTITION_BY_NUM" in exchange
