"""Live counts and sessions of authors: late and repeated messages, small batches, restarts."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timedelta

import pytest

from tabulon.plans import messages, streams
from tabulon.session import fresh_dir
from tabulon.streaming import read_batches
from tabulon.streaming.sessions import add_to_sessions

from support import assert_same_bag, duck_rows, spark_rows

START = datetime(2026, 3, 1)


def line(minute: float, user: int | None, text: str = "made up") -> tuple[datetime, str]:
    """A message made up for the test, written so many minutes after the start."""
    at = START + timedelta(minutes=minute)
    written = at.strftime("%a %b %d %H:%M:%S +0000 %Y")
    return at, json.dumps({"id": 1, "created_at": written, "text": text, "user": {"id": user, "lang": "en"}})


def land(spark, folder: str, rows: list) -> None:
    table = spark.createDataFrame(rows, "received_at timestamp_ntz, line string")
    table.coalesce(1).write.mode("append").parquet(f"{folder}/msg_lines.parquet")


@pytest.mark.parametrize("job,sql", [
    (streams.stream_message_counts_once, streams.STREAM_MESSAGE_COUNTS_ONCE_SQL),
    (streams.stream_author_sessions, streams.STREAM_AUTHOR_SESSIONS_SQL),
    (streams.stream_word_lengths_long, streams.STREAM_WORD_LENGTHS_LONG_SQL),
])
def test_streams_match_sql(spark, duck, odd_duck, sf_dir, odd_dir, job, sql):
    assert_same_bag(spark_rows(job(spark, sf_dir)), duck_rows(duck, sql))
    assert_same_bag(spark_rows(job(spark, odd_dir)), duck_rows(odd_duck, sql))


def test_redeliveries_are_known_after_a_restart(spark):
    folder, work = fresh_dir(spark, "test-landing"), fresh_dir(spark, "test-work")
    first, other = line(0, 1), line(1, 1, "another")
    land(spark, folder, [first, other, first, line(0, None), (START, "cut off {")])
    land(spark, folder, [first])
    found = streams.stream_message_counts_once(spark, folder, work, max_files_per_trigger=1)
    assert {r["user_id"]: (r["messages"], r["redelivered"]) for r in found.collect()} == {1: (2, 2), None: (1, 0)}
    land(spark, folder, [other, line(5000, 2), first])
    found = streams.stream_message_counts_once(spark, folder, work)
    assert {r["user_id"]: (r["messages"], r["redelivered"]) for r in found.collect()} == {1: (2, 4), None: (1, 0), 2: (1, 0)}


def test_late_messages_extend_and_join_sessions(spark):
    folder, work = fresh_dir(spark, "test-landing"), fresh_dir(spark, "test-work")
    land(spark, folder, [line(0, 1), line(50, 1), line(200, 1), line(0, 2)])

    def sessions() -> set:
        rows = streams.stream_author_sessions(spark, folder, work).collect()
        return {(r["user_id"], (r["session_start"] - START).seconds // 60, (r["session_end"] - START).seconds // 60, r["messages"])
                for r in rows}

    assert sessions() == {(1, 0, 0, 1), (1, 50, 50, 1), (1, 200, 200, 1), (2, 0, 0, 1)}
    # Days later: one message joins two sessions, another opens one before them all, and one comes again.
    land(spark, folder, [line(25, 1), line(120, 1), line(0, 1), line(30, 2)])
    assert sessions() == {(1, 0, 50, 3), (1, 120, 120, 1), (1, 200, 200, 1), (2, 0, 30, 2)}
    ended = streams.author_sessions_so_far(spark, work).filter("ended").collect()
    assert sorted((r["user_id"], r["messages"]) for r in ended) == [(1, 1), (1, 3)]
    assert spark_rows(messages.message_author_sessions(spark, folder).orderBy("user_id", "session_start")) == \
        spark_rows(streams.author_sessions_so_far(spark, work).drop("ended").orderBy("user_id", "session_start"))


def test_sessions_end_after_the_pause(spark):
    folder, work = fresh_dir(spark, "test-landing"), fresh_dir(spark, "test-work")
    land(spark, folder, [line(0, 1)])
    streams.start_author_sessions(spark, folder, work, pause_minutes=1 / 60).awaitTermination()
    assert [r["ended"] for r in streams.author_sessions_so_far(spark, work).collect()] == [False]
    time.sleep(1.5)
    land(spark, folder, [line(0, 2)])
    streams.start_author_sessions(spark, folder, work, pause_minutes=1 / 60).awaitTermination()
    assert {r["user_id"]: r["ended"] for r in streams.author_sessions_so_far(spark, work).collect()} == {1: True, 2: False}


def test_sessions_do_not_depend_on_the_order_of_messages():
    times = [0, 10, 21, 5, 100, 111, 90]
    whole = add_to_sessions([], times, 10)
    assert whole == [(0, 10, 3), (21, 21, 1), (90, 100, 2), (111, 111, 1)]
    for cut in range(len(times)):
        assert add_to_sessions(add_to_sessions([], times[cut:], 10), times[:cut], 10) == whole


def test_unfinished_batches_are_not_read(spark):
    sink = fresh_dir(spark, "test-sink")
    assert read_batches(spark, sink, "counts", "n bigint").isEmpty()
    for batch in (0, 1):
        spark.range(3).select("id").withColumnRenamed("id", "n").write.parquet(f"{sink}/counts/batch_id={batch}")
    os.remove(f"{sink}/counts/batch_id=1/_SUCCESS")
    assert {r["batch_id"] for r in read_batches(spark, sink, "counts", "n bigint").collect()} == {0}
