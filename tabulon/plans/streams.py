"""Streaming message jobs: landing, per-batch word statistics, tracking.

Each job reads the ``msg_lines`` landing as a file stream, runs until the
files present are processed (``availableNow``) or, with a processing-time
trigger, until stopped, and returns the committed output read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.plans.messages import (
    MESSAGE_AUTHOR_SESSIONS_SQL,
    MESSAGE_COLUMNS,
    MESSAGES_SQL,
    malformed_lines,
    parse_messages,
    sent_time,
)
from tabulon.session import fresh_dir
from tabulon.streaming import (
    batch_word_counts,
    batch_word_lengths,
    latest_updates,
    parts_for,
    read_batches,
    sliding_windows,
    stream_files,
    stream_windowed_count,
    sum_partials,
    tracked,
    words_by_length_lists,
    write_batches,
    write_updates,
)
from tabulon.streaming.sessions import REPORTS, current_sessions, live_sessions

LANDING_SCHEMA = (
    "received_at timestamp_ntz, tweet_id bigint, created_at string, text string, "
    "user_id bigint, user_screen_name string, user_lang string"
)
COUNT_SCHEMA = "batch_start timestamp_ntz, word string, count bigint"
LENGTH_SCHEMA = "batch_start timestamp_ntz, length int, word string, count bigint"
TRACKED_SCHEMA = "received_at timestamp_ntz, tweet_id bigint, text string"
KEYWORDS = ["goal"]


MESSAGE_TABLE = "msg_lines.parquet"


def table_source(spark: SparkSession, folder: str, table: str = MESSAGE_TABLE) -> tuple[str, str | None]:
    """Where the stream reads a table of a folder, messages by default: the table's own folder, or its single file.

    A landing table is normally a folder of part files and is streamed as a
    whole. A table stored as one file is streamed from its parent folder with
    a file-name filter, since a file stream needs a folder.
    """
    path = os.path.join(folder, table)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + table):
        return folder, table
    return path, None


def start_stream(spark: SparkSession, folder: str, outputs: dict, work: str,
                 trigger: dict | None = None, max_files_per_trigger: int | None = 1000):
    """Start the message stream with the given outputs and return the running query.

    With ``trigger={"processingTime": "5 seconds"}`` it runs one batch per
    interval until ``stop()`` is called; restarting with the same ``work``
    folder resumes from its checkpoint. The sink is ``work/sink``. At most
    ``max_files_per_trigger`` new files make one micro-batch, so a large
    backlog is worked off in bounded batches.
    """
    source, name_glob = table_source(spark, folder)
    stream = stream_files(spark, source, max_files_per_trigger=max_files_per_trigger, name_glob=name_glob)
    return write_batches(stream, outputs, os.path.join(work, "sink"), os.path.join(work, "checkpoint"), trigger)


def run_stream(spark: SparkSession, folder: str, outputs: dict, work: str | None = None,
               trigger: dict | None = None, max_files_per_trigger: int | None = 1000) -> str:
    """Run the message stream over the files present, then return the sink folder.

    With ``work`` set to an earlier run's folder, the stream resumes from its
    checkpoint instead of starting over.
    """
    work = work or fresh_dir(spark, "stream")
    start_stream(spark, folder, outputs, work, trigger, max_files_per_trigger).awaitTermination()
    return os.path.join(work, "sink")


def _parsed(batch: DataFrame) -> DataFrame:
    return parse_messages(batch, "line", keep=("received_at",))


def landing_outputs() -> dict:
    return {"landing": _parsed, "quarantine": lambda b: malformed_lines(b)}


def stream_message_landing(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Parsed messages appended to the landing table; malformed lines quarantined."""
    sink = run_stream(spark, folder, landing_outputs(), work)
    return read_batches(spark, sink, "landing", LANDING_SCHEMA).drop("batch_id")


def counts_outputs(seconds: int = 5) -> dict:
    return {"counts": lambda b: batch_word_counts(_parsed(b), seconds)}


def stream_word_count_per_batch(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Word counts of each five-second arrival interval, each counted alone."""
    sink = run_stream(spark, folder, counts_outputs(5), work)
    return sum_partials(read_batches(spark, sink, "counts", COUNT_SCHEMA), ["batch_start", "word"])


def tracked_outputs(keywords: list[str]) -> dict:
    return {"tracked": lambda b: tracked(_parsed(b), keywords).select("received_at", "tweet_id", "text")}


def stream_tracked_messages(spark: SparkSession, folder: str, keywords: list[str] | None = None,
                            work: str | None = None) -> DataFrame:
    """Texts of messages mentioning a tracked word."""
    sink = run_stream(spark, folder, tracked_outputs(keywords or KEYWORDS), work)
    return read_batches(spark, sink, "tracked", TRACKED_SCHEMA).drop("batch_id")


def stream_tracked_word_count(spark: SparkSession, folder: str, keywords: list[str] | None = None,
                              work: str | None = None) -> DataFrame:
    """Per-interval word counts over tracked messages only."""
    kw = keywords or KEYWORDS
    outputs = {"counts": lambda b: batch_word_counts(tracked(_parsed(b), kw), 5)}
    sink = run_stream(spark, folder, outputs, work)
    return sum_partials(read_batches(spark, sink, "counts", COUNT_SCHEMA), ["batch_start", "word"])


def stream_words_by_length(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per ten-second interval and length, the sorted words with repeats."""
    outputs = {"lengths": lambda b: batch_word_lengths(_parsed(b), 10)}
    sink = run_stream(spark, folder, outputs, work)
    # The lists are as long as an interval is busy; stream_word_lengths_long has the same words in bounded rows.
    return words_by_length_lists(read_batches(spark, sink, "lengths", LENGTH_SCHEMA))


def stream_windowed_word_count(spark: SparkSession, folder: str, size: int = 20, slide: int = 5,
                               work: str | None = None) -> DataFrame:
    """Word counts over sliding windows of arrival time, from five-second panes."""
    sink = run_stream(spark, folder, counts_outputs(slide), work)
    # Pane partials from different micro-batches are added where the windows
    # are built, so there is a single shuffle.
    return sliding_windows(read_batches(spark, sink, "counts", COUNT_SCHEMA), size, slide)


def stream_batch_top_words(spark: SparkSession, folder: str, k: int = 10, work: str | None = None) -> DataFrame:
    """The k most frequent words of each five-second interval.

    The counts travel once, by interval, in parts that are small enough to be sorted in memory.
    """
    work = work or fresh_dir(spark, "stream")
    counts = stream_word_count_per_batch(spark, folder, work)
    parts = parts_for(read_batches(spark, os.path.join(work, "sink"), "counts", COUNT_SCHEMA))
    w = Window.partitionBy("batch_start").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.repartition(parts, "batch_start").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("batch_start", "rank", "word", "count")


# --- the same results as DuckDB SQL over the raw tables, used by the tests ---

STREAM_MESSAGE_LANDING_SQL = MESSAGES_SQL

_BATCH_TOKENS = """
SELECT time_bucket(INTERVAL {s} second, received_at) AS batch_start,
       unnest(regexp_split_to_array(text, '[ \\n]')) AS word
FROM ({src}) WHERE text IS NOT NULL
"""

STREAM_WORD_COUNT_PER_BATCH_SQL = f"""
SELECT batch_start, word, COUNT(*) AS count FROM ({_BATCH_TOKENS.format(s=5, src=MESSAGES_SQL)}) GROUP BY ALL
"""

STREAM_TRACKED_MESSAGES_SQL = f"""
SELECT received_at, tweet_id, text FROM ({MESSAGES_SQL})
WHERE text IS NOT NULL
  AND list_has_any(list_transform(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'), lambda w: lower(upper(w))), ['goal'])
"""

STREAM_TRACKED_WORD_COUNT_SQL = f"""
SELECT batch_start, word, COUNT(*) AS count
FROM ({_BATCH_TOKENS.format(s=5, src=STREAM_TRACKED_MESSAGES_SQL)}) GROUP BY ALL
"""

STREAM_WORDS_BY_LENGTH_SQL = f"""
WITH t AS ({_BATCH_TOKENS.format(s=10, src=MESSAGES_SQL)})
SELECT batch_start, CAST(length(word) AS INTEGER) AS length, list_sort(list(word)) AS words
FROM t WHERE word <> '' GROUP BY ALL
"""

STREAM_WINDOWED_WORD_COUNT_SQL = f"""
WITH t AS ({_BATCH_TOKENS.format(s=5, src=MESSAGES_SQL)}),
w AS (SELECT batch_start - to_seconds(unnest([0, 5, 10, 15])) AS window_start, word FROM t)
SELECT window_start, window_start + INTERVAL 20 second AS window_end, word, COUNT(*) AS count FROM w GROUP BY ALL
"""

STREAM_BATCH_TOP_WORDS_SQL = f"""
WITH c AS ({STREAM_WORD_COUNT_PER_BATCH_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word ASC) AS rn FROM c)
SELECT batch_start, CAST(rn AS INTEGER) AS rank, word, count FROM r WHERE rn <= 10
"""


LIVE_SCHEMA = "window_start timestamp, window_end timestamp, user_lang string, messages bigint"
MOST_DELAY = "10 minutes"


def message_times(lines: DataFrame) -> DataFrame:
    """Language and event time of the messages that arrive in time.

    The event time is when a message was written, or when it was received if
    that is earlier. Messages without a readable time, or received more than
    ten minutes after it, are left out.
    """
    # The weekday is skipped. The session's time zone is UTC, so both times agree.
    written = F.try_to_timestamp(F.substring("created_at", 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy"))
    received = F.col("received_at").cast("timestamp")
    parsed = parse_messages(lines, "line", keep=("received_at",))
    timed = parsed.select("user_lang", received.alias("received"), written.alias("written"))
    return timed.filter(F.col("written") >= F.col("received") - F.expr(f"INTERVAL {MOST_DELAY}")).select(
        "user_lang", F.least("written", "received").alias("event_time")
    )


def live_language_counts(lines: DataFrame) -> DataFrame:
    """Messages per author language over twenty-second windows that slide every five seconds.

    Messages arrive in the order of ``received_at``, so none that is in time
    falls behind the watermark, and a window's state goes once it can't change.
    """
    counts = stream_windowed_count(message_times(lines), "event_time", "user_lang", "20 seconds", "5 seconds", MOST_DELAY)
    return counts.withColumnRenamed("count", "messages")


def message_live_language_windows(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Live counts per author language, read back with the newest count of every window.

    With ``work`` set to an earlier run's folder, the stream goes on where that one stopped.
    """
    work = work or fresh_dir(spark, "live-windows")
    source, name_glob = table_source(spark, folder)
    # Files are taken together: their order in a folder need not be the order of arrival.
    lines = stream_files(spark, source, name_glob=name_glob)
    sink = os.path.join(work, "sink")
    write_updates(live_language_counts(lines), sink, os.path.join(work, "checkpoint"), trigger).awaitTermination()
    updates = spark.read.schema(LIVE_SCHEMA + ", batch_id bigint").parquet(sink)
    found = latest_updates(updates, ["window_start", "window_end", "user_lang"], "messages")
    return found.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("window_start", "window_end")})


MESSAGE_LIVE_LANGUAGE_WINDOWS_SQL = f"""
WITH timed AS (
    SELECT user_lang, received_at, try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') AS written
    FROM ({MESSAGES_SQL})
),
events AS (
    SELECT user_lang, epoch_us(least(written, received_at)) // 5000000 AS pane
    FROM timed WHERE written >= received_at - INTERVAL 10 MINUTE
),
windows AS (SELECT user_lang, make_timestamp((pane - unnest(range(4))) * 5000000) AS window_start FROM events)
SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, user_lang, COUNT(*) AS messages
FROM windows GROUP BY ALL
"""


def stream_word_lengths_long(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Words of every length per ten-second interval, one row per word with its count."""
    sink = run_stream(spark, folder, {"lengths": lambda b: batch_word_lengths(_parsed(b), 10)}, work)
    return sum_partials(read_batches(spark, sink, "lengths", LENGTH_SCHEMA), ["batch_start", "length", "word"])


STREAM_WORD_LENGTHS_LONG_SQL = f"""
WITH t AS ({_BATCH_TOKENS.format(s=10, src=MESSAGES_SQL)})
SELECT batch_start, CAST(length(word) AS INTEGER) AS length, word, COUNT(*) AS count FROM t WHERE word <> '' GROUP BY ALL
"""


def arriving_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    """The message lines of a folder as a stream."""
    source, name_glob = table_source(spark, folder)
    return stream_files(spark, source, max_files_per_trigger=max_files_per_trigger, name_glob=name_glob)


def start_message_counts(spark: SparkSession, folder: str, work: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = 1000) -> list[StreamingQuery]:
    """Count messages per author live: all that arrive, and each line once however often it comes.

    The state of the second count is one digest per different line, kept for
    good, so that no redelivery comes too late to be known. Started again with the
    same ``work`` folder, both go on where they stopped.
    """
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    lines = parse_messages(arriving_lines(spark, folder, max_files_per_trigger), "line", keep=("line",))
    counts = {
        "arrivals": lines.groupBy("user_id").count(),
        "messages": lines.select("user_id", digest).dropDuplicates(["digest"]).groupBy("user_id").count(),
    }
    return [
        write_updates(found, os.path.join(work, name), os.path.join(work, "checkpoint", name), trigger)
        for name, found in counts.items()
    ]


def message_counts_so_far(spark: SparkSession, work: str) -> DataFrame:
    """The newest counts of every author, also while the stream runs."""
    arrivals, messages = (
        latest_updates(read_batches(spark, work, name, "user_id bigint, count bigint"), ["user_id"], "count")
        for name in ("arrivals", "messages")
    )
    once = messages.select(F.col("user_id").alias("author"), F.col("count").alias("messages"))
    return arrivals.join(once, F.col("user_id").eqNullSafe(F.col("author"))).select(
        "user_id", "messages", (F.col("count") - F.col("messages")).alias("redelivered"))


def stream_message_counts_once(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = 1000
) -> DataFrame:
    """Messages per author, redelivered ones counted apart, however much later they come again."""
    work = work or fresh_dir(spark, "counts-once")
    for query in start_message_counts(spark, folder, work, max_files_per_trigger=max_files_per_trigger):
        query.awaitTermination()
    return message_counts_so_far(spark, work)


STREAM_MESSAGE_COUNTS_ONCE_SQL = f"""
SELECT user_id, COUNT(DISTINCT line) AS messages, COUNT(*) - COUNT(DISTINCT line) AS redelivered
FROM ({MESSAGES_SQL.replace("SELECT", "SELECT line,", 1)}) GROUP BY user_id
"""


def start_author_sessions(spark: SparkSession, folder: str, work: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = 1000, pause_minutes: float = 30) -> StreamingQuery:
    """Follow the sessions of every author live; a message that comes again counts once.

    Started again with the same ``work`` folder, it goes on where it stopped.
    """
    parsed = parse_messages(arriving_lines(spark, folder, max_files_per_trigger), "line")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*MESSAGE_COLUMNS)), 256)).alias("digest")
    timed = parsed.select("user_id", F.unix_seconds(sent_time(F.col("created_at"))).alias("sent"), digest)
    once = timed.filter("user_id IS NOT NULL AND sent IS NOT NULL").dropDuplicates(["digest"])
    reports = live_sessions(once.select("user_id", "sent"), round(pause_minutes * 60))
    # Timers need batches even when nothing arrives. A run over the files present would never end with them.
    idle_batches = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(idle_batches)
    spark.conf.set(idle_batches, "true" if trigger else "false")
    try:
        return write_updates(reports, os.path.join(work, "sessions"), os.path.join(work, "checkpoint"), trigger)
    finally:
        spark.conf.set(idle_batches, before)


def author_sessions_so_far(spark: SparkSession, work: str) -> DataFrame:
    """Every session as last reported, with ``ended``, also while the stream runs."""
    return current_sessions(read_batches(spark, work, "sessions", REPORTS))


def stream_author_sessions(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = 1000
) -> DataFrame:
    """Sessions of each author, followed live, those still open included."""
    work = work or fresh_dir(spark, "author-sessions")
    start_author_sessions(spark, folder, work, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return author_sessions_so_far(spark, work).drop("ended")


STREAM_AUTHOR_SESSIONS_SQL = MESSAGE_AUTHOR_SESSIONS_SQL
