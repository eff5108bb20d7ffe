"""Structured Streaming jobs over landed message lines.

Every job reads the landing folder as a file stream and writes each
micro-batch through ``foreachBatch`` into its own ``batch_id=N`` folder,
overwriting that folder. The checkpoint records which batches committed; a
restart replays an uncommitted batch into the same folder, so nothing is
lost and nothing is written twice.

Arrival-time batches (five or ten seconds of ``received_at``) do not have to
line up with micro-batches: each micro-batch stores partial counts per
arrival interval, and readers add the partials of an interval. No state is
kept between micro-batches, so no message is ever dropped as late, and
sliding windows are assembled from the five-second panes they cover.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.functions import casefold, unicode_words
from tabulon.operators.text import tokens

MSG_LINES_SCHEMA = "received_at timestamp_ntz, line string"


def stream_files(spark: SparkSession, path: str, schema: str = MSG_LINES_SCHEMA, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Files of a landing folder as a stream, those already there included.

    ``name_glob`` keeps only files whose names match, for a folder that
    lands several kinds of files.
    """
    r = spark.readStream.schema(schema).format(fmt)
    if name_glob:
        r = r.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def stream_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they arrive in a folder."""
    r = spark.readStream.format("text")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP source (for live demos; not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def interval_start(ts_col: str, seconds: int):
    """The start of the arrival interval holding a timestamp, aligned to the epoch."""
    return F.window(F.col(ts_col), f"{seconds} seconds")["start"]


def write_batches(
    stream: DataFrame,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run a stream, writing each micro-batch's outputs idempotently.

    ``outputs`` maps a sub-folder to a function of the micro-batch. Each
    result goes to ``sink/<name>/batch_id=N`` with overwrite, so a replayed
    batch replaces its earlier output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, fn in outputs.items():
            fn(batch).write.mode("overwrite").parquet(os.path.join(sink, name, f"batch_id={batch_id}"))

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def read_batches(spark: SparkSession, sink: str, name: str, schema: str) -> DataFrame:
    """All finished micro-batch outputs of one kind; empty when none exist.

    A folder that is still being written, or was left half written, has no
    success marker yet and is skipped.
    """
    path = os.path.join(sink, name)
    markers = spark._jvm.org.apache.hadoop.fs.Path(path, "batch_id=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    folders = [str(status.getPath().getParent()) for status in found or []]
    if not folders:
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return spark.read.schema(schema + ", batch_id bigint").option("basePath", path).parquet(*folders)


# --- micro-batch transforms --------------------------------------------------


def parts_for(df: DataFrame) -> int:
    """How many parts keep the words of an input small in memory: their number grows with it, not their size.

    ``df`` reads files or a micro-batch. A part is for 2.5 MB of files, as
    single words take some twenty times the memory of the files they come from.
    Where the size isn't known, every task that reads gets sixteen parts.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return min(size // 2_500_000 + 1, 16 * df.rdd.getNumPartitions())


def batch_word_counts(parsed: DataFrame, seconds: int = 5, lower: bool = False) -> DataFrame:
    """Partial counts of single-space tokens per arrival interval.

    Quiet intervals hold few words twice, so that counting keeps almost every
    word in memory. The texts are therefore dealt out before they are split.
    Those that one task has read of an interval stay together and are counted
    together, so a busy interval sends each of its words once for every such task.
    """
    start = interval_start("received_at", seconds).alias("batch_start")
    keyed = parsed.select(start, "text", F.spark_partition_id().alias("_read_by"))
    parts = parts_for(keyed)
    counted = (
        tokens(keyed.repartition(parts, "batch_start", "_read_by"), "text", lower=lower, keys=("batch_start", "_read_by"))
        .groupBy("batch_start", "_read_by", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    together = counted.repartition(parts, "batch_start", "word").groupBy("batch_start", "word")
    return together.agg(F.sum("count").cast("bigint").alias("count"))


def batch_word_lengths(parsed: DataFrame, seconds: int = 10) -> DataFrame:
    """Partial counts of non-empty tokens with their length, per arrival interval."""
    keyed = parsed.select(interval_start("received_at", seconds).alias("batch_start"), "text")
    counted = (
        tokens(keyed, "text", keep_empty=False, keys=("batch_start",))
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.select("batch_start", F.length("word").cast("int").alias("length"), "word", "count")


def tracked(parsed: DataFrame, keywords: list[str]) -> DataFrame:
    """Messages with text having a word equal to a keyword, ignoring case.

    Case is folded in full, so "Straße" has the word "STRASSE".
    """
    wanted = F.array(*[F.lit(k) for k in keywords])
    folded = F.transform(unicode_words(F.col("text")), lambda w: casefold(w))
    exact = F.arrays_overlap(folded, F.transform(wanted, lambda w: casefold(w)))
    return parsed.filter(F.col("text").isNotNull()).filter(exact)


# --- readers of committed outputs --------------------------------------------


def sum_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Add the partial counts of the same keys written by different micro-batches.

    The first key is the arrival interval. A micro-batch writes a key once, so
    the counts of an interval that only one of them can have are complete and
    are passed on as they are. Those inside the spans of several are added up.
    """
    start = F.col(keys[0])
    spans = partials.groupBy("batch_id").agg(F.min(start).alias("_first"), F.max(start).alias("_last"))
    # One small row per micro-batch: the end of those that begin before it, and the next one's begin.
    in_order = Window.orderBy("_first", "batch_id")
    spans = spans.select(
        "*",
        F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lead("_first").over(in_order).alias("_after"),
    )
    meets = F.coalesce(start <= F.col("_before"), F.lit(False)) | F.coalesce(start >= F.col("_after"), F.lit(False))
    shares = (F.col("_first") <= F.col("_before")) | (F.col("_last") >= F.col("_after"))
    complete = partials.join(F.broadcast(spans), "batch_id").filter(~meets).select(*keys, "count")
    shared = partials.join(F.broadcast(spans.filter(shares)), "batch_id").filter(meets)
    return complete.unionByName(shared.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count")))


def sliding_windows(pane_counts: DataFrame, size: int, slide: int, stretch: int = 720) -> DataFrame:
    """Counts over windows of ``size`` seconds every ``slide`` seconds from pane counts.

    Each pane of ``slide`` seconds lies in ``size / slide`` windows. Several
    partial counts of the same pane and word may be given; they add up.

    The counts of a word travel once for each stretch of ``stretch`` windows,
    those at the border of two stretches to both. There they are put in order,
    and every window is made from its first pane that has the word.
    """
    k = size // slide
    pane = F.floor(F.unix_seconds(F.col("batch_start").cast("timestamp")) / slide)
    stretches = F.sequence(F.floor((pane - (k - 1)) / stretch), F.floor(pane / stretch))
    sent = pane_counts.select(F.explode(stretches).alias("_stretch"), "word", "batch_start", "count").repartition(
        "_stretch", "word").withColumn("_pane", pane)
    in_order = Window.partitionBy("_stretch", "word").orderBy("_pane")
    windows = [
        F.struct(F.lit(i).alias("back"), F.sum("count").over(in_order.rangeBetween(0, k - 1 - i)).alias("count"))
        for i in range(k)
    ]
    found = sent.select("*", F.lag("_pane").over(in_order).alias("_before"), F.array(*windows).alias("_windows"))
    first = found.select("*", F.explode("_windows").alias("_window")).filter(
        (F.col("_before").isNull() | (F.col("_before") < F.col("_pane") - F.col("_window.back")))
        & (F.floor((F.col("_pane") - F.col("_window.back")) / stretch) == F.col("_stretch"))
    )
    start = F.col("batch_start") - F.make_dt_interval(secs=F.col("_window.back") * slide)
    return first.select(start.alias("window_start"), "word", F.col("_window.count").alias("count")).select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(size))).alias("window_end"),
        "word",
        "count",
    )


def stream_windowed_count(stream: DataFrame, time_col: str, key: str, size: str, slide: str,
                          delay: str) -> DataFrame:
    """Live counts per key over sliding event-time windows, with a watermark.

    For dashboards that want running window totals: state is kept per open
    window and dropped once the watermark (the largest event time seen minus
    ``delay``) passes the window's end; rows later than that are ignored.
    Use ``outputMode('update')`` to see totals as they change, or
    ``append`` to get each window once it closes. ``timestamp_ntz`` columns
    are cast to ``timestamp`` first, since watermarks need the zoned type.
    """
    t = F.col(time_col)
    events = stream.withColumn(time_col, t.cast("timestamp"))
    return (
        events.withWatermark(time_col, delay)
        .groupBy(F.window(time_col, size, slide), F.col(key))
        .count()
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), key, "count")
    )


def write_updates(counts: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run live counts, writing what each micro-batch changed; read them with ``latest_updates``.

    Every micro-batch has a folder of its own, so one that is replayed after a
    failure replaces its earlier output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_updates(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The newest value of every key: a later micro-batch replaces earlier ones."""
    return updates.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def preview_each_batch(stream: DataFrame, n: int = 10, order: list | None = None,
                       emit: Callable[[int, list], None] | None = None,
                       checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Hand the first ``n`` rows of every micro-batch to ``emit`` (printing by default).

    Only ``n`` rows per batch reach the driver: a top-n when ``order`` is
    given, otherwise any ``n``.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.orderBy(*order) if order else batch).limit(n).collect()
        (emit or (lambda i, rs: print(f"batch {i}:", *rs, sep="\n  ")))(batch_id, rows)

    w = stream.writeStream.foreachBatch(show)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def words_by_length_lists(length_counts: DataFrame) -> DataFrame:
    """Per interval and length, the sorted list of words with repeats.

    Partial counts of one word from different micro-batches need not be
    added first: repeating each partial by its count and sorting yields the
    same list, so one shuffle suffices.
    """
    return length_counts.groupBy("batch_start", "length").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("word", F.col("count").cast("int"))))).alias("words")
    )


__all__ = [
    "batch_word_counts",
    "batch_word_lengths",
    "interval_start",
    "parts_for",
    "preview_each_batch",
    "read_batches",
    "stream_windowed_count",
    "latest_updates",
    "sliding_windows",
    "stream_files",
    "stream_socket",
    "stream_text_files",
    "sum_partials",
    "tracked",
    "words_by_length_lists",
    "write_batches",
    "write_updates",
]
