"""Message jobs over JSON-line message landings.

Each landed line is one JSON message. Lines that are not one JSON object
(cut off, empty, a bare value) are quarantined with their arrival time; the
rest map nested paths to typed columns. Redelivered lines stay as repeated
rows: counting jobs count them again, as the landing does.
"""

from __future__ import annotations

import logging
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions import casefold, long_or_null, unicode_words
from tabulon.operators.custom import flat_map, map_column, merge_by_key
from tabulon.operators.relational import broadcast_join
from tabulon.operators.sketches import distinct_over_spans, summarize_distinct
from tabulon.operators.text import char_count, token_stats, word_count, word_lengths
from tabulon.session import fresh_dir, fresh_name, materialize, numbered
from tabulon.sources.catalog import create_database, create_external_table
from tabulon.sources.feeds import read_feed
from tabulon.sources.files import from_rows, read_table

log = logging.getLogger(__name__)

# Every leaf is read as text; ids are converted afterwards so that a numeric
# id and an id written as a string of digits both load.
MESSAGE_JSON_SCHEMA = (
    "id string, created_at string, text string, "
    "user struct<id: string, screen_name: string, lang: string>"
)
MESSAGE_COLUMNS = ["tweet_id", "created_at", "text", "user_id", "user_screen_name", "user_lang"]


def msg_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "msg_lines")


def message_or_null(line: Column) -> Column:
    """The message of a line that is exactly one JSON object, else NULL.

    The line is read as the first of two elements of an array. Text after the
    object, a second object or a bracket that closes the array too early all
    leave something else than one object followed by the marker.
    """
    marker = "end of line"
    array = F.from_json(
        F.concat(F.lit("["), line, F.lit(f',{{"id":"{marker}"}}]')),
        f"array<struct<{MESSAGE_JSON_SCHEMA}>>",
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"},
    )
    whole = (F.size(array) == 2) & (F.get(array, F.lit(1))["id"] == marker)
    return F.when(whole, F.get(array, F.lit(0)))


def parse_messages(lines: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid JSON-object lines to message columns; other lines are dropped."""
    parsed = lines.select(*keep, message_or_null(F.col(col)).alias("_m"))
    return parsed.filter("_m IS NOT NULL").select(
        *keep,
        long_or_null("_m.id").alias("tweet_id"),
        F.col("_m.created_at").alias("created_at"),
        F.col("_m.text").alias("text"),
        long_or_null("_m.user.id").alias("user_id"),
        F.col("_m.user.screen_name").alias("user_screen_name"),
        F.col("_m.user.lang").alias("user_lang"),
    )


def malformed_lines(lines: DataFrame, col: str = "line", time_col: str = "received_at") -> DataFrame:
    """Lines that are not one JSON object, with their arrival time."""
    return lines.filter(message_or_null(F.col(col)).isNull()).select(time_col, col)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed messages of the landing table."""
    return parse_messages(msg_lines(spark, folder))


def message_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the external message table, load the files, quarantine bad lines.

    The raw table is declared only if it does not exist; loading appends the
    landed lines to its location. Malformed lines go to a quarantine table
    with their arrival time.
    """
    base = fresh_dir(spark, "messages")
    db = fresh_name("messages")
    create_database(spark, db, base + "/db")
    raw = f"`{db}`.`message_lines`"
    create_external_table(spark, raw, "line string", "text", base + "/lines", {"lineSep": "\n"})
    lines = msg_lines(spark, folder).select("received_at", "line")
    lines.select("line").write.insertInto(raw, overwrite=False)
    malformed_lines(lines).write.mode("append").parquet(base + "/quarantine")
    return parse_messages(spark.table(raw))


def message_counts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per (user id, screen name), redeliveries counted."""
    return messages(spark, folder).groupBy("user_id", "user_screen_name").agg(
        F.count(F.lit(1)).alias("messages")
    )


def message_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct author languages; NULL is one value."""
    return messages(spark, folder).select("user_lang").distinct()


def message_non_english_users(spark: SparkSession, folder: str, lang: str = "en") -> DataFrame:
    """Distinct authors of messages whose language is known and not ``lang``."""
    m = messages(spark, folder)
    return m.filter(F.col("user_lang").isNotNull() & (F.col("user_lang") != lang)).select(
        "user_id", "user_screen_name"
    ).distinct()


def message_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every single-space token across message texts."""
    return word_count(messages(spark, folder), "text")


def message_word_count_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts after lower-casing."""
    return word_count(messages(spark, folder), "text", lower=True)


def message_words_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of words by length: ``length, word, count``."""
    out = word_lengths(messages(spark, folder), "text")
    return out.select(F.col("length").cast("int"), "word", F.col("count").cast("bigint"))


def message_char_count(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every character in the words of message texts."""
    return char_count(messages(spark, folder), "text")


def message_token_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace tokens and characters of each message."""
    return token_stats(messages(spark, folder), "text", keys=("tweet_id",))


def message_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any n loaded messages; also logs any n author name and id pairs."""
    m = messages(spark, folder)
    pairs = m.select("user_screen_name", "user_id").limit(n).collect()
    log.info("authors: %s", [(r.user_screen_name, r.user_id) for r in pairs])
    return m.limit(n)


def store_daily_authors(spark: SparkSession, folder: str, path: str) -> None:
    """Write one summary of the authors of each day of arrival to a new folder."""
    found = parse_messages(msg_lines(spark, folder), keep=("received_at",))
    summarize_distinct(found, F.to_date("received_at"), F.col("user_id")).write.parquet(path)


def active_authors(summaries: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Authors active on each day and in the days before it, from the stored summaries alone."""
    return distinct_over_spans(summaries, spans).withColumnRenamed("distinct", "authors")


def message_active_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly active authors, within 5 % of the exact numbers."""
    path = fresh_dir(spark, "daily-authors")
    store_daily_authors(spark, folder, path)
    return active_authors(spark.read.parquet(path))


# Terms to watch for, each with its topic.
WATCHLIST = (("goal", "scoring"), ("goalie", "players"), ("lúmora", "places"), ("zéphal", "places"), ("彩火", "fireworks"))


def message_watchlist_trend(
    spark: SparkSession, folder: str, watchlist: Iterable[tuple[str, str]] = WATCHLIST
) -> DataFrame:
    """Messages and authors per day of arrival for each topic of a list of (term, topic) rows.

    A message mentions a topic if one of its words equals one of the topic's
    terms, ignoring case. It counts once per topic, and a redelivery counts again.
    """
    terms = from_rows(spark, watchlist, "term string, topic string").select(
        casefold("term").alias("word"), "topic").filter("word IS NOT NULL AND topic IS NOT NULL").distinct()
    found = parse_messages(numbered(msg_lines(spark, folder), "row"), keep=("row", "received_at"))
    folded = F.array_distinct(F.transform(unicode_words(F.col("text")), lambda w: casefold(w)))
    words = found.select("row", F.to_date("received_at").alias("day"), "user_id", F.explode(folded).alias("word"))
    # Only words of the list are left before anything is shuffled.
    mentions = broadcast_join(words, terms, "word").select("row", "topic", "day", "user_id").distinct()
    by_author = mentions.groupBy("topic", "day", "user_id").agg(F.count(F.lit(1)).alias("messages"))
    return by_author.groupBy("topic", "day").agg(
        F.sum("messages").alias("messages"), F.count("user_id").alias("authors"))


# --- the same results as DuckDB SQL over the raw tables, used by the tests ---

_ID = "CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"

MESSAGES_SQL = f"""
SELECT received_at,
  {_ID.format(v="json_extract_string(line, '$.id')")} AS tweet_id,
  json_extract_string(line, '$.created_at') AS created_at,
  json_extract_string(line, '$.text') AS text,
  {_ID.format(v="json_extract_string(line, '$.user.id')")} AS user_id,
  json_extract_string(line, '$.user.screen_name') AS user_screen_name,
  json_extract_string(line, '$.user.lang') AS user_lang
FROM msg_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""

MESSAGE_TABLE_LOAD_SQL = f"""
SELECT tweet_id, created_at, text, user_id, user_screen_name, user_lang FROM ({MESSAGES_SQL})
"""

MESSAGE_COUNTS_PER_USER_SQL = f"""
SELECT user_id, user_screen_name, COUNT(*) AS messages FROM ({MESSAGES_SQL}) GROUP BY ALL
"""

MESSAGE_LANGUAGES_SQL = f"SELECT DISTINCT user_lang FROM ({MESSAGES_SQL})"

MESSAGE_NON_ENGLISH_USERS_SQL = f"""
SELECT DISTINCT user_id, user_screen_name FROM ({MESSAGES_SQL}) WHERE user_lang IS NOT NULL AND user_lang <> 'en'
"""

_TOKENS = "unnest(regexp_split_to_array({t}, '[ \\n]'))"

MESSAGE_WORD_COUNT_SQL = f"""
WITH w AS (SELECT {_TOKENS.format(t="text")} AS word FROM ({MESSAGES_SQL}) WHERE text IS NOT NULL)
SELECT word, COUNT(*) AS count FROM w GROUP BY word
"""

MESSAGE_WORDS_BY_LENGTH_SQL = f"""
WITH w AS (SELECT {_TOKENS.format(t="text")} AS word FROM ({MESSAGES_SQL}) WHERE text IS NOT NULL)
SELECT CAST(length(word) AS INTEGER) AS length, word, COUNT(*) AS count FROM w WHERE word <> '' GROUP BY word
"""

MESSAGE_CHAR_COUNT_SQL = f"""
WITH c AS (SELECT unnest(regexp_extract_all(text, '[^ \\n]')) AS character FROM ({MESSAGES_SQL}))
SELECT character, COUNT(*) AS count FROM c GROUP BY character
"""

MESSAGE_TOKEN_STATS_SQL = f"""
SELECT tweet_id,
  CAST(CASE WHEN text IS NOT NULL THEN len(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) END AS INTEGER) AS tokens,
  CAST(length(text) AS INTEGER) AS chars
FROM ({MESSAGES_SQL})
"""


def sent_time(created_at: Column) -> Column:
    """When a message was written, from text such as ``Sun Mar 01 00:01:19 +0000 2026``; the weekday is skipped."""
    return F.try_to_timestamp(F.substring(created_at, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy"))


def message_author_sessions(spark: SparkSession, folder: str, pause_minutes: int = 30) -> DataFrame:
    """Each author's sessions: runs of messages without a pause of more than thirty minutes.

    Redelivered messages count once; messages without an author or a readable
    time are left out. Times are in UTC.
    """
    timed = messages(spark, folder).distinct().withColumn("sent", sent_time(F.col("created_at"))).filter("user_id IS NOT NULL AND sent IS NOT NULL")
    # Times have whole seconds, so a millisecond more includes a pause of exactly that length.
    session = F.session_window("sent", f"{pause_minutes} minutes 1 millisecond")
    found = timed.groupBy("user_id", session).agg(
        F.min("sent").alias("first"), F.max("sent").alias("last"), F.count(F.lit(1)).alias("messages")
    )

    def utc(c: str) -> Column:
        return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(c).cast("timestamp_ntz"))

    return found.select("user_id", utc("first").alias("session_start"), utc("last").alias("session_end"), "messages")


MESSAGE_AUTHOR_SESSIONS_SQL = f"""
WITH loaded AS (SELECT DISTINCT * FROM ({MESSAGE_TABLE_LOAD_SQL})),
timed AS (
    SELECT user_id, try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' AS sent
    FROM loaded
),
marked AS (
    SELECT user_id, sent,
           coalesce(sent > lag(sent) OVER (PARTITION BY user_id ORDER BY sent) + INTERVAL 30 MINUTE, true) AS starts
    FROM timed WHERE user_id IS NOT NULL AND sent IS NOT NULL
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY sent, starts DESC
                                     ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT user_id, min(sent) AS session_start, max(sent) AS session_end, count(*) AS messages
FROM numbered GROUP BY user_id, session
"""


def split_at_spaces(text: str) -> list[str]:
    """Tokens between single spaces and newlines."""
    return text.replace("\n", " ").split(" ")


def fold_token(token: str) -> str:
    """A token in compatible form and folded case, with its letters, marks and numbers only."""
    folded = unicodedata.normalize("NFKC", token).casefold()
    return "".join(c for c in folded if unicodedata.category(c)[0] in "LMN")


def merge_spellings(a: tuple, b: tuple) -> tuple:
    """Two partial results of a term (occurrences, spellings, main spelling and its count) as one."""
    main = min(a[2:], b[2:], key=lambda m: (-m[1], m[0]))
    return a[0] + b[0], a[1] + b[1], *main


def term_spellings(
    texts: DataFrame,
    col: str,
    split: Callable[[str], list[str]] = split_at_spaces,
    fold: Callable[[str], str] = fold_token,
    merge: Callable[[tuple, tuple], tuple] = merge_spellings,
) -> DataFrame:
    """Terms of all texts with the number and the most frequent of their spellings.

    The functions are the caller's: ``split`` gives a text's tokens, ``fold``
    the term of a token (empty for none) and ``merge`` joins two partial
    results. Equal tokens are counted first, so each is folded once.
    """
    found = flat_map(
        texts.select(F.col(col).alias("text")).filter("text IS NOT NULL"),
        lambda rows: pd.DataFrame({"token": rows["text"].map(split).explode().astype(object)}),
        "token string",
    )
    counted = found.filter("token <> ''").groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    folded = map_column(counted, "token", lambda tokens: tokens.map(fold), "string", "term").filter("term <> ''")
    partial = folded.select(
        "term", F.col("uses").alias("occurrences"), F.lit(1).cast("bigint").alias("spellings"),
        F.col("token").alias("main_spelling"), "uses",
    )
    return merge_by_key(partial, ["term"], merge).drop("uses")


def message_term_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of every word in the messages: 'Goal', 'GOAL!!' and '#goal' are three of 'goal'."""
    return term_spellings(messages(spark, folder), "text")


def message_key_terms(spark: SparkSession, folder: str, terms: int = 10) -> DataFrame:
    """The most important terms of each author: used often by the author and by few others.

    A term's score is its uses times the logarithm of how many authors there
    are for each one who uses it. Scores that agree in ten digits are ties and
    go to the term that comes first.
    """
    words = messages(spark, folder).filter("user_id IS NOT NULL").select(
        "user_id", F.explode(unicode_words(F.col("text"))).alias("word")
    )
    counted = words.groupBy("user_id", "word").agg(F.count(F.lit(1)).alias("uses"))
    # Stored, as three branches read it. Case is folded once per author and word.
    uses = materialize(
        counted.groupBy("user_id", casefold(F.col("word")).alias("term")).agg(F.sum("uses").alias("uses")), "term-uses"
    )
    authors = uses.select(F.count_distinct("user_id")).scalar()
    spread = materialize(uses.groupBy("term").agg(F.count(F.lit(1)).alias("authors")), "term-authors")
    scored = uses.join(spread, "term").withColumn("score", F.col("uses") * F.log(authors / F.col("authors")))
    unit = F.pow(F.lit(10.0), F.floor(F.log10("score")) - 9)
    rank = F.when(F.col("score") > 0, F.round(F.col("score") / unit) * unit).otherwise(0.0)
    order = Window.partitionBy("user_id").orderBy(F.desc("rank"), "term")
    return (
        scored.withColumn("rank", rank).withColumn("position", F.row_number().over(order))
        .filter(F.col("position") <= terms).select("user_id", "position", "term", "uses", "score")
    )


def message_feed_import(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Messages from feed files in which they follow each other without line breaks."""
    return parse_messages(read_feed(spark, files), "value")


def json_inventory(texts: DataFrame, col: str) -> DataFrame:
    """Every field of JSON texts at any depth: its ``path``, ``type`` and ``count``.

    No field is declared. Texts are parsed once; then each level of nesting is
    taken apart in turn, and only what is nested deeper is stored for the next one.
    If an object holds a name twice, the last value counts.
    """
    spark = texts.sparkSession
    schema = F.schema_of_variant("value")
    kind = F.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array")
    kind = kind.when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null")
    repeated = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(repeated)
    spark.conf.set(repeated, "true")
    try:
        values, counts = texts.select(F.lit("$").alias("path"), F.try_parse_json(F.col(col)).alias("value")), []
        while True:
            parts = values.withColumnsRenamed({"path": "above", "value": "whole"}).lateralJoin(
                spark.tvf.variant_explode(F.col("whole").outer()))
            step = F.when(F.col("key").isNull(), "[*]").otherwise(F.concat(F.lit("."), "key"))
            typed = parts.select(F.concat("above", step).alias("path"), "value").withColumn(
                "type", kind.otherwise("number"))
            level = materialize(typed.groupBy("path", "type").agg(F.count(F.lit(1)).alias("count")), "fields")
            counts.append(level)
            nested = F.col("type").isin("object", "array")
            if level.filter(nested).isEmpty():
                return reduce(DataFrame.unionByName, counts)
            values = materialize(typed.filter(nested).drop("type"), "nested")
    finally:
        spark.conf.set(repeated, before)


def message_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the messages hold, at any depth, with their types and counts."""
    lines = msg_lines(spark, folder)
    return json_inventory(lines.filter(message_or_null(F.col("line")).isNotNull()), "line")


MESSAGE_FIELD_INVENTORY_SQL = """
WITH found AS (
    SELECT unnest(t.path_types, recursive := true) FROM (
        SELECT list_transform(
            [('$.id'), ('$.created_at'), ('$.text'), ('$.user'), ('$.user.id'), ('$.user.screen_name'), ('$.user.lang')],
            lambda p: {'path': p, 'kind': json_type(line, p)}) AS path_types
        FROM msg_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    ) t
)
SELECT path, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
             WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type, COUNT(*) AS count
FROM found WHERE kind IS NOT NULL GROUP BY ALL
"""

MESSAGE_WATCHLIST_TREND_SQL = f"""
WITH terms(term, topic) AS (VALUES {', '.join(map(str, WATCHLIST))}),
m AS (SELECT row_number() OVER () AS n, CAST(received_at AS DATE) AS day, user_id,
  list_transform(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'), lambda w: lower(upper(w))) AS words FROM ({MESSAGES_SQL})),
hits AS (SELECT DISTINCT n, day, user_id, topic FROM m JOIN terms ON list_contains(words, lower(upper(term))))
SELECT topic, day, COUNT(*) AS messages, COUNT(DISTINCT user_id) AS authors FROM hits GROUP BY ALL
"""

# Exact; the job itself may be 5 % off.
MESSAGE_EXACT_ACTIVE_AUTHORS_SQL = f"""
WITH a AS (SELECT DISTINCT CAST(received_at AS DATE) AS day, user_id FROM ({MESSAGES_SQL}) WHERE user_id IS NOT NULL)
SELECT d.day, s.span_days, COUNT(DISTINCT a.user_id) AS authors
FROM (SELECT DISTINCT day FROM a) d, (VALUES (1), (7), (30)) s(span_days), a
WHERE a.day BETWEEN d.day - s.span_days + 1 AND d.day GROUP BY ALL
"""
