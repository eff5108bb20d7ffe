"""Subscriber jobs over a keyed table and its change feed.

The subscriber table is keyed by ``user_id``. Changes arrive as a feed of
whole-row inserts and partial updates; applying it yields a new snapshot
written as a new table version, leaving the base untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators.keyed import (
    add_column,
    apply_change_feed,
    change_history,
    lookup,
    reject_null_keys,
    write_version,
)
from tabulon.operators.relational import filter_equals
from tabulon.session import fresh_dir, fresh_name
from tabulon.sources.catalog import create_database, create_keyed_table, load_into
from tabulon.sources.files import read_table, read_typed

SUBSCRIBER_SCHEMA = (
    "user_id bigint, user_type string, user_name string, joined_date date, "
    "last_activity date, last_watched string, country string, genre string"
)
SUBSCRIBER_COLUMNS = [
    "user_id", "user_type", "user_name", "joined_date", "last_activity",
    "last_watched", "country", "genre",
]
# Columns a change can set; joined_date is kept from the existing row.
SETTABLE = ["user_type", "user_name", "last_activity", "last_watched", "country", "genre", "trial_end_date"]


def subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscribers")


def updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscriber_updates")


def read_subscriber_file(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Typed rows of a delimited subscriber file with a header; rows without a key rejected.

    Types come from the declared schema; empty fields read as NULL.
    """
    return reject_null_keys(read_typed(spark, path, SUBSCRIBER_SCHEMA, sep=sep, header=True), "user_id")


def bulk_load(spark: SparkSession, path: str, sep: str = "|", table: str | None = None) -> DataFrame:
    """Declare a keyed subscriber table, bulk-load a delimited file into it, read it back.

    The table is created in a database of its own unless ``table`` names an
    existing one.
    """
    if table is None:
        db = fresh_name("subscribers")
        create_database(spark, db, fresh_dir(spark, "subscribers-db"))
        table = f"`{db}`.`subscribers`"
        create_keyed_table(spark, table, SUBSCRIBER_SCHEMA, "user_id")
    load_into(spark, table, read_subscriber_file(spark, path, sep))
    return spark.table(table)


def apply_changes(base: DataFrame, feed: DataFrame) -> DataFrame:
    """The subscriber snapshot after the change feed (see ``apply_change_feed``)."""
    widened = add_column(base.select(*SUBSCRIBER_COLUMNS), "trial_end_date", "date")
    return apply_change_feed(
        widened,
        feed,
        key="user_id",
        columns=SETTABLE,
        order=["changed_at", "change_id"],
    )


def subscriber_apply_changes(spark: SparkSession, folder: str, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Apply the change feed and write the snapshot as a new table version.

    The version is a new table in a database of its own, bucketed by
    ``user_id``, so applying the next feed to it does not shuffle the base.
    The number of buckets follows the size of the base, which Parquet files
    state in their footers. The input tables are never modified.
    """
    base = subscribers(spark, folder)
    buckets = base.count() // rows_per_bucket + 1
    snapshot = apply_changes(base, updates(spark, folder))
    db = fresh_name("subscriber_versions")
    create_database(spark, db, fresh_dir(spark, "subscriber-versions"))
    return write_version(snapshot, f"`{db}`.`subscribers_v1`", "user_id", buckets)


def subscriber_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen columns of the updated snapshot for every key the feed updates.

    Base and feed are cut down to these keys before the feed is applied.
    """
    feed = updates(spark, folder)
    keys = feed.filter(F.col("op") == "update").select("user_id").distinct()
    base = lookup(subscribers(spark, folder), "user_id", keys, SUBSCRIBER_COLUMNS[1:])
    snapshot = apply_changes(base, feed.join(keys, "user_id", "left_semi"))
    return snapshot.select("user_id", "trial_end_date", "genre", "joined_date")


def subscriber_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every subscriber with the time span in which it held."""
    base = add_column(subscribers(spark, folder).select(*SUBSCRIBER_COLUMNS), "trial_end_date", "date")
    return change_history(base, updates(spark, folder), "user_id", SETTABLE, "changed_at", "change_id")


def subscriber_type_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from one subscriber type to another per month, with the number of subscribers who made them.

    Types are compared in lower case and without spaces around them; no type is
    a type of its own. A subscriber's first version is no move.
    """
    versions = subscriber_history(spark, folder).select(
        "user_id", "valid_from", F.struct(F.lower(F.trim("user_type")).alias("name")).alias("type"))
    # The history is grouped by subscriber already, so this needs no further shuffle.
    before = F.lag("type").over(Window.partitionBy("user_id").orderBy(F.col("valid_from").asc_nulls_first()))
    moves = versions.withColumn("before", before).filter(
        F.col("before").isNotNull() & ~F.col("before.name").eqNullSafe(F.col("type.name")))
    per_user = moves.groupBy(
        F.trunc("valid_from", "month").alias("month"), F.col("before.name").alias("from_type"),
        F.col("type.name").alias("to_type"), "user_id",
    ).agg(F.count(F.lit(1)).alias("moves"))
    return per_user.groupBy("month", "from_type", "to_type").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("subscribers"))


def subscribers_of_type(spark: SparkSession, folder: str, user_type: str = "inactive") -> DataFrame:
    """Subscribers of one type, matched exactly."""
    return filter_equals(subscribers(spark, folder), {"user_type": user_type}).select(*SUBSCRIBER_COLUMNS)


def subscriber_paid_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Last activity and genre of paying subscribers."""
    return filter_equals(subscribers(spark, folder), {"user_type": "paid"}).select(
        "user_id", "last_activity", "genre"
    )


# --- the same results as DuckDB SQL over the raw tables, used by the tests ---

SUBSCRIBER_BULK_LOAD_SQL = f"""
SELECT user_id, nullif(user_type, '') AS user_type, nullif(user_name, '') AS user_name, joined_date, last_activity,
       nullif(last_watched, '') AS last_watched, nullif(country, '') AS country, nullif(genre, '') AS genre
FROM subscribers WHERE user_id IS NOT NULL
"""

SUBSCRIBERS_OF_TYPE_SQL = f"SELECT {', '.join(SUBSCRIBER_COLUMNS)} FROM subscribers WHERE user_type = 'inactive'"

SUBSCRIBER_PAID_ACTIVITY_SQL = "SELECT user_id, last_activity, genre FROM subscribers WHERE user_type = 'paid'"


def _apply_changes_sql() -> str:
    feed = (
        "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY changed_at) AS k "
        "FROM subscriber_updates WHERE user_id IS NOT NULL) WHERE k = 1"
    )
    lasts = []
    for c in SETTABLE:
        lasts.append(
            f"l_{c} AS (SELECT user_id, {c} AS v FROM (SELECT user_id, {c}, row_number() OVER "
            f"(PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS r FROM f "
            f"WHERE op = 'insert' OR (op = 'update' AND coalesce(list_contains(set_columns, '{c}'), false))) "
            f"WHERE r = 1)"
        )
    keys = "keys AS (SELECT user_id FROM subscribers UNION SELECT user_id FROM f)"
    cols = []
    joins = []
    for c in SUBSCRIBER_COLUMNS[1:] + ["trial_end_date"]:
        if c in SETTABLE:
            base = "NULL" if c == "trial_end_date" else f"s.{c}"
            cols.append(f"CASE WHEN l_{c}.user_id IS NOT NULL THEN l_{c}.v ELSE {base} END AS {c}")
            joins.append(f"LEFT JOIN l_{c} ON l_{c}.user_id = keys.user_id")
        else:
            cols.append(f"s.{c}")
    return (
        f"WITH f AS ({feed}), {keys}, {', '.join(lasts)} "
        f"SELECT keys.user_id, {', '.join(cols)} FROM keys LEFT JOIN subscribers s ON s.user_id = keys.user_id "
        + " ".join(joins)
    )


SUBSCRIBER_APPLY_CHANGES_SQL = _apply_changes_sql()

SUBSCRIBER_LOOKUP_SQL = f"""
SELECT user_id, trial_end_date, genre, joined_date FROM ({SUBSCRIBER_APPLY_CHANGES_SQL})
WHERE user_id IN (SELECT user_id FROM subscriber_updates WHERE op = 'update')
"""


def _history_sql() -> str:
    later = "(f.changed_at, f.change_id)"
    columns = []
    for c in [*SUBSCRIBER_COLUMNS[1:], "trial_end_date"]:
        if c not in SETTABLE:
            columns.append(f"any_value(s.{c}) AS {c}")
            continue
        sets = f"FILTER (f.op = 'insert' OR (f.op = 'update' AND list_contains(f.set_columns, '{c}')))"
        old = "NULL" if c == "trial_end_date" else f"any_value(s.{c})"
        columns.append(f"CASE WHEN COUNT(f.change_id) {sets} > 0 THEN arg_max([f.{c}], {later}) {sets}[1] ELSE {old} END AS {c}")
    return (
        "WITH v AS (SELECT user_id, NULL::TIMESTAMP AS t FROM subscribers "
        "UNION SELECT user_id, changed_at FROM subscriber_updates WHERE user_id IS NOT NULL), "
        "spans AS (SELECT *, lead(t) OVER (PARTITION BY user_id ORDER BY t NULLS FIRST) AS until FROM v) "
        f"SELECT spans.user_id, t AS valid_from, until AS valid_to, {', '.join(columns)} FROM spans "
        "LEFT JOIN subscribers s ON s.user_id = spans.user_id "
        "LEFT JOIN subscriber_updates f ON f.user_id = spans.user_id AND f.changed_at <= t GROUP BY ALL"
    )


SUBSCRIBER_HISTORY_SQL = _history_sql()

SUBSCRIBER_TYPE_MOVES_SQL = f"""
WITH v AS (SELECT user_id, valid_from, lower(trim(user_type, ' ')) AS to_type FROM ({SUBSCRIBER_HISTORY_SQL})),
m AS (SELECT *, lag(to_type) OVER w AS from_type, row_number() OVER w AS version FROM v
      WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST))
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, from_type, to_type,
       COUNT(*) AS moves, COUNT(DISTINCT user_id) AS subscribers
FROM m WHERE version > 1 AND from_type IS DISTINCT FROM to_type GROUP BY ALL
"""
