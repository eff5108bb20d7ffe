"""Typed warehouse tables declared over raw delimited text.

A raw table holds the files' lines as written (``USING text``, split only at
``\\n``). A view declared over it types the fields on read with strict rules,
so a bad field becomes NULL and the row stays. Loading a file is an append
to the raw table; the view sees it on the next read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabulon.functions.parsing import INTEGER_TEXT
from tabulon.session import fresh_dir, fresh_name
from tabulon.sources.catalog import create_database


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def typed_view_sql(raw: str, line_col: str, sep: str, fields: Sequence[str], types: dict[str, str]) -> str:
    """SELECT list typing delimited fields of ``raw`` by position.

    Splits on every separator keeping empty fields; missing fields are NULL.
    Integer fields must be an optional minus sign and digits that fit.
    """
    parts = f"split({line_col}, {_sql_str(re.escape(sep))}, -1)"
    cols = []
    for i, name in enumerate(fields):
        v = f"get({parts}, {i})"
        t = types.get(name)
        if t in ("int", "bigint"):
            v = f"CASE WHEN {v} RLIKE {_sql_str(INTEGER_TEXT)} THEN try_cast({v} AS {t.upper()}) END"
        cols.append(f"{v} AS `{name}`")
    return f"SELECT {', '.join(cols)} FROM {raw}"


def declare_text_table(
    spark: SparkSession,
    purpose: str,
    sep: str,
    fields: Sequence[str],
    types: dict[str, str],
    location: str | None = None,
) -> tuple[str, str]:
    """Create a database, a raw text table and a typed view over it.

    Returns ``(raw_table, typed_view)`` names. Nothing is loaded yet.
    """
    db = fresh_name(purpose)
    base = location or fresh_dir(spark, purpose)
    create_database(spark, db, base + "/db")
    raw = f"`{db}`.`{purpose}_files`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {raw} (line STRING) USING text "
        f"OPTIONS ('lineSep' '\\n') LOCATION '{base}/files'"
    )
    view = f"`{db}`.`{purpose}`"
    spark.sql(f"CREATE VIEW {view} AS {typed_view_sql(raw, 'line', sep, fields, types)}")
    return raw, view


def load_lines(spark: SparkSession, raw_table: str, lines: DataFrame, col: str = "line") -> None:
    """Append lines to a raw text table."""
    lines.select(col).write.insertInto(raw_table, overwrite=False)
