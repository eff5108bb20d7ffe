"""Scalar column functions.

Every function here takes and returns ``pyspark.sql.Column`` objects built
only from Spark's built-in expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.parsing import (
    decimal_or_null,
    int_or_null,
    long_or_null,
    trimmed_decimal_or_null,
    trimmed_int_or_null,
)
from tabulon.functions.text import (
    casefold,
    code_points,
    common_items,
    iso_date,
    join_values,
    json_field,
    pair_key,
    remove_text,
    single_space_tokens,
    split_fields,
    text_length,
    unicode_words,
    whitespace_tokens,
)

__all__ = [
    "casefold",
    "code_points",
    "common_items",
    "decimal_or_null",
    "int_or_null",
    "iso_date",
    "join_values",
    "json_field",
    "long_or_null",
    "pair_key",
    "remove_text",
    "single_space_tokens",
    "split_fields",
    "text_length",
    "trimmed_decimal_or_null",
    "trimmed_int_or_null",
    "unicode_words",
    "whitespace_tokens",
    "col_of",
]


def col_of(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c
