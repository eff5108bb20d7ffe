"""Text and list functions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the classic tokenizers define it: space, tab, newline,
# carriage return and form feed.
WHITESPACE_RUN = r"[^ \t\n\r\f]+"
# A word for keyword tracking: a maximal run of Unicode letters and digits.
UNICODE_WORD = r"[\p{L}\p{N}]+"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: str | Column, sep: str, index: int | None = None) -> Column:
    """Split on a literal separator, keeping empty fields.

    With ``index`` the 0-based field is returned, NULL when the line is too
    short.
    """
    parts = F.split(_c(c), re.escape(sep), -1)
    return parts if index is None else F.get(parts, index)


def whitespace_tokens(c: str | Column) -> Column:
    """Maximal runs of non-whitespace characters; never an empty token."""
    return F.regexp_extract_all(_c(c), F.lit(WHITESPACE_RUN), 0)


def single_space_tokens(c: str | Column) -> Column:
    """Split at every newline, then every single space; empty tokens kept.

    Splitting once on either character gives the same tokens in the same
    order as the two-level split.
    """
    return F.split(_c(c), "[ \n]", -1)


def unicode_words(c: str | Column) -> Column:
    """Maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(_c(c), F.lit(UNICODE_WORD), 0)


def casefold(c: str | Column) -> Column:
    """Caseless form for matching: upper then lower case.

    This follows Unicode full case folding for the cases that matter in
    practice: the long s and sharp s fold to ``s`` and ``ss``. The optimiser
    would cut ``lower(upper(x))`` to ``lower(x)``, hence the step between them.
    """
    return F.lower(F.concat(F.upper(_c(c)), F.lit("")))


def code_points(c: str | Column) -> Column:
    """The characters of a string, one array element per code point."""
    return F.regexp_extract_all(_c(c), F.lit(r"(?s)(.)"), 1)


def text_length(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.length(_c(c))


def join_values(cols: list[str | Column] | str | Column, sep: str) -> Column:
    """Join values, or the elements of one array column, with no trailing separator."""
    if isinstance(cols, (list, tuple)):
        return F.concat_ws(sep, *[_c(x) for x in cols])
    return F.array_join(_c(cols), sep)


def pair_key(a: str | Column, b: str | Column) -> Column:
    """Order-free key of a pair: the smaller value first."""
    a, b = _c(a), _c(b)
    return F.struct(F.least(a, b).alias("first"), F.greatest(a, b).alias("second"))


def remove_text(c: str | Column, s: str) -> Column:
    """Delete every occurrence of a substring."""
    return F.replace(_c(c), F.lit(s), F.lit(""))


def common_items(a: str | Column, b: str | Column) -> Column:
    """Items present in both lists, de-duplicated, in the first list's order."""
    return F.array_intersect(_c(a), _c(b))


def json_field(c: str | Column, path: str, dtype: str = "string") -> Column:
    """One field of JSON text by path, converted leniently to ``dtype``."""
    v = F.get_json_object(_c(c), path)
    return v if dtype == "string" else v.try_cast(dtype)


def iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else gives NULL."""
    c = _c(c)
    return F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))
