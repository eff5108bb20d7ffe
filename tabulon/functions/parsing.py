"""Strict text-to-number conversion.

Spark's ``try_cast`` is lenient in ways raw files punish: it trims blanks
(``' 300'`` becomes 300), accepts a plus sign, and for doubles takes Java
suffixes such as ``'1.5d'``. The loaders in this library need exact rules, so
each conversion first checks the text against a regular expression and only
then casts. Both steps are JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed only by ASCII digits.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# Optional sign, digits, optional fraction: '12', '-3.5', '4.', '+0.25'.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]*)?\z"
# As DECIMAL_TEXT, also allowing a leading-dot fraction such as '.5'.
LOOSE_DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_null(c: str | Column) -> Column:
    """32-bit integer when the text is ``-?digits`` and fits, else NULL."""
    c = _c(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def long_or_null(c: str | Column) -> Column:
    """64-bit integer when the text is ``-?digits`` and fits, else NULL."""
    c = _c(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decimal_or_null(c: str | Column) -> Column:
    """Double when the text is a plain decimal number, with no blanks."""
    c = _c(c)
    return F.when(c.rlike(LOOSE_DECIMAL_TEXT), c.try_cast("double"))


def trimmed_decimal_or_null(c: str | Column) -> Column:
    """Double after trimming spaces; ``'NA'``, ``''`` and ``'1,5'`` give NULL."""
    return decimal_or_null(F.trim(_c(c)))


def trimmed_int_or_null(c: str | Column) -> Column:
    """Integer after trimming spaces."""
    return long_or_null(F.trim(_c(c)))
