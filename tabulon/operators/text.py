"""Word and character statistics over text columns.

All counts are ``explode`` followed by ``groupBy().count()``: Spark runs a
partial aggregate in every task before the shuffle, so the shuffle carries
at most one row per distinct token per task, never the raw tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions import (
    code_points,
    long_or_null,
    single_space_tokens,
    whitespace_tokens,
)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(df: DataFrame, col: str | Column, lower: bool = False, keep_empty: bool = True,
           keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: split at newlines and single spaces.

    Case and punctuation are kept unless ``lower``; empty tokens (from
    doubled, leading or trailing spaces) are kept unless ``keep_empty`` is
    off. ``keys`` are carried along with each token.
    """
    text = _c(col)
    if lower:
        text = F.lower(text)
    out = df.select(*keys, F.explode(single_space_tokens(text)).alias("word"))
    return out if keep_empty else out.filter(F.col("word") != "")


def word_count(df: DataFrame, col: str | Column, lower: bool = False, keep_empty: bool = True,
               keys: tuple[str, ...] = ()) -> DataFrame:
    """Count every token; NULL text contributes nothing.

    With ``lower`` the tokens are counted as written first and only the
    distinct tokens are lower-cased and merged. Case mapping never creates
    or removes a space or newline, so this equals lower-casing the texts
    before splitting, while the costly Unicode mapping runs once per
    distinct word instead of once per character of input.
    """
    counted = (
        tokens(df, col, False, keep_empty, keys)
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    if not lower:
        return counted
    return counted.groupBy(*keys, F.lower("word").alias("word")).agg(
        F.sum("count").cast("bigint").alias("count")
    )


def word_lengths(df: DataFrame, col: str | Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Long form of words by length: ``length, word, count``.

    Empty tokens are dropped. This is the scalable form: a list per length
    would gather a large share of all words into one row.
    """
    counted = word_count(df, col, keep_empty=False, keys=keys)
    return counted.select(*keys, F.length("word").alias("length"), "word", "count")


def words_by_length(df: DataFrame, col: str | Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Lists of the words of each length, duplicates kept, sorted.

    Built from the long form: each distinct word is repeated by its count, so
    the shuffle carries distinct words only.
    """
    long = word_lengths(df, col, keys)
    return long.groupBy(*keys, "length").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("word", F.col("count").cast("int"))))).alias("words")
    )


def char_count(df: DataFrame, col: str | Column) -> DataFrame:
    """Frequency of every character in the words of a text.

    Words are the non-empty tokens of ``tokens``, so spaces and newlines
    never count; every other code point, tabs included, does. Words are
    counted first, so only distinct words are taken apart into characters,
    each weighted by its count.
    """
    words = word_count(df, col, keep_empty=False)
    return (
        words.select(F.explode(code_points("word")).alias("character"), "count")
        .groupBy("character")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def token_stats(df: DataFrame, col: str | Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Whitespace-token count and code-point length of each text; NULL for NULL."""
    text = _c(col)
    return df.select(
        *keys,
        F.when(text.isNotNull(), F.size(whitespace_tokens(text))).cast("int").alias("tokens"),
        F.length(text).cast("int").alias("chars"),
    )


def integer_tokens(df: DataFrame, col: str | Column) -> DataFrame:
    """Every whitespace token that is an optional minus sign and digits fitting 64 bits."""
    toks = df.select(F.explode(whitespace_tokens(_c(col))).alias("t"))
    return toks.select(long_or_null("t").alias("value")).filter(F.col("value").isNotNull())


def sort_integer_tokens(df: DataFrame, col: str | Column) -> DataFrame:
    """Integer tokens sorted numerically, duplicates kept."""
    return integer_tokens(df, col).orderBy("value")


def letters_of(df: DataFrame, col: str | Column) -> DataFrame:
    """One row per code point of a column."""
    return df.select(F.explode(code_points(_c(col))).alias("character"))
