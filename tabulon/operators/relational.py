"""Relational operators: projections, filters, joins, aggregates, sorts.

Each operator is a plain function from DataFrames to a DataFrame. They add
only built-in expressions to the logical plan, so Catalyst keeps its freedom
to push filters into scans, prune columns and choose join strategies.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions import decimal_or_null, long_or_null, whitespace_tokens
from tabulon.session import materialize

ColLike = str | Column


def _c(c: ColLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- projections and filters -------------------------------------------------


def project(df: DataFrame, cols: Sequence[ColLike] | None = None) -> DataFrame:
    """Keep the listed columns, or all of them."""
    return df if not cols else df.select(*[_c(c) for c in cols])


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names may hold spaces or hyphens."""
    return df.withColumnsRenamed(mapping)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert text columns to numbers; text that is not a number gives NULL."""
    exprs = {}
    for name, t in types.items():
        if t in ("double", "float"):
            exprs[name] = decimal_or_null(F.trim(F.col(name))).cast(t)
        else:
            exprs[name] = F.col(name).try_cast(t)
    return df.withColumns(exprs)


def derive(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add computed columns."""
    return df.withColumns(exprs)


def filter_equals(df: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Equality with literals; several conditions are ANDed."""
    cond = F.lit(True)
    for name, value in conditions.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def filter_range(
    df: DataFrame,
    expr: ColLike,
    lo: object = None,
    hi: object = None,
    inclusive: tuple[bool, bool] = (True, False),
) -> DataFrame:
    """Bounds on a column or an arithmetic expression; NULL fails."""
    e = _c(expr)
    cond = e.isNotNull()
    if lo is not None:
        cond = cond & ((e >= lo) if inclusive[0] else (e > lo))
    if hi is not None:
        cond = cond & ((e <= hi) if inclusive[1] else (e < hi))
    return df.filter(cond)


def filter_like(df: DataFrame, col: ColLike, pattern: str) -> DataFrame:
    """Case-sensitive SQL LIKE."""
    return df.filter(_c(col).like(pattern))


def filter_in(df: DataFrame, col: ColLike, values: Iterable[object]) -> DataFrame:
    """Membership in a literal list."""
    return df.filter(_c(col).isin(list(values)))


def filter_columns_equal(df: DataFrame, a: ColLike, b: ColLike) -> DataFrame:
    """Rows where two columns agree; NULL never agrees."""
    return df.filter(_c(a) == _c(b))


def drop_sentinel(df: DataFrame, col: ColLike, token: str = "NULL") -> DataFrame:
    """Drop rows whose value is a textual missing-value marker."""
    c = _c(col)
    return df.filter(c.isNull() | (c != F.lit(token)))


def drop_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any (or the listed) column."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def filter_multiple(df: DataFrame, col: ColLike, n: int = 2) -> DataFrame:
    """Keep values divisible by n."""
    return df.filter(F.pmod(_c(col), F.lit(n)) == 0)


def expand_range(df: DataFrame, col: ColLike, name: str = "r") -> DataFrame:
    """One row per integer 0..x-1 of column x; none when x <= 0."""
    x = _c(col).cast("int")
    # Guarded: an unguarded sequence(0, -1) would count down instead.
    return df.select("*", F.explode(F.when(x > 0, F.sequence(F.lit(0), x - 1))).alias(name))


# --- joins -------------------------------------------------------------------


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]] | str,
    suffix: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Many-to-many equi-join; NULL keys never match.

    Columns present on both sides get the suffixes, so a table can be joined
    to another slice of itself.
    """
    pairs = [(on, on)] if isinstance(on, str) else list(on)
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for a, b in pairs:
        term = F.col(f"l.`{a}`") == F.col(f"r.`{b}`")
        cond = term if cond is None else cond & term
    common = set(left.columns) & set(right.columns)
    out = [
        F.col(f"l.`{c}`").alias(c + suffix[0] if c in common else c) for c in left.columns
    ] + [F.col(f"r.`{c}`").alias(c + suffix[1] if c in common else c) for c in right.columns]
    return l.join(r, cond, "inner").select(*out)


def rows_at_max(df: DataFrame, col: ColLike) -> DataFrame:
    """All rows whose value equals the column's maximum, ties included.

    The maximum is an uncorrelated scalar subquery: one aggregate job whose
    single value is compared in a plain filter, so no join is planned.
    """
    c = _c(col)
    return df.filter(c == df.select(F.max(c)).scalar())


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their counts.

    At most ``1 / share`` keys can qualify, so the result is small by
    construction and safe to broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("_n") > total * F.lit(share)).select(key)


def salted_join(left: DataFrame, right: DataFrame, key: str, buckets: int = 32,
                share: float = 0.01) -> DataFrame:
    """Inner equi-join on ``key`` that splits hot keys across tasks.

    A key with more than ``share`` of one side's rows would send them all to
    one task. On the side where it is hot, its rows are spread over
    ``buckets`` salt values by a hash of the row; on the other side its rows
    are copied once per salt. Keys hot on the left are salted there; keys hot
    only on the right are salted on the right. Every other key joins as usual
    with salt 0, so the extra shuffle volume is ``buckets`` times the copied
    slices alone. The hot-key list is bounded by ``2 / share`` and broadcast.
    """
    hot_left = hot_keys(left, key, share)
    hot_right = hot_keys(right, key, share).join(hot_left, key, "left_anti")
    hot = F.broadcast(
        hot_left.withColumn("_side", F.lit("L")).unionByName(hot_right.withColumn("_side", F.lit("R")))
    )
    every = F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>")
    zero = F.array(F.lit(0).cast("bigint"))

    def salted(df: DataFrame, mine: str) -> DataFrame:
        spread = F.array(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)))
        salts = (
            F.when(F.col("_side") == mine, spread)
            .when(F.col("_side").isNotNull(), every)
            .otherwise(zero)
        )
        return df.join(hot, key, "left").select(*df.columns, F.explode(salts).alias("_salt"))

    return salted(left, "L").join(salted(right, "R"), [key, "_salt"]).drop("_salt")


def broadcast_join(
    left: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner", most: int = 100_000
) -> DataFrame:
    """Equi-join with the small side sent to every task, if it has at most ``most`` rows.

    Its rows are counted first, and no further than that. A larger side is
    joined as Spark chooses, by a shuffle where need be; the result is the same.
    """
    if small.limit(most + 1).count() > most:
        return left.join(small, on, how)
    return left.join(F.broadcast(small), on, how)


# --- aggregations ------------------------------------------------------------


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Row count, optionally filtered."""
    src = df if where is None else df.filter(where)
    return src.agg(F.count(F.lit(1)).alias("count"))


def sum_by(df: DataFrame, keys: Sequence[str], col: ColLike, name: str = "total") -> DataFrame:
    """Grouped sum; a group of only NULLs gives NULL, a zero total is kept."""
    return df.groupBy(*keys).agg(F.sum(_c(col)).alias(name))


def sum_by_where(
    df: DataFrame, where: Column, keys: Sequence[str], col: ColLike, name: str = "total"
) -> DataFrame:
    """Filter first, then sum; groups without a matching row are absent."""
    return sum_by(df.filter(where), keys, col, name)


def max_by_group(df: DataFrame, keys: Sequence[str], col: ColLike, name: str = "max") -> DataFrame:
    """Grouped maximum."""
    return df.groupBy(*keys).agg(F.max(_c(col)).alias(name))


def global_max(df: DataFrame, col: ColLike, name: str = "max") -> DataFrame:
    """Whole-table maximum; strings compare as text."""
    return df.agg(F.max(_c(col)).alias(name))


def global_avg(df: DataFrame, col: ColLike, name: str = "avg") -> DataFrame:
    """Whole-table mean of a text column; values that are not numbers are ignored."""
    return df.agg(F.avg(decimal_or_null(_c(col))).alias(name))


def global_sum(df: DataFrame, col: ColLike, name: str = "sum") -> DataFrame:
    """Whole-table sum."""
    return df.agg(F.sum(_c(col)).alias(name))


def collect_by(df: DataFrame, keys: Sequence[str], col: ColLike, name: str = "values") -> DataFrame:
    """All non-NULL values per key, duplicates kept, sorted ascending.

    Values are counted per key first, so the shuffle carries each distinct
    value of a key once per task however often it repeats; the list is then
    rebuilt from the counts. A key whose values are all NULL gets an empty
    list.
    """
    v = _c(col).alias("_v")
    counted = df.groupBy(*keys, v).agg(F.count(F.lit(1)).alias("_n"))
    runs = F.when(F.col("_v").isNotNull(), F.array_repeat(F.col("_v"), F.col("_n").cast("int")))
    return counted.groupBy(*keys).agg(F.sort_array(F.flatten(F.collect_list(runs))).alias(name))


def distinct_values(df: DataFrame, expr: ColLike, name: str = "value") -> DataFrame:
    """Distinct results of an expression."""
    return df.select(_c(expr).alias(name)).distinct()


def drop_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row de-duplication; NULL equals NULL."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def count_by(df: DataFrame, cols: Sequence[str] | None = None, name: str = "occurrences") -> DataFrame:
    """Multiplicity of each distinct row, or of chosen columns."""
    keys = list(cols) if cols else df.columns
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def crosstab(df: DataFrame, row: str, col: str, name: str = "count") -> DataFrame:
    """Contingency counts in long form over the full grid, zeros included.

    NULL labels become the text ``'null'``. The labels of the side with fewer
    distinct values are gathered by one aggregate into an array that Spark
    evaluates once as a scalar subquery; each label of the other side then
    expands over that array. The grid is the output itself, so the work
    grows with the output, never beyond it, and the shipped array is the
    smaller label set.
    """
    labelled = df.select(
        F.coalesce(F.col(row).cast("string"), F.lit("null")).alias(row),
        F.coalesce(F.col(col).cast("string"), F.lit("null")).alias(col),
    )
    # Stored, since the labels, their numbers and the cells are all read from it.
    counts = materialize(labelled.groupBy(row, col).agg(F.count(F.lit(1)).alias(name)), "crosstab")
    sizes = counts.agg(F.count_distinct(row).alias("r"), F.count_distinct(col).alias("c")).first()
    small, large = (row, col) if sizes["r"] <= sizes["c"] else (col, row)
    small_labels = counts.select(F.collect_set(small)).scalar()
    grid = counts.select(large).distinct().select(large, F.explode(small_labels).alias(small))
    return grid.join(counts, [row, col], "left").select(
        row, col, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def describe(df: DataFrame, col: ColLike) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum.

    The count is of non-NULL values; mean and deviation use the values that
    read as numbers; minimum and maximum follow the column's own type.
    """
    c = _c(col)
    is_text = df.select(c).schema.fields[0].dataType.typeName() == "string"
    num = decimal_or_null(c) if is_text else c.cast("double")
    return df.agg(
        F.count(c).alias("count"),
        F.avg(num).alias("mean"),
        F.stddev_samp(num).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def facet_counts(df: DataFrame, fields: Sequence[str], where: Column | None = None) -> DataFrame:
    """Value counts of several fields over the matching rows.

    Values are compared as text; NULL is kept as a value.
    """
    src = df if where is None else df.filter(where)
    long = src.select(
        *[F.col(f).cast("string").alias(f) for f in fields]
    ).unpivot([], list(fields), "field", "value")
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))


def parity_count(df: DataFrame, col: ColLike) -> DataFrame:
    """Count even and odd integer tokens.

    Tokens are maximal runs of non-whitespace; a token counts when it is an
    optional minus sign and digits that fit 64 bits.
    """
    tokens = df.select(F.explode(whitespace_tokens(_c(col))).alias("t"))
    nums = tokens.select(long_or_null("t").alias("n")).filter(F.col("n").isNotNull())
    return nums.groupBy(
        F.when(F.pmod("n", F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd")).alias("parity")
    ).agg(F.count(F.lit(1)).alias("count"))


# --- sorts and limits --------------------------------------------------------


def sort_rows(df: DataFrame, keys: Sequence[ColLike]) -> DataFrame:
    """Total order by the given keys (range partitioning plus external sort)."""
    return df.orderBy(*[_c(k) for k in keys])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first k rows in the given order, with a 1-based rank.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of k rows per partition, so the input is never fully sorted.
    """
    head_rows = df.orderBy(*order).limit(k)
    if rank is None:
        return head_rows
    return head_rows.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def bottom_k(df: DataFrame, col: str, k: int, tiebreak: Sequence[str] = (), rank: str | None = "rank") -> DataFrame:
    """The k smallest rows, NULLs first."""
    order = [F.col(col).asc_nulls_first()] + [F.col(t).asc() for t in tiebreak]
    return top_k(df, order, k, rank)


def largest_k(df: DataFrame, col: str, k: int, tiebreak: Sequence[str] = (), rank: str | None = "rank") -> DataFrame:
    """The k largest rows, NULLs last."""
    order = [F.col(col).desc_nulls_last()] + [F.col(t).asc() for t in tiebreak]
    return top_k(df, order, k, rank)


def head(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """First n rows, in an order if given."""
    return (df.orderBy(*order) if order else df).limit(n)


def nth_row(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The n-th row (1-based) in an order; empty when there are fewer rows."""
    return df.orderBy(*order).offset(n - 1).limit(1)


def with_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", dtype: str = "bigint"
) -> DataFrame:
    """Total sort with a 1-based position column, computed in parallel.

    A global ``row_number()`` window would move every row into one task. This
    sorts with range partitioning, tags each row with its partition and its
    index inside the partition, and writes the tagged rows as Parquet to the
    shared checkpoint folder, so the numbering survives lost executors.
    Per-partition row counts (one row per partition, read from the tag
    column alone) give each partition its offset.

    Rows equal on ``order`` are interchangeable, so a per-row tiebreak is
    added to the sort key: a value repeated in a third of all rows is then
    split across range partitions instead of landing in one task.
    """
    tie = F.monotonically_increasing_id().alias("_tie")
    tagged = materialize(
        df.select("*", tie).orderBy(*order, F.col("_tie"))
        .drop("_tie")
        .withColumn("_mid", F.monotonically_increasing_id()),
        "positions",
    )
    pid = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    pos = (F.col("_off") + local + 1).cast(dtype).alias(name)
    # One offset row per partition: its size is bounded by the partition count.
    joined = tagged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return joined.select(pos, *[F.col(f"`{c}`") for c in df.columns])


def stable_sort(df: DataFrame, keys: Sequence[ColLike], position: ColLike) -> DataFrame:
    """Ascending sort in which ties keep their input order."""
    return df.orderBy(*[_c(k) for k in keys], _c(position))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional bag union; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out
