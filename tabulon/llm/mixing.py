"""Mix sources to target weights, cutting each source at its exact word budget.

Every document gets a hash-random key. Documents are range-sorted by source and
key, so a source of any size spreads over many tasks; sums per range partition
give each partition its offset, and a running sum inside a partition gives each
document its place in its source. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII whitespace; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, ceiling: float) -> DataFrame:
    """Target words per source: (source, source_size) plus ``target``.

    Weights repeat over the sources in order. A source's target stops at
    ``ceiling`` times its size, and what it can't take is shared by the others
    by weight. In order of size per weight, the sources that stop come first;
    the first source whose limit is not reached sets the level for the rest.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy("source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(ceiling)))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        weighed.withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_stopped", F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.col("_total") - F.col("_stopped")) / F.col("_open"))
    )
    within = F.col("_limit") >= F.col("_level") * F.col("_weight")
    first = F.min(F.when(within, F.struct(F.col("_limit") / F.col("_weight"), "source", "_level"))).over(everything)
    # When every source stops, no level is found and all targets are limits.
    return levels.withColumn("_common", first["_level"]).select(
        "source",
        "source_size",
        F.least(F.col("_limit"), F.coalesce(F.col("_common") * F.col("_weight"), F.col("_limit"))).alias("target"),
    )


def _shares(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float], share: float, ceiling: float
) -> DataFrame:
    """What the mix takes of each document: ``passes`` times its whole text, and ``rest`` words in the last pass."""
    ids = F.col(f"`{id_col}`")
    sized = materialize(
        docs.select(ids.alias("id"), source_key(source_col).alias("source"), word_count(F.col(f"`{text_col}`")).alias("size")),
        "mix-sizes",
    )
    ranged = materialize(
        sized.orderBy("source", F.xxhash64("id"), "id", "size").withColumn("row", F.monotonically_increasing_id()),
        "mix-order",
    ).withColumn("part", F.shiftright("row", 33))
    parts = ranged.groupBy("source", "part").agg(F.sum("size").alias("words"))
    preceding = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "source", "part", F.coalesce(F.sum("words").over(preceding), F.lit(0)).alias("offset")
    )
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, ceiling
    )
    # One row per source and range partition: small next to the documents.
    plan = materialize(offsets.join(targets, "source"), "mix-plan")
    inside = Window.partitionBy("source", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        plan, ["source", "part"]
    )
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    rest = budget - F.col("passes") * F.col("source_size") - F.col("offset") - F.col("inside")
    return placed.withColumn("passes", passes).withColumn("rest", F.greatest(F.lit(0), F.least(F.col("size"), rest)))


def source_key(source_col: str) -> Column:
    """A source by name; a missing one is a source of its own and comes last."""
    name = F.col(f"`{source_col}`")
    return F.struct(name.isNull().alias("missing"), F.coalesce(name.cast("string"), F.lit("")).alias("name"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    ceiling: float = 2.0,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns id, size (words), source_size, target (its source's, in words) and
    taken. A source whose target exceeds its size is repeated: whole passes
    first, then a last pass cut at the exact budget, so one document per source
    may be taken in part. NULL sources form one source, sorted last; NULL and
    empty texts have size 0 and nothing is taken of them. An empty table gives
    an empty result. Reruns agree, as keys depend on ids only.
    """
    taken = F.col("passes") * F.col("size") + F.col("rest")
    return _shares(docs, id_col, text_col, source_col, weights, share, ceiling).select(
        F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("bigint").alias("taken")
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    pattern = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), n.cast("string"), F.lit("}+"))
    return F.regexp_substr(text, pattern)


def take_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    ceiling: float = 2.0,
) -> DataFrame:
    """The mixed corpus: each document once per pass that takes it, same columns.

    Takes the words that ``mix_sources`` gives for the same arguments. One row
    per source says how often all of it is taken and at which document its last
    pass ends, so texts stay where they are. Ids must be unique; other columns
    may have any name. The document in which a source's budget ends is cut there.
    Documents without a word go, and an empty table gives an empty result.
    """
    shares = _shares(docs, id_col, text_col, source_col, weights, share, ceiling)
    place = F.struct(F.xxhash64("id").alias("key"), F.col("id").alias("id"))
    last = F.max(F.when(F.col("rest") > 0, F.struct(place.alias("place"), "rest", "size")))
    cuts = materialize(
        shares.groupBy("source").agg(F.first("passes").alias("passes"), last.alias("last")), "mix-cuts"
    ).withColumnRenamed("source", "from")
    text, ids = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    rows = docs.filter(F.regexp_like(text, F.lit(WORD))).select(
        F.struct("*").alias("document"), source_key(source_col).alias("source"),
        F.struct(F.xxhash64(ids).alias("key"), ids.alias("id")).alias("place"),
    )
    end = F.col("last.place")
    times = F.col("passes") + F.coalesce((F.col("place") <= end).cast("int"), F.lit(0))
    taken = rows.join(cuts, F.col("source") == F.col("from")).filter(times > 0).withColumn(
        "turn", F.explode(F.sequence(F.lit(1).cast("bigint"), times)))
    ends = (F.col("turn") > F.col("passes")) & (F.col("place") == end) & (F.col("last.rest") < F.col("last.size"))
    whole = F.col("document")[text_col]
    cut = F.when(ends, first_words(whole, F.col("last.rest"))).otherwise(whole)
    return taken.select(*[(cut if c == text_col else F.col("document")[c]).alias(c) for c in docs.columns])
