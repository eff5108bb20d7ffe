"""Suggestions from what similar groups hold, by matrix factorisation."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.relational import with_position
from tabulon.session import materialize


def suggest_items(rows: DataFrame, group: str, item: str, count: int = 5, rank: int = 16) -> DataFrame:
    """The ``count`` best items for every group among those it doesn't hold: group, position (from 1), item, score.

    Repeated rows count once; rows without a group or an item don't count. A
    group gets fewer items only if there are no more. Every group is compared
    with every item, in blocks of factors.
    """
    held = materialize(
        rows.select(F.col(group).alias("group"), F.col(item).alias("item")).dropna().distinct(), "held-items")
    groups = with_position(held.select("group").distinct(), [F.col("group")], "group_id", "int")
    items = with_position(held.select("item").distinct(), [F.col("item")], "item_id", "int")
    links = materialize(
        held.join(groups, "group").join(items, "item").select("group_id", "item_id", F.lit(1.0).alias("held")), "links")
    named = [F.col("group").alias(group), "position", F.col("item").alias(item), "score"]
    # The list for a group must be longer than what it holds, so groups that hold about equally many are served together.
    sizes = materialize(links.groupBy("group_id").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size")), "sizes")
    steps = sorted(r["size"] for r in sizes.select("size").distinct().collect())
    if not steps:
        return held.select("group", F.lit(0).alias("position"), "item", F.lit(0.0).alias("score")).select(*named)
    model = ALS(userCol="group_id", itemCol="item_id", ratingCol="held", implicitPrefs=True, rank=rank, seed=7).fit(links)
    found = reduce(DataFrame.union, [
        model.recommendForUserSubset(sizes.filter(F.col("size") == step), count + 2**step) for step in steps])
    others = found.select("group_id", F.inline("recommendations")).join(links, ["group_id", "item_id"], "left_anti")
    best = Window.partitionBy("group_id").orderBy(F.desc("rating"), "item_id")
    ranked = others.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= count)
    return ranked.withColumn("score", F.col("rating").cast("double")).join(groups, "group_id").join(
        items, "item_id").select(*named)
