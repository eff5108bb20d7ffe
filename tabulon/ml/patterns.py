"""Items that often occur together, found with frequent-pattern trees."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sets(rows: DataFrame, group: str, item: str, least: int = 2) -> DataFrame:
    """Every set of one or more items that at least ``least`` groups hold: ``items`` in text order, and ``groups``.

    Repeated rows count once; rows without a group or an item don't count.
    Each task grows the trees of its own share of the items, so no task holds
    all groups. The result can be exponential in the items that ``least``
    groups share: raise it where groups hold much the same items.
    """
    held = rows.filter(F.col(group).isNotNull() & F.col(item).isNotNull()).groupBy(group).agg(
        F.collect_set(item).alias("items")).select("items")
    groups = held.count()
    # Half a group less than wanted, so that rounding the share never asks for one more.
    share = min(1.0, max(0, least - 0.5) / max(groups, 1))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(held).freqItemsets
    return found.filter(F.col("freq") >= least).select(F.array_sort("items").alias("items"), F.col("freq").alias("groups"))
