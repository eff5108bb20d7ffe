"""Mutual friends over adjacency lists.

For each linked pair {u, v} the answer is F(u) ∩ F(v), where F(x) is the set
x lists. Shipping both whole lists to every pair costs the sum of squared
degrees and stalls on hub users. Instead, each pair expands only the list of
its endpoint with the shorter list (the degree ordering used for triangle
listing by Suri and Vassilvitskii, WWW 2011), and each candidate is checked
against the other endpoint's list by an equi-join on ``(user, friend)``.
That key is unique per link, so the check never concentrates on a hub.
Pairs that share nobody come back through a left join with an empty list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.relational import salted_join
from tabulon.session import fresh_dir, materialize, remove_dir
from tabulon.sources.files import parse_adjacency


def friend_links(adjacency: DataFrame) -> DataFrame:
    """``user, friend`` rows: the union of a user's lines, minus itself."""
    return (
        adjacency.select(F.col("id").alias("user"), F.explode("friends").alias("friend"))
        .filter(F.col("user") != F.col("friend"))
        .distinct()
    )


def mutual_friends(adjacency: DataFrame) -> DataFrame:
    """``user_a < user_b`` for every linked pair, with ``mutual`` sorted ascending.

    ``adjacency`` has ``id`` and ``friends``, an array of ids; several lines of
    one user are merged. ``mutual`` is empty when only one side lists the
    other.
    """
    # The link list feeds four branches below. It is written once to the
    # shared checkpoint folder, so the text is parsed once and a lost
    # executor re-reads the links instead of re-parsing every line.
    links = materialize(friend_links(adjacency), "friend-links")
    # Stored as well: rows of a user with very many links can then be split in the joins.
    degree = materialize(links.groupBy("user").agg(F.count(F.lit(1)).alias("deg")), "friend-counts")

    # Links are distinct, so a pair listed from both sides appears twice.
    pairs = links.groupBy(
        F.least("user", "friend").alias("user_a"), F.greatest("user", "friend").alias("user_b")
    ).agg((F.count(F.lit(1)) == 2).alias("both"))

    # Only pairs that list each other can share friends; a one-sided pair
    # stays empty. Each two-sided pair expands the endpoint with fewer
    # listed friends (ties: the smaller id).
    da = degree.select(F.col("user").alias("user_a"), F.col("deg").alias("deg_a"))
    db = degree.select(F.col("user").alias("user_b"), F.col("deg").alias("deg_b"))
    ranked = pairs.filter("both").join(da, "user_a").join(db, "user_b")
    a_small = F.col("deg_a") <= F.col("deg_b")
    oriented = ranked.select(
        "user_a",
        "user_b",
        F.when(a_small, F.col("user_a")).otherwise(F.col("user_b")).alias("small"),
        F.when(a_small, F.col("user_b")).otherwise(F.col("user_a")).alias("other"),
    )

    candidates = oriented.join(
        links.select(F.col("user").alias("small"), F.col("friend").alias("w")), "small"
    )
    confirmed = candidates.join(
        links.select(F.col("user").alias("other"), F.col("friend").alias("w")),
        ["other", "w"],
        "left_semi",
    )
    mutual = confirmed.groupBy("user_a", "user_b").agg(F.sort_array(F.collect_list("w")).alias("mutual"))
    return pairs.join(mutual, ["user_a", "user_b"], "left").select(
        "user_a",
        "user_b",
        F.coalesce("mutual", F.array().cast(mutual.schema["mutual"].dataType)).alias("mutual"),
    )


def mutual_friends_from_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Parse ``id<TAB>f1,f2`` lines and compute mutual friends."""
    return mutual_friends(parse_adjacency(lines, col))


def mutual_friends_compact(lines: DataFrame, col: str = "value") -> DataFrame:
    """The same over ``A BCD`` lines where every character is one user.

    Lines are split at spaces; those without one user and at least one friend
    are skipped. ``pair`` holds both users and ``mutual`` the common friends,
    each as one text in code point order.
    """
    parts = F.split(F.col(col), " ")
    chars = lines.select(
        F.get(parts, 0).alias("id"), F.regexp_extract_all(F.get(parts, 1), F.lit(r"(?s)(.)"), 1).alias("friends")
    ).filter((F.length("id") == 1) & (F.size("friends") > 0))
    return mutual_friends(chars).select(
        F.concat("user_a", "user_b").alias("pair"), F.array_join("mutual", "").alias("mutual")
    )


def friend_suggestions(adjacency: DataFrame, most: int = 10) -> DataFrame:
    """For each user, the users not yet listed who are friends of the most friends.

    Returns user, position (from 1), suggested and shared_friends; ties go to
    the smaller id. A friend whom very many users list is a hot key of the join
    and is split over tasks; paths are counted inside each task first.
    """
    links = materialize(friend_links(adjacency), "friend-links")
    listed = links.select("user", F.col("friend").alias("via"))
    paths = salted_join(listed, links.select(F.col("user").alias("via"), F.col("friend").alias("suggested")), "via")
    shared = paths.filter("suggested <> user").groupBy("user", "suggested").agg(F.count(F.lit(1)).alias("shared_friends"))
    new = shared.join(links.withColumnRenamed("friend", "suggested"), ["user", "suggested"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.desc("shared_friends"), "suggested")
    return new.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= most)


def passed_on(state: DataFrame, shares: DataFrame) -> DataFrame:
    """What every user receives from those who list it, beside its own influence so far.

    The join is a merge join: a broadcast would pass all users through the driver in every round.
    """
    itself = F.col("user") == F.col("friend")
    return state.select("user", "influence", "alone").hint("merge").join(shares, "user").groupBy("friend").agg(
        F.sum(F.col("influence") * F.col("part")).alias("received"),
        F.max(F.when(itself, F.col("influence"))).alias("before"), F.max(F.when(itself, F.col("alone"))).alias("alone"),
    )


def friend_influence(adjacency: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """How influential each user is: ``user, influence``, adding up to 1.

    A user passes on a share ``damping`` of its influence in equal parts to the
    friends it lists; one who lists nobody passes it on to all users. The rest
    is dealt out evenly. This is repeated until no value changes by more than
    ``tolerance`` of itself. Every round is stored and replaces the one before,
    so a lost executor costs one round at most. An empty table gives an empty result.
    """
    spark = adjacency.sparkSession
    links = materialize(friend_links(adjacency), "friend-links")
    listed = links.groupBy("user").agg(F.count(F.lit(1)).alias("friends"))
    popular = links.groupBy(F.col("friend").alias("user")).agg(F.count(F.lit(1)).alias("fans"))
    users = materialize(listed.join(popular, "user", "full"), "friend-counts")
    totals = users.agg(F.count(F.lit(1)), F.sum("fans")).first()
    if not totals[0]:
        return users.select("user", F.lit(0.0).alias("influence"))
    # Each user also has a link to itself that passes nothing on, which carries its own row into the next round.
    shares = links.join(users.select("user", "friends").hint("merge"), "user").select(
        "user", "friend", (1 / F.col("friends")).alias("part"))
    own = users.select("user", F.col("user").alias("friend"), F.lit(0.0).alias("part"))
    shares = materialize(shares.unionByName(own), "friend-shares")
    # How many list a user is close to its influence already.
    first = (1 - damping) / totals[0] + damping * F.coalesce("fans", F.lit(0)) / totals[1]
    state = users.select("user", first.alias("influence"), F.col("friends").isNull().alias("alone"))
    path = None
    while True:
        before, path = path, fresh_dir(spark, "influence")
        state.write.parquet(path)
        if before:
            remove_dir(spark, before)
        state = spark.read.parquet(path)
        checks = [F.coalesce(F.sum(F.when(F.col("alone"), F.col("influence"))), F.lit(0.0))]
        if before:
            checks.append(F.max(F.abs(F.col("influence") / F.col("before") - 1)))
        idle, *changes = state.agg(*checks).first()
        if changes and changes[0] <= tolerance:
            return state.select("user", "influence")
        even = (1 - damping + damping * idle) / totals[0]
        state = passed_on(state, shares).select(
            F.col("friend").alias("user"), (even + damping * F.col("received")).alias("influence"), "before", "alone")
