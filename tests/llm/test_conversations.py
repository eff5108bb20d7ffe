"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from tabulon.llm.conversations import START, edits_of, finish, join_parts, parse, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, step string"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Least cost, and the first edits in alphabetical order that have it, by trying all edits of all turns."""
    @cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        following = "a" if last == "u" else "u"
        if inserted < 3:
            ways.append((5, "I", *best(i, following, inserted + 1)))
        if i < len(turns):
            initial, fault = turns[i]
            more = 5 if fault == "truncated" else 0
            ways.append((2, "D", *best(i + 1, last, 0)))
            if fault in (None, "truncated"):
                ways.append((1 + more, "R", *best(i + 1, following, 0)))
                if initial == following or (initial, last) == ("s", ""):
                    ways.append((more, "K", *best(i + 1, initial, 0)))
        return min(((w[0] + sum(w[2:3]), w[1] + "".join(w[3:])) for w in ways), default=(10**9, ""))

    return best(0, "", 0)


def check(turns: list[tuple[str, str | None]], cuts: int) -> None:
    want = cheapest(turns)
    total, tops, steps = parse(turns)
    rank, closing = finish(tops)
    assert "".join(edits_of(steps, rank)) + closing == want[1]
    assert total + tops[rank][1] + 5 * len(closing) == want[0]
    # In pieces, each parsed from all stack tops.
    pieces = [turns[i::1][:cuts] for i in range(0, len(turns), cuts)]
    exits = []
    for piece in pieces:
        found = {top: parse(piece, ((top, 0),)) for top in ("", "s", "u", "a")}
        exits.append({top: [(t, least + cost) for t, cost in after] for top, (least, after, _) in found.items()})
    audit = ""
    for piece, (entry, leave, end) in zip(pieces, join_parts(exits), strict=True):
        _, tops, steps = parse(piece, ((entry, 0),))
        audit += "".join(edits_of(steps, [t for t, _ in tops].index(leave))) + end
    assert audit == want[1]


def test_edits_are_the_cheapest_and_first():
    kinds = [("s", None), ("u", None), ("a", None), ("t", None), ("u", "blank"), ("a", "truncated"), ("u", "truncated")]
    for n in range(1, 5):
        for turns in itertools.product(kinds, repeat=n):
            check(list(turns), 2)
    draw = random.Random(7)
    for _ in range(300):
        check([draw.choice(kinds) for _ in range(draw.randint(5, 40))], draw.randint(1, 9))
    assert finish(START) == (0, "")


def plain_report(rows: list[tuple]) -> tuple:
    """Report on one conversation whose turns are given in order."""
    seen, turns, faults = set(), [], []
    for _, _, role, text, _ in rows:
        bare = (text or "").rstrip(" \t\n\r\x0b\x0c")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        turns.append(((role or "")[:1], fault))
    cost, audit = cheapest(turns)
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[2:4]
        if edit != "D":
            last = (role or "")[:1] if edit == "K" else "a" if last == "u" else "u"
            lines.append(f"{role if edit == 'K' else NAMES[last]}:{text or ''}")
    numbers = {r[1] for r in rows if r[1] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return rows[0][0], gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def talks() -> list[list[tuple]]:
    """Turns made up for the test, most of them out of order, repeated, blank or cut off."""
    draw = random.Random(11)
    texts = ["Yes.", "No!", "Why?  \n", "and then", " \t", None, "", "A fine day."]
    found = []
    for i in [None, *range(40)]:
        # One conversation holds a third of all turns.
        numbers = sorted(draw.randint(0, 900) for _ in range(200 if i == 7 else 10))
        roles = ["system", "user", "assistant", "tool", None]
        rows = [(i, n, draw.choice(roles), f"{n}. {draw.choice(texts)}" if i == 7 else draw.choice(texts), "x")
                for n in dict.fromkeys(numbers)]
        found.append([(i, None, "user", "First.", "x"), *rows, rows[-1]])
    return found


@pytest.mark.parametrize("partitions", ["1", "8", "61"])
def test_reports_of_odd_conversations(spark, talks, partitions):
    table = spark.createDataFrame([r for rows in talks for r in rows], SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repair_report(repair_conversations(table.orderBy(F.rand(3)))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, found), key=str) == sorted(map(plain_report, talks), key=str)


def test_an_empty_table_gives_an_empty_result(spark):
    edits = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert edits.isEmpty() and repair_report(edits).isEmpty()
