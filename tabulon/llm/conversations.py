"""Repair of conversation structure by generalised LR parsing.

A conversation is nothing, or an optional system turn and then pairs of a user's
and an assistant's turn. The parser reads the roles of a conversation and may
also delete turns, give them another role and insert empty ones, at a cost. It
follows all of these at once on a graph-structured stack; equal stack tops are
merged, keeping the way with the least cost and, of those, the edits that come
first in alphabetical order.

Turns are range-sorted, so a long conversation lies in several partitions. Each
of them is parsed from every possible stack top; the few results are put
together, and then every partition knows where the best way enters and leaves it.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.session import ensure_checkpoint_dir

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
NAMES = {"u": "user", "a": "assistant"}
# Role initials that may follow each stack top. A pair is reduced as soon as it is complete, so the top is the initial
# shifted last, or nothing at the start.
FOLLOWING = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
# Turns missing at the end of a conversation, by stack top.
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}
START = (("", 0),)
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# Two inserted turns and a deleted one lead from any stack top to the way on of any other, so a dearer top can't win.
HOPELESS = 2 * INSERT + DELETE

# Stack tops with their costs, in the order of the edits that led to them.
Tops = tuple[tuple[str, int], ...]


def merge(ways: Iterable[tuple[str, int, tuple]]) -> tuple[int, Tops, tuple[tuple, ...]]:
    """The best way to every stack top: what all of them cost at least, the tops, and the order of each way.

    A way is a stack top, its cost and its order: the rank of the top it comes
    from and the edits since then.
    """
    best: dict[str, tuple[int, tuple]] = {}
    for top, cost, order in ways:
        best[top] = min(best.get(top, (cost, order)), (cost, order))
    least = min(cost for cost, _ in best.values())
    ranked = sorted((order, top, cost - least) for top, (cost, order) in best.items() if cost - least <= HOPELESS)
    return least, tuple((top, cost) for _, top, cost in ranked), tuple(order for order, _, _ in ranked)


@cache
def advance(tops: Tops, initial: str, fault: str | None) -> tuple[int, Tops, tuple[tuple, ...]]:
    """Read one turn: insert up to two turns before it, then keep, rerole or delete it.

    Few combinations of tops and turns exist, so each is worked out once.
    """
    ways = []
    for rank, (top, cost) in enumerate(tops):
        for inserted in ("", "I", "II"):
            after = FOLLOWING[top][-1]
            ways.append((top, cost + DELETE, (rank, inserted + "D")))
            if fault in (None, "truncated"):
                kept = cost + (TRUNCATED if fault else 0)
                ways.append((after, kept + REROLE, (rank, inserted + "R")))
                if initial in FOLLOWING[top]:
                    ways.append((initial, kept + KEEP, (rank, inserted + "K")))
            top, cost = after, cost + INSERT
    return merge(ways)


def finish(tops: Tops) -> tuple[int, str]:
    """Which top is best once missing turns are inserted at the end, and those edits."""
    _, rank, closing = min((cost + INSERT * len(CLOSING[top]), rank, CLOSING[top]) for rank, (top, cost) in enumerate(tops))
    return rank, closing


def parse(turns: Iterable[tuple[str, str | None]], start: Tops = START) -> tuple[int, Tops, list[tuple[tuple, ...]]]:
    """Read turns, given as role initial and fault: least cost, tops at the end, and the ways of every step."""
    total, tops, steps = 0, start, []
    for initial, fault in turns:
        least, tops, ways = advance(tops, initial, fault)
        total += least
        steps.append(ways)
    return total, tops, steps


def edits_of(steps: list[tuple[tuple, ...]], rank: int) -> list[str]:
    """The edits of every turn on the way that ends at the given rank."""
    found = []
    for ways in reversed(steps):
        rank, edits = ways[rank]
        found.append(edits)
    return found[::-1]


def join_parts(parts: list[dict[str, list]]) -> list[tuple[str, str, str]]:
    """The best way through a conversation that lies in several partitions.

    Each part gives, for every stack top it may be entered with, the tops and
    costs it can be left with. Returns for each part the top at its start, the
    one at its end, and the edits after its last turn.
    """
    tops, steps = START, []
    for exits in parts:
        ways = [(left, cost + more, (rank, order)) for rank, (top, cost) in enumerate(tops)
                for order, (left, more) in enumerate(exits[top])]
        _, after, links = merge(ways)
        steps.append((tops, after, links))
        tops = after
    rank, closing = finish(tops)
    found = []
    for before, after, links in reversed(steps):
        end, rank = after[rank][0], links[rank][0]
        found.append((before[rank][0], end, closing))
        closing = ""
    return found[::-1]


def _sorted_turns(turns: DataFrame, conversation: Column, turn: Column, role: Column, text: Column) -> DataFrame:
    """All turns in order, with their faults, stored partition by partition.

    A text that occurs again in a later turn is found by grouping digests. Equal
    turns with one number are neighbours in one partition and are compared there.
    """
    trimmed = F.rtrim("text", F.lit(SPACES))
    rows = turns.select(
        conversation.alias("conversation"), turn.alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).withColumns({"digest": F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256),
                   "place": F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))})
    again = rows.groupBy(F.struct("conversation").alias("key"), "digest").agg(
        F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last").select("key", "digest", "first")
    fault = (
        F.when(trimmed == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    order = [F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), "role", "digest"]
    ordered = (
        rows.withColumn("key", F.struct("conversation")).join(again, ["key", "digest"], "left")
        .select("conversation", "turn", "role", "digest", fault.alias("fault"), "text")
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )
    ensure_checkpoint_dir(turns.sparkSession)
    # Unlike a table, a checkpoint keeps the partitions, which both passes must share.
    return ordered.withColumn("part", F.spark_partition_id()).checkpoint()


def _columns(batch: pa.RecordBatch) -> tuple[list, list, list, list]:
    """Conversations, turn numbers, role initials and faults; a turn that equals the one before it is a duplicate."""
    conversations, turns, roles, digests, faults = (batch.column(i).to_pylist() for i in range(5))
    before = ()
    for i, row in enumerate(zip(conversations, turns, digests, strict=True)):
        if row == before and faults[i] != "blank":
            faults[i] = "duplicate"
        before = row
    return conversations, turns, [r[:1] for r in roles], faults


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut only where a conversation ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0)
        last = ids[-1].as_py()
        same = pc.fill_null(pc.equal(ids, ids[-1]), last is None) if last is not None else pc.is_null(ids)
        start = pc.index(same, True).as_py()
        if held and (start or held[-1].column(0)[-1].as_py() != last):
            yield pa.concat_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield batch.slice(0, start)
        held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)


def _divided_conversations(ordered: DataFrame) -> dict[tuple, tuple]:
    """How to enter and leave the parts of conversations that lie in several partitions, by part and conversation.

    Only the first and the last conversation of a partition can go on in
    another one, so there are fewer of them than partitions.
    """
    ends = ordered.groupBy("part").agg(
        F.min(F.struct(F.col("conversation").isNotNull(), "conversation")).alias("first"),
        F.max(F.struct(F.col("conversation").isNotNull(), "conversation")).alias("last"),
    ).orderBy("part").collect()
    divided = {a["last"][1] for a, b in zip(ends, ends[1:]) if a["last"] == b["first"]}
    if not divided:
        return {}

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_conversations(batches):
            ids, turns, initials, faults = _columns(batch)
            bounds = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]] + [len(ids)]
            for start, end in zip(bounds, bounds[1:]):
                exits = {}
                for top in FOLLOWING:
                    least, tops, _ = parse(zip(initials[start:end], faults[start:end], strict=True), ((top, 0),))
                    exits[top] = [(t, least + cost) for t, cost in tops]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(5)[start:start + 1], batch.column(0)[start:start + 1], pa.array([json.dumps(exits)]),
                     pa.array([initials[end - 1]]), batch.column(1)[end - 1:end]],
                    ["part", "conversation", "exits", "initial", "turn"])

    chosen = F.col("conversation").isin([c for c in divided if c is not None])
    if None in divided:
        chosen = F.coalesce(chosen, F.lit(False)) | F.col("conversation").isNull()
    light = ordered.filter(chosen).select("conversation", "turn", "role", "digest", "fault", "part")
    types = {f.name: f.dataType.simpleString() for f in light.schema}
    found = light.mapInArrow(
        parsed, f"part int, conversation {types['conversation']}, exits string, initial string, turn {types['turn']}")
    parts = defaultdict(list)
    for row in sorted(found.collect(), key=lambda r: r["part"]):
        parts[row["conversation"]].append(row)
    ways = {}
    for conversation, rows in parts.items():
        initial, turn = None, None
        for row, way in zip(rows, join_parts([json.loads(r["exits"]) for r in rows]), strict=True):
            ways[row["part"], conversation] = (*way, initial, turn)
            initial, turn = row["initial"], row["turn"]
    return ways


def repair_conversations(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The cheapest edits that give every conversation a legal structure, one row per edit, in order of ``step``.

    Returns the conversation's id, ``step``, ``edit`` (K keep, R rerole, D
    delete, I insert), ``role`` and ``text`` after it, ``cost``, and what was
    found: ``fault`` (blank, duplicate or truncated), ``illegal``, whether the
    role can't follow the one before it, and ``missing``, the number of turns
    that lack before this one. Blank turns and repeated ones must go; a truncated
    turn that stays costs more.

    Turns are taken by number, those without one first, and equal numbers by
    role and digest of the text. A NULL role or text counts as empty, and NULL ids
    form one conversation. Repeated rows are duplicates. An empty table gives an
    empty result. Other columns, whatever their names, are ignored. A task holds
    one conversation, or its part of a divided one.
    """
    ordered = _sorted_turns(turns, *[F.col(f"`{c}`") for c in (conversation_col, turn_col, role_col, text_col)])
    ways = turns.sparkSession.sparkContext.broadcast(_divided_conversations(ordered))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = 0
        for batch in _whole_conversations(batches):
            part = batch.column(5)[0].as_py()
            step = max(step, part << 33)
            ids, turns, initials, faults = _columns(batch)
            roles = batch.column(2).to_pylist()
            bounds = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]] + [len(ids)]
            source, rows = [], []
            for start, end in zip(bounds, bounds[1:]):
                entry, leave, closing, initial, turn = ways.value.get((part, ids[start]), ("", None, "", None, None))
                _, tops, steps = parse(zip(initials[start:end], faults[start:end], strict=True), ((entry, 0),))
                if leave is None:
                    rank, closing = finish(tops)
                else:
                    rank = next(i for i, (top, _) in enumerate(tops) if top == leave)
                top = entry
                for i, edits in enumerate([*edits_of(steps, rank), closing], start):
                    for edit in edits:
                        if edit == "I":
                            top = FOLLOWING[top][-1]
                            source.append(None)
                            rows.append((ids[start], "I", NAMES[top], INSERT, None, False, 0))
                            continue
                        top = {"K": initials[i], "R": FOLLOWING[top][-1], "D": top}[edit]
                        cost = {"K": KEEP, "R": REROLE, "D": DELETE}[edit]
                        cost += TRUNCATED if faults[i] == "truncated" and edit != "D" else 0
                        illegal = initial is not None and initial + initials[i] not in ("su", "ua", "au")
                        missing = 0 if turn is None else max(0, turns[i] - turn - 1)
                        initial, turn = initials[i], turns[i]
                        source.append(i)
                        rows.append((ids[start], edit, NAMES[top] if edit == "R" else roles[i], cost, faults[i], illegal, missing))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds(batch), strict=True)]
            steps_taken = pa.array(range(step, step + len(rows)), pa.int64())
            step += len(rows)
            texts = pc.fill_null(batch.column(6).take(pa.array(source, pa.int64())), "")
            yield pa.RecordBatch.from_arrays([columns[0], steps_taken, *columns[1:3], texts, *columns[3:]], names)

    def kinds(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.column(0).type, pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.int64()]

    names = ["conversation", "step", "edit", "role", "text", "cost", "fault", "illegal", "missing"]
    found = ordered.select("conversation", "turn", "role", "digest", "fault", "part", "text").mapInArrow(
        repaired, f"conversation {ordered.schema['conversation'].dataType.simpleString()}, step bigint, edit string, "
        "role string, text string, cost bigint, fault string, illegal boolean, missing bigint")
    return found.withColumnRenamed("conversation", conversation_col)


def repair_report(edits: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """One row per repaired conversation: what was wrong with it, the cost, the edits and a digest.

    Takes the rows of ``repair_conversations``. ``gaps``, ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` are counts, ``audit`` the edits
    in order, and ``repaired_sha256`` the digest of the repaired turns, written as
    ``role:text`` and joined by newlines. Turns stream through their task, which
    holds no more of them than one batch; a digest has to be taken in order, so a
    conversation has only one task.
    """
    id_type = edits.schema[conversation_col].dataType.simpleString()
    names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts, audit, digest, lines = (), defaultdict(int), [], hashlib.sha256(), 0
        done: list[tuple] = []

        def close() -> None:
            if current:
                done.append((*current, *[counts[n] for n in names[1:7]], "".join(audit), digest.hexdigest()))

        def rows(kind: pa.DataType) -> pa.RecordBatch:
            types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

        kind = pa.null()
        for batch in batches:
            kind = batch.column(0).type
            for conversation, edit, role, text, cost, fault, illegal, missing in zip(
                    *[c.to_pylist() for c in batch.columns], strict=True):
                if current != (conversation,):
                    close()
                    current, counts, audit, digest, lines = (conversation,), defaultdict(int), [], hashlib.sha256(), 0
                audit.append(edit)
                counts["cost"] += cost
                counts["gaps"] += missing
                counts["illegal"] += illegal
                counts[fault] += 1
                if edit != "D":
                    digest.update(f"{'\n' if lines else ''}{role}:{text}".encode())
                    lines += 1
            if done:
                yield rows(kind)
                done.clear()
        close()
        if done:
            yield rows(kind)

    rows = edits.withColumnRenamed(conversation_col, "conversation")
    gathered = rows.repartition("conversation").sortWithinPartitions("conversation", "step").select(
        "conversation", "edit", "role", "text", "cost", "fault", "illegal", "missing")
    counted = ", ".join(f"{n} bigint" for n in names[1:7])
    found = gathered.mapInArrow(report, f"conversation {id_type}, {counted}, audit string, repaired_sha256 string")
    return found.withColumnRenamed("conversation", conversation_col)
