"""Pack documents into training sequences of several permitted lengths.

Variable-capacity best-fit: documents are placed from the longest to the
shortest, each in the open sequence that it fills best. If none has room, a new
one is opened, of the length that costs least per word it is expected to hold,
given the documents still to come. In the end each sequence shrinks to the
smallest permitted length that holds its contents.

Every task packs the documents of its own partition, so nothing is shuffled. It
takes some thousands at a time; sequences that still have room then wait for the
next ones, so what stays unfilled is a few sequences per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.mixing import WORD, word_count

CAPACITIES = (512, 1024, 2048, 4096)
AT_ONCE = 8192
PLACE = "piece: int, words: int, sequence_id: bigint, capacity: int, position: int"
PLACE_NAMES = [field.split(":")[0] for field in PLACE.split(", ")]


def training_cost(capacity: int) -> float:
    """Relative cost of a training step on one sequence: linear layers, plus attention, which is quadratic."""
    return capacity * (1 + capacity / 24576)


def _longest_within(lengths: int, room: int) -> int:
    """The largest number up to ``room`` in a set kept as the bits of an integer; 0 if there is none."""
    return max(0, (lengths & ((1 << (room + 1)) - 1)).bit_length() - 1)


def best_fit(
    sizes: np.ndarray, capacities: Sequence[int], cost: Callable[[int], float] = training_cost,
    held: Sequence[int] = (), limits: Sequence[int] = (),
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, and the content and capacity of every bin. Sizes are from 1 to the largest capacity.

    ``held`` and ``limits`` are the content and capacity of bins that an earlier call has left with room; they come first.
    """
    capacities = sorted(capacities)
    remaining = np.bincount(sizes, minlength=capacities[-1] + 1)
    lengths = sum(1 << int(n) for n in np.flatnonzero(remaining))
    room = defaultdict(list)  # open bins by the room they have left
    rooms = 0  # the same keys, as the bits of an integer
    content = [int(n) for n in held]
    for number, left in enumerate(np.subtract(limits, held).astype(int).tolist()):
        room[left].append(number)
        rooms |= 1 << left
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        remaining[size] -= 1
        if not remaining[size]:
            lengths &= ~(1 << size)
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                rooms &= ~(1 << left)
        else:
            best = None
            for capacity in capacities:
                if capacity < size:
                    continue
                empty = capacity - size
                while step := _longest_within(lengths, empty):
                    empty -= step * min(int(remaining[step]), empty // step)
                    if remaining[step] * step <= empty:
                        break
                price = cost(capacity) / (capacity - empty)
                if best is None or price < best[0]:
                    best = price, capacity
            left, chosen = best[1], len(content)
            content.append(0)
        bins[item], offsets[item] = chosen, content[chosen]
        content[chosen] += size
        if left > size:
            room[left - size].append(chosen)
            rooms |= 1 << (left - size)
    # A bin from an earlier call keeps its capacity: what it held was too much for the next smaller one.
    return bins, offsets, np.array(content, np.int64), np.array(capacities)[np.searchsorted(capacities, content)]


def _pieces(text: Column, most: int) -> Column:
    """A text cut after every ``most`` words; white space goes with the word after it, or the last one at the end."""
    spaces = r"[\x20\x09-\x0D]"
    return F.regexp_extract_all(text, F.lit(rf"(?:{spaces}*+{WORD}+){{1,{most}}}+(?:{spaces}++\z)?"), F.lit(0))


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    capacities: Sequence[int] = CAPACITIES, with_text: bool = False,
) -> DataFrame:
    """Where every document goes: one row per document, or per piece of a long one.

    Returns the id, ``piece`` (from 0), ``words``, ``sequence_id``, ``capacity``
    (of the sequence, in words), ``position`` (of the piece's first word) and,
    if asked for, the piece's ``text``. Documents longer than the largest
    capacity are cut into pieces of that many words. NULL, empty and blank texts
    have no words and come back in no sequence: sequence_id, capacity and
    position are NULL. Repeated rows are placed one by one.
    """
    text = F.col(f"`{text_col}`")
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), word_count(text).alias("size"),
        *[F.coalesce(text, F.lit("")).alias("text")] * with_text,
    )
    most = max(capacities)

    def packed(size: np.ndarray, waiting: np.ndarray, first: int) -> tuple[pa.Array, np.ndarray, int]:
        """Places of some documents, and the id, content and capacity of all sequences with room."""
        count = np.maximum(1, -(-size // most))
        piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        words = np.minimum(np.repeat(size, count) - piece * most, most)
        filled = words > 0
        bins, offsets, content, limits = best_fit(words[filled], capacities, held=waiting[1], limits=waiting[2])
        ids = np.concatenate([waiting[0], first + np.arange(len(content) - waiting.shape[1])])
        placed = np.zeros((3, len(words)), np.int64)
        placed[:, filled] = ids[bins], limits[bins], offsets
        columns = [pa.array(piece.astype(np.int32)), pa.array(words.astype(np.int32))]
        columns += [pa.array(v.astype(t), mask=~filled) for v, t in zip(placed, (np.int64, np.int32, np.int32), strict=True)]
        ends = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
        places = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, PLACE_NAMES))
        return places, np.stack([ids, content, limits])[:, limits > content], first + len(ids) - waiting.shape[1]

    # Only word counts go to Python; ids and texts wait in Spark, which can spill them.
    @F.arrow_udf(f"array<struct<{PLACE}>>")
    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Task numbers keep the sequences of different tasks apart.
        first = TaskContext.get().partitionId() << 33
        waiting = np.empty((3, 0), np.int64)
        sizes: list[np.ndarray] = []
        for batch in batches:
            sizes.append(batch.to_numpy())
            if sum(map(len, sizes)) >= AT_ONCE:
                out, waiting, first = packed(np.concatenate(sizes), waiting, first)
                yield out
                sizes = []
        if sizes:
            yield packed(np.concatenate(sizes), waiting, first)[0]

    placed = rows.withColumn("places", places.asNondeterministic()("size"))
    each = F.col("places")
    if with_text:
        # Cut once per document, before there is a row per piece.
        whole = F.when(F.col("size") <= most, F.array("text")).otherwise(_pieces(F.col("text"), most))
        each = F.arrays_zip("places", whole.alias("text"))
    found = placed.select("id", F.explode(each).alias("place"))
    place = F.col("place.places" if with_text else "place")
    texts = [F.col("place.text")] * with_text
    return found.select(F.col("id").alias(id_col), *[place[n].alias(n) for n in PLACE_NAMES], *texts)
