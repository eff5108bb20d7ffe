"""Near duplicates by SimHash fingerprints, with pigeonring filtering.

If two 64-bit fingerprints differ in few bits, then somewhere on the ring of
their segments a chain starts whose cumulative differences stay within
proportional budgets: the first l of m segments differ in at most
``l * distance / m`` bits, for every l. The leading segments of such a chain
agree in full, which gives an index key; the rest of the chain is checked
before the whole distance.

Fingerprints that share a key are compared in blocks of about ``RUN``, and each
pair of blocks is a group of its own, so a crowded key spreads over many tasks.
Only links that join a group's fingerprints leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.components import connected_components, merge_labels
from tabulon.session import materialize

BITS = 64
SEGMENTS = 8
WIDTH = BITS // SEGMENTS
SEED = 42
HASHES_AT_ONCE = 1 << 16
RUN = 1024
MOST_BITS = 8


def simhash(text: str | None, shingle: int) -> int:
    """Bit i is set if over half of the shingles' hashes have it set; 0 without words.

    Words are runs of characters other than ASCII whitespace, A-Z lower-cased.
    A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*[islice(words, k, None) for k in range(size)], strict=False))
    ones, count = np.zeros(BITS, dtype=np.int64), 0
    while hashes := b"".join(map(xxhash.xxh64_digest, islice(shingles, HASHES_AT_ONCE), repeat(SEED))):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        count += len(bits)
        for i in range(0, len(bits), 255):  # so many ones fit in a byte
            ones += np.add.reduce(bits[i:i + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """(id, print): the fingerprint of every row's whole text, as a signed 64-bit number."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([simhash(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "print": values.view(np.int64)})

    return texts.mapInPandas(prints, f"id {texts.schema['id'].dataType.simpleString()}, print bigint")


def segments(start: int, count: int) -> int:
    """Bit mask of ``count`` segments on the ring, from segment ``start``."""
    return sum(((1 << WIDTH) - 1) << ((start + i) % SEGMENTS * WIDTH) for i in range(count))


def chain_masks(distance: int) -> list[tuple[int, int]]:
    """(start, bits that a key holds) for every kind of index key.

    The leading segments whose budget is below one bit agree. Of the next ones,
    as long as the budget is below two bits, one half at least agrees as well.
    """
    free = next(n for n in range(SEGMENTS + 1) if n == SEGMENTS or (n + 1) * distance // SEGMENTS > 0)
    one = next(n for n in range(free, SEGMENTS + 1) if n == SEGMENTS or (n + 1) * distance // SEGMENTS > 1)
    out = []
    for start in range(SEGMENTS):
        exact = segments(start, free)
        for part in part_masks(segments(start + free, one - free), 2 if one > free else 1):
            out.append((start, exact | part))
    return out


def part_masks(mask: int, parts: int) -> list[int]:
    """The bits of a mask, dealt out to several masks."""
    bits = [i for i in range(BITS) if mask >> i & 1]
    return [sum(1 << i for i in bits[k::parts]) for k in range(parts)]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread keys over 64 bits; one to one, so different keys stay different."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


ENTRY = "key bigint, start int, print bigint"


def index_entries(distance: int):
    """For mapInPandas: every index key of each fingerprint."""
    masks = chain_masks(distance)

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy(np.int64).view(np.uint64)
            for tag, (start, held) in enumerate(masks):
                keys = mixed(mixed(values & np.uint64(held)) + np.uint64(tag))
                yield pd.DataFrame({"key": keys.view(np.int64), "start": np.int32(start), "print": batch["print"]})

    return entries


def linked_pairs(values: np.ndarray, start: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``distance`` bits, the chain from ``start`` checked first."""
    budgets = [(np.uint64(segments(start, n)), n * distance // SEGMENTS) for n in range(1, SEGMENTS + 1)]
    half = next(x for x in budgets if x[1] >= distance // 2)
    left, right = [], []
    step = max(1, (1 << 20) // len(values))
    for i in range(0, len(values), step):
        differing = values[i:i + step, None] ^ values[None, i:]
        u, v = np.nonzero(np.bitwise_count(differing & half[0]) <= half[1])
        u, v = u[u < v], v[u < v]
        for mask, most in budgets:
            keep = np.bitwise_count(differing[u, v] & mask) <= most
            u, v = u[keep], v[keep]
        left.append(u + i)
        right.append(v + i)
    return np.concatenate(left), np.concatenate(right)


def run_links(distance: int):
    """For mapInPandas: links that join all fingerprints of a run that are linked in it."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [np.empty((2, 0), dtype=np.int64)]
            for start, run in zip(batch["start"], batch["run"], strict=True):
                values = np.sort(np.asarray(run, dtype=np.int64))
                u, v = linked_pairs(values.view(np.uint64), start, distance)
                labels = merge_labels(np.arange(len(values)), u, v)
                child = np.flatnonzero(labels != np.arange(len(values)))
                out.append(np.stack([values[labels[child]], values[child]]))
            a, b = np.concatenate(out, axis=1)
            yield pd.DataFrame({"a": a, "b": b})

    return links


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``distance`` bits.

    Of a group in which everything is linked, a spanning tree is returned, not
    all pairs. ``prints`` has one column, ``print``, without repeats.
    """
    if not 0 <= distance <= MOST_BITS:
        raise ValueError(f"distance must be from 0 to {MOST_BITS} bits")
    entries = materialize(prints.mapInPandas(index_entries(distance), ENTRY), "simhash-keys")
    sizes = entries.groupBy("key", "start").count().filter(F.col("count") > RUN)
    crowded = materialize(sizes.select("key", "start", F.ceil(F.col("count") / RUN).alias("blocks")), "simhash-crowded")
    none = F.lit(0).cast("bigint")
    if crowded.isEmpty():
        blocks = entries.select("key", "start", none.alias("i"), none.alias("j"), "print")
    else:
        own = F.pmod(F.xxhash64("print"), "blocks")
        blocks = (
            entries.join(crowded, ["key", "start"], "left")
            .withColumn("blocks", F.coalesce("blocks", none + 1)).withColumn("own", own)
            .select("key", "start", "own", "print", F.explode(F.sequence(none, F.col("blocks") - 1)).alias("other"))
            .select("key", "start", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print")
        )
    runs = blocks.groupBy("key", "start", "i", "j").agg(F.collect_list("print").alias("run"))
    return (
        runs.filter(F.size("run") > 1).select("start", "run")
        .mapInPandas(run_links(distance), "a bigint, b bigint").distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable by links between fingerprints
    that differ in at most ``distance`` bits. NULL, empty and blank texts have
    fingerprint zero, which links like any other. Repeated rows give repeated
    results; a group in which every id is NULL has a NULL component.
    """
    prints = materialize(with_fingerprints(docs, shingle, id_col, text_col), "simhash-prints")
    firsts = materialize(prints.groupBy("print").agg(F.min("id").alias("first")), "simhash-firsts")
    groups = connected_components(fingerprint_links(firsts.select("print"), distance), "a", "b")
    grouped = materialize(
        firsts.join(groups.withColumnRenamed("node", "print"), "print", "left")
        .select("print", "first", F.coalesce("component", "print").alias("component")),
        "simhash-groups",
    )
    lowest = materialize(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "simhash-lowest")
    named = materialize(grouped.join(lowest, "component").select("print", "component_id"), "simhash-named")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
