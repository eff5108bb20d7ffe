"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes, modulo two primes. Texts are
hashed in chunks, and chunk hashes combine by length-shifted arithmetic:
``hash(a + b) = hash(a) * base ** len(b) + hash(b)``. Texts whose fingerprints
agree are then compared chunk by chunk, so a collision can't drop a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import materialize

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 69069069)
CHUNK_BYTES = 1 << 16
SLOT_BITS = 23
SPACES = b" \t\n\r\x0b\x0c"


def normalise(text: str | None) -> bytes:
    """UTF-8 text with each run of ASCII whitespace replaced by one space; NULL is empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    body = b" ".join(data.split())
    if not body:
        return b" " if data else b""
    return (b" " if data[0] in SPACES else b"") + body + (b" " if data[-1] in SPACES else b"")


@cache
def _powers(k: int) -> np.ndarray:
    """BASES[k] to the powers CHUNK_BYTES - 1 down to 0."""
    out = np.empty(CHUNK_BYTES, dtype=np.uint64)
    value = 1
    for i in range(CHUNK_BYTES - 1, -1, -1):
        out[i] = value
        value = value * BASES[k] % PRIMES[k]
    return out


def chunk_hash(data: np.ndarray, k: int) -> int:
    """Fingerprint of at most CHUNK_BYTES bytes; each sum stays below 2 ** 55."""
    return int(np.dot(data, _powers(k)[CHUNK_BYTES - len(data):])) % PRIMES[k]


def combine(left: int, right: int, right_length: int, k: int) -> int:
    """Fingerprint of two joined pieces from the fingerprints of both."""
    return (left * pow(BASES[k], right_length, PRIMES[k]) + right) % PRIMES[k]


def fingerprint(data: bytes) -> int:
    """62-bit fingerprint of a text of any length, from its chunks."""
    values = [0] * len(PRIMES)
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = np.frombuffer(data, np.uint8, min(CHUNK_BYTES, len(data) - start), start).astype(np.uint64)
        for k in range(len(PRIMES)):
            values[k] = combine(values[k], chunk_hash(chunk, k), len(chunk), k)
    return values[0] << 31 | values[1]


def _prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [normalise(t) for t in batch["text"]]
        yield pd.DataFrame({
            "id": batch["id"],
            "print": np.array([fingerprint(t) for t in texts], dtype=np.int64),
            "length": np.array([len(t) for t in texts], dtype=np.int64),
            "sha256": [hashlib.sha256(t).hexdigest() for t in texts],
        })


def _repeated_slots(groups: DataFrame) -> np.ndarray:
    """Bit set of the fingerprint slots that hold repeated texts: 1 MB at most, at any scale."""
    slot = F.pmod("print", F.lit(1 << SLOT_BITS)) + 1  # bit maps count from 1
    parts = (
        groups.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    out = np.zeros((1 << SLOT_BITS) // 8 + 4096, dtype=np.uint8)
    for row in parts:
        start = (row["part"] - 1) * 4096
        out[start:start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def colliding_prints(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Fingerprints shared by different texts, found by comparing the texts chunk by chunk.

    Smallest and largest value of each chunk are combined within every task
    before the shuffle, so a text repeated in a third of all rows moves once per
    task. Texts that can't be repeated are left out by a bit set of fixed size.
    """
    slots = texts.sparkSession.sparkContext.broadcast(_repeated_slots(groups))

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, mask = slots.value, (1 << SLOT_BITS) - 1
        for batch in batches:
            rows = []
            for text in map(normalise, batch["text"]):
                value = fingerprint(text)
                if bits[(value & mask) >> 3] >> (value & 7) & 1:
                    rows += [
                        (value, len(text), start, text[start:start + CHUNK_BYTES])
                        for start in range(0, len(text), CHUNK_BYTES)
                    ]
            yield pd.DataFrame(rows, columns=["print", "length", "start", "chunk"])

    return (
        texts.select("text")
        .mapInPandas(chunks, "print bigint, length bigint, start bigint, chunk binary")
        .groupBy("print", "length", "start")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
        .filter(F.col("least") != F.col("most"))
        .select("print", "length")
        .distinct()
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents repeat another one's text, whitespace runs counting as one space.

    One row per input row: id, keep_id (smallest id with that text), group_size,
    kept and text_sha256 (of the normalised text). NULL counts as the empty
    text. Rows that share an id share ``kept``; a group of NULL ids keeps all.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    prints = materialize(
        texts.mapInPandas(_prints, f"id {id_type}, print bigint, length bigint, sha256 string"), "prints"
    )
    key = ["print", "length"]
    count = [F.count(F.lit(1)).alias("group_size"), F.min("id").alias("keep_id")]
    groups = materialize(prints.groupBy(*key).agg(*count).filter("group_size > 1"), "repeated")
    collisions = materialize(colliding_prints(texts, groups), "collisions")
    if not collisions.isEmpty():
        # Different texts met in one fingerprint: tell them apart by digest.
        key = ["print", "length", "apart"]
        marked = prints.join(collisions.withColumn("hit", F.lit(True)), ["print", "length"], "left")
        prints = materialize(
            marked.withColumn("apart", F.when(F.col("hit"), F.col("sha256")).otherwise("")).drop("hit"), "prints"
        )
        groups = materialize(prints.groupBy(*key).agg(*count).filter("group_size > 1"), "repeated")
    keep = F.coalesce("keep_id", "id")
    return prints.join(groups, key, "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )
