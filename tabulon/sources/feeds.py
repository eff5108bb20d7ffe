"""Feeds of JSON objects that follow each other without line breaks.

A feed is read in pieces by many tasks, wherever they begin and end. Inside
JSON, a quote opens or closes a text unless it is escaped, and braces count only
outside texts. One pass over the pieces counts both; adding up the counts tells in
which state each piece begins, and a second pass cuts out the objects.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUOTE, ESCAPE, OPEN, CLOSE = b'"\\{}'
PIECE = 1 << 25


def write_feed(objects: DataFrame, column: str, folder: str) -> list[str]:
    """Write JSON objects one right after the other as UTF-8 text, a file per task, and return the files.

    ``folder`` must be new and on a file system that all workers mount. A task
    that is run again writes a new file; only files of finished tasks are returned.
    """
    os.makedirs(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(folder, f"{uuid.uuid4().hex}.json")
        with open(path, "wb") as file:
            for batch in batches:
                file.writelines(text.encode() for text in batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    rows = objects.select(F.col(f"`{column}`").alias("text")).filter("text IS NOT NULL")
    return sorted(r["path"] for r in rows.mapInArrow(write, "path string").collect())


def unescaped(data: np.ndarray, escaped: bool) -> np.ndarray:
    """Which bytes aren't escaped; ``escaped`` says whether the first one is."""
    slashes = np.flatnonzero(data == ESCAPE)
    if escaped:
        slashes = slashes[slashes > 0]
    free = np.ones(len(data) + 1, dtype=bool)
    free[0] = not escaped
    if len(slashes):
        # In a run of backslashes, every other one escapes what comes after it.
        starts = np.maximum.accumulate(np.where(np.diff(slashes, prepend=-2) > 1, np.arange(len(slashes)), 0))
        free[slashes[(slashes - slashes[starts]) % 2 == 0] + 1] = False
    return free[:-1]


def structure(data: np.ndarray, escaped: bool) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of quotes; the places of all braces with +1 or -1, as (place, step); and the quotes before each."""
    free = unescaped(data, escaped)
    quotes = np.flatnonzero((data == QUOTE) & free)
    places = np.flatnonzero(((data == OPEN) | (data == CLOSE)) & free)
    steps = np.where(data[places] == OPEN, 1, -1)
    return len(quotes), np.stack([places, steps]), np.searchsorted(quotes, places)


def _escaped_at(file, start: int) -> bool:
    """Whether the byte at ``start`` is escaped, by the backslashes before it."""
    count = 0
    while start - count > 0:
        file.seek(start - count - 1)
        if file.read(1) != b"\\":
            break
        count += 1
    return count % 2 == 1


def objects_from(file, start: int, end: int, inside: bool, depth: int) -> Iterator[bytes]:
    """The objects that begin between two places of a file, the last one read to its end.

    ``inside`` says whether ``start`` lies within a text, ``depth`` in how many objects.
    """
    held, begun, place = b"", depth == 0, start
    escaped = _escaped_at(file, start)
    file.seek(start)
    while place < end or (begun and depth > 0):
        data = file.read(max(1, min(PIECE, end - place)) if place < end else 1 << 16)
        if not data:
            return
        values = np.frombuffer(data, np.uint8)
        quotes, (places, steps), before = structure(values, escaped)
        outside = (before + inside) % 2 == 0
        places, depths = places[outside], depth + np.cumsum(steps[outside])
        cut = 0
        for stop in (places[depths == 0] + 1).tolist():
            # An object that begins after the end belongs to the next piece.
            if begun and place - len(held) + cut < end:
                yield (held + data[cut:stop]).strip()
            held, cut, begun = b"", stop, True
            if place + stop >= end:
                return
        held = held + data[cut:] if begun else b""
        depth = int(depths[-1]) if len(depths) else depth
        inside = (quotes + inside) % 2 == 1
        place += len(data)
        escaped = data[-1] == ESCAPE and bool(unescaped(values, escaped)[-1])


def read_feed(spark: SparkSession, files: Sequence[str], piece: int = PIECE) -> DataFrame:
    """The objects of feed files, one per row in a column named ``value``.

    A file may be larger than memory: each task reads one piece of about
    ``piece`` bytes at a time, and an object that crosses its end as far as needed.
    White space between objects is skipped, and an object cut off by the end of its file is left out.
    """
    pieces = [(path, start, min(start + piece, size)) for path in files for size in [os.path.getsize(path)]
              for start in range(0, size, piece)]
    if not pieces:
        return spark.createDataFrame([], "value string")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            with open(row["path"], "rb") as file:
                escaped = _escaped_at(file, row["start"])
                file.seek(row["start"])
                data = np.frombuffer(file.read(row["end"] - row["start"]), np.uint8)
            quotes, (_, steps), before = structure(data, escaped)
            depths = [int(steps[(before + inside) % 2 == 0].sum()) for inside in (0, 1)]
            yield pa.RecordBatch.from_pylist([{"path": row["path"], "start": row["start"], "quotes": quotes, "depths": depths}])

    places = spark.createDataFrame(pieces, "path string, start bigint, end bigint").repartition(len(pieces))
    counted = places.mapInArrow(count, "path string, start bigint, quotes bigint, depths array<bigint>").collect()
    # One row per piece of some megabytes.
    counts = {(r["path"], r["start"]): r for r in counted}
    begins, inside, depth = [], False, 0
    for path, start, end in pieces:
        if start == 0:
            inside, depth = False, 0
        begins.append((path, start, end, inside, depth))
        found = counts[path, start]
        depth += found["depths"][inside]
        inside = (found["quotes"] + inside) % 2 == 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            texts, size = [], 0
            with open(row["path"], "rb") as file:
                for found in objects_from(file, row["start"], row["end"], row["inside"], row["depth"]):
                    texts.append(found)
                    size += len(found)
                    if size > PIECE:
                        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string())], ["value"])
                        texts, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string())], ["value"])

    states = spark.createDataFrame(begins, "path string, start bigint, end bigint, inside boolean, depth bigint")
    return states.repartition(len(begins)).mapInArrow(cut, "value string")
