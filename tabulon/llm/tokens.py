"""Token ids of a corpus as flat binary files that are read by mapping them into memory.

Documents are range-sorted by id, so every task encodes one stretch of the
corpus and writes it as one set of files:

- ``<name>.bin``: the ids of all its documents one after the other, unsigned
  little-endian integers of 16 bits, or 32 if the vocabulary needs them;
- ``<name>.off``: 64-bit offsets, in ids, of each document's start and of the end;
- ``<name>.ids``: the documents' own ids, an Arrow file.

The table ``index`` beside them has one row per set of files. Prefix sums over
it say how many documents and ids lie before each set, so a position in the
whole corpus is a set's base plus an offset in it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import materialize

# Texts are encoded, and ids are read back, in pieces of about so many bytes.
PIECE = 1 << 23
WORDS_AT_ONCE = 50
REMEMBERED = 1_000_000


def _stretches(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of consecutive items of about ``most`` bytes, each with one item at least."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1 if len(sizes) else []
    yield from pairwise([0, *cuts, len(sizes)])


class Encoder:
    """Encodes texts as token ids; whole, or word by word where the tokenizer allows it.

    Words repeat, so each is encoded once and then looked up. A bounded number
    of them is remembered.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        # Spark runs a task per core, so the tokenizer needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = by_word
        self.known: dict[str, int] = {}
        self.ids, self.ends = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if self.by_word:
            return self._encode_words(texts)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        places = self._places(words.dictionary.to_pylist())
        ids, ends = self.ids[0], self.ends[0]
        at = places[words.indices.to_numpy()]
        lengths = ends[at + 1] - ends[at]
        total = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(total[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])])
        return ids[np.arange(total[-1]) + np.repeat(ends[at] - total[:-1], lengths)], counts

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word lie, after encoding the words not met before."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.ids, self.ends = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
        new = [w for w in words if w not in self.known]
        groups = [new[i:i + WORDS_AT_ONCE] for i in range(0, len(new), WORDS_AT_ONCE)]
        found = self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found, strict=True):
            starts = np.cumsum([0] + [len(w) + 1 for w in group[:-1]])
            first = np.array([start for start, _ in encoding.offsets], np.int64)
            word = np.searchsorted(starts, first, side="right") - 1
            self.ids.append(np.array(encoding.ids, np.uint32))
            self.ends.append(np.bincount(word, minlength=len(group)))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ids = [np.concatenate(self.ids)]
        self.ends = [np.concatenate([self.ends[0], self.ends[0][-1] + np.cumsum(np.concatenate(self.ends[1:] or [[]]))])
                     .astype(np.int64)]
        return np.array([self.known[w] for w in words], np.int64)


@cache
def _encoder(definition: str, by_word: bool) -> Encoder:
    """One encoder per worker process, kept from task to task."""
    return Encoder(definition, by_word)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    by_word: bool = False,
) -> None:
    """Encode every document, end it with ``end_id`` and write all of them to ``folder`` in order of their ids.

    ``folder`` must be new and on a file system that all workers mount;
    ``tokenizer`` is the path of a definition file, which only the driver reads.
    With ``by_word`` white space must part a text into pieces that the tokenizer
    encodes independently, without keeping the space.

    NULL counts as an empty text and gives the end id alone. Documents without
    an id come first; those that share an id are ordered by a hash of their text.
    Repeated rows are written as often as they occur. An empty table gives an
    empty index. Other columns, whatever their names, are ignored. A task that is
    run again writes files of its own; the index names those of the run that counts.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    order = [F.asc_nulls_first("id"), F.xxhash64("text")]
    id_type = rows.schema["id"].dataType.simpleString()
    os.makedirs(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value, by_word)
        size = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        first, documents, tokens = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if first is None:
                first = batch.column(0).slice(0, 1)
                binary, offsets = [open(os.path.join(folder, f"{name}.{end}"), "wb") for end in ("bin", "off")]
                names = pa.ipc.new_file(os.path.join(folder, f"{name}.ids"), pa.schema([("id", batch.column(0).type)]))
                offsets.write(np.zeros(1, "<i8").tobytes())
            names.write_batch(pa.RecordBatch.from_arrays([batch.column(0)], ["id"]))
            for start, end in _stretches(pc.binary_length(batch.column(1)).to_numpy(), PIECE):
                ids, counts = encoder.encode(batch.column(1).slice(start, end - start))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                ends = tokens + np.cumsum(counts + 1)
                binary.write(ids.astype(kind).tobytes())
                offsets.write(ends.astype("<i8").tobytes())
                tokens = int(ends[-1])
            documents += batch.num_rows
        if first is not None:
            for file in (binary, offsets, names):
                file.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([name]), pa.array([kind.itemsize]), first, pa.array([documents]), pa.array([tokens])],
                ["part", "name", "width", "first_id", "documents", "tokens"])

    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    written = materialize(ordered.mapInArrow(
        write, f"part bigint, name string, width bigint, first_id {id_type}, documents bigint, tokens bigint"), "token-files")
    # One row per set of files, so few that a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = {f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("documents", "tokens")}
    written.withColumns(bases).write.parquet(os.path.join(folder, "index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files.

    Returns its id as ``doc_id``, ``start``, the number of ids of all documents
    before it, ``n_tokens`` and ``ids``, unsigned little-endian integers of 32
    bits. Files are mapped into memory, so a task holds one piece of them at a time.
    """
    index = spark.read.parquet(os.path.join(folder, "index"))
    id_type = index.schema["first_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            path = os.path.join(folder, row["name"])
            tokens = np.memmap(f"{path}.bin", f"<u{row['width']}", "r")
            offsets = np.memmap(f"{path}.off", "<i8", "r")
            names = pa.ipc.open_file(pa.memory_map(f"{path}.ids")).read_all()["id"].combine_chunks()
            for start, end in _stretches(np.diff(offsets) * 4, PIECE):
                ends = offsets[start:end + 1]
                ids = tokens[ends[0]:ends[-1]].astype("<u4")
                bounds = pa.py_buffer(((ends - ends[0]) * 4).astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), end - start, [None, bounds, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [names.slice(start, end - start), pa.array(row["tokens_before"] + ends[:-1]), pa.array(np.diff(ends)),
                     texts], ["doc_id", "start", "n_tokens", "ids"])

    # One task per set of files.
    files = index.select("name", "width", "tokens_before").repartition(max(1, index.count()))
    return files.mapInArrow(read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")
