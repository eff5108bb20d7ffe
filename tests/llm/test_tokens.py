"""Token files against the tokenizer itself, encoding whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabulon.llm.queries import token_files
from tabulon.llm.tokens import Encoder, read_token_files, write_token_files
from tabulon.session import fresh_dir

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    None, "", " \t\n", "It's 1,234.50 — isn't it?", "ÀÉ é ́x   a b　c\x85d\x1ce", "ΟΔΟΣ ΟΔΟΣ. İstanbul ß",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "彩火が好き 👩‍👩‍👧 ​zero", "x" * 5000, "word " * 20_000, "a\x00b \x0b\x0c c",
]


def whole(path: str, text: str | None, end: int) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize(("path", "by_word"), [(WORDS, True), (WORDS, False), (BYTES, False)])
def test_files_hold_the_ids_of_whole_texts(spark, path, by_word):
    rows = [(90 - i if i else None, t, "name") for i, t in enumerate(ODD)] + [(7, "twice", "x"), (7, "twice", "x"), (7, "other", "x")]
    folder = fresh_dir(spark, "test-tokens")
    table = spark.createDataFrame(rows, "key long, body string, start string").repartition(3)
    write_token_files(table, folder, path, 1, "key", "body", by_word)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in found]
    assert [r["start"] for r in found] == np.cumsum([0] + [len(i) for i in ids[:-1]]).tolist()
    assert [r["n_tokens"] for r in found] == [len(i) for i in ids]
    assert sorted(ids) == sorted(whole(path, t, 1) for _, t, _ in rows)
    texts = {k: t for k, t, _ in rows if k != 7}
    assert all(i == whole(path, texts[r["doc_id"]], 1) for r, i in zip(found, ids) if r["doc_id"] != 7)


def test_words_forgotten_are_encoded_again(monkeypatch):
    monkeypatch.setattr("tabulon.llm.tokens.REMEMBERED", 2)
    with open(WORDS, encoding="utf-8") as f:
        encoder = Encoder(f.read(), True)
    for text in ("one two three", "three four", "", "one one five"):
        ids, counts = encoder.encode(pa.array([text, text]))
        assert ids.tolist() == 2 * whole(WORDS, text, 1)[:-1] and counts.tolist() == 2 * [len(ids) // 2]


def test_an_empty_table_gives_no_documents(spark):
    folder = fresh_dir(spark, "test-tokens")
    write_token_files(spark.createDataFrame([], "doc_id int, text string"), folder, WORDS, 1)
    assert read_token_files(spark, folder).isEmpty()


def test_token_query(spark, sf_dir):
    tokenizer = Tokenizer.from_file(WORDS)
    start, want = 0, []
    for row in spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files(spark, sf_dir).collect())) == want
