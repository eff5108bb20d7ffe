"""Very long texts and large groups: same results, bounded memory. All texts and vectors are made up."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tabulon.llm import quality
from tabulon.llm.embeddings import BLOCK, compare_blocks
from tabulon.llm.pii import find_personal_data


def peak_bytes(run) -> int:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_text_with_100_000_addresses(spark):
    text = "Write to " + " or ".join(f"reader{i}@example.org" for i in range(100_000))
    found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["findings"]
    assert [(f["start"], f["end"]) for f in found] == [m.span() for m in re.finditer(r"\w+@example\.org", text)]


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["good", "plain", "words"] if i % 2 else ["x1", "##", "zz9"], 400)) for i in range(60)]
    features, counts = quality.encode([t.encode() for t in texts])
    return quality.fit(features, counts, np.arange(60) % 2.0, epochs=3)


def test_slices_of_a_text_score_like_the_whole(model, monkeypatch):
    rng = np.random.default_rng(6)
    texts = ["", None, "short", *[" ".join(rng.choice(["good", "##", "words", "é"], n)) for n in (300, 5000, 20_000, 7)]]
    whole = model.forward(*quality.encode([quality.text_bytes(t) for t in texts]))["score"]
    monkeypatch.setattr(quality, "SLICE", quality.PASSAGE * 3)
    assert model.score(texts) == pytest.approx(whole, abs=1e-6)
    assert model.score([]).shape == (0,)


def test_memory_for_scoring_does_not_follow_the_text(model):
    text = "some words of a very long text " * 1_000_000
    assert peak_bytes(lambda: model.score([text])) < 300 << 20


def test_two_full_blocks_of_linked_vectors():
    rng = np.random.default_rng(7)
    n, dims = 2 * BLOCK, 768
    unit = rng.normal(1, 0.01, (n, dims))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    rows = pd.DataFrame({
        "node": np.arange(n), "times": 1, "length": dims, "unit": [u.tobytes() for u in unit],
        "right": np.arange(n) >= BLOCK, "a": 0, "b": 1,
    })
    found = []
    assert peak_bytes(lambda: found.append(compare_blocks(0.95)(rows))) < 500 << 20
    assert (found[0]["links"] == BLOCK).all() and len(found[0]) == n and (found[0]["first"] == 0).all()
