"""Topics of texts and suggested courses. All texts, members and courses are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tabulon.ml.suggestions import suggest_items
from tabulon.ml import topics as topic_model
from tabulon.ml.topics import find_topics
from tabulon.plans import complaints, members
from tabulon.sources.files import from_rows

from support import spark_rows


@pytest.mark.parametrize("groups, size, words", [(2, 500, 500), (4, 600, 50)])
def test_texts_without_shared_words_get_different_topics(spark, groups, size, words):
    rng = np.random.default_rng(groups)
    rows = [(g * size + i, [f"w{g}x{n}" for n in rng.integers(words, size=rng.integers(20, 40))])
            for g in range(groups) for i in range(size)]
    found, listed = find_topics(from_rows(spark, rows, "id long, words array<string>"), "words")
    held = defaultdict(Counter)
    for r in found.collect():
        assert 0 <= r["topic"] < 8 and 0 < r["weight"] <= 1
        held[r["topic"]][r["id"] // size] += 1
    assert sum(c.total() for c in held.values()) == len(rows)
    assert sum(max(c.values()) for c in held.values()) >= 0.95 * len(rows)
    assert Counter(r["topic"] for r in listed.collect()) == dict.fromkeys(range(8), 10)


def test_topic_weights_settle_within_few_steps(monkeypatch):
    rng = np.random.default_rng(4)
    said = rng.gamma(0.5, 1, (50, 120, 8)).astype(np.float32) + np.float32(0.01)
    times, prior, steps = np.ones((50, 120), np.float32), np.full(8, 1 / 8), []
    plain = topic_model.expected_log
    monkeypatch.setattr(topic_model, "expected_log", lambda x: steps.append(len(x)) or plain(x))
    found = topic_model.topic_weights(said, times, prior)
    shares = np.exp(plain(found))
    again = prior + shares * np.einsum("nw,nwk->nk", times / np.einsum("nwk,nk->nw", said, shares), said)
    assert np.abs(again - found).mean(axis=1).max() < 2e-3 and np.allclose(found.sum(axis=1), 121, atol=1e-2)
    assert sum(steps) < 100 * len(said)


def test_texts_without_words(spark):
    empty = from_rows(spark, [(1, [])], "id long, words array<string>")
    for rows in (empty, empty.filter("id = 2")):
        found, listed = find_topics(rows, "words")
        assert {(r["topic"], r["weight"]) for r in found.collect()} <= {(0, 1 / 8)} and listed.isEmpty()


def test_complaints_have_one_topic_each(spark, odd_dir, tmp_path):
    rows = complaints.complaint_topics(spark, odd_dir, words=str(tmp_path / "words")).collect()
    told = complaints.complaints(spark, odd_dir).filter(r"narrative RLIKE '[\\p{L}\\p{N}]'").select("complaint_id").distinct()
    assert sorted(r["complaint_id"] for r in rows) == sorted(r["complaint_id"] for r in told.collect())
    assert {r["position"] for r in spark.read.parquet(str(tmp_path / "words")).collect()} == set(range(1, 11))


def test_members_are_offered_courses_of_their_own_group(spark):
    rng = np.random.default_rng(3)
    rows = [(f"m{g}-{m}", f"c{g}-{c}") for g in range(5) for m in range(200)
            for c in rng.choice(25, size=rng.integers(5, 11), replace=False)]
    found = suggest_items(from_rows(spark, rows, "m string, c string"), "m", "c").collect()
    assert Counter(r["m"] for r in found) == dict.fromkeys({m for m, _ in rows}, 5)
    assert not {(r["m"], r["c"]) for r in found} & set(rows)
    assert sum(r["m"][1] == r["c"][1] for r in found) >= 0.8 * len(found)


def test_suggestions_are_complete_and_in_order(spark):
    # One member takes all courses but one, another a single one; some rows are repeated or lack a value.
    rows = [("all", f"c{i}") for i in range(40)] + [("one", "c0"), ("one", "c0"), ("two", "c40"), ("two", None), (None, "c1")]
    table = from_rows(spark, rows, "m string, c string")
    found = defaultdict(list)
    for r in sorted(suggest_items(table, "m", "c").collect(), key=lambda r: r["position"]):
        found[r["m"]].append(r)
    assert [r["c"] for r in found["all"]] == ["c40"] and len(found["one"]) == len(found["two"]) == 5
    for offered in found.values():
        assert [r["position"] for r in offered] == list(range(1, len(offered) + 1))
        assert [r["score"] for r in offered] == sorted((r["score"] for r in offered), reverse=True)
    assert spark_rows(suggest_items(table.filter("m = 'x'"), "m", "c")) == []


def test_suggested_courses_of_stored_members(spark, odd_dir):
    found = members.course_suggestions(spark, odd_dir)
    assert found.dtypes == [("row_key", "string"), ("position", "int"), ("course", "string"), ("score", "double")]
    taken = {(r["row_key"], r["qualifier"]) for r in members.cells(spark, odd_dir).filter("family = 'course'").collect()}
    rows = found.collect()
    assert rows and not taken & {(r["row_key"], r["course"]) for r in rows}
