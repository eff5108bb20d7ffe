"""Feeds without line breaks, cut into pieces everywhere, and the inventory of JSON fields."""

from __future__ import annotations

import io
import json
from collections import Counter

import pytest

from tabulon.plans import messages
from tabulon.session import fresh_dir
from tabulon.sources.feeds import objects_from, read_feed, structure, unescaped, write_feed

from support import assert_same_bag, duck_rows, spark_rows

# Made up for the test: braces, quotes and escapes in texts, nesting, and characters of several bytes.
OBJECTS = [
    {}, {"a": "}{"}, {"a": '"'}, {"a": "\\"}, {"a": '\\"{'}, {"a": "\\\\", "b": {"c": [{"d": "}"}]}}, {"é彩": "火👍}"}, {"a": 1},
]
TEXTS = [json.dumps(o, ensure_ascii=i % 2 == 0) for i, o in enumerate(OBJECTS * 2)]


def test_every_cut_gives_all_objects():
    import numpy as np

    feed = "".join(TEXTS).encode()
    file = io.BytesIO(feed)
    for size in (1, 2, 3, 7, 20, len(feed)):
        found, inside, depth, escaped = [], False, 0, False
        for start in range(0, len(feed), size):
            end = min(start + size, len(feed))
            found += objects_from(file, start, end, inside, depth)
            data = np.frombuffer(feed[start:end], np.uint8)
            quotes, (_, steps), before = structure(data, escaped)
            depth += int(steps[(before + inside) % 2 == 0].sum())
            escaped = data[-1] == ord("\\") and bool(unescaped(data, escaped)[-1])
            inside = (quotes + inside) % 2 == 1
        assert [f.decode() for f in found] == TEXTS, size


@pytest.mark.parametrize("piece", [5, 64, 1 << 20])
def test_feeds_are_read_back(spark, piece):
    table = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "json string").repartition(2)
    files = write_feed(table, "json", fresh_dir(spark, "test-feed"))
    assert Counter(r["value"] for r in read_feed(spark, files, piece).collect()) == Counter(TEXTS)
    assert read_feed(spark, []).isEmpty()


def test_inventory_of_nested_fields(spark):
    texts = ['{"a": [1, {"b": null}, [true, "x"]], "a.b": {}}', '{"a": 1.5, "a": "last"}', "no JSON", '{"a": {"b": 2}}']
    found = messages.json_inventory(spark.createDataFrame([(t,) for t in texts], "t string"), "t").collect()
    assert {(r["path"], r["type"]): r["count"] for r in found} == {
        ("$.a", "array"): 1, ("$.a", "string"): 1, ("$.a", "object"): 1, ("$.a[*]", "number"): 1, ("$.a[*]", "object"): 1,
        ("$.a[*]", "array"): 1, ("$.a[*].b", "null"): 1, ("$.a[*][*]", "boolean"): 1, ("$.a[*][*]", "string"): 1,
        ("$.a.b", "object"): 1, ("$.a.b", "number"): 1,
    }


def test_inventory_of_messages(spark, duck, odd_duck, sf_dir, odd_dir):
    for con, folder in ((duck, sf_dir), (odd_duck, odd_dir)):
        found = spark_rows(messages.message_field_inventory(spark, folder))
        assert_same_bag(found, duck_rows(con, messages.MESSAGE_FIELD_INVENTORY_SQL))
