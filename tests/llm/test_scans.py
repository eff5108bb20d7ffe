"""Personal data, secrets and licences, against plain statements of their rules."""

from __future__ import annotations

import hashlib
import re
from importlib.resources import files

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.llm import licenses, queries, secrets
from tabulon.llm.pii import find_personal_data

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = {
    "assign": r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
              r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
# All values in these texts are made up for the test.
TEXTS = [
    None, "", " \n", "mail a.b@c.d_x@e.fg, x@y, @z.com and a@b@c.de.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111 1111 1111 11111111, 4111  1111 1111 1111",
    "+1 (017) 555-7713 +49 30 1234567890123456 +1 2", "é\U0001f600 me@example.com \U0001f600 10.0.0.1", "\x00a@b.cd\x00 1.1.1.1",
    "iban DE89 3704 0044 0532 0130 00 or DE88 3704 0044 0532 0130 00, ssn 123-45-6789", "9" * 3000, "a@b.cd " * 400,
    'password:token:abcdefg TOKEN = "abc" Secret=\'aB3/+x.y\' apikey: 123456 api_key=12345', "AKIA" + "A1" * 8 + " AKIAB2",
    "deadbeef" * 3 + "x" + "0123456789abcdef" * 4, "ſecret=abcdefgh toKen=abcdefgh token = \U0001f600 token=abcdef\U0001f600",
]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind: str, match: re.Match) -> bool:
    digits = re.sub("[^0-9]", "", match[0])
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in match[0].split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
        "assign": lambda: len(match[2]) >= 6,
        "access": lambda: len(match[0]) >= 20,
        "hex": lambda: len(match[0]) >= 24,
    }[kind]()


def plain_spans(text: str | None, patterns: dict[str, str]) -> list[tuple[int, int, str]]:
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern) in enumerate(patterns.items())
        for m in re.finditer(pattern, text or "") if holds(kind, m)
    ]
    return [(s, e, k) for s, _, e, k in sorted(found)]


def found_spans(findings, kinds) -> list[tuple[int, int, str]]:
    return [(f["start"], f["end"], f["kind"]) for f in findings if f["kind"] in kinds]


@pytest.fixture(scope="module")
def odd_texts(spark):
    rows = [(i, t, "clash", 0.5) for i, t in enumerate(TEXTS)] + [(None, "x@y.zz", None, None), (3, TEXTS[3], "clash", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, findings string, score double")


def test_personal_data_matches_the_plain_patterns(odd_texts):
    rows = find_personal_data(odd_texts).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = TEXTS[row["doc_id"]] if row["doc_id"] is not None else "x@y.zz"
        assert found_spans(row["findings"], PERSONAL) == plain_spans(text, PERSONAL), text
        for f in row["findings"]:
            assert f["value"].replace("\x01", "\x00") == text[f["start"]:f["end"]]


def test_bank_accounts_and_social_security_numbers_need_checksum_or_context(odd_texts):
    rows = {r["doc_id"]: r["findings"] for r in find_personal_data(odd_texts).collect()}
    kinds = [(f["kind"], f["value"]) for f in rows[9] if f["kind"] not in PERSONAL]
    assert kinds == [("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "123-45-6789")]


@pytest.mark.parametrize("account", ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"])
def test_bank_accounts_end_where_their_country_says(spark, account):
    # Published example accounts, followed by made-up words and numbers.
    after = [" BIC COBADEFFXXX", " Please pay", " 12 May", " A", "", ", 5", "\nDE89370400440532013000"]
    docs = spark.createDataFrame([(i, f"IBAN {account}{a}") for i, a in enumerate(after)], "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        assert [f["value"] for f in row["findings"] if f["kind"] == "iban"][0] == account, after[row["doc_id"]]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text("a1.@-+ ()4é\n", max_size=60), min_size=20, max_size=40))
def test_personal_data_in_random_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        text = texts[row["doc_id"]]
        assert found_spans(row["findings"], PERSONAL) == plain_spans(text, PERSONAL), text


@pytest.mark.parametrize("query, patterns", [(queries.personal_data, PERSONAL), (queries.secret_scan, SECRET)])
def test_span_digests_over_the_documents_table(spark, sf_dir, query, patterns):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = query(spark, sf_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        spans = plain_spans(texts[row["doc_id"]], patterns)
        line = ",".join(f"{k}:{s}:{e}" for s, e, k in spans)
        assert row["base_sha256"] == hashlib.sha256(line.encode()).hexdigest()
        for kind in patterns:
            assert row[f"n_{kind}"] == sum(k == kind for _, _, k in spans)
        assert set(line.split(",")) - {""} <= set(row["spans"].split(","))


def test_secret_patterns_hold_with_and_without_a_model(spark, odd_texts):
    for model in (None, secrets.train(odd_texts)):
        for row in secrets.find_secrets(odd_texts, model).collect():
            text = TEXTS[row["doc_id"]] if row["doc_id"] is not None else "x@y.zz"
            assert found_spans(row["findings"], SECRET) == plain_spans(text, SECRET), text


def test_the_network_learns_labelled_findings(spark):
    # Made-up credentials (random letters and digits) and made-up file names.
    rng = np.random.default_rng(1)
    letters = np.array(list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789"))
    rows = []
    for i in range(600):
        key = "".join(rng.choice(letters, 28)) + "7"
        name = f"holiday_pictures_{rng.integers(1990, 2030)}_{rng.integers(1, 99)}"
        text = f"see {name} and use {key} there"
        rows.append((i, text, [(text.index(key), text.index(key) + len(key))]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets array<struct<start:int,end:int>>")
    model = secrets.train(docs.filter("doc_id < 400"), recall=0.95)
    found = hits = wrong = 0
    for row in secrets.find_secrets(docs.filter("doc_id >= 400"), model).collect():
        start, end = rows[row["doc_id"]][2][0]
        found += 1
        hits += any((f["start"], f["end"]) == (start, end) for f in row["findings"])
        wrong += any(f["end"] <= start for f in row["findings"])
    assert hits >= 0.9 * found and wrong <= 0.05 * found


def test_the_network_learns_from_every_document(spark):
    # A single made-up key among many documents without one.
    docs = spark.range(60000).selectExpr(
        "id AS doc_id", "if(id = 7, 'use k3Xw9Qz7LmT2vB8n there', 'see holiday_pictures_2031 there') AS text",
        "if(id = 7, array(named_struct('start', 4, 'end', 20)), array()) AS secrets")
    assert secrets.train(docs) is not None


def test_thresholds_count_every_finding():
    # 1,000 secrets in three scores: 98 % of them are found from the second score on.
    scores = pd.DataFrame({"logit": [-2.0, 1.0, 3.0, -4.0], "label": [1, 1, 1, 0], "shape": "hex", "count": [20, 480, 500, 900]})
    model = secrets.SecretModel({})
    secrets.calibrate(model, scores, 0.98)
    assert model.thresholds["hex"] == pytest.approx(1 / (1 + np.exp(-model.slope - model.shift)))
    assert model.thresholds["short"] == model.thresholds["mixed"] == 0.5


def test_free_standing_keys_are_found_without_labels(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").filter("length(text) > 200").select("doc_id", "text")
    model = secrets.train(docs.filter("doc_id % 5 > 0"))
    # Made-up keys, put into held-out documents without any keyword.
    rng, rows = np.random.default_rng(7), []
    for i, r in enumerate(docs.filter("doc_id % 5 = 0").collect()):
        letters = "abcdefghijklmnopqrstuvwxyz0123456789" + "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * (i % 2)
        key, at = "".join(rng.choice(list(letters), 12 + i % 4 * 9)), r["text"].find(" ", 100) + 1
        rows.append((i, f"{r['text'][:at]}{key} {r['text'][at:]}", key))
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, key string"), model).collect()
    learned = [[f["value"] for f in r["findings"] if f["kind"] == "learned"] for r in found]
    keys = {i: key for i, _, key in rows}
    assert np.mean([keys[r["doc_id"]] in values for r, values in zip(found, learned, strict=True)]) > 0.9
    assert sum(len(set(v) - {keys[r["doc_id"]]}) for r, v in zip(found, learned, strict=True)) < 0.05 * len(rows)


def test_licences_survive_layout_spelling_and_holder(spark):
    known = {r["license_id"]: r["text"] for r in licenses.known_licenses(spark).collect() if len(r["text"]) > 200}
    mit = "Copyright (c) 2031 Some One\n\n" + " ".join(known["MIT"].upper().split()).replace('"', "'")
    rows = [
        (1, mit, "x"), (2, known["ISC"].replace("\n", "\r\n"), "x"), (3, mit + " More.", "x"), (4, None, None), (5, "", ""),
        (6, "A line.\n  licensed under the Apache Licence, version 2.0\nAnother.\nReleased under the MIT License", "x"),
        (7, "It is not released under the MIT License.", "x"), (1, mit, "x"), (None, "b", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license_id string")
    found = licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()
    got = sorted((r["doc_id"] or 0, r["license_id"], r["notices"]) for r in found)
    assert [(i, x, n) for i, x, n in got if i not in (1, 2)] == [
        (0, None, []), (3, None, []), (4, None, []), (5, None, []), (6, None, ["Apache-2.0", "MIT"]), (7, None, [])]
    assert [x for i, x, _ in got if i == 1] == ["MIT", "MIT"] and [x for i, x, _ in got if i == 2] == ["ISC"]


def test_common_licences_are_known_as_texts_and_by_their_notices(spark):
    folder = files("tabulon.llm").joinpath("license_texts")
    whole = {p.name.removesuffix(".txt"): p.read_text() for p in folder.iterdir()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "BSD-3-Clause"} <= set(whole)
    notices = {
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */": ["BSD-3-Clause", "GPL-2.0-only"],
        "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General"
        " Public\n# License as published by the Free Software Foundation; either\n# version 2.1 of the License, or (at your"
        " option) any later version.\n#\n# More.": ["LGPL-2.1-or-later"],
        " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not"
        " distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "A tool.\nLicensed under the BSD 3-Clause License. See LICENSE for details.": ["BSD-3-Clause"],
        "This project is licensed under the GNU GPL v3 or later.": ["GPL-3.0-or-later"],
        "x = 1\n\n" + whole["MIT"] + "\ny = 2": ["MIT"],
        "We discuss the MIT License.\nGNU General Public License": [],
    }
    holder = whole["BSD-3-Clause"].replace("the copyright holder nor", "Some Institute nor")
    rows = [*whole.items(), ("MIT", "MIT License\n\nCopyright (c) 2031 Some One\n\n" + whole["MIT"]), ("BSD-3-Clause", holder),
            ("GPL-2.0", whole["GPL-2.0"].partition("END OF TERMS")[0]), *((None, f"{text}\n\nz = 3") for text in notices)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect():
        name, text = rows[r["doc_id"]]
        assert r["license_id"] == name, text[:200]
        assert name or r["notices"] == notices[text.removesuffix("\n\nz = 3")], text


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(empty).isEmpty()
    assert secrets.find_secrets(empty, secrets.train(empty)).isEmpty()
    assert licenses.find_licenses(empty, licenses.known_licenses(spark)).isEmpty()
