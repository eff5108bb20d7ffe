"""Copies, mixing, packing, models and the pipeline, against brute force on small rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

import corpus_pipeline
from tabulon.llm import embeddings, exact_dedup, language, quality, queries, simhash
from tabulon.llm.components import connected_components
from tabulon.llm.embeddings import near_duplicate_vectors
from tabulon.llm.exact_dedup import combine, exact_duplicates, fingerprint
from tabulon.llm.mixing import mix_sources, take_mix
from tabulon.llm.packing import CAPACITIES, best_fit, pack_documents
from tabulon.llm.simhash import near_duplicates
from tabulon.session import ensure_checkpoint_dir
from tabulon.sources.files import from_rows

SPACE = "[ \t\n\r\x0b\x0c]+"
SCHEMA = "doc_id long, text string, source string, lang string, size long, kept boolean"
LONG = "".join(f"word{i} " for i in range(30_000))
ROWS = [
    (1, "a b  c", "x", "en", 1, True), (2, "a\tb c", "x", None, 1, True), (3, None, None, "en", None, None),
    (4, "", "y", "en", 0, False), (5, " ", "y", "en", 0, False), (6, LONG, "y", "de", 5, True),
    (7, LONG + "x", "x", "de", 5, True), (8, LONG.replace("word9 ", "word9\n"), None, "de", 5, True),
    (9, " a b c", "x", "en", 1, True), (1, "a b  c", "x", "en", 1, True), (10, "!?", "null", "en", 1, True),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def groups(links: list[tuple], nodes) -> dict:
    """Smallest reachable node of every node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def check_exact(rows, found):
    texts = [(r[0], re.sub(SPACE, " ", r[1] or "")) for r in rows]
    same = defaultdict(list)
    for i, text in texts:
        same[text].append(i)
    want = Counter(
        (i, min(same[t]), len(same[t]), i == min(same[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts)
    assert Counter(map(tuple, found.collect())) == want


def test_exact_copies(odd_docs, documents):
    check_exact(ROWS, exact_duplicates(odd_docs))
    check_exact([(r["doc_id"], r["text"]) for r in documents.collect()], exact_duplicates(documents))


def test_equal_fingerprints_of_different_texts_are_told_apart(spark, monkeypatch):
    # Texts of one length share a fingerprint once their bytes weigh nothing.
    texts = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (4, "xyz"), (5, "cd")], "doc_id long, text string")
    prints = texts.selectExpr("7L as print", "cast(length(text) as long) as length", "text")
    repeated = prints.groupBy("print", "length").count().filter("count > 1")
    monkeypatch.setattr(exact_dedup, "_repeated_slots", lambda groups: np.full((1 << 20) + 4096, 255, np.uint8))
    real = fingerprint(b"ab")
    assert exact_dedup.colliding_prints(texts, repeated).count() == 0
    assert combine(combine(0, 97, 1, 0), 98, 1, 0) == real >> 31


def plain_simhash(text: str | None, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(odd_docs, documents):
    for docs in (odd_docs, documents.limit(300)):
        rows = docs.select("doc_id", "text").collect()
        prints = [(r["doc_id"], plain_simhash(r["text"], 3)) for r in rows]
        links = [(a, b) for a, x in prints for b, y in prints if a < b and (x ^ y).bit_count() <= 3]
        component = groups(links, {i for i, _ in prints})
        ids = [r["doc_id"] for r in rows]
        found = near_duplicates(docs.filter(docs["doc_id"].isin(ids)), 3, 3)
        assert Counter(map(tuple, found.collect())) == Counter((i, f"{p:016x}", component[i]) for i, p in prints)


@pytest.mark.parametrize("distance, run", [(0, 4), (3, 5), (3, 1000), (8, 30)])
def test_fingerprint_links_lose_nothing(spark, monkeypatch, distance, run):
    monkeypatch.setattr(simhash, "RUN", run)
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 1 << 64, 12, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 9), replace=False)) for _ in range(240)]
    values = sorted({int(np.uint64(f) ^ centres[i % 12]) for i, f in enumerate(flips)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "print long"), distance).collect()
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance]
    assert groups([tuple(x) for x in links], signed) == groups(near, signed)
    assert {tuple(sorted(x)) for x in links} <= set(near) | {
        (a, b) for a, b in links if groups(near, signed)[a] == groups(near, signed)[b]}


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)] + [(5000, 5000), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    want = {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(200)}
    assert {r["node"]: r["component"] for r in found} == want and len(found) == len(want)


def plain_targets(sizes: dict) -> dict:
    """Targets by sharing out again and again what a full source can't take."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, total = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in sizes if s not in full]
        left = total - sum(full.values())
        share = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        full |= {s: 2 * sizes[s] for s in over}


def test_source_mix(odd_docs, documents):
    for docs in (odd_docs, documents):
        rows = docs.select("doc_id", "text", "source").collect()
        words = [len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows]
        sizes, source = Counter(), {r["doc_id"]: r["source"] for r in rows}
        for r, n in zip(rows, words, strict=True):
            sizes[r["source"]] += n
        targets = plain_targets(sizes)
        found = mix_sources(docs).collect()
        assert Counter((r["doc_id"], r["size"]) for r in found) == Counter(
            (r["doc_id"], n) for r, n in zip(rows, words, strict=True))
        taken = Counter()
        for r in found:
            s = source[r["doc_id"]]
            assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(targets[s])
            assert 0 <= r["taken"] <= 2 * r["size"]
            taken[s] += r["taken"]
        assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
        assert sorted(map(tuple, mix_sources(docs.repartition(3)).collect())) == sorted(map(tuple, found))


def test_the_mixed_corpus_holds_the_words_taken(documents):
    mix = mix_sources(documents)
    # Extra columns may have the names that the operator uses itself.
    clashing = documents.withColumns({c: F.lit(c) for c in ("id", "from", "place", "last", "passes", "turn", "document", "_id")})
    out = take_mix(clashing)
    assert out.columns == clashing.columns and out.filter("last = 'last' AND `from` = 'from'").count() == out.count()
    words = Counter()
    for r in out.collect():
        words[r["doc_id"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
    assert words == Counter({r["doc_id"]: r["taken"] for r in mix.collect() if r["taken"]})


def test_packing_places_every_word_once(odd_docs, documents):
    for docs in (odd_docs, documents):
        texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
        rows = pack_documents(docs, with_text=True).collect()
        whole = defaultdict(list)
        for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
            whole[r["doc_id"]].append(r["text"])
            assert r["words"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
            assert (r["sequence_id"] is None) == (r["words"] == 0)
        assert {i: Counter("".join(t)) for i, t in whole.items()} == {
            i: sum((Counter(t) for j, t in texts if j == i), Counter()) for i, _ in texts}
        sequences = defaultdict(list)
        for r in rows:
            if r["words"]:
                sequences[r["sequence_id"]].append(r)
        for parts in sequences.values():
            end = 0
            for r in sorted(parts, key=lambda r: r["position"]):
                assert r["position"] == end
                end += r["words"]
            assert {r["capacity"] for r in parts} == {min(c for c in CAPACITIES if c >= end)}


def test_best_fit_wastes_little():
    sizes = np.random.default_rng(3).lognormal(5.5, 1, 5000).astype(int).clip(1, 4096)
    _, _, _, capacity = best_fit(sizes, CAPACITIES)
    assert sizes.sum() / capacity.sum() > 0.98
    alone = np.array(CAPACITIES)[np.searchsorted(CAPACITIES, sizes)]
    assert capacity.sum() < 0.8 * alone.sum()


@pytest.mark.parametrize("mean", [4, 5, 6.5])
def test_sequences_fill_as_well_in_ten_windows_as_in_one(mean):
    sizes = np.random.default_rng(4).lognormal(mean, 1, 20_000).astype(int).clip(1, 4096)
    whole = best_fit(sizes, CAPACITIES)[3].sum()
    closed, held, limits = 0, [], []
    for part in np.array_split(sizes, 10):
        _, _, content, capacity = best_fit(part, CAPACITIES, held=held, limits=limits)
        assert (capacity[:len(held)] == limits).all() and (content[:len(held)] >= held).all()
        closed += capacity[content == capacity].sum()
        held, limits = content[content < capacity], capacity[content < capacity]
    assert closed + sum(limits) <= 1.01 * whole


def test_sequences_that_wait_for_later_documents_stay_whole(spark):
    # Made-up texts in one partition, more than are packed at once.
    docs = spark.range(20_000, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.pmod(F.xxhash64("id"), F.lit(700)) + 1).cast("int")).alias("text"))
    found = pack_documents(docs).groupBy("sequence_id").agg(
        F.sum("words").alias("words"), F.collect_set("capacity").alias("capacity"), F.count("*").alias("documents"),
        F.array_sort(F.collect_list(F.struct("position", "words"))).alias("parts"))
    rows = found.collect()
    assert sum(r["documents"] for r in rows) == 20_000
    for r in rows:
        assert r["capacity"] == [min(c for c in CAPACITIES if c >= r["words"])]
        ends = np.cumsum([0] + [p["words"] for p in r["parts"]])
        assert [p["position"] for p in r["parts"]] == ends[:-1].tolist()


def test_language_of_held_out_documents(spark, sf_dir, documents):
    lang = {r["doc_id"]: r["lang"] for r in documents.collect()}
    rows = queries.document_language(spark, sf_dir).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r["held_out"]]
    assert np.mean([r["lang_pred"] == lang[r["doc_id"]] for r in held]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == len(lang)


def test_language_of_odd_texts(spark, odd_docs):
    model = language.train(odd_docs)
    found = {r["doc_id"]: r for r in language.identify(odd_docs, model).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {3, 4, 5, 10}
    assert found[7]["lang_pred"] == "de"
    nothing = language.train(odd_docs.filter("doc_id < 0"))
    assert {r["lang_pred"] for r in language.identify(odd_docs, nothing).collect()} == {"und"}


def test_phrases_are_the_longest_matches():
    sample, text = b"the cat sat on the mat", b"that cat on a mat"
    model = language.build_model({"en": sample})
    count, i = 0, 0
    while i < len(text):
        n = 1
        while i + n < len(text) and text[i:i + n + 1] in sample:
            n += 1
        count, i = count + 1, i + n
    assert model.phrases([np.frombuffer(text, np.uint8)])[0, 0] == count


def test_a_tiny_language_wins_no_other_texts(spark, documents):
    # Made-up languages: one with a single short text, one without any letters.
    rows = documents.select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, "ok", "xx"), (-2, "12 !", "yy")], rows.schema)
    model = language.train(rows.union(odd))
    assert "xx" in model.languages and "yy" not in model.languages
    found = language.identify(rows, model).join(rows, "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98
    assert language.train(odd.filter("lang = 'yy'")).languages == []


def test_quality_of_held_out_documents(spark, sf_dir):
    label = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    rows = queries.document_quality(spark, sf_dir).collect()
    assert all(r["predicted"] == int(r["score"] >= 0.3) and 0 <= r["score"] <= 1 for r in rows)
    held = [(r["score"], label[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in label]
    good, bad = ([s for s, q in held if q == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_quality_gradients_match_differences():
    features, counts = quality.encode([quality.text_bytes(t) for t in ("A b c. " * 300, "", None, "x\x00y é")])
    labels = np.array([1.0, 0.0, 1.0, 0.0])
    model = quality.fit(features.astype(float), counts, labels, epochs=1)

    def loss() -> float:
        p = model.forward(features, counts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    slopes = quality._gradients(model.weights, model.forward(features, counts), labels)
    for name, weight in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        before = weight[at]
        weight[at] = before + 1e-5
        up = loss()
        weight[at] = before - 1e-5
        assert (up - loss()) / 2e-5 == pytest.approx(slopes[name][at], rel=1e-3, abs=1e-7), name
        weight[at] = before


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 12))
    near = np.repeat(base, 12, axis=0) + rng.normal(size=(480, 12)) * 0.18
    vectors = [[float(x) for x in v] for v in near.astype(np.float32)]
    vectors += [vectors[3]] * 5 + [[2 * x for x in vectors[3]], None, [], [0.0] * 12, [1.0, None] + [0.0] * 10]
    vectors += [[float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 0.0], [1.0] + [0.0] * 11, [3e38] * 12, [1e-30] * 12]
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    usable = {i: np.array(v, dtype=float) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = [(a, b) for a in unit for b in unit if a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    count, component = Counter(a for a, _ in links), groups(links, range(len(vectors)))
    want = {(i, count[i], component[i], component[i] == i) for i in range(len(vectors))}
    assert {tuple(r) for r in near_duplicate_vectors(docs).collect()} == want


def test_vectors_travel_to_few_partners(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2000, 24))
    vectors[1000:] = vectors[:1000] + rng.normal(size=(1000, 24)) * 0.1
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    compare, sent = embeddings.compare_blocks, spark.sparkContext.accumulator(0)

    def counted(*options):
        of_runs = compare(*options)

        def count(rows):
            sent.add(len(rows))
            return of_runs(rows)

        return count

    monkeypatch.setattr(embeddings, "compare_blocks", counted)
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    docs = from_rows(spark, [(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(docs).collect()}
    assert found == dict(enumerate(((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()))
    # The vectors fill 100 blocks.
    assert 2000 <= sent.value <= 10 * 2000


def test_empty_tables_give_empty_results(spark, odd_docs):
    empty = odd_docs.filter("doc_id < 0")
    for operator in (exact_duplicates, near_duplicates, mix_sources, pack_documents):
        assert operator(empty).isEmpty()
    assert quality.score_quality(empty, quality.train(empty, empty.withColumn("quality", empty["size"]))).isEmpty()
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, documents, odd_docs):
    for docs in (documents, odd_docs.withColumnRenamed("size", "id")):
        rows = docs.select("doc_id", "text").distinct().collect()
        for name, stage in corpus_pipeline.STAGES[:4]:
            docs = stage(spark, docs, "")
            assert docs.columns[:2] == ["doc_id", "text"], name
            if name == "exact copies":
                texts = {re.sub(SPACE, " ", r["text"] or "") for r in rows}
                kept = [re.sub(SPACE, " ", r["text"]) for r in docs.select("text").distinct().collect()]
                assert len(kept) == len(set(kept))
                assert set(kept) == {t for t in texts if any(c.isalpha() for c in t)}
        assert corpus_pipeline.packed(spark, docs, "").count() >= docs.count()


def test_pipeline_decides_by_row(spark):
    words = [" ".join(f"{chr(97 + i)}{chr(97 + j)}word" for j in range(20)) for i in range(4)]
    # A repeated row, an id shared by a copy and another text, and missing ids.
    rows = [(1, words[0])] * 5 + [(2, words[1]), (3, words[1]), (3, words[2]), (None, words[3]), (None, words[3])]
    docs = spark.createDataFrame([(i, t, "x", "en") for i, t in rows], "doc_id long, text string, source string, lang string")
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        kept = stage(spark, docs, "").collect()
        assert sorted(r["text"] for r in kept) == sorted(words)
    # One source: the target is one and a half times its words.
    mix = corpus_pipeline.mixed(spark, docs, "").collect()
    assert sum(len(r["text"].split()) for r in mix) == 300 and len(mix) == 15
    assert any(r["doc_id"] is None for r in mix)


def test_pipeline_keeps_texts_without_known_languages(spark):
    texts = ["a b c", "\u4f60\u597d", "12 !?", None, "", "\u00e9"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 5]


def test_pipeline_names_missing_languages(documents):
    known = {r["doc_id"]: r["lang"] for r in documents.collect()}
    gaps = documents.withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string")) % 3 > 0, F.col("lang")))
    named = corpus_pipeline.with_language(documents.sparkSession, gaps, "").collect()
    right = [r["lang"] == known[r["doc_id"]] for r in named if known[r["doc_id"]]]
    assert sum(right) > 0.98 * len(right) and all(r["lang"] for r in named)


def test_pipeline_leaves_only_its_result(spark, sf_dir):
    work = os.path.join(ensure_checkpoint_dir(spark).removeprefix("file:"), "work")
    before = set(os.listdir(work)) if os.path.isdir(work) else set()
    result = corpus_pipeline.run(spark, sf_dir)
    assert len(set(os.listdir(work)) - before) == 1 and result.count() > 0
