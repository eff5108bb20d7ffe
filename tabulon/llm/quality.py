"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, of which only the document has a label. Every
passage is encoded from its characters and words, a gated attention network
learns how much each passage counts, and the weighted mean of the encoded
passages gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 1024
PAIR_BUCKETS = 96
FEATURES = PAIR_BUCKETS + 10
HIDDEN, GATE = 24, 12
# Bytes that are encoded at once; a multiple of the passage size.
SLICE = PASSAGE << 11


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each byte pair, class of each byte, and a random number per byte for word hashes."""
    rng = np.random.default_rng(7)
    pairs = rng.integers(0, PAIR_BUCKETS, 1 << 16).astype(np.int32)
    classes = np.full(256, 4, dtype=np.int32)  # punctuation and control characters
    for i in range(256):
        if chr(i).isascii():
            classes[i] = 0 if chr(i).islower() else 1 if chr(i).isupper() else 2 if chr(i).isdigit() else classes[i]
        else:
            classes[i] = 5
    classes[[9, 10, 11, 12, 13, 32]] = 3
    return pairs, classes, rng.integers(0, 1 << 62, 256, dtype=np.uint64)


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def encode(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and how many passages each text has.

    Passages are consecutive pieces of ``PASSAGE`` bytes, so the whole text is
    covered; an empty text is one empty passage. Features are the frequencies
    of hashed byte pairs, the shares of character classes, the mean length of
    words, and how many words repeat the one before or another in the passage.
    """
    pairs, classes, random = _tables()
    counts = np.array([max(1, -(-len(r) // PASSAGE)) for r in raw])
    total = int(counts.sum())
    # Texts start at multiples of the passage size, filled up with zero bytes.
    data = np.frombuffer(b"".join(r.ljust(n * PASSAGE, b"\0") for r, n in zip(raw, counts, strict=True)), np.uint8)
    passage = np.repeat(np.arange(total, dtype=np.int64), PASSAGE)
    filled = np.flatnonzero(data)
    data, passage = data[filled], passage[filled]
    out = np.zeros((total, FEATURES), dtype=np.float32)
    if not len(data):
        return out, counts
    size = np.maximum(np.bincount(passage, minlength=total), 1)[:, None]
    inside = passage[1:] == passage[:-1]
    both = pairs[data[:-1].astype(np.int32) << 8 | data[1:]]
    seen = np.bincount((passage[1:] * PAIR_BUCKETS + both)[inside], minlength=total * PAIR_BUCKETS)
    out[:, :PAIR_BUCKETS] = np.sqrt(seen.reshape(total, -1) / size)
    kinds = classes[data]
    out[:, PAIR_BUCKETS:PAIR_BUCKETS + 6] = np.bincount(passage * 6 + kinds, minlength=total * 6).reshape(-1, 6) / size
    # Words: a sum of random numbers per byte stands for each.
    letter = kinds != 3
    begin = np.flatnonzero(letter & np.concatenate([[True], ~letter[:-1] | ~inside]))
    if len(begin):
        hashes = np.add.reduceat(np.where(letter, random[data], np.uint64(0)), begin)
        home = passage[begin]
        words = np.maximum(np.bincount(home, minlength=total), 1)
        again = (hashes[1:] == hashes[:-1]) & (home[1:] == home[:-1])
        order = np.lexsort((hashes, home))
        hashes, sorted_home = hashes[order], home[order]
        copies = (hashes[1:] == hashes[:-1]) & (sorted_home[1:] == sorted_home[:-1])
        out[:, -4] = np.bincount(home[1:][again], minlength=total) / words
        out[:, -3] = np.bincount(sorted_home[1:][copies], minlength=total) / words
        out[:, -2] = np.minimum(size[:, 0] / words, 40) / 40
    out[:, -1] = size[:, 0] / PASSAGE
    return out, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the encoder, the gated attention and the classifier."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Score of each document, with everything on the way to it."""
        w = self.weights
        x = (features - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        tanh, gate = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        bag = np.repeat(np.arange(len(counts)), counts)
        energy = (tanh * gate) @ w["attend"]
        most = np.maximum.reduceat(energy, first)
        energy = np.exp(energy - most[bag])
        total = np.add.reduceat(energy, first)
        attention = energy / total[bag]
        pooled = np.add.reduceat(h * attention[:, None], first)
        score = _sigmoid(pooled @ w["out"] + w["out_bias"])
        return {"x": x, "h": h, "tanh": tanh, "gate": gate, "bag": bag, "attention": attention,
                "pooled": pooled, "mass": most + np.log(total), "score": score}

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Score of each text. Long ones are encoded in slices, which weigh by the attention that each draws."""
        owner, pooled, mass = [], [], []
        waiting: list[bytes] = []

        def flush() -> None:
            found = self.forward(*encode(waiting))
            pooled.append(found["pooled"])
            mass.append(found["mass"])
            waiting.clear()

        size = 0
        for i, text in enumerate(texts):
            data = text_bytes(text)
            for start in range(0, max(len(data), 1), SLICE):
                waiting.append(data[start:start + SLICE])
                owner.append(i)
                size += len(waiting[-1]) + PASSAGE
                if size >= SLICE:
                    flush()
                    size = 0
        if waiting:
            flush()
        if not owner:
            return np.zeros(0)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        weight = np.concatenate(mass)
        weight = np.exp(weight - np.maximum.reduceat(weight, first)[owner])
        weight /= np.add.reduceat(weight, first)[owner]
        whole = np.add.reduceat(np.concatenate(pooled) * weight[:, None], first)
        return _sigmoid(whole @ self.weights["out"] + self.weights["out_bias"])


def _gradients(w: dict, f: dict, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    d_out = (f["score"] - labels) / len(labels)
    d_pooled = (d_out[:, None] * w["out"])[f["bag"]]
    by_passage = (d_pooled * f["h"]).sum(axis=1)
    mean = np.bincount(f["bag"], by_passage * f["attention"])[f["bag"]]
    d_energy = (f["attention"] * (by_passage - mean))[:, None] * w["attend"]
    d_tanh = d_energy * f["gate"] * (1 - f["tanh"] ** 2)
    d_gate = d_energy * f["tanh"] * f["gate"] * (1 - f["gate"])
    d_h = d_pooled * f["attention"][:, None] + d_tanh @ w["value"].T + d_gate @ w["gate"].T
    d_x = d_h * (1 - f["h"] ** 2)
    gated = f["tanh"] * f["gate"]
    return {
        "encode": f["x"].T @ d_x, "encode_bias": d_x.sum(axis=0), "value": f["h"].T @ d_tanh,
        "gate": f["h"].T @ d_gate, "out": f["pooled"].T @ d_out, "out_bias": d_out.sum(keepdims=True),
        "attend": gated.T @ (f["attention"] * (by_passage - mean)),
    }


def fit(
    features: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 40, rate: float = 0.01
) -> QualityModel:
    """Train on encoded documents, in mini-batches with adaptive steps. The same input gives the same model."""
    rng = np.random.default_rng(11)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    weights = {
        "encode": draw(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN), "value": draw(HIDDEN, GATE),
        "gate": draw(HIDDEN, GATE), "attend": draw(GATE), "out": draw(HIDDEN), "out_bias": np.zeros(1),
    }
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 1e-2, weights)
    first = np.concatenate([[0], np.cumsum(counts)])
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(counts))
        for i in range(0, len(order), 64):
            chosen = order[i:i + 64]
            rows = np.concatenate([np.arange(first[j], first[j + 1]) for j in chosen])
            found = model.forward(features[rows], counts[chosen])
            step += 1
            for k, g in _gradients(weights, found, labels[chosen]).items():
                g = g + 1e-4 * weights[k]
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                weights[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", per_class: int = 1500, passages: int = 64,
) -> QualityModel | None:
    """Learn from a bounded sample of labelled documents; None if a class is missing.

    About ``per_class`` documents of each class are chosen by a hash of their
    id. Of a longer document, ``passages`` passages spread over its whole length
    are used. Classes weigh as they occur among the labels.
    """
    marked = labels.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"),
        (F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.lit("quality")), F.lit(1 << 30)) / (1 << 30)).alias("draw"),
    ).filter("id IS NOT NULL AND label IN (0, 1)")
    sizes = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = [min(1.0, per_class / sizes[k]) for k in (0, 1)]
    drawn = marked.filter(F.col("draw") < F.when(F.col("label") == 0, share[0]).otherwise(share[1])).drop("draw")

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                data = text_bytes(text)
                last = max(0, len(data) - 1) // PASSAGE
                starts = np.unique(np.linspace(0, last, passages).astype(int)) * PASSAGE
                found, _ = encode([data[s:s + PASSAGE] for s in starts])
                rows.append(found.tobytes())
            yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"], "features": rows})

    # The sample is bounded by per_class, so it can be sent to every task.
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sample = texts.join(F.broadcast(drawn), "id").mapInPandas(
        encoded, "id string, label int, features binary"
    ).toPandas().sort_values(["id", "features"])
    bags = [np.frombuffer(f, np.float32).reshape(-1, FEATURES) for f in sample["features"]]
    if sample["label"].nunique() < 2:
        return None
    model = fit(np.concatenate(bags), np.array([len(b) for b in bags]), sample["label"].to_numpy(float))
    # The sample is balanced; bring the odds back to those of all labels.
    model.weights["out_bias"] += np.log(share[0] / share[1])
    return model


def score_quality(
    docs: DataFrame, model: QualityModel | None, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score of every document: its id, ``score`` (0 to 1, higher is better) and ``predicted`` (0 or 1).

    NULL and empty texts are scored as one empty passage. Without a model every
    score is 0.5. Repeated rows give repeated results.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = 0.5 if shared.value is None else shared.value.score(batch["text"])
            yield pd.DataFrame({"id": batch["id"], "score": scores})

    found = rows.mapInPandas(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return found.select(
        F.col("id").alias(id_col), "score", F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted")
    )
