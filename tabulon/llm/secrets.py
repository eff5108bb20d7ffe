"""Secrets in free text: patterns, and a character network over every candidate.

Patterns find assignments, access keys and long hexadecimal strings; these are
always reported. Every other long token is a candidate too, and so is every
shorter one that is no plain word or number. A small convolutional network in
numpy reads the characters of a candidate and of its surroundings. It is trained
on the labelled findings of all documents, in shares that fit one task; its
scores are calibrated on findings kept aside, and the thresholds are the highest
ones that still find the wanted share of the secrets among these.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import materialize

KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


ASSIGN = re.compile(
    f"({'|'.join(map(_either_case, ('password', 'passwd', 'secret', 'token')))}|{_either_case('api')}_?"
    rf"{_either_case('key')})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]+")
TOKEN = re.compile("[A-Za-z0-9+/_=-]{8,}")
LONG = 16
PIECE = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
# So many words, numbers and paths of a document show the network what is no secret.
ORDINARY = 2
# Alphabets of the random keys that show the network what a free-standing secret looks like.
LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = (LOWER + LOWER.upper() + DIGITS, LOWER + DIGITS, LOWER.upper() + DIGITS, LOWER + LOWER.upper() + DIGITS + "-_",
             LOWER + LOWER.upper() + DIGITS + "+/", "abcdef" + DIGITS)
KINDS = ("assign", "access", "hex", "learned")

# A candidate is read in a frame of fixed width: some characters before it, its
# first and last ones, and some after it.
BEFORE, VALUE, AFTER = 24, 40, 12
FRAME = BEFORE + VALUE + AFTER
CHANNELS, WIDTH, FILTERS = 8, 5, 16
SIZES = {"embed": (128, CHANNELS), "filters": (WIDTH * CHANNELS, FILTERS), "bias": (FILTERS,), "out": (4 * FILTERS,),
         "out_bias": (1,)}
# About so many findings are learned from in one task.
SHARE = 1 << 14


@dataclass(frozen=True)
class Candidate:
    kind: str
    start: int
    end: int


def plain(value: str) -> bool:
    """Whether a value is a word, written in the usual ways, or a number."""
    return value.isdigit() or value.isalpha() and (value.islower() or value.isupper() or value[1:].islower())


def key_like(value: str) -> bool:
    """Whether letters and digits change too often for words, numbers, dates or names joined together."""
    if plain(value):
        return False
    pieces = PIECE.findall(value)
    return len(pieces) >= 4 and sum(map(len, pieces)) < 2.5 * len(pieces) and sum(map(str.isalpha, value)) >= 3


def candidates(text: str) -> list[Candidate]:
    """Every candidate: what the patterns confirm, and other tokens that are long or no plain word or number ("learned")."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [Candidate("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for token in TOKEN.finditer(text):
        # Long access keys and hexadecimal runs lie within one token.
        start, end = token.span()
        if end - start < LONG:
            if not plain(token[0]):
                found.append(Candidate("learned", start, end))
            continue
        inner = [Candidate("access", *m.span()) for m in ACCESS.finditer(text, start, end) if len(m[0]) >= 20]
        inner += [Candidate("hex", *m.span()) for m in HEX.finditer(text, start, end) if len(m[0]) >= 24]
        found += inner
        if not inner:
            found.append(Candidate("learned", start, end))
    covered = sorted((c.start, c.end) for c in found if c.kind == "assign")
    starts = np.array([s for s, _ in covered])

    def inside(c: Candidate) -> bool:
        i = int(np.searchsorted(starts, c.start, "right")) - 1
        return i >= 0 and c.start < covered[i][1]

    found = [c for c in found if c.kind != "learned" or not covered or not inside(c)]
    return sorted(found, key=lambda c: (c.start, KINDS.index(c.kind)))


def shape(value: str) -> str:
    """Which threshold applies to a value."""
    if len(value) < LONG:
        return "short"
    return "hex" if re.fullmatch("[0-9a-fA-F-]+", value) else "mixed"


def ordinary(text: str, found: list[Candidate]) -> list[Candidate]:
    """Some words, numbers and paths of a text, spread over it, that are no candidates."""
    taken = {i for c in found for i in range(c.start, c.end)}
    rest = [(s, e) for s, e in (m.span() for m in TOKEN.finditer(text)) if s not in taken and e - 1 not in taken]
    return [Candidate("learned", *span) for span in rest[::max(1, len(rest) // ORDINARY)][:ORDINARY]]


def random_key(rng: np.random.Generator) -> str:
    """A key of 10 to 48 random characters."""
    return "".join(rng.choice(list(ALPHABETS[rng.integers(len(ALPHABETS))]), rng.integers(10, 49)))


def frame(text: str, start: int, end: int, context: bool = True, name: int | None = None) -> np.ndarray:
    """Character codes of a candidate and its surroundings; 0 where there is none.

    ``name`` is where the name that a value is assigned to starts: it is then
    left out, as if the value stood alone in the text.
    """
    value = text[start:end]
    if len(value) > VALUE:
        value = value[:VALUE // 2] + value[-VALUE // 2:]
    ahead = start if name is None else name
    before = text[max(0, ahead - BEFORE):ahead] if context else ""
    after = text[end:end + AFTER] if context else ""
    line = before.rjust(BEFORE, "\0") + value.ljust(VALUE, "\0") + after.ljust(AFTER, "\0")
    return np.frombuffer(line.encode("latin-1", "replace"), np.uint8) & 127


@dataclass
class SecretModel:
    """The network's weights, its calibration and a threshold per shape of value."""

    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def forward(self, frames: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        codes = np.lib.stride_tricks.sliding_window_view(frames, WIDTH, axis=1)
        windows = w["embed"][codes].reshape(len(frames), -1, WIDTH * CHANNELS)
        maps = np.maximum(windows @ w["filters"] + w["bias"], 0)
        # Context and value are pooled apart, so their order matters.
        parts = (slice(0, BEFORE), slice(BEFORE, BEFORE + VALUE - WIDTH + 1), slice(BEFORE + VALUE - WIDTH + 1, None))
        peaks = [maps[:, p].argmax(axis=1) + (p.start or 0) for p in parts]
        rows = np.arange(len(frames))[:, None]
        pooled = np.hstack([maps[rows, peak, np.arange(FILTERS)] for peak in peaks] + [maps[:, parts[1]].mean(axis=1)])
        return {"codes": codes, "windows": windows, "maps": maps, "peaks": peaks, "pooled": pooled,
                "logit": pooled @ w["out"] + w["out_bias"]}

    def score(self, frames: np.ndarray) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        if not len(frames):
            return np.empty(0)
        logit = self.slope * self.forward(frames)["logit"] + self.shift
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _step(w: dict, found: dict, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    n = len(labels)
    d_out = (1 / (1 + np.exp(-np.clip(found["logit"], -30, 30))) - labels) / n
    d_pooled = d_out[:, None] * w["out"]
    d_maps = np.zeros_like(found["maps"])
    rows = np.arange(n)[:, None]
    for i, peak in enumerate(found["peaks"]):
        np.add.at(d_maps, (rows, peak, np.arange(FILTERS)), d_pooled[:, i * FILTERS:(i + 1) * FILTERS])
    inner = slice(BEFORE, BEFORE + VALUE - WIDTH + 1)
    d_maps[:, inner] += d_pooled[:, None, -FILTERS:] / (VALUE - WIDTH + 1)
    d_maps *= found["maps"] > 0
    flat = d_maps.reshape(-1, FILTERS)
    d_windows = (flat @ w["filters"].T).reshape(-1, CHANNELS)
    codes = found["codes"].reshape(-1)
    d_embed = np.stack([np.bincount(codes, d, len(w["embed"])) for d in d_windows.T], axis=1)
    return {
        "filters": found["windows"].reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0),
        "embed": d_embed, "out": found["pooled"].T @ d_out, "out_bias": d_out.sum(keepdims=True),
    }


def named(values: np.ndarray) -> dict[str, np.ndarray]:
    """The network's arrays as views of one long vector."""
    cuts = np.cumsum([np.prod(size) for size in SIZES.values()])[:-1]
    return {name: part.reshape(size) for (name, size), part in zip(SIZES.items(), np.split(values, cuts), strict=True)}


def learn(state: np.ndarray, step: int, frames: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and their two moments (the rows of ``state``) after one pass over labelled frames."""
    state = state.copy()
    weights, mean, square = map(named, state)
    model = SecretModel(weights)
    order = np.random.default_rng(step).permutation(len(labels))
    for i in range(0, len(order), 64):
        chosen = order[i:i + 64]
        step += 1
        for k, g in _step(weights, model.forward(frames[chosen]), labels[chosen]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            weights[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return state


def _codes(frames: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(frames), np.uint8).reshape(-1, FRAME)


def _lesson(state: np.ndarray, step: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def taught(share: pd.DataFrame) -> pd.DataFrame:
        share = share.sort_values(["frame", "label"])
        after = learn(state, step, _codes(share["frame"]), share["label"].to_numpy(np.float32))
        return pd.DataFrame({"share": [share["share"].iloc[0]], "size": [len(share)], "state": [after.ravel()]})

    return taught


def fit(findings: DataFrame, recall: float = 0.98, rounds: int = 8) -> SecretModel:
    """Train on stored findings (frame, label, shape); a quarter is kept aside for calibration and thresholds.

    The findings are dealt into shares. Each round learns from the next shares,
    every one in a task of its own and from the same weights, and averages what
    they learned. All shares get their turn; few ones get several.
    """
    draw = F.xxhash64("frame", "label")
    aside = F.pmod(draw, F.lit(4)) == 0
    shares = -(-findings.filter(~aside).count() // SHARE) or 1
    dealt = findings.filter(~aside).withColumn("share", F.pmod(F.shiftright(draw, 2), F.lit(shares)))
    at_once = -(-shares // rounds)
    rng = np.random.default_rng(5)
    # Single precision is enough to learn, not to tell scores near 1 apart.
    state = np.zeros((3, sum(int(np.prod(size)) for size in SIZES.values())), np.float32)
    for name, spread in (("embed", 0.3), ("filters", 0.2), ("out", 0.1)):
        named(state[0])[name][:] = rng.normal(0, spread, SIZES[name])
    step = 0
    for i in range(rounds):
        turn = [(i * at_once + j) % shares for j in range(at_once)]
        learned = dealt.filter(F.col("share").isin(turn)).groupBy("share").applyInPandas(
            _lesson(state, step), "share long, size long, state array<float>").toPandas().sort_values("share")
        if len(learned):
            state = np.average(np.stack(learned["state"]), axis=0, weights=learned["size"])
            state = state.reshape(3, -1).astype(np.float32)
            step += -(-int(learned["size"].max()) // 64)
    model = SecretModel(named(state[0].astype(float)))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 4096):
                part = batch[i:i + 4096]
                logit = np.clip(model.forward(_codes(part["frame"]))["logit"], -50, 50)
                yield pd.DataFrame({"logit": np.floor(logit * 1000) / 1000, "label": part["label"].to_numpy(),
                                    "shape": part["shape"].to_numpy()})

    # Equal scores, to a thousandth, are counted, so what is collected does not grow with the findings.
    scores = findings.filter(aside).mapInPandas(judged, "logit double, label int, shape string")
    calibrate(model, scores.groupBy("logit", "label", "shape").count().toPandas(), recall)
    return model


def calibrate(model: SecretModel, scores: pd.DataFrame, recall: float) -> None:
    """Set slope and shift by logistic regression of the labels on the raw scores, then the thresholds.

    ``scores`` says how many findings (count) have a raw score (logit), label and shape.
    """
    scores = scores.sort_values(["logit", "label", "shape"])
    logit, labels, counts = (scores[c].to_numpy(float) for c in ("logit", "label", "count"))
    secrets, others = counts[labels == 1].sum(), counts[labels == 0].sum()
    # Softened labels keep the fit finite when the classes are separable.
    target = np.where(labels == 1, (secrets + 1) / (secrets + 2), 1 / (others + 2))
    x, theta = np.stack([logit, np.ones_like(logit)], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curvature = (x * (counts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta -= np.clip(np.linalg.solve(curvature, x.T @ (counts * (p - target))), -1, 1)
    model.slope, model.shift = float(theta[0]), float(theta[1])
    found = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
    for name in ("short", "hex", "mixed"):
        chosen = np.flatnonzero((labels == 1) & (scores["shape"] == name).to_numpy())
        chosen = chosen[np.argsort(found[chosen], kind="stable")]
        reached = np.cumsum(counts[chosen])
        # Without secrets of a shape among the findings, even odds decide.
        model.thresholds[name] = float(
            found[chosen[np.searchsorted(reached, int((1 - recall) * reached[-1]), "right")]]) if len(chosen) else 0.5


def train(findings: DataFrame, text_col: str = "text", recall: float = 0.98) -> SecretModel | None:
    """Learn from the labelled findings of all documents.

    Column ``secrets`` (array of start/end structs) names the secrets in a text,
    if there is one; else the spans that the patterns confirm are the secrets, also
    shown without the name they are assigned to. Other candidates that look like
    a key may be secrets, so they teach nothing; words, numbers, paths and joined
    names are none. Random keys put in the place of a word are secrets too, since
    a table may hold no confirmed ones of their kind. Each finding is shown with and without its surroundings.
    Returns None if either class is missing.
    """
    labelled = "secrets" in findings.columns
    marked = F.col("secrets") if labelled else F.lit(None).cast("array<struct<start:int,end:int>>")
    texts = findings.select(F.col(f"`{text_col}`").alias("text"), F.to_json(marked).alias("secrets"))

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, known in zip(batch["text"], batch["secrets"], strict=True):
                spans = [(s["start"], s["end"]) for s in json.loads(known)] if known else []
                text = text or ""
                found = candidates(text)
                others = [] if labelled else ordinary(text, found)
                for c in others[:1]:
                    key = random_key(np.random.default_rng(zlib.crc32(text.encode("utf-8", "replace"))))
                    changed = text[:c.start] + key + text[c.end:]
                    rows += [(frame(changed, c.start, c.start + len(key), context).tobytes(), 1, shape(key))
                             for context in (True, False)]
                for c in found + others:
                    if not labelled and c.kind == "learned" and key_like(text[c.start:c.end]):
                        continue
                    hit = any(s < c.end and c.start < e for s, e in spans) if labelled else c.kind != "learned"
                    # The value alone: the name and quotes of an assignment belong to the context.
                    start = c.end - len(re.search("[^\"':= ]*$", text[c.start:c.end])[0])
                    for context, name in ((True, None), (True, c.start), (False, None)):
                        row = frame(text, start, c.end, context, name)
                        rows.append((row.tobytes(), int(hit), shape(text[start:c.end])))
                if len(rows) >= SHARE:
                    yield pd.DataFrame(rows, columns=["frame", "label", "shape"])
                    rows = []
            yield pd.DataFrame(rows, columns=["frame", "label", "shape"])

    # Copies of a document repeat its findings; each counts once.
    found = materialize(texts.mapInPandas(frames, "frame binary, label int, shape string").distinct(), "findings")
    if found.select("label").distinct().count() < 2:
        return None
    return fit(found, recall)


def find_secrets(
    docs: DataFrame, model: SecretModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and ``findings``, sorted by start and kind.

    A finding has start, end (code points, end exclusive), kind, value and
    score. Pattern findings are always there; a ``learned`` one reaches the
    threshold of its shape. NULL and empty texts have none. Without a model,
    only patterns count, and scores are 1. Repeated rows give repeated results.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            spans = [(i, c) for i, t in enumerate(texts) for c in candidates(t)]
            scores = np.ones(len(spans))
            for i in range(0, len(spans) if model else 0, 4096):
                part = spans[i:i + 4096]
                scores[i:i + 4096] = model.score(np.stack([frame(texts[j], c.start, c.end) for j, c in part]))
            out: list[list[dict]] = [[] for _ in texts]
            for (i, c), score in zip(spans, scores, strict=True):
                value = texts[i][c.start:c.end]
                if c.kind != "learned" or (model and score >= model.thresholds[shape(value)]):
                    out[i].append({"start": c.start, "end": c.end, "kind": c.kind, "value": value, "score": score})
            yield pd.DataFrame({"id": batch["id"], "findings": out})

    finding = "array<struct<start:int,end:int,kind:string,value:string,score:double>>"
    result = rows.mapInPandas(found, f"id {rows.schema['id'].dataType.simpleString()}, findings {finding}")
    return result.withColumnRenamed("id", id_col)
