"""Language identification by cross-parsing entropy.

For every language, a suffix automaton of labelled text gives the longest match
of any position of a new text. A text is parsed into such matches, one phrase
after the other. A phrase costs the bits that name its place in the labelled
text, and a symbol that this text lacks costs the same in every language; the
language with the fewest bits wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
SPACE = 32
# Texts are parsed in windows of so many bytes, many windows at a time.
WINDOW = 1024
BATCH_BYTES = 1 << 23


@cache
def _folding() -> np.ndarray:
    """Lower-case form of every letter, by code point; a space for all else."""
    points = np.full(0x32400, SPACE, dtype=np.uint32)
    for i in range(len(points)):
        char = chr(i)
        if char.isalpha():
            points[i] = ord(char.lower()[0])
    return points


def fold(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text's letters in lower case, one space between words; empty without letters."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    table = _folding()
    folded = table[np.minimum(points, len(table) - 1)]
    spaces = folded == SPACE
    if spaces.all():
        return np.empty(0, dtype=np.uint8)
    folded = folded[~(spaces & np.roll(spaces, 1))]
    return np.frombuffer(folded.tobytes().decode("utf-32-le").encode(), np.uint8)


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; false for NULL."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for symbol in symbols:
        state, p = len(steps), last
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while p >= 0 and symbol not in steps[p]:
            steps[p][symbol] = state
            p = link[p]
        if p >= 0:
            q = steps[p][symbol]
            if longest[q] > longest[p] + 1:
                clone = len(steps)
                steps.append(dict(steps[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                link[q] = clone
                while p >= 0 and steps[p].get(symbol) == q:
                    steps[p][symbol] = clone
                    p = link[p]
                q = clone
            link[state] = q
        last = state
    return steps


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages in one table of transitions.

    ``table`` holds, per state and symbol, the next state's row offset, or 0
    where no match goes on. ``restart`` holds the same for a phrase that begins
    with a symbol. Symbol 0 stands for all bytes unseen in training.
    ``information`` holds the bits of a phrase per language, ``unseen`` those of
    a symbol that a language lacks: never less than a phrase or a plain byte.
    """

    languages: list[str]
    symbols: np.ndarray
    table: np.ndarray
    restart: np.ndarray
    information: np.ndarray
    unseen: float = 8.0

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text takes in each language (languages x texts)."""
        starts = [np.arange(0, len(t), WINDOW) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        total = np.zeros((len(self.languages), len(texts)))
        if not len(owner):
            return total
        windows = [t[i:i + WINDOW] for t, s in zip(texts, starts, strict=True) for i in s]
        lengths = np.array([len(w) for w in windows])
        order = np.argsort(-lengths, kind="stable")
        # One row per position, so that each step reads a contiguous row.
        grid = np.zeros((len(windows), WINDOW), dtype=np.uint8)
        for row, i in enumerate(order):
            grid[row, :lengths[i]] = windows[i]
        grid = self.symbols[grid.T]
        active = np.searchsorted(-lengths[order], -np.arange(WINDOW))
        for k in range(len(self.languages)):
            count = np.ones(len(windows), dtype=np.int32)
            state = self.restart[k][grid[0]]
            for i in range(1, lengths.max()):
                n = active[i]
                symbol = grid[i, :n]
                after = self.table[state[:n] + symbol]
                ended = after == 0
                count[:n] += ended
                state = np.where(ended, self.restart[k][symbol], after)
            total[k] = np.bincount(owner[order], count, len(texts))
        return total

    def bits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits that each text takes in each language (languages x texts)."""
        width = self.restart.shape[1]
        symbols = np.array([np.bincount(self.symbols[t], minlength=width) for t in texts]).reshape(-1, width)
        lacking = (self.restart == 0).astype(np.int64) @ symbols.T
        return (self.phrases(texts) - lacking) * self.information[:, None] + lacking * self.unseen

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: by how much the best language beats the next, 0 to 1."""
        folded = [fold(t) for t in texts]
        lengths = np.array([len(t) for t in folded])
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        entropy = self.bits(folded) / np.maximum(lengths, 1)
        best = entropy.argmin(axis=0)
        ranked = np.sort(entropy, axis=0)
        margin = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(ranked) > 1 else np.ones(len(texts))
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, lengths, strict=True)]
        return names, np.where(lengths > 0, margin, 0.0)


def build_model(samples: dict[str, bytes]) -> LanguageModel:
    """A model from folded text per language; languages without text are left out."""
    languages = sorted(k for k, v in samples.items() if v)
    seen = sorted(set().union(*[samples[k] for k in languages]))
    symbols = np.zeros(256, dtype=np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    tables, restart, first = [np.zeros((1, width), dtype=np.int32)], [], 1
    for name in languages:
        steps = suffix_automaton(symbols[np.frombuffer(samples[name], np.uint8)].tolist())
        table = np.zeros((len(steps), width), dtype=np.int32)
        for state, row in enumerate(steps):
            table[state, list(row)] = [(first + to) * width for to in row.values()]
        tables.append(table)
        # A symbol that the language lacks is a phrase of its own: no match goes on from row 0.
        restart.append(table[0])
        first += len(steps)
    information = np.log2([len(samples[k]) + 1 for k in languages])
    return LanguageModel(
        languages, symbols, np.concatenate(tables).ravel(), np.array(restart, dtype=np.int32), information,
        max([8.0, *information]),
    )


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    texts: int = 64, size: int = 24_000,
) -> LanguageModel:
    """Learn the languages of labelled rows from a bounded sample.

    About ``texts`` rows per language are chosen by a hash of their id, and each
    gives passages spread over its whole length, ``size`` bytes per language in
    all. Rows whose text or language is NULL teach nothing.
    """
    rows = labelled.select(
        F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text"),
        F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.lit("language")), F.lit(1 << 30)).alias("draw"),
    ).filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], *[np.empty(0, dtype=np.int32)] * 4)
    bounds = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts / n) * (1 << 30))])
    share, pieces = size // texts, 4

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in map(fold, batch["text"]):
                starts = np.linspace(0, max(0, len(text) - share // pieces), pieces).astype(int)
                found.append(text.tobytes() if len(text) <= share else
                             b" ".join(text[i:i + share // pieces].tobytes() for i in starts))
            yield pd.DataFrame({"lang": batch["lang"], "draw": batch["draw"], "passage": found})

    drawn = rows.filter(F.col("draw") < bounds[F.col("lang")])
    samples = defaultdict(bytes)
    for row in sorted(drawn.mapInPandas(passages, "lang string, draw bigint, passage binary").collect()):
        if row["passage"] and len(samples[row["lang"]]) < size:
            samples[row["lang"]] += bytes(row["passage"]) + b" "
    return build_model(samples)


def language_of(model: LanguageModel, text: Column) -> Column:
    """The language of a text as a column, for rows whose other columns stay as they are; see ``identify``."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sizes = texts.str.len().fillna(0).cumsum() // BATCH_BYTES
            found = [name for _, part in texts.groupby(sizes, sort=False) for name in shared.value.predict(part.tolist())[0]]
            yield pd.Series(found, dtype=object)

    # Otherwise a filter on the result would identify every text a second time.
    return predicted.asNondeterministic()(text)


def identify(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language of every document: its id, ``lang_pred`` and ``score``.

    NULL texts and texts without letters are ``und`` with score 0. When two
    languages need equally many phrases, the first in alphabetical order is
    named, with score 0. Repeated rows give repeated results.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).cumsum() // BATCH_BYTES
            for _, part in batch.groupby(sizes, sort=False):
                names, scores = shared.value.predict(part["text"].tolist())
                yield pd.DataFrame({"id": part["id"], "lang_pred": names, "score": scores})

    found = rows.mapInPandas(
        predicted, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    )
    return found.withColumnRenamed("id", id_col)
