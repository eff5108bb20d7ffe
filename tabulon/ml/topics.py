"""Topics of texts, learned from which words occur together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import fresh_dir, materialize

# So many words, blanks included, are worked on at once.
CELLS = 1 << 16


def digamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    return np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6) - sum(1 / (x + i) for i in range(6))


def trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    return 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7) + sum(1 / (x + i) ** 2 for i in range(6))


def expected_log(x: np.ndarray) -> np.ndarray:
    """Expected logarithms of shares that follow Dirichlet distributions, one per row."""
    return digamma(x) - digamma(x.sum(axis=-1, keepdims=True))


def blocks(terms: pd.Series, counts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length side by side: their places, word numbers and word counts, filled up with count 0."""
    sizes = terms.map(len).to_numpy(int)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    while len(order):
        # The longest come first, so the first one left decides the width.
        width = sizes[order[-1]]
        places, order = np.split(order[::-1], [max(1, CELLS // width)])
        order = order[::-1]
        ids, times = np.zeros((len(places), width), np.int32), np.zeros((len(places), width), np.float32)
        for row, i in enumerate(places):
            ids[row, :sizes[i]], times[row, :sizes[i]] = terms.iloc[i], counts.iloc[i]
        yield places, ids, times


def topic_weights(said: np.ndarray, times: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How many words of each text belong to each topic, the prior included, by variational inference.

    ``said`` holds every word's weight in each topic (text, word, topic).
    """
    def improved(held: np.ndarray) -> np.ndarray:
        shares = np.exp(expected_log(held)).astype(np.float32)
        owed = times / (said @ shares[:, :, None])[:, :, 0]
        return prior + shares * (owed[:, None, :] @ said)[:, 0]

    result = np.ones((len(said), len(prior)))
    left, held = np.arange(len(said)), improved(result)
    enough = np.maximum(1e-3, 1e-6 * times.sum(axis=1))
    for _ in range(500):
        once = improved(held)
        result[left] = once
        going = np.abs(once - held).mean(axis=1) > enough
        if not going.any():
            break
        if 4 * going.sum() < 3 * len(going):
            left, held, once, said, times, enough = (x[going] for x in (left, held, once, said, times, enough))
        # Single steps are short, so two of them tell how far to go in their direction (squared extrapolation).
        first, twice = once - held, improved(once)
        bend = twice - once - first
        length = np.linalg.norm(first, axis=1) / np.maximum(np.linalg.norm(bend, axis=1), 1e-9)
        length = np.clip(length, 1, 100)[:, None]
        held = improved(np.maximum(held + 2 * length * first + length**2 * bend, prior))
    return result


def find_topics(
    texts: DataFrame, words: str, topics: int = 8, listed: int = 10, vocabulary: int = 1 << 18, passes: int = 40,
) -> tuple[DataFrame, DataFrame]:
    """The main topic of every text, and the weightiest words of every topic.

    ``words`` is an array column. Texts come back without it, with ``topic``
    (from 0) and ``weight``, the topic's share in the text. The second result
    has topic, position (from 1), word and weight, ``listed`` rows per topic.
    The ``vocabulary`` most frequent words count; a text without any of them
    belongs equally to all topics and gets topic 0. Topics are learned by online
    variational Bayes for latent Dirichlet allocation. The texts are dealt into
    up to 20 parts of at least about 5,000, and the ``passes`` learn from one part after the other.
    """
    spark = texts.sparkSession
    texts = materialize(texts, "words")
    count = texts.filter(F.size(words) > 0).count()
    if not count:
        return (texts.drop(words).select("*", F.lit(0).alias("topic"), F.lit(1 / topics).alias("weight")),
                spark.createDataFrame([], "topic int, position int, word string, weight double"))
    counter = CountVectorizer(inputCol=words, outputCol="_counts", vocabSize=vocabulary).fit(texts)
    size, parts = len(counter.vocabulary), max(1, min(20, count // 5000))
    vector = F.unwrap_udt("_counts")
    path = fresh_dir(spark, "word-counts")
    counter.transform(texts).drop(words).withColumns({
        "_terms": vector["indices"], "_times": vector["values"].cast("array<int>"),
        "_part": F.floor(F.rand(7) * parts).cast("int"),
    }).drop("_counts").write.partitionBy("_part").parquet(path)
    counted = spark.read.parquet(path)
    sizes = dict(counted.filter(F.size("_terms") > 0).groupBy("_part").count().collect())

    names = [f"t{k}" for k in range(topics)]
    prior = np.full(topics, 1 / topics)
    held = np.random.default_rng(7).gamma(100, 1 / 100, (topics, size))
    for step in range(1, passes + 1):
        part = step % parts
        if part not in sizes:
            continue
        weights = np.exp(expected_log(held)).T.astype(np.float32)
        shared = spark.sparkContext.broadcast((weights, prior))

        learned = counted.filter(F.col("_part") == part).select("_terms", "_times").mapInPandas(
            _owed(shared), ", ".join(["term int", *(f"{n} double" for n in names)])
        ).groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        owed = np.zeros((size + 1, topics))
        owed[learned["term"].to_numpy()] = np.stack([learned[n].to_numpy() for n in names], axis=1)
        shared.destroy()
        # Later parts change the topics less and less.
        rate = (1024 + step) ** -0.51
        held = (1 - rate) * held + rate * (owed[:size].T * (count / sizes[part]) + 1 / topics)
        # A Newton step towards the prior under which the texts' shares are likeliest.
        slope = sizes[part] * (owed[size] / sizes[part] - expected_log(prior))
        bend, common = -sizes[part] * trigamma(prior), sizes[part] * trigamma(prior.sum())
        change = -(slope - (slope / bend).sum() / (1 / common + (1 / bend).sum())) / bend
        if (prior + rate * change > 0).all():
            prior = prior + rate * change

    shared = spark.sparkContext.broadcast((np.exp(expected_log(held)).T.astype(np.float32), prior))

    @F.pandas_udf("topic int, weight double")
    def main(terms: pd.Series, times: pd.Series) -> pd.DataFrame:
        weights, prior = shared.value
        topic, weight = np.zeros(len(terms), np.int32), np.full(len(terms), 1 / topics)
        for places, ids, counts in blocks(terms, times):
            found = topic_weights(weights[ids], counts, prior)
            topic[places], weight[places] = found.argmax(axis=1), found.max(axis=1) / found.sum(axis=1)
        return pd.DataFrame({"topic": topic, "weight": weight})

    kept = [F.col(f"`{c}`") for c in counted.columns if c not in ("_terms", "_times", "_part")]
    found = counted.select(*kept, main("_terms", "_times").alias("_main")).select(*kept, "_main.topic", "_main.weight")
    shares = held / held.sum(axis=1, keepdims=True)
    heaviest = [
        (k, i + 1, counter.vocabulary[term], float(shares[k, term]))
        for k in range(topics) for i, term in enumerate(np.argsort(-shares[k], kind="stable")[:listed])
    ]
    return found, spark.createDataFrame(heaviest, "topic int, position int, word string, weight double")


def _owed(shared):
    """How many uses of each word a part's texts owe to each topic; one number higher, the sum of the texts' log shares."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, prior = shared.value
        size, topics = weights.shape
        total = np.zeros((size + 1, topics))
        for batch in batches:
            for _, ids, times in blocks(batch["_terms"], batch["_times"]):
                said = weights[ids]
                logs = expected_log(topic_weights(said, times, prior))
                shares = np.exp(logs).astype(np.float32)
                owed = times / (said @ shares[:, :, None])[:, :, 0]
                for k in range(topics):
                    total[:size, k] += np.bincount(ids.ravel(), (owed * said[:, :, k] * shares[:, k:k + 1]).ravel(), size)
                total[size] += logs.sum(axis=0)
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"term": used, **{f"t{k}": total[used, k] for k in range(topics)}})

    return count
