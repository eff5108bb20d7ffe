"""Classification: features, label indexing, splits, models and metrics.

Models are ``pyspark.ml`` estimators, so fitting is distributed: naive Bayes
is one aggregation per class, trees aggregate split statistics per
partition. Metrics are plain aggregates; nothing is collected to the driver
except model parameters and single-row summaries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions import trimmed_decimal_or_null

log = logging.getLogger(__name__)


def check_features(features: Sequence[str], label: str | Sequence[str]) -> None:
    """Reject a feature list that contains the label."""
    labels = [label] if isinstance(label, str) else list(label)
    clash = [f for f in features if f in labels]
    if clash:
        raise ValueError(f"label column(s) {clash} cannot also be features")


def numeric_features(
    df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Text fields to doubles and one ``features`` array per row.

    A field converts when, after trimming spaces, it is a decimal number.
    Rows where any feature or label fails to convert are dropped.
    """
    check_features(features, labels)
    conv = {c: trimmed_decimal_or_null(c) for c in [*features, *labels]}
    typed = df.select(*keys, *[conv[c].alias(c) for c in [*labels, *features]])
    ok = F.lit(True)
    for c in [*features, *labels]:
        ok = ok & F.col(c).isNotNull()
    return typed.filter(ok).select(
        *keys, *labels, F.array(*[F.col(c) for c in features]).alias("features")
    )


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns to one ML vector; a NULL or NaN fails, so that no row is lost unseen."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def label_index(df: DataFrame, col: str) -> DataFrame:
    """Labels to 0..k-1 by falling frequency, ties by label text.

    Labels are written as text (a double reads ``'4.0'``), the order
    ``StringIndexer`` uses.
    """
    counts = df.groupBy(F.col(col).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct label: a handful of rows, so a single window is cheap.
    w = Window.orderBy(F.col("count").desc(), F.col("label").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def index_labels(df: DataFrame, col: str, out: str | None = None):
    """Fit a ``StringIndexer`` on all rows; returns the fitted model."""
    return StringIndexer(
        inputCol=col, outputCol=out or f"{col}_index", stringOrderType="frequencyDesc"
    ).fit(df)


def categorical_values(df: DataFrame, names: Sequence[str], array_col: str = "features",
                       max_categories: int = 4) -> DataFrame:
    """Features with at most ``max_categories`` distinct values and their codes.

    One row per categorical feature and value, ``category`` being the value's
    rank in ascending order from 0. Runs as distributed distinct counts over
    a long form of the features: each task de-duplicates before the shuffle,
    so the exchange carries at most the distinct (feature, value) pairs of a
    task, bounded by the features' value domains rather than the row count.
    """
    long = df.select(F.posexplode(array_col).alias("pos", "value")).select(
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("pos") + 1).alias("feature"), "value"
    )
    distinct = long.distinct()
    sizes = distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
    small = sizes.filter(F.col("_k") <= max_categories).select("feature")
    chosen = distinct.join(F.broadcast(small), "feature", "left_semi")
    w = Window.partitionBy("feature").orderBy("value")
    return chosen.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("category"))


def index_categorical(df: DataFrame, col: str, out: str, max_categories: int = 4):
    """Fit a ``VectorIndexer`` that re-codes low-cardinality features."""
    return VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories).fit(df)


def restore_labels(df: DataFrame, col: str, labels: Sequence[str], out: str) -> DataFrame:
    """Predicted index back to the original label."""
    return IndexToString(inputCol=col, outputCol=out, labels=list(labels)).transform(df)


def keyed_split(df: DataFrame, weights: Sequence[float], names: Sequence[str] = ("train", "test"),
                cols: Sequence[str] | None = None, salt: int = 0) -> DataFrame:
    """Assign every row to a split from a hash of its own values.

    Identical rows always land together, and neither partitioning nor a rerun
    changes the assignment, unlike ``randomSplit``.
    """
    total = float(sum(weights))
    cuts, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        cuts.append(acc)
    use = list(cols) if cols else df.columns
    u = (F.pmod(F.xxhash64(F.lit(salt), *[F.col(c) for c in use]), F.lit(1 << 30)) / float(1 << 30))
    label = F.lit(names[-1])
    for cut, name in reversed(list(zip(cuts, names[:-1]))):
        label = F.when(u < cut, F.lit(name)).otherwise(label)
    return df.withColumn("split", label)


def train_test_split(df: DataFrame, weights: Sequence[float], seed: int | None = None,
                     key: Sequence[str] | None = None) -> list[DataFrame]:
    """Disjoint random split; with ``key`` it is a repeatable hash split."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    tagged = keyed_split(df, weights, [str(i) for i in range(len(weights))], key)
    return [tagged.filter(F.col("split") == str(i)).drop("split") for i in range(len(weights))]


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of correct rows and the error, its complement."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy")).withColumn(
        "error", 1.0 - F.col("accuracy")
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     names: tuple[str, str, str] = ("true_label", "predicted_label", "count")) -> DataFrame:
    """Counts per true and predicted class over every class in either column, zeros included.

    The class list is gathered once into an array (a scalar subquery over the
    few distinct classes) and expanded for both axes.
    """
    t, p, n = names
    pairs = df.select(F.col(label).alias(t), F.col(prediction).alias(p))
    counts = pairs.groupBy(t, p).agg(F.count(F.lit(1)).alias(n))
    classes = pairs.select(F.explode(F.array(t, p)).alias("c")).agg(F.collect_set("c")).scalar()
    grid = pairs.sparkSession.range(1).select(F.explode(classes).alias(t)).select(
        t, F.explode(classes).alias(p)
    )
    return grid.join(counts, [t, p], "left").select(t, p, F.coalesce(n, F.lit(0)).cast("bigint").alias(n))


def precision_recall(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Micro-averaged precision and recall.

    With one label and one prediction per row, every wrong row is one false
    positive and one false negative, so both equal the accuracy.
    """
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(hit).alias("accuracy"),
    ).select(
        "rows",
        "accuracy",
        (1.0 - F.col("accuracy")).alias("error"),
        F.col("accuracy").alias("precision"),
        F.col("accuracy").alias("recall"),
    )


def to_vector(df: DataFrame, col: str = "features", out: str = "fvec") -> DataFrame:
    """Array of doubles to an ML vector column."""
    return df.withColumn(out, array_to_vector(F.col(col)))


class NaiveBayesModel:
    """Multinomial naive Bayes parameters: one log prior and one log weight per feature, per class."""

    def __init__(self, labels: list[str], log_prior: list[float], log_weight: list[list[float]]):
        self.labels = labels
        self.log_prior = log_prior
        self.log_weight = log_weight

    def predict(self, df: DataFrame, features: str, out: str = "prediction") -> DataFrame:
        """Add the label (as text) maximising log prior plus features times log weights.

        Ties go to the class with the smaller index. Scoring is a plain
        expression per row, so it runs in generated code with no shuffle.
        """
        x = F.col(features)
        scored = []
        for c, (lp, lw) in enumerate(zip(self.log_prior, self.log_weight)):
            s = F.lit(lp)
            for i, w in enumerate(lw):
                s = s + x[i] * F.lit(w)
            scored.append(F.struct(s.alias("score"), F.lit(-c).alias("neg_index")))
        best = F.array_max(F.array(*scored))
        names = F.array(*[F.lit(lab) for lab in self.labels])
        return df.withColumn(out, F.element_at(names, 1 - best["neg_index"]))


def fit_naive_bayes(train: DataFrame, features: str, label: str, labels: Sequence[str], num_features: int,
                    smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit multinomial naive Bayes over every class in ``labels``, present in ``train`` or not.

    Class priors are (n_c + s) / (N + K s) and feature weights
    (sum_f,c + s) / (sum_c + F s). One grouped aggregation collects, per
    class, its row count and feature sums: K rows of F numbers, the model
    itself. A class absent from the training rows keeps the smoothed prior
    and uniform weights rather than being dropped, so predictions map to the
    right labels.
    """
    lab = F.col(label).cast("string")
    sums = train.groupBy(lab.alias("_label")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(features)[i]).alias(f"_s{i}") for i in range(num_features)],
    ).collect()
    by_label = {r["_label"]: r for r in sums}
    k, f = len(labels), num_features
    total = sum(r["_n"] for r in sums)
    log_prior, log_weight = [], []
    for name in labels:
        r = by_label.get(name)
        n = r["_n"] if r else 0
        s = [float(r[f"_s{i}"] or 0.0) if r else 0.0 for i in range(f)]
        log_prior.append(math.log(n + smoothing) - math.log(total + k * smoothing))
        denom = math.log(sum(s) + f * smoothing)
        log_weight.append([math.log(v + smoothing) - denom for v in s])
    return NaiveBayesModel(list(labels), log_prior, log_weight)


def naive_bayes(train: DataFrame, features: str, label: str, smoothing: float = 1.0) -> PipelineModel:
    """Multinomial naive Bayes on indexed labels, restoring the original label.

    Spark's model predicts class positions; the indexer and the inverse
    mapping around it return the original label values. The indexer is
    fitted on the training rows, so every class is present there; when the
    classes must come from a wider set (a label index over all rows), use
    ``fit_naive_bayes``, which keeps classes missing from the training rows.
    """
    indexer = StringIndexer(inputCol=label, outputCol="_label_idx", stringOrderType="frequencyDesc")
    nb = NaiveBayes(featuresCol=features, labelCol="_label_idx", smoothing=smoothing,
                    modelType="multinomial", predictionCol="_pred_idx",
                    rawPredictionCol="_raw", probabilityCol="_prob")
    model = Pipeline(stages=[indexer, nb]).fit(train)
    labels = model.stages[0].labels
    restore = IndexToString(inputCol="_pred_idx", outputCol="_pred_label", labels=labels)
    return PipelineModel(stages=[*model.stages, restore])


def classify(train: DataFrame, features: Sequence[str] | str, label: str, model: str,
             max_categories: int = 4, seed: int = 1234, num_trees: int = 10,
             persist: bool = True, all_rows: DataFrame | None = None) -> PipelineModel:
    """Index the label, re-code narrow features, fit a tree model, restore labels.

    ``features`` is either an array column of doubles or a list of numeric
    columns. The indexers learn only value sets, never the label's relation
    to the features, so they are fitted on ``all_rows`` when given (every
    split), and a test row never meets an unseen category. The classifier
    itself is fitted on ``train`` only. The training set is persisted while
    fitting, since trees scan it once per level.
    """
    stages = []
    if isinstance(features, str):
        src = features
    else:
        check_features(features, label)
        stages.append(VectorAssembler(inputCols=list(features), outputCol="_fvec_raw"))
        src = "_fvec_raw"
    # Unknown labels would be a class of their own, which isn't needed when all rows are known.
    stages.append(StringIndexer(inputCol=label, outputCol="_label_idx", stringOrderType="frequencyDesc",
                                handleInvalid="keep" if all_rows is None else "error"))
    stages.append(VectorIndexer(inputCol=src, outputCol="_fvec", maxCategories=max_categories,
                                handleInvalid="keep"))
    if model == "decision_tree":
        est = DecisionTreeClassifier(featuresCol="_fvec", labelCol="_label_idx", predictionCol="_pred_idx",
                                     rawPredictionCol="_raw", probabilityCol="_prob", impurity="gini",
                                     maxDepth=5, maxBins=32, seed=seed)
    elif model == "random_forest":
        est = RandomForestClassifier(featuresCol="_fvec", labelCol="_label_idx", predictionCol="_pred_idx",
                                     rawPredictionCol="_raw", probabilityCol="_prob", numTrees=num_trees,
                                     seed=seed)
    else:
        raise ValueError(f"unknown model {model!r}")
    prep = Pipeline(stages=stages).fit(all_rows if all_rows is not None else train)
    prepared = prep.transform(train)
    if persist:
        prepared = prepared.persist()
    try:
        fitted_model = est.fit(prepared)
    finally:
        if persist:
            prepared.unpersist()
    labels = next(s for s in prep.stages if hasattr(s, "labels")).labels
    restore = IndexToString(inputCol="_pred_idx", outputCol="_pred_label", labels=labels)
    log.info("model summary: %s", fitted_model.toDebugString)
    return PipelineModel(stages=[*prep.stages, fitted_model, restore])


def decision_tree(train: DataFrame, features, label: str, **kw) -> PipelineModel:
    """Gini tree, depth at most 5, 32 bins."""
    return classify(train, features, label, "decision_tree", **kw)


def random_forest(train: DataFrame, features, label: str, num_trees: int = 10, **kw) -> PipelineModel:
    """Forest of ``num_trees`` trees with a fixed seed."""
    return classify(train, features, label, "random_forest", num_trees=num_trees, **kw)


__all__ = [
    "accuracy",
    "assemble_features",
    "categorical_values",
    "check_features",
    "classify",
    "confusion_matrix",
    "decision_tree",
    "index_categorical",
    "index_labels",
    "keyed_split",
    "label_index",
    "naive_bayes",
    "numeric_features",
    "precision_recall",
    "random_forest",
    "restore_labels",
    "to_vector",
    "train_test_split",
    "vector_to_array",
]
