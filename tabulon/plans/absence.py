"""Work-absence classification jobs.

Absence records arrive as text. Features convert to doubles, rows that do
not fully convert are dropped, and a hash of each row's values assigns it to
the training or test split, so reruns and repartitioning change nothing.
``seasons`` and ``disciplinary_failure`` are labels and never features.
"""

from __future__ import annotations

import math
import os
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import trimmed_decimal_or_null, trimmed_int_or_null
from tabulon.ml import (
    categorical_values,
    check_features,
    classify,
    confusion_matrix,
    fit_naive_bayes,
    keyed_split,
    label_index,
    numeric_features,
    precision_recall,
)
from tabulon.plans.streams import table_source
from tabulon.session import fresh_dir, fresh_name, materialize
from tabulon.sources.files import read_table
from tabulon.streaming import read_batches, stream_files, write_batches

ABSENCE_FEATURES = [
    "month_of_absence", "day_of_the_week", "reason_for_absence", "transportation_expense",
    "distance_from_residence_to_work", "service_time", "age", "work_load_average_day",
    "hit_target", "education", "son", "social_drinker", "social_smoker", "pet", "weight",
    "height", "body_mass_index", "absenteeism_time_in_hours",
]
ABSENCE_LABELS = ["seasons", "disciplinary_failure"]
TREE_FEATURES = ["month_of_absence", "day_of_the_week"]


def absence_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "absence_rows")


def absence_features(spark: SparkSession, folder: str, features: list[str] | None = None) -> DataFrame:
    """One row per fully numeric record: ``id``, both labels, ``features``."""
    feats = list(features or ABSENCE_FEATURES)
    check_features(feats, ABSENCE_LABELS)
    return numeric_features(absence_rows(spark, folder), feats, ABSENCE_LABELS, keys=["id"])


def absence_label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Season labels indexed by falling frequency."""
    return label_index(absence_features(spark, folder), "seasons").select(
        "label", F.col("count").cast("bigint"), "index"
    )


def absence_categorical_features(spark: SparkSession, folder: str, max_categories: int = 4) -> DataFrame:
    """Features with at most ``max_categories`` distinct values and their codes."""
    return categorical_values(absence_features(spark, folder), ABSENCE_FEATURES, "features", max_categories)


def absence_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 70/30 split by a hash of each row's values."""
    return keyed_split(absence_features(spark, folder), [0.7, 0.3], ["train", "test"])


def _model_input(spark: SparkSession, folder: str) -> DataFrame:
    """The split feature table, written once for the many passes a fit makes.

    Indexer fits, tree levels, scoring and the accuracy report each read
    the data again; they read these few numeric columns instead of parsing
    twenty text fields every time.
    """
    return materialize(absence_split(spark, folder), "absence-features")


def _naive_bayes(split: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, str]:
    """Every row with ``predicted``, and a summary of the model.

    The classes and their order come from the label index over all rows
    (falling frequency), so a season missing from the training rows is still
    a class; the model is fitted on the training rows only, and predictions
    are season values.
    """
    labels = [r.label for r in label_index(split, "seasons").orderBy("index").collect()]
    model = fit_naive_bayes(split.filter(F.col("split") == "train"), "features", "seasons", labels,
                            len(ABSENCE_FEATURES), smoothing)
    lines = [f"Multinomial naive Bayes with {len(labels)} classes"]
    for label, prior, weights in zip(model.labels, model.log_prior, model.log_weight, strict=True):
        heaviest = sorted(zip(weights, ABSENCE_FEATURES, strict=True), reverse=True)[:3]
        lines.append(f"  {label}: prior {math.exp(prior):.4f}, heaviest features {', '.join(name for _, name in heaviest)}")
    scored = model.predict(split, "features", "_pred_label")
    return scored.withColumn("predicted", F.col("_pred_label").cast("double")), "\n".join(lines)


def absence_naive_bayes(spark: SparkSession, folder: str, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes for the season, fitted on train, predicting every row.

    ``absence_model_report`` has its accuracy on the test rows.
    """
    return _naive_bayes(_model_input(spark, folder), smoothing)[0].select("id", "split", "seasons", "predicted")


def _tree_model(split: DataFrame, label: str, features: list[str] | None, model: str) -> tuple[DataFrame, str]:
    """The test rows with ``predicted``, and a summary of the model."""
    if features:
        pos = {n: i for i, n in enumerate(ABSENCE_FEATURES)}
        split = split.withColumn(
            "features", F.array(*[F.col("features")[pos[f]] for f in features])
        )
    data = split.withColumn("fvec", array_to_vector(F.col("features")))
    fitted = classify(data.filter(F.col("split") == "train"), "fvec", label, model, all_rows=data)
    scored = fitted.transform(data.filter(F.col("split") == "test"))
    return scored.withColumn("predicted", F.col("_pred_label").cast("double")), fitted.stages[-2].toDebugString


def _fit_and_score(spark: SparkSession, folder: str, label: str, features, model: str, out: str) -> DataFrame:
    scored, _ = _tree_model(_model_input(spark, folder), label, features, model)
    return scored.select("id", label, F.col("predicted").alias(out))


def stored_forest(spark: SparkSession, folder: str, path: str) -> PipelineModel:
    """The forest for disciplinary failure that is stored at ``path``; fitted on the training rows first if none is.

    It gets its name once it is complete, so a run that fails leaves no half-written model there.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path
    files = place(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place(path)):
        data = _model_input(spark, folder).withColumn("fvec", array_to_vector(F.col("features")))
        fitted = classify(data.filter(F.col("split") == "train"), "fvec", "disciplinary_failure", "random_forest", all_rows=data)
        unfinished = f"{path}-{fresh_name('unfinished')}"
        # The first stage numbers the labels, which new records need not have.
        PipelineModel(fitted.stages[1:]).save(unfinished)
        files.rename(place(unfinished), place(path))
    return PipelineModel.load(path)


def absence_live_scores(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Predicted disciplinary failure of every numeric absence record, as the records arrive.

    The model is fitted once and stored in the folder ``work``, beside the
    stream's progress. A later run with the same folder scores only new files,
    with the same model. Records need no usable label.
    """
    work = work or fresh_dir(spark, "live-scores")
    model = stored_forest(spark, folder, os.path.join(work, "model"))

    def scores(batch: DataFrame) -> DataFrame:
        label = "disciplinary_failure"
        rows = numeric_features(batch, ABSENCE_FEATURES, [], keys=["id", label])
        scored = model.transform(rows.withColumn("fvec", array_to_vector(F.col("features"))))
        return scored.select("id", "features", trimmed_decimal_or_null(label).alias(label),
                             F.col("_pred_label").cast("double").alias("predicted"))

    source, name_glob = table_source(spark, folder, "absence_rows.parquet")
    schema = ", ".join(f"{c} string" for c in ["id", *ABSENCE_LABELS, *ABSENCE_FEATURES])
    arriving = stream_files(spark, source, schema, max_files_per_trigger=max_files_per_trigger, name_glob=name_glob)
    sink = os.path.join(work, "sink")
    write_batches(arriving, {"scores": scores}, sink, os.path.join(work, "checkpoint"), trigger).awaitTermination()
    stored = "id string, features array<double>, disciplinary_failure double, predicted double"
    return read_batches(spark, sink, "scores", stored).drop("batch_id")


def absence_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """The three classifiers on the same test rows: accuracy, error and a summary of each model.

    ``baseline`` is the accuracy of always naming the commonest label of the
    training rows, the smaller one of equally common ones.
    """
    split = _model_input(spark, folder)
    is_test = F.col("split") == "test"
    reports = []
    for model, label, (scored, summary) in (
        ("naive_bayes", "seasons", _naive_bayes(split)),
        ("decision_tree", "seasons", _tree_model(split, "seasons", TREE_FEATURES, "decision_tree")),
        ("random_forest", "disciplinary_failure", _tree_model(split, "disciplinary_failure", None, "random_forest")),
    ):
        common = split.filter(~is_test).groupBy(label).count().orderBy(F.desc("count"), label).first()
        right = [F.col(label) == F.col("predicted"), F.col(label) == F.lit(common[0] if common else None)]
        counts = scored.filter(is_test).agg(F.count(F.lit(1)).alias("test_rows"), *[
            F.count_if(r).alias(n) for r, n in zip(right, ("correct", "usual"), strict=True)])
        share = F.try_divide(F.col("correct"), F.col("test_rows"))
        reports.append(counts.select(
            F.lit(model).alias("model"), F.lit(label).alias("label"), "test_rows", "correct", share.alias("accuracy"),
            (1 - share).alias("error"), F.try_divide(F.col("usual"), F.col("test_rows")).alias("baseline"),
            F.lit(summary).alias("summary"),
        ))
    return reduce(DataFrame.unionByName, reports)


def absence_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Tree predicting the season from month and weekday; test rows scored."""
    return _fit_and_score(spark, folder, "seasons", TREE_FEATURES, "decision_tree", "predicted_seasons")


def absence_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-tree forest predicting disciplinary failure from all features."""
    return _fit_and_score(spark, folder, "disciplinary_failure", None, "random_forest", "predicted")


def absence_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """A rule (reason 0 means a disciplinary case) scored against the recorded flag."""
    rows = absence_rows(spark, folder).select(
        trimmed_int_or_null("disciplinary_failure").alias("truth"),
        trimmed_int_or_null("reason_for_absence").alias("reason"),
    ).filter(F.col("truth").isNotNull() & F.col("reason").isNotNull())
    scored = rows.select("truth", F.when(F.col("reason") == 0, 1).otherwise(0).cast("bigint").alias("pred"))
    return precision_recall(scored, "truth", "pred").select(
        F.col("rows").cast("bigint"), "accuracy", "error", "precision", "recall"
    )


def absence_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """True against predicted season for the tree's test rows, zeros included."""
    scored = absence_decision_tree(spark, folder)
    return confusion_matrix(scored, "seasons", "predicted_seasons")


# --- the same results as DuckDB SQL over the raw tables, used by the tests ---

def _num(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END")


ABSENCE_FEATURES_SQL = f"""
WITH t AS (SELECT id, {', '.join(f'{_num(c)} AS {c}' for c in ABSENCE_LABELS + ABSENCE_FEATURES)}
           FROM absence_rows)
SELECT id, seasons, disciplinary_failure, [{', '.join(ABSENCE_FEATURES)}] AS features FROM t
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ABSENCE_LABELS + ABSENCE_FEATURES)}
"""

ABSENCE_LABEL_INDEX_SQL = f"""
WITH c AS (SELECT CAST(seasons AS VARCHAR) AS label, COUNT(*) AS count FROM ({ABSENCE_FEATURES_SQL}) GROUP BY 1)
SELECT label, count, CAST(row_number() OVER (ORDER BY count DESC, label ASC) - 1 AS INTEGER) AS index FROM c
"""

ABSENCE_CATEGORICAL_FEATURES_SQL = f"""
WITH f AS (SELECT features FROM ({ABSENCE_FEATURES_SQL})),
l AS (SELECT DISTINCT
        ({'[' + ', '.join(f"'{n}'" for n in ABSENCE_FEATURES) + ']'})[i] AS feature, features[i] AS value
      FROM f, range(1, {len(ABSENCE_FEATURES) + 1}) r(i)),
k AS (SELECT feature FROM l GROUP BY feature HAVING COUNT(*) <= 4)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS category
FROM l WHERE feature IN (SELECT feature FROM k)
"""

ABSENCE_RULE_METRICS_SQL = """
WITH t AS (SELECT TRY_CAST(trim(disciplinary_failure) AS BIGINT) AS truth,
                  TRY_CAST(trim(reason_for_absence) AS BIGINT) AS reason
           FROM absence_rows
           WHERE regexp_full_match(trim(disciplinary_failure), '-?[0-9]+')
             AND regexp_full_match(trim(reason_for_absence), '-?[0-9]+')),
s AS (SELECT truth, CASE WHEN reason = 0 THEN 1 ELSE 0 END AS pred FROM t)
SELECT COUNT(*) AS rows, AVG(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - AVG(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) AS error,
       AVG(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) AS precision,
       AVG(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) AS recall
FROM s
"""
