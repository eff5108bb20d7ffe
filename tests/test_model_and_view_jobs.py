"""Jobs without an equivalent SQL statement, checked by brute force or held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.plans import absence, members, messages

from support import data_dir


def test_naive_bayes_matches_the_closed_form(spark, sf_dir):
    got = absence.absence_naive_bayes(spark, sf_dir).toPandas()
    split = absence.absence_split(spark, sf_dir).toPandas()
    index = absence.absence_label_index(spark, sf_dir).toPandas()
    order = index.sort_values("index")["label"].tolist()
    label_of = {lab: float(lab) for lab in order}
    train = split[split["split"] == "train"]
    x_train = np.array(train["features"].tolist())
    # Labels are indexed as the text of the double, e.g. '4.0'.
    y_train = train["seasons"].map(lambda v: str(float(v))).tolist()
    k, f = len(order), x_train.shape[1]
    log_prior = np.zeros(k)
    log_w = np.zeros((k, f))
    for c, lab in enumerate(order):
        rows = x_train[[y == lab for y in y_train]]
        log_prior[c] = math.log(len(rows) + 1) - math.log(len(x_train) + k)
        sums = rows.sum(axis=0) if len(rows) else np.zeros(f)
        log_w[c] = np.log(sums + 1) - math.log(sums.sum() + f)
    x_all = np.array(split["features"].tolist())
    scores = x_all @ log_w.T + log_prior
    want = [label_of[order[int(np.argmax(s))]] for s in scores]
    assert len(got) == len(split)
    by_key = Counter(zip(split["id"], split["seasons"], want))
    assert Counter(zip(got["id"], got["seasons"], got["predicted"])) == by_key


@pytest.mark.parametrize(
    "job,label,pred,bar",
    [
        (absence.absence_decision_tree, "seasons", "predicted_seasons", 0.90),
        (absence.absence_random_forest, "disciplinary_failure", "predicted", 0.97),
    ],
)
def test_models_meet_held_out_accuracy(spark, job, label, pred, bar):
    scored = job(spark, data_dir("sf0.1"))
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col(label) == F.col(pred)).cast("double")).alias("acc")).first()
    assert r.n >= 1000 and r.acc >= bar


def test_confusion_matrix_counts_the_tree_predictions(spark, sf_dir):
    rows = absence.absence_decision_tree(spark, sf_dir).collect()
    classes = sorted({r.seasons for r in rows} | {r.predicted_seasons for r in rows})
    pairs = Counter((r.seasons, r.predicted_seasons) for r in rows)
    got = {(r.true_label, r.predicted_label): r["count"] for r in absence.absence_confusion_matrix(spark, sf_dir).collect()}
    assert got == {(t, p): pairs.get((t, p), 0) for t in classes for p in classes}


def test_split_is_disjoint_and_near_seventy_percent(spark):
    s = absence.absence_split(spark, data_dir("sf0.1"))
    n, share = s.agg(F.count(F.lit(1)), F.avg((F.col("split") == "train").cast("double"))).first()
    assert n >= 10000 and abs(share - 0.70) <= 0.01
    assert s.select("split").distinct().count() == 2


def test_row_maps_equal_the_current_cells(spark, sf_dir):
    current = members.member_cells_current(spark, sf_dir).collect()
    want = defaultdict(lambda: {f: None for f in members.MEMBER_FAMILIES})
    for c in current:
        if c.family in members.MEMBER_FAMILIES:
            fam = want[c.row_key]
            fam[c.family] = (fam[c.family] or {}) | {c.qualifier: c.value}
    got = {r.row_key: {f: r[f] for f in members.MEMBER_FAMILIES} for r in members.member_row_maps(spark, sf_dir).collect()}
    assert got == dict(want)


def test_preview_is_a_sub_bag_of_the_table(spark, sf_dir):
    table = Counter(tuple(r) for r in messages.messages(spark, sf_dir).collect())
    shown = Counter(tuple(r) for r in messages.message_preview(spark, sf_dir).collect())
    assert sum(shown.values()) == min(10, sum(table.values()))
    assert all(table[k] >= v for k, v in shown.items())
