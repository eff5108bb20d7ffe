"""The report on the classifiers agrees with their predictions."""

from __future__ import annotations

from collections import Counter

from tabulon.plans import absence


def test_report_agrees_with_the_predictions(spark, sf_dir):
    report = {r["model"]: r for r in absence.absence_model_report(spark, sf_dir).collect()}
    split = absence.absence_split(spark, sf_dir).collect()
    assert len({r["test_rows"] for r in report.values()}) == 1
    jobs = {
        "naive_bayes": (absence.absence_naive_bayes, "seasons", "predicted"),
        "decision_tree": (absence.absence_decision_tree, "seasons", "predicted_seasons"),
        "random_forest": (absence.absence_random_forest, "disciplinary_failure", "predicted"),
    }
    for model, (job, label, predicted) in jobs.items():
        rows = [r for r in job(spark, sf_dir).collect() if model != "naive_bayes" or r["split"] == "test"]
        found = report[model]
        assert (found["label"], found["test_rows"]) == (label, len(rows))
        assert found["correct"] == sum(r[label] == r[predicted] for r in rows)
        assert found["accuracy"] == found["correct"] / len(rows) and abs(found["accuracy"] + found["error"] - 1) < 1e-12
        known = Counter(r[label] for r in split if r["split"] == "train")
        usual = min(known, key=lambda k: (-known[k], k))
        assert found["baseline"] == sum(r[label] == usual for r in rows) / len(rows)
        assert found["summary"].strip()
    assert "numClasses=2" in report["random_forest"]["summary"]
