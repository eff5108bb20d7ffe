"""Absence records scored as they arrive. The records that the test alters are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tabulon.plans import absence

from support import data_dir


def test_records_are_scored_once_with_the_stored_model(spark, tmp_path):
    rows = absence.absence_rows(spark, data_dir("sf0.01"))
    table, work = str(tmp_path / "absence_rows.parquet"), str(tmp_path / "work")
    rows.repartition(3).write.parquet(table)
    first = absence.absence_live_scores(spark, str(tmp_path), work, max_files_per_trigger=1).collect()
    unlabelled = rows.filter("id IS NOT NULL").limit(50).select(
        *[F.lit("none").alias(c) if c in absence.ABSENCE_LABELS else c for c in rows.columns])
    unlabelled.withColumn("id", F.concat(F.lit("new"), "id")).write.mode("append").parquet(table)
    model = {p: p.stat().st_mtime_ns for p in (tmp_path / "work" / "model").rglob("*")}
    both = absence.absence_live_scores(spark, str(tmp_path), work).collect()

    assert model == {p: p.stat().st_mtime_ns for p in (tmp_path / "work" / "model").rglob("*")}
    usable = absence.numeric_features(spark.read.parquet(table), absence.ABSENCE_FEATURES, [], ["id"]).collect()
    assert Counter((r["id"], *r["features"]) for r in both) == Counter((r["id"], *r["features"]) for r in usable)
    assert len(first) < len(both) and not Counter(map(str, first)) - Counter(map(str, both))
    new = [r for r in both if (r["id"] or "").startswith("new")]
    assert new and all(r["disciplinary_failure"] is None for r in new)
    seen = {}
    assert all(seen.setdefault(tuple(r["features"]), r["predicted"]) == r["predicted"] for r in both)
    assert {r["predicted"] for r in both} <= {0.0, 1.0}
    known = [r for r in first if r["disciplinary_failure"] is not None]
    assert sum(r["predicted"] == r["disciplinary_failure"] for r in known) >= 0.97 * len(known) and len(known) >= 1000
