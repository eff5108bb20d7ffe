"""Catalog tables, file round trips, and classification pieces."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabulon import ml
from tabulon.functions import iso_date, json_field, pair_key, remove_text, split_fields
from tabulon.operators import keyed, relational
from tabulon.sources import files

from support import assert_same_bag, data_dir, spark_rows


def test_text_and_key_value_round_trips(spark, tmp_path):
    part = files.read_table(spark, data_dir(), "part")
    files.write_text(part.select("p_name"), str(tmp_path / "names"))
    back = files.read_text(spark, str(tmp_path / "names"))
    assert_same_bag(spark_rows(back), spark_rows(part.select("p_name")))
    kv = spark.createDataFrame([("b", "2"), ("a", ""), ("c", None)], "k string, v string").coalesce(1)
    files.write_key_value(kv, "k", "v", str(tmp_path / "kv"))
    assert [r.value for r in spark.read.text(str(tmp_path / "kv")).collect()] == ["a\t", "b\t2", "c\t"]
    files.write_single_file(part.select("p_partkey", "p_name"), str(tmp_path / "one"))
    assert len([f for f in os.listdir(tmp_path / "one") if f.startswith("part-")]) == 1


def test_csv_and_typed_round_trips(spark, tmp_path):
    customer = files.read_table(spark, data_dir(), "customer")
    customer.write.option("header", True).csv(str(tmp_path / "c"))
    back = files.read_csv(spark, str(tmp_path / "c"))
    assert back.schema.simpleString().count("string") == len(customer.columns)
    assert back.count() == customer.count()
    orders = files.read_table(spark, data_dir(), "orders").select(
        "o_orderkey", "o_orderstatus", F.to_date("o_orderdate").alias("o_orderdate"))
    orders.write.option("header", True).option("sep", "|").csv(str(tmp_path / "o"))
    typed = files.read_typed(spark, str(tmp_path / "o"), "o_orderkey bigint, o_orderstatus string, o_orderdate date")
    assert_same_bag(spark_rows(typed), spark_rows(orders))


def test_json_paths(spark, tmp_path):
    # Made-up messages for the test.
    p = tmp_path / "m.json"
    p.write_text('{"id": 1, "user": {"lang": "en"}}\n{"id": "x"}\n')
    got = files.read_json_paths(spark, str(p), {"id": ("$.id", "bigint"), "lang": ("$.user.lang", "string")})
    assert sorted(spark_rows(got), key=str) == [(1, "en"), (None, None)]


def test_scalar_functions(spark):
    df = spark.createDataFrame([("a,,b", '{"k": 69}', "2020-02-03", "Brand#12")], "s string, j string, d string, b string")
    r = df.select(
        split_fields("s", ","), split_fields("s", ",", 2), split_fields("s", ",", 5),
        json_field("j", "$.k", "int"), iso_date("d"), iso_date(F.lit("03/02/2020")),
        pair_key(F.lit(5), F.lit(3)), remove_text("b", "Brand#"),
    ).first()
    assert list(r[0]) == ["a", "", "b"] and r[1] == "b" and r[2] is None
    assert r[3] == 69 and str(r[4]) == "2020-02-03" and r[5] is None
    assert tuple(r[6]) == (3, 5) and r[7] == "12"


def test_keyed_lookup_and_add_column(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    assert [tuple(r) for r in keyed.lookup(df, "k", [2], ["v"]).collect()] == [(2, "b")]
    keys = spark.createDataFrame([(3,), (3,)], "k long")
    assert [tuple(r) for r in keyed.lookup(df, "k", keys, ["v"]).collect()] == [(3, "c")]
    wide = keyed.add_column(df, "d", "date")
    assert wide.schema["d"].dataType.simpleString() == "date"
    assert wide.filter("d IS NOT NULL").count() == 0


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "NULL", 3), (3, "y", 3)], "a int, b string, c int")
    assert relational.drop_sentinel(df, "b").count() == 2
    assert relational.drop_nulls(df).count() == 2
    assert relational.filter_like(df, "b", "x").count() == 1
    # a - c is NULL, -1 and 0: only -1 is below 0.
    assert relational.filter_range(df, F.col("a") - F.col("c"), hi=0).count() == 1
    assert relational.nth_row(df, 2, [F.col("a")]).first().a == 2
    assert relational.nth_row(df, 9, [F.col("a")]).count() == 0
    assert relational.union_all(df, df).count() == 6
    j = relational.inner_join(df, df, [("c", "c")])
    assert j.count() == 4 and "a_left" in j.columns and "a_right" in j.columns
    facets = {(r.field, r.value): r["count"] for r in relational.facet_counts(df, ["b", "c"]).collect()}
    assert facets[("c", None)] == 1 and facets[("c", "3")] == 2


def test_naive_bayes_returns_original_labels(spark):
    train = spark.createDataFrame([(1.0, [9.0, 0.0]), (4.0, [0.0, 9.0])] * 3, "label double, f array<double>")
    data = train.withColumn("fv", array_to_vector("f"))
    model = ml.naive_bayes(data, "fv", "label")
    got = sorted((r.label, float(r._pred_label)) for r in model.transform(data).collect())
    assert set(got) == {(1.0, 1.0), (4.0, 4.0)}


def test_naive_bayes_keeps_classes_missing_from_training(spark):
    import math

    rows = [("a", [9.0, 0.0, 0.0])] * 5 + [("b", [0.0, 9.0, 0.0])] * 4 + [("c", [0.0, 0.0, 9.0])] * 3
    df = spark.createDataFrame(rows, "lab string, f array<double>")
    model = ml.fit_naive_bayes(df.filter("lab != 'b'"), "f", "lab", ["a", "b", "c"], 3)
    # 8 training rows, 3 classes: the absent class keeps prior 1 / (8 + 3) and uniform weights.
    assert model.log_prior[1] == pytest.approx(math.log(1 / 11))
    assert model.log_weight[1] == pytest.approx([math.log(1 / 3)] * 3)
    got = {(r.lab, r.p) for r in model.predict(df, "f", "p").collect()}
    # For a 'b' row, b's uniform weight log(1/3) beats the others' smoothed log(1/48) for its feature.
    assert got == {("a", "a"), ("b", "b"), ("c", "c")}


def test_feature_list_must_not_contain_the_label():
    with pytest.raises(ValueError):
        ml.check_features(["a", "label"], "label")


def test_metrics_and_confusion_matrix(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 1)], "label int, prediction int")
    m = ml.precision_recall(df).first()
    assert (m.accuracy, m.precision, m.recall, m.error) == (0.5, 0.5, 0.5, 0.5)
    cm = {(r.true_label, r.predicted_label): r["count"] for r in ml.confusion_matrix(df).collect()}
    assert [[cm[(t, p)] for p in range(3)] for t in range(3)] == [[1, 1, 0], [0, 1, 0], [0, 1, 0]]


def test_keyed_split_is_repeatable_and_disjoint(spark):
    df = spark.range(20000).select((F.col("id") % 5000).alias("k"), (F.col("id") * 3).alias("v"))
    a = ml.keyed_split(df, [0.7, 0.3])
    b = ml.keyed_split(df.repartition(13), [0.7, 0.3])
    assert_same_bag(spark_rows(a), spark_rows(b))
    share = a.agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert abs(share - 0.7) < 0.02
    same = ml.keyed_split(spark.createDataFrame([(1, 2)] * 50, "k int, v int"), [0.5, 0.5])
    assert same.select("split").distinct().count() == 1


def test_label_index_orders_by_frequency_then_text(spark):
    df = spark.createDataFrame([(4.0,), (1.0,), (4.0,), (2.0,), (1.0,)], "s double")
    got = [tuple(r) for r in ml.label_index(df, "s").orderBy("index").collect()]
    assert got == [("1.0", 2, 0), ("4.0", 2, 1), ("2.0", 1, 2)]


def test_decision_tree_learns_a_separable_rule(spark):
    rows = [(float(m), float(1 + (m - 1) // 3), [float(m), float(d)]) for m in range(1, 13) for d in range(2, 7)] * 4
    df = spark.createDataFrame(rows, "month double, season double, f array<double>").withColumn(
        "fv", array_to_vector("f"))
    model = ml.decision_tree(df, "fv", "season", all_rows=df)
    out = model.transform(df).select("season", F.col("_pred_label").cast("double").alias("p"))
    assert ml.accuracy(out, "season", "p").first().accuracy == 1.0
