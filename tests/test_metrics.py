"""Metrics, lookups and set helpers on hand-worked inputs."""

import math

import pytest
from pyspark.sql import functions as F

from careweave.functions.scores import argmax, sigmoid, softmax, top_k
from careweave.operators import metrics, recommend, sampling
from careweave.operators import features as feat


def preds(spark, pairs):
    return spark.createDataFrame(pairs, "label string, prediction string")


def test_set_metrics(spark):
    rows = [([], []), (["x", "y"], ["x"]), (["x"], ["z"])]
    p = spark.createDataFrame(rows, "true_plans array<string>, pred_plans array<string>")
    assert metrics.exact_match_accuracy(p).first()[0] == pytest.approx(1 / 3)
    assert metrics.elementwise_accuracy(p, 3).first()[0] == pytest.approx(2 / 3)
    assert metrics.sample_f1(p).first()[0] == pytest.approx(5 / 9)


def test_lookup_threshold(spark):
    recs = [(f"p{i}", "d", (["x"] if i < 3 else []) + (["y"] if i in (3, 4) else []) + ["w"] * 0) for i in range(10)]
    train = spark.createDataFrame(recs, "PATIENT string, PATHOLOGY string, CAREPLAN_LIST array<string>")
    classes = spark.createDataFrame([("d",), ("unseen",)], "PATHOLOGY string")
    lk = {r.PATHOLOGY: r.careplans for r in recommend.careplan_lookup(classes, recommend.careplan_prevalence(train)).collect()}
    assert lk == {"d": ["x"], "unseen": []}


def test_recommend_by_frequency_fallback(spark):
    ranked = spark.createDataFrame([("a", 1, "only", 4)], "PRIMARY_PATHOLOGY string, rank int, DESCRIPTION string, count bigint")
    paths = spark.createDataFrame([("a",), ("b",)], "pathology string")
    out = {r.pathology: (r.careplans, r.fallback) for r in recommend.recommend_by_frequency(paths, ranked, ["g1", "g2", "g3"]).collect()}
    assert out == {"a": (["only"], False), "b": (["g1", "g2", "g3"], True)}


def test_score_helpers(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0, -2.0],)], "s array<double>")
    r = df.select(softmax("s").alias("p"), sigmoid(F.array(F.lit(0.0))).alias("g"), argmax("s").alias("a"),
                  top_k("s", 3).alias("t"), top_k("s", 2, ties="low").alias("u")).first()
    assert sum(r.p) == pytest.approx(1.0)
    assert r.g[0] == pytest.approx(0.5) and r.g[0] >= 0.5
    assert r.a == 1
    assert [x.idx for x in r.t] == [2, 1, 0]
    assert [x.idx for x in r.u] == [1, 2]
    with pytest.raises(ValueError):
        top_k("s", 0)


def test_min_max_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "a double, b double")
    st = feat.fit_min_max(df, ("a", "b"))
    out = feat.apply_min_max(df, st).collect()
    assert [r.b for r in out] == [0.0, 0.0] and sorted(r.a for r in out) == [0.0, 1.0]


def test_standard_scale_population_deviation(spark):
    train = spark.createDataFrame([(1.0, 3.0), (3.0, 3.0)], "a double, b double")
    st = feat.fit_standard(train, ("a", "b"))
    out = feat.apply_standard(train, st).collect()
    assert sorted(r.a for r in out) == [-1.0, 1.0] and [r.b for r in out] == [0.0, 0.0]


def test_drop_rare_classes(spark):
    df = spark.createDataFrame([("p1", "a"), ("p2", "b"), ("p3", "b"), ("p4", "c"), ("p5", "c"), ("p6", "c")],
                               "PATIENT string, PATHOLOGY string")
    assert sampling.drop_rare_classes(df, min_count=2).count() == 5
    assert sampling.drop_rare_classes(df, min_count=3).count() == 3
