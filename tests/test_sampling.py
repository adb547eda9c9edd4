"""Stratified split and fold properties on the given tables and on a skewed class."""

import math

from pyspark.sql import functions as F

from careweave.operators import sampling


def test_split_quotas_exact(spark, small_dir):
    from careweave.plans.encoding import complete_records

    kept = sampling.drop_rare_classes(complete_records(spark, small_dir), min_count=2).drop("class_size")
    split = sampling.stratified_split(kept).cache()
    n = kept.count()
    assert split.count() == n
    assert split.select("PATIENT", "PATHOLOGY").distinct().count() == n
    test_n = split.where(F.col("split") == "test").count()
    assert test_n == math.ceil(0.2 * n - 1e-9)
    again = sampling.stratified_split(kept)
    assert sorted(map(tuple, split.select("PATIENT", "PATHOLOGY", "split").collect())) == sorted(
        map(tuple, again.select("PATIENT", "PATHOLOGY", "split").collect()))


def test_hot_class_is_ranked_exactly(spark):
    # one class holds most rows: ranks inside it must still be 0..n-1 without gaps
    rows = [(f"q{i:05d}", "hot") for i in range(3000)] + [(f"r{i}", "cold") for i in range(7)]
    df = spark.createDataFrame(rows, "PATIENT string, PATHOLOGY string")
    h = sampling.seeded_hash(42, ["PATIENT", "PATHOLOGY"])
    ranked = sampling.rank_within_class(df, "PATHOLOGY", h, F.substring(h, 1, 3), ["PATIENT"])
    hot = sorted(r._rank for r in ranked.where(F.col("PATHOLOGY") == "hot").collect())
    assert hot == list(range(3000))
    split = sampling.stratified_split(df)
    counts = {(r.PATHOLOGY, r.split): r["count"] for r in split.groupBy("PATHOLOGY", "split").count().collect()}
    assert counts[("hot", "train")] + counts.get(("cold", "train"), 0) == 3007 - math.ceil(0.2 * 3007 - 1e-9)


def test_folds_balanced(spark):
    rows = [(f"p{i}", c) for c, n in (("a", 23), ("b", 11), ("c", 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "PATIENT string, PATHOLOGY string")
    for k, shuffle in ((5, True), (3, False)):
        f = sampling.stratified_folds(df, k=k, shuffle=shuffle)
        per = f.groupBy("PATHOLOGY", "fold").count().collect()
        for c in ("a", "b", "c"):
            sizes = [r["count"] for r in per if r.PATHOLOGY == c]
            assert max(sizes) - min(sizes) <= 1
        totals = [r["count"] for r in f.groupBy("fold").count().collect()]
        assert len(totals) == k and max(totals) - min(totals) <= 3


def test_many_classes_and_ids_with_one_prefix(spark):
    rows = [(f"patient-2024-{i:06d}", f"c{i % 100:02d}") for i in range(4000)]
    df = spark.createDataFrame(rows, "PATIENT string, PATHOLOGY string")
    folds = sampling.stratified_folds(df, k=5, shuffle=False).groupBy("PATHOLOGY", "fold").count().collect()
    assert len(folds) == 500 and {r["count"] for r in folds} == {8}
    split = sampling.stratified_split(df).groupBy("PATHOLOGY", "split").count().collect()
    assert {(r.split, r["count"]) for r in split} == {("train", 32), ("test", 8)}


def test_quotas_of_very_large_classes(spark):
    sizes = [("a", 30_000_000_001), ("b", 69_999_999_999)]
    df = spark.createDataFrame(sizes, "PATHOLOGY string, class_size long")
    quotas = {r.PATHOLOGY: r.train_quota for r in sampling.split_quotas(df, "PATHOLOGY", 0.2).collect()}
    assert quotas == {"a": 24_000_000_001, "b": 55_999_999_999}


def test_class_weights(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "PATHOLOGY string")
    w = {r.PATHOLOGY: r.weight for r in sampling.balanced_class_weights(df).collect()}
    assert abs(w["a"] * 3 + w["b"] * 1 - 4) < 1e-9
