"""Pairwise support vector machines: solver, calibration, coupling, votes, and saved pipelines."""

import os
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from careweave.models.stages import PairwiseSvmClassifier, RecordEncoder
from careweave.models.svm import KernelMap, SvmInputs


def _rings(spark, n=360, noise=(0.25, 0.25, 0.25)):
    draw = np.random.default_rng(5)
    rows = []
    for k in range(n):
        radius, angle = 1 + 2 * (k % 3) + draw.normal(scale=noise[k % 3]), draw.uniform(0, 2 * np.pi)
        rows.append((f"p{k}", "abc"[k % 3], [k % 2], [float(radius * np.cos(angle)), float(radius * np.sin(angle))], k % 3, 1.0, k // 3 % 4))
    return rows, spark.createDataFrame(rows, "PATIENT string, PATHOLOGY string, idx array<int>, num array<double>, y int, w double, fold int")


def test_probabilities_fit_better_than_one_scale(spark):
    """Classes of unlike spread: pairs need sigmoids of their own."""
    _, frame = _rings(spark, 900, (0.2, 1.2, 0.6))
    train, test = frame.where("fold > 0"), frame.where("fold = 0")
    classifier = PairwiseSvmClassifier(gamma="0.3", standardize=False, folds=3)
    scored = classifier.fit(train).transform(test).select("y", "class_scores").collect()
    p = np.array([r.class_scores for r in scored])
    y = np.array([r.y for r in scored])
    assert np.allclose(p.sum(axis=1), 1)
    calibrated = -np.log(p[np.arange(len(y)), y]).mean()
    votes = PairwiseSvmClassifier(gamma="0.3", standardize=False).fit(train).transform(test).select("y", "class_scores").collect()
    z = np.array([r.class_scores for r in votes])
    y = np.array([r.y for r in votes])
    best = min(-(a * z - np.log(np.exp(a * z).sum(axis=1, keepdims=True)))[np.arange(len(y)), y].mean() for a in np.geomspace(0.1, 10, 40))
    assert calibrated < best


def test_class_rows_bounds_the_model(spark):
    _, frame = _rings(spark)
    model = PairwiseSvmClassifier(classRows=20, gamma="0.3").fit(frame)
    assert max(Counter(model.machine.owners.tolist()).values()) <= 20


RELOAD = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
records, model, out = sys.argv[1:]
PipelineModel.load(model).transform(spark.read.parquet(records)).select("PATIENT", "PATHOLOGY", "class_scores").write.parquet(out)
"""


def test_saved_pipeline_scores_the_same_in_a_new_session(spark, small_dir, tmp_path):
    from careweave.plans.common import checkpointed_records

    complete = checkpointed_records(spark, small_dir)
    complete.limit(150).write.parquet(f"{tmp_path}/records")
    records = spark.read.parquet(f"{tmp_path}/records")
    model = Pipeline(stages=[RecordEncoder(), PairwiseSvmClassifier(folds=2)]).fit(records)
    model.write().save(f"{tmp_path}/model")
    assert isinstance(PipelineModel.load(f"{tmp_path}/model"), PipelineModel)
    command = [sys.executable, "-c", RELOAD, f"{tmp_path}/records", f"{tmp_path}/model", f"{tmp_path}/scores"]
    subprocess.run(command, check=True, timeout=300, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    again = {(r.PATIENT, r.PATHOLOGY): r.class_scores for r in spark.read.parquet(f"{tmp_path}/scores").collect()}
    before = {(r.PATIENT, r.PATHOLOGY): r.class_scores for r in model.transform(records).collect()}
    assert again.keys() == before.keys() and all(np.allclose(again[k], before[k], atol=1e-12) for k in before)


def test_unknown_flags_and_empty_tables(spark):
    _, frame = _rings(spark)
    model = PairwiseSvmClassifier(gamma="0.3").fit(frame)
    odd = frame.limit(2).withColumn("idx", F.array(F.lit(1), F.lit(99)))
    assert {r.predicted_pathology for r in model.transform(odd).collect()} <= set("abc")
    assert model.transform(frame.limit(0)).count() == 0
    with_null = frame.withColumn("PATHOLOGY", F.when(F.col("y") > 0, F.col("PATHOLOGY")))
    assert PairwiseSvmClassifier(gamma="0.3").fit(with_null).classes == ["b", "c"]
