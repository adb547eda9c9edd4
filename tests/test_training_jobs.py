"""Whole training and scoring jobs on a small table folder: shapes, ranks, known classes, better than guessing, and reuse of saved models."""

import shutil

import pytest
from pyspark.sql import functions as F

from careweave.plans import encoding, model_store, preparation, recommendation, training


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return preparation.keep_complete_records(spark, small_dir).select("PATIENT", "PATHOLOGY", "SYMPTOM_LIST", "CAREPLAN_LIST").cache()


@pytest.fixture(scope="module")
def requests(spark, small_dir):
    return {r.request_id: r for r in spark.read.parquet(f"{small_dir}/scoring_requests.parquet").collect()}


def _never(*_):
    raise AssertionError("a saved model should have been used")


def _check_predictions(found, records, best_guess=1.0):
    rows = found.collect()
    assert len(rows) == len({(r.PATIENT, r.PATHOLOGY) for r in rows}) > 20
    classes = {r.PATHOLOGY for r in records.select("PATHOLOGY").distinct().collect()}
    assert {r.predicted_pathology for r in rows} <= classes
    most = max(sum(r.PATHOLOGY == c for r in rows) for c in classes)
    assert sum(r.PATHOLOGY == r.predicted_pathology for r in rows) > best_guess * most


def _check_ranks(rows, key, score):
    by_key = {}
    for r in rows:
        by_key.setdefault(tuple(r[k] for k in key), []).append((r["rank"], r[score]))
    for ranked in by_key.values():
        ranked.sort()
        assert [k for k, _ in ranked] == [1, 2, 3]
        assert ranked[0][1] >= ranked[1][1] >= ranked[2][1] >= 0 and sum(p for _, p in ranked) <= 1.001
    return by_key


def test_linear_and_kernel_machines(spark, small_dir, records):
    _check_predictions(training.train_linear_svm(spark, small_dir), records)
    both = training.train_kernel_svm(spark, small_dir)
    for kernel in ("rbf", "poly"):
        _check_predictions(both.where(F.col("kernel") == kernel), records)


def test_calibrated_probabilities(spark, small_dir):
    rows = training.calibrate_svm(spark, small_dir).collect()
    _check_ranks(rows, ("PATIENT", "PATHOLOGY"), "probability")
    first = [r for r in rows if r["rank"] == 1]
    assert sum(r.PATHOLOGY == r.ranked_pathology for r in first) > 0.2 * len(first)


def test_tuned_machine_is_saved_and_used(spark, small_dir, requests, monkeypatch):
    rows = training.tune_svm_recommend(spark, small_dir).collect()
    _check_ranks(rows, ("PATIENT", "PATHOLOGY"), "confidence")
    folder = model_store.newest(spark, small_dir, "tuned_svm", _never)
    grid = spark.read.parquet(f"{folder}/grid").collect()
    assert len({(r.kernel, r.C, r.gamma) for r in grid}) == 18 and sum(r.best for r in grid) == 1
    assert next(r.mean_score for r in grid if r.best) == max(r.mean_score for r in grid)
    monkeypatch.setattr(training, "train_tuned_svm", _never)
    scored = training.score_request_table(spark, small_dir).collect()
    assert {k for k, in _check_ranks(scored, ("request_id",), "confidence")} == set(requests)
    plans = {r.ranked_pathology: r.careplans for r in rows}
    assert all(r.careplans == plans[r.pathology] for r in scored if r.pathology in plans)


def test_plain_machine_is_saved_and_used(spark, small_dir, records, requests, monkeypatch):
    _check_predictions(training.train_plain_svm_recommend(spark, small_dir), records)
    monkeypatch.setattr(training, "train_plain_svm", _never)
    first, again = ({r.request_id: r.pathology for r in training.predict_pathology(spark, small_dir).collect()} for _ in range(2))
    assert first == again and first.keys() == requests.keys()
    with_plans = training.predict_and_recommend(spark, small_dir).collect()
    assert {r.request_id: r.pathology for r in with_plans} == first and all(1 <= len(r.careplans) <= 3 for r in with_plans)


def test_two_head_network_is_saved_and_used(spark, small_dir, records, requests, monkeypatch):
    _check_predictions(training.train_dual_head_model(spark, small_dir), records, 0.8)
    monkeypatch.setattr(training, "train_two_heads", _never)
    history = training.training_history(spark, small_dir).orderBy("epoch").collect()
    assert [r.epoch for r in history] == list(range(1, 26)) and history[-1].total_loss < history[0].total_loss
    assert all(r.total_loss == pytest.approx(r.pathology_loss + r.careplan_loss) for r in history)
    rows = training.predict_dual(spark, small_dir).collect()
    assert len(rows) == records.count() and all(r.predicted_pathology == r.top3_pathologies[0] for r in rows)
    scored = training.predict_top3_dual(spark, small_dir).collect()
    assert {k for k, in _check_ranks(scored, ("request_id",), "pathology_probability")} == set(requests)


def test_single_head_network_and_forest(spark, small_dir, records):
    _check_predictions(training.train_single_head_mlp(spark, small_dir), records, 0.8)
    top = training.train_forest_importance(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 16)) and len({r.symptom for r in top}) == 15
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:])) and 0 < sum(r.importance for r in top) <= 1


def test_changed_tables_need_a_new_model(spark, small_dir, tmp_path):
    for table in model_store.TRAINING_TABLES:
        shutil.copyfile(f"{small_dir}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    trained = []
    train = lambda spark, data: trained.append(data) or f"model {len(trained)}"
    assert [model_store.newest(spark, str(tmp_path), "test", train) for _ in range(2)] == ["model 1"] * 2
    model_store.register(spark, str(tmp_path), "test", "a better model")
    assert model_store.newest(spark, str(tmp_path), "test", train) == "a better model"
    spark.read.parquet(f"{small_dir}/patients.parquet").limit(5).toPandas().to_parquet(f"{tmp_path}/patients.parquet")
    assert model_store.newest(spark, str(tmp_path), "test", train) == "model 2"


def test_feature_jobs(spark, small_dir, records, requests):
    """Vectors, keyword matches, scaling and kernel widths against plain Python."""
    rows = records.collect()
    tokens = sorted({t for r in rows for t in r.SYMPTOM_LIST})
    vectors = {(r.PATIENT, r.PATHOLOGY): r.symptom_vector.toArray().tolist() for r in encoding.multi_hot_vectors(spark, small_dir).collect()}
    assert vectors == {(r.PATIENT, r.PATHOLOGY): [float(t in r.SYMPTOM_LIST) for t in tokens] for r in rows}
    found = recommendation.find_features(spark, small_dir)
    assert {"request_id"} <= set(found.columns) and found.count() > 0
    gamma = {r["mode"]: r.gamma for r in encoding.kernel_gamma(spark, small_dir).collect()}
    assert set(gamma) == {"scale", "auto"} and 0 < gamma["auto"] < 1 and gamma["scale"] > 0
    assert preparation.rows_loaded_job(spark, small_dir).count() == 4
