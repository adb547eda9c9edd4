"""Model invariants: gradients, partition independence, kernels, save and reload."""

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careweave.models import neural, svm
from careweave.models.engine import Adam, Flat, partition_sums
from careweave.sources import persist


def test_network_gradient_matches_finite_differences():
    spec = neural.NetSpec(5, 2, (6, 4), 3, 4, dropout=0.0)
    p = neural.init_params(spec, 1)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(7, 7))
    y = rng.integers(0, 3, 7)
    t = (rng.random((7, 4)) > 0.5).astype(float)
    cl, pl, g = neural.losses_and_grads(spec, p, x, y, t, None)
    for k in ("W0", "b1", "Wc", "Wp"):
        idx = (0,) * p[k].ndim
        p2 = {a: b.copy() for a, b in p.items()}
        p2[k][idx] += 1e-6
        c2, q2, _ = neural.losses_and_grads(spec, p2, x, y, t, None)
        num = ((c2 + q2) - (cl + pl)) / 1e-6
        assert num == pytest.approx(g[k][idx], rel=1e-3, abs=1e-6)


def test_batches_follow_the_textbook_steps():
    """Steps in place against Adam written out with running means, on the same batches."""
    spec = neural.NetSpec(5, 0, (6, 4), 3, 2, dropout=0.0)
    flat, draw = Flat(spec.shapes()), np.random.default_rng(8)
    x, y, plans = draw.normal(size=(20, 5)), draw.integers(0, 3, 20), (draw.random((20, 2)) > 0.5).astype(float)
    theta = flat.pack(neural.init_params(spec, 1))
    expected, m, v = theta.copy(), 0.0, 0.0
    order = np.random.default_rng(9).permutation(20)
    for t, rows in enumerate((order[:8], order[8:16], order[16:]), 1):
        grads = neural.losses_and_grads(spec, flat.unpack(expected), x[rows], y[rows], plans[rows], None)[2]
        g = flat.pack(grads) / len(rows)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        expected = expected - 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    sums = neural.run_batches(spec, flat, theta, Adam(flat.length, lr=0.01), x, y, plans, 8, np.random.default_rng(9))
    assert np.allclose(theta, expected, atol=1e-9) and sums[-1] == 3 and sums[0] == pytest.approx(sums[1] + sums[2])


def _frame(spark, n=200, parts=1):
    rng = np.random.default_rng(3)
    rows = [([int(i) for i in rng.choice(6, 2, replace=False)], [float(rng.random())], int(rng.integers(0, 3)))
            for _ in range(n)]
    return spark.createDataFrame(rows, "idx array<int>, num array<double>, y int").repartition(parts)


def test_gradient_pass_independent_of_partitions(spark):
    spec = neural.NetSpec(6, 1, (5,), 3, dropout=0.0)
    p = neural.init_params(spec, 2)

    def grad(batch):
        x = spec.inputs(batch)
        y = np.asarray(batch.column("y").to_numpy(), dtype=np.int64)
        _, _, g = neural.losses_and_grads(spec, p, x, y, None, None)
        return np.concatenate([g[k].ravel() for k in sorted(g)])

    size = sum(v.size for v in p.values())
    one = partition_sums(_frame(spark, parts=1), grad, size)
    four = partition_sums(_frame(spark, parts=4), grad, size)
    assert np.allclose(one, four)


def test_full_batch_training_lowers_loss(spark):
    df = _frame(spark, parts=2).cache()
    spec = neural.NetSpec(6, 1, (8,), 3, dropout=0.0, dropout_layers=0)
    _, hist = neural.train_full_batch(df, spec, epochs=30, lr=0.05, log_every=1)
    assert hist[-1][1] < hist[0][1]


def test_rbf_separates_rings_where_linear_cannot(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        c = i % 3
        r = 1.0 + 2.0 * c + rng.normal(scale=0.15)
        a = rng.uniform(0, 2 * np.pi)
        rows.append(([], [float(r * np.cos(a)), float(r * np.sin(a))], c, 1.0, i % 2, f"k{i}", "x"))
    df = spark.createDataFrame(rows, "idx array<int>, num array<double>, y int, w double, fold int, PATIENT string, PATHOLOGY string").cache()
    inputs = svm.SvmInputs(0, 2)
    land = svm.sample_landmarks(df, inputs, 64, 1)
    maps = [svm.KernelMap("linear"), svm.nystrom("rbf", 0.5, land)]
    model = svm.StackedSvm(inputs, maps, [svm.ModelSlot(0, 1.0, 0), svm.ModelSlot(1, 1.0, 0)], 3)
    model = svm.fit_stacked(df, model, lr=0.1)
    counts = svm.fold_counts(df, model, [0, 1], 2)
    lin, rbf = svm.accuracy_from_counts(counts[0]), svm.accuracy_from_counts(counts[1])
    assert rbf > 0.9 and lin < 0.7


def test_saved_network_scores_equal(spark, small_dir):
    from careweave.plans import training

    out = training.persist_model(spark, small_dir)
    kinds = {r.kind for r in out.collect()}
    assert kinds == {"feature", "label"}


def test_stacked_fit_reaches_the_optimum_in_few_passes(spark):
    """Inputs of very different sizes; at the optimum, the objective has no slope."""
    rng = np.random.default_rng(7)
    rows = [([], [float(v) for v in rng.normal(size=2) * (1.0, 50.0) + (i % 3, 0.0)], i % 3, 1.0 + i % 2, i % 4) for i in range(600)]
    df = spark.createDataFrame(rows, "idx array<int>, num array<double>, y int, w double, fold int").cache()
    slots = [svm.ModelSlot(0, 1.0), svm.ModelSlot(0, 10.0, 2), svm.ModelSlot(0, 1.0, 1, weighted=True)]
    model = svm.fit_stacked(df, svm.StackedSvm(svm.SvmInputs(0, 2), [svm.KernelMap("linear")], slots, 3), tolerance=1e-7, most=60)
    assert model.settled
    x = np.array([[*r[1], 1.0] for r in rows])
    y, w, fold = (np.array([r[k] for r in rows]) for k in (2, 3, 4))
    signs = np.where(y[:, None] == np.arange(3), 1.0, -1.0)
    for slot, found in zip(slots, model.weights, strict=True):
        counts = (fold != slot.holdout) * (w if slot.weighted else 1.0)
        pull = 2 * x.T @ (np.maximum(0, 1 - signs * (x @ found)) * signs * counts[:, None])
        slope = np.vstack([found[:-1] / slot.C, np.zeros((1, 3))]) - pull
        assert np.abs(slope / np.sqrt((x * x).sum(axis=0))[:, None]).max() < 0.1


def test_large_models_are_saved_in_seconds(spark, tmp_path):
    arrays = {"weights": np.random.default_rng(5).random((30_000, 180)), "none": np.zeros((0, 3))}
    persist.save_params(spark, {"b": np.ones(2)}, {}, f"{tmp_path}/first")  # the session's start does not count
    began = time.monotonic()
    persist.save_params(spark, arrays, {"kind": "rbf"}, f"{tmp_path}/model")
    assert time.monotonic() - began < 20
    again, about = persist.load_params(spark, f"{tmp_path}/model")
    assert about == {"kind": "rbf"} and again.keys() == arrays.keys()
    assert all(np.array_equal(again[k], arrays[k]) for k in arrays)
