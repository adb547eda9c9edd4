"""Whitening: singular values and directions against a dense solver, and whole results on small tables."""

import numpy as np
import pytest

from careweave.llm.whitening import  whiten


def _matrices():
    draw = np.random.default_rng(3)
    yield draw.normal(size=(12, 12))
    yield draw.normal(size=(30, 30)) * np.logspace(0, -7, 30)  # values over fourteen orders of magnitude when squared
    yield np.linalg.qr(draw.normal(size=(8, 8)))[0] @ np.diag([5.0, 5, 5, 2, 2, 1, 1, 1])  # repeated values
    yield np.diag([3.0, 3, 2, 1])
    yield np.array([[2.0]])


def _expected(vectors, components):
    """The same by plain arithmetic: whole entries, exact deviations, and components up to their sign."""
    x = np.array([[int(np.floor(256 * np.float32(v).astype(float))) for v in row] for row in vectors])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ vectors / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def test_against_plain_arithmetic(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 9)) * np.arange(1, 10) * 0.2).astype(np.float32)
    vectors[200:] = vectors[:100]  # copies weigh once
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [1.0] * 8 + [None], 1), (902, [float("nan")] * 9, 1), (903, [float("inf")] * 9, 1)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(5), 3)
    found = {(r.vec_id, r.component): r for r in found.collect()}
    n, deviation, whitened, explained = _expected(vectors, 3)
    assert set(found) == {(i, c) for i in range(300) for c in (1, 2, 3)}
    assert max(r.identity_error for r in found.values()) < 1e-10
    for c in (1, 2, 3):
        own = np.array([found[i, c].whitened for i in range(300)])
        assert np.allclose(own, whitened[:, c - 1], atol=1e-9) or np.allclose(own, -whitened[:, c - 1], atol=1e-9)
        assert found[0, c].explained == pytest.approx(explained[c - 1])
    assert [(found[i, 1].n, int(found[i, 1].deviation)) for i in range(300)] == [(n, d) for d in deviation.tolist()]


def test_large_entries_stay_exact(spark):
    vectors = [[3e9, 1.0], [-3e9, 2.0], [1e9, 5.0]]
    found = whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), 1).collect()
    x = [[int(256 * v) for v in row] for row in vectors]
    sums = [sum(column) for column in zip(*x, strict=True)]
    assert {r.vec_id: int(r.deviation) for r in found} == {i: sum((3 * v - s) ** 2 for v, s in zip(row, sums, strict=True)) for i, row in enumerate(x)}


def test_few_odd_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).count() == 0
    # Two directions at most; the short vector ends in a zero, ids may repeat or be missing.
    found = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [3.0]), (None, [5.0, 5.0])], schema)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2)]
    assert found[0].identity_error < 1e-10
