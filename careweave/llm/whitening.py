"""Whitening of embeddings: their leading principal components, each scaled to variance one.

Entries are rounded down to 1/256, so that equal vectors are found exactly and
sums are whole numbers. The components come from the singular values of the
centred vectors, never from a product of them with themselves, which would
square the rounding errors:

1. every task reduces its centred rows to one triangle by QR, block after block;
   triangles are merged the same way until one is left (dimensions squared);
2. Householder reflections turn it into a bidiagonal matrix;
3. quotient-difference steps with shifts (dqds) find its singular values to high
   relative accuracy;
4. a twisted factorisation at each leading value gives its direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careweave.llm.textarrays import row_numbers
from careweave.session import new_run_dir

EPS = float(np.finfo(np.float64).eps)
WHITENED = "vec_id long, component int, deviation decimal(38,0), whitened double, explained double"


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of a square matrix R = Q B V'."""

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    b, v = r.astype(np.float64), np.eye(len(r))
    for k in range(len(b)):
        u = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k + 2 < len(b):
            u = reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One quotient-difference step; None if the shift is beyond the least value."""
    rest, new_q, new_e, rests = q[0] - shift, [], [], []
    for k, off in enumerate(e):
        if rest < 0:
            return None
        rests.append(rest)
        new_q.append(rest + off)
        ratio = q[k + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(off * ratio)
        rest = rest * ratio - shift
    return None if rest < 0 else ([*new_q, rest], new_e, [*rests, rest])


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling. No diagonal entry may be 0."""
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, shifted = [], 0.0
    while q:
        while e and e[-1] > EPS * (shifted + q[-1]):
            q, e, rests = _step(q, e, 0.0)
            # The sum of 1/rest is the trace of the inverse, so this never exceeds the least value.
            shift = (1 - 4 * EPS * len(q)) / sum(1 / r for r in rests) if min(rests) > 0 else 0.0
            moved = _step(q, e, shift) if shift else None
            if moved:
                q, e, _ = moved
                shifted += shift
        found.append(shifted + q.pop())
        if e:
            e.pop()
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value from the top and from the bottom, and what is left where they meet."""
    n = len(diagonal)
    d, low = (diagonal**2).tolist(), (above / diagonal[:-1]).tolist()
    tiny = EPS * EPS * max(d)
    top, bottom = np.zeros(n - 1), np.zeros(n - 1)
    down, up = [-value], [d[-1] - value]
    for k in range(n - 1):
        top[k] = d[k] * low[k] / (down[-1] + d[k] or tiny)
        down.append(top[k] * low[k] * down[-1] - value)
    for k in range(n - 2, -1, -1):
        rest = up[-1] or tiny
        ratio = d[k] / (d[k] * low[k] ** 2 + rest or tiny)
        bottom[k] = low[k] * ratio
        up.append(rest * ratio - value)
    return top, bottom, np.array(down) + np.array(up[::-1]) + value


def singular_directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix for the given squared singular values, as columns."""
    n, found = len(diagonal), np.zeros((len(diagonal), 0))
    for value in values.tolist():
        top, bottom, left = _twisted(diagonal, above, value)
        best, best_size = None, -1.0
        for twist in np.argsort(np.abs(left), kind="stable").tolist():
            z = np.zeros(n)
            z[twist] = 1.0
            for k in range(twist - 1, -1, -1):
                z[k] = -top[k] * z[k + 1]
            for k in range(twist, n - 1):
                z[k + 1] = -bottom[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2):  # equal values share a plane: keep what is new in it
                z -= found @ (found.T @ z)
            size = float(np.linalg.norm(z))
            if size > best_size:
                best, best_size = z / (size or 1.0), size
            if size > 0.5:
                break
        found = np.column_stack([found, best])
    return found


@dataclass
class Whitening:
    """``n`` distinct vectors with per-dimension ``sums``; ``directions`` has a column for each component."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def whole_numbers(vector: Column) -> Column:
    """A vector's entries in steps of 1/256, rounded down; null if the vector or an entry is null, infinite or no number."""
    entry = lambda v: v.cast("double")
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(entry(v)) & (F.abs(entry(v)) < float("inf")))
    return F.when(usable, F.transform(vector, lambda v: F.floor(entry(v) * 256)))


def _scaled(batch: pa.RecordBatch, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums of each vector, exact: Python integers where 64 bits are too few."""
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums))
    most = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) * n + max(map(abs, sums))
    kind = np.int64 if most < 2**62 else object
    return x.astype(kind) * n - np.array(sums, kind)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches of about a million entries."""
    rows = max(1, 2**20 // width)
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _triangle(blocks: Iterator[np.ndarray], width: int) -> Iterator[pa.RecordBatch]:
    r = np.zeros((0, width))
    for block in blocks:
        r = np.linalg.qr(np.concatenate([r, block]), mode="r")
    if len(r):
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])


def _reduce(batches: Iterator[pa.RecordBatch], n: int, sums: list[int]) -> Iterator[pa.RecordBatch]:
    return _triangle(((_scaled(b, n, sums) / n).astype(np.float64) for b in _blocks(batches, len(sums))), len(sums))


def _merge(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    return _triangle((np.frombuffer(r).reshape(-1, width) for b in batches for r in b.column("r").to_pylist()), width)


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """The leading components of distinct vectors ``x`` (whole numbers, all of one length); None without any vector.

    There are fewer components than asked for if the vectors vary in fewer directions.
    """
    entries = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("sum"), F.count("*").alias("n"))
    totals = entries.orderBy("pos").collect()  # one row for each dimension
    if not totals:
        return None
    n, sums = totals[0]["n"], [int(r["sum"]) for r in totals]
    width = len(sums)
    triangles = distinct.mapInArrow(partial(_reduce, n=n, sums=sums), "r binary")
    for tasks in (64, 1):
        triangles = triangles.repartition(tasks).mapInArrow(partial(_merge, width=width), "r binary")
    r = np.frombuffer(triangles.first()["r"]).reshape(-1, width)
    r = np.concatenate([r, np.zeros((width - len(r), width))])
    diagonal, above, right = bidiagonal(r)
    # An entry of 0 is as good as one below the rounding error of the largest.
    least = EPS * max(np.abs(diagonal).max(), np.abs(above).max(initial=0))
    if least == 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    values = squared_singular_values(diagonal, above)
    values = values[:components][values[:components] > (width * EPS) ** 2 * values[0]]
    directions = right @ singular_directions(diagonal, above, values)
    return Whitening(n, sums, directions, values / n, values / (r * r).sum())


def _project(batch: pa.RecordBatch, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    scaled = _scaled(batch, model.n, model.sums)
    return scaled, (scaled / model.n).astype(np.float64) @ model.directions / np.sqrt(model.variances)


def _products(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    k = len(model.variances)
    total = np.zeros((k, k))
    for batch in _blocks(batches, len(model.sums)):
        whitened = _project(batch, model)[1]
        total += whitened.T @ whitened
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], names=["place", "sum"])


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    k = len(model.variances)
    for batch in _blocks(batches, len(model.sums)):
        scaled, whitened = _project(batch, model)
        if scaled.dtype != object and len(model.sums) * int(np.abs(scaled).max(initial=0)) ** 2 >= 2**63:
            scaled = scaled.astype(object)
        squares = (scaled * scaled).sum(axis=1)
        kind = pa.decimal128(38, 0)
        deviation = pa.array([Decimal(s) if s < 10**38 else None for s in squares], kind) if scaled.dtype == object else pa.array(squares).cast(kind)
        rows = row_numbers(np.arange(batch.num_rows + 1) * k)
        columns = [batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)), deviation.take(pa.array(rows))]
        columns += [pa.array(whitened.ravel()), pa.array(np.tile(model.explained, batch.num_rows))]
        yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "deviation", "whitened", "explained"])


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """A row for each usable vector and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    ``deviation`` is the squared distance from the mean in units of 1/(256 n),
    exact. ``identity_error`` says how far the covariance of the whitened
    distinct vectors is from the identity at most. Vectors that are null or hold
    a null, infinite or undefined entry are left out; shorter ones than the
    longest count as ending in zeros. Repeated vectors weigh once in the fit but
    keep their rows, as do repeated and missing ids. Without any variance (one
    distinct vector, or none) there are no components and no rows.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "whole-vectors")
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("x"))
    whole.where("x is not null").write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    rows.select("x").distinct().write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    model = fit_whitening(distinct, components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], f"{WHITENED}, n long, identity_error double")
    sums = distinct.mapInArrow(partial(_products, model=model), "place long, sum double").groupBy("place").agg(F.sum("sum")).orderBy("place").collect()
    covariance = np.array([r[1] for r in sums]).reshape(len(model.variances), -1) / model.n
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    found = rows.mapInArrow(partial(_whiten, model=model), WHITENED)
    return found.withColumns({"n": F.lit(model.n).cast("long"), "identity_error": F.lit(error)})
