"""Feed-forward networks trained on Spark.

Two trainers share one NumPy network definition (ReLU layers, inverted dropout,
a softmax head for the pathology and an optional sigmoid head for the plans):

* ``train_full_batch``: every epoch is one pass over the cached rows; the
  partitions return summed gradients and the driver takes one Adam step. This
  is exactly full-batch training, independent of the partitioning.
* ``train_averaged``: every epoch, each partition runs mini-batch Adam over its
  own rows starting from the current weights, and the driver averages the
  partitions' weights and optimizer moments by row count (model averaging,
  Zinkevich et al. 2010; McMahan et al. 2017). With one partition this is plain
  mini-batch training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.session import ship_package
from careweave.models.engine import Adam, Flat, column, dense_batch, multi_hot, partition_reduce, partition_sums


@dataclass
class NetSpec:
    n_binary: int
    n_numeric: int
    hidden: tuple
    n_classes: int
    n_plans: int = 0
    dropout: float = 0.3
    dropout_layers: int = 2
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None

    @property
    def dim(self) -> int:
        return self.n_binary + self.n_numeric

    def shapes(self) -> dict[str, tuple]:
        sizes = [self.dim, *self.hidden]
        out = {}
        for i in range(len(self.hidden)):
            out[f"W{i}"] = (sizes[i], sizes[i + 1])
            out[f"b{i}"] = (sizes[i + 1],)
        out["Wc"] = (sizes[-1], self.n_classes)
        out["bc"] = (self.n_classes,)
        if self.n_plans:
            out["Wp"] = (sizes[-1], self.n_plans)
            out["bp"] = (self.n_plans,)
        return out

    def inputs(self, batch: pa.RecordBatch) -> np.ndarray:
        x = dense_batch(batch, self.n_binary, self.n_numeric)
        if self.mean is not None:
            x = (x - self.mean) / self.scale
        return x


def init_params(spec: NetSpec, seed: int) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, seeded."""
    rng = np.random.default_rng(seed)
    out = {}
    for k, shape in spec.shapes().items():
        fan_in = shape[0] if len(shape) == 2 else spec.shapes()["W" + k[1:]][0]
        bound = 1.0 / math.sqrt(fan_in)
        out[k] = rng.uniform(-bound, bound, size=shape)
    return out


def forward(spec: NetSpec, p: dict, x: np.ndarray, rng: np.random.Generator | None):
    """Hidden activations, dropout masks and head logits (dropout only when rng is given)."""
    acts, masks = [x], []
    h = x
    for i in range(len(spec.hidden)):
        h = h @ p[f"W{i}"]
        h += p[f"b{i}"]
        np.maximum(h, 0.0, out=h)
        if rng is not None and i < spec.dropout_layers and spec.dropout > 0:
            m = (rng.random(h.shape) >= spec.dropout) * h.dtype.type(1.0 / (1.0 - spec.dropout))
            h *= m
        else:
            m = None
        masks.append(m)
        acts.append(h)
    zc = h @ p["Wc"] + p["bc"]
    zp = h @ p["Wp"] + p["bp"] if spec.n_plans else None
    return acts, masks, zc, zp


def log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def losses_and_grads(spec: NetSpec, p: dict, x, y, plans, rng, out: dict | None = None):
    """Summed (not averaged) class and plan losses over the rows, and their gradients.

    The gradients are written into the arrays of ``out``, if given.

    The plan loss is binary cross-entropy summed over rows and divided by the
    number of plans, so that dividing by rows gives the mean over all cells.
    """
    n = x.shape[0]
    acts, masks, zc, zp = forward(spec, p, x, rng)
    each = np.arange(n)
    lsm = log_softmax(zc)
    class_loss = -lsm[each, y].sum()
    dzc = np.exp(lsm)
    dzc[each, y] -= 1.0
    g = {k: np.empty(shape, x.dtype) for k, shape in spec.shapes().items()} if out is None else out
    h = acts[-1]
    np.matmul(h.T, dzc, out=g["Wc"])
    dzc.sum(axis=0, out=g["bc"])
    dh = dzc @ p["Wc"].T
    plan_loss = 0.0
    if spec.n_plans:
        # BCE with logits: max(z,0) - z*t + log(1 + exp(-|z|))
        low = np.exp(-np.abs(zp))
        plan_loss = (np.maximum(zp, 0) - zp * plans + np.log1p(low)).sum() / spec.n_plans
        dzp = (np.where(zp < 0, low, 1.0) / (1.0 + low) - plans) / spec.n_plans
        np.matmul(h.T, dzp, out=g["Wp"])
        dzp.sum(axis=0, out=g["bp"])
        dh += dzp @ p["Wp"].T
    for i in reversed(range(len(spec.hidden))):
        if masks[i] is not None:
            dh *= masks[i]
        dh *= acts[i + 1] > 0
        np.matmul(acts[i].T, dh, out=g[f"W{i}"])
        dh.sum(axis=0, out=g[f"b{i}"])
        if i:
            dh = dh @ p[f"W{i}"].T
    return class_loss, plan_loss, g


def run_batches(spec: NetSpec, flat: Flat, theta: np.ndarray, opt: Adam, x, y, plans, batch_size: int, rng: np.random.Generator) -> np.ndarray:
    """One mini-batch step after the other over the rows, in random order; changes ``theta`` and ``opt``.

    Returns the sums of the batches' mean losses (total, class, plans) and the number of batches.
    """
    order = rng.permutation(len(x))
    x, y, plans = x[order], y[order], plans[order] if plans is not None else None
    grad = np.empty_like(theta)
    weights, slopes = flat.unpack(theta), flat.unpack(grad)  # views: they follow the steps
    sums = np.zeros(4)
    for first in range(0, len(x), batch_size):
        some = slice(first, first + batch_size)
        n = len(y[some])
        class_loss, plan_loss, _ = losses_and_grads(spec, weights, x[some], y[some], plans[some] if plans is not None else None, rng, slopes)
        grad /= n
        opt.move(theta, grad)
        sums += [(class_loss + plan_loss) / n, class_loss / n, plan_loss / n, 1.0]
    return sums


def _labels(batch):
    return column(batch, "y", np.int64)


def _plans(spec, batch):
    return multi_hot(batch, "plans", spec.n_plans) if spec.n_plans else None


def train_full_batch(train: DataFrame, spec: NetSpec, epochs: int = 50, lr: float = 1e-3, seed: int = 42, log_every: int = 10):
    """Full-batch Adam; returns (params, history rows (epoch, loss, accuracy))."""
    flat = Flat(spec.shapes())
    theta = flat.pack(init_params(spec, seed))
    opt = Adam(flat.length, lr=lr)
    spark = train.sparkSession
    history = []
    for epoch in range(1, epochs + 1):
        bc = spark.sparkContext.broadcast(theta.astype(np.float32))
        logged = log_every and (epoch % log_every == 0 or epoch == epochs)

        def step(batch, bc=bc, epoch=epoch, logged=logged):
            p = flat.unpack(bc.value)
            ctx = TaskContext.get()
            part = ctx.partitionId() if ctx else 0
            rng = np.random.default_rng([seed, epoch, part, batch.num_rows])
            x, y = spec.inputs(batch).astype(np.float32), _labels(batch)
            cl, pl, g = losses_and_grads(spec, p, x, y, _plans(spec, batch), rng)
            correct = float((forward(spec, p, x, rng=None)[2].argmax(axis=1) == y).sum()) if logged else 0.0
            return np.concatenate([flat.pack(g), [cl + pl, correct, x.shape[0]]])

        tot = partition_sums(train.select("idx", "num", "y", *(["plans"] if spec.n_plans else [])), step, flat.length + 3)
        bc.destroy()
        n = max(tot[-1], 1.0)
        theta = opt.step(theta, tot[: flat.length] / n)
        if logged:
            history.append((epoch, float(tot[-3] / n), float(tot[-2] / n)))
    return flat.unpack(theta), history


def train_averaged(train: DataFrame, spec: NetSpec, epochs: int = 25, batch_size: int = 32, lr: float = 1e-3, seed: int = 42):
    """Per-partition mini-batch Adam with weight averaging each epoch.

    Returns (params, history rows (epoch, total, pathology, plan loss)); the
    losses are means of the mini-batch means over the epoch.
    """
    flat = Flat(spec.shapes())
    theta = flat.pack(init_params(spec, seed))
    m = np.zeros(flat.length)
    v = np.zeros(flat.length)
    t = 0
    spark = train.sparkSession
    history = []
    L = flat.length
    cols = ["idx", "num", "y"] + (["plans"] if spec.n_plans else [])
    for epoch in range(1, epochs + 1):
        bc = spark.sparkContext.broadcast((theta, m, v, t))

        def local(it, bc=bc, epoch=epoch):
            theta0, m0, v0, t0 = bc.value
            ctx = TaskContext.get()
            part = ctx.partitionId() if ctx else 0
            rng = np.random.default_rng([seed, epoch, part])
            opt = Adam(L, lr=lr)
            # Single precision: steps take half the time, and only the averages over partitions need more.
            opt.m, opt.v, opt.t = m0.astype(np.float32), v0.astype(np.float32), t0
            th = theta0.astype(np.float32)
            rows = 0
            sums = np.zeros(4)  # total, class, plan loss (sums of batch means), batches
            for batch in it:
                if not batch.num_rows:
                    continue
                x, y, pl = spec.inputs(batch).astype(np.float32), _labels(batch), _plans(spec, batch)
                pl = pl.astype(np.float32) if pl is not None else None
                sums += run_batches(spec, flat, th, opt, x, y, pl, batch_size, rng)
                rows += x.shape[0]
            # Row-weighted weights and moments: their sum over partitions,
            # divided by all rows, is the averaged model.
            return np.concatenate([*(a.astype(np.float64) * rows for a in (th, opt.m, opt.v)), [rows, opt.t * rows], sums])

        tot = partition_reduce(train.select(*cols), local, 3 * L + 6)
        bc.destroy()
        rows = max(tot[3 * L], 1.0)
        theta, m, v = tot[:L] / rows, tot[L : 2 * L] / rows, tot[2 * L : 3 * L] / rows
        t = int(round(tot[3 * L + 1] / rows))
        batches = max(tot[-1], 1.0)
        history.append((epoch, float(tot[-4] / batches), float(tot[-3] / batches), float(tot[-2] / batches)))
    return flat.unpack(theta), history


def score(df: DataFrame, spec: NetSpec, params: dict, keep: list[str]) -> DataFrame:
    """Adds ``class_scores`` (and ``plan_scores``) logits for every row, dropout off."""
    from pyspark.sql import types as T

    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(params)
    fields = [f for f in df.select(*keep).schema.fields]
    out_schema = T.StructType(
        fields
        + [T.StructField("class_scores", T.ArrayType(T.DoubleType()))]
        + ([T.StructField("plan_scores", T.ArrayType(T.DoubleType()))] if spec.n_plans else [])
    )

    def run(it):
        p = bc.value
        for batch in it:
            if not batch.num_rows:
                continue
            x = spec.inputs(batch)
            _, _, zc, zp = forward(spec, p, x, rng=None)
            arrays = [batch.column(k) for k in keep] + [pa.array(list(zc), pa.list_(pa.float64()))]
            names = list(keep) + ["class_scores"]
            if spec.n_plans:
                arrays.append(pa.array(list(zp), pa.list_(pa.float64())))
                names.append("plan_scores")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return df.select(*keep, "idx", "num").mapInArrow(run, out_schema)


def moments(df: DataFrame, n_binary: int, n_numeric: int) -> tuple[np.ndarray, np.ndarray]:
    """Per-feature mean and population deviation (0 replaced by 1) of the dense rows."""
    d = n_binary + n_numeric

    def stats(batch):
        x = dense_batch(batch, n_binary, n_numeric)
        return np.concatenate([x.sum(axis=0), (x * x).sum(axis=0), [x.shape[0]]])

    tot = partition_sums(df.select("idx", "num"), stats, 2 * d + 1)
    n = max(tot[-1], 1.0)
    mean = tot[:d] / n
    var = np.maximum(tot[d : 2 * d] / n - mean * mean, 0.0)
    sd = np.sqrt(var)
    sd[sd < 1e-12] = 1.0
    return mean, sd
