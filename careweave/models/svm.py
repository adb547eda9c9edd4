"""Quick support vector classifiers for comparing settings, trained on Spark.

Multiclass soft-margin SVMs as one-vs-rest squared-hinge models
(objective ||W||^2 / (2C) + sum_i w_i sum_k max(0, 1 - y_ik s_ik)^2), trained
on all rows through the shared gradient pass. A first pass sums the products of
features; they bound the objective's curvature, so a dozen accelerated steps
(Nesterov, 1983; restarted as in O'Donoghue and Candes, 2015) do for which plain
gradients need hundreds. Kernels are handled by
an explicit Nyström feature map (Williams and Seeger, 2001) from landmarks
sampled from the training rows: RBF exp(-gamma |x - l|^2) and polynomial
(gamma x.l)^3. Every model of a grid (feature map x C x fold, plus the refit
and any baseline) is trained in the same passes as one stacked weight matrix,
so a grid of 90 fits costs the passes of one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careweave.models.engine import column, dense_batch, partition_sums


@dataclass
class KernelMap:
    kind: str  # 'linear', 'rbf' or 'poly'
    gamma: float = 1.0
    landmarks: np.ndarray | None = None
    whiten: np.ndarray | None = None

    def dim(self, d: int) -> int:
        return d if self.kind == "linear" else self.landmarks.shape[0]

    def kernel(self, x: np.ndarray, l: np.ndarray) -> np.ndarray:
        if self.kind == "linear":
            return x @ l.T
        if self.kind == "rbf":
            sq = (-2.0 * x) @ l.T
            sq += (x * x).sum(1)[:, None]
            sq += (l * l).sum(1)
            np.maximum(sq, 0.0, out=sq)
            sq *= -self.gamma
            return np.exp(sq, out=sq)
        if self.kind == "poly":
            near = self.gamma * (x @ l.T)
            return near * near * near  # a general power takes many times as long
        raise ValueError(self.kind)

    def transform(self, x: np.ndarray) -> np.ndarray:
        if self.kind == "linear":
            return x
        return self.kernel(x, self.landmarks) @ self.whiten


def nystrom(kind: str, gamma: float, landmarks: np.ndarray) -> KernelMap:
    """Feature map K(x, L) K_LL^{-1/2} from landmark rows."""
    km = KernelMap(kind, gamma, landmarks)
    k = km.kernel(landmarks, landmarks)
    vals, vecs = np.linalg.eigh((k + k.T) / 2)
    keep = vals > 1e-10 * max(vals.max(), 1e-300)
    km.whiten = vecs[:, keep] / np.sqrt(vals[keep])
    km.landmarks = landmarks
    return km


@dataclass
class ModelSlot:
    """One model of a stacked fit: a feature map, C, the fold it leaves out (-1: none), weighting."""

    map_index: int
    C: float
    holdout: int = -1
    weighted: bool = False


@dataclass
class SvmInputs:
    n_binary: int
    n_numeric: int
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None

    def dense(self, batch) -> np.ndarray:
        x = dense_batch(batch, self.n_binary, self.n_numeric)
        if self.mean is not None:
            x = (x - self.mean) / self.scale
        return x


@dataclass
class StackedSvm:
    inputs: SvmInputs
    maps: list[KernelMap]
    slots: list[ModelSlot]
    n_classes: int
    weights: list[np.ndarray] = field(default_factory=list)  # per slot: (D+1, K)
    settled: bool = False

    def groups(self):
        by_map: dict[int, list[int]] = {}
        for i, s in enumerate(self.slots):
            by_map.setdefault(s.map_index, []).append(i)
        return by_map

    def features(self, x: np.ndarray, j: int) -> np.ndarray:
        phi = self.maps[j].transform(x)
        return np.hstack([phi, np.ones((phi.shape[0], 1))])


def gamma_values(df: DataFrame, inputs: SvmInputs) -> dict[str, float]:
    """'scale' = 1 / (d * variance of all cells) (1 if it is 0) and 'auto' = 1 / d."""
    d = inputs.n_binary + inputs.n_numeric

    def stats(batch):
        x = inputs.dense(batch)
        return np.array([x.sum(), (x * x).sum(), x.size])

    s1, s2, cells = partition_sums(df.select("idx", "num"), stats, 3)
    var = s2 / cells - (s1 / cells) ** 2 if cells else 0.0
    return {"scale": 1.0 / (d * var) if var > 0 else 1.0, "auto": 1.0 / d}


def sample_landmarks(df: DataFrame, inputs: SvmInputs, m: int, seed: int) -> np.ndarray:
    """m training rows drawn by a seeded hash order, as a dense matrix on the driver."""
    from pyspark.sql import functions as F

    rows = (
        df.select("idx", "num", F.xxhash64(F.lit(seed), "PATIENT", "PATHOLOGY").alias("_h"))
        .orderBy("_h")
        .limit(m)
        .collect()
    )
    batch = pa.RecordBatch.from_pylist([{"idx": r["idx"], "num": r["num"]} for r in rows],
                                       schema=pa.schema([("idx", pa.list_(pa.int32())), ("num", pa.list_(pa.float64()))]))
    return inputs.dense(batch)


def _curvatures(cols: DataFrame, model: StackedSvm) -> list[np.ndarray]:
    """For each slot the inverse of its objective's largest curvature: that of a model which misses every margin."""
    d = model.inputs.n_binary + model.inputs.n_numeric
    held = sorted({s.holdout for s in model.slots if s.holdout >= 0})
    # Sums for each fold that some slot leaves out, and for the other rows; weighted ones only if a slot wants them.
    keys = [(j, weighted, f) for j, weighted in sorted({(s.map_index, s.weighted) for s in model.slots}) for f in (*held, -1)]
    sizes = [(model.maps[j].dim(d) + 1) ** 2 for j, _, _ in keys]
    starts = np.cumsum([0, *sizes])

    def products(batch):
        x, w, fold = model.inputs.dense(batch), column(batch, "w"), column(batch, "fold", np.int64)
        fold = np.where(np.isin(fold, held), fold, -1)
        phi = {j: model.features(x, j) for j in {j for j, _, _ in keys}}
        out = np.empty(starts[-1])
        for (j, weighted, f), start, end in zip(keys, starts[:-1], starts[1:], strict=True):
            some = phi[j][fold == f]
            out[start:end] = (some.T @ (some * w[fold == f, None] if weighted else some)).ravel()
        return out

    total = partition_sums(cols, products, int(starts[-1]))
    sums = {key: total[start:end] for key, start, end in zip(keys, starts[:-1], starts[1:], strict=True)}
    found = []
    for s in model.slots:
        size = model.maps[s.map_index].dim(d) + 1
        most = 2 * sum(sums[s.map_index, s.weighted, f] for f in (*held, -1) if f < 0 or f != s.holdout).reshape(size, size)
        most[np.diag_indices(size)] += [*[1.0 / s.C] * (size - 1), 1e-6]
        found.append(np.linalg.pinv(most, hermitian=True))
    return found


def fit_stacked(train: DataFrame, model: StackedSvm, tolerance: float = 0.005, lr: float = 1.0, most: int = 1000) -> StackedSvm:
    """Train every slot of ``model`` together; ``train`` has idx, num, y, w, fold.

    ``lr`` is the share of a full step; full steps are safe. Passes go on until
    three of them lower no slot's objective by more than the ``tolerance`` (as a
    share of what it is without a model), or ``most`` are done; ``settled`` tells which.
    """
    d = model.inputs.n_binary + model.inputs.n_numeric
    K = model.n_classes
    shapes = [(model.maps[s.map_index].dim(d) + 1, K) for s in model.slots]
    offsets = np.cumsum([0] + [a * b for a, b in shapes])
    total = int(offsets[-1])
    groups = model.groups()
    spark = train.sparkSession
    cols = train.select("idx", "num", "y", "w", "fold")
    inverse = _curvatures(cols, model)
    shrink = [np.append(np.full(a - 1, 1.0 / s.C), 0.0)[:, None] for (a, _), s in zip(shapes, model.slots, strict=True)]
    at = [np.zeros(shape) for shape in shapes]  # where the next pass looks
    last = [w.copy() for w in at]  # the latest steps' ends
    best = [w.copy() for w in at]
    pace = np.ones(len(at))
    losses: list[np.ndarray] = []
    before = np.full(len(at), np.inf)
    unsettled = lambda: len(losses) < 4 or bool((losses[-4] - losses[-1] > tolerance * losses[0]).any())
    while len(losses) < most and unsettled():
        stacks = {j: np.hstack([at[i] for i in idxs]).astype(np.float32) for j, idxs in groups.items()}
        bc = spark.sparkContext.broadcast(stacks)

        def grad(batch, bc=bc):
            x_all, y_all = model.inputs.dense(batch), column(batch, "y", np.int64)
            w_all, fold_all = column(batch, "w", np.float32), column(batch, "fold", np.int64)
            out = np.zeros(total + len(model.slots))
            for first in range(0, len(y_all), 1024):  # few rows at once, so that their scores stay in the processor's cache
                x, y, w, fold = (v[first : first + 1024] for v in (x_all, y_all, w_all, fold_all))
                each = np.arange(len(y))
                for j, idxs in groups.items():
                    phi = model.features(x, j).astype(np.float32)
                    miss = (phi @ bc.value[j]).reshape(len(y), len(idxs), K)  # by how much a score misses its margin
                    own = 1 - miss[each, :, y]
                    miss += 1
                    miss[each, :, y] = own
                    np.maximum(miss, 0, out=miss)
                    for n_, i in enumerate(idxs):
                        s = model.slots[i]
                        if s.holdout >= 0:
                            miss[fold == s.holdout, n_] = 0
                        square = np.einsum("rk,rk->r", miss[:, n_], miss[:, n_])
                        out[total + i] += float(square @ w if s.weighted else square.sum())
                        if s.weighted:
                            miss[:, n_] *= w[:, None]
                    miss[each, :, y] *= -1
                    slopes = 2 * (phi.T @ miss.reshape(len(y), -1))
                    for n_, i in enumerate(idxs):
                        out[offsets[i] : offsets[i + 1]] += slopes[:, n_ * K : (n_ + 1) * K].ravel()
            return out

        tot = partition_sums(cols, grad, total + len(model.slots))
        bc.destroy()
        now = np.array([tot[total + i] + (shrink[i] * w * w).sum() / 2 for i, w in enumerate(at)])
        least = np.minimum(losses[-1], now) if losses else now
        for i, w in enumerate(at):
            if now[i] <= least[i]:
                best[i] = w
            if now[i] > before[i]:  # the run-up went too far: start it anew
                pace[i] = 1.0
            end = w - lr * inverse[i] @ (tot[offsets[i] : offsets[i + 1]].reshape(shapes[i]) + shrink[i] * w)
            faster = (1 + np.sqrt(1 + 4 * pace[i] ** 2)) / 2
            at[i] = end + (pace[i] - 1) / faster * (end - last[i])
            last[i], pace[i] = end, faster
        before = now
        losses.append(least)
    model.settled = not unsettled()
    model.weights = best
    return model


def fold_counts(df: DataFrame, model: StackedSvm, slots: list[int], k_folds: int) -> np.ndarray:
    """Per slot (and per validation fold = its holdout), class counts (tp, predicted, support).

    A slot with holdout f is scored on fold f; a slot with no holdout on all rows.
    Returns an array [slot, 3, K].
    """
    K = model.n_classes
    L = len(slots) * 3 * K

    def counts(batch):
        x = model.inputs.dense(batch)
        y = column(batch, "y", np.int64)
        fold = column(batch, "fold", np.int64)
        out = np.zeros((len(slots), 3, K))
        phi = {j: model.features(x, j) for j in {model.slots[i].map_index for i in slots}}
        for n_, i in enumerate(slots):
            s = model.slots[i]
            sel = (fold == s.holdout) if s.holdout >= 0 else np.ones(len(y), bool)
            if not sel.any():
                continue
            pred = (phi[s.map_index][sel] @ model.weights[i]).argmax(axis=1)
            yt = y[sel]
            np.add.at(out[n_, 0], yt[pred == yt], 1.0)
            np.add.at(out[n_, 1], pred, 1.0)
            np.add.at(out[n_, 2], yt, 1.0)
        return out.ravel()

    return partition_sums(df.select("idx", "num", "y", "fold"), counts, L).reshape(len(slots), 3, K)


def weighted_f1_from_counts(c: np.ndarray) -> float:
    tp, pred, sup = c
    with np.errstate(divide="ignore", invalid="ignore"):
        prec = np.where(pred > 0, tp / np.maximum(pred, 1), 0.0)
        rec = np.where(sup > 0, tp / np.maximum(sup, 1), 0.0)
        f1 = np.where(prec + rec > 0, 2 * prec * rec / np.maximum(prec + rec, 1e-300), 0.0)
    present = (sup + pred) > 0
    return float((f1 * sup)[present].sum() / max(sup.sum(), 1.0))


def accuracy_from_counts(c: np.ndarray) -> float:
    return float(c[0].sum() / max(c[2].sum(), 1.0))
