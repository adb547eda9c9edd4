"""The shared pass over cached training rows, and dense batch assembly."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.session import ship_package


def dense_batch(batch: pa.RecordBatch, n_binary: int, n_numeric: int) -> np.ndarray:
    """Rows of a batch as a dense float matrix: 1 at ``idx`` positions, then ``num``."""
    n = batch.num_rows
    x = np.zeros((n, n_binary + n_numeric), dtype=np.float64)
    idx = batch.column("idx")
    if isinstance(idx, pa.ChunkedArray):
        idx = idx.combine_chunks()
    offsets = idx.offsets.to_numpy()
    values = idx.flatten().to_numpy(zero_copy_only=False)
    if len(values):
        rows = np.repeat(np.arange(n), np.diff(offsets))
        x[rows, values] = 1.0
    if n_numeric:
        num = batch.column("num")
        if isinstance(num, pa.ChunkedArray):
            num = num.combine_chunks()
        vals = num.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        x[:, n_binary:] = vals.reshape(n, n_numeric)
    return x


def multi_hot(batch: pa.RecordBatch, col: str, width: int) -> np.ndarray:
    """A list<int> column of a batch as a dense 0/1 matrix of ``width`` columns."""
    n = batch.num_rows
    y = np.zeros((n, width), dtype=np.float64)
    arr = batch.column(col)
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    offsets = arr.offsets.to_numpy()
    values = arr.flatten().to_numpy(zero_copy_only=False)
    if len(values):
        y[np.repeat(np.arange(n), np.diff(offsets)), values] = 1.0
    return y


def column(batch: pa.RecordBatch, name: str, dtype=np.float64) -> np.ndarray:
    return np.asarray(batch.column(name).to_numpy(zero_copy_only=False), dtype=dtype)


def partition_sums(df: DataFrame, fn, length: int, fan_in: int = 64) -> np.ndarray:
    """Sum of ``fn(batch) -> np.ndarray[length]`` over every Arrow batch of ``df``."""

    def whole_partition(batches):
        acc = np.zeros(length, dtype=np.float64)
        for batch in batches:
            if batch.num_rows:
                acc += fn(batch)
        return acc

    return partition_reduce(df, whole_partition, length, fan_in)


def partition_reduce(df: DataFrame, fn, length: int, fan_in: int = 64) -> np.ndarray:
    """Sum over partitions of ``fn(iterator of Arrow batches) -> np.ndarray[length]``.

    Each partition emits one vector; when there are more than ``fan_in``
    partitions the vectors are first added in ``fan_in`` groups on the
    executors, so the driver receives at most ``fan_in`` vectors.
    """
    ship_package(df.sparkSession)

    def per_partition(it):
        acc = np.asarray(fn(it), dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([acc.tobytes()], pa.binary())], ["v"])

    parts = df.mapInArrow(per_partition, "v binary")
    if df.rdd.getNumPartitions() > fan_in:
        def add_group(pdf):
            import pandas as pd

            total = np.zeros(length, dtype=np.float64)
            for b in pdf["v"]:
                total += np.frombuffer(b, dtype=np.float64)
            return pd.DataFrame({"v": [total.tobytes()]})

        parts = (
            parts.withColumn("g", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(fan_in)))
            .groupBy("g")
            .applyInPandas(add_group, "v binary")
        )
    total = np.zeros(length, dtype=np.float64)
    for r in parts.collect():
        total += np.frombuffer(r["v"], dtype=np.float64)
    return total


class Flat:
    """Packs named arrays into one flat vector and back."""

    def __init__(self, shapes: dict[str, tuple]):
        self.shapes = dict(shapes)
        self.sizes = {k: int(np.prod(s)) for k, s in self.shapes.items()}
        self.length = sum(self.sizes.values())

    def pack(self, arrays: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([np.asarray(arrays[k], dtype=np.float64).ravel() for k in self.shapes])

    def unpack(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        out, pos = {}, 0
        for k, shape in self.shapes.items():
            n = self.sizes[k]
            out[k] = flat[pos : pos + n].reshape(shape)
            pos += n
        return out


class Adam:
    """Adam (Kingma and Ba, 2015) on a flat parameter vector.

    ``m`` and ``v`` are fading sums of the gradients and of their squares: the
    running means without their constant factors, which belong to the step's size.
    """

    def __init__(self, size: int, lr: float = 1e-3, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps
        self.m = np.zeros(size)
        self.v = np.zeros(size)
        self.t = 0

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        """The parameters after a step; all arithmetic stays in the gradient's precision."""
        moved = params.copy()
        self.move(moved, grad.copy())
        return moved

    def move(self, params: np.ndarray, grad: np.ndarray) -> None:
        """A step in place, for vectors that are worth no new arrays. The gradient's memory is used up."""
        self.t += 1
        root = math.sqrt((1 - self.b2**self.t) / (1 - self.b2))
        self.m *= self.b1
        self.m += grad
        grad *= grad
        self.v *= self.b2
        self.v += grad
        np.sqrt(self.v, out=grad)
        grad += self.eps * root
        np.divide(self.m, grad, out=grad)
        grad *= self.lr * root * (1 - self.b1) / (1 - self.b1**self.t)
        params -= grad
