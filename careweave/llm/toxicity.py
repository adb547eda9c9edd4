"""Toxicity scores from sparse logistic regression over hashed word patterns.

Features are the words of a text, its pairs and triples of neighbouring words,
and pairs with one word left out between them, each hashed to one of
``2**BITS`` places and counted once. FTRL-proximal learns their weights: every place has its own
learning rate, and an L1 penalty keeps all but a few weights at zero, so the
model is small enough to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.llm.textarrays import BASE, chunks, list_array, mix, row_numbers, word_hashes

BITS = 20


def patterns(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of all word patterns, and the row of each."""
    words, offsets = word_hashes(pc.utf8_lower(pc.fill_null(column, "")))
    rows = row_numbers(offsets)
    places, of = [words], [rows]
    for kind, steps in enumerate(((1,), (2,), (1, 2)), start=1):
        last = steps[-1]
        total = words[: max(0, len(words) - last)] + np.uint64(kind)
        for step in steps:
            total = mix(total * np.uint64(BASE) + words[step : len(words) - last + step])
        same = rows[: len(total)] == rows[last:]
        places.append(total[same])
        of.append(rows[: len(total)][same])
    return (np.concatenate(places) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(of)


class Ftrl:
    """FTRL-proximal logistic regression on sets of places. The intercept is place 2**BITS, free of penalties."""

    def __init__(self, alpha: float, beta: float, l1: float, l2: float):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[places], self.n[places]
        l1 = np.full(len(z), self.l1)
        l1[-1] = 0.0
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, places: np.ndarray, label: int) -> None:
        """``places`` are distinct and end with the intercept."""
        weights = self.weights(places)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        n = self.n[places]
        rate = (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha
        self.z[places] += error - rate * weights
        self.n[places] = n + error * error


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        places, rows = patterns(batch.column("text"))
        pairs = np.unique((rows << BITS) | places)
        lists = list_array((pairs & (2**BITS - 1)).astype(np.int32), np.searchsorted(pairs >> BITS, np.arange(batch.num_rows + 1)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), lists], names=["doc_id", "label", "places"])


def _fit(batches: Iterator[pa.RecordBatch], passes: int, settings: dict) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        lists = batch.column("places")
        places, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        rows += zip(np.split(places, ends[:-1]), batch.column("label").to_pylist(), strict=True)
    model = Ftrl(**settings)
    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(rows)):
            model.learn(np.append(rows[k][0], 2**BITS), rows[k][1])
    weights = model.weights()
    some = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(weights[some])], names=["place", "weight"])


def fit_toxicity(sample: DataFrame, passes: int = 5, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0) -> np.ndarray:
    """Weights for all places, learned from texts with labels 0 or 1 (doc_id, text, label).

    Patterns are extracted in parallel. The updates depend on each other, so one
    task makes them all; the caller bounds the sample for it. At most
    2**BITS + 1 weights come to the driver. Without rows all weights are zero.
    """
    settings = {"alpha": alpha, "beta": beta, "l1": l1, "l2": l2}
    rows = sample.mapInArrow(_places, "doc_id long, label int, places array<int>").repartition(1).sortWithinPartitions("doc_id", "places")
    found = rows.mapInArrow(partial(_fit, passes=passes, settings=settings), "place long, weight double").toPandas()
    weights = np.zeros(2**BITS + 1, np.float32)
    weights[found["place"].to_numpy(np.int64)] = found["weight"]
    return weights


def _score(batches: Iterator[pa.RecordBatch], weights: object) -> Iterator[pa.RecordBatch]:
    known = weights.value
    for batch in chunks(batches):
        places, rows = patterns(batch.column("text"))
        some = known[places] != 0
        pairs = np.unique((rows[some] << BITS) | places[some])
        total = np.bincount(pairs >> BITS, known[pairs & (2**BITS - 1)], batch.num_rows) + known[-1]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-total)))], names=["doc_id", "score"])


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text. Null texts score as empty ones: by the intercept alone."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(partial(_score, weights=sent), "doc_id long, score double")
