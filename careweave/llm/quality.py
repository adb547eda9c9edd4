"""Quality scores from a generalised additive model with pairwise interactions.

A text is described by a few shares and averages (capitals, signs, repeated
words, ...). The model is a sum of lookup tables: one for each feature and one
for each of the pairs that help most. The tables grow by cyclic boosting:
features take turns, and each adds a very shallow tree fitted to what all
tables together still get wrong. A score is then a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.llm.textarrays import SMALL_CHUNK_BYTES, chunks, row_numbers, text_bytes, word_hashes

FEATURES = (
    "log_bytes", "capitals", "digits", "signs", "spaces", "lines", "beyond_ascii", "commonest_sign",
    "log_words", "word_bytes", "distinct_words", "repeated_next", "repeated_pairs", "commonest_word", "marks_after_words", "bars",
)


def features(column: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text. Empty and null texts have zeros throughout."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    rows = row_numbers(offsets)

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(sizes, 1)

    signs = (data > 32) & (data < 127) & ~((data >= 48) & (data <= 57)) & ~((data | 32) >= 97) | (data >= 123) & (data < 127)
    letters = ((data | 32) >= 97) & ((data | 32) <= 122)
    doubled = np.zeros(len(data), bool)
    doubled[1:] = signs[1:] & signs[:-1] & (rows[1:] == rows[:-1])
    after = np.zeros(len(data), bool)
    after[1:] = signs[1:] & letters[:-1]

    words, first = word_hashes(column)
    counts, of = np.diff(first), row_numbers(first)
    some = np.maximum(counts, 1)
    same = lambda gap: np.bincount(of[gap:][(words[gap:] == words[:-gap]) & (of[gap:] == of[:-gap])], minlength=len(counts)) / some
    order = np.lexsort((words, of))
    ordered, rows_of = words[order], of[order]
    fresh = np.append(True, (ordered[1:] != ordered[:-1]) | (rows_of[1:] != rows_of[:-1]))[: len(words)]
    starts = np.flatnonzero(fresh)
    most = np.zeros(len(counts))
    np.maximum.at(most, rows_of[starts], np.diff(np.append(starts, len(words))))
    in_words = share(letters | (data >= 128)) * sizes
    return np.stack([
        np.log1p(sizes), share((data >= 65) & (data <= 90)), share((data >= 48) & (data <= 57)), share(signs), share(data == 32), share(data == 10), share(data >= 128), share(doubled),
        np.log1p(counts), in_words / some, np.bincount(rows_of[starts], minlength=len(counts)) / some, same(1), same(2), most / some, share(after), share(data == 124),
    ], axis=1)


@dataclass
class AdditiveModel:
    """Lookup tables over binned features. ``cuts`` has each feature's bin borders."""

    cuts: list[np.ndarray]
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, v, "right") for c, v in zip(self.cuts, values.T, strict=True)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = self.bins(values)
        total = np.full(len(values), self.base)
        for k, table in enumerate(self.single):
            total += table[bins[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The best gain of cutting a row of bins in two, and the first bin after the cut."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gains = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
    best = int(np.argmax(gains)) if len(gains) else 0
    return (float(gains[best]), best + 1) if len(gains) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree over one feature's bins, grown leaf by leaf: the step for each bin."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        found = [(*_split(gradient[a:b], weight[a:b]), a, b) for a, b in parts]
        gain, at, a, b = max(found)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    step = np.zeros(len(gradient))
    for a, b in parts:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree of depth two over two features' bins: a cut along one, then one along the other in each half. Its gain and steps."""
    best: tuple[float, np.ndarray] = (0.0, np.zeros_like(gradient))
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            step, gain = np.zeros_like(g), 0.0
            for half in (slice(0, cut), slice(cut, None)):
                own, ow = g[half].sum(axis=0), w[half].sum(axis=0)
                at = _split(own, ow)[1]
                for side in (slice(0, at), slice(at, None)):
                    total, mass = own[side].sum(), ow[side].sum() + 1
                    step[half, side] = total / mass
                    gain += total**2 / mass
            if gain > best[0]:
                best = gain, step.T if turned else step
    return best


def fit_quality(values: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6, pair_rounds: int = 20, rate: float = 0.1) -> AdditiveModel:
    """Boost an additive model on rows of features with labels 0 or 1. Without rows every score is a half."""
    borders = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]
    model = AdditiveModel(borders, single=[np.zeros(len(b) + 1) for b in borders])
    if not len(labels):
        return model
    share = np.clip(labels.mean(), 0.001, 0.999)
    model.base = float(np.log(share / (1 - share)))
    binned, total = model.bins(values), np.full(len(labels), model.base)

    def wrong() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.single):
            step = rate * _tree(*(np.bincount(binned[:, k], v, len(table)) for v in wrong()))
            table += step
            total += step[binned[:, k]]

    def grid(a: int, b: int) -> tuple[np.ndarray, ...]:
        shape = len(model.single[a]), len(model.single[b])
        return tuple(np.bincount(binned[:, a] * shape[1] + binned[:, b], v, shape[0] * shape[1]).reshape(shape) for v in wrong())

    gains = {(a, b): _pair_tree(*grid(a, b))[0] for a, b in combinations(range(len(borders)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = {(a, b): np.zeros((len(model.single[a]), len(model.single[b]))) for a, b in chosen}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * _pair_tree(*grid(a, b))[1]
            table += step
            total += step[binned[:, a], binned[:, b]]
    return model


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, limit=SMALL_CHUNK_BYTES):
        found = features(batch.column("text"))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("label"), lists], names=["label", "features"])


def train_quality(sample: DataFrame) -> AdditiveModel:
    """Fit the model to labelled texts (text, label). Tasks describe the texts; only their features come to the driver, so the caller bounds the rows."""
    rows = sample.select("text", "label").mapInArrow(_describe, "label int, features array<double>").toPandas()
    rows = rows.iloc[np.lexsort(np.stack(rows["features"]).T)] if len(rows) else rows
    values = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_quality(values, rows["label"].to_numpy(np.float64))


def _score(batches: Iterator[pa.RecordBatch], model: AdditiveModel) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, limit=SMALL_CHUNK_BYTES):
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(features(batch.column("text"))))], names=["row", "score"])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) of its whole text. A column of that name is replaced."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "score"]).alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_score, model=model), f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")
