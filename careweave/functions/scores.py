"""Array-of-scores helpers: softmax, sigmoid, argmax and top-k per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def softmax(scores) -> Column:
    """Probabilities exp(s - max) / sum(exp(s - max)) of an array of scores."""
    s = _col(scores)
    shifted = F.transform(s, lambda x: F.exp(x - F.array_max(s)))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def sigmoid(scores) -> Column:
    """Independent probabilities 1 / (1 + exp(-s)) of an array of scores."""
    return F.transform(_col(scores), lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-x)))


def argmax(scores) -> Column:
    """0-based index of the first highest score (lowest index on ties)."""
    s = _col(scores)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")


def top_k(scores, k: int, ties: str = "high") -> Column:
    """The k highest scores as array<struct<score, idx>>, best first.

    Among equal scores the higher index comes first (``ties='high'``) or the
    lower one (``ties='low'``).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    s = _col(scores)
    if ties == "high":
        pairs = F.transform(s, lambda x, i: F.struct(x.cast("double").alias("score"), i.cast("int").alias("idx")))
        return F.slice(F.sort_array(pairs, asc=False), 1, k)
    neg = F.transform(s, lambda x, i: F.struct((-x.cast("double")).alias("neg"), i.cast("int").alias("idx")))
    best = F.slice(F.sort_array(neg, asc=True), 1, k)
    return F.transform(best, lambda t: F.struct((-t["neg"]).alias("score"), t["idx"].alias("idx")))
