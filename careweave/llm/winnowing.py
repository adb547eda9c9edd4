"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed. Of every ``window`` neighbouring
hashes the smallest is kept, the rightmost of equal ones, with its place. Two
texts that share ``gram + window - 1`` characters in a row share a kept hash:
20 of them by default, so that half a text of 40 characters is still found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.llm.textarrays import BASE, mix, powers

GRAM, WINDOW = 12, 9


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their places, in text order.

    A text shorter than ``gram`` has one hash, of all of it; an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    forward, inverse = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(BASE >> 1)) * forward[:-1], out=sums[1:])
    count = len(codes) - gram + 1
    hashes = (mix((sums[gram:] - sums[:count]) * inverse[:count]) >> np.uint64(32)).astype(np.uint64)
    # The smallest value is the smallest hash and, of equal ones, the rightmost.
    ranked = (hashes << np.uint64(32)) | np.arange(count, 0, -1, dtype=np.uint64)
    width, least = 1, ranked
    window = min(window, count)
    while width < window:  # minima of runs of twice the width, until the window is reached
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = np.unique(count - (least & np.uint64(0xFFFFFFFF)).astype(np.int64))
    return hashes[kept].astype(np.uint32), kept


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of all distinct hashes of both fingerprints; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def fingerprint_text(hashes: np.ndarray, places: np.ndarray) -> str:
    """A fingerprint as text: ``hash@place`` in hexadecimal, space-separated."""
    return " ".join([f"{h:x}@{p:x}" for h, p in zip(hashes.tolist(), places.tolist(), strict=True)])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [winnow(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())), pa.array([p for _, p in found], pa.list_(pa.int64()))],
            names=["doc_id", "hashes", "places"],
        )


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, hashes and places (in characters) of every text. Null texts are empty."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_fingerprints, "doc_id long, hashes array<long>, places array<long>")


def in_id_order(docs: DataFrame) -> DataFrame:
    """Documents sorted by id inside ranges of ids (part), each range followed by the first row of the next.

    Columns: part, borrowed (true for that following row; after the last range
    it is the first row of all), doc_id, text. Range borders are approximate
    quantiles, so ranges are about equal however ids are spread. Rows without
    an id come first; equal ids go by text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    borders = sorted({int(q) for q in rows.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts)})
    rows = rows.withColumn("part", F.size(F.filter(F.lit(borders).cast("array<long>"), lambda b: b <= F.coalesce("doc_id", F.lit(-(2**63))))))
    # At most one row for each range.
    firsts = sorted(rows.groupBy("part").agg(F.min("doc_id").alias("id"), F.count_if(F.col("doc_id").isNull()).alias("nulls")).collect())
    heads = [(None if r["nulls"] else r["id"], firsts[k - 1]["part"]) for k, r in enumerate(firsts)]
    heads = F.broadcast(spark.createDataFrame(heads, "head long, before int"))
    dealt = rows.join(heads, F.col("doc_id").eqNullSafe(F.col("head")), "left")
    both = F.array(F.struct("part", F.lit(False).alias("borrowed")), F.struct(F.col("before").alias("part"), F.lit(True).alias("borrowed")))
    dealt = dealt.select(F.explode(F.filter(both, lambda x: x.part.isNotNull())).alias("to"), "doc_id", "text").select("to.*", "doc_id", "text")
    return dealt.repartition(parts, "part").sortWithinPartitions("part", "borrowed", "doc_id", "text")


def with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """From batches of ``in_id_order``: each document's id and text, and the next document's text."""
    part, row = None, None
    for batch in batches:
        for here, borrowed, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "borrowed", "doc_id", "text")), strict=True):
            if row and here == part:
                yield *row, text
            part, row = here, None if borrowed else (doc_id, text)
