"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Documents are dealt to partitions by a hash, and each partition packs its
pieces best-fit decreasing. Dual-feasible functions give a lower bound on the
sequences that any packing of the partition needs: a partition that meets its
bound is certified. What is left are the sequences with free room. Partitions
exchange their documents in a next round and pack again, until one partition
holds all open sequences or a round saves none.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.llm.textarrays import chunks
from careweave.llm.token_ids import encoder
from careweave.session import new_run_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    words = encoder(tokenizer)
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
    for batch in chunks(batches):
        rows: list[list] = [[], [], [], [], []]
        for doc_id, encoded in zip(batch.column("doc_id").to_pylist(), words.encode_all(batch.column("text").to_pylist()), strict=True):
            ids = encoded + end
            for piece, first in enumerate(range(0, len(ids), width)):
                part = ids[first : first + width]
                for column, value in zip(rows, (doc_id, piece, first // 4, len(part) // 4, zlib.crc32(part)), strict=True):
                    column.append(value)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity``: place, length and checksum.

    A null text counts as empty: it has one piece, the end token. A null doc_id is kept.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_cut, tokenizer=tokenizer, capacity=capacity, end_id=end_id), PIECES)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below: the best bound of two families of dual-feasible functions.

    The first drops items under a limit and counts those that leave less room
    than it as whole bins. The second rounds items to multiples of capacity / k.
    """
    size, count = np.unique(lengths, return_counts=True)
    best = int(-(-int((size * count).sum()) // capacity))
    for limit in size[size <= capacity // 2]:
        value = np.where(size > capacity - limit, capacity, np.where(size >= limit, size, 0))
        best = max(best, int(-(-int((value * count).sum()) // capacity)))
    for k in range(1, 33):
        # In units of capacity * k, to stay with integers.
        value = np.where(size * (k + 1) % capacity == 0, size * k, size * (k + 1) // capacity * capacity)
        best = max(best, int(-(-int((value * count).sum()) // (capacity * k))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each item its bin and its offset there; and the fill of each bin."""
    bins, offsets, fill = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free room
    some = 0  # bit r is set if a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = some >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = room[free].pop()
            if not room[free]:
                some ^= 1 << free
        else:
            free, chosen = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = chosen, fill[chosen]
        fill[chosen] += length
        if free > length:
            room[free - length].append(chosen)
            some |= 1 << (free - length)
    return bins, offsets, np.array(fill, np.int64)


def _packer(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def pack_part(part: pa.Table) -> pa.Table:
        lengths = part["length"].to_numpy()
        bins, offsets, fill = best_fit_decreasing(lengths, capacity)
        certified = len(fill) == least_bins(lengths, capacity)
        return pa.table({
            "item": part["item"], "length": part["length"], "part": part["part"], "bin": bins, "offset": offsets,
            "full": fill[bins] == capacity, "certified": np.full(len(bins), certified),
        })

    return pack_part


def pack(items: DataFrame, capacity: int, part_items: int = 100_000, rounds: int = 4) -> DataFrame:
    """Pack ``items`` (item, length from 1 to ``capacity``) into sequences: item, sequence_id, offset, certified.

    ``certified`` tells whether the partition that made the sequence needed no
    more of them than its lower bound. ``item`` must be unique. An empty table gives an empty result.
    """
    spark = items.sparkSession
    open_items, kept, open_bins = items.select("item", "length"), [], None
    for number in range(rounds):
        parts = max(1, -(-open_items.count() // part_items))
        dealt = open_items.withColumn("part", F.pmod(F.xxhash64("item", F.lit(number)), F.lit(parts)))
        path = new_run_dir(spark, "packing")
        dealt.groupBy("part").applyInArrow(
            _packer(capacity),
            "item long, length long, part long, bin long, offset long, full boolean, certified boolean",
        ).withColumn("sequence_id", F.lit(number * 2**52) + F.col("part") * 2**20 + F.col("bin")).write.parquet(path)
        packed = spark.read.parquet(path)
        bins = packed.where("offset = 0").agg(F.count("*"), F.count_if(~F.col("full"))).first()
        if open_bins is not None and bins[0] >= open_bins:
            break  # exchanging saved nothing: the round before stands
        if kept:
            kept[-1] = kept[-1].where("full")
        kept.append(packed)
        open_items, open_bins = packed.where(~F.col("full")), bins[1]
        if parts == 1 or not open_bins:
            break
    return reduce(DataFrame.unionAll, kept).select("item", "sequence_id", "offset", "certified")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize documents and pack their pieces: the columns of ``token_pieces`` with sequence_id, offset and certified."""
    path = new_run_dir(docs.sparkSession, "token-pieces")
    token_pieces(docs, tokenizer, capacity, end_id).withColumn("item", F.monotonically_increasing_id()).write.parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    return pieces.join(pack(pieces, capacity), "item").drop("item")
