"""Token ids as flat binary files that a training loader can memory-map.

Documents are sorted by id over all partitions. Each partition writes one pair
of files and no other:

* ``NAME.ids``: the ids of its documents, one after another, as little-endian
  unsigned integers of ``width`` bytes (2 if the vocabulary allows it, else 4);
* ``NAME.index``: the id of each document as signed 64-bit integers, then where
  each document starts and the last one ends in the ids file, counted in ids,
  as unsigned 64-bit integers.

The table of files (``files``) has a row for each pair with its ``base``: the
number of ids in all files before it, from prefix sums over the files. A
document's place in the whole corpus is ``base`` plus its place in the file. A
task that runs twice writes under a new name, and only files in the table count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careweave.llm.textarrays import chunks
from careweave.llm.token_ids import encoder
from careweave.session import new_run_dir

FILES = "name string, width int, n_documents long, n_tokens long, first_id long, first_hash long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
NO_ID = -(2**63)  # stands for a missing document id in the index files


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    words = encoder(tokenizer)
    width = 2 if max(len(words.ends_word) - 1, end_id) < 2**16 else 4
    end = np.array([end_id], "<u4").tobytes()
    store, path = _store(folder)
    name, first, doc_ids, lengths = uuid.uuid4().hex, None, [], []
    ids_file = None
    for batch in chunks(batches):
        if ids_file is None:
            first = [batch.column(c)[0].as_py() for c in ("doc_id", "hash")]
            ids_file = store.open_output_stream(f"{path}/{name}.ids")
        encoded = [ids + end for ids in words.encode_all(batch.column("text").to_pylist())]
        ids_file.write(np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{width}").tobytes())
        doc_ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy())
        lengths.append(np.array([len(ids) // 4 for ids in encoded], np.uint64))
    if ids_file is None:
        return
    ids_file.close()
    offsets = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.concatenate(lengths))])
    with store.open_output_stream(f"{path}/{name}.index") as index:
        index.write(np.concatenate(doc_ids).astype("<i8").tobytes())
        index.write(offsets.astype("<u8").tobytes())
    row = {"name": name, "width": width, "n_documents": len(offsets) - 1, "n_tokens": int(offsets[-1]), "first_id": first[0], "first_hash": first[1]}
    kinds = [pa.string(), pa.int32(), *[pa.int64()] * 4]
    yield pa.RecordBatch.from_pylist([row], schema=pa.schema(list(zip(row, kinds, strict=True))))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Write the token ids of all documents, each followed by ``end_id``, in ascending doc_id order; returns the table of files.

    ``folder`` must be one that all executors share. A null text counts as
    empty: it has the end token only. Rows without a doc_id come first, rows
    with equal ids are ordered by a hash of their text. An empty table has no files.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    # The hash is part of the order so that many rows with one id are spread, too.
    ordered = rows.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash")
    ordered.mapInArrow(partial(_write_part, folder=folder, tokenizer=tokenizer, end_id=end_id), FILES).write.parquet(f"{folder}/files")
    # One row for each partition: small enough for one task.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "first_hash").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_part(batches: Iterator[pa.RecordBatch], folder: str, batch_ids: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    store, path = _store(folder)
    local = isinstance(store, fs.LocalFileSystem)
    for row in (row for batch in batches for row in batch.to_pylist()):
        sources = [pa.memory_map(f"{path}/{row['name']}.{kind}") if local else store.open_input_file(f"{path}/{row['name']}.{kind}") for kind in ("ids", "index")]
        count = row["n_documents"]
        index = sources[1].read_buffer()
        doc_ids, offsets = np.frombuffer(index, "<i8", count), np.frombuffer(index, "<u8", count + 1, 8 * count).astype(np.int64)
        first = 0
        while first < count:  # as many documents at once as have about ``batch_ids`` ids
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + batch_ids, "right")) - 1)
            sources[0].seek(int(offsets[first]) * row["width"])
            ids = np.frombuffer(sources[0].read_buffer(int(offsets[last] - offsets[first]) * row["width"]), f"<u{row['width']}").astype("<u4")
            ends = (offsets[first : last + 1] - offsets[first]) * 4
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.tobytes())])
            some = doc_ids[first:last]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int64(), mask=some == NO_ID), pa.array(row["base"] + offsets[first:last]), pa.array(np.diff(offsets[first : last + 1])), texts.cast(pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"],
            )
            first = last


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents in token files: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian unsigned 32-bit)."""
    path = new_run_dir(files.sparkSession, "token-file-bases")
    files.write.parquet(path)
    files = files.sparkSession.read.parquet(path)
    return files.repartition(max(1, files.count())).mapInArrow(partial(_read_part, folder=folder), DOCUMENTS)
