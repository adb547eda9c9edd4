"""Removal of passages that repeat across documents, down to single bytes.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Indexing every suffix would cost many times the
corpus, so suffixes are anchored: of the short grams inside each such string
the one with the smallest hash is its anchor, wherever the string occurs.
Neighbouring strings with one anchor form a stretch, on average 16 of them.

Each task reads its documents by rising id in batches. A batch's stretches are
sorted by the hash of their content (a sparse suffix array over fingerprints
instead of bytes), merge-scanned against the task's sorted levels for repeats, and the
new ones become a level; levels of equal size merge, so a stretch is moved a
logarithmic number of times. Full levels are handed on, so a task's memory does
not depend on its share of the texts. All levels are then joined by anchor:

* a stretch found before is covered whole;
* stretches that share only the anchor differ somewhere. Their first documents
  are asked for the strings inside, which go through the same kind of index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.llm.shuffle_files import shuffles_dropped_after_use
from careweave.llm.textarrays import Substrings, chunks, list_array, mix, text_bytes
from careweave.session import new_run_dir

ANCHOR = 20
BATCH_BYTES = 1 << 19  # text that is hashed at once
LEVEL_KEYS = 1 << 19  # keys that a task holds before it hands them on
PART_BYTES = 1 << 24  # text whose keys meet in one part of the index
INDEX = "part int, repeats boolean, keys array<long>, docs array<long>, anchors array<int>"
FOUND = "doc_id long, ask boolean, key long"


class Stretches:
    """Anchored stretches of all texts of a batch: first and last string (by start), anchor, and the hash of the content as key."""

    def __init__(self, column: pa.Array, length: int):
        self.data, self.offsets = text_bytes(column)
        self.length, self.hashed = length, Substrings(self.data)
        count = max(0, len(self.data) - length + 1)
        least, width, window = self.hashed.grams(ANCHOR), 1, length - ANCHOR + 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        inside = np.zeros(count + 1, bool)  # strings that do not cross into the next text
        sizes = np.diff(self.offsets)
        for first, size in zip(self.offsets[:-1][sizes >= length].tolist(), sizes[sizes >= length].tolist(), strict=True):
            inside[first : first + size - length + 1] = True
        begins = inside[:-1].copy()
        begins[1:] &= (least[1:count] != least[: max(0, count - 1)]) | ~inside[: max(0, count - 1)]
        self.first = np.flatnonzero(begins)
        ends = inside[:-1] & ~inside[1:]
        ends[:-1] |= inside[: max(0, count - 1)] & begins[1:]
        self.last = np.flatnonzero(ends)
        self.anchors = mix(least[self.first])
        self.keys = self.hashed.hashes(self.first, self.last + length)
        self.rows = np.searchsorted(self.offsets, self.first, "right") - 1

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts and hashes of all strings of the chosen stretches."""
        counts = self.last[chosen] - self.first[chosen] + 1
        begin = np.repeat(self.first[chosen] - np.cumsum(counts) + counts, counts)
        starts = begin + np.arange(len(begin))
        return starts, self.hashed.hashes(starts, starts + self.length)


class Levels:
    """Sorted arrays of keys, each with its first document and anchor; sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def __len__(self) -> int:
        return sum(len(keys) for keys, _ in self.levels)

    def scan(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, or the largest integer for a new one. Keys are sorted."""
        found = np.full(len(keys), np.iinfo(np.int64).max)
        for held, about in self.levels:
            at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
            same = held[at] == keys
            found[same] = about[0, at[same]]
        return found

    def add(self, keys: np.ndarray, about: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) <= 2 * len(keys):
            held, more = self.levels.pop()
            keys, about = np.concatenate([held, keys]), np.concatenate([more, about], axis=1)
            order = np.argsort(keys, kind="stable")
            keys, about = keys[order], about[:, order]
        if len(keys):
            self.levels.append((keys, about))


def _repeats(keys: np.ndarray, docs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Of keys sorted with their documents, the places of those with an earlier first document; each (key, document) once."""
    found = docs > firsts
    found[1:] &= (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    return np.flatnonzero(found)


Keyed = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _index(batches: Iterator[pa.RecordBatch], keyed: Keyed, parts: int, anchored: bool, level_keys: int) -> Iterator[pa.RecordBatch]:
    """Index the keys of documents that come by rising id.

    Yields the repeats, keys with the later documents that have them, and of
    each full set of levels each part's distinct keys with their first documents and, if
    ``anchored``, half of each anchor's bits: equal halves by chance only lead
    to more documents being asked.
    """
    none = np.zeros(0, np.int64)

    def rows(part: np.ndarray, repeats: bool, keys: np.ndarray, docs: np.ndarray, places: np.ndarray, anchors: np.ndarray = none) -> pa.RecordBatch:
        columns = [pa.array(part, pa.int32()), pa.array(np.full(len(part), repeats)), list_array(keys.view(np.int64), places), list_array(docs, places)]
        columns.append(list_array((anchors >> 32).astype(np.int32), places if len(anchors) else np.zeros_like(places)))
        return pa.RecordBatch.from_arrays(columns, names=["part", "repeats", "keys", "docs", "anchors"])

    def full(levels: Levels) -> Iterator[pa.RecordBatch]:
        for keys, about in levels.levels:
            part = (about[1].view(np.uint64) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            keys, part, (docs, anchors) = keys[order], part[order], about[:, order]
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            yield rows(part[starts], False, keys, docs, np.append(starts, len(part)), anchors if anchored else none)

    levels = Levels()
    for batch in chunks(batches, limit=BATCH_BYTES):
        keys, anchors, docs = keyed(batch)
        if not len(keys):
            continue
        order = np.lexsort((docs, keys))
        keys, anchors, docs = keys[order], anchors[order], docs[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        earlier = levels.scan(keys[new])
        found = _repeats(keys, docs, np.repeat(np.minimum(earlier, docs[new]), np.diff(np.append(new, len(keys)))))
        if len(found):
            yield rows(docs[:1] % parts, True, keys[found], docs[found], np.array([0, len(found)]))
        new = new[earlier == np.iinfo(np.int64).max]
        levels.add(keys[new], np.stack([docs[new], anchors[new].view(np.int64)]))
        if len(levels) > level_keys:
            yield from full(levels)
            levels = Levels()
    yield from full(levels)


def _join_levels(batches: Iterator[pa.RecordBatch], anchored: bool) -> Iterator[pa.RecordBatch]:
    """Join what the tasks indexed of one part or more: repeats across tasks and, if ``anchored``, what first documents are asked for."""

    def answer(keys: np.ndarray, docs: np.ndarray, ask: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(np.full(len(docs), ask)), pa.array(keys.view(np.int64))], names=["doc_id", "ask", "key"])

    held = []
    for batch in batches:
        for repeats in (True, False):
            rows = batch.filter(batch.column("repeats") if repeats else pc.invert(batch.column("repeats")))
            keys, docs = rows.column("keys").flatten().to_numpy().view(np.uint64), rows.column("docs").flatten().to_numpy()
            if repeats:
                yield answer(keys, docs, False)
            else:
                held.append((keys, docs, rows.column("anchors").flatten().to_numpy()))
    if not sum(len(k) for k, _, _ in held):
        return
    keys, docs, anchors = (np.concatenate(x) for x in zip(*held, strict=True))
    del held
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    found = _repeats(keys, docs, np.repeat(docs[new], np.diff(np.append(new, len(keys)))))
    yield answer(keys[found], docs[found], False)
    if anchored:
        anchors = anchors[order[new]]
        by_anchor = np.argsort(anchors, kind="stable")
        keys, docs, anchors = keys[new][by_anchor], docs[new][by_anchor], anchors[by_anchor]
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
        asked = np.repeat(several, np.diff(np.append(starts, len(keys))))
        yield answer(keys[asked], docs[asked], True)


def _doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").to_numpy(zero_copy_only=False)


def _stretch_keys(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = Stretches(batch.column("text"), length)
    return found.keys, found.anchors, _doc_ids(batch)[found.rows]


def _own_keys(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All keys in a column of lists, with the row each belongs to."""
    lists = batch.column(name)
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(counts)), counts), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _among(rows: np.ndarray, keys: np.ndarray, of_rows: np.ndarray, of_keys: np.ndarray) -> np.ndarray:
    """Which (row, key) are among the others."""
    tag = lambda r, k: mix(k + (r.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    return np.isin(tag(rows, keys), tag(of_rows, of_keys))


def _string_keys(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings in those stretches that a document is asked for; each is its own anchor."""
    found = Stretches(batch.column("text"), length)
    chosen = np.flatnonzero(_among(found.rows, found.keys, *_own_keys(batch, "keys")))
    starts, hashes = found.strings(chosen)
    rows = np.repeat(found.rows[chosen], found.last[chosen] - found.first[chosen] + 1)
    return hashes, hashes, _doc_ids(batch)[rows]


def _cut(batches: Iterator[pa.RecordBatch], length: int, as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, limit=BATCH_BYTES):
        found = Stretches(batch.column("text"), length)
        starts = np.zeros(len(found.data) + 1, np.int64)
        whole = np.flatnonzero(_among(found.rows, found.keys, *_own_keys(batch, "keys")))
        np.add.at(starts, found.first[whole], 1)
        np.add.at(starts, found.last[whole] + length, -1)
        asked = np.flatnonzero(np.isin(found.rows, np.flatnonzero(batch.column("strings").value_lengths().fill_null(0).to_numpy())))
        places, hashes = found.strings(asked)
        rows = np.repeat(found.rows[asked], found.last[asked] - found.first[asked] + 1)
        places = places[_among(rows, hashes, *_own_keys(batch, "strings"))]
        np.add.at(starts, places, 1)
        np.add.at(starts, places + length, -1)
        gone = np.cumsum(starts[:-1]) > 0
        columns: list[list] = [[], [], [], []]
        for first, last in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist(), strict=True):
            removed = gone[first:last]
            kept = found.data[first:last][~removed].tobytes()
            spans = int(removed[:1].sum()) + int((removed[1:] & ~removed[:-1]).sum())
            for column, value in zip(columns, (kept.decode("utf-8", "ignore") if as_text else kept, last - first, int(removed.sum()), spans), strict=True):
                column.append(value)
        kinds = (pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64())
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *arrays], names=["row", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 50, as_text: bool = False, level_keys: int = LEVEL_KEYS) -> DataFrame:
    """Every row with ``kept``, n_bytes, n_removed and n_spans (removed runs) added.

    ``kept`` has the remaining UTF-8 bytes, or with ``as_text`` the text of all
    characters that remain whole. Strings are judged on the input, and matches
    never cross documents. Null texts are empty. Rows with equal ids do not
    count as earlier than each other; rows without an id neither lose nor cost
    anything. Columns of these names in the input are replaced. Tasks hold about
    ``level_keys`` keys at once.
    """
    spark = docs.sparkSession
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    carried = [c for c in docs.columns if c not in (*added, "text")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id is not null and text is not null")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))

    def indexed(rows: DataFrame, keyed: Keyed, anchored: bool) -> DataFrame:
        """Repeats (and, if anchored, stretches asked for) by document, written to the shared folder."""
        path = new_run_dir(spark, "repeats")
        with shuffles_dropped_after_use(spark):
            index = rows.sortWithinPartitions("doc_id").mapInArrow(partial(_index, keyed=keyed, parts=parts, anchored=anchored, level_keys=level_keys), INDEX)
            index.repartition(parts, "part").mapInArrow(partial(_join_levels, anchored=anchored), FOUND).write.parquet(path)
        return spark.read.parquet(path)

    def gathered(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("key").alias(name))

    stretches = indexed(texts, partial(_stretch_keys, length=length), True)
    asked = texts.join(gathered(stretches.where("ask"), "keys"), F.col("doc_id") == F.col("of")).select("doc_id", "text", "keys")
    strings = indexed(asked, partial(_string_keys, length=length), False)
    both = gathered(stretches.where("not ask"), "keys").join(gathered(strings, "strings"), "of", "full")
    rows = docs.select(F.struct(*carried).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.join(both, F.col("doc_id") == F.col("of"), "left").select("row", "text", "keys", "strings")
    kind = rows.schema["row"].dataType.simpleString()
    cut = rows.mapInArrow(partial(_cut, length=length, as_text=as_text), f"row {kind}, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    return cut.select("row.*", *added)
