"""Ranked lexical search: the best documents for each item of a query set, exactly.

Scores are sums over an item's terms of a rarity weight times a saturating
share of the term's occurrences, all in whole numbers (see ``search_documents``).

Documents are searched in segments that fit into a task. In a segment each term
has a posting list whose documents are clustered by similarity into blocks. A
block's summary holds the highest share that any of its documents has for each
term, so the summary's score bounds every document of the block. An item's lists
are read from the strongest term down. A block is skipped only if its bound is
below the item's current last place, and the weakest terms' lists only if all of
them together are. The best of all tasks are then ranked once more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careweave.llm.textarrays import IN_WORD, LOWER, chunks
from careweave.session import new_run_dir

# Digits, letters and all bytes beyond ASCII make up terms; A-Z count as a-z, anything else separates.
TERM_BYTES = np.where(IN_WORD[LOWER], LOWER, 32).astype(np.uint8).tobytes()
BLOCK = 16  # documents in a block, on average
NO_ID = 2**63 - 1  # stands for a missing document id, which ranks last among equals
FOUND = "query int, item_id string, doc_id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


class Query(NamedTuple):
    item_id: str | None
    terms: np.ndarray  # numbers in the vocabulary, rising
    weights: np.ndarray  # of each term, times its occurrences in the item


def _query_sets(items: DataFrame, most_terms: int) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """The items with any term, in sets of about ``most_terms`` distinct terms; weights are occurrences so far."""
    vocabulary: dict[bytes, int] = {}
    queries: list[Query] = []
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        counts = Counter(terms(row["text"]))
        if not counts:
            continue
        if queries and len(vocabulary) + len(counts.keys() - vocabulary.keys()) > most_terms:
            yield vocabulary, queries
            vocabulary, queries = {}, []
        own = sorted((vocabulary.setdefault(t, len(vocabulary)), n) for t, n in counts.items())
        queries.append(Query(row["item_id"], np.array([t for t, _ in own]), np.array([n for _, n in own])))
    if queries:
        yield vocabulary, queries


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it has each term of the vocabulary."""
    for batch in chunks(batches):
        lengths, numbers, counts = [], [], []
        for text in batch.column("text").to_pylist():
            words = terms(text)
            found = Counter(map(vocabulary.get, words))
            found.pop(None, None)
            lengths.append(len(words))
            numbers.append(list(found))
            counts.append(list(found.values()))
        columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])


class Segment:
    """Some documents with the share that each term of the vocabulary has in them, and blocked posting lists made when first used."""

    def __init__(self, batch: pa.RecordBatch, partners: list[np.ndarray], n_docs: int, n_terms: int):
        self.doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        lists = batch.column("terms")
        rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        length = 25 + 75 * batch.column("n").to_numpy() * n_docs // n_terms  # 100 for a text of average length
        self.shares = np.zeros((batch.num_rows, len(partners)), np.int32)
        self.shares[rows, lists.flatten().to_numpy()] = 1_000_000_000 * counts // (1000 * counts + 8 * length[rows])
        self.highest = self.shares.max(axis=0).astype(np.int64)
        self.partners, self.lists = partners, {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents in order of their blocks, each one's block, and the blocks' summaries over the term's partners."""
        if term not in self.lists:
            docs = np.flatnonzero(self.shares[:, term])
            vectors = self.shares[docs][:, self.partners[term]]
            centres = vectors[:: BLOCK].astype(np.float32)
            centres /= np.linalg.norm(centres, axis=1, keepdims=True)
            nearest = (vectors.astype(np.float32) @ centres.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            new = np.append(True, np.diff(nearest[order]) > 0)
            self.lists[term] = docs[order], np.cumsum(new) - 1, np.maximum.reduceat(vectors[order], np.flatnonzero(new), axis=0)
        return self.lists[term]

    def search(self, query: Query, scores: np.ndarray, doc_ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best of the given documents and this segment's, by falling score, then rising id."""
        bounds = self.highest[query.terms] * query.weights
        order = np.argsort(bounds, kind="stable")
        weaker = np.cumsum(bounds[order])  # what a document can reach without the stronger terms
        seen = np.zeros(len(self.doc_ids), bool)
        for place in range(len(order) - 1, -1, -1):
            least = scores[-1] if len(scores) == top else 1
            if weaker[place] < least:
                break
            term = query.terms[order[place]]
            docs, block, summaries = self.blocks(term)
            limits = summaries[:, np.searchsorted(self.partners[term], query.terms)] @ query.weights
            docs = docs[(limits >= least)[block]]
            docs = docs[~seen[docs]]
            seen[docs] = True
            found = self.shares[docs[:, None], query.terms] @ query.weights
            docs, found = docs[found >= least], found[found >= least]
            if len(docs):
                scores, doc_ids = np.append(scores, found), np.append(doc_ids, self.doc_ids[docs])
                best = np.lexsort((doc_ids, -scores))[:top]
                scores, doc_ids = scores[best], doc_ids[best]
        return scores, doc_ids


def _partners(queries: list[Query], n_terms: int) -> list[np.ndarray]:
    """For each term all terms that some item has beside it (itself included), rising."""
    items: list[list[np.ndarray]] = [[] for _ in range(n_terms)]
    for query in queries:
        for term in query.terms.tolist():
            items[term].append(query.terms)
    return [np.unique(np.concatenate(own)) for own in items]


def _search(batches: Iterator[pa.RecordBatch], queries: list[Query], n_vocabulary: int, n_docs: int, n_terms: int, top: int, cells: int) -> Iterator[pa.RecordBatch]:
    partners = _partners(queries, n_vocabulary)
    none = np.zeros(0, np.int64)
    best = [(none, none)] * len(queries)
    for batch in batches:
        parts = -(-batch.num_rows * n_vocabulary // cells)
        rows = max(1, -(-batch.num_rows // max(1, parts)))
        for first in range(0, batch.num_rows, rows):
            segment = Segment(batch.slice(first, rows), partners, n_docs, n_terms)
            best = [segment.search(query, *found, top) for query, found in zip(queries, best, strict=True)]
    numbers = np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in best])
    scores, doc_ids = (np.concatenate([found[k] for found in best]) for k in (0, 1))
    item_ids = pa.array([query.item_id for query in queries], pa.string()).take(pa.array(numbers))
    columns = [pa.array(numbers, pa.int32()), item_ids, pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_ID), pa.array(scores, pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, names=["query", "item_id", "doc_id", "score"])


def _search_set(docs: DataFrame, vocabulary: dict[bytes, int], queries: list[Query], top: int, cells: int) -> DataFrame:
    spark = docs.sparkSession
    path = new_run_dir(spark, "search")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts.mapInArrow(partial(_count_terms, vocabulary=vocabulary), "doc_id long, n long, terms array<int>, counts array<int>").write.parquet(f"{path}/terms")
    counted = spark.read.parquet(f"{path}/terms")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    with_term = np.zeros(len(vocabulary))
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        with_term[row["term"]] = row["count"]
    rarity = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * with_term + 1))).astype(np.int64)
    weighted = [Query(q.item_id, q.terms[rarity[q.terms] > 0], (q.weights * rarity[q.terms])[rarity[q.terms] > 0]) for q in queries]
    search = partial(_search, queries=weighted, n_vocabulary=len(vocabulary), n_docs=n_docs, n_terms=n_terms, top=top, cells=cells)
    counted.where(F.size("terms") > 0).mapInArrow(search, FOUND).write.parquet(f"{path}/found")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    ranked = spark.read.parquet(f"{path}/found").withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10, most_terms: int = 20_000, cells: int = 1 << 24) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item: item_id (as text), rank, doc_id, score.

    A term found in df of N documents weighs floor(1000 ln((2N + 2) / (2 df + 1))).
    In a document with n terms it counts tf times, which adds its weight times
    10^9 tf div (1000 tf + 8 m), with m = 25 + 75 n N div (terms of all documents).
    Equal scores rank by rising doc_id, missing ids last.

    Texts without any term (null, empty or signs only) neither find nor are
    found. Each row is an item or a document of its own, even if ids or texts
    repeat. Items are searched in sets of about ``most_terms`` terms, so any
    number of them fits; ``cells`` bounds a segment (documents times terms).
    """
    spark = docs.sparkSession
    found = [_search_set(docs, *queries, top, cells) for queries in _query_sets(items, most_terms)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
