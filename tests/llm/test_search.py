"""Search results against scores worked out for every document and item."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from careweave.llm.search import Segment, _partners, _query_sets, search_documents


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(texts, items, top):
    counts = [(i, Counter(_terms(t))) for i, t in texts]
    filled = [c for _, c in counts if c]
    n, all_terms, frequency = len(filled), sum(map(Counter.total, filled)), Counter(t for c in filled for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, found in counts:
            m = 25 + 75 * found.total() * n // all_terms
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t in _terms(text) if found[t])
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def items(texts):
    some = [" ".join((t or "").split()[2:14]) for _, t in texts[::9]]
    return list(zip([f"q{k}" for k in range(90)], [*some, "WORD word unknown", "changed", "", None, "?!", "日本語の文章です"], strict=False))


@pytest.mark.parametrize(("most_terms", "cells"), [(20_000, 1 << 24), (30, 600)])
def test_equals_scoring_everything(spark, docs, texts, items, most_terms, cells):
    found = search_documents(docs, spark.createDataFrame(items, "item_id string, text string"), 5, most_terms, cells)
    assert sorted(map(tuple, found.collect())) == _expected(texts, items, 5)


def test_blocks_are_skipped_only_below_the_last_place():
    """Groups of similar documents: once the best group is found, the others' blocks need no scoring."""
    rows = [{"doc_id": d, "n": 8, "terms": [0, 1 + d % 8], "counts": [1, 1 + d // 8 % 3]} for d in range(400)]
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
    from careweave.llm.search import Query
    import numpy as np

    queries = [Query("q", np.array([0, 3]), np.array([900, 1000]))]
    segment = Segment(pa.RecordBatch.from_pylist(rows, schema), _partners([*queries, Query("r", np.arange(9), np.ones(9, int))], 9), 400, 3200)
    none = np.zeros(0, np.int64)
    scores, doc_ids = segment.search(queries[0], none, none, 4)
    assert doc_ids.tolist() == [18, 42, 66, 90] and len(set(scores.tolist())) == 1
    docs, block, summaries = segment.blocks(0)
    limits = summaries[:, [0, 3]] @ queries[0].weights
    assert (limits[block] >= segment.shares[docs][:, [0, 3]] @ queries[0].weights).all()
    assert (limits < scores[-1]).sum() > len(limits) // 2


def test_query_sets_hold_every_item(spark, items):
    rows = spark.createDataFrame(items, "item_id string, text string")
    sets = list(_query_sets(rows, 30))
    assert len(sets) > 2 and sorted(q.item_id for _, queries in sets for q in queries) == sorted(i for i, t in items if _terms(t))


def test_odd_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (4, "red fox"), (4, "red fox"), (5, None), (6, "blue whale"), (7, "grey")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "Fox!"), ("a", "fox"), (None, "whale")], "item_id string, text string")
    found = sorted(((r.item_id or "", r.rank, r.doc_id) for r in search_documents(docs, items).collect()), key=str)
    assert found == sorted([("", 1, 6), *[("a", 1, 4), ("a", 2, 4), ("a", 3, None)] * 2], key=str)
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs.limit(0), items).count() == 0
