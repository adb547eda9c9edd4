"""Similarity join, repeat removal and components against brute force."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from careweave.llm.components import connected_components
from careweave.llm.jaccard_join import similar_documents
from careweave.llm.suffix_dedup import _stretch_keys, remove_repeats

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(200, 260)]}


def test_similar_documents_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts:
        words = WORD.findall(fold(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links, group = {i: 0 for i in sets}, {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    found = similar_documents(docs, block_tokens=300).collect()
    assert len(found) == len(texts) and sum(links.values()) > 20
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (group[i], links[i]) for i in sets}


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    from corpus_pipeline import keep_one_of_similar

    copied, other, unnamed = ("alpha beta gamma delta epsilon zeta", "one two three four five six seven", "no id has this text of some words")
    rows = [(5, copied), (5, copied), (None, copied), (9, copied), (9, other), (None, unnamed), (None, unnamed), (12, None), (13, "")]
    kept = keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, copied), (9, other), (None, unnamed), (12, None), (13, "")], key=str)


@pytest.mark.parametrize("level_keys", [1 << 19, 40])
def test_repeats_equal_brute_force(docs, texts, level_keys):
    data, first = {i: (t or "").encode() for i, t in texts}, {}
    for i, text in data.items():
        for k in range(len(text) - 49):
            first.setdefault(text[k : k + 50], i)
    found = {r.doc_id: r for r in remove_repeats(docs, level_keys=level_keys).collect()}
    assert len(found) == len(texts)
    for i, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", gone))
        assert (found[i].kept, found[i].n_removed, found[i].n_spans) == (bytes(c for c, g in zip(text, gone) if not g), sum(gone), spans)
        assert found[i].part == i and found[i].row == "x"


def test_contents_around_a_shared_passage_have_keys_of_their_own():
    passage = "every one of these documents begins with this very passage, then "
    rows = pa.array([f"{passage}{k:07d}" for k in range(400_000)])
    keys, anchors, of = _stretch_keys(pa.record_batch([pa.array(range(400_000)), rows], names=["doc_id", "text"]), 50)
    shared, uses = np.unique(anchors, return_counts=True)
    # The last stretch of a text ends in its number, so that no two are equal.
    last = np.append(of[1:] != of[:-1], True)
    assert uses.max() > 300_000 and len(np.unique(keys[last])) == 400_000


def test_empty_tables(docs):
    assert similar_documents(docs.limit(0)).count() == 0
    assert remove_repeats(docs.limit(0)).count() == 0
