"""Packing, token counts, shards and decontamination."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from careweave.llm.decontamination import benchmark_overlap
from careweave.llm.packing import best_fit_decreasing, least_bins, pack, pack_documents
from careweave.llm.sharding import interleaved_shards
from careweave.llm.token_counts import length_histogram, limit_totals


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(tokenizer, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_restore_every_document(docs, texts, tokenizer):
    rows = pack_documents(docs, tokenizer, capacity=256).collect()
    for i, text in texts:
        ids = np.array([*plain_ids(tokenizer, text), 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length) for r in own] == [(k, min(256, len(ids) - k)) for k in range(0, len(ids), 256)]
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_exchange_rounds_keep_every_item(spark):
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    items = spark.createDataFrame([(k, int(n)) for k, n in enumerate(lengths)], "item long, length long")
    packed = pack(items, 100, part_items=500).toPandas()
    assert sorted(packed["item"]) == list(range(3000))
    fill = Counter()
    for r in packed.itertuples():
        fill[r.sequence_id] += int(lengths[r.item])
    assert max(fill.values()) <= 100 and len(fill) <= 1.03 * least_bins(lengths, 100)


def test_bounds_never_exceed_a_packing():
    assert least_bins(np.array([60, 60, 60]), 100) == 3
    assert least_bins(np.array([34] * 6), 100) == 3
    for seed in range(30):
        lengths = np.random.default_rng(seed).integers(1, 101, 40)
        assert least_bins(lengths, 100) <= len(best_fit_decreasing(lengths, 100)[2])


def test_totals_for_every_limit(docs, texts, tokenizer):
    lengths = [len(plain_ids(tokenizer, t)) for _, t in texts]
    rows = limit_totals(length_histogram(docs, tokenizer), block=16).collect()
    assert {r.length: r.documents for r in rows} == Counter(lengths)
    for r in rows:
        assert r.tokens_truncated == sum(min(n, r.length) for n in lengths) and r.documents_over == sum(n > r.length for n in lengths)
        assert r.tokens_total == sum(lengths) and r.tokens_up_to == sum(n for n in lengths if n <= r.length)


def test_shards_are_even_and_mixed(spark):
    rows = spark.range(1000).selectExpr("id as doc_id", "case when id % 3 = 0 then 'hot' when id % 50 = 1 then null else concat('s', id % 4) end as source", "1 as shard")
    placed = interleaved_shards(rows, 7, part_rows=90).toPandas()
    assert len(placed) == 1000 and set(placed.groupby("shard").size()) == {142, 143}
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in placed.groupby("shard"))
    for _, source in placed.groupby("source", dropna=False):
        assert source.groupby("shard").size().reindex(range(7), fill_value=0).sub(len(source) / 7).abs().max() < 2
    assert interleaved_shards(rows.limit(0), 7).count() == 0


def test_items_without_an_id_are_found(spark):
    text = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(None, text), (None, "some other words"), (7, "some other words")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"zero {text} eleven"), (2, "some other words"), (3, "nothing")], "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_overlap(docs, items).collect()}
    assert found == {1: (10, []), 2: (3, ["7"]), 3: (0, [])}


def test_benchmark_overlap_equals_brute_force(spark, docs, texts):
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    words = {i: find("".join(c.lower() if c.isascii() else c for c in t or "")) for i, t in texts}
    items = {1: " ".join(words[61][3:40]), 2: " ".join(words[80][15:60]).upper(), 3: "one, two; THREE", 4: "", 5: None, 10: " ".join(words[80][20:31])}
    windows = {}
    for item, text in items.items():
        own = find((text or "").lower() if (text or "").isascii() else "".join(c.lower() if c.isascii() else c for c in text))
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(str(item))
    found = {r.doc_id: r for r in benchmark_overlap(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert len(found) == len(texts)
    for i, own in words.items():
        hit, leaks = set(), set()
        for window, of in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    leaks |= of
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(leaks))
    assert sum(r.n_hit > 0 for r in found.values()) > 5
