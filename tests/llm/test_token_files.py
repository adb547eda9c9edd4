"""Token files: an exact round trip, and their layout on disk."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from careweave.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_come_back_in_id_order(spark, docs, texts, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # so that these few rows make several files
    try:
        files = write_token_files(docs, tokenizer, str(tmp_path / "ids")).cache()
    finally:
        spark.conf.unset(merging)
    rows = sorted(read_token_files(files, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == [i for i, _ in texts]
    place = 0
    for row, (_, text) in zip(rows, texts, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (place, len(ids), ids)
        place += len(ids)
    # The files, put one after another by their base, are the whole corpus.
    parts = sorted(files.collect(), key=lambda r: r.base)
    corpus = np.concatenate([np.memmap(tmp_path / "ids" / f"{r.name}.ids", "<u2", "r") for r in parts])
    assert len(parts) > 1 and corpus.tolist() == [t for r in rows for t in np.frombuffer(r.ids, "<u4").tolist()]


def test_missing_and_repeated_ids_and_empty_tables(spark, tokenizer, tmp_path):
    rows = spark.createDataFrame([(None, "a b"), (5, "c"), (5, "c"), (5, None), (-3, "d e f")], "doc_id long, text string")
    back = read_token_files(write_token_files(rows, tokenizer, f"file:{tmp_path}/odd"), f"file:{tmp_path}/odd").orderBy("start").collect()
    assert [r.doc_id for r in back] == [None, -3, 5, 5, 5] and sorted(r.n_tokens for r in back[2:]) == [1, 2, 2]
    assert read_token_files(write_token_files(rows.where(F.lit(False)), tokenizer, str(tmp_path / "none")), str(tmp_path / "none")).count() == 0


def test_very_long_text(spark, tokenizer, tmp_path):
    rows = spark.createDataFrame([(1, "word " * 1_500_000), (0, "x")], "doc_id long, text string")
    back = read_token_files(write_token_files(rows, tokenizer, str(tmp_path / "long")), str(tmp_path / "long")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in back] == [(0, 0, 2), (1, 2, 1_500_001)]
