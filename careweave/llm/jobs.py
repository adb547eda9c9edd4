"""The corpus jobs: each applies one operator to the tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.llm.decontamination import benchmark_overlap
from careweave.llm.jaccard_join import similar_documents
from careweave.llm.labelled import held_out, labelled_sample
from careweave.llm.masked_lm import pseudo_likelihood
from careweave.llm.packing import pack_documents
from careweave.llm.quality import score_quality, train_quality
from careweave.llm.search import search_documents
from careweave.llm.sharding import interleaved_shards
from careweave.llm.suffix_dedup import remove_repeats
from careweave.llm.token_counts import length_histogram, limit_totals
from careweave.llm.token_files import read_token_files, write_token_files
from careweave.llm.toxicity import fit_toxicity, score_toxicity
from careweave.llm.whitening import whiten
from careweave.llm.winnowing import fingerprint_text, in_id_order, likeness, winnow, with_next
from careweave.session import new_run_dir, ship_package

QUALITY_ROWS, TOXICITY_ROWS = 20_000, 16_000  # labelled documents to fit on, at most


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word shingles: doc_id, class_id, n_links."""
    return similar_documents(read(spark, data_dir, "documents"))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 tokens."""
    packed = pack_documents(read(spark, data_dir, "documents"), tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "certified")


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards with the same mixture of sources; row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read(spark, data_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    path = new_run_dir(spark, "document-sizes")
    rows.write.parquet(path)
    placed = interleaved_shards(spark.read.parquet(path), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def token_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that every context limit keeps, a row for each document length in tokens."""
    path = new_run_dir(spark, "token-lengths")
    length_histogram(read(spark, data_dir, "documents"), tokenizer_path()).write.parquet(path)
    return limit_totals(spark.read.parquet(path))


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item, and how many items leak."""
    found = benchmark_overlap(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled ones outside the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(labelled_sample(docs, read(spark, data_dir, "labels"), "toxic", TOXICITY_ROWS)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    known, held = (None, None), 0
    for doc_id, text, following in with_next(batches):
        own = known[1] if known[0] == text else winnow(text)
        known = following, winnow(following)
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        changed = winnow(edited)
        rows.append((doc_id, len(text), edited, fingerprint_text(*own), fingerprint_text(*changed), likeness(own[0], changed[0]), likeness(own[0], known[1][0])))
        held += len(text)
        if held > 2_000_000:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how it compares with that of the next document and of a text that is half this and half the next."""
    kinds = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    found = in_id_order(read(spark, data_dir, "documents")).mapInArrow(_edits, kinds)
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents have."""
    kept = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones outside the held-out fifth."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality(labelled_sample(docs, read(spark, data_dir, "labels"), "quality", QUALITY_ROWS))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def pseudo_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a masked language model of the whole corpus predicts each document's words."""
    return pseudo_likelihood(read(spark, data_dir, "documents"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as binary token files in id order, read back: each one's place, length and checksum."""
    folder = new_run_dir(spark, "token-files")
    files = write_token_files(read(spark, data_dir, "documents"), tokenizer_path(), folder)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along the four leading components of the distinct ones, each with variance one."""
    found = whiten(read(spark, data_dir, "embeddings"), 4)
    return found.select("vec_id", "component", "n", F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", "explained", "identity_error")


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by the rarity and frequency of shared terms."""
    items = read(spark, data_dir, "benchmark")
    found = search_documents(read(spark, data_dir, "documents"), items, 10)
    return found.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))
