"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept. The result of every
stage is written to the shared folder and read back, so a failure costs one
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.llm.decontamination import benchmark_overlap
from careweave.llm.jaccard_join import similar_documents
from careweave.llm.jobs import QUALITY_ROWS, read, tokenizer_path
from careweave.llm.labelled import labelled_sample
from careweave.llm.packing import pack_documents
from careweave.llm.quality import score_quality, train_quality
from careweave.llm.suffix_dedup import remove_repeats
from careweave.session import new_run_dir, ship_package


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject (a score of 0.3 or more)."""
    model = train_quality(labelled_sample(docs, read(spark, data_dir, "labels"), "quality", QUALITY_ROWS))
    return score_quality(docs, model).where("score >= 0.3").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of similar documents the row with the smallest id; one without an id only if none has one.

    Rows are numbered and written first, so that repeated and missing ids do not matter.
    """
    ship_package(spark)
    path = new_run_dir(spark, "numbered-documents")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    classes = similar_documents(numbered.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = numbered.select("row", "doc_id").join(classes, "row").groupBy("class_id").agg(first).select("first.row")
    return numbered.join(kept, "row", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that earlier ones have; those of which nothing is left go."""
    ship_package(spark)
    cut = remove_repeats(docs, as_text=True).where("n_removed = 0 or trim(kept) <> ''")
    return cut.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("kept").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    identity = F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("hash"))
    found = benchmark_overlap(docs.select(identity.alias("doc_id"), "text"), read(spark, data_dir, "benchmark"))
    leaks = found.where("n_hit > 0").select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, identity == F.col("leak"), "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token pieces of all documents and their places in sequences of 4096 tokens."""
    ship_package(spark)
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
