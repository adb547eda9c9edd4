"""Trained models, found again by kind and by the tables that they were trained on."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from careweave.session import path_exists, shared_dir

TRAINING_TABLES = ("patients", "symptoms", "careplans")


def _tables_key(spark: SparkSession, data_dir: str) -> str:
    """Differs as soon as a table's files lie elsewhere or change in number, size or time."""
    seen = []
    for table in TRAINING_TABLES:
        where = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
        store = where.getFileSystem(spark._jsc.hadoopConfiguration())
        summary = store.getContentSummary(where)
        seen.append((str(where), summary.getLength(), summary.getFileCount(), store.getFileStatus(where).getModificationTime()))
    return hashlib.sha256(repr(seen).encode()).hexdigest()


def _register_path(spark: SparkSession, data_dir: str, kind: str) -> str:
    return f"{shared_dir(spark)}/careweave/models/{kind}/{_tables_key(spark, data_dir)}"


def register(spark: SparkSession, data_dir: str, kind: str, folder: str) -> str:
    """Make a model folder the newest of its kind for these tables; returns the folder."""
    entry = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("saved"))
    entry.write.mode("append").parquet(_register_path(spark, data_dir, kind))
    return folder


def newest(spark: SparkSession, data_dir: str, kind: str, train: Callable[[SparkSession, str], str]) -> str:
    """The folder of the newest model of a kind for these tables; only if there is none, ``train`` makes one."""
    path = _register_path(spark, data_dir, kind)
    if path_exists(spark, path):
        found = spark.read.schema("folder string, saved timestamp").parquet(path).orderBy(F.desc("saved")).first()
        if found:
            return found["folder"]
    return register(spark, data_dir, kind, train(spark, data_dir))
