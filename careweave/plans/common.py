"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careweave.operators.records import Preparation
from careweave.session import new_run_dir
from careweave.sources.raw import read_table


def load_preparation(spark: SparkSession, data_dir: str) -> Preparation:
    """Read patients, symptoms and careplans and set up the preparation plan."""
    return Preparation(
        read_table(spark, data_dir, "patients"),
        read_table(spark, data_dir, "symptoms"),
        read_table(spark, data_dir, "careplans"),
    )


def checkpointed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete record table, written once as Parquet in the shared folder and read back.

    For jobs that take several passes over the records (class sizes, quotas,
    rank offsets, vocabularies, then the main join): each pass scans these
    files, with column pruning, instead of re-running the cleaning, grouping
    and linking; a lost executor re-reads them from shared storage.
    """
    path = new_run_dir(spark, "records")
    load_preparation(spark, data_dir).complete.write.parquet(path)
    return spark.read.parquet(path)
