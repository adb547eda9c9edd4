"""Disk use of jobs that write several tables one after another."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped_after_use(spark: SparkSession) -> Iterator[None]:
    """Queries built and run in this block delete their shuffle files when they end.

    Spark otherwise keeps them until the driver happens to collect garbage, so
    the files of a job's earlier tables still fill the disks during its later
    ones. Only for results that are written and read back, never run twice.
    """
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)
