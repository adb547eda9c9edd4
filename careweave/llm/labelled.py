"""A bounded, repeatable sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents kept from training: the checksum of the id as text leaves no remainder."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int = 5) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out fold: doc_id, text, label (0 or 1).

    The labels with the smallest hashes of their ids are taken, so the sample is
    the same every time and spread over the table. Labels that are null, or
    that contradict another label of the same id, are left out.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).where(~held_out(F.col("doc_id"), folds))
    usable = usable.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.min(label).cast("int").alias("label"), F.max(label).alias("most")).where("label = most")
    share = min(1.0, 1.2 * rows / max(1, usable.count()))
    order = F.xxhash64("id")
    # The filter leaves a little more than is wanted, so that the sort stays small however many labels there are.
    some = usable.where(F.abs(order % 1_000_003) <= share * 1_000_003).orderBy(order, "id").limit(rows).select("id", "label")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(some), F.col("doc_id") == F.col("id")).select("doc_id", "text", "label")
