"""Class filtering, label encoding, stratified split and folds, class weights.

Exact per-class ranks are computed without putting a whole class into one
task: rows are bucketed by a prefix of their sort key (a monotone coarsening),
ranked inside (class, bucket) windows, and shifted by the sizes of the earlier
buckets of their class. A class holding a third of all rows is therefore spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ("PATIENT", "PATHOLOGY")


def class_sizes(df: DataFrame, label: str = "PATHOLOGY") -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("class_size"))


def drop_rare_classes(df: DataFrame, label: str = "PATHOLOGY", min_count: int = 2) -> DataFrame:
    """Rows whose class has at least ``min_count`` rows, with ``class_size``.

    The class table has one row per class; a small one is broadcast at run time.
    """
    sizes = class_sizes(df, label).where(F.col("class_size") >= min_count)
    return df.join(sizes, label, "inner")


def encode_labels(df: DataFrame, label: str = "PATHOLOGY") -> DataFrame:
    """Classes numbered from 0 in ascending binary order, with their row counts."""
    sizes = class_sizes(df, label)
    w = Window.orderBy(label)
    return sizes.select(
        label, (F.row_number().over(w) - 1).cast("int").alias("label"), F.col("class_size").alias("records")
    )


def seeded_hash(seed: int, cols) -> Column:
    """md5 of 'seed|col1|col2...' as hex: a reproducible pseudo-random sort key."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c) for c in cols]))


def rank_within_class(
    df: DataFrame, label: str, order: Column, bucket: Column, tie: list[str] | None = None
) -> DataFrame:
    """Adds ``_rank`` (0-based, exact) of each row inside its class by ``order``.

    ``bucket`` must be monotone in ``order`` (e.g. a prefix of it). Rows are
    ranked inside (class, bucket) windows and shifted by the row counts of the
    class's earlier buckets, so no task has to hold a whole class.
    """
    tie = tie or []
    b = df.withColumn("_order", order).withColumn("_bucket", bucket)
    counts = b.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = Window.partitionBy(label, "_bucket").orderBy("_order", *tie)
    ranked = b.join(offsets, [label, "_bucket"], "inner")
    return ranked.withColumn("_rank", (F.col("_offset") + F.row_number().over(inner) - 1).cast("long")).drop(
        "_order", "_bucket", "_offset"
    )


def split_quotas(sizes: DataFrame, label: str, test_size: float) -> DataFrame:
    """Training rows per class: floor of the proportional share, remainder by largest fraction.

    n rows, ceil(test_size * n) go to test. Each class gets
    floor(size * n_train / n) training rows, and the left-over training slots
    go to the classes with the largest fractional remainder, ties by class name.
    Works on the class table (one row per class), in whole numbers.
    """
    tot = Window.partitionBy(F.lit(1))
    with_n = sizes.withColumn("_n", F.sum("class_size").over(tot))
    with_n = with_n.withColumn("_n_test", F.ceil(F.col("_n") * F.lit(test_size) - F.lit(1e-9)).cast("long"))
    with_n = with_n.withColumn("_n_train", F.col("_n") - F.col("_n_test"))
    # The product of two counts may exceed a long.
    with_n = with_n.withColumn("_share", F.col("class_size").cast("decimal(19,0)") * F.col("_n_train").cast("decimal(19,0)"))
    with_n = with_n.withColumn("_base", F.expr("_share div _n")).withColumn("_rem", F.expr("cast(_share % _n as bigint)"))
    with_n = with_n.withColumn("_left", F.col("_n_train") - F.sum("_base").over(tot))
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("_rem"), F.asc(label))
    with_n = with_n.withColumn("_pos", F.row_number().over(order))
    quota = F.col("_base") + F.when((F.col("_pos") <= F.col("_left")) & (F.col("_rem") > 0), 1).otherwise(0)
    return with_n.select(label, "class_size", quota.cast("long").alias("train_quota"))


def stratified_split(
    df: DataFrame, label: str = "PATHOLOGY", key=KEY, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Adds ``split`` ('train'/'test') with exact per-class quotas; fixed by ``seed``.

    Inside a class, rows are ordered by md5('seed|key...'); the first
    ``train_quota`` go to training.
    """
    quotas = split_quotas(class_sizes(df, label), label, test_size)
    h = seeded_hash(seed, key)
    ranked = rank_within_class(df, label, h, F.substring(h, 1, 3), list(key))
    joined = ranked.join(quotas.select(label, "train_quota"), label, "inner")
    return joined.withColumn(
        "split", F.when(F.col("_rank") < F.col("train_quota"), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_rank", "train_quota")


def stratified_folds(
    train: DataFrame, k: int = 5, shuffle: bool = True, label: str = "PATHOLOGY", key=KEY, seed: int = 42
) -> DataFrame:
    """Adds ``fold`` in [0, k): per class, fold sizes differ by at most one.

    Rows are dealt round-robin inside each class (shuffled by a seeded hash, or
    in key order), starting where the previous class (in label order) stopped,
    so overall fold sizes also stay within one row of each other. In key order
    the buckets are the first three characters after the prefix that all keys share.
    """
    if shuffle:
        order = seeded_hash(seed, key)
        bucket = F.substring(order, 1, 3)
    else:
        order = F.concat_ws("\u0000", *[F.col(c) for c in key])
        ends = train.agg(F.min(key[0]).alias("low"), F.max(key[0]).alias("high")).first()
        shared = len(os.path.commonprefix([ends["low"] or "", ends["high"] or ""]))
        bucket = F.substring(F.col(key[0]), 1, shared + 3)
    ranked = rank_within_class(train, label, order, bucket, list(key))
    sizes = class_sizes(train, label)
    before = Window.partitionBy(F.lit(1)).orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("class_size").over(before), F.lit(0))).select(label, "_start")
    joined = ranked.join(starts, label, "inner")
    return joined.withColumn("fold", ((F.col("_rank") + F.col("_start")) % F.lit(k)).cast("int")).drop("_rank", "_start")


def balanced_class_weights(train: DataFrame, label: str = "PATHOLOGY") -> DataFrame:
    """Weight n / (classes * class size) per class."""
    sizes = class_sizes(train, label)
    tot = Window.partitionBy(F.lit(1))
    return sizes.select(
        label,
        (F.sum("class_size").over(tot) / (F.count(F.lit(1)).over(tot) * F.col("class_size"))).cast("double").alias("weight"),
    )
