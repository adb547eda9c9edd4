"""Evaluation of class and plan-set predictions.

Every metric takes a predictions table and reduces it with aggregates; per-class
reports are built from three class-sized counts joined together.

Predictions table columns: ``label`` and ``prediction`` (class names),
``true_plans`` and ``pred_plans`` (array<string>).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def accuracy(pred: DataFrame) -> DataFrame:
    """rows, correct rows and their share."""
    return pred.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("rows")).cast("double"))


def classification_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support; then 'macro avg' and 'weighted avg' rows.

    Classes are all values seen as true or predicted; undefined ratios are 0.
    """
    support = pred.groupBy(F.col("label").alias("class_name")).agg(F.count(F.lit(1)).alias("support"))
    predicted = pred.groupBy(F.col("prediction").alias("class_name")).agg(F.count(F.lit(1)).alias("predicted"))
    tp = pred.where(F.col("label") == F.col("prediction")).groupBy(F.col("label").alias("class_name")).agg(
        F.count(F.lit(1)).alias("tp")
    )
    per = (
        support.join(predicted, "class_name", "full")
        .join(tp, "class_name", "left")
        .select(
            "class_name",
            F.coalesce("support", F.lit(0)).alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
            F.coalesce("tp", F.lit(0)).alias("tp"),
        )
    )
    per = per.withColumn("precision", F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0)).cast("double"))
    per = per.withColumn("recall", F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0)).cast("double"))
    per = per.withColumn(
        "f1",
        F.coalesce(
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
        ).cast("double"),
    )
    classes = per.select("class_name", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"))
    tot = Window.partitionBy(F.lit(1))
    w = classes.withColumn("_n", F.sum("support").over(tot))
    macro = w.agg(
        F.lit("macro avg").alias("class_name"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        F.sum("support").cast("bigint").alias("support"),
    )
    weighted = w.agg(
        F.lit("weighted avg").alias("class_name"),
        F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")), F.lit(0.0)).alias("f1"),
        F.sum("support").cast("bigint").alias("support"),
    )
    return classes.unionByName(macro).unionByName(weighted)


def weighted_f1(pred: DataFrame) -> DataFrame:
    """F1 per class averaged with weights equal to true support."""
    rep = classification_report(pred)
    return rep.where(F.col("class_name") == "weighted avg").select(F.col("f1").cast("double").alias("weighted_f1"))


def compare_sets(pred: DataFrame) -> DataFrame:
    """Adds tp, fp, fn between distinct predicted and true plans."""
    t = F.array_distinct(F.coalesce("true_plans", F.array().cast("array<string>")))
    p = F.array_distinct(F.coalesce("pred_plans", F.array().cast("array<string>")))
    return (
        pred.withColumn("tp", F.size(F.array_intersect(p, t)).cast("int"))
        .withColumn("fp", F.size(F.array_except(p, t)).cast("int"))
        .withColumn("fn", F.size(F.array_except(t, p)).cast("int"))
    )


def exact_match_accuracy(pred: DataFrame) -> DataFrame:
    """Share of rows whose predicted plan set equals the true set."""
    s = compare_sets(pred)
    return s.agg(F.avg(((F.col("fp") + F.col("fn")) == 0).cast("double")).alias("exact_match"))


def elementwise_accuracy(pred: DataFrame, n_labels: int) -> DataFrame:
    """1 - (sum of fp + fn) / (rows * n_labels)."""
    s = compare_sets(pred)
    return s.agg(
        (F.lit(1.0) - F.try_divide(F.sum(F.col("fp") + F.col("fn")).cast("double"), F.count(F.lit(1)) * F.lit(n_labels))).alias(
            "element_accuracy"
        )
    )


def _row_f1():
    return F.coalesce(
        F.try_divide(2.0 * F.col("tp"), 2.0 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(1.0)
    )


def sample_f1(pred: DataFrame) -> DataFrame:
    """Mean per-row set F1; two empty sets score 1."""
    return compare_sets(pred).agg(F.avg(_row_f1()).alias("sample_f1"))


def evaluate_recommendations(pred: DataFrame) -> DataFrame:
    """records scored, and mean set F1 between recommended and true plans."""
    return compare_sets(pred).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"), F.avg(_row_f1()).alias("recommendation_f1")
    )


def top_k_accuracy_from_ranks(ranked: DataFrame, k: int) -> DataFrame:
    """``ranked`` has one row per scored row with ``true_rank`` (1-based, null if absent)."""
    return ranked.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("true_rank") <= k).cast("bigint").alias("hits"),
    ).withColumn("top_k_accuracy", F.try_divide(F.col("hits"), F.col("rows")).cast("double"))


def top_k_hits(pred: DataFrame, k: int) -> DataFrame:
    """Share of rows whose label is among ``topk`` (array<string>, best first) of the first k."""
    hit = F.array_contains(F.slice("topk", 1, k), F.col("label"))
    return pred.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_if(hit).cast("bigint").alias("hits")
    ).withColumn("top_k_accuracy", F.try_divide(F.col("hits"), F.col("rows")).cast("double"))
