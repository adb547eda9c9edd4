"""Saving fitted models with their metadata, and loading them back.

A saved model folder holds:
    features/   (position, name) of every input feature, in model order
    labels/     (position, name) of every class
    careplans/  (position, name) of every plan output, when the model has one
    stats/      (kind, column, first, second): min-max and z-score statistics
    lookup/     (PATHOLOGY, careplans) plan lookup, when the model has one
    params/     the model's weight arrays, one row per array
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_names(spark: SparkSession, names: list[str], path: str) -> None:
    spark.createDataFrame(list(enumerate(names)), "position int, name string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(path)


def load_names(spark: SparkSession, path: str) -> list[str]:
    return [r["name"] for r in spark.read.parquet(path).orderBy("position").collect()]


def save_stats(spark: SparkSession, rows: list[tuple], path: str) -> None:
    spark.createDataFrame(rows, "kind string, column string, first double, second double").coalesce(1).write.mode(
        "overwrite"
    ).parquet(path)


def load_stats(spark: SparkSession, path: str) -> list[tuple]:
    return [(r["kind"], r["column"], r["first"], r["second"]) for r in spark.read.parquet(path).collect()]


def save_params(spark: SparkSession, params: dict[str, np.ndarray], meta: dict, path: str) -> None:
    # Arrow takes the arrays as they are; millions of Python numbers would take many seconds.
    arrays = {k: v.astype(np.float64).ravel() for k, v in params.items()} | {"__meta__": np.zeros(1)}
    shapes = [list(params[k].shape) if k in params else [] for k in arrays]
    table = pa.table([list(arrays), pa.array(shapes, pa.list_(pa.int32())), pa.array(list(arrays.values()), pa.list_(pa.float64()))], ["name", "shape", "data"])
    df = spark.createDataFrame(table)
    df = df.withColumn("meta", F.when(F.col("name") == "__meta__", F.lit(json.dumps(meta))))
    df.coalesce(1).write.mode("overwrite").parquet(path)


def load_params(spark: SparkSession, path: str) -> tuple[dict[str, np.ndarray], dict]:
    params, meta = {}, {}
    table = spark.read.parquet(path).select("name", "shape", "data", "meta").toArrow()
    for name, shape, data, about in zip(*table.columns, strict=True):
        if name.as_py() == "__meta__":
            meta = json.loads(about.as_py())
        else:
            params[name.as_py()] = data.values.to_numpy(zero_copy_only=False).reshape(shape.as_py()).copy()
    return params, meta


def save_lookup(lookup: DataFrame, path: str) -> None:
    lookup.coalesce(1).write.mode("overwrite").parquet(path)


def read_saved_metadata(spark: SparkSession, model_dir: str) -> DataFrame:
    """(kind, position, name) of the saved features and labels of a model folder."""
    feats = spark.read.parquet(f"{model_dir}/features").select(F.lit("feature").alias("kind"), "position", "name")
    labels = spark.read.parquet(f"{model_dir}/labels").select(F.lit("label").alias("kind"), "position", "name")
    return feats.unionByName(labels)
