"""Writing and reading the record and feature tables.

Both are written as Parquet (lists stay arrays). A rerun into the same folder
replaces the tables rather than appending to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careweave.operators.features import case_sensitive, column_role


def write_datasets(records: DataFrame, features: DataFrame, out_dir: str) -> dict[str, str]:
    """Write ``records`` and ``features`` under ``out_dir``; returns their paths."""
    paths = {"records": f"{out_dir}/records", "features": f"{out_dir}/features"}
    records.write.mode("overwrite").parquet(paths["records"])
    with case_sensitive(features.sparkSession):
        features.write.mode("overwrite").parquet(paths["features"])
    return paths


def write_feature_csv(features: DataFrame, path: str) -> None:
    """CSV export of a feature table; list columns are written as JSON text."""
    out = features.select(
        *[F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f"`{f.name}`")
          for f in features.schema.fields]
    )
    out.write.mode("overwrite").options(header=True, escape='"').csv(path)


def read_feature_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reload a feature table whose columns are known only by name pattern.

    Flag and dummy columns come back as int (True/False text reads as 1/0),
    scaled numbers as double, lists as array<string>.
    """
    with case_sensitive(spark):
        return _typed_features(spark, path, fmt)


def _typed_features(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        df = spark.read.options(header=True, escape='"').csv(path)
    cols = []
    for f in df.schema.fields:
        role = column_role(f.name)
        c = F.col(f"`{f.name}`")
        if role in ("symptom", "careplan", "demographic"):
            if isinstance(f.dataType, T.StringType):
                low = F.lower(F.trim(c))
                c = F.when(low == "true", 1).when(low == "false", 0).otherwise(c.try_cast("int"))
            cols.append(c.cast("int").alias(f.name))
        elif role == "numeric":
            cols.append(c.cast("double").alias(f.name))
        elif role == "list" and isinstance(f.dataType, T.StringType):
            cols.append(F.from_json(c, "array<string>").alias(f.name))
        else:
            cols.append(c.alias(f.name))
    return df.select(*cols)


def feature_roles(df: DataFrame) -> list[tuple[str, str]]:
    """(column_name, role) for each column of a feature table."""
    return [(c, column_role(c)) for c in df.columns]
