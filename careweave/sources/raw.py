"""Loading the raw clinical extracts with declared schemas.

Every table is read with a declared schema (never inferred), string cells that
spell a missing value become null, and the symptoms table keeps its file order
in ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careweave.functions.text import null_spellings

PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("BIRTHDATE", T.DateType()),
        T.StructField("GENDER", T.StringType()),
        T.StructField("RACE", T.StringType()),
        T.StructField("ETHNICITY", T.StringType()),
    ]
)

SYMPTOMS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("PATIENT", T.StringType()),
        T.StructField("GENDER", T.StringType()),
        T.StructField("RACE", T.StringType()),
        T.StructField("ETHNICITY", T.StringType()),
        T.StructField("AGE_BEGIN", T.StringType()),
        T.StructField("AGE_END", T.StringType()),
        T.StructField("PATHOLOGY", T.StringType()),
        T.StructField("NUM_SYMPTOMS", T.StringType()),
        T.StructField("SYMPTOMS", T.StringType()),
    ]
)

CAREPLANS_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("START", T.TimestampType()),
        T.StructField("STOP", T.TimestampType()),
        T.StructField("PATIENT", T.StringType()),
        T.StructField("ENCOUNTER", T.StringType()),
        T.StructField("CODE", T.LongType()),
        T.StructField("DESCRIPTION", T.StringType()),
        T.StructField("REASONCODE", T.LongType()),
        T.StructField("REASONDESCRIPTION", T.StringType()),
    ]
)

CONDITIONS_SCHEMA = T.StructType(
    [
        T.StructField("PATIENT", T.StringType()),
        T.StructField("START", T.TimestampType()),
        T.StructField("STOP", T.TimestampType()),
        T.StructField("ENCOUNTER", T.StringType()),
        T.StructField("CODE", T.LongType()),
        T.StructField("DESCRIPTION", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symptoms", T.ArrayType(T.StringType())),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("age_begin", T.DoubleType()),
        T.StructField("age_end", T.DoubleType()),
        T.StructField("num_symptoms", T.DoubleType()),
    ]
)

SCHEMAS = {
    "patients": PATIENTS_SCHEMA,
    "symptoms": SYMPTOMS_SCHEMA,
    "careplans": CAREPLANS_SCHEMA,
    "conditions": CONDITIONS_SCHEMA,
    "scoring_requests": REQUESTS_SCHEMA,
}

RAW_TABLES = ("patients", "symptoms", "careplans", "conditions")


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def read_raw_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema and null out missing spellings.

    Parquet and headered CSV are accepted. CSV is read by header with every
    column as text, then cast; ``escape='"'`` reads doubled quotes correctly.
    A CSV symptoms file without ``row_id`` gets one from the scan position.
    """
    schema = SCHEMAS[table]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        raw = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
        if table == "symptoms" and "row_id" not in raw.columns:
            raw = raw.withColumn("row_id", F.monotonically_increasing_id())
        df = raw.select(
            *[
                (F.col(f.name) if f.name in raw.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
                if not isinstance(f.dataType, T.StringType)
                else (F.col(f.name) if f.name in raw.columns else F.lit(None).cast("string")).alias(f.name)
                for f in schema.fields
            ]
        )
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return df.select(
        *[
            null_spellings(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A file written as one row group is read by one task, which would leave the
    CPU-heavy cleaning and parsing that follows on a single core. Large inputs
    already arrive in many splits and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<data_dir>/<table>.<fmt>`` with the declared schema."""
    if table == "scoring_requests":
        return spread(spark.read.schema(REQUESTS_SCHEMA).parquet(table_path(data_dir, table, fmt)))
    return spread(read_raw_table(spark, table_path(data_dir, table, fmt), table, fmt))


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four raw tables, by name."""
    return {t: read_table(spark, data_dir, t, fmt) for t in RAW_TABLES}


def rows_loaded(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with the number of rows loaded (one job for all tables)."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
