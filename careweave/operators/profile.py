"""Profiling of the raw and record tables: counts, top lists, quality checks.

All reports are aggregates; none pulls row-level data to the driver. Counts
per patient are combined map-side first, so a patient holding a large share of
the rows does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careweave.functions.parse import parse_symptoms
from careweave.functions.text import clean_id, clean_text
from careweave.operators.records import known_patient_ids
from careweave.operators.util import union_all


def value_counts(df: DataFrame, col: str = "PATHOLOGY", name: str = "records") -> DataFrame:
    """Rows per distinct value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def _ranked_top(counts: DataFrame, key: str, count_col: str, total: int, k: int) -> DataFrame:
    top = counts.orderBy(F.desc(count_col), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(count_col), F.asc(key))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        key,
        count_col,
        (F.col(count_col) * F.lit(100.0) / F.lit(float(total) if total else float("nan"))).alias("percent"),
    )


def top_careplans(records: DataFrame, k: int = 10) -> DataFrame:
    """The k plans held by most records, with count and percent of records."""
    total = records.count()
    counts = (
        records.select(F.explode(F.array_distinct("CAREPLAN_LIST")).alias("careplan"))
        .groupBy("careplan")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return _ranked_top(counts, "careplan", "records", total, k)


def top_pathologies(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent pathologies, with count and percent of records."""
    total = records.count()
    return _ranked_top(value_counts(records, "PATHOLOGY"), "PATHOLOGY", "records", total, k)


def rows_per_known_status(df: DataFrame, patients: DataFrame, col: str = "PATIENT") -> DataFrame:
    """Rows of ``df`` counted per cleaned id, with a flag for ids that are known patients.

    Counting per id first keeps the join to the patient list at one row per id.
    """
    per_id = df.select(clean_id(col).alias("PATIENT")).groupBy("PATIENT").agg(F.count(F.lit(1)).alias("n"))
    known = known_patient_ids(patients).withColumn("known", F.lit(True))
    return per_id.join(known, "PATIENT", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def orphan_report(children: dict[str, DataFrame], patients: DataFrame) -> DataFrame:
    """Per child table: rows loaded, kept, dropped and distinct dropped ids."""
    parts = []
    for name, df in children.items():
        s = rows_per_known_status(df, patients)
        parts.append(
            s.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_loaded"),
                F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_kept"),
                F.coalesce(F.sum(F.when(~F.col("known"), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_dropped"),
                F.count(F.when(~F.col("known"), F.lit(1))).cast("bigint").alias("distinct_ids_dropped"),
            )
        )
    return union_all(parts)


def condition_counts(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Kept condition rows per cleaned patient: row count and distinct codes."""
    per_patient = (
        conditions.select(clean_id("PATIENT").alias("PATIENT"), "CODE")
        .groupBy("PATIENT")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("CODE").alias("codes"))
    )
    return per_patient.join(known_patient_ids(patients), "PATIENT", "left_semi")


def quality_report(records: DataFrame) -> DataFrame:
    """Shape, distinct patients, null cells and repeated keys of a record table."""
    nulls = sum((F.col(c).isNull().cast("bigint") for c in records.columns), F.lit(0).cast("bigint"))
    per_key = records.groupBy("PATIENT", "PATHOLOGY").agg(F.count(F.lit(1)).alias("n"), F.sum(nulls).alias("nulls"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
        F.lit(len(records.columns)).cast("int").alias("columns"),
        F.countDistinct("PATIENT").cast("bigint").alias("patients"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_keys"),
    )


def list_size_stats(linked: DataFrame) -> DataFrame:
    """Plan coverage and symptom counts of linked records (before the completeness filter)."""
    n_sym = F.size("SYMPTOM_LIST")
    return linked.agg(
        F.count_if(F.col("NUM_CAREPLANS") == 0).cast("bigint").alias("no_plan"),
        F.count_if(F.col("NUM_CAREPLANS") > 0).cast("bigint").alias("with_plan"),
        F.avg("NUM_CAREPLANS").alias("mean_careplans"),
        F.avg(n_sym).alias("mean_symptoms"),
        F.max(n_sym).cast("int").alias("max_symptoms"),
    )


def dedupe_symptom_rows(symptoms: DataFrame) -> DataFrame:
    """One row per distinct content (all columns but row_id), keeping the smallest row_id."""
    content = [c for c in symptoms.columns if c != "row_id"]
    return symptoms.groupBy(*content).agg(
        F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies")
    ).select("row_id", "PATIENT", "PATHOLOGY", "SYMPTOMS", "copies")


def approx_patients_per_pathology(symptoms: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per cleaned pathology."""
    return (
        symptoms.select(clean_id("PATIENT").alias("PATIENT"), clean_text("PATHOLOGY", "").alias("PATHOLOGY"))
        .groupBy("PATHOLOGY")
        .agg(F.approx_count_distinct("PATIENT", rsd).cast("bigint").alias("patients"))
    )


def symptom_frequency(symptoms: DataFrame) -> DataFrame:
    """Rows that mention each symptom token, each row counted once per token."""
    tokens = symptoms.select(F.explode(F.array_distinct(parse_symptoms("SYMPTOMS"))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("rows"))
