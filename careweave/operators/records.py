"""From raw rows to the linked record table.

A record is one (PATIENT, PATHOLOGY) pair with its first demographics, ages,
largest symptom count, the union of its symptom tokens and the care plans
linked to it.

Scale notes. One patient may hold a large share of all rows. Every grouping
here is a hash aggregate with a map-side partial step, so a hot patient's rows
are combined inside each input partition before the shuffle; the care-plan
sets per patient are bounded by the number of distinct plan descriptions.
The known-patient semi-join runs on the aggregated records (one row per pair)
rather than on raw rows, which is equivalent because the test depends on the
patient id only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.functions.parse import parse_symptoms, to_number
from careweave.functions.text import clean_id, clean_text, is_routine, strip_ws



def empty_list():
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def normalize_ids(df: DataFrame, col: str = "PATIENT", out: str | None = None) -> DataFrame:
    """Strip Unicode white space from both ends of an id column; null becomes 'nan'."""
    return df.withColumn(out or col, clean_id(col))


def known_patient_ids(patients: DataFrame) -> DataFrame:
    """Distinct cleaned patient ids (one row each, however often an Id repeats)."""
    return patients.select(clean_id("Id").alias("PATIENT")).distinct()


def keep_known_patients(df: DataFrame, patients: DataFrame, col: str = "PATIENT") -> DataFrame:
    """Rows of ``df`` whose cleaned id is a cleaned patients.Id (left semi-join).

    ``df[col]`` is cleaned in place. Catalyst/AQE choose a broadcast when the
    id list is small and split a skewed hot-patient partition otherwise.
    """
    cleaned = df.withColumn(col, clean_id(col))
    ids = known_patient_ids(patients).withColumnRenamed("PATIENT", col)
    return cleaned.join(ids, on=col, how="left_semi")


def orphan_rows(df: DataFrame, patients: DataFrame, table_name: str, col: str = "PATIENT") -> DataFrame:
    """Rows whose cleaned id is unknown, as (table_name, PATIENT, row) for quarantine."""
    cleaned = df.withColumn(col, clean_id(col))
    ids = known_patient_ids(patients).withColumnRenamed("PATIENT", col)
    dropped = cleaned.join(ids, on=col, how="left_anti")
    return dropped.select(
        F.lit(table_name).alias("table_name"),
        F.col(col).alias("PATIENT"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
    )


def clean_symptom_rows(symptoms: DataFrame) -> DataFrame:
    """Symptom rows with cleaned ids and pathology and parsed tokens."""
    # Strip the cell once; the parser refers to it many times.
    staged = symptoms.withColumn("SYMPTOMS", strip_ws("SYMPTOMS"))
    return staged.select(
        "row_id",
        clean_id("PATIENT").alias("PATIENT"),
        clean_text("PATHOLOGY", missing="").alias("PATHOLOGY"),
        "GENDER",
        "RACE",
        "ETHNICITY",
        "AGE_BEGIN",
        "AGE_END",
        to_number("NUM_SYMPTOMS").alias("NUM_SYMPTOMS"),
        parse_symptoms("SYMPTOMS", stripped=True).alias("tokens"),
    )


def clean_careplan_rows(careplans: DataFrame) -> DataFrame:
    """Care-plan rows with cleaned id, description ('nan' if missing) and reason ('' if missing)."""
    return careplans.select(
        clean_id("PATIENT").alias("PATIENT"),
        clean_text("DESCRIPTION", missing="nan").alias("DESCRIPTION"),
        clean_text("REASONDESCRIPTION", missing="").alias("REASON"),
    )


def _first_non_null(c: str):
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("row_id")))


def build_records(clean_rows: DataFrame) -> DataFrame:
    """One record per (PATIENT, PATHOLOGY) of cleaned symptom rows.

    Demographics and ages: the first non-null raw value in row_id order (ages
    are parsed after that choice, so a bad first value becomes 0). NUM_SYMPTOMS:
    the largest parseable value, 0 if none. SYMPTOM_LIST: sorted distinct union
    of the rows' tokens. Repeated rows change nothing.
    """
    exploded = clean_rows.select(
        "row_id",
        "PATIENT",
        "PATHOLOGY",
        "GENDER",
        "RACE",
        "ETHNICITY",
        "AGE_BEGIN",
        "AGE_END",
        "NUM_SYMPTOMS",
        F.explode_outer("tokens").alias("token"),
    )
    grouped = exploded.groupBy("PATIENT", "PATHOLOGY").agg(
        _first_non_null("GENDER").alias("GENDER"),
        _first_non_null("RACE").alias("RACE"),
        _first_non_null("ETHNICITY").alias("ETHNICITY"),
        _first_non_null("AGE_BEGIN").alias("AGE_BEGIN_RAW"),
        _first_non_null("AGE_END").alias("AGE_END_RAW"),
        F.max("NUM_SYMPTOMS").alias("NUM_SYMPTOMS_MAX"),
        F.collect_set("token").alias("tokens"),
    )
    return grouped.select(
        "PATIENT",
        "PATHOLOGY",
        "GENDER",
        "RACE",
        "ETHNICITY",
        F.coalesce(to_number("AGE_BEGIN_RAW"), F.lit(0.0)).alias("AGE_BEGIN"),
        F.coalesce(to_number("AGE_END_RAW"), F.lit(0.0)).alias("AGE_END"),
        F.coalesce(F.col("NUM_SYMPTOMS_MAX"), F.lit(0.0)).alias("NUM_SYMPTOMS"),
        F.array_sort("tokens").alias("SYMPTOM_LIST"),
    )


def careplan_sets(clean_plans: DataFrame) -> DataFrame:
    """Per patient: plans by non-empty reason (map reason -> sorted plans) and all plans sorted.

    Two small aggregates: (patient, reason) sets first, then per patient. Each
    set holds at most the number of distinct plan descriptions.
    """
    by_reason = clean_plans.groupBy("PATIENT", "REASON").agg(F.collect_set("DESCRIPTION").alias("plans"))
    return by_reason.groupBy("PATIENT").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("REASON") != "", F.struct("REASON", F.array_sort("plans"))))
        ).alias("by_reason"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("plans")))).alias("all_plans"),
    )


def _exact(records_with_sets: DataFrame):
    hit = F.try_element_at(F.col("by_reason"), F.col("PATHOLOGY"))
    return F.when(F.col("PATHOLOGY") != "", F.coalesce(hit, empty_list())).otherwise(empty_list())


def link_careplans_exact(records: DataFrame, plan_sets: DataFrame) -> DataFrame:
    """Records with ``exact_careplans``: the patient's plans whose reason equals PATHOLOGY."""
    joined = records.join(plan_sets, on="PATIENT", how="left")
    return joined.withColumn("exact_careplans", _exact(joined)).drop("by_reason", "all_plans")


def link_careplans(records: DataFrame, plan_sets: DataFrame) -> DataFrame:
    """Records with CAREPLAN_LIST, NUM_CAREPLANS and ``linked_by``.

    The exact plans if there are any; otherwise, for a routine visit, all of the
    patient's plans; otherwise []. ``linked_by`` is 'exact', 'routine' or 'none'.
    """
    joined = records.join(plan_sets, on="PATIENT", how="left")
    exact = _exact(joined)
    routine = is_routine("PATHOLOGY") & (F.col("PATHOLOGY") != "")
    all_plans = F.coalesce(F.col("all_plans"), empty_list())
    plans = F.when(F.size(exact) > 0, exact).when(routine, all_plans).otherwise(empty_list())
    linked_by = (
        F.when(F.size(exact) > 0, F.lit("exact"))
        .when(routine & (F.size(all_plans) > 0), F.lit("routine"))
        .otherwise(F.lit("none"))
    )
    return (
        joined.withColumn("CAREPLAN_LIST", plans)
        .withColumn("linked_by", linked_by)
        .withColumn("NUM_CAREPLANS", F.size("CAREPLAN_LIST").cast("int"))
        .drop("by_reason", "all_plans")
    )


def keep_complete_records(linked: DataFrame) -> DataFrame:
    """Records with at least one symptom and at least one care plan, with list sizes."""
    return (
        linked.filter((F.size("SYMPTOM_LIST") > 0) & (F.size("CAREPLAN_LIST") > 0))
        .withColumn("NUM_SYMPTOMS_COMPUTED", F.size("SYMPTOM_LIST").cast("int"))
        .withColumn("NUM_CAREPLANS", F.size("CAREPLAN_LIST").cast("int"))
    )


RECORD_COLUMNS = [
    "PATIENT",
    "PATHOLOGY",
    "GENDER",
    "RACE",
    "ETHNICITY",
    "AGE_BEGIN",
    "AGE_END",
    "NUM_SYMPTOMS",
    "SYMPTOM_LIST",
    "CAREPLAN_LIST",
    "NUM_CAREPLANS",
    "NUM_SYMPTOMS_COMPUTED",
]


class Preparation:
    """The intermediate tables of one preparation run (all lazy DataFrames)."""

    def __init__(self, patients: DataFrame, symptoms: DataFrame, careplans: DataFrame):
        self.patients = patients
        self.symptom_rows = clean_symptom_rows(symptoms)
        self.plan_rows = clean_careplan_rows(careplans)
        ids = known_patient_ids(patients)
        # Aggregate first, then drop unknown patients: equivalent to filtering
        # rows, and the semi-join sees one row per pair instead of raw rows.
        self.records = build_records(self.symptom_rows).join(ids, "PATIENT", "left_semi")
        # Records hold known patients only, so the left join below never picks
        # up an unknown patient's plans; no second semi-join is needed.
        self.plan_sets = careplan_sets(self.plan_rows)
        self.linked = link_careplans(self.records, self.plan_sets)
        self.complete = keep_complete_records(self.linked).select(*RECORD_COLUMNS)

    def cache(self) -> "Preparation":
        """Keep the linked records in memory for jobs that take several actions on them."""
        self.linked = self.linked.persist()
        self.complete = keep_complete_records(self.linked).select(*RECORD_COLUMNS)
        return self

    def release(self) -> None:
        self.linked.unpersist()


def prepare_records(patients: DataFrame, symptoms: DataFrame, careplans: DataFrame) -> DataFrame:
    """The complete record table: cleaned, linked, filtered (see :class:`Preparation`)."""
    return Preparation(patients, symptoms, careplans).complete


def drop_missing_label(rows: DataFrame, label: str = "PATHOLOGY") -> DataFrame:
    """Rows with a label: not null, empty, or a spelling that reads as missing when a saved table is loaded."""
    return rows.where(F.col(label).isNotNull() & ~F.col(label).isin("", "n/a", "nan", "null"))
