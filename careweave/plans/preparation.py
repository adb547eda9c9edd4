"""Preparation jobs: load, clean, link, filter, profile, encode and write.

Each job takes (spark, data_dir) and returns a DataFrame. The ``*_SQL``
constants restate a job's result in plain SQL over the raw tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.functions.parse import parse_symptoms, to_number
from careweave.functions.text import clean_id
from careweave.operators import features as feat
from careweave.operators import profile, records, sampling
from careweave.operators.util import union_all
from careweave.plans.common import checkpointed_records, load_preparation
from careweave.plans.sqltext import PREPARATION_CTES, clean_id as sql_clean_id, nullsp, parse as sql_parse
from careweave.plans.sqltext import to_number as sql_to_number
from careweave.session import new_run_dir
from careweave.sources import datasets, persist
from careweave.sources.raw import read_raw_tables, read_table, rows_loaded


# ---------------------------------------------------------------- loading

def read_raw_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symptoms table as loaded: declared schema, missing spellings as null, file order kept."""
    return read_table(spark, data_dir, "symptoms")


READ_RAW_TABLES_SQL = f"""
SELECT row_id, {nullsp('PATIENT')} AS PATIENT, {nullsp('GENDER')} AS GENDER, {nullsp('RACE')} AS RACE,
       {nullsp('ETHNICITY')} AS ETHNICITY, {nullsp('AGE_BEGIN')} AS AGE_BEGIN, {nullsp('AGE_END')} AS AGE_END,
       {nullsp('PATHOLOGY')} AS PATHOLOGY, {nullsp('NUM_SYMPTOMS')} AS NUM_SYMPTOMS, {nullsp('SYMPTOMS')} AS SYMPTOMS
FROM symptoms"""


def rows_loaded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per raw table."""
    return rows_loaded(read_raw_tables(spark, data_dir))


ROWS_LOADED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t}" for t in ("patients", "symptoms", "careplans", "conditions")
)


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptom rows with PATIENT stripped of Unicode white space (case kept, null -> 'nan')."""
    return read_table(spark, data_dir, "symptoms").select("row_id", clean_id("PATIENT").alias("PATIENT_CLEAN"))


NORMALIZE_IDS_SQL = f"SELECT row_id, {sql_clean_id('PATIENT')} AS PATIENT_CLEAN FROM symptoms"


def keep_known_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptom rows of known patients; unknown rows of all three child tables go to quarantine.

    The quarantine table (table_name, PATIENT, row as JSON) is written to a
    fresh folder under the shared folder.
    """
    t = read_raw_tables(spark, data_dir)
    pats = t["patients"]
    quarantine = union_all([records.orphan_rows(t[n], pats, n) for n in ("symptoms", "careplans", "conditions")])
    quarantine.write.mode("errorifexists").parquet(new_run_dir(spark, "quarantine"))
    kept = records.keep_known_patients(t["symptoms"], pats)
    return kept.select("row_id", "PATIENT", "PATHOLOGY", "SYMPTOMS")


KEEP_KNOWN_PATIENTS_SQL = f"""
WITH pat AS (SELECT DISTINCT {sql_clean_id('Id')} AS PATIENT FROM patients)
SELECT row_id, {sql_clean_id('PATIENT')} AS PATIENT, {nullsp('PATHOLOGY')} AS PATHOLOGY, {nullsp('SYMPTOMS')} AS SYMPTOMS
FROM symptoms WHERE {sql_clean_id('PATIENT')} IN (SELECT PATIENT FROM pat)"""


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per child table: rows loaded, kept, dropped, and distinct unknown ids."""
    t = read_raw_tables(spark, data_dir)
    return profile.orphan_report({n: t[n] for n in ("symptoms", "careplans", "conditions")}, t["patients"])


ORPHAN_REPORT_SQL = "WITH pat AS (SELECT DISTINCT " + sql_clean_id("Id") + " AS PATIENT FROM patients)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, count(*)::BIGINT AS rows_loaded,
       count(*) FILTER (WHERE k)::BIGINT AS rows_kept, count(*) FILTER (WHERE NOT k)::BIGINT AS rows_dropped,
       count(DISTINCT CASE WHEN NOT k THEN id END)::BIGINT AS distinct_ids_dropped
FROM (SELECT {sql_clean_id('PATIENT')} AS id, {sql_clean_id('PATIENT')} IN (SELECT PATIENT FROM pat) AS k FROM {n})"""
    for n in ("symptoms", "careplans", "conditions")
)


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept condition rows per cleaned patient: rows and distinct codes."""
    t = read_raw_tables(spark, data_dir)
    return profile.condition_counts(t["conditions"], t["patients"])


CONDITION_COUNTS_SQL = f"""
WITH pat AS (SELECT DISTINCT {sql_clean_id('Id')} AS PATIENT FROM patients)
SELECT {sql_clean_id('PATIENT')} AS PATIENT, count(*)::BIGINT AS rows, count(DISTINCT CODE)::BIGINT AS codes
FROM conditions WHERE {sql_clean_id('PATIENT')} IN (SELECT PATIENT FROM pat) GROUP BY 1"""


def parse_symptoms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SYMPTOMS cell as a list of lower-case tokens."""
    return read_table(spark, data_dir, "symptoms").select("row_id", parse_symptoms("SYMPTOMS").alias("tokens"))


PARSE_SYMPTOMS_SQL = f"SELECT row_id, {sql_parse(nullsp('SYMPTOMS'))} AS tokens FROM symptoms"


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages and symptom count of each symptom row as numbers; bad or missing values are 0."""
    s = read_table(spark, data_dir, "symptoms")
    return s.select(
        "row_id",
        *[F.coalesce(to_number(c), F.lit(0.0)).alias(c.lower()) for c in ("AGE_BEGIN", "AGE_END", "NUM_SYMPTOMS")],
    )


COERCE_NUMERIC_SQL = "SELECT row_id, " + ", ".join(
    f"coalesce({sql_to_number(nullsp(c))}, 0.0) AS {c.lower()}" for c in ("AGE_BEGIN", "AGE_END", "NUM_SYMPTOMS")
) + " FROM symptoms"


def dedupe_symptom_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One symptom row per distinct content (text compared exactly), smallest row_id kept."""
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/symptoms.parquet")
    return profile.dedupe_symptom_rows(raw)


DEDUPE_SYMPTOM_ROWS_SQL = """
SELECT min(row_id) AS row_id, PATIENT, PATHOLOGY, SYMPTOMS, count(*)::BIGINT AS copies
FROM symptoms GROUP BY PATIENT, GENDER, RACE, ETHNICITY, AGE_BEGIN, AGE_END, PATHOLOGY, NUM_SYMPTOMS, SYMPTOMS"""


def approx_patients_per_pathology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per cleaned pathology (relative standard error 2%)."""
    return profile.approx_patients_per_pathology(read_table(spark, data_dir, "symptoms"))


def approx_symptom_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows mentioning each symptom token. The count is exact: partial counts make it as cheap as an estimate."""
    return profile.symptom_frequency(read_table(spark, data_dir, "symptoms"))


# ---------------------------------------------------------------- records

def build_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per (patient, pathology) of known patients' symptom rows."""
    prep = load_preparation(spark, data_dir)
    return prep.records


BUILD_RECORDS_SQL = PREPARATION_CTES + "\nSELECT PATIENT, PATHOLOGY, GENDER, RACE, ETHNICITY, AGE_BEGIN, AGE_END, NUM_SYMPTOMS, SYMPTOM_LIST FROM rec"


def link_careplans_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's plans whose reason names its pathology exactly."""
    prep = load_preparation(spark, data_dir)
    return records.link_careplans_exact(prep.records, prep.plan_sets).select("PATIENT", "PATHOLOGY", "exact_careplans")


LINK_CAREPLANS_EXACT_SQL = PREPARATION_CTES + """
SELECT r.PATIENT, r.PATHOLOGY, coalesce(e.plans, []::VARCHAR[]) AS exact_careplans
FROM rec r LEFT JOIN exact e ON e.PATIENT = r.PATIENT AND e.PATHOLOGY = r.PATHOLOGY"""


def link_careplans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's linked plans, with the routine-visit fallback, and how it was linked."""
    prep = load_preparation(spark, data_dir)
    return prep.linked.select("PATIENT", "PATHOLOGY", "CAREPLAN_LIST", "NUM_CAREPLANS", "linked_by")


LINK_CAREPLANS_SQL = PREPARATION_CTES + """
SELECT PATIENT, PATHOLOGY, CAREPLAN_LIST, CAST(len(CAREPLAN_LIST) AS INTEGER) AS NUM_CAREPLANS, linked_by FROM linked"""


def keep_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with at least one symptom and one care plan, with both lists and sizes."""
    prep = load_preparation(spark, data_dir)
    return prep.complete.select(
        "PATIENT", "PATHOLOGY", "SYMPTOM_LIST", "CAREPLAN_LIST", "NUM_SYMPTOMS_COMPUTED", "NUM_CAREPLANS"
    )


KEEP_COMPLETE_RECORDS_SQL = PREPARATION_CTES + """
SELECT PATIENT, PATHOLOGY, SYMPTOM_LIST, CAREPLAN_LIST, NUM_SYMPTOMS_COMPUTED, NUM_CAREPLANS FROM complete"""


def prepare_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation run.

    Reads the four raw tables with declared schemas, quarantines orphan rows,
    builds and links the records, keeps complete ones, and writes the record
    table, the wide feature table (flags, dummies, scaled numbers), the
    min-max statistics and the stage counts to a fresh folder. Returns the
    record table.
    """
    t = read_raw_tables(spark, data_dir)
    prep = records.Preparation(t["patients"], t["symptoms"], t["careplans"]).cache()
    complete = prep.complete.persist()
    design = feat.fit_clinical_design(complete)
    with feat.case_sensitive(spark):
        features = feat.feature_table(complete, design.vocab, design.dummies, design.stats)
    out = new_run_dir(spark, "prepare_records")
    datasets.write_datasets(complete, features, out)
    persist.save_stats(spark, design.stats.to_rows("min_max"), f"{out}/min_max")
    quarantine = union_all([records.orphan_rows(t[n], t["patients"], n) for n in ("symptoms", "careplans", "conditions")])
    quarantine.write.parquet(f"{out}/quarantine")
    stage_table(t, prep).write.parquet(f"{out}/stage_counts")
    complete.unpersist()
    prep.release()
    return spark.read.parquet(f"{out}/records")


PREPARE_RECORDS_SQL = PREPARATION_CTES + "\nSELECT * FROM complete"


# ---------------------------------------------------------------- reports

def stage_table(t: dict[str, DataFrame], prep: records.Preparation) -> DataFrame:
    loaded = [df.select(F.lit("loaded").alias("stage"), F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for n, df in t.items()]
    known = []
    for n in ("symptoms", "careplans", "conditions"):
        s = profile.rows_per_known_status(t[n], t["patients"])
        known.append(s.agg(F.lit("known_ids").alias("stage"), F.lit(n).alias("table_name"),
                           F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("rows")))
    rec = [
        prep.linked.select(F.lit("grouped").alias("stage"), F.lit("records").alias("table_name"), F.count(F.lit(1)).alias("rows")),
        prep.linked.where(F.col("NUM_CAREPLANS") > 0).select(F.lit("linked").alias("stage"), F.lit("records").alias("table_name"), F.count(F.lit(1)).alias("rows")),
        prep.complete.select(F.lit("complete").alias("stage"), F.lit("records").alias("table_name"), F.count(F.lit(1)).alias("rows")),
        sampling.drop_rare_classes(prep.complete, min_count=2).select(F.lit("trainable").alias("stage"), F.lit("records").alias("table_name"), F.count(F.lit(1)).alias("rows")),
    ]
    out = union_all(loaded + known + rec)
    return out.select("stage", "table_name", F.col("rows").cast("bigint").alias("rows"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each preparation stage, per table."""
    t = read_raw_tables(spark, data_dir)
    prep = records.Preparation(t["patients"], t["symptoms"], t["careplans"])
    return stage_table(t, prep)


STAGE_COUNTS_SQL = PREPARATION_CTES + """
, cls AS (SELECT PATHOLOGY FROM complete GROUP BY PATHOLOGY HAVING count(*) >= 2)
SELECT 'loaded' AS stage, 'patients' AS table_name, (SELECT count(*) FROM patients)::BIGINT AS rows
UNION ALL SELECT 'loaded', 'symptoms', (SELECT count(*) FROM symptoms)::BIGINT
UNION ALL SELECT 'loaded', 'careplans', (SELECT count(*) FROM careplans)::BIGINT
UNION ALL SELECT 'loaded', 'conditions', (SELECT count(*) FROM conditions)::BIGINT
UNION ALL SELECT 'known_ids', 'symptoms', (SELECT count(*) FROM kept)::BIGINT
UNION ALL SELECT 'known_ids', 'careplans', (SELECT count(*) FROM pkept)::BIGINT
UNION ALL SELECT 'known_ids', 'conditions', (SELECT count(*) FROM conditions WHERE """ + sql_clean_id("PATIENT") + """ IN (SELECT PATIENT FROM pat))::BIGINT
UNION ALL SELECT 'grouped', 'records', (SELECT count(*) FROM rec)::BIGINT
UNION ALL SELECT 'linked', 'records', (SELECT count(*) FROM linked WHERE len(CAREPLAN_LIST) > 0)::BIGINT
UNION ALL SELECT 'complete', 'records', (SELECT count(*) FROM complete)::BIGINT
UNION ALL SELECT 'trainable', 'records', (SELECT count(*) FROM complete WHERE PATHOLOGY IN (SELECT PATHOLOGY FROM cls))::BIGINT"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, columns, distinct patients, null cells and repeated keys of the record table."""
    prep = load_preparation(spark, data_dir)
    return profile.quality_report(prep.complete)


QUALITY_REPORT_SQL = PREPARATION_CTES + """
SELECT count(*)::BIGINT AS records, 12 AS columns, count(DISTINCT PATIENT)::BIGINT AS patients,
       sum((PATIENT IS NULL)::INT + (PATHOLOGY IS NULL)::INT + (GENDER IS NULL)::INT + (RACE IS NULL)::INT
           + (ETHNICITY IS NULL)::INT + (AGE_BEGIN IS NULL)::INT + (AGE_END IS NULL)::INT + (NUM_SYMPTOMS IS NULL)::INT
           + (SYMPTOM_LIST IS NULL)::INT + (CAREPLAN_LIST IS NULL)::INT + (NUM_CAREPLANS IS NULL)::INT
           + (NUM_SYMPTOMS_COMPUTED IS NULL)::INT)::BIGINT AS null_cells,
       (count(*) - count(DISTINCT (PATIENT, PATHOLOGY)))::BIGINT AS duplicate_keys
FROM complete"""


def list_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan coverage and symptom counts of the linked records before filtering."""
    prep = load_preparation(spark, data_dir)
    return profile.list_size_stats(prep.linked)


LIST_SIZE_STATS_SQL = PREPARATION_CTES + """
SELECT count(*) FILTER (WHERE len(CAREPLAN_LIST) = 0)::BIGINT AS no_plan,
       count(*) FILTER (WHERE len(CAREPLAN_LIST) > 0)::BIGINT AS with_plan,
       avg(len(CAREPLAN_LIST)) AS mean_careplans, avg(len(SYMPTOM_LIST)) AS mean_symptoms,
       max(len(SYMPTOM_LIST))::INTEGER AS max_symptoms
FROM linked"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts: raw rows, complete records, patients, pathologies, vocabulary sizes."""
    t = read_raw_tables(spark, data_dir)
    complete = checkpointed_records(spark, data_dir)
    vocab = feat.build_vocabulary(complete)
    parts = {
        "symptom_rows": t["symptoms"].select(F.count(F.lit(1)).alias("v")),
        "careplan_rows": t["careplans"].select(F.count(F.lit(1)).alias("v")),
        "records": complete.select(F.count(F.lit(1)).alias("v")),
        "patients": complete.select(F.countDistinct("PATIENT").alias("v")),
        "pathologies": complete.select(F.countDistinct("PATHOLOGY").alias("v")),
        "symptom_vocabulary": vocab.where(F.col("kind") == "symptom").select(F.count(F.lit(1)).alias("v")),
        "careplan_vocabulary": vocab.where(F.col("kind") == "careplan").select(F.count(F.lit(1)).alias("v")),
    }
    values = {k: int(v.first()["v"]) for k, v in parts.items()}
    return spark.createDataFrame([tuple(values.values())], ", ".join(f"{k} bigint" for k in values))


DATASET_SUMMARY_SQL = PREPARATION_CTES + """
SELECT (SELECT count(*) FROM symptoms)::BIGINT AS symptom_rows, (SELECT count(*) FROM careplans)::BIGINT AS careplan_rows,
       (SELECT count(*) FROM complete)::BIGINT AS records, (SELECT count(DISTINCT PATIENT) FROM complete)::BIGINT AS patients,
       (SELECT count(DISTINCT PATHOLOGY) FROM complete)::BIGINT AS pathologies,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(SYMPTOM_LIST) AS t FROM complete))::BIGINT AS symptom_vocabulary,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(CAREPLAN_LIST) AS t FROM complete))::BIGINT AS careplan_vocabulary"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records per pathology."""
    return profile.value_counts(load_preparation(spark, data_dir).complete, "PATHOLOGY")


VALUE_COUNTS_SQL = PREPARATION_CTES + "\nSELECT PATHOLOGY, count(*)::BIGINT AS records FROM complete GROUP BY PATHOLOGY"


def top_careplans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten plans held by most complete records, with percent of records."""
    return profile.top_careplans(load_preparation(spark, data_dir).complete, 10)


TOP_CAREPLANS_SQL = PREPARATION_CTES + """
, c AS (SELECT t AS careplan, count(*)::BIGINT AS records FROM (SELECT unnest(CAREPLAN_LIST) AS t FROM complete) GROUP BY t)
SELECT CAST(row_number() OVER (ORDER BY records DESC, careplan) AS INTEGER) AS rank, careplan, records,
       records * 100.0 / (SELECT count(*) FROM complete) AS percent
FROM c ORDER BY records DESC, careplan LIMIT 10"""


def top_pathologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent pathologies of the complete records, with percent."""
    return profile.top_pathologies(load_preparation(spark, data_dir).complete, 10)


TOP_PATHOLOGIES_SQL = PREPARATION_CTES + """
, c AS (SELECT PATHOLOGY, count(*)::BIGINT AS records FROM complete GROUP BY PATHOLOGY)
SELECT CAST(row_number() OVER (ORDER BY records DESC, PATHOLOGY) AS INTEGER) AS rank, PATHOLOGY, records,
       records * 100.0 / (SELECT count(*) FROM complete) AS percent
FROM c ORDER BY records DESC, PATHOLOGY LIMIT 10"""


def drop_missing_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that name their pathology, as a table for training."""
    return records.drop_missing_label(build_records(spark, data_dir)).select("PATIENT", "PATHOLOGY")


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` complete records by patient and pathology."""
    first = load_preparation(spark, data_dir).complete.orderBy("PATIENT", "PATHOLOGY").limit(n)
    return first.select("PATIENT", "PATHOLOGY", "NUM_SYMPTOMS_COMPUTED", "SYMPTOM_LIST", "NUM_CAREPLANS", "CAREPLAN_LIST")
