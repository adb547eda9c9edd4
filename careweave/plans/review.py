"""Reviews of care: plans that patients lack, and links that the reason text misses.

Each job takes (spark, data_dir) and returns a DataFrame; the ``*_SQL``
constants restate the results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.functions.text import clean_id, clean_text
from careweave.operators import recommend, sampling
from careweave.operators.records import empty_list
from careweave.plans.common import checkpointed_records, load_preparation
from careweave.plans.recommendation import LOOKUP_CTE
from careweave.plans.sqltext import PREPARATION_CTES
from careweave.plans.sqltext import clean_id as sql_clean_id
from careweave.plans.sqltext import clean_text as sql_clean_text
from careweave.sources.raw import read_table


def care_gaps(records: DataFrame, plan_sets: DataFrame, prevalence: DataFrame, threshold: float = 0.30) -> DataFrame:
    """Per record, the usual plans of its pathology that the patient never had.

    Usual are plans with at least ``threshold`` prevalence. Each pathology's
    few plans travel as one list, so records are not multiplied before the
    patient's own plans are taken out.
    """
    usual = prevalence.where((F.col("prevalence") >= threshold) & (F.col("careplan") != "nan"))
    usual = usual.groupBy("PATHOLOGY").agg(F.collect_list(F.struct("careplan", "prevalence")).alias("usual"))
    had = F.coalesce("all_plans", empty_list())
    rows = records.where("PATHOLOGY <> ''").select("PATIENT", "PATHOLOGY").join(usual, "PATHOLOGY")
    rows = rows.join(plan_sets.select("PATIENT", "all_plans"), "PATIENT", "left")
    gaps = F.filter("usual", lambda u: ~F.array_contains(had, u["careplan"]))
    return rows.select("PATIENT", "PATHOLOGY", F.explode(gaps).alias("gap")).select("PATIENT", "PATHOLOGY", "gap.careplan", "gap.prevalence")


def find_care_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Care plans usual for a patient's pathology that the patient never had, for follow-up."""
    prep = load_preparation(spark, data_dir)
    classes = sampling.drop_rare_classes(checkpointed_records(spark, data_dir), min_count=2)
    return care_gaps(prep.records, prep.plan_sets, recommend.careplan_prevalence(classes))


FIND_CARE_GAPS_SQL = PREPARATION_CTES + LOOKUP_CTE + """
SELECT r.PATIENT, r.PATHOLOGY, p.careplan, p.prevalence
FROM rec r JOIN prev p ON p.PATHOLOGY = r.PATHOLOGY AND p.prevalence >= 0.30 AND p.careplan <> 'nan'
WHERE r.PATHOLOGY <> '' AND NOT EXISTS (SELECT 1 FROM pkept k WHERE k.PATIENT = r.PATIENT AND k.DESCRIPTION = p.careplan)"""


def compare_links(records: DataFrame, careplans: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per pathology, pairs of record and plan linked by reason text, by diagnosis code, or both.

    Plans and conditions are made distinct before they meet, so a patient with
    many rows brings at most one row for each code and description.
    """
    plans = careplans.select(
        clean_id("PATIENT").alias("PATIENT"), "REASONCODE", clean_text("DESCRIPTION", "nan").alias("plan"), clean_text("REASONDESCRIPTION").alias("reason")
    ).distinct()
    known = conditions.select(clean_id("PATIENT").alias("PATIENT"), F.col("CODE").alias("REASONCODE"), clean_text("DESCRIPTION").alias("PATHOLOGY")).distinct()
    by_text = plans.select("PATIENT", F.col("reason").alias("PATHOLOGY"), "plan", F.lit(True).alias("text"), F.lit(False).alias("code"))
    by_code = plans.join(known, ["PATIENT", "REASONCODE"]).select("PATIENT", "PATHOLOGY", "plan", F.lit(False).alias("text"), F.lit(True).alias("code"))
    links = by_text.union(by_code).where("PATHOLOGY <> ''").groupBy("PATIENT", "PATHOLOGY", "plan").agg(F.max("text").alias("text"), F.max("code").alias("code"))
    per_record = links.groupBy("PATIENT", "PATHOLOGY").agg(
        F.expr("count_if(text and code)").alias("linked_both"),
        F.expr("count_if(text and not code)").alias("text_only"),
        F.expr("count_if(code and not text)").alias("code_only"),
    )
    counts = ("linked_both", "text_only", "code_only")
    rows = records.where("PATHOLOGY <> ''").select("PATIENT", "PATHOLOGY").join(per_record, ["PATIENT", "PATHOLOGY"], "left")
    return rows.groupBy("PATHOLOGY").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.expr("count_if(linked_both + text_only = 0 and code_only > 0)").alias("records_gained"),
    )


def audit_careplan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many care plans the reason text fails to link although diagnosis codes do, and the reverse."""
    records = load_preparation(spark, data_dir).records
    return compare_links(records, read_table(spark, data_dir, "careplans"), read_table(spark, data_dir, "conditions"))


AUDIT_CAREPLAN_LINKS_SQL = PREPARATION_CTES + f"""
, named AS (SELECT PATIENT, PATHOLOGY FROM rec WHERE PATHOLOGY <> '')
, by_text AS (SELECT DISTINCT n.PATIENT, n.PATHOLOGY, k.DESCRIPTION AS plan FROM named n JOIN pkept k ON k.PATIENT = n.PATIENT AND k.REASON = n.PATHOLOGY)
, by_code AS (
  SELECT DISTINCT n.PATIENT, n.PATHOLOGY, {sql_clean_text('p.DESCRIPTION', 'nan')} AS plan
  FROM named n JOIN conditions c ON {sql_clean_id('c.PATIENT')} = n.PATIENT AND {sql_clean_text('c.DESCRIPTION', '')} = n.PATHOLOGY
               JOIN careplans p ON {sql_clean_id('p.PATIENT')} = n.PATIENT AND p.REASONCODE = c.CODE
)
, pairs AS (
  SELECT coalesce(t.PATIENT, c.PATIENT) AS PATIENT, coalesce(t.PATHOLOGY, c.PATHOLOGY) AS PATHOLOGY, t.plan IS NOT NULL AS t, c.plan IS NOT NULL AS c
  FROM by_text t FULL JOIN by_code c ON c.PATIENT = t.PATIENT AND c.PATHOLOGY = t.PATHOLOGY AND c.plan = t.plan
)
, per AS (
  SELECT n.PATIENT, n.PATHOLOGY, count(*) FILTER (WHERE t AND c) AS b, count(*) FILTER (WHERE t AND NOT c) AS t, count(*) FILTER (WHERE c AND NOT t) AS c
  FROM named n LEFT JOIN pairs p ON p.PATIENT = n.PATIENT AND p.PATHOLOGY = n.PATHOLOGY GROUP BY ALL
)
SELECT PATHOLOGY, count(*)::BIGINT AS records, sum(b)::BIGINT AS linked_both, sum(t)::BIGINT AS text_only, sum(c)::BIGINT AS code_only,
       count(*) FILTER (WHERE b + t = 0 AND c > 0)::BIGINT AS records_gained
FROM per GROUP BY PATHOLOGY"""
