"""Preparation on a hand-worked case, and every SQL restatement on the given tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from careweave.operators import features as feat
from careweave.operators.records import Preparation
from careweave.plans import encoding, preparation, recommendation, streams
from tests.conftest import duck_for
from tests.helpers import same_rows

SYMPTOMS = [
    (0, "p1 ", None, "white", "nonhispanic", "10", None, " Asthma", "2", "Cough:1;Wheezing:2"),
    (1, "p1", "F", "white", "nonhispanic", "12", "14", "asthma", "3", "['Cough:1', 'Fatigue:1']"),
    (2, "p1", "F", "white", "nonhispanic", "30", None, "Annual Check", "1", "Fatigue:1"),
    (3, "p2", "M", "asian", None, "50", "56", "ASTHMA", "2", "cough:1, wheezing:3"),
    (4, "p2", "M", "asian", None, "51", "51", "Fracture", "1", "pain:3"),
    (5, "p3", "F", "black", "hispanic", "20", "20", "Asthma", "0", None),
    (6, "p4", "M", "white", "hispanic", "40", "40", "Screening", "1", "fatigue:1"),
    (7, "p9", "M", "white", "hispanic", "9", "9", "Asthma", "1", "cough:1"),
]
PLANS = [("p1", "Inhaler", "Asthma"), ("p1", "inhaler", "asthma"), ("p1", "Diet", None),
         ("p2", "Inhaler", "Asthma"), ("p2", None, "Asthma"), ("p3", "Inhaler", "Asthma")]
SYM_SCHEMA = ("row_id bigint, PATIENT string, GENDER string, RACE string, ETHNICITY string, AGE_BEGIN string, "
              "AGE_END string, PATHOLOGY string, NUM_SYMPTOMS string, SYMPTOMS string")


@pytest.fixture(scope="module")
def worked(spark):
    patients = spark.createDataFrame([(" p1",), ("p2",), ("p3",), ("p4",)], "Id string")
    symptoms = spark.createDataFrame(SYMPTOMS, SYM_SCHEMA)
    plans = spark.createDataFrame(PLANS, "PATIENT string, DESCRIPTION string, REASONDESCRIPTION string")
    return Preparation(patients, symptoms, plans)


def test_worked_case_records(worked):
    rows = {(r.PATIENT, r.PATHOLOGY): r for r in worked.complete.collect()}
    assert set(rows) == {("p1", "annual check"), ("p1", "asthma"), ("p2", "asthma")}
    a = rows[("p1", "annual check")]
    assert (a.GENDER, a.AGE_BEGIN, a.AGE_END, a.NUM_SYMPTOMS) == ("F", 30.0, 0.0, 1.0)
    assert a.SYMPTOM_LIST == ["fatigue:1"] and a.CAREPLAN_LIST == ["diet", "inhaler"]
    b = rows[("p1", "asthma")]
    assert (b.GENDER, b.AGE_BEGIN, b.AGE_END, b.NUM_SYMPTOMS) == ("F", 10.0, 14.0, 3.0)
    assert b.SYMPTOM_LIST == ["cough:1", "fatigue:1", "wheezing:2"] and b.CAREPLAN_LIST == ["inhaler"]
    c = rows[("p2", "asthma")]
    assert c.ETHNICITY is None and c.CAREPLAN_LIST == ["inhaler", "nan"]


def test_worked_case_scaling_and_dummies(worked):
    recs = worked.complete
    scaled = {(r.PATIENT, r.PATHOLOGY): r for r in feat.apply_min_max(recs, feat.fit_min_max(recs)).collect()}
    assert scaled[("p1", "annual check")].AGE_BEGIN == pytest.approx(0.5)
    assert scaled[("p1", "asthma")].AGE_END == pytest.approx(0.25)
    assert scaled[("p2", "asthma")].NUM_SYMPTOMS == pytest.approx(0.5)
    dummies = feat.Dummies.from_records(recs)
    assert "GENDER_nan" in dummies.names()
    long = {(r.PATIENT, r.PATHOLOGY, r.dummy): r.value for r in feat.one_hot_long(recs, dummies).collect()}
    assert all(v == 0 for (p, q, d), v in long.items() if d == "GENDER_nan")
    assert long[("p2", "asthma", "ETHNICITY_nan")] == 1


def test_linking_reasons(worked):
    linked = {(r.PATIENT, r.PATHOLOGY): (r.CAREPLAN_LIST, r.linked_by) for r in worked.linked.collect()}
    assert linked[("p2", "fracture")] == ([], "none")
    assert linked[("p1", "annual check")] == (["diet", "inhaler"], "routine")
    assert linked[("p4", "screening")] == ([], "none")
    assert ("p9", "asthma") not in linked


SQL_JOBS = {
    "read_raw_tables": (preparation.read_raw_tables_job, preparation.READ_RAW_TABLES_SQL),
    "normalize_ids": (preparation.normalize_ids, preparation.NORMALIZE_IDS_SQL),
    "keep_known_patients": (preparation.keep_known_patients, preparation.KEEP_KNOWN_PATIENTS_SQL),
    "orphan_report": (preparation.orphan_report, preparation.ORPHAN_REPORT_SQL),
    "condition_counts": (preparation.condition_counts, preparation.CONDITION_COUNTS_SQL),
    "parse_symptoms": (preparation.parse_symptoms_job, preparation.PARSE_SYMPTOMS_SQL),
    "coerce_numeric": (preparation.coerce_numeric, preparation.COERCE_NUMERIC_SQL),
    "dedupe_symptom_rows": (preparation.dedupe_symptom_rows, preparation.DEDUPE_SYMPTOM_ROWS_SQL),
    "build_records": (preparation.build_records, preparation.BUILD_RECORDS_SQL),
    "link_careplans_exact": (preparation.link_careplans_exact, preparation.LINK_CAREPLANS_EXACT_SQL),
    "link_careplans": (preparation.link_careplans, preparation.LINK_CAREPLANS_SQL),
    "keep_complete_records": (preparation.keep_complete_records, preparation.KEEP_COMPLETE_RECORDS_SQL),
    "prepare_records": (preparation.prepare_records, preparation.PREPARE_RECORDS_SQL),
    "stage_counts": (preparation.stage_counts, preparation.STAGE_COUNTS_SQL),
    "quality_report": (preparation.quality_report, preparation.QUALITY_REPORT_SQL),
    "list_size_stats": (preparation.list_size_stats, preparation.LIST_SIZE_STATS_SQL),
    "dataset_summary": (preparation.dataset_summary, preparation.DATASET_SUMMARY_SQL),
    "value_counts": (preparation.value_counts, preparation.VALUE_COUNTS_SQL),
    "top_careplans": (preparation.top_careplans, preparation.TOP_CAREPLANS_SQL),
    "top_pathologies": (preparation.top_pathologies, preparation.TOP_PATHOLOGIES_SQL),
    "build_vocabulary": (encoding.build_vocabulary, encoding.BUILD_VOCABULARY_SQL),
    "multi_hot_symptoms": (encoding.multi_hot_symptoms, encoding.MULTI_HOT_SYMPTOMS_SQL),
    "one_hot_demographics": (encoding.one_hot_demographics, encoding.ONE_HOT_DEMOGRAPHICS_SQL),
    "min_max_scale": (encoding.min_max_scale, encoding.MIN_MAX_SCALE_SQL),
    "flags_to_names": (encoding.flags_to_names, encoding.FLAGS_TO_NAMES_SQL),
    "write_datasets": (encoding.write_datasets, encoding.WRITE_DATASETS_SQL),
    "attach_labels": (encoding.attach_labels, encoding.ATTACH_LABELS_SQL),
    "drop_rare_classes": (encoding.drop_rare_classes, encoding.DROP_RARE_CLASSES_SQL),
    "encode_labels": (encoding.encode_labels, encoding.ENCODE_LABELS_SQL),
    "stratified_split": (encoding.stratified_split, encoding.STRATIFIED_SPLIT_SQL),
    "stratified_folds": (encoding.stratified_folds, encoding.STRATIFIED_FOLDS_SQL),
    "primary_pathology": (recommendation.primary_pathology, recommendation.PRIMARY_PATHOLOGY_SQL),
    "careplan_cooccurrence": (recommendation.careplan_cooccurrence, recommendation.CAREPLAN_COOCCURRENCE_SQL),
    "rank_careplans": (recommendation.rank_careplans, recommendation.RANK_CAREPLANS_SQL),
    "recommend_by_frequency": (recommendation.recommend_by_frequency, recommendation.RECOMMEND_BY_FREQUENCY_SQL),
    "attach_primary_pathology": (recommendation.attach_primary_pathology, recommendation.ATTACH_PRIMARY_PATHOLOGY_SQL),
    "careplan_lookup": (recommendation.careplan_lookup, recommendation.CAREPLAN_LOOKUP_SQL),
    "lookup_coverage": (recommendation.lookup_coverage, recommendation.LOOKUP_COVERAGE_SQL),
    "build_request_features": (recommendation.build_request_features, recommendation.BUILD_REQUEST_FEATURES_SQL),
    "top_k_scores": (recommendation.top_k_scores, recommendation.TOP_K_SCORES_SQL),
    "softmax_scores": (recommendation.softmax_scores, recommendation.SOFTMAX_SCORES_SQL),
    "argmax_class": (recommendation.argmax_class, recommendation.ARGMAX_CLASS_SQL),
    "sigmoid_threshold": (recommendation.sigmoid_threshold, recommendation.SIGMOID_THRESHOLD_SQL),
    "careplan_upsert": (streams.careplan_upsert, streams.CAREPLAN_UPSERT_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_job_matches_sql(spark, small_dir, name):
    job, sql = SQL_JOBS[name]
    ok, got, exp = same_rows(job(spark, small_dir), duck_for(small_dir), sql)
    assert ok, (name, len(got), len(exp), set(got) ^ set(exp))


ODD_JOBS = ["prepare_records", "link_careplans", "build_records", "parse_symptoms", "coerce_numeric", "orphan_report",
            "careplan_cooccurrence", "careplan_lookup", "stratified_split", "top_k_scores",
            "dedupe_symptom_rows", "build_request_features"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = SQL_JOBS[name]
    ok, got, exp = same_rows(job(spark, odd_dir), duck_for(odd_dir), sql)
    assert ok, (name, len(got), len(exp), list(set(got) ^ set(exp))[:4])


def test_repeated_rows_change_nothing(spark, small_dir):
    from careweave.sources.raw import read_table

    t = {n: read_table(spark, small_dir, n) for n in ("patients", "symptoms", "careplans")}
    once = Preparation(t["patients"], t["symptoms"], t["careplans"]).complete
    doubled = Preparation(t["patients"].unionByName(t["patients"]), t["symptoms"].unionByName(t["symptoms"]),
                          t["careplans"].unionByName(t["careplans"])).complete
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, doubled.collect()))


def test_partitioning_does_not_change_records(spark, small_dir):
    from careweave.sources.raw import read_table

    t = {n: read_table(spark, small_dir, n) for n in ("patients", "symptoms", "careplans")}
    a = Preparation(t["patients"], t["symptoms"], t["careplans"]).complete
    b = Preparation(t["patients"].repartition(7), t["symptoms"].repartition(13), t["careplans"].repartition(3)).complete
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_symptom_frequency_counts_each_row_once(spark, small_dir):
    found = {r.token: r.rows for r in preparation.approx_symptom_frequency(spark, small_dir).collect()}
    tokens = Counter(t for r in preparation.parse_symptoms_job(spark, small_dir).collect() for t in set(r.tokens))
    assert found == tokens


def test_estimated_patients_are_near_the_exact_count(spark, small_dir):
    from careweave.functions.text import clean_id, clean_text
    from careweave.sources.raw import read_table

    rows = read_table(spark, small_dir, "symptoms").select(clean_id("PATIENT").alias("who"), clean_text("PATHOLOGY", "").alias("what"))
    exact = {r.what: r.n for r in rows.groupBy("what").agg(F.count_distinct("who").alias("n")).collect()}
    found = {r.PATHOLOGY: r.patients for r in preparation.approx_patients_per_pathology(spark, small_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - exact[k]) <= 0.06 * exact[k] for k in exact)


def test_feature_table_round_trip(spark, small_dir):
    roles = {r.column_name: r.role for r in encoding.read_feature_table(spark, small_dir).collect()}
    assert roles["SYMPTOM_LIST"] == "list" and roles["PATHOLOGY"] == "label"
    assert any(v == "symptom" for v in roles.values()) and any(v == "demographic" for v in roles.values())
    checks = dict((r.check, r.passed) for r in encoding.validate_training_table(spark, small_dir).collect())
    assert all(checks.values())
