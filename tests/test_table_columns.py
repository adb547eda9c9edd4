"""Column names, alignment with a saved model, missing labels and the preview."""

from careweave.operators.features import align_features, normalize_column_names
from careweave.operators.records import drop_missing_label
from careweave.plans import encoding, preparation
from careweave.plans.common import load_preparation


def test_normalized_names_show_collisions():
    found = normalize_column_names(["GENDER_F", "\u00a0gender_f ", "Two Words"])
    assert found == [("GENDER_F", "gender_f", True), ("\u00a0gender_f ", "gender_f", True), ("Two Words", "two words", False)]


def test_alignment_keeps_saved_order():
    assert align_features(["b", "x", "a"], {"a", "b", "new"}) == [("b", 0, True, 0), ("x", 1, False, None), ("a", 2, True, 1)]


def test_alignment_with_requests(spark, small_dir):
    rows = encoding.align_features(spark, small_dir).orderBy("saved_position").collect()
    assert [r.saved_position for r in rows] == list(range(len(rows)))
    assert [r.new_position for r in rows if r.kept] == list(range(sum(r.kept for r in rows)))
    kept = {r.column_name: r.kept for r in rows}
    assert kept["AGE_BEGIN"] and not kept["NUM_SYMPTOMS_COMPUTED"] and any(k.startswith("SYMPTOM__") and v for k, v in kept.items())


def test_missing_labels_go(spark):
    rows = spark.createDataFrame([("a",), ("",), (None,), ("nan",), ("null",), ("n/a",), ("NaN",)], "PATHOLOGY string")
    assert {r.PATHOLOGY for r in drop_missing_label(rows).collect()} == {"a", "NaN"}


def test_preview_is_the_head_of_the_sorted_records(spark, small_dir):
    keys = sorted((r.PATIENT, r.PATHOLOGY) for r in load_preparation(spark, small_dir).complete.select("PATIENT", "PATHOLOGY").collect())
    assert [(r.PATIENT, r.PATHOLOGY) for r in preparation.preview(spark, small_dir, 7).collect()] == keys[:7]
