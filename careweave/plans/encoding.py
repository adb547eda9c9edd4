"""Encoding and sampling jobs over the complete records.

Each job takes (spark, data_dir) and returns a DataFrame; ``*_SQL`` constants
restate results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.operators import features as feat
from careweave.operators import sampling
from careweave.plans.common import checkpointed_records, load_preparation
from careweave.plans.sqltext import PREPARATION_CTES
from careweave.session import new_run_dir
from careweave.sources import datasets, persist
from careweave.sources.raw import read_table


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete records for jobs that pass over them more than once (checkpointed)."""
    return checkpointed_records(spark, data_dir)


def trainable_split(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Complete records of classes with at least ``min_count`` records, with their split."""
    kept = sampling.drop_rare_classes(complete_records(spark, data_dir), min_count=min_count)
    return sampling.stratified_split(kept)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symptom tokens and plans of the complete records, positioned in sorted order."""
    return feat.build_vocabulary(load_preparation(spark, data_dir).complete)


VOCAB_CTE = """
, vocab AS (
  SELECT kind, token, CAST(row_number() OVER (PARTITION BY kind ORDER BY token) - 1 AS INTEGER) AS idx,
         CASE WHEN kind = 'symptom' THEN 'SYMPTOM__' ELSE 'CAREPLAN__' END || token AS feature
  FROM (SELECT DISTINCT 'symptom' AS kind, unnest(SYMPTOM_LIST) AS token FROM complete
        UNION SELECT DISTINCT 'careplan', unnest(CAREPLAN_LIST) FROM complete)
)"""

BUILD_VOCABULARY_SQL = PREPARATION_CTES + VOCAB_CTE + "\nSELECT kind, token, idx, feature FROM vocab"


def multi_hot_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the 0/1 symptom and plan flags: one row per record and present feature."""
    return feat.multi_hot_long(load_preparation(spark, data_dir).complete)


MULTI_HOT_SYMPTOMS_SQL = PREPARATION_CTES + """
SELECT PATIENT, PATHOLOGY, 'SYMPTOM__' || unnest(SYMPTOM_LIST) AS feature, 1 AS value FROM complete
UNION ALL SELECT PATIENT, PATHOLOGY, 'CAREPLAN__' || unnest(CAREPLAN_LIST), 1 FROM complete"""


def multi_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records with one 0/1 vector per kind, in vocabulary order."""
    recs = complete_records(spark, data_dir)
    return feat.multi_hot_vectors(recs, feat.Vocabulary.from_records(recs)).select(
        "PATIENT", "PATHOLOGY", "symptom_vector", "careplan_vector"
    )


def one_hot_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the demographic dummies, with a _nan dummy per attribute."""
    recs = complete_records(spark, data_dir)
    return feat.one_hot_long(recs, feat.Dummies.from_records(recs))


ONE_HOT_DEMOGRAPHICS_SQL = PREPARATION_CTES + """
, vals AS (
  SELECT DISTINCT 'GENDER' AS attr, GENDER AS v FROM complete WHERE GENDER IS NOT NULL
  UNION SELECT DISTINCT 'RACE', RACE FROM complete WHERE RACE IS NOT NULL
  UNION SELECT DISTINCT 'ETHNICITY', ETHNICITY FROM complete WHERE ETHNICITY IS NOT NULL
  UNION SELECT 'GENDER', NULL UNION SELECT 'RACE', NULL UNION SELECT 'ETHNICITY', NULL
)
SELECT c.PATIENT, c.PATHOLOGY, vals.attr || '_' || coalesce(vals.v, 'nan') AS dummy,
       CAST((CASE vals.attr WHEN 'GENDER' THEN c.GENDER WHEN 'RACE' THEN c.RACE ELSE c.ETHNICITY END)
            IS NOT DISTINCT FROM vals.v AS INTEGER) AS value
FROM complete c, vals"""


MIN_MAX_COLUMNS = ["AGE_BEGIN", "AGE_END", "NUM_SYMPTOMS", "NUM_SYMPTOMS_COMPUTED", "NUM_CAREPLANS"]


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five numeric columns of the complete records scaled to [0, 1]; statistics are saved."""
    recs = complete_records(spark, data_dir)
    stats = feat.fit_min_max(recs)
    persist.save_stats(spark, stats.to_rows("min_max"), new_run_dir(spark, "min_max_stats"))
    return feat.apply_min_max(recs, stats).select("PATIENT", "PATHOLOGY", *[F.col(c).cast("double") for c in MIN_MAX_COLUMNS])


MIN_MAX_SCALE_SQL = PREPARATION_CTES + "\nSELECT PATIENT, PATHOLOGY, " + ", ".join(
    f"CASE WHEN max({c}) OVER () > min({c}) OVER () THEN ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) ELSE 0.0 END AS {c}"
    for c in MIN_MAX_COLUMNS
) + " FROM complete"


def flags_to_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan flags of the wide feature table read back into plan lists (a round trip)."""
    recs = complete_records(spark, data_dir)
    design = feat.fit_clinical_design(recs)
    with feat.case_sensitive(spark):
        wide = feat.feature_table(recs, design.vocab, design.dummies, design.stats)
        return wide.select(
            "PATIENT", "PATHOLOGY", feat.flags_to_names(wide, wide.columns, feat.CAREPLAN_PREFIX).alias("careplans")
        )


FLAGS_TO_NAMES_SQL = PREPARATION_CTES + "\nSELECT PATIENT, PATHOLOGY, CAREPLAN_LIST AS careplans FROM complete"


def _write_prepared(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    recs = complete_records(spark, data_dir)
    design = feat.fit_clinical_design(recs)
    with feat.case_sensitive(spark):
        wide = feat.feature_table(recs, design.vocab, design.dummies, design.stats)
    out = new_run_dir(spark, "datasets")
    datasets.write_datasets(recs, wide, out)
    return out, recs


def write_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the record and feature tables, and returns the record table read back."""
    out, _ = _write_prepared(spark, data_dir)
    return spark.read.parquet(f"{out}/records").select("PATIENT", "PATHOLOGY", "SYMPTOM_LIST", "CAREPLAN_LIST")


WRITE_DATASETS_SQL = PREPARATION_CTES + "\nSELECT PATIENT, PATHOLOGY, SYMPTOM_LIST, CAREPLAN_LIST FROM complete"


def read_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the feature table, reloads it and reports each column's role."""
    out, _ = _write_prepared(spark, data_dir)
    with feat.case_sensitive(spark):
        wide = datasets.read_feature_table(spark, f"{out}/features")
        roles = datasets.feature_roles(wide)
    return spark.createDataFrame(roles, "column_name string, role string")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns each training preset takes from the feature table, and whether it is leaky."""
    recs = complete_records(spark, data_dir)
    design = feat.fit_clinical_design(recs)
    with feat.case_sensitive(spark):
        cols = feat.feature_table(recs, design.vocab, design.dummies, design.stats).columns
    rows = []
    for preset in feat.PRESETS:
        chosen = feat.select_features(cols, preset)
        leaky = feat.is_leaky(chosen)
        rows += [(preset, c, leaky) for c in chosen]
    return spark.createDataFrame(rows, "preset string, column_name string, leaky boolean")


def validate_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks run before any fit: label, rows, features, targets, enough classes."""
    recs = complete_records(spark, data_dir)
    design = feat.fit_clinical_design(recs)
    with feat.case_sensitive(spark):
        wide = feat.feature_table(recs, design.vocab, design.dummies, design.stats)
        checks = training_checks(wide)
    return spark.createDataFrame(checks, "check string, passed boolean")


def training_checks(wide: DataFrame, label: str = "PATHOLOGY", min_count: int = 2) -> list[tuple[str, bool]]:
    cols = wide.columns
    label_ok = label in cols
    has_rows = not wide.isEmpty()
    has_features = len(feat.select_features(cols, "clinical")) > 0
    has_targets = any(feat.column_role(c) == "careplan" for c in cols)
    classes = (
        wide.groupBy(label).count().where(F.col("count") >= min_count).limit(2).count() if label_ok else 0
    )
    return [
        ("label_present", label_ok),
        ("has_rows", has_rows),
        ("has_features", has_features),
        ("has_targets", has_targets),
        ("classes_after_filter", classes >= 2),
    ]


def require_trainable(wide: DataFrame, label: str = "PATHOLOGY", min_count: int = 2) -> None:
    """Raise before training when any check fails."""
    failed = [c for c, ok in training_checks(wide, label, min_count) if not ok]
    if failed:
        raise ValueError(f"feature table cannot be trained on: failed checks {failed}")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows paired with their record's label and plans by (PATIENT, PATHOLOGY)."""
    recs = complete_records(spark, data_dir)
    design = feat.fit_clinical_design(recs)
    with feat.case_sensitive(spark):
        wide = feat.feature_table(recs, design.vocab, design.dummies, design.stats)
        wide = wide.select("PATIENT", "PATHOLOGY", *[f"`{c}`" for c in feat.select_features(wide.columns, "clinical")])
    labels = recs.select("PATIENT", "PATHOLOGY", F.col("PATHOLOGY").alias("label"), F.col("CAREPLAN_LIST").alias("careplans"))
    return wide.join(labels, ["PATIENT", "PATHOLOGY"], "inner").select("PATIENT", "PATHOLOGY", "label", "careplans")


ATTACH_LABELS_SQL = PREPARATION_CTES + "\nSELECT PATIENT, PATHOLOGY, PATHOLOGY AS label, CAREPLAN_LIST AS careplans FROM complete"


def drop_rare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records whose pathology has at least 2 records, with the class size."""
    kept = sampling.drop_rare_classes(complete_records(spark, data_dir), min_count=2)
    return kept.select("PATIENT", "PATHOLOGY", F.col("class_size").cast("bigint"))


DROP_RARE_CLASSES_SQL = PREPARATION_CTES + """
SELECT PATIENT, PATHOLOGY, class_size FROM (
  SELECT PATIENT, PATHOLOGY, count(*) OVER (PARTITION BY PATHOLOGY) AS class_size FROM complete) WHERE class_size >= 2"""


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes (pathologies with at least 2 records) numbered alphabetically from 0."""
    kept = sampling.drop_rare_classes(complete_records(spark, data_dir), min_count=2)
    return sampling.encode_labels(kept)


CLASSES_CTE = """
, classes AS (
  SELECT PATHOLOGY, CAST(row_number() OVER (ORDER BY PATHOLOGY) - 1 AS INTEGER) AS label, count(*)::BIGINT AS records
  FROM complete GROUP BY PATHOLOGY HAVING count(*) >= 2
)"""

ENCODE_LABELS_SQL = PREPARATION_CTES + CLASSES_CTE + "\nSELECT PATHOLOGY, label, records FROM classes"

# Training/test membership: per class, floor quotas plus largest remainders;
# rows ordered by md5('42|PATIENT|PATHOLOGY').
SPLIT_CTE = CLASSES_CTE + """
, tot AS (SELECT sum(records) AS n, sum(records) - CAST(ceil(sum(records) * 0.2 - 1e-9) AS BIGINT) AS n_train FROM classes)
, q0 AS (
  SELECT c.PATHOLOGY, c.records, (c.records * t.n_train) // t.n AS base, (c.records * t.n_train) % t.n AS rem,
         t.n_train - sum((c.records * t.n_train) // t.n) OVER () AS leftover
  FROM classes c, tot t
)
, quota AS (
  SELECT PATHOLOGY, base + CASE WHEN rem > 0 AND row_number() OVER (ORDER BY rem DESC, PATHOLOGY) <= leftover THEN 1 ELSE 0 END AS train_quota
  FROM q0
)
, split AS (
  SELECT c.PATIENT, c.PATHOLOGY,
         CASE WHEN row_number() OVER (PARTITION BY c.PATHOLOGY ORDER BY md5('42|' || c.PATIENT || '|' || c.PATHOLOGY), c.PATIENT)
                   <= q.train_quota THEN 'train' ELSE 'test' END AS split
  FROM complete c JOIN quota q ON q.PATHOLOGY = c.PATHOLOGY
)"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of trainable records with exact per-class quotas, seed 42."""
    return trainable_split(spark, data_dir).select("PATIENT", "PATHOLOGY", "split")


STRATIFIED_SPLIT_SQL = PREPARATION_CTES + SPLIT_CTE + "\nSELECT PATIENT, PATHOLOGY, split FROM split"


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0-4 for each training record, balanced per class (shuffled, seed 42)."""
    train = trainable_split(spark, data_dir).where(F.col("split") == "train").drop("split", "class_size")
    return sampling.stratified_folds(train, k=5, shuffle=True).select("PATIENT", "PATHOLOGY", "fold")


STRATIFIED_FOLDS_SQL = PREPARATION_CTES + SPLIT_CTE + """
, tr AS (SELECT * FROM split WHERE split = 'train')
, sizes AS (SELECT PATHOLOGY, count(*) AS n FROM tr GROUP BY PATHOLOGY)
, starts AS (SELECT PATHOLOGY, coalesce(sum(n) OVER (ORDER BY PATHOLOGY ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM sizes)
SELECT tr.PATIENT, tr.PATHOLOGY,
       CAST((row_number() OVER (PARTITION BY tr.PATHOLOGY ORDER BY md5('42|' || tr.PATIENT || '|' || tr.PATHOLOGY), tr.PATIENT) - 1 + s.start) % 5 AS INTEGER) AS fold
FROM tr JOIN starts s ON s.PATHOLOGY = tr.PATHOLOGY"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """n / (classes * class size) over the training rows of the split at min_count 3."""
    train = trainable_split(spark, data_dir, min_count=3).where(F.col("split") == "train")
    return sampling.balanced_class_weights(train)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The min-max scaled columns z-scored with training-row mean and population deviation."""
    recs = complete_records(spark, data_dir)
    scaled = feat.apply_min_max(recs, feat.fit_min_max(recs))
    train_keys = trainable_split(spark, data_dir).where(F.col("split") == "train").select("PATIENT", "PATHOLOGY")
    train = scaled.join(train_keys, ["PATIENT", "PATHOLOGY"], "left_semi")
    stats = feat.fit_standard(train, MIN_MAX_COLUMNS)
    return feat.apply_standard(scaled, stats).select("PATIENT", "PATHOLOGY", *MIN_MAX_COLUMNS)


def kernel_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'scale' and 'auto' kernel widths of the training rows' clinical feature vectors."""
    recs = complete_records(spark, data_dir)
    design = feat.fit_clinical_design(recs)
    train = trainable_split(spark, data_dir).where(F.col("split") == "train")
    return feat.kernel_gamma(design.encode(train), design.dim)


def feature_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """Column names of the wide feature table."""
    recs = complete_records(spark, data_dir)
    design = feat.fit_clinical_design(recs)
    with feat.case_sensitive(spark):
        return feat.feature_table(recs, design.vocab, design.dummies, design.stats).columns


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped, lower-case names of the feature table's columns, and which of them collide."""
    rows = feat.normalize_column_names(feature_columns(spark, data_dir))
    return spark.createDataFrame(rows, "column_name string, normalized_name string, collides boolean")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the clinical feature columns a table made from the scoring requests has, and in which order."""
    saved = feat.select_features(feature_columns(spark, data_dir), "clinical")
    requests = read_table(spark, data_dir, "scoring_requests")
    names = requests.select(F.explode("symptoms").alias("name")).select(F.concat(F.lit(feat.SYMPTOM_PREFIX), F.lower("name")).alias("column_name")).distinct()
    # Only names on the saved list come back, so the driver holds no more than that list.
    known = names.join(spark.createDataFrame([(c,) for c in saved], "column_name string"), "column_name").collect()
    available = {r["column_name"] for r in known} | {"AGE_BEGIN", "AGE_END", "NUM_SYMPTOMS"}
    return spark.createDataFrame(feat.align_features(saved, available), "column_name string, saved_position int, kept boolean, new_position int")
