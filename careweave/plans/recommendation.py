"""Recommendation jobs: primary pathology, plan rankings, prevalence lookup,
request encoding and per-request class scores.

Each job takes (spark, data_dir) and returns a DataFrame; ``*_SQL`` constants
restate results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.functions.scores import argmax, sigmoid, softmax, top_k
from careweave.operators import features as feat
from careweave.operators import recommend as rec
from careweave.operators import sampling
from careweave.operators.util import lookup_map
from careweave.plans.common import checkpointed_records, load_preparation
from careweave.plans.encoding import CLASSES_CTE, VOCAB_CTE
from careweave.plans.sqltext import PREPARATION_CTES, clean_id, clean_text
from careweave.sources.raw import read_table

PRIMARY_CTE = f"""
, pcount AS (
  SELECT {clean_id('PATIENT')} AS PATIENT, {clean_text('PATHOLOGY', 'nan')} AS PATHOLOGY,
         count(*)::BIGINT AS rows
  FROM symptoms GROUP BY ALL
)
, prim AS (
  SELECT PATIENT, PATHOLOGY AS PRIMARY_PATHOLOGY, rows FROM (
    SELECT *, row_number() OVER (PARTITION BY PATIENT ORDER BY rows DESC, PATHOLOGY) AS rn FROM pcount) WHERE rn = 1
)
, plan_rows AS (SELECT Id, {clean_id('PATIENT')} AS PATIENT, {clean_text('DESCRIPTION', 'nan')} AS DESCRIPTION FROM careplans)
, cooc AS (
  SELECT p.PRIMARY_PATHOLOGY, r.DESCRIPTION, count(*)::BIGINT AS count
  FROM plan_rows r JOIN prim p ON p.PATIENT = r.PATIENT GROUP BY ALL
)
, ranked AS (
  SELECT PRIMARY_PATHOLOGY, CAST(row_number() OVER (PARTITION BY PRIMARY_PATHOLOGY ORDER BY count DESC, DESCRIPTION) AS INTEGER) AS rank,
         DESCRIPTION, count FROM cooc
)"""


def _symptoms(spark, data_dir):
    return read_table(spark, data_dir, "symptoms")


def primary_pathology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's most frequent pathology over all raw symptom rows."""
    return rec.primary_pathology(_symptoms(spark, data_dir))


PRIMARY_PATHOLOGY_SQL = "WITH dummy AS (SELECT 1)" + PRIMARY_CTE + "\nSELECT PATIENT, PRIMARY_PATHOLOGY, rows FROM prim"


def careplan_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw plan rows per (primary pathology of the patient, plan)."""
    primary = rec.primary_pathology(_symptoms(spark, data_dir))
    return rec.careplan_cooccurrence(read_table(spark, data_dir, "careplans"), primary)


CAREPLAN_COOCCURRENCE_SQL = "WITH dummy AS (SELECT 1)" + PRIMARY_CTE + "\nSELECT PRIMARY_PATHOLOGY, DESCRIPTION, count FROM cooc"


def rank_careplans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent plans of each primary pathology."""
    primary = rec.primary_pathology(_symptoms(spark, data_dir))
    counts = rec.careplan_cooccurrence(read_table(spark, data_dir, "careplans"), primary)
    return rec.rank_careplans(counts, 3)


RANK_CAREPLANS_SQL = "WITH dummy AS (SELECT 1)" + PRIMARY_CTE + "\nSELECT PRIMARY_PATHOLOGY, rank, DESCRIPTION, count FROM ranked WHERE rank <= 3"


def frequency_recommender(spark: SparkSession, data_dir: str, top_n: int = 3):
    """(ranked plans per pathology, global fallback list) from raw rows."""
    careplans = read_table(spark, data_dir, "careplans")
    primary = rec.primary_pathology(_symptoms(spark, data_dir))
    ranked = rec.rank_careplans(rec.careplan_cooccurrence(careplans, primary), top_n)
    return primary, ranked, rec.global_top_plans(careplans, top_n)


def recommend_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pathology: its top-3 co-occurring plans, or the overall top 3 if it has none."""
    primary, ranked, fallback = frequency_recommender(spark, data_dir)
    complete = load_preparation(spark, data_dir).complete
    paths = primary.select(F.col("PRIMARY_PATHOLOGY").alias("pathology")).unionByName(
        complete.select(F.col("PATHOLOGY").alias("pathology"))
    ).distinct()
    return rec.recommend_by_frequency(paths, ranked, fallback)


RECOMMEND_BY_FREQUENCY_SQL = PREPARATION_CTES + PRIMARY_CTE + """
, fallback AS (
  SELECT list(DESCRIPTION ORDER BY n DESC, DESCRIPTION) AS plans FROM (
    SELECT DESCRIPTION, count(*) AS n FROM plan_rows GROUP BY DESCRIPTION ORDER BY n DESC, DESCRIPTION LIMIT 3)
)
, lists AS (SELECT PRIMARY_PATHOLOGY AS pathology, list(DESCRIPTION ORDER BY rank) AS plans FROM ranked WHERE rank <= 3 GROUP BY 1)
, paths AS (SELECT PRIMARY_PATHOLOGY AS pathology FROM prim UNION SELECT PATHOLOGY FROM complete)
SELECT p.pathology, coalesce(l.plans, (SELECT plans FROM fallback)) AS careplans, l.plans IS NULL AS fallback
FROM paths p LEFT JOIN lists l ON l.pathology = p.pathology"""


def attach_primary_pathology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw plan row with its patient's primary pathology."""
    primary = rec.primary_pathology(_symptoms(spark, data_dir))
    return rec.attach_primary_pathology(read_table(spark, data_dir, "careplans"), primary)


ATTACH_PRIMARY_PATHOLOGY_SQL = "WITH dummy AS (SELECT 1)" + PRIMARY_CTE + f"""
SELECT c.Id, {clean_id('c.PATIENT')} AS PATIENT, CASE WHEN c.DESCRIPTION IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE c.DESCRIPTION END AS DESCRIPTION,
       p.PRIMARY_PATHOLOGY
FROM careplans c LEFT JOIN prim p ON p.PATIENT = {clean_id('c.PATIENT')}"""


# ------------------------------------------------------------ prevalence lookup

def training_lookup(spark: SparkSession, data_dir: str, threshold: float = 0.30) -> DataFrame:
    """Plan lookup with all trainable records (classes of 2+) as training rows."""
    return lookup_from_records(checkpointed_records(spark, data_dir), threshold)


def lookup_from_records(complete: DataFrame, threshold: float = 0.30) -> DataFrame:
    """Plan lookup over the given complete records (classes of 2+ as training rows)."""
    kept = sampling.drop_rare_classes(complete, min_count=2)
    classes = kept.select("PATHOLOGY").distinct()
    return rec.careplan_lookup(classes, rec.careplan_prevalence(kept), threshold)


def careplan_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each pathology's training records holding each plan (training rows of the split)."""
    train = (
        sampling.stratified_split(sampling.drop_rare_classes(checkpointed_records(spark, data_dir), min_count=2))
        .where(F.col("split") == "train")
    )
    return rec.careplan_prevalence(train)


def careplan_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: plans in at least 30% of its records, alphabetically (all records as training)."""
    return training_lookup(spark, data_dir)


LOOKUP_CTE = CLASSES_CTE + """
, prev AS (
  SELECT c.PATHOLOGY, t AS careplan, count(*) * 1.0 / k.records AS prevalence
  FROM (SELECT PATHOLOGY, unnest(CAREPLAN_LIST) AS t FROM complete) c JOIN classes k ON k.PATHOLOGY = c.PATHOLOGY
  GROUP BY c.PATHOLOGY, t, k.records
)
, lookup AS (
  SELECT k.PATHOLOGY, coalesce(list_sort(list(p.careplan) FILTER (WHERE p.careplan IS NOT NULL)), []::VARCHAR[]) AS careplans
  FROM classes k LEFT JOIN prev p ON p.PATHOLOGY = k.PATHOLOGY AND p.prevalence >= 0.30 GROUP BY k.PATHOLOGY
)"""

CAREPLAN_LOOKUP_SQL = PREPARATION_CTES + LOOKUP_CTE + "\nSELECT PATHOLOGY, careplans FROM lookup"


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes with at least one recommended plan, and all classes."""
    return rec.lookup_coverage(training_lookup(spark, data_dir))


LOOKUP_COVERAGE_SQL = PREPARATION_CTES + LOOKUP_CTE + """
SELECT count(*) FILTER (WHERE len(careplans) > 0)::BIGINT AS covered, count(*)::BIGINT AS classes FROM lookup"""


# ------------------------------------------------------------ requests

def _requests(spark, data_dir):
    return read_table(spark, data_dir, "scoring_requests")


def find_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request, keyword, feature) for feature names containing a request keyword."""
    complete = checkpointed_records(spark, data_dir)
    names = feat.build_vocabulary(complete).select("feature")
    dummies = feat.Dummies.from_records(complete).names()
    names = names.unionByName(spark.createDataFrame([(d,) for d in dummies], "feature string"))
    return rec.find_features(_requests(spark, data_dir), names)


def build_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request as known and unknown symptoms plus its numeric inputs (null -> 0)."""
    vocab = feat.Vocabulary.from_records(load_preparation(spark, data_dir).complete)
    return rec.build_request_features(_requests(spark, data_dir), vocab.symptoms)


BUILD_REQUEST_FEATURES_SQL = PREPARATION_CTES + VOCAB_CTE + """
, rs AS (SELECT request_id, list_sort(list_distinct(list_transform(coalesce(symptoms, []::VARCHAR[]), lambda s: lower(s)))) AS sym,
                age_begin, age_end, num_symptoms FROM scoring_requests)
, toks AS (SELECT request_id, unnest(sym) AS s FROM rs)
, marked AS (SELECT t.request_id, t.s, v.token IS NOT NULL AS known FROM toks t
             LEFT JOIN (SELECT token FROM vocab WHERE kind = 'symptom') v ON v.token = t.s)
, agg AS (SELECT request_id, list_sort(list(s) FILTER (WHERE known)) AS k, list_sort(list(s) FILTER (WHERE NOT known)) AS u
          FROM marked GROUP BY request_id)
SELECT r.request_id, coalesce(a.k, []::VARCHAR[]) AS known_symptoms, coalesce(a.u, []::VARCHAR[]) AS unknown_symptoms,
       coalesce(r.age_begin, 0.0) AS age_begin, coalesce(r.age_end, 0.0) AS age_end, coalesce(r.num_symptoms, 0.0) AS num_symptoms
FROM rs r LEFT JOIN agg a ON a.request_id = r.request_id"""


def class_symptom_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Per request, an array of class scores in label order, and the class names.

    A class's score is the number of the request's known symptoms that occur in
    that class's complete records.
    """
    complete = checkpointed_records(spark, data_dir)
    kept = sampling.drop_rare_classes(complete, min_count=2)
    classes = [r["PATHOLOGY"] for r in kept.select("PATHOLOGY").distinct().collect()]
    classes.sort()
    place = F.element_at(lookup_map(classes, list(range(len(classes)))), F.col("PATHOLOGY"))
    pairs = kept.select(F.explode("SYMPTOM_LIST").alias("token"), place.alias("place")).distinct()
    vocab = feat.Vocabulary.from_records(complete)
    reqs = rec.build_request_features(_requests(spark, data_dir), vocab.symptoms)
    return rec.symptom_hits(reqs, pairs, len(classes)).select("request_id", F.col("hits").alias("scores")), classes


def top_k_scores(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k best-scored classes of each request, best first (later label first on ties)."""
    scored, classes = class_symptom_scores(spark, data_dir)
    names = F.lit(classes)
    top = scored.select("request_id", F.posexplode(top_k("scores", k)).alias("pos", "t"))
    return top.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.element_at(names, F.col("t.idx") + 1).alias("pathology"),
        F.col("t.score").alias("score"),
    )


SCORES_CTE = CLASSES_CTE + VOCAB_CTE + """
, rs AS (SELECT request_id, list_sort(list_distinct(list_transform(coalesce(symptoms, []::VARCHAR[]), lambda s: lower(s)))) AS sym FROM scoring_requests)
, known AS (SELECT request_id, unnest(sym) AS token FROM rs)
, cls_tok AS (SELECT DISTINCT c.PATHOLOGY, unnest(c.SYMPTOM_LIST) AS token FROM complete c WHERE c.PATHOLOGY IN (SELECT PATHOLOGY FROM classes))
, hit AS (SELECT k.request_id, t.PATHOLOGY, count(*) AS n FROM known k JOIN cls_tok t ON t.token = k.token GROUP BY ALL)
, scores AS (
  SELECT r.request_id, c.PATHOLOGY AS pathology, c.label, coalesce(h.n, 0)::DOUBLE AS score
  FROM rs r CROSS JOIN classes c LEFT JOIN hit h ON h.request_id = r.request_id AND h.PATHOLOGY = c.PATHOLOGY
)"""

TOP_K_SCORES_SQL = PREPARATION_CTES + SCORES_CTE + """
SELECT request_id, rank, pathology, score FROM (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, label DESC) AS INTEGER) AS rank, pathology, score
  FROM scores) WHERE rank <= 3"""


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax of each request's class scores, one row per (request, class)."""
    scored, classes = class_symptom_scores(spark, data_dir)
    probs = scored.select("request_id", F.posexplode(softmax("scores")).alias("pos", "probability"))
    return probs.select("request_id", F.element_at(F.lit(classes), F.col("pos") + 1).alias("pathology"), "probability")


SOFTMAX_SCORES_SQL = PREPARATION_CTES + SCORES_CTE + """
, mx AS (SELECT *, max(score) OVER (PARTITION BY request_id) AS m FROM scores)
SELECT request_id, pathology, exp(score - m) / sum(exp(score - m)) OVER (PARTITION BY request_id) AS probability FROM mx"""


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first (lowest) label with the highest score of each request, and its class."""
    scored, classes = class_symptom_scores(spark, data_dir)
    return scored.select(
        "request_id",
        argmax("scores").alias("label"),
        F.element_at(F.lit(classes), argmax("scores") + 1).alias("pathology"),
    )


ARGMAX_CLASS_SQL = PREPARATION_CTES + SCORES_CTE + """
SELECT request_id, label, pathology FROM (
  SELECT request_id, label, pathology, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, label) AS rn FROM scores)
WHERE rn = 1"""


def sigmoid_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per (request, plan): sigmoid of (known symptoms seen with that plan - 2), flagged at >= threshold."""
    complete = checkpointed_records(spark, data_dir)
    vocab = feat.Vocabulary.from_records(complete)
    place = F.element_at(lookup_map(vocab.careplans, list(range(len(vocab.careplans)))), F.col("plan"))
    pairs = complete.select(F.explode("SYMPTOM_LIST").alias("token"), "CAREPLAN_LIST").select("token", F.explode("CAREPLAN_LIST").alias("plan"))
    pairs = pairs.distinct().select("token", place.alias("place"))
    reqs = rec.build_request_features(_requests(spark, data_dir), vocab.symptoms)
    reqs = rec.symptom_hits(reqs, pairs, len(vocab.careplans))
    logits = F.transform("hits", lambda n: n - 2.0)
    out = reqs.select("request_id", F.posexplode(sigmoid(logits)).alias("pos", "probability"))
    return out.select(
        "request_id",
        F.element_at(F.lit(vocab.careplans), F.col("pos") + 1).alias("careplan"),
        "probability",
        (F.col("probability") >= F.lit(threshold)).alias("flag"),
    )


SIGMOID_THRESHOLD_SQL = PREPARATION_CTES + VOCAB_CTE + """
, rs AS (SELECT request_id, list_sort(list_distinct(list_transform(coalesce(symptoms, []::VARCHAR[]), lambda s: lower(s)))) AS sym FROM scoring_requests)
, known AS (SELECT request_id, unnest(sym) AS token FROM rs)
, tp AS (SELECT DISTINCT s.token, p.plan FROM (SELECT PATIENT, PATHOLOGY, unnest(SYMPTOM_LIST) AS token FROM complete) s
         JOIN (SELECT PATIENT, PATHOLOGY, unnest(CAREPLAN_LIST) AS plan FROM complete) p USING (PATIENT, PATHOLOGY))
, hit AS (SELECT k.request_id, tp.plan, count(*) AS n FROM known k JOIN tp ON tp.token = k.token GROUP BY ALL)
, logit AS (
  SELECT r.request_id, v.token AS careplan, coalesce(h.n, 0) - 2.0 AS x
  FROM rs r CROSS JOIN (SELECT token FROM vocab WHERE kind = 'careplan') v
  LEFT JOIN hit h ON h.request_id = r.request_id AND h.plan = v.token
)
SELECT request_id, careplan, 1.0 / (1.0 + exp(-x)) AS probability, 1.0 / (1.0 + exp(-x)) >= 0.5 AS flag FROM logit"""
