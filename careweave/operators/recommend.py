"""Care-plan recommendation: primary pathology, co-occurrence ranking, prevalence lookup,
and turning scoring requests into feature rows.

Raw care-plan rows are counted per (patient, plan) before they meet the
per-patient primary pathology, so a patient with a large share of the rows
contributes a few dozen pre-aggregated rows to the join instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careweave.functions.text import clean_id, clean_text
from careweave.operators.util import lookup_map


def pathology_counts(symptoms: DataFrame) -> DataFrame:
    """Raw symptom rows per (cleaned patient, cleaned pathology); a null pathology is 'nan'."""
    return (
        symptoms.select(clean_id("PATIENT").alias("PATIENT"), clean_text("PATHOLOGY", "nan").alias("PATHOLOGY"))
        .groupBy("PATIENT", "PATHOLOGY")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def primary_pathology(symptoms: DataFrame) -> DataFrame:
    """Each patient's most frequent pathology over raw rows; ties to the smallest value."""
    counts = pathology_counts(symptoms)
    return counts.groupBy("PATIENT").agg(
        F.min_by("PATHOLOGY", F.struct((-F.col("rows")).alias("neg"), F.col("PATHOLOGY").alias("p"))).alias(
            "PRIMARY_PATHOLOGY"
        ),
        F.max("rows").alias("rows"),
    )


def clean_plan_descriptions(careplans: DataFrame) -> DataFrame:
    return careplans.select(
        "Id", clean_id("PATIENT").alias("PATIENT"), clean_text("DESCRIPTION", "nan").alias("DESCRIPTION")
    )


def attach_primary_pathology(careplans: DataFrame, primary: DataFrame) -> DataFrame:
    """Every care-plan row with its patient's primary pathology (null if none).

    A row-level left join: AQE splits the partition of a hot patient.
    """
    rows = careplans.select("Id", clean_id("PATIENT").alias("PATIENT"), "DESCRIPTION")
    return rows.join(primary.select("PATIENT", "PRIMARY_PATHOLOGY"), "PATIENT", "left").select(
        "Id", "PATIENT", "DESCRIPTION", "PRIMARY_PATHOLOGY"
    )


def careplan_cooccurrence(careplans: DataFrame, primary: DataFrame) -> DataFrame:
    """Raw plan rows per (primary pathology of the patient, cleaned description)."""
    per_patient = clean_plan_descriptions(careplans).groupBy("PATIENT", "DESCRIPTION").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = per_patient.join(primary.select("PATIENT", "PRIMARY_PATHOLOGY"), "PATIENT", "inner")
    return joined.groupBy("PRIMARY_PATHOLOGY", "DESCRIPTION").agg(F.sum("n").cast("bigint").alias("count"))


def rank_careplans(counts: DataFrame, top_n: int = 3) -> DataFrame:
    """The top_n plans of each pathology: count descending, then description."""
    w = Window.partitionBy("PRIMARY_PATHOLOGY").orderBy(F.desc("count"), F.asc("DESCRIPTION"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("PRIMARY_PATHOLOGY", "rank", "DESCRIPTION", "count")
    )


def global_top_plans(careplans: DataFrame, top_n: int = 3) -> list[str]:
    """The top_n cleaned descriptions over all plan rows (count descending, then name)."""
    counts = clean_plan_descriptions(careplans).groupBy("DESCRIPTION").agg(F.count(F.lit(1)).alias("n"))
    return [r["DESCRIPTION"] for r in counts.orderBy(F.desc("n"), F.asc("DESCRIPTION")).limit(top_n).collect()]


def ranked_plan_lists(ranked: DataFrame) -> DataFrame:
    """(pathology, plans in rank order) from :func:`rank_careplans` output."""
    return ranked.groupBy("PRIMARY_PATHOLOGY").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "DESCRIPTION"))), lambda s: s["DESCRIPTION"]).alias(
            "plans"
        )
    )


def recommend_by_frequency(pathologies: DataFrame, ranked: DataFrame, fallback: list[str]) -> DataFrame:
    """Per pathology: its ranked plans, or the global top plans when it has none.

    ``pathologies`` has one column ``pathology``. Short ranked lists are not padded.
    """
    lists = ranked_plan_lists(ranked).withColumnRenamed("PRIMARY_PATHOLOGY", "pathology")
    joined = pathologies.join(lists, "pathology", "left")
    return joined.select(
        "pathology",
        F.coalesce(F.col("plans"), F.lit(list(fallback)).cast("array<string>")).alias("careplans"),
        F.col("plans").isNull().alias("fallback"),
    )


def careplan_prevalence(train: DataFrame, label: str = "PATHOLOGY") -> DataFrame:
    """Share of each class's training records that hold each plan."""
    sizes = train.groupBy(label).agg(F.count(F.lit(1)).alias("class_size"))
    has = (
        train.select(label, F.explode(F.array_distinct("CAREPLAN_LIST")).alias("careplan"))
        .groupBy(label, "careplan")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return has.join(sizes, label, "inner").select(
        label, "careplan", F.col("records").cast("bigint").alias("records"),
        (F.col("records") / F.col("class_size")).alias("prevalence"),
    )


def careplan_lookup(classes: DataFrame, prevalence: DataFrame, threshold: float = 0.30, label: str = "PATHOLOGY") -> DataFrame:
    """Per class: sorted plans with prevalence >= threshold; [] if none or no training rows."""
    kept = prevalence.where(F.col("prevalence") >= F.lit(threshold)).groupBy(label).agg(
        F.array_sort(F.collect_list("careplan")).alias("plans")
    )
    return classes.select(label).join(kept, label, "left").select(
        label, F.coalesce(F.col("plans"), F.array().cast("array<string>")).alias("careplans")
    )


def lookup_coverage(lookup: DataFrame) -> DataFrame:
    """Classes with at least one recommended plan, and all classes."""
    return lookup.agg(
        F.count_if(F.size("careplans") > 0).cast("bigint").alias("covered"),
        F.count(F.lit(1)).cast("bigint").alias("classes"),
    )


def find_features(requests: DataFrame, feature_names: DataFrame) -> DataFrame:
    """(request, keyword, feature) where the lower-cased feature name contains the keyword.

    ``feature_names`` has one column ``feature``.
    """
    kw = requests.select("request_id", F.explode(F.array_distinct("keywords")).alias("keyword")).where(
        F.col("keyword").isNotNull()
    )
    names = feature_names.select("feature", F.lower("feature").alias("_low"))
    return kw.join(names, F.col("_low").contains(F.lower(F.col("keyword"))), "inner").select(
        "request_id", "keyword", "feature"
    )


def request_symptoms(requests: DataFrame, symptom_tokens: list[str]) -> DataFrame:
    """Requests with ``known_symptoms`` and ``unknown_symptoms`` (sorted, distinct, lower-cased)."""
    vocab = F.lit(list(symptom_tokens)).cast("array<string>")
    lowered = F.array_sort(
        F.array_distinct(F.filter(F.transform(F.coalesce("symptoms", F.array().cast("array<string>")), lambda s: F.lower(s)), lambda s: s.isNotNull()))
    )
    return requests.withColumn("_sym", lowered).withColumn(
        "known_symptoms", F.filter("_sym", lambda s: F.array_contains(vocab, s))
    ).withColumn("unknown_symptoms", F.filter("_sym", lambda s: ~F.array_contains(vocab, s))).drop("_sym")


def build_request_features(requests: DataFrame, symptom_tokens: list[str]) -> DataFrame:
    """One feature row per request: known and unknown symptoms and the numeric inputs (null -> 0)."""
    rs = request_symptoms(requests, symptom_tokens)
    return rs.select(
        "request_id",
        "known_symptoms",
        "unknown_symptoms",
        F.coalesce("age_begin", F.lit(0.0)).alias("age_begin"),
        F.coalesce("age_end", F.lit(0.0)).alias("age_end"),
        F.coalesce("num_symptoms", F.lit(0.0)).alias("num_symptoms"),
    )


def symptom_indices(col, symptom_tokens: list[str]):
    """Vocabulary positions of a list of known symptom names."""
    m = lookup_map(symptom_tokens, list(range(len(symptom_tokens))))
    return F.array_sort(F.filter(F.transform(col, lambda t: F.try_element_at(m, t)), lambda i: i.isNotNull()))


def symptom_hits(requests: DataFrame, pairs: DataFrame, places: int) -> DataFrame:
    """Requests with ``hits``: for each place, how many of the known symptoms go with it.

    ``pairs`` (token, place) says which places, numbered from 0, a symptom goes
    with. Each distinct list of symptoms is looked up once.
    """
    by_token = pairs.groupBy("token").agg(F.collect_set("place").alias("places"))
    lists = requests.select("known_symptoms").distinct().select("known_symptoms", F.explode("known_symptoms").alias("token"))
    found = lists.join(by_token, "token").groupBy("known_symptoms").agg(F.flatten(F.collect_list("places")).alias("found"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(places - 1)), lambda i: F.size(F.filter(F.coalesce("found", F.array().cast("array<int>")), lambda p: p == i)).cast("double"))
    return requests.join(found, "known_symptoms", "left").withColumn("hits", counts).drop("found")
