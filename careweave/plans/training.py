"""Model jobs: build a training set, fit, evaluate on the held-out split, save, score.

Every job takes (spark, data_dir) and returns a DataFrame. Training rows are
encoded compactly (see ``FeatureDesign``), hash-partitioned on the record key
into a fixed number of partitions sized by row count, and cached for the
passes of the fit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.functions.scores import argmax, sigmoid, softmax, top_k
from careweave.models import neural, svm
from careweave.models.stages import PairwiseSvmClassifier, PairwiseSvmModel, RecordEncoderModel, TwoHeadNetworkModel
from careweave.operators import features as feat
from careweave.operators import metrics, sampling
from careweave.operators import recommend as rec
from careweave.operators.util import lookup_map
from careweave.plans.common import checkpointed_records, load_preparation
from careweave.plans.encoding import require_trainable
from careweave.plans.model_store import newest, register
from careweave.session import ensure_checkpoint_dir, new_run_dir
from careweave.sources import persist
from careweave.sources.raw import read_table

ROWS_PER_PARTITION = 1000


@dataclass
class TrainingSet:
    complete: DataFrame
    design: feat.FeatureDesign
    classes: list[str]
    rows: DataFrame  # PATIENT, PATHOLOGY, SYMPTOM_LIST, CAREPLAN_LIST, split, idx, num, y, plans, w, fold
    n_train: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def release(self):
        self.rows.unpersist()
        self.complete.unpersist()


def training_set(
    spark: SparkSession,
    data_dir: str,
    preset: str = "clinical",
    min_count: int = 2,
    folds: int = 0,
    shuffle_folds: bool = True,
) -> TrainingSet:
    """Complete records of classes with ``min_count``+ records, encoded, split 80/20, cached."""
    # The record table feeds several small driver-side summaries (vocabulary,
    # dummies, min/max, classes): cache it once instead of re-preparing per action.
    complete = checkpointed_records(spark, data_dir).persist()
    design = feat.fit_clinical_design(complete, preset)
    with feat.case_sensitive(spark):
        require_trainable(feat.feature_table(complete, design.vocab, design.dummies, design.stats), min_count=min_count)
    kept = sampling.drop_rare_classes(complete, min_count=min_count).drop("class_size")
    # Class counts, folds and encoding all start from the split: rank the rows once.
    split = sampling.stratified_split(kept).persist()
    classes = sorted(r["PATHOLOGY"] for r in split.select("PATHOLOGY").distinct().collect())
    if len(classes) < 2:
        raise ValueError("fewer than two classes remain after dropping rare ones")
    cmap = lookup_map(classes, list(range(len(classes))))
    enc = design.encode(split, keep=("PATIENT", "PATHOLOGY", "SYMPTOM_LIST", "CAREPLAN_LIST", "split"))
    enc = enc.withColumn("y", F.element_at(cmap, F.col("PATHOLOGY")).cast("int")).withColumn(
        "plans", feat.token_indices("CAREPLAN_LIST", design.vocab.careplans)
    )
    counts = {r["PATHOLOGY"]: r["n"] for r in
              split.where(F.col("split") == "train").groupBy("PATHOLOGY").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train = sum(counts.values())
    weights = [n_train / (len(counts) * counts[c]) if counts.get(c) else 0.0 for c in classes]
    enc = enc.withColumn("w", F.element_at(F.lit(weights), F.col("y") + 1).cast("double"))
    if folds:
        tr = sampling.stratified_folds(enc.where(F.col("split") == "train"), k=folds, shuffle=shuffle_folds)
        enc = tr.unionByName(enc.where(F.col("split") == "test").withColumn("fold", F.lit(-1)))
    else:
        enc = enc.withColumn("fold", F.lit(-1))
    n_parts = max(1, min(spark.sparkContext.defaultParallelism, math.ceil((n_train * 1.25) / ROWS_PER_PARTITION)))
    # Cut the lineage (preparation, split, folds) once: every training pass then
    # plans against a short scan of reliable checkpoint files, and a lost
    # executor re-reads them instead of re-running the preparation.
    # The rows are cached first so the checkpoint writes them from memory
    # rather than computing the plan a second time.
    ensure_checkpoint_dir(spark)
    staged = enc.repartition(n_parts, "PATIENT", "PATHOLOGY").persist()
    rows = staged.checkpoint(eager=True).persist()
    rows.count()
    staged.unpersist()
    split.unpersist()
    return TrainingSet(complete, design, classes, rows, n_train)


def ranked_names(scores: str, names: list[str], k: int, ties: str = "high"):
    arr = F.lit(names).cast("array<string>")
    return F.transform(top_k(scores, k, ties), lambda t: F.element_at(arr, t["idx"] + 1))


def _side_output(spark: SparkSession, job: str, rows: list[tuple], schema: str) -> str:
    path = new_run_dir(spark, job)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return path


# ------------------------------------------------------------------ two-head network

DUAL_HIDDEN = (256, 128, 64)


def save_model(spark: SparkSession, folder: str, ts: TrainingSet, classifier: Model) -> None:
    """Save a fitted classifier behind its encoder as one pipeline, with its names, statistics and plan lookup as tables."""
    d = ts.design
    PipelineModel([RecordEncoderModel(d), classifier]).write().save(f"{folder}/model")
    persist.save_names(spark, d.names, f"{folder}/features")
    persist.save_names(spark, ts.classes, f"{folder}/labels")
    persist.save_stats(spark, d.stats.to_rows("min_max"), f"{folder}/stats")
    persist.save_lookup(prevalence_lookup(ts), f"{folder}/lookup")


def load_model(spark: SparkSession, folder: str) -> tuple[feat.FeatureDesign, Model]:
    """The feature layout and the classifier of a saved model."""
    encoder, classifier = PipelineModel.load(f"{folder}/model").stages
    return encoder.design, classifier


def train_two_heads(spark: SparkSession, data_dir: str, epochs: int = 25, batch_size: int = 32, seed: int = 42) -> str:
    """Train the two-head network on the 80% split; returns the folder of the model, its history, held-out predictions and evaluation."""
    ts = training_set(spark, data_dir, "clinical", 2)
    d = ts.design
    spec = neural.NetSpec(d.n_binary, len(d.numeric), DUAL_HIDDEN, len(ts.classes), len(d.vocab.careplans), 0.3, 2)
    if spec.n_plans == 0 or d.dim == 0:
        raise ValueError("no features or no plan targets to train on")
    params, history = neural.train_averaged(ts.train, spec, epochs=epochs, batch_size=batch_size, lr=1e-3, seed=seed)
    folder = new_run_dir(spark, "dual_head_model")
    model = TwoHeadNetworkModel(spec, params, ts.classes, d.vocab.careplans)
    save_model(spark, folder, ts, model)
    spark.createDataFrame(history, "epoch int, total_loss double, pathology_loss double, careplan_loss double") \
        .coalesce(1).write.parquet(f"{folder}/history")
    scored = model.transform(ts.test.select("PATIENT", "PATHOLOGY", "CAREPLAN_LIST", "idx", "num"))
    dual_predictions(scored, model.classes, model.plans).select(
        "PATIENT", "PATHOLOGY", "predicted_pathology", "top3_pathologies",
        F.col("CAREPLAN_LIST").alias("true_careplans"), "predicted_careplans",
    ).write.parquet(f"{folder}/predictions")
    ts.release()
    ev = spark.read.parquet(f"{folder}/predictions").select(
        F.col("PATHOLOGY").alias("label"), F.col("predicted_pathology").alias("prediction"),
        F.col("true_careplans").alias("true_plans"), F.col("predicted_careplans").alias("pred_plans"), F.col("top3_pathologies").alias("topk"))
    summary = {
        "accuracy": metrics.accuracy(ev).first()["accuracy"],
        "weighted_f1": metrics.weighted_f1(ev).first()["weighted_f1"],
        "top3_accuracy": metrics.top_k_hits(ev, 3).first()["top_k_accuracy"],
        "exact_match": metrics.exact_match_accuracy(ev).first()["exact_match"],
        "element_accuracy": metrics.elementwise_accuracy(ev, len(d.vocab.careplans)).first()["element_accuracy"],
        "sample_f1": metrics.sample_f1(ev).first()["sample_f1"],
    }
    spark.createDataFrame([tuple(float(v or 0.0) for v in summary.values())], ", ".join(f"{k} double" for k in summary)) \
        .coalesce(1).write.parquet(f"{folder}/evaluation")
    return folder


def dual_predictions(scored: DataFrame, classes: list[str], plans: list[str], threshold: float = 0.5) -> DataFrame:
    """Best class (first of the top three; lower index on ties), top three, plans at or above threshold."""
    plan_arr = F.lit(plans).cast("array<string>")
    probs = sigmoid("plan_scores")
    chosen = F.filter(F.transform(probs, lambda p, i: F.when(p >= threshold, F.element_at(plan_arr, i + 1))), lambda x: x.isNotNull())
    top3 = ranked_names("class_scores", classes, 3, ties="low")
    return scored.withColumn("top3_pathologies", top3).withColumn(
        "predicted_pathology", F.element_at(F.col("top3_pathologies"), 1)
    ).withColumn("predicted_careplans", F.array_sort(chosen))


def train_dual_head_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a newly trained two-head network (pathology, top three, plan set).

    The model, its per-epoch losses and the six headline metrics are saved.
    """
    folder = register(spark, data_dir, "two_heads", train_two_heads(spark, data_dir))
    return spark.read.parquet(f"{folder}/predictions")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch total, pathology and plan loss of the two-head network (means of batch means)."""
    return spark.read.parquet(f"{newest(spark, data_dir, 'two_heads', train_two_heads)}/history")


def predict_dual(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved two-head network applied to every complete record, dropout off."""
    design, model = load_model(spark, newest(spark, data_dir, "two_heads", train_two_heads))
    rows = design.encode(load_preparation(spark, data_dir).complete, keep=("PATIENT", "PATHOLOGY"))
    return dual_predictions(model.transform(rows), model.classes, model.plans).select(
        "PATIENT", "PATHOLOGY", "predicted_pathology", "top3_pathologies", "predicted_careplans"
    )


def dual_request_rows(requests: DataFrame, design: feat.FeatureDesign) -> DataFrame:
    """Requests in the network's layout: SYMPTOM__<name> flags, both ages from age_begin
    (AGE_END from age_end when age_begin is missing), both counts from num_symptoms."""
    rs = rec.request_symptoms(requests, design.vocab.symptoms)
    idx = feat.token_indices("known_symptoms", design.vocab.symptoms)
    age_b = F.coalesce("age_begin", F.lit(0.0))
    age_e = F.coalesce("age_begin", "age_end", F.lit(0.0))
    cnt = F.coalesce("num_symptoms", F.lit(0.0))
    return rs.select("request_id", "unknown_symptoms", idx.alias("idx"),
                     F.array(age_b, age_e, cnt, cnt).cast("array<double>").alias("num"))


def predict_top3_dual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most likely pathologies and, separately, three most likely plans per new case."""
    design, model = load_model(spark, newest(spark, data_dir, "two_heads", train_two_heads))
    scored = model.transform(dual_request_rows(read_table(spark, data_dir, "scoring_requests"), design))
    lab, pl = (F.lit(names).cast("array<string>") for names in (model.classes, model.plans))
    zipped = scored.select(
        "request_id", "unknown_symptoms",
        F.arrays_zip(top_k(softmax("class_scores"), 3).alias("c"), top_k(sigmoid("plan_scores"), 3).alias("p")).alias("z"),
    )
    return zipped.select("request_id", "unknown_symptoms", F.posexplode("z").alias("pos", "t")).select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.element_at(lab, F.col("t.c.idx") + 1).alias("pathology"),
        F.col("t.c.score").alias("pathology_probability"),
        F.element_at(pl, F.col("t.p.idx") + 1).alias("careplan"),
        F.col("t.p.score").alias("careplan_probability"),
        "unknown_symptoms",
    )


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features and labels of the saved two-head network, read back.

    The reloaded model must score the held-out records as it did before saving.
    """
    folder = newest(spark, data_dir, "two_heads", train_two_heads)
    again = predict_dual(spark, data_dir).select("PATIENT", "PATHOLOGY", F.struct("top3_pathologies", "predicted_careplans").alias("again"))
    before = spark.read.parquet(f"{folder}/predictions").withColumn("before", F.struct("top3_pathologies", "predicted_careplans"))
    changed = before.join(again, ["PATIENT", "PATHOLOGY"]).where("before <> again").count()
    if changed:
        raise AssertionError(f"the reloaded model scores {changed} records differently")
    return persist.read_saved_metadata(spark, folder)


# ------------------------------------------------------------------ single-head network

def train_single_head_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a 128-64 network on every numeric feature-table column.

    Inputs are z-scored with training statistics; 50 full-batch Adam epochs.
    Loss and accuracy every 10 epochs are written as a side table.
    """
    ts = training_set(spark, data_dir, "all_numeric", 2)
    d = ts.design
    mean, sd = neural.moments(ts.train, d.n_binary, len(d.numeric))
    spec = neural.NetSpec(d.n_binary, len(d.numeric), (128, 64), len(ts.classes), 0, 0.3, 2, mean, sd)
    params, history = neural.train_full_batch(ts.train, spec, epochs=50, lr=1e-3, seed=42, log_every=10)
    _side_output(spark, "single_head_history", history, "epoch int, loss double, accuracy double")
    scored = neural.score(ts.test, spec, params, ["PATIENT", "PATHOLOGY"])
    names = F.lit(ts.classes).cast("array<string>")
    out = scored.select("PATIENT", "PATHOLOGY", F.element_at(names, argmax("class_scores") + 1).alias("predicted_pathology"))
    acc = metrics.accuracy(out.select(F.col("PATHOLOGY").alias("label"), F.col("predicted_pathology").alias("prediction")))
    acc.coalesce(1).write.parquet(new_run_dir(spark, "single_head_accuracy"))
    out = out.persist()
    out.count()
    ts.release()
    return out


# ------------------------------------------------------------------ random forest

def train_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 symptom flags with the highest impurity importance in a 100-tree forest.

    Held-out accuracy and the per-class report are written as side tables, the
    model and label dictionary are saved.
    """
    ts = training_set(spark, data_dir, "symptoms", 2)
    ensure_checkpoint_dir(spark)
    tokens = ts.design.vocab.symptoms
    flags = CountVectorizerModel.from_vocabulary(tokens, inputCol="SYMPTOM_LIST", outputCol="features").setBinary(True)
    vec = flags.transform(ts.rows.select("PATIENT", "PATHOLOGY", "SYMPTOM_LIST", "split", F.col("y").cast("double").alias("label")))
    # Deep trees: keep node ids cached on the executors (checkpointed every 10
    # levels) and let each pass split more nodes at once; the model is the same.
    rf = RandomForestClassifier(numTrees=100, maxDepth=30, featureSubsetStrategy="sqrt", impurity="gini",
                                bootstrap=True, seed=42, labelCol="label", featuresCol="features",
                                cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=1024, maxBins=2)
    model = rf.fit(vec.where(F.col("split") == "train"))
    out_dir = new_run_dir(spark, "forest_model")
    PipelineModel([flags, model]).write().save(f"{out_dir}/model")
    persist.save_names(spark, ts.classes, f"{out_dir}/labels")
    persist.save_names(spark, ts.design.names, f"{out_dir}/features")
    names = F.lit(ts.classes).cast("array<string>")
    pred = model.transform(vec.where(F.col("split") == "test")).select(
        F.element_at(names, F.col("label").cast("int") + 1).alias("label"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("prediction"),
    ).persist()
    metrics.accuracy(pred).coalesce(1).write.parquet(f"{out_dir}/accuracy")
    metrics.classification_report(pred).coalesce(1).write.parquet(f"{out_dir}/report")
    pred.unpersist()
    imp = model.featureImportances.toArray()
    order = sorted(range(len(tokens)), key=lambda i: (-imp[i], i))[:15]
    ts.release()
    return spark.createDataFrame([(r + 1, tokens[i], float(imp[i])) for r, i in enumerate(order)],
                                 "rank int, symptom string, importance double")


# ------------------------------------------------------------------ support vector machines

GRID_A = {"kernels": ("linear", "rbf", "poly"), "C": (0.1, 1.0, 10.0), "gamma": ("scale", "auto"), "folds": 5,
          "shuffle": True, "metric": "weighted_f1"}
GRID_B = {"kernels": ("linear", "rbf", "poly"), "C": (0.1, 1.0, 10.0, 100.0), "gamma": ("scale", "auto"), "folds": 3,
          "shuffle": False, "metric": "accuracy"}
LANDMARKS = 128
GRID_PASSES = 60  # enough to compare settings; the best one is then fitted exactly


@dataclass
class SvmFit:
    ts: TrainingSet
    grid_rows: list[tuple]  # (kernel, C, gamma, mean_score, best)
    model: PairwiseSvmModel  # the best setting, fitted to all training rows
    cv_best: float


def fit_svm_grid(spark: SparkSession, data_dir: str, grid: dict, preset: str, min_count: int, standardize: bool,
                 calibrate: bool = False, seed: int = 42) -> SvmFit:
    """Cross-validated grid over kernel x C x gamma, and the best setting's classifier.

    Settings are compared by quick one-against-rest machines, every (map, C) for
    each held-out fold, stacked in the same passes; kernels go through a feature
    map. The winner is fitted exactly, with a machine for each pair of classes.
    The class list is fixed from all kept rows before folding.
    """
    ts = training_set(spark, data_dir, preset, min_count, folds=grid["folds"], shuffle_folds=grid["shuffle"])
    d = ts.design
    inputs = svm.SvmInputs(d.n_binary, len(d.numeric))
    train = ts.train
    if standardize:
        inputs.mean, inputs.scale = neural.moments(train, d.n_binary, len(d.numeric))
    gammas = svm.gamma_values(train, inputs)
    land = svm.sample_landmarks(train, inputs, LANDMARKS, seed)
    maps, map_keys = [], []
    for kern in grid["kernels"]:
        if kern == "linear":
            maps.append(svm.KernelMap("linear"))
            map_keys.append(("linear", None))
        else:
            for g in grid["gamma"]:
                maps.append(svm.nystrom(kern, gammas[g], land))
                map_keys.append((kern, g))
    slots = []
    for j in range(len(maps)):
        for C in grid["C"]:
            for f in range(grid["folds"]):
                slots.append(svm.ModelSlot(j, C, f))
    model = svm.fit_stacked(train, svm.StackedSvm(inputs, maps, slots, len(ts.classes)), most=GRID_PASSES)
    counts = svm.fold_counts(train, model, list(range(len(slots))), grid["folds"])
    score_fn = svm.weighted_f1_from_counts if grid["metric"] == "weighted_f1" else svm.accuracy_from_counts
    per_slot = [score_fn(c) for c in counts]
    rows, best, best_score = [], 0, -1.0
    for kern in grid["kernels"]:
        for C in grid["C"]:
            for g in grid["gamma"]:
                j = map_keys.index((kern, None if kern == "linear" else g))
                vals = [per_slot[i] for i, s in enumerate(slots) if s.map_index == j and s.C == C]
                mean = float(np.mean(vals))
                rows.append([kern, C, g, mean, False])
                if mean > best_score + 1e-12:
                    best_score, best = mean, len(rows) - 1
    rows[best][4] = True
    kernel, cost, gamma = rows[best][:3]
    classifier = PairwiseSvmClassifier(kernel=kernel, cost=cost, gamma=gamma, standardize=standardize, folds=grid["folds"] if calibrate else 0, width=d.n_binary)
    return SvmFit(ts, [tuple(r) for r in rows], classifier.fit(train), best_score)


def held_out_predictions(ts: TrainingSet, classifier: PairwiseSvmClassifier) -> DataFrame:
    """Fit on the training rows; the held-out records with ``class_scores`` and ``predicted_pathology``."""
    model = classifier.fit(ts.train, {classifier.width: ts.design.n_binary})
    return model.transform(ts.test.select("PATIENT", "PATHOLOGY", "idx", "num"))


def _kept(ts: TrainingSet, out: DataFrame) -> DataFrame:
    """The rows, computed before the training rows are released."""
    out = out.persist()
    out.count()
    ts.release()
    return out


def _accuracy_of(pred: DataFrame) -> float:
    return metrics.accuracy(pred.select(F.col("PATHOLOGY").alias("label"), F.col("predicted_pathology").alias("prediction"))).first()["accuracy"]


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5-fold validation weighted F1 of each (kernel, C, gamma) setting; the best is refit."""
    fit = fit_svm_grid(spark, data_dir, GRID_A, "clinical", 2, standardize=True)
    fit.ts.release()
    return spark.createDataFrame(fit.grid_rows, "kernel string, C double, gamma string, mean_score double, best boolean")


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a linear soft-margin SVM (C=1) on standardized clinical features."""
    ts = training_set(spark, data_dir, "clinical", 2)
    return _kept(ts, held_out_predictions(ts, PairwiseSvmClassifier(kernel="linear")).select("PATIENT", "PATHOLOGY", "predicted_pathology"))


def train_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of an RBF SVM (C=1, balanced class weights) and a polynomial SVM (C=1)."""
    ts = training_set(spark, data_dir, "clinical", 2)
    parts = [held_out_predictions(ts, PairwiseSvmClassifier(kernel=kernel, weighted=kernel == "rbf")).select(
        F.lit(kernel).alias("kernel"), "PATIENT", "PATHOLOGY", "predicted_pathology") for kernel in ("rbf", "poly")]
    return _kept(ts, parts[0].unionByName(parts[1]))


def calibrate_svm(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Calibrated class probabilities of an RBF SVM: the three most probable classes per held-out record."""
    ts = training_set(spark, data_dir, "clinical", 2)
    scored = held_out_predictions(ts, PairwiseSvmClassifier(folds=folds))
    names = F.lit(ts.classes).cast("array<string>")
    return _kept(ts, scored.select("PATIENT", "PATHOLOGY", F.posexplode(top_k("class_scores", 3)).alias("pos", "t")).select(
        "PATIENT", "PATHOLOGY", (F.col("pos") + 1).cast("int").alias("rank"),
        F.element_at(names, F.col("t.idx") + 1).alias("ranked_pathology"), F.col("t.score").alias("probability"),
    ))


def prevalence_lookup(ts: TrainingSet, threshold: float = 0.30) -> DataFrame:
    """Plan lookup from the training rows, one row per class (plans alphabetical)."""
    train = ts.train.select("PATHOLOGY", "CAREPLAN_LIST")
    spark = ts.rows.sparkSession
    classes = spark.createDataFrame([(c,) for c in ts.classes], "PATHOLOGY string")
    return rec.careplan_lookup(classes, rec.careplan_prevalence(train), threshold)


def _ranked_recommendations(scored: DataFrame, classes: list[str], lookup: DataFrame, keys: list[str]) -> DataFrame:
    names = F.lit(classes).cast("array<string>")
    ranked = scored.select(*keys, F.posexplode(top_k("class_scores", 3)).alias("pos", "t")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("rank"),
        F.element_at(names, F.col("t.idx") + 1).alias("ranked_pathology"),
        F.bround(F.col("t.score"), 4).alias("confidence"),
    )
    lk = lookup.withColumnRenamed("PATHOLOGY", "ranked_pathology")
    return ranked.join(lk, "ranked_pathology", "left").withColumn(
        "careplans", F.coalesce("careplans", F.array().cast("array<string>"))
    )


def train_tuned_svm(spark: SparkSession, data_dir: str) -> str:
    """Tune, calibrate and save a classifier of clinical features; returns its folder.

    Beside the model lie its plan lookup, the grid's scores, and the held-out
    recommendations with their evaluation.
    """
    fit = fit_svm_grid(spark, data_dir, GRID_A, "clinical", 2, standardize=True, calibrate=True)
    folder = new_run_dir(spark, "tuned_svm")
    save_model(spark, folder, fit.ts, fit.model)
    spark.createDataFrame(fit.grid_rows, "kernel string, C double, gamma string, mean_score double, best boolean") \
        .coalesce(1).write.parquet(f"{folder}/grid")
    scored = fit.model.transform(fit.ts.test.select("PATIENT", "PATHOLOGY", "CAREPLAN_LIST", "idx", "num"))
    lookup = spark.read.parquet(f"{folder}/lookup")
    _ranked_recommendations(scored, fit.model.classes, lookup, ["PATIENT", "PATHOLOGY", "CAREPLAN_LIST"]).write.parquet(f"{folder}/recommendations")
    fit.ts.release()
    recs = spark.read.parquet(f"{folder}/recommendations")
    first = recs.where(F.col("rank") == 1).select(
        F.col("PATHOLOGY").alias("label"), F.col("ranked_pathology").alias("prediction"),
        F.col("CAREPLAN_LIST").alias("true_plans"), F.col("careplans").alias("pred_plans"))
    topk = recs.groupBy("PATIENT", "PATHOLOGY").agg(
        F.first("PATHOLOGY").alias("label"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "ranked_pathology"))), lambda s: s["ranked_pathology"]).alias("topk"))
    summary = [(
        float(metrics.accuracy(first).first()["accuracy"]),
        float(metrics.weighted_f1(first).first()["weighted_f1"]),
        float(metrics.top_k_hits(topk, 3).first()["top_k_accuracy"]),
        float(metrics.sample_f1(first).first()["sample_f1"]),
    )]
    spark.createDataFrame(summary, "accuracy double, weighted_f1 double, top3_accuracy double, recommendation_f1 double") \
        .coalesce(1).write.parquet(f"{folder}/evaluation")
    return folder


def tune_svm_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three pathologies (calibrated confidence) and their prevalence plans for each held-out record."""
    folder = register(spark, data_dir, "tuned_svm", train_tuned_svm(spark, data_dir))
    return spark.read.parquet(f"{folder}/recommendations").select("PATIENT", "PATHOLOGY", "rank", "ranked_pathology", "confidence", "careplans")


def svm_request_rows(requests: DataFrame, design: feat.FeatureDesign) -> DataFrame:
    """Requests in the clinical layout: keyword matches on feature names, known symptom flags,
    AGE_BEGIN from age_begin, both symptom counts from num_symptoms; others 0."""
    names = design.names
    low = F.lit([n.lower() for n in names]).cast("array<string>")
    kws = F.filter(F.array_distinct(F.transform(F.coalesce("keywords", F.array().cast("array<string>")), lambda k: F.lower(k))),
                   lambda k: k.isNotNull())
    kw_hit = F.filter(F.sequence(F.lit(0), F.lit(len(names) - 1)),
                      lambda i: F.exists(kws, lambda k: F.element_at(low, i + 1).contains(k)))
    rs = rec.request_symptoms(requests, design.vocab.symptoms)
    sym_idx = feat.token_indices("known_symptoms", design.vocab.symptoms)
    nb = design.n_binary
    bin_idx = F.array_sort(F.array_distinct(F.concat(sym_idx, F.filter(kw_hit, lambda i: i < nb))))
    def numeric(pos, provided):
        hit = F.array_contains(kw_hit, F.lit(nb + pos))
        return F.coalesce(provided, F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))
    num = F.array(numeric(0, F.col("age_begin")), numeric(1, F.lit(None).cast("double")),
                  numeric(2, F.col("num_symptoms")), numeric(3, F.col("num_symptoms")))
    return rs.withColumn("kw_hit", kw_hit).select("request_id", "unknown_symptoms", bin_idx.alias("idx"),
                                                  num.cast("array<double>").alias("num"))


def score_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new case: top three pathologies of the saved tuned SVM with confidence and lookup plans."""
    folder = newest(spark, data_dir, "tuned_svm", train_tuned_svm)
    design, model = load_model(spark, folder)
    scored = model.transform(svm_request_rows(read_table(spark, data_dir, "scoring_requests"), design))
    recs = _ranked_recommendations(scored, model.classes, spark.read.parquet(f"{folder}/lookup"), ["request_id", "unknown_symptoms"])
    return recs.select("request_id", "rank", F.col("ranked_pathology").alias("pathology"), "confidence", "careplans", "unknown_symptoms")


def train_plain_svm(spark: SparkSession, data_dir: str) -> str:
    """Tune and save a classifier without probabilities; returns its folder, with held-out predictions and accuracies.

    It uses the by-exclusion features (plan flags included) and classes of three records or more.
    """
    fit = fit_svm_grid(spark, data_dir, GRID_B, "by_exclusion", 3, standardize=False)
    folder = new_run_dir(spark, "plain_svm")
    save_model(spark, folder, fit.ts, fit.model)
    base = _accuracy_of(held_out_predictions(fit.ts, PairwiseSvmClassifier(weighted=True, standardize=False)))
    fit.model.transform(fit.ts.test.select("PATIENT", "PATHOLOGY", "idx", "num")).drop("class_scores").write.parquet(f"{folder}/predictions")
    fit.ts.release()
    pred = spark.read.parquet(f"{folder}/predictions")
    spark.createDataFrame([(float(base), float(_accuracy_of(pred)), float(fit.cv_best))],
                          "baseline_accuracy double, tuned_accuracy double, cv_accuracy double").coalesce(1).write.parquet(f"{folder}/accuracy")
    ev = pred.select(F.col("PATHOLOGY").alias("label"), F.col("predicted_pathology").alias("prediction"))
    metrics.classification_report(ev).coalesce(1).write.parquet(f"{folder}/report")
    return folder


def with_frequent_plans(spark: SparkSession, data_dir: str, predicted: DataFrame, pathology: str) -> DataFrame:
    """Predictions with the three plans most often seen with the predicted pathology."""
    _, ranked, fallback = frequency_parts(spark, data_dir)
    plans = rec.recommend_by_frequency(predicted.select(F.col(pathology).alias("pathology")).distinct(), ranked, fallback)
    return predicted.join(plans.select(F.col("pathology").alias(pathology), "careplans"), pathology, "left")


def train_plain_svm_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a newly tuned plain SVM, each with its three most frequent plans."""
    folder = register(spark, data_dir, "plain_svm", train_plain_svm(spark, data_dir))
    pred = spark.read.parquet(f"{folder}/predictions")
    return with_frequent_plans(spark, data_dir, pred, "predicted_pathology").select("PATIENT", "PATHOLOGY", "predicted_pathology", "careplans")


def frequency_parts(spark: SparkSession, data_dir: str):
    from careweave.plans.recommendation import frequency_recommender

    return frequency_recommender(spark, data_dir)


def plain_request_rows(requests: DataFrame, design: feat.FeatureDesign) -> DataFrame:
    """Requests in the by-exclusion layout: known symptom flags, both counts from num_symptoms."""
    rs = rec.build_request_features(requests, design.vocab.symptoms)
    idx = feat.token_indices("known_symptoms", design.vocab.symptoms)
    return rs.select("request_id", idx.alias("idx"),
                     F.array(F.col("num_symptoms"), F.col("num_symptoms")).cast("array<double>").alias("num"))


def predict_pathology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring request's pathology from the saved plain SVM."""
    design, model = load_model(spark, newest(spark, data_dir, "plain_svm", train_plain_svm))
    scored = model.transform(plain_request_rows(read_table(spark, data_dir, "scoring_requests"), design))
    return scored.select("request_id", F.col("predicted_pathology").alias("pathology"))


def predict_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's predicted pathology with its three most frequent plans."""
    return with_frequent_plans(spark, data_dir, predict_pathology(spark, data_dir), "pathology").select("request_id", "pathology", "careplans")
