"""The library's encoder and classifiers as Spark ML pipeline stages that can be saved.

``Pipeline(stages=[RecordEncoder(), PairwiseSvmClassifier()]).fit(records)`` gives
a ``PipelineModel`` that scores record tables. Saved and loaded, in this session
or another, it scores them the same.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.functions.scores import argmax
from careweave.models import neural
from careweave.models.pairwise import PairwiseSvm, fit_pairwise, score_pairwise
from careweave.models.svm import KernelMap, SvmInputs, gamma_values
from careweave.operators import features, sampling
from careweave.operators.util import lookup_map
from careweave.sources import persist


class _StateWriter(MLWriter):
    def __init__(self, model: FittedStage):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        about, arrays = self.model.state()
        persist.save_params(self.sparkSession, arrays, about, f"{path}/state")
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)  # last: it marks a complete model


class _StateReader(MLReader):
    def __init__(self, kind: type[FittedStage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> FittedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        arrays, about = persist.load_params(self.sparkSession, f"{path}/state")
        return self.kind.from_state(about, arrays)._resetUid(metadata["uid"])


class FittedStage(Model, MLWritable, MLReadable):
    """A fitted stage that is saved as named arrays and a description in JSON."""

    def state(self) -> tuple[dict, dict[str, np.ndarray]]:
        raise NotImplementedError

    @classmethod
    def from_state(cls, about: dict, arrays: dict[str, np.ndarray]) -> FittedStage:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls)


class RecordEncoderModel(FittedStage):
    """Adds ``idx`` (positions of the flags that are 1) and ``num`` (scaled numbers) to records."""

    def __init__(self, design: features.FeatureDesign):
        super().__init__()
        self.design = design

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.design.encode(dataset, keep=dataset.columns)

    def state(self) -> tuple[dict, dict[str, np.ndarray]]:
        d = self.design
        about = {"symptoms": d.vocab.symptoms, "careplans": d.vocab.careplans, "dummies": d.dummies.values, "least": d.stats.first, "most": d.stats.second, "preset": d.preset}
        return about, {}

    @classmethod
    def from_state(cls, about: dict, arrays: dict[str, np.ndarray]) -> RecordEncoderModel:
        vocabulary = features.Vocabulary(about["symptoms"], about["careplans"])
        stats = features.ColumnStats(about["least"], about["most"])
        return cls(features.FeatureDesign(vocabulary, features.Dummies(about["dummies"]), stats, about["preset"]))


class RecordEncoder(Estimator, DefaultParamsWritable, DefaultParamsReadable):
    """Learns the feature layout of a record table."""

    preset = Param(Params._dummy(), "preset", "which features: " + ", ".join(features.PRESETS), TypeConverters.toString)

    @keyword_only
    def __init__(self, *, preset: str = "clinical"):
        super().__init__()
        self._setDefault(preset="clinical")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RecordEncoderModel:
        return RecordEncoderModel(features.fit_clinical_design(dataset, self.getOrDefault(self.preset)))


class PairwiseSvmModel(FittedStage):
    """Adds ``class_scores`` (votes, or probabilities if the pairs are calibrated) and ``predicted_pathology``; drops idx and num."""

    def __init__(self, machine: PairwiseSvm, classes: list[str], calibrated: bool):
        super().__init__()
        self.machine, self.classes, self.calibrated = machine, classes, calibrated

    def _transform(self, dataset: DataFrame) -> DataFrame:
        known = dataset.withColumn("idx", F.filter("idx", lambda i: i < self.machine.inputs.n_binary))
        keep = [c for c in dataset.columns if c not in ("idx", "num")]
        scored = score_pairwise(known, self.machine, keep, self.calibrated)
        return scored.withColumn("predicted_pathology", F.element_at(F.lit(self.classes).cast("array<string>"), argmax("class_scores") + 1))

    def state(self) -> tuple[dict, dict[str, np.ndarray]]:
        m = self.machine
        about = {"classes": self.classes, "calibrated": self.calibrated, "kernel": m.kernel.kind, "gamma": m.kernel.gamma, "n_binary": m.inputs.n_binary, "n_numeric": m.inputs.n_numeric}
        return about, {"vectors": m.vectors, "owners": m.owners, "weights": m.weights, "biases": m.biases, "slopes": m.slopes, "offsets": m.offsets, "mean": m.inputs.mean, "scale": m.inputs.scale}

    @classmethod
    def from_state(cls, about: dict, arrays: dict[str, np.ndarray]) -> PairwiseSvmModel:
        inputs = SvmInputs(about["n_binary"], about["n_numeric"], arrays["mean"], arrays["scale"])
        tables = [arrays[k] for k in ("weights", "biases", "slopes", "offsets")]
        machine = PairwiseSvm(inputs, KernelMap(about["kernel"], about["gamma"]), arrays["vectors"], arrays["owners"].astype(np.int64), *tables)
        return cls(machine, about["classes"], about["calibrated"])


class PairwiseSvmClassifier(Estimator, DefaultParamsWritable, DefaultParamsReadable):
    """Learns to predict PATHOLOGY from encoded records (PATIENT, PATHOLOGY, idx, num), with a problem for each pair of classes."""

    kernel = Param(Params._dummy(), "kernel", "linear, rbf or poly", TypeConverters.toString)
    gamma = Param(Params._dummy(), "gamma", "kernel width: scale, auto or a number", TypeConverters.toString)
    cost = Param(Params._dummy(), "cost", "the most that a row may weigh (C)", TypeConverters.toFloat)
    weighted = Param(Params._dummy(), "weighted", "whether rare classes cost more", TypeConverters.toBoolean)
    standardize = Param(Params._dummy(), "standardize", "whether inputs get mean 0 and deviation 1", TypeConverters.toBoolean)
    folds = Param(Params._dummy(), "folds", "folds to calibrate probabilities on; 0 gives votes", TypeConverters.toInt)
    classRows = Param(Params._dummy(), "classRows", "rows of each class to learn from, at most", TypeConverters.toInt)
    width = Param(Params._dummy(), "width", "number of flags; 0 takes those that appear", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "chooses rows and folds", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, kernel: str = "rbf", gamma: str = "scale", cost: float = 1.0, weighted: bool = False, standardize: bool = True, folds: int = 0, classRows: int = 1000, width: int = 0, seed: int = 42):
        super().__init__()
        self._setDefault(kernel="rbf", gamma="scale", cost=1.0, weighted=False, standardize=True, folds=0, classRows=1000, width=0, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PairwiseSvmModel:
        of = lambda name: self.getOrDefault(getattr(self, name))
        counts = {r["PATHOLOGY"]: r["count"] for r in dataset.where("PATHOLOGY is not null").groupBy("PATHOLOGY").count().collect()}  # one row a class
        classes = sorted(counts)
        rows = dataset.where("PATHOLOGY is not null").select("PATIENT", "PATHOLOGY", "idx", "num")
        if of("folds"):
            rows = sampling.stratified_folds(rows, k=of("folds"))
        else:
            rows = rows.withColumn("fold", F.lit(-1))
        total = sum(counts.values())
        rows = rows.withColumn("y", F.element_at(lookup_map(classes, list(range(len(classes)))), F.col("PATHOLOGY")).cast("int"))
        rows = rows.withColumn("w", F.element_at(F.lit([total / (len(classes) * counts[c]) for c in classes]), F.col("y") + 1).cast("double")).persist()
        n_binary, n_numeric = rows.agg(F.coalesce(F.max(F.array_max("idx")) + 1, F.lit(0)), F.coalesce(F.max(F.size("num")), F.lit(0))).first()
        inputs = SvmInputs(max(n_binary, of("width")), n_numeric)
        size = inputs.n_binary + n_numeric
        inputs.mean, inputs.scale = neural.moments(rows, inputs.n_binary, n_numeric) if of("standardize") else (np.zeros(size), np.ones(size))
        gamma = gamma_values(rows, inputs)[of("gamma")] if of("gamma") in ("scale", "auto") else float(of("gamma"))
        machine = fit_pairwise(rows, inputs, KernelMap(of("kernel"), gamma), of("cost"), len(classes), weighted=of("weighted"), folds=of("folds"), class_rows=of("classRows"), seed=of("seed"))
        rows.unpersist()
        return PairwiseSvmModel(machine, classes, bool(of("folds")))


class TwoHeadNetworkModel(FittedStage):
    """Adds ``class_scores`` and ``plan_scores``, the network's scores of pathologies and care plans; drops idx and num."""

    def __init__(self, spec: neural.NetSpec, params: dict[str, np.ndarray], classes: list[str], plans: list[str]):
        super().__init__()
        self.spec, self.weights, self.classes, self.plans = spec, params, classes, plans

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return neural.score(dataset, self.spec, self.weights, [c for c in dataset.columns if c not in ("idx", "num")])

    def state(self) -> tuple[dict, dict[str, np.ndarray]]:
        s = self.spec
        sizes = [s.n_binary, s.n_numeric, list(s.hidden), s.n_classes, s.n_plans, s.dropout, s.dropout_layers]
        scaling = {} if s.mean is None else {"input_mean": s.mean, "input_scale": s.scale}
        return {"sizes": sizes, "classes": self.classes, "plans": self.plans}, self.weights | scaling

    @classmethod
    def from_state(cls, about: dict, arrays: dict[str, np.ndarray]) -> TwoHeadNetworkModel:
        n_binary, n_numeric, hidden, *rest = about["sizes"]
        mean, scale = arrays.pop("input_mean", None), arrays.pop("input_scale", None)
        return cls(neural.NetSpec(n_binary, n_numeric, tuple(hidden), *rest, mean, scale), arrays, about["classes"], about["plans"])
