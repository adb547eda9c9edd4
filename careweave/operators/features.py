"""Feature encoding: vocabulary, multi-hot and one-hot flags, scalers, presets.

Vocabularies (distinct symptom tokens and plan names) and demographic values
name a model's inputs, so they are held on the driver with the model and used
as literal lookups inside narrow projections; no record-sized shuffle is needed
to encode a record.
"""

from __future__ import annotations

import math
from contextlib import contextmanager
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careweave.operators.util import lookup_map

SYMPTOM_PREFIX = "SYMPTOM__"
CAREPLAN_PREFIX = "CAREPLAN__"
DEMOGRAPHICS = ("GENDER", "RACE", "ETHNICITY")
SCALED_COLUMNS = ("AGE_BEGIN", "AGE_END", "NUM_SYMPTOMS", "NUM_SYMPTOMS_COMPUTED", "NUM_CAREPLANS")
KIND_PREFIX = {"symptom": SYMPTOM_PREFIX, "careplan": CAREPLAN_PREFIX}
KIND_LIST = {"symptom": "SYMPTOM_LIST", "careplan": "CAREPLAN_LIST"}


def build_vocabulary(records: DataFrame) -> DataFrame:
    """Distinct symptom tokens and plans with their 0-based position in sorted order."""
    parts = [
        records.select(F.lit(kind).alias("kind"), F.explode(KIND_LIST[kind]).alias("token")).distinct()
        for kind in ("symptom", "careplan")
    ]
    toks = parts[0].unionByName(parts[1])
    w = Window.partitionBy("kind").orderBy("token")
    return toks.select(
        "kind",
        "token",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        F.concat(
            F.when(F.col("kind") == "symptom", F.lit(SYMPTOM_PREFIX)).otherwise(F.lit(CAREPLAN_PREFIX)),
            F.col("token"),
        ).alias("feature"),
    )


@dataclass
class Vocabulary:
    """Sorted tokens per kind, held on the driver as the layout of a model's inputs."""

    symptoms: list[str]
    careplans: list[str]

    @classmethod
    def from_records(cls, records: DataFrame) -> "Vocabulary":
        return cls.from_table(build_vocabulary(records))

    @classmethod
    def from_table(cls, vocab: DataFrame) -> "Vocabulary":
        rows = vocab.select("kind", "token", "idx").collect()
        by_kind: dict[str, list] = {"symptom": [], "careplan": []}
        for r in sorted(rows, key=lambda r: (r["kind"], r["idx"])):
            by_kind[r["kind"]].append(r["token"])
        return cls(by_kind["symptom"], by_kind["careplan"])

    def tokens(self, kind: str) -> list[str]:
        return self.symptoms if kind == "symptom" else self.careplans

    def features(self, kind: str) -> list[str]:
        return [KIND_PREFIX[kind] + t for t in self.tokens(kind)]


def token_indices(list_col, tokens: list[str]) -> Column:
    """Sorted vocabulary positions of the known tokens of an array column."""
    m = lookup_map(tokens, list(range(len(tokens))))
    idx = F.transform(F.array_distinct(F.col(list_col) if isinstance(list_col, str) else list_col), lambda t: F.try_element_at(m, t))
    return F.array_sort(F.filter(idx, lambda i: i.isNotNull()))


def multi_hot_long(records: DataFrame) -> DataFrame:
    """One row per (record, feature) whose token is in the record's list, value 1."""
    parts = [
        records.select("PATIENT", "PATHOLOGY", F.explode(F.array_distinct(KIND_LIST[kind])).alias("token")).select(
            "PATIENT", "PATHOLOGY", F.concat(F.lit(KIND_PREFIX[kind]), F.col("token")).alias("feature"), F.lit(1).alias("value")
        )
        for kind in ("symptom", "careplan")
    ]
    return parts[0].unionByName(parts[1])


def multi_hot_vectors(records: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Records with one 0/1 vector per kind, in vocabulary order.

    Each position tests its token (a sorted literal array) against the record's
    list, so no per-row index list is rebuilt per position.
    """
    from pyspark.ml.functions import array_to_vector

    out = records
    for kind in ("symptom", "careplan"):
        toks = F.lit(list(vocab.tokens(kind))).cast("array<string>")
        lst = F.col(KIND_LIST[kind])
        flags = F.transform(toks, lambda t: F.when(F.array_contains(lst, t), F.lit(1.0)).otherwise(F.lit(0.0)))
        out = out.withColumn(f"{kind}_vector", array_to_vector(flags))
    return out


def flags_to_names(df: DataFrame, feature_names: list[str], prefix: str) -> Column:
    """Names (prefix removed) of the 0/1 columns equal to 1, in the given order."""
    names = [c for c in feature_names if c.startswith(prefix)]
    return F.array_compact(F.array(*[F.when(F.col(f"`{c}`") == 1, F.lit(c[len(prefix):])) for c in names])).cast(
        "array<string>"
    )


@dataclass
class Dummies:
    """Distinct raw demographic values per attribute, in sorted order."""

    values: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def from_records(cls, records: DataFrame, cols=DEMOGRAPHICS) -> "Dummies":
        parts = [records.select(F.lit(c).alias("attr"), F.col(c).alias("value")).where(F.col(c).isNotNull()).distinct() for c in cols]
        tbl = parts[0]
        for p in parts[1:]:
            tbl = tbl.unionByName(p)
        rows = tbl.collect()
        vals = {c: sorted(r["value"] for r in rows if r["attr"] == c) for c in cols}
        return cls(vals)

    def names(self) -> list[str]:
        out = []
        for c, vs in self.values.items():
            out += [f"{c}_{v}" for v in vs] + [f"{c}_nan"]
        return out

    def flag_columns(self) -> list[Column]:
        cols = []
        for c, vs in self.values.items():
            for v in vs:
                cols.append(F.coalesce(F.col(c) == F.lit(v), F.lit(False)).cast("int").alias(f"{c}_{v}"))
            cols.append(F.col(c).isNull().cast("int").alias(f"{c}_nan"))
        return cols

    def indices(self, offset: int = 0) -> Column:
        """Positions (from ``offset``) of the dummies equal to 1, one per attribute."""
        pos = offset
        per_attr = []
        for c, vs in self.values.items():
            m = lookup_map(vs, list(range(pos, pos + len(vs))))
            nan_pos = pos + len(vs)
            per_attr.append(F.when(F.col(c).isNull(), F.lit(nan_pos)).otherwise(F.try_element_at(m, F.col(c))))
            pos = nan_pos + 1
        return F.filter(F.array(*per_attr), lambda i: i.isNotNull())


def one_hot_long(records: DataFrame, dummies: Dummies) -> DataFrame:
    """One row per (record, dummy): 1 where the record's raw value matches, else 0."""
    entries = []
    for c, vs in dummies.values.items():
        for v in vs:
            entries.append(F.struct(F.lit(f"{c}_{v}").alias("dummy"), F.coalesce(F.col(c) == F.lit(v), F.lit(False)).cast("int").alias("value")))
        entries.append(F.struct(F.lit(f"{c}_nan").alias("dummy"), F.col(c).isNull().cast("int").alias("value")))
    return records.select("PATIENT", "PATHOLOGY", F.explode(F.array(*entries)).alias("d")).select(
        "PATIENT", "PATHOLOGY", "d.dummy", "d.value"
    )


@dataclass
class ColumnStats:
    """Per-column statistics kept for scoring: min/max or mean/deviation."""

    first: dict[str, float]
    second: dict[str, float]

    def to_rows(self, kind: str) -> list[tuple]:
        return [(kind, c, float(self.first[c]), float(self.second[c])) for c in self.first]


def fit_min_max(df: DataFrame, cols=SCALED_COLUMNS) -> ColumnStats:
    """Min and max of each column (one aggregate)."""
    row = df.agg(*[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols]).first()
    return ColumnStats({c: row[f"min_{c}"] for c in cols}, {c: row[f"max_{c}"] for c in cols})


def apply_min_max(df: DataFrame, stats: ColumnStats) -> DataFrame:
    """(x - min) / (max - min); a column whose min equals max becomes 0."""
    out = df
    for c, lo in stats.first.items():
        hi = stats.second[c]
        if lo is None or hi is None or not hi > lo:
            out = out.withColumn(c, F.lit(0.0))
        else:
            out = out.withColumn(c, (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo)))
    return out


def fit_standard(train: DataFrame, cols) -> ColumnStats:
    """Mean and population standard deviation of each column over training rows."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return ColumnStats({c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols})


def apply_standard(df: DataFrame, stats: ColumnStats) -> DataFrame:
    """z = (x - mean) / sd, with a zero (or undefined) deviation replaced by 1."""
    out = df
    for c, m in stats.first.items():
        sd = stats.second[c]
        sd = 1.0 if (sd is None or sd == 0 or math.isnan(sd)) else float(sd)
        out = out.withColumn(c, (F.col(c).cast("double") - F.lit(float(m or 0.0))) / F.lit(sd))
    return out


@contextmanager
def case_sensitive(spark):
    """Resolve column names case-sensitively inside the block.

    Dummy and flag names come from the data, and two of them may differ only
    in case (``GENDER_F`` and ``GENDER_f``); the wide table must keep both.
    """
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def feature_table(records: DataFrame, vocab: Vocabulary, dummies: Dummies, stats: ColumnStats) -> DataFrame:
    """The wide feature table: key, label, lists, scaled numbers, 0/1 flags, dummies.

    Column order: PATIENT, PATHOLOGY, AGE_BEGIN, AGE_END, NUM_SYMPTOMS,
    SYMPTOM_LIST, CAREPLAN_LIST, NUM_CAREPLANS, SYMPTOM__*, NUM_SYMPTOMS_COMPUTED,
    CAREPLAN__*, GENDER_*, RACE_*, ETHNICITY_*.
    """
    scaled = apply_min_max(records, stats)
    sym = [F.array_contains("SYMPTOM_LIST", F.lit(t)).cast("int").alias(SYMPTOM_PREFIX + t) for t in vocab.symptoms]
    plan = [F.array_contains("CAREPLAN_LIST", F.lit(t)).cast("int").alias(CAREPLAN_PREFIX + t) for t in vocab.careplans]
    return scaled.select(
        "PATIENT",
        "PATHOLOGY",
        "AGE_BEGIN",
        "AGE_END",
        "NUM_SYMPTOMS",
        "SYMPTOM_LIST",
        "CAREPLAN_LIST",
        "NUM_CAREPLANS",
        *sym,
        "NUM_SYMPTOMS_COMPUTED",
        *plan,
        *dummies.flag_columns(),
    )


# Roles of feature-table columns, recovered from names alone.
KEY_COLUMNS = ("PATIENT",)
LABEL_COLUMN = "PATHOLOGY"
LIST_COLUMNS = ("SYMPTOM_LIST", "CAREPLAN_LIST")
DEMOGRAPHIC_PREFIXES = ("GENDER_", "RACE_", "ETHNICITY_")


def column_role(name: str) -> str:
    if name in KEY_COLUMNS:
        return "key"
    if name == LABEL_COLUMN:
        return "label"
    if name in LIST_COLUMNS:
        return "list"
    if name.startswith(SYMPTOM_PREFIX):
        return "symptom"
    if name.startswith(CAREPLAN_PREFIX):
        return "careplan"
    if name.startswith(DEMOGRAPHIC_PREFIXES):
        return "demographic"
    if name in SCALED_COLUMNS:
        return "numeric"
    return "other"


PRESETS = ("clinical", "symptoms", "by_exclusion", "all_numeric")


def select_features(columns: list[str], preset: str) -> list[str]:
    """Feature columns of a preset, in table order.

    clinical: symptom flags, dummies, both ages, NUM_SYMPTOMS, NUM_SYMPTOMS_COMPUTED.
    symptoms: symptom flags. by_exclusion: everything but key, label, lists and
    ages (plan flags and counts included). all_numeric: every numeric column,
    plan flags and NUM_CAREPLANS included.
    """
    roles = {c: column_role(c) for c in columns}
    if preset == "clinical":
        sym = [c for c in columns if roles[c] == "symptom"]
        demo = [c for c in columns if roles[c] == "demographic"]
        num = [c for c in ("AGE_BEGIN", "AGE_END", "NUM_SYMPTOMS", "NUM_SYMPTOMS_COMPUTED") if c in columns]
        return sym + demo + num
    if preset == "symptoms":
        return [c for c in columns if roles[c] == "symptom"]
    if preset == "by_exclusion":
        drop = {"PATIENT", "PATHOLOGY", "SYMPTOM_LIST", "CAREPLAN_LIST", "AGE_BEGIN", "AGE_END", "NUM_CAREPLANS"}
        return [c for c in columns if c not in drop and roles[c] != "key"]
    if preset == "all_numeric":
        return [c for c in columns if roles[c] in ("symptom", "careplan", "demographic", "numeric")]
    raise ValueError(f"unknown preset: {preset}")


def is_leaky(columns: list[str]) -> bool:
    """True when plan columns (derived from the label) are among the features."""
    return any(column_role(c) == "careplan" or c == "NUM_CAREPLANS" for c in columns)


CLINICAL_NUMERIC = ("AGE_BEGIN", "AGE_END", "NUM_SYMPTOMS", "NUM_SYMPTOMS_COMPUTED")

# Compact layouts of the four presets: binary blocks, then numeric columns.
PRESET_LAYOUT = {
    "clinical": (("symptom", "demographic"), CLINICAL_NUMERIC),
    "symptoms": (("symptom",), ()),
    "by_exclusion": (("symptom", "careplan", "demographic"), ("NUM_SYMPTOMS", "NUM_SYMPTOMS_COMPUTED")),
    "all_numeric": (("symptom", "careplan", "demographic"), SCALED_COLUMNS),
}


@dataclass
class FeatureDesign:
    """A preset's feature layout in compact form.

    Features are the preset's binary blocks in order (symptom flags in
    vocabulary order, plan flags in vocabulary order, demographic dummies with
    each attribute's sorted values then its _nan), followed by its numeric
    columns (min-max scaled). A row is encoded as ``idx`` (positions of the
    binary features equal to 1) and ``num`` (the numbers): the same vector as
    the wide table's columns, without one column per token.
    """

    vocab: Vocabulary
    dummies: Dummies
    stats: ColumnStats
    preset: str = "clinical"

    @property
    def blocks(self):
        return PRESET_LAYOUT[self.preset][0]

    @property
    def numeric(self):
        return PRESET_LAYOUT[self.preset][1]

    def block_names(self, block: str) -> list[str]:
        if block == "demographic":
            return self.dummies.names()
        return self.vocab.features(block)

    @property
    def names(self) -> list[str]:
        out = []
        for b in self.blocks:
            out += self.block_names(b)
        return out + list(self.numeric)

    @property
    def n_binary(self) -> int:
        return sum(len(self.block_names(b)) for b in self.blocks)

    @property
    def dim(self) -> int:
        return self.n_binary + len(self.numeric)

    def with_preset(self, preset: str) -> "FeatureDesign":
        return FeatureDesign(self.vocab, self.dummies, self.stats, preset)

    def encode(self, records: DataFrame, keep=("PATIENT", "PATHOLOGY", "CAREPLAN_LIST")) -> DataFrame:
        scaled = apply_min_max(records, self.stats)
        parts, offset = [], 0
        for b in self.blocks:
            if b == "demographic":
                parts.append(self.dummies.indices(offset=offset))
            else:
                idx = token_indices(KIND_LIST[b], self.vocab.tokens(b))
                parts.append(F.transform(idx, lambda i: i + F.lit(offset)))
            offset += len(self.block_names(b))
        idx = F.concat(*parts) if parts else F.array().cast("array<int>")
        return scaled.select(
            *[c for c in keep if c in records.columns],
            idx.alias("idx"),
            F.array(*[F.col(c).cast("double") for c in self.numeric]).cast("array<double>").alias("num"),
        )


ClinicalDesign = FeatureDesign


def fit_clinical_design(records: DataFrame, preset: str = "clinical") -> FeatureDesign:
    """Vocabulary, demographic values and min-max statistics of a record table."""
    return FeatureDesign(Vocabulary.from_records(records), Dummies.from_records(records), fit_min_max(records), preset)


def kernel_gamma(encoded: DataFrame, dim: int) -> DataFrame:
    """'scale' = 1 / (d * population variance of all cells) (1 if that variance is 0); 'auto' = 1 / d."""
    nnz = F.size("idx").cast("double")
    s1 = nnz + F.aggregate("num", F.lit(0.0), lambda a, x: a + x)
    s2 = nnz + F.aggregate("num", F.lit(0.0), lambda a, x: a + x * x)
    row = encoded.agg(F.count(F.lit(1)).alias("n"), F.sum(s1).alias("s1"), F.sum(s2).alias("s2")).first()
    cells = float(row["n"]) * dim
    mean = row["s1"] / cells if cells else 0.0
    var = (row["s2"] / cells - mean * mean) if cells else 0.0
    scale = 1.0 / (dim * var) if var > 0 else 1.0
    spark = encoded.sparkSession
    return spark.createDataFrame([("scale", float(scale)), ("auto", 1.0 / dim)], "mode string, gamma double")


def normalize_column_names(columns: list[str]) -> list[tuple[str, str, bool]]:
    """Each column with its name stripped and in lower case, and whether another column gets the same name."""
    names = [c.strip().lower() for c in columns]
    uses = Counter(names)
    return [(c, n, uses[n] > 1) for c, n in zip(columns, names, strict=True)]


def align_features(saved: list[str], available: set[str]) -> list[tuple[str, int, bool, int | None]]:
    """A saved model's columns, in saved order, with their place among those that a new table has."""
    rows, place = [], 0
    for position, name in enumerate(saved):
        kept = name in available
        rows.append((name, position, kept, place if kept else None))
        place += kept
    return rows
