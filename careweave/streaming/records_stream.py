"""Maintaining the record table while symptom and care-plan files keep arriving.

Each micro-batch of either stream is landed under its batch id (a replayed
batch overwrites its own folder, so nothing is counted twice). Once all files
that are there have landed, their orphan rows go to quarantine and the record
table is upserted by key: the records of the patients that the new rows touched
are rebuilt from all landed rows of those patients and replace their previous
versions. A run thus does this once, however many files arrived. Late care-plan
rows simply land and count. A restart with the same checkpoint resumes after the
last landed batch, and rows that landed before a stop are taken up. The final
table equals a one-shot preparation over all input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.functions.text import clean_id
from careweave.operators.records import RECORD_COLUMNS, Preparation, orphan_rows
from careweave.session import path_exists, table_stream
from careweave.sources.raw import CAREPLANS_SCHEMA, SYMPTOMS_SCHEMA, null_spellings

STREAM_COLUMNS = ["PATIENT", "PATHOLOGY", "SYMPTOM_LIST", "CAREPLAN_LIST", "NUM_SYMPTOMS_COMPUTED", "NUM_CAREPLANS"]


def _loaded(df: DataFrame, schema) -> DataFrame:
    return df.select(*[null_spellings(f.name).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
                       for f in schema.fields])


class RecordStream:
    """Record maintenance over two file streams and a static patients table."""

    def __init__(self, spark: SparkSession, patients: DataFrame, work_dir: str):
        self.spark, self.patients, self.work = spark, patients, work_dir.rstrip("/")

    def _path(self, *parts) -> str:
        return "/".join([self.work, *parts])

    def _landed(self, table: str, schema) -> DataFrame | None:
        """All rows that have arrived, with their ``batch``; None before the first."""
        path = self._path("landing", table)
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else None

    def commits(self) -> list:
        """(version, table, batch) of every batch in the records, oldest first. Both streams share one sequence of versions."""
        path = self._path("records", "_committed")
        return sorted(self.spark.read.parquet(path).select("version", "table", "batch").collect()) if path_exists(self.spark, path) else []

    def records(self) -> DataFrame | None:
        done = self.commits()
        return self.spark.read.parquet(self._path("records", f"v={done[-1]['version']}")) if done else None

    def _apply(self, table: str) -> None:
        """Bring the records up to date with the landed batches of ``table`` that are not in them yet."""
        done = self.commits()
        symptoms, careplans = self._landed("symptoms", SYMPTOMS_SCHEMA), self._landed("careplans", CAREPLANS_SCHEMA)
        landed = symptoms if table == "symptoms" else careplans
        if landed is None:
            return
        rows = landed.where(F.col("batch") > max((c["batch"] for c in done if c["table"] == table), default=-1))
        batches = sorted(r["batch"] for r in rows.select("batch").distinct().collect())
        if not batches:
            return
        version = done[-1]["version"] + 1 if done else 0
        orphan_rows(rows.drop("batch"), self.patients, table).write.mode("overwrite").parquet(self._path("quarantine", table, f"v={version}"))
        self._fresh(rows, symptoms, careplans).write.mode("overwrite").parquet(self._path("records", f"v={version}"))
        self.spark.createDataFrame([(version, table, b) for b in batches], "version long, table string, batch long").coalesce(1) \
            .write.mode("append").parquet(self._path("records", "_committed"))

    def _fresh(self, rows: DataFrame, symptoms: DataFrame | None, careplans: DataFrame | None) -> DataFrame:
        """The records after the arrival of ``rows``, which are among the landed ones."""
        if symptoms is None or careplans is None:  # a complete record needs both
            none = [self.spark.createDataFrame([], schema) for schema in (SYMPTOMS_SCHEMA, CAREPLANS_SCHEMA)]
            return Preparation(self.patients, *none).complete.select(*RECORD_COLUMNS).limit(0)
        previous = self.records()
        if previous is None or previous.isEmpty():  # nothing to keep: all records are new
            return Preparation(self.patients, symptoms, careplans).complete.select(*RECORD_COLUMNS)
        touched = rows.select(clean_id("PATIENT").alias("PATIENT")).distinct()
        theirs = [df.join(touched, clean_id(df["PATIENT"]) == touched["PATIENT"], "left_semi") for df in (symptoms, careplans)]
        fresh = Preparation(self.patients, *theirs).complete.select(*RECORD_COLUMNS)
        return previous.join(touched, "PATIENT", "left_anti").unionByName(fresh)

    def run(self, source_dir: str, table: str, checkpoint: str) -> None:
        """Process the files of ``table`` that are there now and not yet in the records."""
        schema = SYMPTOMS_SCHEMA if table == "symptoms" else CAREPLANS_SCHEMA

        def land(batch: DataFrame, batch_id: int) -> None:
            _loaded(batch, schema).write.mode("overwrite").parquet(self._path("landing", table, f"batch={batch_id}"))

        writer = table_stream(self.spark, source_dir, table, schema).writeStream.foreachBatch(land)
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        self._apply(table)
