"""Streaming jobs over the raw tables' files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.plans.sqltext import PREPARATION_CTES
from careweave.session import new_run_dir
from careweave.sources.raw import CAREPLANS_SCHEMA, read_table, table_path
from careweave.streaming.records_stream import STREAM_COLUMNS, RecordStream
from careweave.streaming.upsert import PLAN_COLUMNS, CareplanUpsert, replaced_rows


def careplan_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the care-plan file into a merged table keyed by plan id, replays the
    same input once more (which must change nothing), and returns the table."""
    run = new_run_dir(spark, "careplan_upsert")
    table = CareplanUpsert(spark, data_dir, f"{run}/table", f"{run}/checkpoint").run().select(*PLAN_COLUMNS)
    rows = spark.read.schema(CAREPLANS_SCHEMA).parquet(table_path(data_dir, "careplans")).withColumn("_seq", F.monotonically_increasing_id())
    if not replaced_rows(table, rows).isEmpty():
        raise AssertionError("merging the same rows again changed the table")
    return table


def prepare_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintains the record table from the symptom and care-plan streams (patients static),
    stopping and restarting between them, and returns the final table."""
    run = new_run_dir(spark, "prepare_records_stream")
    patients = read_table(spark, data_dir, "patients")
    job = RecordStream(spark, patients, f"{run}/state")
    job.run(data_dir, "symptoms", f"{run}/checkpoints/symptoms")
    # Restart: the same checkpoint resumes after the committed batch.
    job = RecordStream(spark, patients, f"{run}/state")
    job.run(data_dir, "symptoms", f"{run}/checkpoints/symptoms")
    job.run(data_dir, "careplans", f"{run}/checkpoints/careplans")
    return job.records().select(*STREAM_COLUMNS)


PREPARE_RECORDS_STREAM_SQL = PREPARATION_CTES + """
SELECT PATIENT, PATHOLOGY, SYMPTOM_LIST, CAREPLAN_LIST, NUM_SYMPTOMS_COMPUTED, NUM_CAREPLANS FROM complete"""

# Per Id: latest START, then latest STOP (null latest); rows sharing an Id that
# tie on both are copies, so any of them gives the same values.
CAREPLAN_UPSERT_SQL = """
SELECT Id, START, STOP, PATIENT, ENCOUNTER, CODE, DESCRIPTION, REASONCODE, REASONDESCRIPTION FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY START DESC NULLS LAST, (STOP IS NULL) DESC, STOP DESC NULLS LAST) AS r
  FROM careplans) WHERE r = 1"""
