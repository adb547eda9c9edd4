"""Care-plan upsert rule and streamed record maintenance."""

import datetime as dt

from pyspark.sql import functions as F

from careweave.plans import streams
from careweave.plans.common import load_preparation
from careweave.plans.sqltext import PREPARATION_CTES
from careweave.sources.raw import read_table
from careweave.streaming.records_stream import RecordStream
from tests.conftest import duck_for


def _rows(spark, data):
    return spark.createDataFrame(data, "Id string, START timestamp, STOP timestamp, DESCRIPTION string, _seq long")


def test_stream_equals_batch(spark, small_dir):
    got = {(r.PATIENT, r.PATHOLOGY, tuple(r.SYMPTOM_LIST), tuple(r.CAREPLAN_LIST))
           for r in streams.prepare_records_stream(spark, small_dir).collect()}
    exp = duck_for(small_dir).execute(PREPARATION_CTES + " SELECT PATIENT, PATHOLOGY, SYMPTOM_LIST, CAREPLAN_LIST FROM complete").fetchall()
    assert got == {(a, b, tuple(c), tuple(e)) for a, b, c, e in exp}


def test_interleaved_part_files_and_restarts_equal_batch(spark, small_dir, tmp_path):
    """Tables in folders of several files, both streams in turn, each run a restart."""
    data = str(tmp_path)
    for table in ("symptoms", "careplans"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(4)
        for part, rest in enumerate(rows.randomSplit([1.0, 1.0], seed=3)):
            rest.write.parquet(f"{data}/{part}/{table}.parquet")
    patients = read_table(spark, small_dir, "patients")
    for part in (0, 1):
        for table in ("symptoms", "careplans"):
            spark.read.parquet(f"{data}/{part}/{table}.parquet").coalesce(2).write.mode("append").parquet(f"{data}/all/{table}.parquet")
            RecordStream(spark, patients, f"{data}/state").run(f"{data}/all", table, f"{data}/checkpoints/{table}")
    key = lambda r: (r.PATIENT, r.PATHOLOGY, tuple(r.SYMPTOM_LIST), tuple(r.CAREPLAN_LIST))
    stream = RecordStream(spark, patients, f"{data}/state")
    assert len(stream.commits()) == 8
    assert {key(r) for r in stream.records().collect()} == {key(r) for r in load_preparation(spark, small_dir).complete.collect()}
    merged = streams.careplan_upsert(spark, f"{data}/all")
    assert merged.count() == spark.read.parquet(f"{small_dir}/careplans.parquet").select("Id").distinct().count()


def test_records_are_rebuilt_once_for_many_files(spark, small_dir, tmp_path):
    for table in ("symptoms", "careplans"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(4).write.parquet(f"{tmp_path}/in/{table}.parquet")
    job = RecordStream(spark, read_table(spark, small_dir, "patients"), f"{tmp_path}/state")
    for table in ("symptoms", "careplans"):
        job.run(f"{tmp_path}/in", table, f"{tmp_path}/checkpoints/{table}")
    assert len(job.commits()) == 8 and len(list((tmp_path / "state" / "records").glob("v=*"))) == 2
    assert job.records().count() == load_preparation(spark, small_dir).complete.count() > 0
