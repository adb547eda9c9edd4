"""Symptom-cell parsing, id stripping and number coercion on hand-made cells."""

import pytest
from pyspark.sql import functions as F

from careweave.functions.parse import parse_symptoms, to_number
from careweave.functions.text import WHITE_SPACE, clean_id, clean_text, strip_ws

PARSE_CASES = [
    (None, []),
    ("   ", []),
    ("NaN", []),
    ("[]", []),
    ("Cough:1", ["cough:1"]),
    ("A; b;;A", ["a", "b", "a"]),
    ("a, b", ["a", "b"]),
    ("a,b;c", ["a,b", "c"]),
    ("['A;x', ' ', \"it's\"]", ["a;x", "it's"]),
    ("['a', None, 1,]", ["a", "none", "1"]),
    ("[a, b]", ["[a", "b]"]),
    ("('a','b')", ["('a'", "'b')"]),
    ("['a'];b", ["['a']", "b"]),
    ("cough:1 ; Fever:2 ;", ["cough:1", "fever:2"]),
    ('["Ear pain:3", "ear pain:3"]', ["ear pain:3", "ear pain:3"]),
    ("　Rash:2\t", ["rash:2"]),
]


def test_parse_symptoms(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(PARSE_CASES)], "i int, c string")
    got = {r["i"]: r["t"] for r in df.select("i", parse_symptoms("c").alias("t")).collect()}
    for i, (_, expected) in enumerate(PARSE_CASES):
        assert got[i] == expected, PARSE_CASES[i]


def test_strip_and_ids(spark):
    cells = [(" p1\t",), (" p2　",), (None,), ("P3",), ("a b",)]
    df = spark.createDataFrame(cells, "c string")
    out = [r[0] for r in df.select(clean_id("c")).collect()]
    assert out == ["p1", "p2", "nan", "P3", "a b"]
    twice = [r[0] for r in df.select(strip_ws(strip_ws("c"))).collect()]
    once = [r[0] for r in df.select(strip_ws("c")).collect()]
    assert twice == once


def test_every_white_space_character_is_stripped(spark):
    """Of cells and of the pieces between delimiters, without a search through the text for patterns."""
    assert sorted(WHITE_SPACE) == [chr(i) for i in range(0x110000) if chr(i).isspace()]
    df = spark.createDataFrame([(f"{c}A{c}b{c};{c}d{c}",) for c in WHITE_SPACE], "c string")
    found = df.select("c", strip_ws("c").alias("stripped"), parse_symptoms("c").alias("tokens"))
    assert all(r.stripped == r.c.strip() and r.tokens == [t.strip().lower() for t in r.c.split(";")] for r in found.collect())
    assert "regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_clean_text(spark):
    df = spark.createDataFrame([(" Asthma ",), (None,), (" NaN ",), ("Sjögren-like",)], "c string")
    assert [r[0] for r in df.select(clean_text("c", "")).collect()] == ["asthma", "", "", "sjögren-like"]
    assert [r[0] for r in df.select(clean_text("c", "nan")).collect()] == ["asthma", "nan", "nan", "sjögren-like"]


@pytest.mark.parametrize(
    "text,value",
    [("34", 34.0), ("34.0", 34.0), (" 7 ", 7.0), ("-1", -1.0), ("1e2", 100.0), ("1d", None), ("forty", None),
     ("NaN", None), ("", None), (None, None), (".5", 0.5)],
)
def test_to_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(to_number("c")).first()[0] == value
