import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "8")
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false").config("spark.sql.session.timeZone", "UTC")
    session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="careweave-tests-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def texts():
    """Invented texts: copies, near copies, shared passages, and odd cases (null, empty, signs only, one long word, other scripts)."""
    import random

    draw = random.Random(7)
    words = [draw.choice("bdfglmnprst") + draw.choice("aeiouäé") + draw.choice(["n", "r", "st", "ll"]) + str(k % 7) for k in range(400)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage = prose(30)
    rows = [prose(draw.randint(1, 300)) for _ in range(60)]
    rows += [rows[k] for k in (0, 0, 0, 5, 9)]
    for k in range(12):  # one word changed
        parts = rows[k].split()
        parts[len(parts) // 2] = "changed"
        rows.append(" ".join(parts))
    rows += [prose(20) + " " + passage + prose(k) for k in range(8)] + [passage.upper(), passage[:60]]
    rows += [None, None, "", "", " \n", "?!", "a", "word word", "x" * 5000, "ab" * 3000, "日本語の文章です。" * 30, "日本語の文章です。" * 30, "é" * 49, "one two three four"]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use inside."""
    rows = [(i, t, f"s{i % 3}" if i % 10 else None, len(t or ""), i, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, part long, row string").repartition(5)
