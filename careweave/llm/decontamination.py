"""Which documents contain passages of benchmark items, exactly and within SQL.

A document leaks an item if it has any window of ``width`` consecutive words of
it. A window can only occur where its rarest word does, so that word is the
whole prefix that a containment join has to match: document words are joined to
the windows' rarest words, and only those places are compared with the window.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careweave.session import new_run_dir

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Words of a text: digits, letters a-z (A-Z folded) and everything beyond ASCII. Null has none."""
    folded = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def _small(df: DataFrame) -> DataFrame:
    """Ask for a broadcast if the table has few enough rows; otherwise the join is left to Spark."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct windows of the items' words with the ids of their items. Items without words have none; those without an id add none to the list."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1))))
    windows = words.select("item_id", "words", starts.alias("at")).select("item_id", F.slice("words", F.col("at"), width).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """For every document: doc_id, n_words, n_hit (words inside any occurrence of a window), items (sorted ids).

    An item of fewer than ``width`` words, but not none, is one window. Rows of
    ``docs`` with the same or no id are reported each for itself.
    """
    windows = item_windows(items, width)
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    texts = docs.select(F.col("doc_id"), words_of(F.col("text")).alias("words"))
    # Outer explodes: for others Spark adds a filter that splits every text once more.
    counts = texts.select(F.explode_outer("words").alias("word")).join(_small(vocabulary), "word").groupBy("word").count()
    # Rarest word of each window; words that no document has come first and match nothing.
    places = windows.select("window", "items", F.posexplode("window").alias("at", "word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")).alias("rarest")
    prefixes = places.groupBy("window").agg(rarest, F.first("items").alias("items")).where("rarest.count > 0")
    prefixes = prefixes.select(F.col("rarest.word").alias("word"), F.col("rarest.at").alias("shift"), "window", "items")
    # Every document ends in an empty word that meets this row, so that one without hits is reported too.
    marker = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(0).alias("shift"), F.expr("cast(array() as array<string>)").alias("window"), F.expr("cast(array() as array<string>)").alias("items"))
    path = new_run_dir(docs.sparkSession, "windows")
    prefixes.union(marker).write.parquet(path)
    prefixes = _small(docs.sparkSession.read.parquet(path))
    marked = texts.withColumn("row", F.monotonically_increasing_id()).withColumn("words", F.concat("words", F.array(F.lit(""))))
    marked = marked.select("row", "doc_id", F.size("words").alias("end"), "words", F.posexplode_outer("words").alias("place", "word"))
    # Only the words around a place go through the join, never the whole text for each word.
    begin = F.greatest(F.col("place") - (width - 1), F.lit(0))
    near = marked.select("row", "doc_id", "end", "place", "word", begin.alias("begin"), F.slice("words", begin + 1, F.lit(2 * width - 1)).alias("near"))
    found = near.join(prefixes, "word").withColumn("start", F.col("place") - F.col("shift"))
    same = F.slice("near", F.greatest(F.col("start") - F.col("begin"), F.lit(0)) + 1, F.size("window")) == F.col("window")
    found = found.where((F.col("start") >= 0) & same)
    hit = F.struct("start", (F.col("start") + F.size("window")).alias("end")).alias("hit")
    found = found.select("row", "doc_id", (F.col("end") - 1).alias("n_words"), hit, "items")
    grouped = found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("hit")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.expr(
        "aggregate(hits, named_struct('n', 0L, 'until', 0), (a, h) -> named_struct("
        "'n', a.n + greatest(h.end - greatest(h.start, a.until), 0), 'until', greatest(a.until, h.end))).n"
    )
    return grouped.select("doc_id", "n_words", covered.alias("n_hit"), "items")
