"""Corpus token counts for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careweave.llm.textarrays import chunks
from careweave.llm.token_ids import encoder


def _lengths(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    words = encoder(tokenizer)
    for batch in chunks(batches):
        lengths = [len(ids) // 4 for ids in words.encode_all(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["length"])


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Documents by encoded length: length, documents. Null texts count as empty."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_lengths, tokenizer=tokenizer), "length long").groupBy("length").agg(F.count("*").alias("documents"))


def limit_totals(histogram: DataFrame, block: int = 1024) -> DataFrame:
    """What every context limit keeps of the corpus, a row for each length that occurs.

    Columns: length; documents (of that length); documents_up_to and
    tokens_up_to (no longer than it); share_up_to (of documents: the length is
    that quantile); documents_over; tokens_total; tokens_truncated (all
    documents cut to this length). For a limit between two lengths, take the
    lower row and add documents_over for each token between them.

    The running sums are taken inside blocks of lengths and shifted by the sums
    of the blocks before.
    """
    counted = histogram.withColumn("tokens", F.col("length") * F.col("documents")).withColumn("block", F.floor(F.col("length") / block))
    order = Window.orderBy("block")
    blocks = counted.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block", (F.sum("d").over(order) - F.col("d")).alias("d_before"), (F.sum("t").over(order) - F.col("t")).alias("t_before"),
        F.sum("d").over(everything).alias("d_all"), F.sum("t").over(everything).alias("t_all"),
    )
    inside = Window.partitionBy("block").orderBy("length")
    sums = counted.join(blocks, "block").select(
        "length", "documents", "d_all", "t_all",
        (F.sum("documents").over(inside) + F.col("d_before")).alias("documents_up_to"),
        (F.sum("tokens").over(inside) + F.col("t_before")).alias("tokens_up_to"),
    )
    over = F.col("d_all") - F.col("documents_up_to")
    return sums.select(
        "length", "documents", "documents_up_to", "tokens_up_to", (F.col("documents_up_to") / F.col("d_all")).alias("share_up_to"),
        over.alias("documents_over"), F.col("t_all").alias("tokens_total"), (F.col("tokens_up_to") + over * F.col("length")).alias("tokens_truncated"),
    )
