"""Training shards that all hold the same mixture of sources.

Rows of each source are put into a seeded random order. A row's rank there,
divided by the source's size, spreads every source evenly over (0, 1); all
rows sorted by that fraction are a proportional interleaving, and cutting it
into equal runs gives shards with the whole table's mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranks(rows: DataFrame, group: list[str], part: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's rank from 0 within ``group``, ordered by ``part`` and then by ``order``.

    Only rows of one part are sorted together; the sizes of the parts before
    it, a table with a row for each part, give the offset. So a group of any
    size is spread over many tasks.
    """
    sizes = rows.groupBy(*group, part).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy(part)
    sizes = sizes.withColumn("_before", F.sum("_rows").over(before) - F.col("_rows")).drop("_rows")
    match = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*group, part]]
    joined = rows.alias("r").join(sizes.alias("s"), match)
    within = Window.partitionBy(*group, part).orderBy(*order)
    ranked = joined.select("r.*", "s._before").withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
    return ranked.drop("_before")


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0, part_rows: int = 50_000) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps).

    Shards differ by one row at most, and each source's share of a shard by
    about one row from its share of the table. Rows without a source form a
    source of their own. Rows that are equal in every column are
    interchangeable; their places may swap. Columns named shard or slot are
    replaced. ``part_rows`` is about the number of rows that one task sorts.
    The table is read several times: pass one that is cheap to scan.
    """
    total = rows.count()
    parts = max(1, -(-total // part_rows))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    mixed = rows.select(
        F.struct(*kept).alias("row"), F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), F.col(key), *[F.col(c) for c in kept if c != key]).alias("mixed"),
    ).withColumn("part", F.pmod("mixed", F.lit(parts)))
    ranked = _ranks(mixed, ["source"], "part", [F.col("mixed")], "rank")
    sizes = rows.groupBy(F.col(source).alias("name")).agg(F.count("*").alias("size"))
    ranked = ranked.join(sizes, F.col("source").eqNullSafe(F.col("name")))
    ranked = ranked.withColumn("at", (F.col("rank") + 0.5) / F.col("size")).withColumn("part", F.floor(F.col("at") * parts))
    placed = _ranks(ranked, [], "part", [F.col("at"), F.col("mixed"), F.xxhash64("source")], "place")
    placed = placed.withColumn("shard", F.expr(f"int(place * {shards} div {max(total, 1)})"))
    return placed.select("row.*", "shard", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"))
