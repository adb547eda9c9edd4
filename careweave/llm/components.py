"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of ``links`` (a, b).

    Each pass gives a node the smallest label among its neighbours and itself,
    and then that label's own label, which halves the way left to go. Minima
    are combined before the shuffle, so a node with very many links is no
    burden. Labels are written between passes, so a lost executor costs one.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = new_run_dir(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    ways = written(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct())
    labels = ways.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    while True:
        near = ways.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("lower"))
        passed = written(moved.join(jump, "low").select("node", F.least("low", "lower").alias("component"), (F.least("low", "lower") < F.col("component")).alias("changed")))
        labels = passed.select("node", "component")
        if passed.where("changed").isEmpty():
            return labels
