"""Intermediate tables of a job, kept in the cluster's shared folder.

A staged table cuts the lineage: when an executor is lost, its tasks reread the
table instead of computing all earlier steps again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.sources.storage import new_run_dir


class Stage:
    """A folder of its own for one run; ``keep`` writes a table there and reads it back."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_run_dir(spark, name)
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has the bigint columns ``a`` and ``b``; the result has one row per
    id that occurs there, with columns ``id`` and ``component``. Every round
    hangs each id below the smallest id among its neighbours (large star), then
    each id's smaller neighbours below the smallest of them (small star), until
    all links are stars. Minima are combined before the shuffle and joined
    back, so an id with very many links is never gathered in one task.
    """
    edges = stage.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    content = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    known = edges.agg(*content).first()
    while known[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                                .alias("e")).select("e.a", "e.b").where("a <> b").distinct())
        edges = stage.keep(small)
        before, known = known, edges.agg(*content).first()
        if known == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
