"""Scores by global rank, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokomart.sources.storage import new_run_dir


def running_counts(df: DataFrame, column: str) -> DataFrame:
    """Every distinct non-NULL value with the number of rows whose value is strictly smaller.

    Rows are counted per value first, so a value that many rows share is one
    row. The values are dealt to range partitions and stored; each partition counts
    for itself, on top of the totals of those before it.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "ranks")
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = stored.groupBy("part").agg(F.sum("rows").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return stored.join(F.broadcast(offsets), "part").select(
        "value", (F.col("offset") + F.coalesce(F.sum("rows").over(within), F.lit(0))).alias("below"))


def rank_score(df: DataFrame, column: str, scores: int = 5) -> Column:
    """A score from 1 to ``scores``: 1 + the whole part of scores * b / n for b of n rows with a smaller value.

    The score only changes at ``scores`` - 1 values, which come back to the driver; a
    NULL value scores 1. Equal values have equal scores.
    """
    total = df.count()
    below = running_counts(df, column)
    bounds = below.agg(*[F.min(F.when(F.col("below") * scores >= k * total, F.col("value"))).cast("string").alias(str(k))
                         for k in range(1, scores)]).first()
    kind = df.schema[column].dataType
    reached = [F.when(F.col(column) >= F.lit(bound).cast(kind), 1).otherwise(0) for bound in bounds if bound is not None]
    return sum(reached, F.lit(1)).cast("int")
