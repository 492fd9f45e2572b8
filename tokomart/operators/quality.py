"""Data-quality checks. Each returns its violations; an empty result passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_text(c) -> F.Column:
    """A key as text: integers in plain decimal, text unchanged."""
    return c.cast("string")


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-NULL key values occurring more than once: table_name, key_value, occurrences."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("occurrences")
    ).filter(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"), key_text(F.col(key)).alias("key_value"),
        "occurrences")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: NULLs in it and rows in total, from a single scan."""
    agg = df.agg(F.count(F.lit(1)).cast("long").alias("_total"),
                 *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).alias("null_rows")) for c in columns]))
    return agg.select(pairs.alias("p"), "_total").select(
        "p.column_name", "p.null_rows", F.col("_total").alias("total_rows"))


def orphan_keys(fact: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL foreign keys with no dimension row: column_name, key_value, fact_rows.

    ``references`` has for each foreign key a table of one column, the known keys.
    The fact is read once and reduced to counted keys, on which all references
    are checked together.
    """
    texts = [fk for fk in references if dict(fact.dtypes)[fk] == "string"]
    keys = F.explode(F.array(*[F.struct(
        F.lit(fk).alias("column_name"), (F.col(fk) if fk in texts else F.lit(None).cast("string")).alias("text"),
        (F.lit(None).cast("long") if fk in texts else F.col(fk).cast("long")).alias("number")) for fk in references]))
    counted = fact.select(keys.alias("k")).groupBy("k.column_name", "k.text", "k.number").agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"))
    used = counted.select("column_name", F.coalesce("text", key_text(F.col("number"))).alias("key_value"), "fact_rows")
    known = union_all([keys_.select(F.lit(fk).alias("column_name"), key_text(F.col(keys_.columns[0])).alias("key_value"))
                       for fk, keys_ in references.items()])
    return used.filter(F.col("key_value").isNotNull()).join(known, ["column_name", "key_value"], "left_anti") \
        .select("column_name", "key_value", "fact_rows")


def unaccepted_values(df: DataFrame, table_name: str, column: str,
                      accepted: tuple[str, ...]) -> DataFrame:
    """Non-NULL values outside ``accepted`` (case-sensitive) with their row counts."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted)) \
        .groupBy(column).agg(F.count(F.lit(1)).cast("long").alias("rows")) \
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"), "rows")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _render(c, dtype) -> F.Column:
    if isinstance(dtype, T.TimestampNTZType | T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum of every column.

    Each column is read by itself and reduced to counted values, which give all
    its figures; no row is copied. Minimum and maximum are taken in the column's
    own type and then rendered as text.
    """
    def column(field: T.StructField) -> DataFrame:
        value, total = F.col("value"), lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        counted = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        return counted.agg(total("rows").alias("row_count"), total(F.when(value.isNull(), F.col("rows"))).alias("null_count"),
                           F.count(value).cast("long").alias("distinct_count"), _render(F.min(value), field.dataType).alias("min_value"),
                           _render(F.max(value), field.dataType).alias("max_value")) \
            .select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "*")

    return union_all([column(field) for field in df.schema.fields])
