"""Dimensions of the star.

Small type-1 dimensions (device, payment, promo) number the distinct members
of a column set. Their member sets stay small however large the feeds grow,
because they are made of codes, not of entities; the numbering window runs
after the distinct, on those few rows only. Versioned dimensions (customer,
product) are projections of the type-2 history with a hashed key per version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokomart.functions.calendar_keys import day_key
from tokomart.functions.keys import version_key
from tokomart.sources.storage import ensure_checkpoint_dir

# Sentinel end of an open version, as the BI tool expects a value.
OPEN_END = "9999-12-31 00:00:00"


def _order(columns: list[tuple[str, str]]) -> list[Column]:
    out = []
    for name, direction in columns:
        c = F.col(name)
        out.append(c.asc_nulls_last() if direction == "asc" else c.desc_nulls_last())
    return out


def number_rows(df: DataFrame, order: list[tuple[str, str]], key: str,
                partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` without sending them to one task.

    Rows are range-partitioned on the order and numbered inside each
    partition; each partition's offset is the row count of the partitions
    before it, from a table with one row per partition (a bound set by the
    partition count, not by the data), which is broadcast back. The ranged
    rows are checkpointed to the session's checkpoint folder on the way.
    """
    cols = _order(order)
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    ensure_checkpoint_dir(spark)
    # Range bounds come from a sample; checkpointing fixes the partitions so the
    # row numbers and the partition sizes below describe the same rows.
    ranged = df.repartitionByRange(n, *cols).checkpoint(eager=True) \
        .withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_in_part", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size"))
                           .alias("_offset"))
    return local.join(F.broadcast(offsets), "_part") \
        .withColumn(key, (F.col("_offset") + F.col("_in_part")).cast("long")) \
        .drop("_part", "_in_part", "_offset")


def number_members(df: DataFrame, columns: list[str], key: str,
                   order: list[tuple[str, str]] | None = None) -> DataFrame:
    """Distinct values of ``columns`` numbered 1, 2, ... in ascending order.

    NULL counts as a value and sorts last; text compares by code point. The
    distinct is a partial-then-final hash aggregate, and the numbering is
    spread over tasks, so a dimension with many members never lands in one.
    """
    order = order or [(c, "asc") for c in columns]
    members = df.select(*columns).distinct()
    return number_rows(members, order, key).select(key, *columns)


def extend_members(existing: DataFrame, df: DataFrame, columns: list[str], key: str,
                   order: list[tuple[str, str]] | None = None) -> DataFrame:
    """Keep every existing (key, member) and number only new members.

    New members get the keys after the existing maximum, in ascending order,
    so rows already stored never change meaning. Members are matched
    NULL-safely.
    """
    order = order or [(c, "asc") for c in columns]
    members = df.select(*columns).distinct()
    cond = None
    for c in columns:
        part = members[c].eqNullSafe(existing[c])
        cond = part if cond is None else cond & part
    new = members.join(existing.select(*columns), cond, "left_anti")
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_top"))
    numbered = number_rows(new, order, "_new_rank").crossJoin(F.broadcast(top)) \
        .select((F.col("_top") + F.col("_new_rank")).alias(key), *columns)
    return existing.select(key, *columns).unionByName(numbered)


def dim_device(customer_ods: DataFrame) -> DataFrame:
    """Numbered (device_type, device_version) pairs of cleaned customers."""
    return number_members(customer_ods, ["device_type", "device_version"], "sk_device")


PAYMENT_ORDER = [("payment_method", "asc"), ("is_payment_success", "asc")]


def dim_payment(lines: DataFrame) -> DataFrame:
    """Numbered (payment_method, is_payment_success) pairs of all order lines."""
    return number_members(lines, ["payment_method", "is_payment_success"], "sk_payment",
                          PAYMENT_ORDER)


def dim_promo(lines: DataFrame) -> DataFrame:
    """Numbered cleaned promo codes of all order lines, 'NO CODE' included."""
    return number_members(lines, ["promo_code"], "sk_promo")


def dim_promo_extended(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Promo dimension that keeps stored keys and appends new codes."""
    return extend_members(existing, lines, ["promo_code"], "sk_promo")


def _validity(valid_to: str = "valid_to") -> list[Column]:
    return [
        F.coalesce(F.col(valid_to), F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        F.col(valid_to).isNull().alias("is_current"),
    ]


def dim_customer(customer_history: DataFrame) -> DataFrame:
    """Every customer version with a hashed key, date keys and validity.

    Birth and join dates become calendar keys by arithmetic on the date, the
    same key a lookup of the calendar's midnight row would give.
    """
    h = customer_history
    return h.select(
        version_key("customer_id", "valid_from").alias("sk_customer"),
        "customer_id", "first_name", "last_name", "username", "email", "gender",
        "home_location", "home_country",
        day_key("birth_date").alias("fk_birth_date"),
        day_key("first_join_date").alias("fk_join_date"),
        "valid_from",
        *_validity(),
    )


def dim_product(product_history: DataFrame) -> DataFrame:
    """Every product version with a hashed key and validity."""
    h = product_history
    return h.select(
        version_key("product_id", "valid_from").alias("sk_product"),
        "product_id", "master_category", "sub_category", "article_type", "gender",
        "base_colour", "season", "usage", "product_display_name", "year_of_production",
        "valid_from",
        *_validity(),
    )
