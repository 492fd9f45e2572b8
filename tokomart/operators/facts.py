"""The sales fact: one row per paid order line, with seven keys and seven measures.

Joins, all left outer so a line is never lost:
  * customer: every cleaned customer row with the buyer's id supplies the
    device (a repeated id repeats the line), and the buyer's current version
    supplies the customer key. Both are folded into one lookup table keyed by
    customer_id first, so the line table is shuffled once for the two.
  * product: every version of the product (or only the current one).
  * promo and payment: code dimensions, broadcast when their checked size
    allows, so the line table is not shuffled for them.
  * order and ship-by hour: calendar keys computed from the timestamps.

The incremental load reads the stored fact's high-water mark, keeps candidate
rows above it, deletes stored rows that share a replace key with a candidate
and appends all candidates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokomart.functions.calendar_keys import CALENDAR_START, hour_key, key_hour
from tokomart.functions.money import to_eur
from tokomart.functions.text import trim_spaces

MEASURES = ("quantity", "total_amount_eur", "shipment_fee_eur", "promo_amount_eur", "total_amount_idr", "shipment_fee_idr",
            "promo_amount_idr")

FACT_COLUMNS = ("booking_id", "fk_customer", "fk_date", "fk_device", "fk_promo", "fk_payment", "fk_shipment_date_limit",
                "fk_product", *MEASURES)

REPLACE_KEYS = ("booking_id", "fk_product")


def tasks(df: DataFrame) -> int:
    """Number of tasks that a shuffle of this session deals rows to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys_by_column(df: DataFrame, keys: tuple[str, ...], share: float | None = None) -> dict[str, list]:
    """Per column, the keys that may hold more than ``share`` of the rows, from one pass.

    The share is by default what two tasks of a shuffle handle. Spark's
    frequent-items sketch keeps at most about 1/share candidates per task, so
    the lists returned to the driver are bounded by the threshold, not by the
    data. They may hold a few keys below the threshold, never miss one above
    it; salting a key that is not hot only costs a little replication.
    """
    share = share or min(0.5, max(2 / tasks(df), 0.0002))
    found = df.select(*keys).stat.freqItems(list(keys), share).first()
    return {key: [k for k in (values or []) if k is not None] for key, values in zip(keys, found)}


def hot_keys(df: DataFrame, key: str, share: float | None = None) -> list:
    """The hot keys of one column."""
    return hot_keys_by_column(df, (key,), share)[key]


#: Rows of a dimension up to which it may be copied whole to the driver and every executor.
BROADCAST_ROWS = 200_000


def shuffled_if_large(lookup: DataFrame, dimension: DataFrame) -> DataFrame:
    """A lookup made from a stored dimension, joined by a shuffle if that has too many rows to copy.

    Spark judges by the size of the files, where a lookup takes a small part of what it takes in memory.
    """
    return lookup.hint("merge") if dimension.count() > BROADCAST_ROWS else lookup


def salted_left_join(left: DataFrame, right: DataFrame, key: str, hot: list,
                     salts: int | None = None, spread_by: tuple[str, ...] = ()) -> DataFrame:
    """Left join on ``key`` with each hot key split over ``salts`` tasks (half of a shuffle's).

    A hot key's left rows get a salt from a hash of their columns ``spread_by``
    (all by default; the same salt on every retry); its right rows are copied
    once per salt. Left rows with a NULL key match nothing, so they are spread
    the same way with no copies on the right. Other keys keep salt 0 and join
    as usual.
    """
    salts = salts or max(2, tasks(left) // 2)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    spread = is_hot | F.col(key).isNull()
    content = F.xxhash64(*[F.col(c) for c in spread_by or left.columns])
    salted_left = left.withColumn("_salt", F.when(spread, F.pmod(content, F.lit(salts))).otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("_salt", F.explode(copies)) if hot else right.withColumn("_salt", F.lit(0))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")


def customer_lookup(customer_ods: DataFrame, dim_customer: DataFrame,
                    dim_device: DataFrame) -> DataFrame:
    """(customer_id, fk_device, fk_customer), one row per cleaned customer row.

    An id with cleaned rows gives one row each (its device key and the
    current version's key); an id with only a current version gives one row
    with no device. Joining lines to this once equals joining them to the
    cleaned customers and then to the current versions.
    """
    devices = dim_device.select("sk_device", "device_type", "device_version")
    c = customer_ods.select("customer_id", "device_type", "device_version")
    with_device = c.join(
        devices,
        (c["device_type"] == devices["device_type"]) & (c["device_version"] == devices["device_version"]),
        "left",
    ).select(c["customer_id"], devices["sk_device"].alias("fk_device"))
    current = dim_customer.filter(F.col("is_current")).select(
        "customer_id", F.col("sk_customer").alias("fk_customer"))
    return with_device.join(current, "customer_id", "full_outer")


def product_lookup(dim_product: DataFrame, versions: str = "all") -> DataFrame:
    """(product_id, fk_product): every version, or only open ones."""
    if versions not in ("all", "current"):
        raise ValueError("versions must be 'all' or 'current'")
    p = dim_product if versions == "all" else dim_product.filter(F.col("is_current"))
    return p.select("product_id", F.col("sk_product").alias("fk_product"))


def fact_rows(lines: DataFrame, customer_ods: DataFrame, dim_customer: DataFrame,
              dim_product: DataFrame, dim_device: DataFrame, dim_promo: DataFrame,
              dim_payment: DataFrame, product_versions: str = "all") -> DataFrame:
    """Paid order lines with their dimension keys, as the fact stores them.

    Buyers and products with too many lines for one task are split over
    several. The dimensions are stored tables, of which only small ones are
    broadcast.
    """
    paid = lines.filter(F.col("is_payment_success"))
    hot = hot_keys_by_column(paid, ("customer_id", "product_id"))
    promo = dim_promo.select("promo_code", F.col("sk_promo").alias("fk_promo"))
    payment = dim_payment.select("payment_method", "is_payment_success",
                                 F.col("sk_payment").alias("fk_payment"))
    customers = shuffled_if_large(customer_lookup(customer_ods, dim_customer, dim_device), dim_customer)
    products = shuffled_if_large(product_lookup(dim_product, product_versions), dim_product)
    # Codes and times become keys first, so that the shuffles by buyer and product carry only what the fact stores.
    keyed = (paid.join(promo, "promo_code", "left").join(payment, ["payment_method", "is_payment_success"], "left")
             .select("customer_id", "product_id", "booking_id", hour_key("created_at").alias("fk_date"), "fk_promo", "fk_payment",
                     hour_key("shipment_date_limit").alias("fk_shipment_date_limit"), *MEASURES))
    joined = salted_left_join(keyed, customers, "customer_id", hot["customer_id"])
    joined = salted_left_join(joined, products, "product_id", hot["product_id"])
    return joined.select(*FACT_COLUMNS)


def refund_rows(refunds: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The refund fact: one row per refund_id, with the product's current version and the hour of the refund.

    Rows that share a refund_id are copies. Cancellations name no product; like
    popular products they are spread over several tasks.
    """
    single = refunds.dropDuplicates(["refund_id"])
    products = shuffled_if_large(product_lookup(dim_product, "current"), dim_product)
    joined = salted_left_join(single, products, "product_id", hot_keys(single, "product_id"))
    amount = F.col("refund_amount").cast("double")
    return joined.select("refund_id", "booking_id", trim_spaces("refund_type").alias("refund_type"), "fk_product",
                         hour_key("refunded_at").alias("fk_date"), "quantity", to_eur(amount).alias("refund_amount_eur"),
                         amount.alias("refund_amount_idr"))


def high_water_mark(fact: DataFrame | None) -> int | None:
    """Largest order-hour key of a stored fact; None when it has none.

    One aggregate value comes back to the driver; on Parquet, Spark answers
    it from a single column.
    """
    if fact is None:
        return None
    row = fact.agg(F.max("fk_date").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def lines_from_hour(lines: DataFrame, first_key: int) -> DataFrame:
    """Lines whose order hour key is at least ``first_key``.

    A plain bound on the order time lets the Parquet scan skip row groups;
    the exact key test stays, so the result is the same.
    """
    return lines.filter((F.col("created_at") >= key_hour(F.lit(first_key)))
                        & (hour_key("created_at") >= first_key))


def _unstored(name: str, df: DataFrame) -> DataFrame:
    return df


def delete_insert(existing: DataFrame, batch: DataFrame, keys: tuple[str, ...] = REPLACE_KEYS,
                  store: Callable[[str, DataFrame], DataFrame] = _unstored) -> DataFrame:
    """Stored rows whose keys occur in the batch are replaced by the batch.

    A NULL key equals nothing, so such stored rows stay; the whole batch is
    appended, duplicates included. ``store`` writes a named table and reads it
    back: Spark then knows the size of the batch's keys and, where they are few
    enough to broadcast, filters the stored fact without a shuffle.
    """
    batch_keys = store("fact_batch_keys", batch.select(*keys).dropna().distinct())
    survivors = existing.join(batch_keys, list(keys), "left_anti")
    return survivors.select(*FACT_COLUMNS).unionByName(batch.select(*FACT_COLUMNS))


def candidate_bound(mark: int, lookback_hours: int | None) -> int:
    """First order-hour key a load takes: above the mark, or a window below it."""
    return mark + 1 if lookback_hours is None else mark - lookback_hours


def incremental_rows(existing: DataFrame | None, rows_from: Callable[[int | None], DataFrame],
                     lookback_hours: int | None = None,
                     store: Callable[[str, DataFrame], DataFrame] = _unstored) -> tuple[DataFrame, int | None]:
    """The stored fact after a load on top of ``existing``, and the mark that was used.

    ``rows_from`` gives the fact rows of at least an order-hour key (None: all);
    it may give earlier ones too. With no stored rows (or no dated row)
    everything is loaded. Otherwise candidates are the rows with a key above the
    mark, replacing stored rows by (booking_id, fk_product); with
    ``lookback_hours`` they are the rows from that many hours below the mark,
    replacing whole bookings. The batch is stored once, then merged.
    """
    mark = high_water_mark(existing)
    if mark is None:
        return rows_from(None).select(*FACT_COLUMNS), None
    first = candidate_bound(mark, lookback_hours)
    batch = store("fact_batch", rows_from(first).filter(F.col("fk_date") >= first).select(*FACT_COLUMNS))
    keys = REPLACE_KEYS if lookback_hours is None else ("booking_id",)
    return delete_insert(existing, batch, keys, store), mark


def months_reloaded(existing: DataFrame, lines: DataFrame, rows_of: Callable[[DataFrame], DataFrame],
                    months: Iterable[str]) -> DataFrame:
    """The stored fact with all rows of some order months ('2021-01') replaced by rows built anew from the lines.

    ``rows_of`` turns order lines into fact rows. Rows of other months and rows
    without an order hour stay as stored, keys included. Both sides are chosen by
    ranges, which the Parquet scans use to skip row groups, and nothing is
    shuffled to merge them.
    """
    starts = [dt.datetime.strptime(month, "%Y-%m") for month in months]
    spans = [(start, (start + dt.timedelta(days=31)).replace(day=1)) for start in starts]

    def key(at: dt.datetime) -> int:
        return (at - CALENDAR_START) // dt.timedelta(hours=1) + 1

    ordered = reduce(or_, ((F.col("created_at") >= F.lit(str(start)).cast("timestamp_ntz"))
                           & (F.col("created_at") < F.lit(str(end)).cast("timestamp_ntz")) for start, end in spans), F.lit(False))
    inside = reduce(or_, ((F.col("fk_date") >= key(start)) & (F.col("fk_date") < key(end)) for start, end in spans), F.lit(False))
    kept = existing.filter(F.col("fk_date").isNull() | ~inside)
    fresh = rows_of(lines.filter(ordered)).filter(inside)
    return kept.select(*FACT_COLUMNS).unionByName(fresh.select(*FACT_COLUMNS))
