"""Fact loading: keys, delete-and-insert and the high-water mark, on hand-made rows."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from tokomart.operators import facts
from tokomart.sources.storage import shared_root

FACT_SCHEMA = ("booking_id string, fk_customer string, fk_date long, fk_device long, fk_promo long, "
               "fk_payment long, fk_shipment_date_limit long, fk_product string, quantity int, "
               "total_amount_eur decimal(18,2), shipment_fee_eur decimal(18,2), "
               "promo_amount_eur decimal(18,2), total_amount_idr double, shipment_fee_idr double, "
               "promo_amount_idr double")


def fact(spark, rows):
    full = [(b, None, d, None, None, None, None, p, 1, Decimal(e), None, None, None, None, None)
            for b, d, p, e in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def keyed(df):
    return sorted((r.booking_id, r.fk_date, r.fk_product, str(r.total_amount_eur)) for r in df.collect())


def test_delete_insert_replaces_by_booking_and_product(spark):
    stored = fact(spark, [("b1", 10, "p", "1.00"), ("b1", 10, "q", "2.00"), ("b2", 11, None, "3.00")])
    batch = fact(spark, [("b1", 12, "p", "5.00"), ("b2", 12, None, "4.00")])
    out = facts.delete_insert(stored, batch)
    assert keyed(out) == [("b1", 10, "q", "2.00"), ("b1", 12, "p", "5.00"),
                          ("b2", 11, None, "3.00"), ("b2", 12, None, "4.00")]


def test_incremental_uses_a_strict_mark(spark):
    stored = fact(spark, [("b1", 10, "p", "1.00")])
    rows = fact(spark, [("b1", 10, "p", "1.00"), ("b2", 10, "p", "2.00"), ("b3", 11, "p", "3.00"),
                        ("b4", None, "p", "4.00")])
    out, mark = facts.incremental_rows(stored, lambda first: rows)
    assert mark == 10
    assert keyed(out) == [("b1", 10, "p", "1.00"), ("b3", 11, "p", "3.00")]


def test_lookback_replaces_whole_bookings(spark):
    stored = fact(spark, [("b1", 30, "old", "1.00"), ("b9", 2, "p", "9.00")])
    rows = fact(spark, [("b1", 30, "new", "1.00"), ("b2", 7, "p", "2.00"), ("b3", 5, "p", "3.00")])
    out, mark = facts.incremental_rows(stored, lambda first: rows, lookback_hours=24)
    assert mark == 30
    assert keyed(out) == [("b1", 30, "new", "1.00"), ("b2", 7, "p", "2.00"), ("b9", 2, "p", "9.00")]


def test_empty_or_undated_fact_means_full_load(spark):
    rows = fact(spark, [("b1", 1, "p", "1.00")])
    empty = fact(spark, [])
    out, mark = facts.incremental_rows(empty, lambda first: rows)
    assert mark is None and keyed(out) == keyed(rows)
    undated = fact(spark, [("b0", None, "p", "1.00")])
    out, mark = facts.incremental_rows(undated, lambda first: rows)
    assert mark is None and keyed(out) == keyed(rows)


def test_hour_keys_match_the_calendar(spark):
    from tokomart.functions.calendar_keys import dim_date, hour_key
    cal = dim_date(spark)
    assert cal.count() == 657456
    assert cal.filter("is_weekend").count() == 187848
    first = cal.filter("sk_date = 1").first()
    assert first.day_name == "Sunday" and str(first.date_day) == "1950-01-01 00:00:00"
    mismatched = cal.filter(hour_key(F.col("date_day")) != F.col("sk_date")).count()
    assert mismatched == 0
    probe = spark.createDataFrame([("2021-03-06 19:15:00",), ("2024-12-31 23:59:59",),
                                   ("2025-01-01 00:00:00",), ("1949-12-31 23:00:00",)], "t string")
    keys = [r.k for r in probe.select(hour_key(F.col("t").cast("timestamp_ntz")).alias("k")).collect()]
    assert keys == [623948, 657456, None, None]


def test_salted_join_equals_plain_join(spark):
    from collections import Counter
    left = spark.createDataFrame([(7, i % 5, f"b{i}") for i in range(300)] + [(1, 0, "x"), (2, 1, "y"), (2, 1, "y")],
                                 "customer_id long, q int, booking_id string")
    right = spark.createDataFrame([(7, "a"), (7, "b"), (1, "c"), (3, "d")], "customer_id long, v string")
    assert 7 in facts.hot_keys(left, "customer_id", 0.2)
    salted = facts.salted_left_join(left, right, "customer_id", [7], salts=8)
    plain = left.join(right, "customer_id", "left")
    cols = sorted(plain.columns)
    assert Counter(map(tuple, salted.select(cols).collect())) == Counter(map(tuple, plain.select(cols).collect()))


def test_large_lookups_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(facts, "BROADCAST_ROWS", 3)
    refunds = spark.createDataFrame([(i, f"b{i}", "refund", i % 5, 1, 1000, None) for i in range(20)],
                                    "refund_id long, booking_id string, refund_type string, product_id long, quantity long, "
                                    "refund_amount long, refunded_at string").withColumn("refunded_at", F.col("refunded_at").cast("timestamp_ntz"))
    for products, joins in ((3, "BroadcastHashJoin"), (4, "SortMergeJoin")):
        dim = spark.createDataFrame([(f"p{i}", i, True) for i in range(products)], "sk_product string, product_id long, is_current boolean")
        path = f"{shared_root(spark)}/tests/lookup-{uuid.uuid4().hex[:8]}"
        dim.write.parquet(path)
        out = facts.refund_rows(refunds, spark.read.parquet(path))
        assert joins in out._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.fk_product or "" for r in out.collect()) == sorted((f"p{i % 5}" if i % 5 < products else "") for i in range(20))
