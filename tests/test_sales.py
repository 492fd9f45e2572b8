"""Latest sales, refunds, scores and erasure on small made-up tables."""

from __future__ import annotations

import datetime as dt
import decimal
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tokomart.operators import facts, quality, ranks
from tokomart.plans import erasure, sales
from tokomart.plans.selection import Selection
from tokomart.sources.feeds import REFUND_FEED, TRANSACTION_FEED
from tokomart.sources.storage import table_path

EUR = 17000


def booking(name: str, customer: int, day: int, items: str | None, landed: int = 1, status: str = "Success", promo: int | None = 0, fee: int | None = 0):
    return (f"2021-0{1 + day // 28}-{1 + day % 28:02d} 10:00:00", customer, name, None, items, "Card", status, promo, None, fee,
            "2021-12-01 00:00:00", dt.datetime(2022, 1, landed))


def item(product: int, euros: float, quantity: int = 1) -> str:
    return f"{{'product_id': {product}, 'quantity': {quantity}, 'item_price': {euros * EUR}}}"


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        booking("a", 1, 0, f"[{item(1, 10)}, {item(2, 20)}, {item(2, 0)}]", promo=EUR, fee=2 * EUR), booking("a", 1, 0, f"[{item(1, 99)}]", landed=2, status="Failed"),
        booking("a", 1, 0, f"[{item(1, 10)}, {item(2, 20)}, {item(2, 0)}]", landed=3, promo=EUR, fee=2 * EUR),
        booking("b", 2, 5, f"[{item(1, 30)}]"), booking("b", 2, 5, "[broken", landed=9), booking("b", 2, 5, f"[{item(1, 30)}]"),
        booking("c", 2, 40, f"[{item(3, 7)}]"), booking("d", 3, 41, f"[{item(3, 7)}]"), booking("d", 3, 41, f"[{item(3, 7)}]", landed=2, status="Failed"),
        booking("e", 4, 42, "[{'product_id': 1}]"), booking("f", 5, 43, "[]"),
    ]
    return spark.createDataFrame(rows, TRANSACTION_FEED)


@pytest.fixture(scope="module")
def refunds(spark):
    rows = [(1, "a", " Return ", 1, 1, 10 * EUR, "2021-03-01T00:30:00.5Z"), (1, "a", " Return ", 1, 1, 10 * EUR, "2021-03-01T00:30:00.5Z"),
            (2, "a", "Return", 9, 1, None, None), (3, "c", "Cancellation", None, None, 8 * EUR, "2051-01-01 00:00:00"), (4, "d", None, None, None, 7 * EUR, None),
            (5, None, "Return", 3, 1, EUR, None), (6, "zz", "Return", 3, 1, EUR, None), (7, None, "Return", 3, 1, EUR, None)]
    return spark.createDataFrame(rows, REFUND_FEED)


def test_latest_versions_are_sold_once_and_refunds_meet_them_once(feed, refunds):
    found = {(r.year, r.month): tuple(map(float, r[2:])) for r in sales.net_revenue(sales.latest_paid_lines(feed), refunds).collect()}
    assert found == {(2021, 1): (2, 1, 60, 10, 50), (2021, 2): (2, 1, 7, 8, -1), (None, None): (0, 0, 0, 10, -10)}
    none = sales.net_revenue(sales.latest_paid_lines(feed), refunds.where("refund_id = 1"))
    assert none.where("year is null").count() == 0


def test_refunds_that_sales_do_not_cover(feed, refunds):
    found = {r.booking_id: tuple(r[1:]) for r in sales.uncovered_refunds(feed, refunds).collect()}
    assert found == {None: ("unknown_booking", 2, 2 * EUR, 0), "zz": ("unknown_booking", 1, EUR, 0), "d": ("not_paid", 1, 7 * EUR, 0),
                     "c": ("over_refunded", 1, 8 * EUR, 7 * EUR)}


def test_refund_fact_keeps_every_refund_once(spark, refunds):
    products = spark.createDataFrame([("old", 1, False), ("new", 1, True), ("three", 3, True)], "sk_product string, product_id bigint, is_current boolean")
    found = {r.refund_id: r for r in facts.refund_rows(refunds, products).collect()}
    assert {i: r.fk_product for i, r in found.items()} == {1: "new", 2: None, 3: None, 4: None, 5: "three", 6: "three", 7: "three"}
    assert (found[1].refund_type, found[1].refund_amount_eur, found[1].refund_amount_idr) == ("Return", 10, 10.0 * EUR)
    assert found[1].fk_date == (dt.date(2021, 3, 1) - dt.date(1950, 1, 1)).days * 24 + 1
    assert found[3].fk_date is None and found[2].refund_amount_eur is None


def test_buyers_are_scored_by_rank(spark, feed):
    found = {r.customer_id: r for r in sales.buyer_scores(sales.latest_paid_lines(feed)).collect()}
    assert {c: (r.orders, float(r.revenue_eur)) for c, r in found.items()} == {1: (1, 30), 2: (2, 37), 4: (1, 0)}
    assert {c: (r.recency_score, r.frequency_score, r.revenue_score) for c, r in found.items()} == {1: (1, 1, 2), 2: (2, 4, 4), 4: (4, 1, 1)}


@pytest.mark.parametrize("values", [[None, None], [], [5] * 40, [*range(23)], None])
def test_scores_equal_counting_smaller_values(spark, values):
    values = [random.Random(4).choice([None, 1, 1, 2, 3, 5, 8, 9, 11, 12]) for _ in range(300)] if values is None else values
    table = spark.createDataFrame([(None if v is None else decimal.Decimal(v),) for v in values], "v decimal(38,2)").repartition(3)
    expected = sorted((v, 1 + 5 * sum(w is not None and w < v for w in values) // len(values)) for v in values if v is not None)
    assert sorted((int(r.v), r.score) for r in table.select("v", ranks.rank_score(table, "v").alias("score")).collect() if r.v is not None) == expected


def test_order_amounts_are_dealt_to_the_cent(spark):
    rng, money = random.Random(5), lambda cents: None if cents is None else decimal.Decimal(cents) / 100
    rows = []
    for order in range(200):
        discount, fee = rng.choice([None, 0, 1, 100, 99999, -7]), rng.choice([None, 333, 10**12])
        rows += [(str(order), 1, rng.choice([None, 1, 2]), 1, dt.datetime(2021, 1, 1), money(rng.choice([None, -500, 0, 1, 333, 10**9])), money(discount), money(fee))
                 for _ in range(rng.randint(1, 6))]
    lines = spark.createDataFrame(rows, "booking_id string, customer_id bigint, product_id bigint, quantity int, created_at timestamp_ntz, "
                                        "total_amount_eur decimal(18,2), promo_amount_eur decimal(18,2), shipment_fee_eur decimal(18,2)")
    found = sales.net_lines(lines).collect()
    assert len(found) == len(rows)
    for order in {r[0] for r in rows}:
        own, parts = [r for r in rows if r[0] == order], [r for r in found if r.booking_id == order]
        weights = [max(r.total_amount_eur or 0, 0) for r in parts]
        weights = weights if sum(weights) else [1] * len(parts)
        for amount, dealt in ((own[0][6], [r.discount_eur for r in parts]), (own[0][7], [r.shipment_fee_eur for r in parts])):
            if amount is None:
                assert set(dealt) == {None}
                continue
            assert sum(dealt) == amount
            assert all(abs(part - amount * w / sum(weights)) < decimal.Decimal("0.01") for part, w in zip(dealt, weights))
        for r in parts:
            expected = None if r.total_amount_eur is None else r.total_amount_eur - (r.discount_eur or 0) + (r.shipment_fee_eur or 0)
            assert r.net_amount_eur == expected


def test_erased_values_are_in_no_file_of_the_warehouse(spark, sf0001):
    warehouse = Selection(spark, sf0001)
    before = {r.sk_customer: r for r in warehouse.table("dim_customer").collect()}
    requests = erasure.departed_customers(spark, sf0001)
    asked = {r.customer_id for r in requests.collect()}
    gone = {r.email for r in before.values() if r.customer_id in asked} - {r.email for r in before.values() if r.customer_id not in asked}
    assert gone
    for _ in range(2):  # a second run changes nothing
        erasure.erase_customers(spark, warehouse.root, requests.union(spark.sql("select -5L")))
        after = {r.sk_customer: r for r in spark.read.parquet(table_path(warehouse.root, "dim_customer")).collect()}
        assert after.keys() == before.keys()
        for key, row in after.items():
            erased = erasure.PERSONAL["dim_customer"] if row.customer_id in asked else ()
            assert row.asDict() == before[key].asDict() | dict.fromkeys(erased)
    files = list(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))
    assert len(files) > 5
    held = [pq.read_table(f, columns=["email"])["email"].to_pylist() for f in files if f.is_file() and "email" in pq.read_schema(f).names]
    assert held and not gone & {email for emails in held for email in emails}


def test_a_stopped_erasure_goes_on_from_the_copy(spark, tmp_path):
    people = spark.createDataFrame([(1, "A", "B", "C", "d", None), (2, "E", "F", "G", "h", None)],
                                   "customer_id bigint, first_name string, last_name string, username string, email string, fk_birth_date bigint")
    people.write.parquet(table_path(str(tmp_path), "dim_customer", "staging"))
    erasure.erase_customers(spark, str(tmp_path), spark.createDataFrame([], "customer_id bigint"))
    assert spark.read.parquet(table_path(str(tmp_path), "dim_customer")).count() == 2


def test_references_are_checked_in_one_scan(spark, tmp_path):
    rows = [("x", 1, None), ("y", 2, 7), ("y", None, 7), (None, 9, 8)]
    spark.createDataFrame(rows, "fk_a string, fk_b bigint, fk_c bigint").write.parquet(str(tmp_path / "fact"))
    fact = spark.read.parquet(str(tmp_path / "fact"))
    known = {"fk_a": spark.sql("select 'x' k"), "fk_b": spark.sql("select explode(array(1L, 2L)) k"), "fk_c": spark.sql("select 8L k")}
    found = quality.orphan_keys(fact, known)
    assert sorted(map(tuple, found.collect())) == [("fk_a", "y", 2), ("fk_b", "9", 1), ("fk_c", "7", 2)]
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("FileScan") == 1
