"""Order lines survive odd baskets; reports and histories hold on edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tokomart.functions import basket
from tokomart.functions.money import to_eur
from tokomart.operators import cleaning
from tokomart.plans import loads, reports

# Made-up baskets: text, why it gives no line, and the (product, quantity) of its lines.
BASKETS = [
    ("[{'product_id': 1, 'quantity': 2, 'item_price': 10}]", None, [(1, 2)]),
    ("[{'product_id': 1}] [{'product_id': 2}]", "malformed", []),
    ("[{'product_id': 1}] x]", "malformed", []),
    ("123 456", "malformed", []),
    ("1],[2", "malformed", []),
    ("[{'quantity': 1, 'product_id': 3, 'quantity': 1}]", None, [(3, 1)]),
    ("[{'product_id': 4, 'quantity': 1}, 5]", None, [(4, 1), (None, None)]),
    ("[1]", None, [(None, None)]),
    ("[{'product_id': 6, 'quantity': 3000000000}]", None, [(6, None)]),
    ("[NaN]", "malformed", []),
    ("[{'product_id': 7, 'item_price': Infinity}]", "malformed", []),
    ("[],'v':[1]", "malformed", []),
    ("[{'product_id': 8}]]}", "malformed", []),
    ("[{'product_id': 8}],[{'product_id': 9}]", "malformed", []),
    ("", "malformed", []),
    ("[null, {'product_id': 9, 'quantity': '1.6', 'item_price': 1e300}]", None, [(None, None), (9, 2)]),
    ("null", "not_array", []),
    ("[]", "empty", []),
    ("{}", "not_array", []),
    (None, "null", []),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = [("2021-01-01 00:00:00", 1, str(i), text, "Card", "Success", 0, None, 0, "2021-01-02 00:00:00", dt.datetime(2021, 1, 1))
            for i, (text, _, _) in enumerate(BASKETS)]
    return spark.createDataFrame(rows, "created_at string, customer_id bigint, booking_id string, product_metadata string, "
                                       "payment_method string, payment_status string, promo_amount bigint, promo_code string, "
                                       "shipment_fee bigint, shipment_date_limit string, ingested_at timestamp_ntz")


def test_each_element_gives_a_line_and_malformed_text_is_kept(feed):
    cleaned = cleaning.clean_transactions(feed)
    lines = [(r.booking_id, r.product_id, r.quantity) for r in cleaned.lines.collect()]
    expected = [(str(i), *item) for i, (_, _, items) in enumerate(BASKETS) for item in items]
    assert sorted(lines, key=str) == sorted(expected, key=str)
    malformed = {str(i) for i, (_, reason, _) in enumerate(BASKETS) if reason == "malformed"}
    assert {r.booking_id for r in cleaned.quarantine.collect()} == malformed
    assert {r.booking_id for r in cleaning.malformed_baskets(feed).collect()} == malformed


def test_orders_without_lines_say_why(feed):
    reasons = {r.booking_id: r.reason for r in cleaning.orders_without_lines(feed).collect()}
    assert reasons == {str(i): reason for i, (_, reason, _) in enumerate(BASKETS) if reason}
    assert feed.where(basket.is_malformed("product_metadata")).count() == sum(
        reason == "malformed" for _, reason, _ in BASKETS)


def test_a_price_out_of_range_has_no_euros(spark, feed):
    cleaned = cleaning.clean_transactions(feed).lines.where("product_id = 9").first()
    assert cleaned.total_amount_idr == 2e300 and cleaned.total_amount_eur is None
    amounts = spark.sql("select explode(array(1e21D, -1e300D, double('inf'), 17000D)) idr")
    assert [r[0] for r in amounts.select(to_eur("idr")).collect()] == [None, None, None, 1]


def test_stored_bookings_give_lines_and_quarantine_with_one_parse(spark, feed, tmp_path):
    cleaning.read_bookings(feed).write.parquet(str(tmp_path / "bookings"))
    stored = spark.read.parquet(str(tmp_path / "bookings"))
    straight = cleaning.clean_transactions(feed)
    for part, whole in ((cleaning.order_lines(stored), straight.lines), (cleaning.quarantined(stored), straight.quarantine)):
        assert sorted(map(str, part.collect())) == sorted(map(str, whole.collect()))
        assert "from_json" not in part._jdf.queryExecution().toString()


def test_basket_mix_counts_paid_lines_once(spark):
    lines = spark.createDataFrame([("a", 1, 2, 5.0, True), ("a", 1, 1, 2.5, True), ("b", 1, 1, 1.0, True), ("b", 2, 3, 9.0, True), ("c", 9, 9, 9.0, False)],
                                  "booking_id string, product_id bigint, quantity int, total_amount_eur double, is_payment_success boolean")
    assert sorted(map(tuple, reports.basket_mix(lines).collect())) == [(1, 1, 3, 7.5), (2, 1, 4, 10)]


def test_category_sales_of_an_empty_fact_is_a_grand_total(spark):
    fact = spark.createDataFrame([], "fk_product string, quantity int, total_amount_eur decimal(18,2)")
    products = spark.createDataFrame([], "sk_product string, master_category string, sub_category string, article_type string")
    empty = reports.Star(fact, None, products, None, None, None)
    assert [(r.level, r.units, r.revenue) for r in reports.category_sales(empty).collect()] == [(3, None, 0)]


def test_replay_keeps_products_too(spark, sf0001, tmp_path):
    stored = loads.replay_histories(spark, sf0001, str(tmp_path))
    assert len(os.listdir(tmp_path / "snapshots")) == 6
    again = spark.read.parquet(str(tmp_path / "snapshots" / "product_snapshot_2"))
    assert stored["product"].exceptAll(again).isEmpty() and again.exceptAll(stored["product"]).isEmpty()
