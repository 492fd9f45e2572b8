"""Cleaning of hand-made feed rows, dirty values included.

All names, emails, ids and baskets below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from tokomart.operators import cleaning
from tokomart.sources.feeds import CUSTOMER_FEED, PRODUCT_FEED, TRANSACTION_FEED

NBSP = " "


def customer(cid, email, gender, birth="1990-05-17", device=("Android", "v1"), **kw):
    base = dict(customer_id=cid, first_name=" Ana ", last_name="Putri", username="ana",
                email=email, gender=gender, birthdate=birth, device_type=device[0], device_id="d",
                device_version=device[1], home_location_lat=0.0, home_location_long=0.0,
                home_location="Jakarta Raya", home_country="Indonesia", first_join_date="2019-01-02")
    base.update(kw)
    return Row(**base)


def test_customers_kept_and_dropped(spark):
    rows = [customer(1, " A@Example.COM ", "F"), customer(2, "b@example.com", "M", birth="1949-12-31",
                                                           device=("Android", None)),
            customer(3, "c@example.com", "m"), customer(4, "  ", "F"), customer(None, "e@example.com", "F"),
            customer(5, "f@example.com", " M"), customer(6, None, "F"),
            customer(7, "g@example.com", "F", home_location=NBSP + "Bali\t" + NBSP)]
    out = {r.customer_id: r for r in cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER_FEED)).collect()}
    assert sorted(out) == [1, 2, 7]
    assert out[1].email == "a@example.com" and out[1].first_name == "Ana"
    assert out[1].birth_date == dt.date(1990, 5, 17)
    assert out[2].device_version is None
    assert out[7].home_location == "Bali\t"


def test_repeated_customers_are_kept(spark):
    rows = [customer(1, "a@x.example", "F"), customer(1, "a@x.example", "F")]
    assert cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER_FEED)).count() == 2


def product(pid, name, gender="Men", season="Summer", year=2012.0):
    return Row(id=pid, gender=gender, masterCategory="Apparel", subCategory="Topwear",
               articleType="Tshirts", baseColour="Blue", season=season, year=year, usage="Casual",
               productDisplayName=name)


def test_products(spark):
    rows = [product(10, " Blue Tee ", gender=" men "), product(11, "Sandal", season=None, year=None),
            product(12, " "), product(None, "Cap"), product(13, "Half", year=2012.5),
            product(14, "Over", year=2012.6), product(15, NBSP + "Nbsp" + NBSP)]
    out = {r.product_id: r for r in cleaning.clean_products(spark.createDataFrame(rows, PRODUCT_FEED)).collect()}
    assert sorted(out) == [10, 11, 13, 14, 15]
    assert (out[10].gender, out[10].year_of_production, out[10].product_display_name) == ("MEN", 2012, "Blue Tee")
    assert out[11].season is None and out[11].year_of_production is None
    assert out[13].year_of_production == 2012 and out[14].year_of_production == 2013
    assert out[15].product_display_name == "Nbsp"


def booking(bid, basket, cid=1, created="2021-03-06 19:15:00", status="Success", code=None,
            promo=0, fee=0, method="OVO", ingested="2021-03-06 19:20:00"):
    return Row(created_at=created, customer_id=cid, booking_id=bid, session_id="s",
               product_metadata=basket, payment_method=method, payment_status=status,
               promo_amount=promo, promo_code=code, shipment_fee=fee,
               shipment_date_limit="2021-03-09T08:30:00.000000Z",
               ingested_at=dt.datetime.fromisoformat(ingested))


def items(*triples, quote="'"):
    q = quote
    return "[" + ", ".join(
        f"{{{q}product_id{q}: {p}, {q}quantity{q}: {n}, {q}item_price{q}: {v}}}" for p, n, v in triples) + "]"


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        booking("b1", items((10, 2, 170000), (11, 1, 17085)), status=" success ", code=" SAVE ",
                promo=8500, fee=17000),
        booking("b2", items((12, 1, 34000)), code=""),
        booking("b3", items((10, 1, 17000), (10, 1, 17000)), cid=3),
        booking("b4", items((10, 1, 17000)), status=None),
        booking("b5", "[]"),
        booking("b6", items((10, 1, 17000)), cid=None),
        booking("b7", items((10, 1, 17000)), created=None),
        booking("b8", "[{'product_id': 10, 'quantity': '7', 'item_price': 1000}]"),
        booking("b9", "[{'product_id': 10, 'item_price': 1000}]"),
        booking("b10", items((10, 1, 17000), quote='"')),
        booking("b11", "[{'product_id': 10, 'qua"),
        booking("b12", None),
        booking("b13", "{'product_id': 10, 'quantity': 1, 'item_price': 1000}"),
        booking("b14", items((10, 1, 17000)) + " trailing"),
        booking("b15", "[{'product_id': 10, 'quantity': 1, 'item_price': 150.5}]", status="Failed"),
        booking("b16", "[{'name': 'O'Neil'}]"),
    ]
    feed = spark.createDataFrame(rows, TRANSACTION_FEED)
    c = cleaning.clean_transactions(feed)
    return feed, c.lines.collect(), c.quarantine.collect()


def test_transaction_lines(cleaned):
    _, lines, _ = cleaned
    by = {}
    for r in lines:
        by.setdefault(r.booking_id, []).append(r)
    assert sorted(by) == ["b1", "b10", "b15", "b2", "b3", "b4", "b8", "b9"]
    b1 = sorted(by["b1"], key=lambda r: r.product_id)
    assert [r.total_amount_eur for r in b1] == [Decimal("20.00"), Decimal("1.00")]
    assert all(r.promo_amount_eur == Decimal("0.50") and r.shipment_fee_eur == Decimal("1.00") for r in b1)
    assert all(r.is_payment_success and r.promo_code == "SAVE" for r in b1)
    assert by["b2"][0].promo_code == "NO CODE"
    assert len(by["b3"]) == 2
    assert by["b4"][0].is_payment_success is False
    assert by["b8"][0].quantity == 7
    assert by["b9"][0].quantity is None and by["b9"][0].total_amount_eur is None
    assert by["b10"][0].total_amount_eur == Decimal("1.00")
    assert by["b15"][0].total_amount_idr == 150.5 and by["b15"][0].is_payment_success is False
    assert b1[0].created_at == dt.datetime(2021, 3, 6, 19, 15)
    assert b1[0].shipment_date_limit == dt.datetime(2021, 3, 9, 8, 30)


def test_quarantine_holds_malformed_baskets(cleaned):
    _, _, quarantine = cleaned
    assert sorted(r.booking_id for r in quarantine) == ["b11", "b14", "b16"]


def test_orders_without_lines(cleaned):
    feed, _, _ = cleaned
    reasons = {r.booking_id: r.reason for r in cleaning.orders_without_lines(feed).collect()}
    assert reasons == {"b5": "empty", "b11": "malformed", "b12": "null", "b13": "not_array",
                       "b14": "malformed", "b16": "malformed"}


def test_malformed_baskets_judges_every_row(spark, cleaned):
    feed, _, _ = cleaned
    extra = spark.createDataFrame([booking("b17", "[{'x", cid=None, created=None)], TRANSACTION_FEED)
    listed = sorted(r.booking_id for r in cleaning.malformed_baskets(feed.unionByName(extra)).collect())
    assert listed == ["b11", "b14", "b16", "b17"]


def test_strict_mode_fails_on_malformed(spark, cleaned):
    feed, _, _ = cleaned
    with pytest.raises(Exception, match="malformed basket"):
        cleaning.require_valid_baskets(feed).collect()
    ok = feed.filter("booking_id in ('b1', 'b2')")
    assert cleaning.require_valid_baskets(ok).count() == 2


def test_euro_rounding_half_away_from_zero(spark):
    from pyspark.sql import functions as F
    from tokomart.functions.money import to_eur
    df = spark.createDataFrame([(17085.0,), (8500.0,), (-8500.0,), (25.5,), (None,)], "x double")
    got = [r.e for r in df.select(to_eur(F.col("x")).alias("e")).collect()]
    assert got == [Decimal("1.00"), Decimal("0.50"), Decimal("-0.50"), Decimal("0.00"), None]
