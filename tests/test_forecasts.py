"""Price periods, forecasts, suggestions and backfills on small made-up sales and on the sample feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import assert_same_rows
from tokomart.plans import buying, forecasts, prices, sales, scenarios, warehouse
from tokomart.sources.feeds import read_feed
from tokomart.sources.storage import new_run_dir, read_table

START = dt.datetime(2021, 1, 1)


def test_price_periods_equal_a_plain_walk(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 2, 3]), float(rng.choice([5, 5, 6, 7])), START + dt.timedelta(days=rng.randrange(150))) for _ in range(400)]
    rows += rows[:50] + [(9, 1.0, START)]
    lowest = {}
    for product, price, at in rows:
        lowest[product, at] = min(price, lowest.get((product, at), price))
    expected = []
    for (product, at), price in sorted(lowest.items()):
        if expected and expected[-1][0] == product:
            if expected[-1][1] == price:
                continue
            expected[-1][3] = at
        expected.append([product, price, at, None])
    schema = "product_id bigint, price_idr double, created_at timestamp_ntz"
    assert_same_rows(prices.price_periods(spark.createDataFrame(rows, schema)).collect(), expected)
    assert prices.price_periods(spark.createDataFrame([], schema)).count() == 0


@pytest.fixture(scope="module")
def lines(spark, sf001):
    folder = new_run_dir(spark, "paid-lines")
    sales.latest_paid_lines(read_feed(spark, sf001, "transaction_feed")).write.parquet(folder)
    return spark.read.parquet(folder)


def test_chances_rank_buyers_and_ignore_what_comes_later(lines):
    found = {r.customer_id: r for r in forecasts.reorder_chances(lines).collect()}
    again = [r.probability for r in found.values() if r.reordered]
    gone = [r.probability for r in found.values() if not r.reordered]
    won = sum((a > g) + (a == g) / 2 for a in again for g in gone) / (len(again) * len(gone))
    assert won > 0.7
    assert abs(sum(again + gone) / len(found) - len(again) / len(found)) < 0.12
    before = forecasts.reorder_chances(lines.where("created_at < timestamp_ntz '2022-02-01'")).collect()
    assert {r.customer_id: r.probability for r in before} == {c: r.probability for c, r in found.items()}
    assert not any(r.reordered for r in before)


def test_chances_without_earlier_buyers(spark):
    schema = "customer_id bigint, booking_id string, created_at timestamp_ntz"
    one = spark.createDataFrame([(1, "a", dt.datetime(2022, 1, 5)), (2, "b", dt.datetime(2022, 2, 1)), (None, "c", START)], schema)
    assert [tuple(r) for r in forecasts.reorder_chances(one).collect()] == [(1, 0.5, False)]
    assert forecasts.reorder_chances(one.where("false")).count() == 0


def test_demand_of_the_coming_month(spark):
    sold = [(1, 6, dt.datetime(2022, 7, 3)), (1, None, dt.datetime(2022, 7, 4)), (2, 3, dt.datetime(2022, 6, 30)), (1, 100, dt.datetime(2022, 8, 1)),
            (3, 5, dt.datetime(2022, 7, 1)), (4, 5, dt.datetime(2022, 7, 1)), (None, 5, dt.datetime(2022, 7, 1))]
    catalog = [(1, "Shirts", True), (1, "Hats", False), (2, "Shirts", True), (3, None, True)]
    found = forecasts.monthly_forecasts(spark.createDataFrame(sold, "product_id bigint, quantity int, created_at timestamp_ntz"),
                                        spark.createDataFrame(catalog, "product_id bigint, article_type string, is_current boolean"))
    assert sorted(map(tuple, found.collect())) == [("Shirts", 2022, 7, 3 * 3 / 6, 6), ("Shirts", 2022, 8, (6 * 3 + 3 * 2) / 6, None)]


def test_suggestions_follow_like_orders(spark):
    # Made-up orders of two tastes: products 1 to 5, and 11 to 15. Buyer 0 holds many orders.
    rng, rows = random.Random(7), []
    for order in range(300):
        buyer = rng.choice([0, rng.randrange(40)])
        shelf = range(1, 6) if buyer % 2 == 0 else range(11, 16)
        rows += [(buyer, f"b{order}", product, True) for product in rng.sample(shelf, 2)]
    rows += [(100, "x", 1, True), (101, "y", 11, True), (102, "z", 77, True), (103, "w", 1, False), (None, "v", 1, True), (104, "u", None, True)]
    found = buying.suggestions(spark.createDataFrame(rows, "customer_id bigint, booking_id string, product_id bigint, is_payment_success boolean")).collect()
    had = {(r[0], r[2]) for r in rows if r[3]}
    assert not had & {(r.customer_id, r.product_id) for r in found}
    of = {c: [r.product_id for r in sorted(found, key=lambda r: r["rank"]) if r.customer_id == c] for c in {r.customer_id for r in found}}
    assert set(of[100][:4]) == {2, 3, 4, 5} and set(of[101][:4]) == {12, 13, 14, 15}
    assert len(of[102]) == 5 and not {103, 104, None} & of.keys()
    assert all(len(products) == 5 for products in of.values())


def test_a_second_backfill_changes_nothing(spark, sf0001):
    root = scenarios.refreshed(spark, sf0001)
    first = warehouse.backfill(spark, root, new_run_dir(spark, "backfill"), ["2021-01", "2020-12"])
    again = warehouse.backfill(spark, root, new_run_dir(spark, "backfill"), ["2020-12", "2021-01"], fact_root=first)
    rows = read_table(spark, first, "fact_sales").collect()
    assert_same_rows(read_table(spark, again, "fact_sales").collect(), rows)
    none = warehouse.backfill(spark, root, new_run_dir(spark, "backfill"), [])
    assert_same_rows(read_table(spark, none, "fact_sales").collect(), read_table(spark, root, "fact_sales").collect())
    with pytest.raises(ValueError):
        warehouse.backfill(spark, root, root, ["2021-01"])
