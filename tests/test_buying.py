"""Buying reports against counts by plain loops over small made-up orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tokomart.plans import buying

SCHEMA = "customer_id bigint, booking_id string, product_id bigint, is_payment_success boolean, created_at timestamp_ntz"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    start = dt.datetime(2021, 1, 1)
    orders = [(rng.choice([7, 7, 7, 1, 2, 3]), f"b{i}", start + dt.timedelta(hours=rng.randrange(900))) for i in range(60)]
    lines = [(c, b, rng.choice([None, *range(8)]), rng.random() < 0.9, t) for c, b, t in orders for _ in range(rng.randrange(1, 6))]
    return lines + lines[:10]  # repeated deliveries


def test_bought_together(spark, rows):
    baskets = defaultdict(set)
    for _, booking, product, paid, _ in rows:
        if paid and product is not None:
            baskets[booking].add(product)
    together = Counter((p, q) for basket in baskets.values() for p in basket for q in basket if p != q)
    expected = []
    for p in range(8):
        best = sorted((-n, q) for (first, q), n in together.items() if first == p)[:5]
        held = sum(p in basket for basket in baskets.values())
        expected += [(p, i + 1, q, -n, -n / held) for i, (n, q) in enumerate(best)]
    found = buying.bought_together(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == expected


def test_lines_are_not_joined_to_pair_products(spark, rows, capsys):
    buying.bought_together(spark.createDataFrame(rows, SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Join" not in plan


def test_days_between_orders(spark, rows):
    first = {}
    for customer, booking, _, paid, at in rows:
        if paid:
            first[customer, booking] = min(at, first.get((customer, booking), at))
    days = defaultdict(list)
    for (customer, _), at in first.items():
        days[customer].append(at.date())
    gaps = [((b - a).days, customer) for customer, own in days.items() for a, b in zip(sorted(own), sorted(own)[1:])]
    counts, done, expected = Counter(gap for gap, _ in gaps), 0, []
    for gap in sorted(counts):
        done += counts[gap]
        expected.append((gap, counts[gap], len({c for g, c in gaps if g == gap}), done / len(gaps)))
    found = buying.days_between_orders(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == expected
    assert buying.days_between_orders(spark.createDataFrame([], SCHEMA)).isEmpty()
