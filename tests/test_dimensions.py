"""Numbering of dimension members, spread over several tasks."""

from __future__ import annotations

from tokomart.operators import dimensions


def test_numbering_matches_sorted_order(spark):
    codes = [f"c{i:03d}" for i in range(200)] + [None, "B", "a", "Z", "é"]
    df = spark.createDataFrame([(c,) for c in codes for _ in range(3)], "code string")
    out = dimensions.number_members(df, ["code"], "sk")
    got = sorted((r.sk, r.code) for r in out.collect())
    expected = sorted(c for c in set(codes) if c is not None) + [None]
    assert [c for _, c in got] == expected
    assert [k for k, _ in got] == list(range(1, len(expected) + 1))


def test_numbering_over_many_partitions(spark):
    df = spark.range(5000).selectExpr("cast(id * 7 % 5000 as long) as v")
    out = dimensions.number_rows(df, [("v", "asc")], "k", partitions=13)
    assert all(r.k == r.v + 1 for r in out.collect())


def test_extension_keeps_keys_and_appends(spark):
    existing = spark.createDataFrame([(1, "b"), (2, "d")], "sk long, code string")
    lines = spark.createDataFrame([("a",), ("d",), ("c",), (None,)], "code string")
    out = sorted((r.sk, r.code) for r in dimensions.extend_members(existing, lines, ["code"], "sk").collect())
    assert out == [(1, "b"), (2, "d"), (3, "a"), (4, "c"), (5, None)]
