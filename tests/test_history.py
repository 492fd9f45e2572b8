"""Type-2 history over hand-made sources: every case of a snapshot run."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tokomart.operators import history
from tokomart.sources.storage import shared_root

JAN, FEB, MAR = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
SCHEMA = "id long, a string, b string, c string"


def run(spark, hist, rows, as_of):
    src = spark.createDataFrame(rows, SCHEMA)
    step = history.advance(hist, src, "id", ("a", "b"), ("c",), as_of)
    return step.history.cache(), step.set_aside


def versions(df):
    rows = [(r.id, r.a, r.b, r.c, r.valid_from, r.valid_to) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_first_run_opens_one_version_per_key(spark):
    h, aside = run(spark, None, [(1, "x", "y", "c1"), (2, None, "y", "c2")], JAN)
    assert versions(h) == [(1, "x", "y", "c1", JAN, None), (2, None, "y", "c2", JAN, None)]
    assert aside.count() == 0


def test_second_run_cases(spark):
    h1, _ = run(spark, None, [(1, "x", "y", "c1"), (2, None, "y", "c2"), (3, "x", "y", "c3"),
                              (4, "x", "y", "c4")], JAN)
    # 1 changes a tracked column, 2 goes from NULL to a value, 3 changes only the carried
    # column, 4 leaves the source, 5 is new.
    h2, _ = run(spark, h1, [(1, "x", "z", "c1"), (2, "v", "y", "c2"), (3, "x", "y", "new"),
                            (5, "x", "y", "c5")], FEB)
    expected = [
        (1, "x", "y", "c1", JAN, FEB), (1, "x", "z", "c1", FEB, None),
        (2, None, "y", "c2", JAN, FEB), (2, "v", "y", "c2", FEB, None),
        (3, "x", "y", "c3", JAN, None),
        (4, "x", "y", "c4", JAN, None),
        (5, "x", "y", "c5", FEB, None),
    ]
    assert versions(h2) == sorted(expected, key=lambda t: tuple((v is None, str(v)) for v in t))
    # A rerun with the same source and a later as_of changes nothing.
    h3, _ = run(spark, h2, [(1, "x", "z", "c1"), (2, "v", "y", "c2"), (3, "x", "y", "new"),
                            (5, "x", "y", "c5")], MAR)
    assert versions(h3) == versions(h2)


def test_repeated_key_is_set_aside(spark):
    h1, _ = run(spark, None, [(1, "x", "y", "c"), (2, "x", "y", "c"), (2, "x", "y", "c")], JAN)
    assert [r.id for r in h1.collect()] == [1]
    h2, aside = run(spark, h1, [(1, "q", "y", "c"), (1, "r", "y", "c"), (2, "x", "y", "c")], FEB)
    assert [(v[0], v[4]) for v in versions(h2)] == [(1, JAN), (2, FEB)]
    assert [(r.id, r.rows) for r in aside.collect()] == [(1, 2)]


def test_change_at_same_as_of_is_rejected(spark):
    h1, _ = run(spark, None, [(1, "x", "y", "c")], JAN)
    h2, _ = run(spark, h1, [(1, "changed", "y", "c")], JAN)
    with pytest.raises(Exception, match="as_of"):
        h2.collect()


def test_change_log_and_as_of(spark):
    h1, _ = run(spark, None, [(1, "x", "y", "c")], JAN)
    h2, _ = run(spark, h1, [(1, None, "z", "c")], FEB)
    log = sorted(tuple(r) for r in history.change_log(h2, "id", ("a", "b")).collect())
    assert log == [(1, FEB, "a", "x", None), (1, FEB, "b", "y", "z")]
    mid = history.as_of_versions(h2, "2024-01-15 00:00:00").collect()
    assert [(r.a, r.b) for r in mid] == [("x", "y")]


def test_history_laws_on_replayed_extracts(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tokomart.plans import loads, tables
    replay = loads.history_replay(spark, sf001)
    snap = tables.customer_snapshot(spark, sf001)
    assert sorted(map(tuple, replay.collect()), key=str) == sorted(map(tuple, snap.collect()), key=str)
    open_per_key = replay.filter("valid_to is null").groupBy("customer_id").count().filter("count > 1")
    assert open_per_key.count() == 0
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    gaps = replay.withColumn("next_from", F.lead("valid_from").over(w)) \
        .filter("next_from is not null and (valid_to is null or valid_to != next_from)")
    assert gaps.count() == 0
    assert replay.filter("valid_to is not null and valid_from >= valid_to").count() == 0


def test_registry_rows_are_not_broadcast(spark):
    """Advancing a history never copies whole versions to the driver, even where both sides look small."""
    root = f"{shared_root(spark)}/tests/history-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string").write.parquet(f"{root}/source")
    source = spark.read.parquet(f"{root}/source")
    source.selectExpr("*", "timestamp_ntz'2024-01-01' valid_from", "CAST(NULL AS timestamp_ntz) valid_to").write.parquet(f"{root}/history")
    step = history.advance(spark.read.parquet(f"{root}/history"), source, "id", ("name",), (), FEB)
    plan = step.history._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "o_id" in line and "s_id" in line]
    assert joins and not any("Broadcast" in line for line in joins)
    assert step.history.count() == 2
