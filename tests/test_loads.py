"""Scheduled loads, restarts, exports and estimates on the small feeds."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tokomart.plans import audits, exports, loads, reports, scenarios, tables, warehouse
from tokomart.plans.warehouse import RunOptions
from tokomart.sources import export
from tokomart.sources.storage import new_run_dir, read_table, shared_root


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_build_writes_every_table(spark, sf0001):
    counts = {r.table_name: r.row_count for r in loads.warehouse_build(spark, sf0001).collect()}
    assert len(counts) == 12 and counts["dim_date"] == 657456
    assert counts["fact_sales"] > 0


def test_restarted_refresh_equals_one_refresh(spark, sf0001):
    once = tables.fact_sales_incremental(spark, sf0001)
    assert_same_rows(rows(loads.refresh_restart(spark, sf0001)), rows(once), "restart")


def test_a_resumed_refresh_keeps_finished_tables(spark, sf0001):
    start, feeds = scenarios.first_load(spark, sf0001), scenarios.current_feeds(spark, sf0001)
    root, written = new_run_dir(spark, "tests-resume"), []
    with pytest.raises(loads.RunStopped):
        warehouse.refresh(spark, feeds, start, root, scenarios.CURRENT_AS_OF, RunOptions(on_table_written=loads.stop_after(7)))
    warehouse.refresh(spark, feeds, start, root, scenarios.CURRENT_AS_OF, RunOptions(resume=True, on_table_written=written.append))
    assert sorted(written) == ["dim_customer", "dim_payment", "dim_product", "dim_promo", "fact_sales"]
    assert_same_rows(rows(read_table(spark, root, "fact_sales")), rows(tables.fact_sales_incremental(spark, sf0001)), "resumed")


def test_series_ends_with_a_no_change_run(spark, sf0001):
    roots = loads.run_series(spark, sf0001)
    third = spark.read.parquet(os.path.join(roots[2], "marts", "fact_sales"))
    fourth = spark.read.parquet(os.path.join(roots[3], "marts", "fact_sales"))
    assert_same_rows(rows(fourth), rows(third), "series")


def test_a_full_star_needs_no_earlier_fact(spark, sf0001, monkeypatch):
    """It equals the refresh of a whole first load with its fact rebuilt, which is not run for it."""
    root = scenarios.refreshed(spark, sf0001)
    expected = rows(tables.rebuilt_fact(spark, root))
    monkeypatch.setattr(scenarios, "_runs", {})
    monkeypatch.setattr(scenarios, "first_load", None)
    star = scenarios.full_star(spark, sf0001)
    assert_same_rows(rows(read_table(spark, star, "fact_sales")), expected, "fact")
    for name in ("customer_snapshot", "product_snapshot", "dim_promo"):
        assert_same_rows(rows(read_table(spark, star, name)), rows(read_table(spark, root, name)), name)


def test_quality_summary_and_skipped_rows_use_one_refresh(spark, sf0001, monkeypatch):
    monkeypatch.setattr(scenarios, "full_star", None)
    assert audits.quality_summary(spark, sf0001).count() == 7
    assert audits.late_rows_skipped(spark, sf0001).count() > 0


def test_incremental_never_exceeds_full_and_skips_are_explained(spark, sf0001):
    inc = tables.fact_sales_incremental(spark, sf0001)
    full = tables.fact_sales_full(spark, sf0001)
    skipped = audits.late_rows_skipped(spark, sf0001)
    missing = full.join(inc.select("booking_id").distinct(), "booking_id", "left_anti")
    assert skipped.count() == missing.select("booking_id").distinct().count()
    assert skipped.filter("reason = 'other'").count() == 0


def test_reports_reconcile_with_the_fact(spark, sf0001):
    rec = reports.revenue_reconciliation_report(spark, sf0001).collect()
    assert len(rec) == 8 and all(r.matches for r in rec)


def test_current_versions_fact_has_one_row_per_line_and_customer_row(spark, sf0001):
    root = scenarios.full_star(spark, sf0001)
    current = tables.current_version_fact(spark, root)
    full = tables.fact_sales_full(spark, sf0001)
    total = lambda df: df.agg(F.sum("total_amount_eur")).first()[0] or Decimal(0)
    assert total(current) <= total(full)
    fanout = audits.version_fanout_audit(spark, sf0001)
    assert fanout.agg(F.sum("excess_revenue")).first()[0] == total(full) - total(current)


def test_fact_csv_round_trip_is_exact(spark, sf0001):
    fact = spark.read.parquet(os.path.join(scenarios.first_build(spark, sf0001), "marts", "fact_sales"))
    assert_same_rows(rows(exports.fact_csv_roundtrip(spark, sf0001)), rows(fact), "csv")


def test_the_round_trip_writes_compressed_files(spark, sf0001):
    path = new_run_dir(spark, "tests-csv")
    exports.csv_roundtrip(spark, tables.dim_promo(spark, sf0001), path)
    assert {name.rsplit(".", 1)[1] for name in os.listdir(path) if name.startswith("part-")} == {"gz"}


def test_feed_csv_ingest_keeps_every_value(spark, odd):
    from tokomart.sources.feeds import read_feed
    feed = read_feed(spark, odd, "transaction_feed")
    blank_to_null = feed.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                                  for c, t in feed.dtypes])
    assert_same_rows(rows(exports.feed_csv_ingest(spark, odd)), rows(blank_to_null), "feed csv")


def test_feed_csv_ingest_fails_on_a_bad_record(spark):
    from tokomart.sources.feeds import TRANSACTION_FEED, read_feed_csv
    path = os.path.join(shared_root(spark), "tests", f"bad-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write(",".join(x.name for x in TRANSACTION_FEED.fields) + "\n")
        f.write("2021-01-01,not-a-number,b,s,[],OVO,Success,0,,0,2021-01-02,2021-01-01 00:00:00.000000\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, path, TRANSACTION_FEED).collect()


def test_mart_export_reports_and_continues(spark, sf0001):
    root = scenarios.first_build(spark, sf0001)
    out = os.path.join(shared_root(spark), "tests", f"export-{uuid.uuid4().hex[:8]}")
    tables_ = {"dim_promo": spark.read.parquet(os.path.join(root, "marts", "dim_promo")),
               "broken": spark.range(3).select(F.when(F.col("id") > 1, F.raise_error(F.lit("boom"))).otherwise(F.lit("v")).alias("x")),
               "dim_device": spark.read.parquet(os.path.join(root, "marts", "dim_device"))}
    report = {r.table_name: r for r in export.export_marts(spark, tables_, out).collect()}
    assert report["broken"].status == "failed" and "boom" in report["broken"].error
    assert report["dim_promo"].status == "ok" and report["dim_promo"].size_bytes > 0
    back = export.read_csv(spark, os.path.join(out, "dim_promo"), tables_["dim_promo"].schema)
    assert_same_rows(rows(back), rows(tables_["dim_promo"]), "export")
    full = {r.table_name: r.status for r in exports.mart_export(spark, sf0001).collect()}
    assert full == {t: "ok" for t in ("dim_customer", "dim_product", "dim_date", "dim_device",
                                       "dim_payment", "dim_promo", "fact_sales")}
