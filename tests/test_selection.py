"""Tables built alone, from only the feeds they need."""

from __future__ import annotations

import shutil

import pytest

from tokomart.plans import audits, exports, loads, reports, scenarios, selection, tables

CUSTOMERS, PRODUCTS = ("customer_feed", "customer_feed_prior"), ("product_feed", "product_feed_prior")
NEEDS = [
    (tables.customer_ods, CUSTOMERS[:1]), (tables.dim_device, CUSTOMERS[:1]), (tables.product_ods, PRODUCTS[:1]),
    (tables.customer_snapshot, CUSTOMERS), (tables.dim_customer, CUSTOMERS), (audits.customer_as_of, CUSTOMERS),
    (audits.customer_change_log, CUSTOMERS), (tables.product_snapshot, PRODUCTS), (tables.dim_product, PRODUCTS),
    *[(query, ("transaction_feed",)) for query in (
        tables.transaction_ods, tables.dim_payment, tables.dim_promo, tables.dim_promo_stable_keys,
        audits.calendar_gap_rows, audits.duplicate_lines_audit, reports.payment_success_by_method_report)],
    *[(query, scenarios.CURRENT_FEEDS) for query in (loads.warehouse_build, exports.mart_export, exports.fact_csv_roundtrip)],
    (tables.high_water_mark, scenarios.PRIOR_FEEDS),
    (audits.check_accepted_values, ("customer_feed", "product_feed", "transaction_feed")),
]


@pytest.mark.parametrize("query,feeds", NEEDS)
def test_a_table_needs_only_its_own_feeds(spark, sf0001, tmp_path, query, feeds):
    for name in feeds:
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    query(spark, str(tmp_path)).count()


def test_selected_tables_follow_a_replaced_feed(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/customer_feed.parquet").where("customer_id is not null")
    feed.write.parquet(str(tmp_path / "customer_feed.parquet"))
    before = {r.table_name: r.row_count for r in selection.build_selected_tables(spark, str(tmp_path)).collect()}
    assert set(before) == {"customer_ods", "customer_snapshot", "dim_date", "dim_customer", "dim_device"}
    assert before["dim_date"] == 657456
    few = feed.orderBy("customer_id").limit(5).toPandas()
    spark.createDataFrame(few, feed.schema).write.mode("overwrite").parquet(str(tmp_path / "customer_feed.parquet"))
    after = {r.table_name: r.row_count for r in selection.build_selected_tables(
        spark, str(tmp_path), ("dim_device", "dim_customer", "dim_device")).collect()}
    assert set(after) == set(before) and after["customer_ods"] == 5


def test_an_unknown_table_is_refused(spark, sf0001):
    with pytest.raises(ValueError):
        selection.Selection(spark, sf0001).table("dim_weather")
