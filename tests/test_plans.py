"""Plan shape: no Python in the hot path, no cartesian joins, pushdown reaches the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tokomart.operators import cleaning, facts
from tokomart.plans import reports, scenarios
from tokomart.sources.feeds import read_feed
from tokomart.sources.storage import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[1]


@pytest.fixture(scope="module")
def star_root(spark, sf0001):
    return scenarios.full_star(spark, sf0001)


def test_cleaning_pushes_filters_and_prunes_columns(spark, sf0001):
    lines = cleaning.clean_transactions(read_feed(spark, sf0001, "transaction_feed")).lines
    p = plan(lines)
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(created_at)]" in p
    assert "session_id" not in p.split("ReadSchema:")[1].split("\n")[0]
    assert "Exchange" not in p
    assert not any(n in p for n in PYTHON_NODES)


def test_fact_plan_has_no_python_and_no_cartesian(spark, star_root):
    t = {n: read_table(spark, star_root, n) for n in (
        "transaction_ods", "customer_ods", "dim_customer", "dim_product", "dim_device", "dim_promo",
        "dim_payment")}
    fact = facts.fact_rows(t["transaction_ods"], t["customer_ods"], t["dim_customer"],
                           t["dim_product"], t["dim_device"], t["dim_promo"], t["dim_payment"])
    p = plan(fact)
    assert not any(n in p for n in PYTHON_NODES + CARTESIAN_NODES)
    assert "dim_date" not in p


@pytest.mark.parametrize("report", [reports.revenue_trend, reports.purchase_times, reports.regional_sales,
                                    reports.category_sales, reports.monthly_buyers,
                                    reports.customer_demographics, reports.promo_code_usage])
def test_reports_stay_on_the_jvm(spark, star_root, report):
    p = plan(report(reports.Star.stored(spark, star_root)))
    assert not any(n in p for n in PYTHON_NODES + ("CartesianProduct",))


SUMS = {"fk_product", "quantity", "total_amount_eur"}


@pytest.mark.parametrize("report,columns,scans", [
    (reports.category_sales, SUMS, 1), (reports.top_products, SUMS, 1), (reports.top_article_types, SUMS, 1),
    (reports.seasonal_demand, SUMS, 1), (reports.device_share, {"fk_customer", "fk_device"}, 1),
    (reports.regional_sales, {"fk_customer", "booking_id", "total_amount_eur"}, 1),
    (reports.customer_demographics, {"fk_customer", "booking_id", "fk_date", "total_amount_eur"}, 1),
    (reports.payment_by_age, {"fk_customer", "booking_id", "fk_date", "fk_payment"}, 1)])
def test_reports_read_only_their_columns_of_the_fact(spark, star_root, report, columns, scans):
    p = plan(report(reports.Star.stored(spark, star_root)))
    read = [set(re.findall(r"(\w+)#", found)) for found in re.findall(r"FileScan parquet \[([^\]]*)\]", p)]
    assert [r for r in read if r & {"fk_customer", "fk_product"}] == [columns] * scans
