"""Stored warehouse tables as queries over a landing folder.

Each function takes a Spark session and the landing folder holding the raw
feeds, and returns the table as stored. The cleaned tables, histories and
dimensions are built from their own feeds alone (see ``selection``); the fact
variants come from the load they describe (see ``scenarios``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.functions.calendar_keys import key_hour
from tokomart.operators import cleaning, dimensions, facts
from tokomart.plans import scenarios, warehouse
from tokomart.plans.selection import Selection
from tokomart.sources.feeds import read_feed
from tokomart.sources.storage import new_run_dir, read_table, table_exists, write_table

# The months on both sides of the first load's cutoff, where late bookings are missed most.
BACKFILL_MONTHS = ("2020-12", "2021-01")


def _own_table(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return Selection(spark, data_dir).table(name)
    query.__name__ = name
    query.__doc__ = f"The {name} table after both extracts, built from its own feeds and stored."
    return query


customer_ods = _own_table("customer_ods")
product_ods = _own_table("product_ods")
transaction_ods = _own_table("transaction_ods")
customer_snapshot = _own_table("customer_snapshot")
product_snapshot = _own_table("product_snapshot")
dim_customer = _own_table("dim_customer")
dim_product = _own_table("dim_product")
dim_device = _own_table("dim_device")
dim_payment = _own_table("dim_payment")
dim_promo = _own_table("dim_promo")
dim_date = _own_table("dim_date")


def fact_sales_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact rebuilt in full, every product version joined."""
    return read_table(spark, scenarios.full_star(spark, data_dir), "fact_sales")


def rebuilt_fact(spark: SparkSession, root: str, product_versions: str = "all") -> DataFrame:
    """Fact of a stored warehouse rebuilt in full from its lines and dimensions.

    Written beside the warehouse's own fact the first time it is asked for.
    """
    name = f"fact_sales_{product_versions}_versions"
    if not table_exists(spark, root, name, "marts"):
        t = {n: read_table(spark, root, n) for n in (
            "transaction_ods", "customer_ods", "dim_customer", "dim_product", "dim_device",
            "dim_promo", "dim_payment")}
        rows = facts.fact_rows(t["transaction_ods"], t["customer_ods"], t["dim_customer"],
                               t["dim_product"], t["dim_device"], t["dim_promo"],
                               t["dim_payment"], product_versions=product_versions)
        write_table(rows, root, name, "marts")
    return read_table(spark, root, name, "marts")


def current_version_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact of a stored warehouse rebuilt joining only open product versions."""
    return rebuilt_fact(spark, root, "current")


def fact_sales_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact joining each line only to the product's open version."""
    return read_table(spark, scenarios.full_star(spark, data_dir, "current"), "fact_sales")


def fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact after the first load and one incremental refresh."""
    return read_table(spark, scenarios.refreshed(spark, data_dir), "fact_sales")


def fact_sales_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact after a refresh that re-reads a day below the mark."""
    return read_table(spark, scenarios.refreshed(spark, data_dir, "lookback"), "fact_sales")


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incrementally loaded fact after its order months around the first load were loaded again."""
    root = warehouse.backfill(spark, scenarios.refreshed(spark, data_dir), new_run_dir(spark, "backfill"), BACKFILL_MONTHS)
    return read_table(spark, root, "fact_sales")


def dim_promo_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first load's promo dimension extended with the codes seen since."""
    existing = Selection(spark, data_dir, scenarios.FIRST_LOAD_CUTOFF).table("dim_promo")
    lines = transaction_ods(spark, data_dir)
    out = new_run_dir(spark, "dim-promo-stable")
    write_table(dimensions.dim_promo_extended(existing, lines), out, "dim_promo")
    return read_table(spark, out, "dim_promo")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first load's fact mark: largest order-hour key and the hour it names."""
    fact = read_table(spark, scenarios.first_load(spark, data_dir), "fact_sales")
    return fact.agg(F.max("fk_date").cast("long").alias("max_fk_date")) \
        .select("max_fk_date", key_hour("max_fk_date").alias("mark_hour"))


def basket_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose basket would fail a strict load."""
    return cleaning.malformed_baskets(read_feed(spark, data_dir, "transaction_feed"))


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept bookings that give no order line, with the reason."""
    return cleaning.orders_without_lines(read_feed(spark, data_dir, "transaction_feed"))
