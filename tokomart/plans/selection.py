"""Chosen tables of the warehouse, each built from its own inputs.

A full run builds all twelve tables from all feeds. A selection builds the
tables asked for and those they depend on, and reads no other feed, so one
table can be had where only its own feeds have landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tokomart.functions.calendar_keys import dim_date
from tokomart.operators import cleaning, dimensions, facts, history
from tokomart.plans.scenarios import CURRENT_AS_OF, PRIOR_AS_OF
from tokomart.plans.warehouse import table_counts
from tokomart.sources.feeds import ingested_before, read_feed
from tokomart.sources.storage import new_run_dir, read_table, write_table


class Selection:
    """A warehouse folder that gains tables as they are asked for.

    ``earlier`` names extracts that the histories saw before the current one:
    the end of their feeds' names, and when they were taken. ``cutoff`` leaves
    out bookings that landed later.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cutoff: str | None = None,
                 earlier: tuple[tuple[str, dt.datetime], ...] = (("_prior", PRIOR_AS_OF),)):
        self.spark, self.data_dir, self.cutoff, self.earlier = spark, data_dir, cutoff, earlier
        self.root = new_run_dir(spark, "selection")
        self.written: list[str] = []

    def table(self, name: str) -> DataFrame:
        """The stored table, built first if this selection lacks it."""
        if name not in self.written:
            write_table(self._rows(name), self.root, name)
            self.written.append(name)
        return read_table(self.spark, self.root, name)

    def _feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, name)

    def _rows(self, name: str) -> DataFrame:
        match name:
            case "customer_ods":
                return cleaning.clean_customers(self._feed("customer_feed"))
            case "product_ods":
                return cleaning.clean_products(self._feed("product_feed"))
            case "transaction_ods":
                feed = ingested_before(self._feed("transaction_feed"), self.cutoff)
                write_table(cleaning.read_bookings(cleaning.spread(feed)), self.root, "bookings")
                bookings = read_table(self.spark, self.root, "bookings")
                write_table(cleaning.quarantined(bookings), self.root, "malformed_baskets")
                return cleaning.order_lines(bookings)
            case "customer_snapshot":
                return self._history("customer", cleaning.clean_customers, history.customer_history)
            case "product_snapshot":
                return self._history("product", cleaning.clean_products, history.product_history)
            case "dim_date":
                return dim_date(self.spark)
            case "dim_customer":
                self.table("dim_date")  # its birth and join keys name calendar rows
                return dimensions.dim_customer(self.table("customer_snapshot"))
            case "dim_product":
                return dimensions.dim_product(self.table("product_snapshot"))
            case "dim_device":
                return dimensions.dim_device(self.table("customer_ods"))
            case "dim_payment":
                return dimensions.dim_payment(self.table("transaction_ods"))
            case "dim_promo":
                return dimensions.dim_promo(self.table("transaction_ods"))
            case "fact_sales":
                inputs = ("transaction_ods", "customer_ods", "dim_customer", "dim_product", "dim_device",
                          "dim_promo", "dim_payment")
                return facts.fact_rows(*map(self.table, inputs))
            case "fact_refunds":
                return facts.refund_rows(self._feed("refund_feed"), self.table("dim_product"))
        raise ValueError(f"the warehouse has no table {name}")

    def _history(self, entity: str, clean, advance) -> DataFrame:
        """The history after every extract in turn; ids set aside by the last one are stored too."""
        known = None
        for suffix, as_of in self.earlier:
            known = advance(known, clean(self._feed(f"{entity}_feed{suffix}")), as_of).history
        last = advance(known, self.table(f"{entity}_ods"), CURRENT_AS_OF)
        write_table(last.set_aside, self.root, f"{entity}_set_aside")
        return last.history


def build_selected_tables(spark: SparkSession, data_dir: str,
                          names: tuple[str, ...] = ("dim_customer", "dim_device")) -> DataFrame:
    """Build tables into an empty warehouse with what they depend on; the row count of each one written."""
    chosen = Selection(spark, data_dir, earlier=())
    for name in names:
        chosen.table(name)
    return table_counts(spark, chosen.root, tuple(chosen.written))
