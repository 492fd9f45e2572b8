"""Build and refresh of the warehouse, table by table, through storage.

Every table is written as Parquet and read back before the next step uses
it. That cuts the lineage at each layer (a lost executor recomputes one
layer, not the whole chain), lets the parsed basket be reused by the three
tables that need it, and lets a stopped run start again from what is stored.

A refresh reads a stored warehouse and writes a new one; the old one is never
modified, so a failed or stopped refresh leaves it intact and a rerun from it
gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tokomart.functions.calendar_keys import CALENDAR_END, CALENDAR_START, dim_date
from tokomart.operators import cleaning, dimensions, facts, history
from tokomart.sources.feeds import ingested_before, read_feed
from tokomart.sources.storage import read_table, table_exists, write_table

# Tables of a built warehouse, in the order they are written.
WAREHOUSE_TABLES = (
    "customer_ods", "product_ods", "transaction_ods", "customer_snapshot", "product_snapshot",
    "dim_date", "dim_customer", "dim_product", "dim_device", "dim_payment", "dim_promo",
    "fact_sales",
)

# The seven tables of the star handed to the BI tool.
STAR_TABLES = ("dim_customer", "dim_product", "dim_date", "dim_device", "dim_payment",
               "dim_promo", "fact_sales")


@dataclass
class Feeds:
    """The three raw feeds one run reads."""

    transactions: DataFrame
    customers: DataFrame
    products: DataFrame


def read_feeds(spark: SparkSession, data_dir: str, customers: str = "customer_feed",
               products: str = "product_feed", cutoff: str | None = None) -> Feeds:
    """Feeds of a landing folder; transactions limited to those landed before ``cutoff``."""
    return Feeds(
        transactions=ingested_before(read_feed(spark, data_dir, "transaction_feed"), cutoff),
        customers=read_feed(spark, data_dir, customers),
        products=read_feed(spark, data_dir, products),
    )


@dataclass
class RunOptions:
    """How one run treats its inputs and loads the fact.

    fact_load: 'incremental' (strict high-water mark, replace by booking and
    product), 'lookback' (re-read ``lookback_hours`` below the mark, replace
    whole bookings) or 'full' (rebuild). product_versions: 'all' joins every
    product version, 'current' only the open one. stable_promo_keys keeps the
    stored promo keys and numbers only new codes. strict_baskets fails the run
    on a malformed basket instead of quarantining it. resume keeps the tables that a
    stopped run of the same feeds, start and options has finished in the same root.
    """

    fact_load: str = "incremental"
    lookback_hours: int = 24
    product_versions: str = "all"
    stable_promo_keys: bool = False
    strict_baskets: bool = False
    resume: bool = False
    calendar_start: dt.datetime = CALENDAR_START
    calendar_end: dt.datetime = CALENDAR_END
    on_table_written: Callable[[str], None] | None = field(default=None, repr=False)


def _write_stage(spark: SparkSession, root: str, opts: RunOptions,
                 jobs: dict[str, DataFrame | Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Write independent tables concurrently and read each one back.

    Each write is its own Spark job; submitting them from several driver
    threads lets the scheduler run them side by side instead of leaving cores
    idle while one small job finishes. A table may be given as a function
    that builds its DataFrame, when building it already runs Spark jobs.
    """
    def one(name: str, df: DataFrame | Callable[[], DataFrame]) -> None:
        if opts.resume and table_exists(spark, root, name):
            return
        write_table(df if isinstance(df, DataFrame) else df(), root, name)
        if opts.on_table_written is not None and name in WAREHOUSE_TABLES:
            opts.on_table_written(name)

    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(one, name, df) for name, df in jobs.items()]
        for f in futures:
            f.result()
    return {name: read_table(spark, root, name) for name in jobs}


def run(spark: SparkSession, feeds: Feeds, root: str, as_of: dt.datetime,
        previous_root: str | None = None, options: RunOptions | None = None) -> str:
    """Write a complete warehouse to ``root`` from ``feeds`` at ``as_of``.

    With ``previous_root`` the run is a refresh: histories advance from the
    stored ones and the fact loads on top of the stored fact. Without it, the
    run is a first build: histories start and the fact is built in full.
    Tables are written in four stages, each waiting only for what it reads. The
    baskets are parsed once, into a staged table.
    """
    opts = options or RunOptions()

    # Stage 1: cleaned registries, the bookings with their baskets read, and the calendar.
    tx = cleaning.spread(feeds.transactions)
    if opts.strict_baskets:
        tx = cleaning.require_valid_baskets(tx)
    t = _write_stage(spark, root, opts, {
        "customer_ods": cleaning.clean_customers(feeds.customers),
        "product_ods": cleaning.clean_products(feeds.products),
        "bookings": cleaning.read_bookings(tx),
        "dim_date": dim_date(spark, opts.calendar_start, opts.calendar_end),
    })
    customer_ods, product_ods = t["customer_ods"], t["product_ods"]

    # Stage 2: order lines, histories and devices.
    prev_c = read_table(spark, previous_root, "customer_snapshot") if previous_root else None
    prev_p = read_table(spark, previous_root, "product_snapshot") if previous_root else None
    c_run = history.customer_history(prev_c, customer_ods, as_of)
    p_run = history.product_history(prev_p, product_ods, as_of)
    t.update(_write_stage(spark, root, opts, {
        "transaction_ods": cleaning.order_lines(t["bookings"]),
        "malformed_baskets": cleaning.quarantined(t["bookings"]),
        "customer_snapshot": c_run.history,
        "customer_set_aside": c_run.set_aside,
        "product_snapshot": p_run.history,
        "product_set_aside": p_run.set_aside,
        "dim_device": lambda: dimensions.dim_device(customer_ods),
    }))
    lines = t["transaction_ods"]

    # Stage 3: the other dimensions.
    if opts.stable_promo_keys and previous_root:
        def promo_df():
            return dimensions.dim_promo_extended(read_table(spark, previous_root, "dim_promo"), lines)
    else:
        def promo_df():
            return dimensions.dim_promo(lines)
    t.update(_write_stage(spark, root, opts, {
        "dim_customer": dimensions.dim_customer(t["customer_snapshot"]),
        "dim_product": dimensions.dim_product(t["product_snapshot"]),
        "dim_payment": lambda: dimensions.dim_payment(lines),
        "dim_promo": promo_df,
    }))

    # Stage 4: the fact.
    existing = None
    if previous_root and opts.fact_load != "full":
        existing = read_table(spark, previous_root, "fact_sales")

    def rows_from(first: int | None) -> DataFrame:
        source = lines if first is None else facts.lines_from_hour(lines, first)
        return facts.fact_rows(source, customer_ods, t["dim_customer"], t["dim_product"],
                               t["dim_device"], t["dim_promo"], t["dim_payment"],
                               opts.product_versions)

    def store(name: str, df: DataFrame) -> DataFrame:
        return _write_stage(spark, root, opts, {name: df})[name]

    lookback = opts.lookback_hours if opts.fact_load == "lookback" else None
    fact, _ = facts.incremental_rows(existing, rows_from, lookback, store)
    _write_stage(spark, root, opts, {"fact_sales": fact.select(*facts.FACT_COLUMNS)})
    return root


def build(spark: SparkSession, feeds: Feeds, root: str, as_of: dt.datetime,
          options: RunOptions | None = None) -> str:
    """First build into an empty warehouse root."""
    return run(spark, feeds, root, as_of, None, options)


def refresh(spark: SparkSession, feeds: Feeds, old_root: str, new_root: str,
            as_of: dt.datetime, options: RunOptions | None = None) -> str:
    """Refresh ``old_root`` into ``new_root``; ``old_root`` is only read."""
    if old_root == new_root:
        raise ValueError("a refresh writes a new warehouse; old and new roots must differ")
    return run(spark, feeds, new_root, as_of, old_root, options)


def backfill(spark: SparkSession, root: str, new_root: str, months: Iterable[str], fact_root: str | None = None) -> str:
    """Reload some order months of a warehouse's fact and write the whole fact to ``new_root``.

    It brings in late and corrected bookings that incremental loads skip. The
    lines and dimensions are those of ``root``, and so is the fact unless an earlier
    backfill's ``fact_root`` is given. What is stored is only read, so a backfill
    that fails leaves it whole.
    """
    if new_root in (root, fact_root):
        raise ValueError("a backfill writes a new fact; old and new roots must differ")
    names = ("customer_ods", "dim_customer", "dim_product", "dim_device", "dim_promo", "dim_payment")
    inputs = [read_table(spark, root, name) for name in names]
    fact = facts.months_reloaded(read_table(spark, fact_root or root, "fact_sales"), read_table(spark, root, "transaction_ods"),
                                 lambda lines: facts.fact_rows(lines, *inputs), months)
    write_table(fact, new_root, "fact_sales")
    return new_root


COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])


def table_counts(spark: SparkSession, root: str,
                 tables: tuple[str, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """Row count of each stored table, read back from storage."""
    rows = [(name, read_table(spark, root, name).count()) for name in tables]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def is_complete(spark: SparkSession, root: str) -> bool:
    """True when every table of the warehouse under ``root`` was committed."""
    return all(table_exists(spark, root, t) for t in WAREHOUSE_TABLES)
