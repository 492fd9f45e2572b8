"""The standard runs of the warehouse over one landing folder.

Two registry extracts (prior, taken 2024-01-01; current, taken 2024-02-01) and
one transaction feed give these runs:

  * first load: prior extracts and the bookings landed before 2021, at the
    prior extract's date; a fresh warehouse.
  * refresh: the first load advanced with the current extracts and all
    bookings at the current extract's date, the fact loaded incrementally.
  * full star: the same refresh with the fact rebuilt in full; the star the
    business reports read. It takes only the registries' histories from the
    first load, so no earlier fact is built for it.
  * first build: a single run on the current extracts and all bookings.

Each run is written once per session and state of the landing folder and then
read by every job that needs it, as a scheduled warehouse would be.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tokomart.operators import cleaning, history
from tokomart.plans import warehouse
from tokomart.plans.warehouse import RunOptions
from tokomart.sources.feeds import feed_path
from tokomart.sources.storage import new_run_dir, write_table

PRIOR_AS_OF = dt.datetime(2024, 1, 1)
CURRENT_AS_OF = dt.datetime(2024, 2, 1)
# Bookings that had landed by the first load.
FIRST_LOAD_CUTOFF = "2021-01-01 00:00:00"

_lock = threading.Lock()
_runs: dict[tuple, str] = {}


PRIOR_FEEDS = ("transaction_feed", "customer_feed_prior", "product_feed_prior")
CURRENT_FEEDS = ("transaction_feed", "customer_feed", "product_feed")


def _landed(spark: SparkSession, data_dir: str, feeds: tuple[str, ...]) -> tuple:
    """Stands for the files of some feeds as they are now: their number and a digest of names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [feed_path(data_dir, name) for name in feeds])
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return tuple(files.agg(F.count("*"), digest).first())


def _memo(spark: SparkSession, data_dir: str, run: tuple, make, feeds: tuple[str, ...]) -> str:
    k = (spark.sparkContext.applicationId, data_dir, *run, *_landed(spark, data_dir, feeds))
    with _lock:
        root = _runs.get(k)
        if root is not None and warehouse.is_complete(spark, root):
            return root
    root = make()
    with _lock:
        _runs[k] = root
    return root


def prior_feeds(spark: SparkSession, data_dir: str, cutoff: str | None = FIRST_LOAD_CUTOFF):
    """Prior extracts and the bookings landed before ``cutoff``."""
    return warehouse.read_feeds(spark, data_dir, "customer_feed_prior", "product_feed_prior",
                                cutoff)


def current_feeds(spark: SparkSession, data_dir: str, cutoff: str | None = None):
    """Current extracts and the bookings landed before ``cutoff`` (all when None)."""
    return warehouse.read_feeds(spark, data_dir, "customer_feed", "product_feed", cutoff)


def first_load(spark: SparkSession, data_dir: str) -> str:
    """Warehouse after the first load (prior extracts, early bookings)."""
    def make():
        root = new_run_dir(spark, "first-load")
        return warehouse.build(spark, prior_feeds(spark, data_dir), root, PRIOR_AS_OF)
    return _memo(spark, data_dir, ("first_load",), make, PRIOR_FEEDS)


def prior_histories(spark: SparkSession, data_dir: str) -> str:
    """The customer and product histories that the first load stores, without its other tables."""
    root, feeds = new_run_dir(spark, "prior-histories"), prior_feeds(spark, data_dir)
    customers = history.customer_history(None, cleaning.clean_customers(feeds.customers), PRIOR_AS_OF)
    products = history.product_history(None, cleaning.clean_products(feeds.products), PRIOR_AS_OF)
    write_table(customers.history, root, "customer_snapshot")
    write_table(products.history, root, "product_snapshot")
    return root


def refreshed(spark: SparkSession, data_dir: str, fact_load: str = "incremental",
              product_versions: str = "all", stable_promo_keys: bool = False) -> str:
    """The first load refreshed with the current extracts and all bookings."""
    opts = RunOptions(fact_load=fact_load, product_versions=product_versions,
                      stable_promo_keys=stable_promo_keys)

    def make():
        old = (prior_histories if fact_load == "full" and not stable_promo_keys else first_load)(spark, data_dir)
        root = new_run_dir(spark, f"refresh-{fact_load}-{product_versions}")
        return warehouse.refresh(spark, current_feeds(spark, data_dir), old, root,
                                 CURRENT_AS_OF, opts)
    return _memo(spark, data_dir, ("refresh", fact_load, product_versions, stable_promo_keys), make,
                 tuple({*PRIOR_FEEDS, *CURRENT_FEEDS}))


def full_star(spark: SparkSession, data_dir: str, product_versions: str = "all") -> str:
    """Warehouse whose fact is rebuilt in full over both extracts' histories."""
    return refreshed(spark, data_dir, "full", product_versions)


def first_build(spark: SparkSession, data_dir: str) -> str:
    """Single first build on the current extracts and all bookings."""
    def make():
        root = new_run_dir(spark, "first-build")
        return warehouse.build(spark, current_feeds(spark, data_dir), root, CURRENT_AS_OF)
    return _memo(spark, data_dir, ("first_build",), make, CURRENT_FEEDS)
