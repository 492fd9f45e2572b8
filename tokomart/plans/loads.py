"""Entry points of scheduled warehouse loads and their restart behaviour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tokomart.operators import cleaning, history
from tokomart.plans import scenarios, warehouse
from tokomart.plans.warehouse import RunOptions
from tokomart.sources.feeds import read_feed
from tokomart.sources.storage import new_run_dir, read_table, write_table


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build into an empty warehouse; row count of each written table."""
    return warehouse.table_counts(spark, scenarios.first_build(spark, data_dir))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh of the first load into a new warehouse; its table row counts."""
    return warehouse.table_counts(spark, scenarios.refreshed(spark, data_dir))


class RunStopped(RuntimeError):
    """Raised to stop a run part-way, as a lost driver or a kill would."""


def stop_after(count: int):
    """Callback for ``RunOptions.on_table_written`` that stops after ``count`` writes."""
    written: list[str] = []

    def on_written(name: str) -> None:
        written.append(name)
        if len(written) >= count:
            raise RunStopped(f"stopped after writing {name}")
    return on_written


def refresh_with_restart(spark: SparkSession, data_dir: str, stop_at: int = 7) -> str:
    """A refresh stopped after ``stop_at`` table writes, started again, then rerun.

    The restart goes on in the same new root from the same stored start, with
    the tables that were finished; the rerun refreshes the finished warehouse once more with the same feeds and
    as_of, which must change nothing. Returns the root of the last run.
    """
    start = scenarios.first_load(spark, data_dir)
    feeds = scenarios.current_feeds(spark, data_dir)
    root = new_run_dir(spark, "refresh-restart")
    try:
        warehouse.refresh(spark, feeds, start, root, scenarios.CURRENT_AS_OF,
                          RunOptions(on_table_written=stop_after(stop_at)))
    except RunStopped:
        pass
    warehouse.refresh(spark, feeds, start, root, scenarios.CURRENT_AS_OF, RunOptions(resume=True))
    again = new_run_dir(spark, "refresh-rerun")
    warehouse.refresh(spark, feeds, root, again, scenarios.CURRENT_AS_OF)
    return again


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after a stopped, restarted and repeated refresh."""
    return read_table(spark, refresh_with_restart(spark, data_dir), "fact_sales")


# Scheduled loads: (landing cutoff, extracts, as_of) of each run in order.
SERIES = (
    ("2019-01-01 00:00:00", "prior", dt.datetime(2024, 1, 1)),
    ("2021-01-01 00:00:00", "prior", dt.datetime(2024, 1, 2)),
    (None, "current", dt.datetime(2024, 2, 1)),
    (None, "current", dt.datetime(2024, 2, 2)),
)


def run_series(spark: SparkSession, data_dir: str, series=SERIES) -> list[str]:
    """Run the loads in order, each refreshing the previous one's warehouse."""
    roots: list[str] = []
    for cutoff, extracts, as_of in series:
        if extracts == "prior":
            feeds = scenarios.prior_feeds(spark, data_dir, cutoff)
        else:
            feeds = scenarios.current_feeds(spark, data_dir, cutoff)
        root = new_run_dir(spark, f"series-{len(roots) + 1}")
        if roots:
            warehouse.refresh(spark, feeds, roots[-1], root, as_of)
        else:
            warehouse.build(spark, feeds, root, as_of)
        roots.append(root)
    return roots


def incremental_load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after four scheduled loads, the last one finding nothing new."""
    return read_table(spark, run_series(spark, data_dir)[-1], "fact_sales")


# Extract and as_of of each history run, the last an unchanged rerun.
REPLAY = (("prior", dt.datetime(2024, 1, 1)), ("current", dt.datetime(2024, 2, 1)), ("current", dt.datetime(2024, 3, 1)))


def replay_histories(spark: SparkSession, data_dir: str, root: str, runs=REPLAY) -> dict[str, DataFrame]:
    """Customer and product history after replaying the extracts.

    Each history is stored after every run and the next run reads it back.
    """
    stored: dict[str, DataFrame] = {}
    for i, (extract, as_of) in enumerate(runs, 1):
        for feed, clean, advance in (("customer", cleaning.clean_customers, history.customer_history),
                                     ("product", cleaning.clean_products, history.product_history)):
            ods = clean(read_feed(spark, data_dir, f"{feed}_feed_prior" if extract == "prior" else f"{feed}_feed"))
            write_table(advance(stored.get(feed), ods, as_of).history, root, f"{feed}_snapshot_{i}", "snapshots")
            stored[feed] = read_table(spark, root, f"{feed}_snapshot_{i}", "snapshots")
    return stored


def history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history after both extracts and an unchanged rerun; the products are replayed beside it."""
    return replay_histories(spark, data_dir, new_run_dir(spark, "history-replay"))["customer"]
