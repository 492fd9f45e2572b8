"""CSV hand-offs: the star to the BI tool, and feeds landing as CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tokomart.plans import scenarios
from tokomart.plans.warehouse import STAR_TABLES
from tokomart.sources import export
from tokomart.sources.feeds import TRANSACTION_FEED, read_feed, read_feed_csv, write_feed_csv
from tokomart.sources.storage import new_run_dir, read_table


def export_star(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Export the seven star tables of a warehouse, one CSV folder each."""
    tables = {name: read_table(spark, root, name) for name in STAR_TABLES}
    return export.export_marts(spark, tables, out_dir)


def mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export report of the first build's star."""
    return export_star(spark, scenarios.first_build(spark, data_dir),
                       new_run_dir(spark, "mart-export"))


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as compressed header CSV and read it back with its own schema."""
    export.export_csv(df, path, compression="gzip")
    return export.read_csv(spark, path, df.schema)


def fact_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first build's fact as read back from its CSV export."""
    fact = read_table(spark, scenarios.first_build(spark, data_dir), "fact_sales")
    return csv_roundtrip(spark, fact, os.path.join(new_run_dir(spark, "fact-csv"), "fact_sales"))


def feed_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed landed as CSV files and loaded with its declared schema."""
    path = os.path.join(new_run_dir(spark, "feed-csv"), "transaction_feed")
    write_feed_csv(read_feed(spark, data_dir, "transaction_feed"), path)
    return read_feed_csv(spark, path, TRANSACTION_FEED)
