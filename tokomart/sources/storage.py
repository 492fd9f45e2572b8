"""Warehouse storage: one folder per layer, one Parquet table per folder.

A warehouse is a root folder with the layers ``ods``, ``snapshots``,
``marts``, ``quarantine`` and ``staging`` (baskets read once, a load's batch before it
is merged). Jobs never modify a table in place: a refresh
reads one root and writes another, so a failed run leaves the old one whole.
Scratch and state live under the shared folder the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Codec of the stored tables.
COMPRESSION = "zstd"

LAYERS = ("ods", "snapshots", "marts", "quarantine", "staging")

# Layer of every table the warehouse writes.
TABLE_LAYER = {
    "customer_ods": "ods",
    "product_ods": "ods",
    "transaction_ods": "ods",
    "customer_snapshot": "snapshots",
    "product_snapshot": "snapshots",
    "dim_date": "marts",
    "dim_customer": "marts",
    "dim_product": "marts",
    "dim_device": "marts",
    "dim_payment": "marts",
    "dim_promo": "marts",
    "fact_sales": "marts",
    "fact_refunds": "marts",
    "line_net_sales": "marts",
    "product_price_history": "marts",
    "malformed_baskets": "quarantine",
    "customer_set_aside": "quarantine",
    "product_set_aside": "quarantine",
    "bookings": "staging",
    "fact_batch": "staging",
    "fact_batch_keys": "staging",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for state, from ``spark.checkpoint.dir``.

    A checkpoint folder set on the running context is used next; failing
    both, the session's warehouse folder, which a cluster keeps on shared
    storage. A warehouse folder on the machine's own disk serves local
    sessions only; on a cluster it is refused.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.sql.warehouse.dir")
    if folder.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{folder} is local to each machine; set spark.checkpoint.dir to a shared folder")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, set under the shared root if it has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = os.path.join(shared_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, under the shared root."""
    return os.path.join(shared_root(spark), "tokomart", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(root: str, name: str, layer: str | None = None) -> str:
    return os.path.join(root, layer or TABLE_LAYER[name], name)


def write_table(df: DataFrame, root: str, name: str, layer: str | None = None) -> str:
    """Replace a stored table with the rows of ``df``; returns its path.

    Tables are written once and read by many jobs, so they are packed tighter than Spark does by default.
    """
    path = table_path(root, name, layer)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str, layer: str | None = None) -> DataFrame:
    return spark.read.parquet(table_path(root, name, layer))


def table_exists(spark: SparkSession, root: str, name: str, layer: str | None = None) -> bool:
    """True when the table was written completely (its commit marker exists)."""
    marker = os.path.join(table_path(root, name, layer), "_SUCCESS")
    try:
        spark.read.format("binaryFile").load(marker).select("path").limit(1).collect()
    except AnalysisException:
        return False
    return True
