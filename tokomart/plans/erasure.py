"""Erasure of customers' personal data from a stored warehouse.

Keys and everything that reports count stay, so stored sales still find their
customer. A table is first written anew beside the stored one, then put in its
place, which removes the old files: afterwards no file of the warehouse holds an
erased value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.plans.selection import Selection
from tokomart.sources.feeds import read_feed
from tokomart.sources.storage import read_table, table_exists, write_table

#: What identifies a person, in each table that has it.
NAMES = ("first_name", "last_name", "username", "email")
PERSONAL = {"customer_ods": (*NAMES, "birth_date"), "customer_snapshot": (*NAMES, "birth_date"), "dim_customer": (*NAMES, "fk_birth_date")}


def without_personal_data(table: DataFrame, requests: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The same rows; those of a requested customer_id have NULL in ``columns``."""
    asked = requests.select("customer_id").dropna().distinct().withColumn("_asked", F.lit(True))
    joined = table.join(asked, "customer_id", "left")
    return joined.select(*[F.when(F.col("_asked").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns])


def erase_customers(spark: SparkSession, root: str, requests: DataFrame) -> None:
    """Erase the personal data of the requested customers from every table of a warehouse.

    ``requests`` has the column customer_id; ids that the warehouse doesn't know
    change nothing, nor does a second run. If a run stops while it puts a table in
    place, the complete copy beside it is used by the next.
    """
    for name, columns in PERSONAL.items():
        whole = table_exists(spark, root, name)
        if not whole and not table_exists(spark, root, name, "staging"):
            continue
        stored = read_table(spark, root, name, None if whole else "staging")
        if whole:
            write_table(without_personal_data(stored, requests, columns), root, name, "staging")
            stored = read_table(spark, root, name, "staging")
        write_table(stored, root, name)


def departed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the prior registry extract that the current one lacks."""
    prior, current = (read_feed(spark, data_dir, name).select("customer_id") for name in ("customer_feed_prior", "customer_feed"))
    return prior.dropna().distinct().join(current, "customer_id", "left_anti")


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension after the personal data of departed customers is erased from the warehouse."""
    warehouse = Selection(spark, data_dir)
    warehouse.table("dim_customer")
    erase_customers(spark, warehouse.root, departed_customers(spark, data_dir))
    return read_table(spark, warehouse.root, "dim_customer")
