"""Prices over time, read from what was ordered, since the catalog holds none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.operators import cleaning
from tokomart.sources.feeds import read_feed
from tokomart.sources.storage import new_run_dir, read_table, write_table


def price_periods(prices: DataFrame) -> DataFrame:
    """One row for each period in which a product kept its price; the last one is open.

    Of several prices at one moment the lowest counts. Changes are first looked for
    within each product and month, then among what is left of all months, so a
    product with a large share of all orders is spread over many tasks.
    """
    def changes(df: DataFrame, *keys) -> DataFrame:
        before = F.lag("price_idr").over(Window.partitionBy(*keys).orderBy("created_at"))
        return df.withColumn("before", before).where("before is null or before <> price_idr").drop("before")

    moments = prices.groupBy("product_id", "created_at").agg(F.min("price_idr").alias("price_idr"))
    monthly = changes(moments.withColumn("month", F.trunc("created_at", "month")), "product_id", "month")
    following = F.lead("created_at").over(Window.partitionBy("product_id").orderBy("created_at"))
    return changes(monthly, "product_id").select("product_id", "price_idr", F.col("created_at").alias("valid_from"),
                                                 following.alias("valid_to"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's prices with the time they were valid, stored as a table."""
    bookings = cleaning.read_bookings(cleaning.spread(read_feed(spark, data_dir, "transaction_feed")))
    root = new_run_dir(spark, "prices")
    write_table(price_periods(cleaning.item_prices(bookings)), root, "product_price_history")
    return read_table(spark, root, "product_price_history")
