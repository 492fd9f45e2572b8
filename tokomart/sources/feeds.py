"""The raw feeds of the shop and how they are loaded.

Feeds land either as Parquet tables or as header CSV files. Both loaders use
the declared schemas below, never inference, so a column that changes type
fails the load instead of silently changing the warehouse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSACTION_FEED = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("booking_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("product_metadata", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("promo_amount", T.LongType()),
    T.StructField("promo_code", T.StringType()),
    T.StructField("shipment_fee", T.LongType()),
    T.StructField("shipment_date_limit", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

CUSTOMER_FEED = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthdate", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("device_version", T.StringType()),
    T.StructField("home_location_lat", T.DoubleType()),
    T.StructField("home_location_long", T.DoubleType()),
    T.StructField("home_location", T.StringType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("first_join_date", T.StringType()),
])

PRODUCT_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("masterCategory", T.StringType()),
    T.StructField("subCategory", T.StringType()),
    T.StructField("articleType", T.StringType()),
    T.StructField("baseColour", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("year", T.DoubleType()),
    T.StructField("usage", T.StringType()),
    T.StructField("productDisplayName", T.StringType()),
])

REFUND_FEED = T.StructType([
    T.StructField("refund_id", T.LongType()),
    T.StructField("booking_id", T.StringType()),
    T.StructField("refund_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("refund_amount", T.LongType()),
    T.StructField("refunded_at", T.StringType()),
])

SCHEMAS = {
    "transaction_feed": TRANSACTION_FEED,
    "customer_feed": CUSTOMER_FEED,
    "customer_feed_prior": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
    "product_feed_prior": PRODUCT_FEED,
    "refund_feed": REFUND_FEED,
}

# Text form of timestamps in feed CSV files (microseconds kept).
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def feed_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed Parquet feed, projected onto its declared columns."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(feed_path(data_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ingested_before(feed: DataFrame, cutoff: str | None) -> DataFrame:
    """Feed rows that had landed before ``cutoff`` (all rows when None)."""
    if cutoff is None:
        return feed
    return feed.filter(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))


def _csv_options(timestamp_format: str) -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": timestamp_format,
    }


def write_feed_csv(df: DataFrame, path: str,
                   timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> None:
    """Write a feed as header CSV: quotes doubled, NULL as an empty field."""
    df.write.mode("overwrite").options(**_csv_options(timestamp_format)).csv(path)


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType,
                  timestamp_format: str = CSV_TIMESTAMP_FORMAT,
                  multi_line: bool = True) -> DataFrame:
    """Load header CSV files with a declared schema, failing on a bad record.

    Values are read as written, padding included; an empty field, quoted or
    not, loads as NULL. ``multi_line`` lets quoted values hold line breaks; it
    makes each file one task, so producers should write many moderate files.
    """
    df = (spark.read.schema(schema)
          .options(**_csv_options(timestamp_format))
          .option("mode", "FAILFAST")
          .option("multiLine", "true" if multi_line else "false")
          .option("enforceSchema", "false")
          .csv(path))
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])
