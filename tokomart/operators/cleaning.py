"""Cleaning layer: raw feeds into typed operational (ODS) tables.

Each function is a pure projection and filter of one feed, so Catalyst pushes
the filters into the Parquet scan and the whole step runs in one
whole-stage-codegen span with no shuffle. Duplicates are kept: the cleaning
layer does not decide which copy of a row is right.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokomart.functions import basket
from tokomart.functions.money import IDR_PER_EUR, to_eur
from tokomart.functions.text import default_if_blank, is_blank, status_flag, trim_spaces

# Raw genders a customer may have; compared before any cleaning, so 'm' or
# ' M' are not accepted.
CUSTOMER_GENDERS = ("M", "F")

CUSTOMER_ODS_COLUMNS = (
    "customer_id", "first_name", "last_name", "username", "email", "gender", "birth_date",
    "device_type", "device_version", "home_location", "home_country", "first_join_date",
)

PRODUCT_ODS_COLUMNS = (
    "product_id", "gender", "master_category", "sub_category", "article_type", "base_colour",
    "season", "year_of_production", "usage", "product_display_name",
)

TRANSACTION_ODS_COLUMNS = (
    "customer_id", "booking_id", "product_id", "payment_method", "is_payment_success",
    "promo_code", "quantity", "created_at", "shipment_date_limit", "total_amount_eur",
    "promo_amount_eur", "shipment_fee_eur", "total_amount_idr", "promo_amount_idr",
    "shipment_fee_idr",
)


def clean_customers(raw: DataFrame) -> DataFrame:
    """customer_ods: customers with an id, an email and a raw gender of M or F.

    Names, email and places are trimmed, email lower-cased, dates cast. Device
    columns are copied as delivered.
    """
    kept = raw.filter(
        F.col("customer_id").isNotNull()
        & ~is_blank("email")
        & F.col("gender").isin(*CUSTOMER_GENDERS)
    )
    return kept.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        trim_spaces("username").alias("username"),
        F.lower(trim_spaces("email")).alias("email"),
        F.upper(F.col("gender")).alias("gender"),
        F.col("birthdate").cast("date").alias("birth_date"),
        F.col("device_type"),
        F.col("device_version"),
        trim_spaces("home_location").alias("home_location"),
        trim_spaces("home_country").alias("home_country"),
        F.col("first_join_date").cast("date").alias("first_join_date"),
    )


def whole_number(c, typ: str = "int"):
    """Round a double half to even and cast it, as 2012.5 -> 2012, 2012.6 -> 2013."""
    return F.bround(F.col(c) if isinstance(c, str) else c, 0).cast(typ)


def clean_products(raw: DataFrame) -> DataFrame:
    """product_ods: products with an id and a non-blank display name."""
    kept = raw.filter(F.col("id").isNotNull() & ~is_blank("productDisplayName"))
    return kept.select(
        F.col("id").cast("long").alias("product_id"),
        F.upper(trim_spaces("gender")).alias("gender"),
        trim_spaces("masterCategory").alias("master_category"),
        trim_spaces("subCategory").alias("sub_category"),
        trim_spaces("articleType").alias("article_type"),
        trim_spaces("baseColour").alias("base_colour"),
        trim_spaces("season").alias("season"),
        whole_number(F.col("year").cast("double")).alias("year_of_production"),
        trim_spaces("usage").alias("usage"),
        trim_spaces("productDisplayName").alias("product_display_name"),
    )


@dataclass
class CleanedTransactions:
    """Order lines and the feed rows set aside because their basket is malformed."""

    lines: DataFrame
    quarantine: DataFrame


def kept_bookings(raw: DataFrame) -> DataFrame:
    """Feed rows the warehouse uses: a buyer and an order time are known."""
    return raw.filter(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())


def _order_columns(rate: float) -> list:
    promo = F.col("promo_amount").cast("double")
    fee = F.col("shipment_fee").cast("double")
    return [
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("booking_id"),
        trim_spaces("payment_method").alias("payment_method"),
        status_flag("payment_status").alias("is_payment_success"),
        default_if_blank("promo_code").alias("promo_code"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("shipment_date_limit").cast("timestamp_ntz").alias("shipment_date_limit"),
        to_eur(promo, rate).alias("promo_amount_eur"),
        to_eur(fee, rate).alias("shipment_fee_eur"),
        promo.alias("promo_amount_idr"),
        fee.alias("shipment_fee_idr"),
    ]


def read_bookings(raw: DataFrame, rate: float = IDR_PER_EUR) -> DataFrame:
    """Every kept booking with its basket read: one row per feed row.

    Beside the order's columns and ``ingested_at`` it has ``items``, the basket's
    elements as text, and ``malformed``, the raw text of a basket that is not valid
    JSON. Stored once, it gives both the order lines and the quarantine.
    """
    orders = kept_bookings(raw).withColumn("_read", basket.read("product_metadata"))
    text, read = F.col("product_metadata"), F.col("_read")
    return orders.select(*_order_columns(rate), "ingested_at", basket.items(text, read).alias("items"),
                         basket.malformed(text, read).alias("malformed"))


def _elements(bookings: DataFrame) -> DataFrame:
    """One row per basket element, its fields as text in ``_raw``.

    The outer form keeps Spark from copying the parse into an extra filter in
    front of the explode; the outer row of an empty or missing basket has no
    position and is dropped here.
    """
    return bookings.select("*", F.posexplode_outer("items").alias("_pos", "_raw")) \
        .filter(F.col("_pos").isNotNull()).drop("items", "_pos")


def item_prices(bookings: DataFrame) -> DataFrame:
    """The unit price of every basket element that names its product and a price, paid or not."""
    item = basket.typed_item(F.col("_raw"))
    return _elements(bookings).select(item["product_id"].alias("product_id"), item["item_price"].alias("price_idr"),
                                      "created_at").dropna()


def order_lines(bookings: DataFrame, rate: float = IDR_PER_EUR, extra: tuple[str, ...] = ()) -> DataFrame:
    """transaction_ods: one line per basket item, with rupiah and euro amounts.

    Failed payments are kept. Bookings whose basket is NULL, empty, malformed or
    not an array give no line. Order-level discount and fee are copied onto
    every line. ``extra`` carries further columns of ``read_bookings`` onto the lines.
    """
    item = basket.typed_item(F.col("_raw"))
    amount = item["quantity"].cast("double") * item["item_price"]
    return _elements(bookings).select(
        "customer_id", "booking_id",
        item["product_id"].alias("product_id"),
        "payment_method", "is_payment_success", "promo_code",
        item["quantity"].alias("quantity"),
        "created_at", "shipment_date_limit",
        to_eur(amount, rate).alias("total_amount_eur"),
        "promo_amount_eur", "shipment_fee_eur",
        amount.alias("total_amount_idr"),
        "promo_amount_idr", "shipment_fee_idr",
        *extra,
    )


def quarantined(bookings: DataFrame) -> DataFrame:
    """The bookings set aside because their basket is malformed, with its raw text."""
    return bookings.filter(F.col("malformed").isNotNull()).select(
        "booking_id", "ingested_at", F.col("malformed").alias("product_metadata"))


def clean_transactions(raw: DataFrame, rate: float = IDR_PER_EUR,
                       extra: tuple[str, ...] = ()) -> CleanedTransactions:
    """Order lines and quarantine straight from the feed; each parses the baskets it reads.

    Jobs that need both store ``read_bookings`` and take them from there.
    """
    bookings = read_bookings(raw, rate)
    return CleanedTransactions(lines=order_lines(bookings, rate, extra), quarantine=quarantined(bookings))


def latest_versions(bookings: DataFrame) -> DataFrame:
    """The row of every booking that landed last; rows that landed at the same time are copies, of which one is taken.

    Versions are compared before the shuffle, so re-sent bookings cost little.
    """
    others = [c for c in bookings.columns if c != "booking_id"]
    last = bookings.groupBy("booking_id").agg(F.max_by(F.struct(*others), "ingested_at").alias("last"))
    return last.select("booking_id", "last.*")


def latest_bookings(bookings: DataFrame) -> DataFrame:
    """The latest version of every booking of ``read_bookings`` whose basket isn't malformed."""
    return latest_versions(bookings.filter(F.col("malformed").isNull()).drop("malformed"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks when they land in fewer.

    Basket parsing is the costliest step per row; a feed landed as a few large
    files would otherwise be parsed by a few tasks. Feeds landed as many files
    are left as they are, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def malformed_baskets(raw: DataFrame) -> DataFrame:
    """Every feed row whose basket text is not valid JSON after the quote swap.

    All rows are judged, whatever their buyer or time; repeats stay.
    """
    return raw.filter(basket.is_malformed("product_metadata")).select(
        "booking_id", "ingested_at", "product_metadata")


def require_valid_baskets(raw: DataFrame) -> DataFrame:
    """Strict mode: the feed unchanged, failing the job on a malformed basket."""
    bad = basket.is_malformed("product_metadata")
    return raw.withColumn(
        "product_metadata",
        F.when(bad, F.raise_error(F.concat(F.lit("malformed basket in booking "),
                                           F.coalesce(F.col("booking_id"), F.lit("?")))))
        .otherwise(F.col("product_metadata")),
    )


def orders_without_lines(raw: DataFrame) -> DataFrame:
    """Kept bookings that give no order line, with the reason why."""
    shaped = kept_bookings(raw).select("booking_id", "ingested_at",
                                       basket.shape("product_metadata").alias("reason"))
    return shaped.filter(F.col("reason") != "array")
