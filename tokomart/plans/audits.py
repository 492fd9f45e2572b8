"""Audits and quality checks of the feeds and the built warehouse.

Several audits measure known hazards of the warehouse's design: product
history multiplying fact revenue, renumbered promo keys changing the meaning
of stored facts, late rows skipped by the strict high-water mark, repeated
lines and repeated registry ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.functions.calendar_keys import CALENDAR_END, CALENDAR_START
from tokomart.operators import cleaning, history, quality
from tokomart.operators.facts import high_water_mark
from tokomart.plans import scenarios, tables
from tokomart.plans.reports import MONEY
from tokomart.plans.selection import Selection
from tokomart.sources.feeds import read_feed
from tokomart.sources.storage import read_table

# Accepted values of cleaned columns (case-sensitive): table, column, list.
ACCEPTED_VALUES = (
    ("customer_ods", "gender", ("M", "F")),
    ("customer_ods", "device_type", ("Android", "iOS")),
    ("product_ods", "gender", ("MEN", "WOMEN", "UNISEX", "BOYS", "GIRLS")),
    ("product_ods", "season", ("Summer", "Fall", "Winter", "Spring")),
    ("transaction_ods", "payment_method",
     ("Credit Card", "Debit Card", "WalletPay", "QuickCash", "Bank Transfer")),
)

# Surrogate key of each dimension.
DIMENSION_KEYS = (("dim_customer", "sk_customer"), ("dim_product", "sk_product"),
                  ("dim_date", "sk_date"), ("dim_device", "sk_device"),
                  ("dim_payment", "sk_payment"), ("dim_promo", "sk_promo"))

# Fact foreign keys and the dimension key each must match.
FACT_REFERENCES = (("fk_customer", "dim_customer", "sk_customer"),
                   ("fk_product", "dim_product", "sk_product"),
                   ("fk_date", "dim_date", "sk_date"),
                   ("fk_shipment_date_limit", "dim_date", "sk_date"),
                   ("fk_device", "dim_device", "sk_device"),
                   ("fk_promo", "dim_promo", "sk_promo"),
                   ("fk_payment", "dim_payment", "sk_payment"))

FACT_KEYS = ("fk_customer", "fk_date", "fk_device", "fk_promo", "fk_payment",
             "fk_shipment_date_limit", "fk_product")


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.union_all([quality.duplicate_keys(read_table(spark, root, t), k, t)
                              for t, k in DIMENSION_KEYS])


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension surrogate keys that occur more than once."""
    return unique_key_violations(spark, scenarios.full_star(spark, data_dir))


def check_fact_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of each fact foreign key, from one scan of the fact."""
    return quality.null_counts(tables.fact_sales_full(spark, data_dir), list(FACT_KEYS))


def reference_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_keys(read_table(spark, root, "fact_sales"),
                               {fk: read_table(spark, root, dim).select(pk) for fk, dim, pk in FACT_REFERENCES})


def check_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys of the incrementally loaded fact that match no dimension row."""
    return reference_violations(spark, scenarios.refreshed(spark, data_dir))


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.union_all([
        quality.unaccepted_values(read_table(spark, root, t), t, c, values)
        for t, c, values in ACCEPTED_VALUES])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of cleaned columns outside their accepted lists."""
    cleaned = Selection(spark, data_dir)
    for name in dict.fromkeys(name for name, *_ in ACCEPTED_VALUES):
        cleaned.table(name)
    return accepted_value_violations(spark, cleaned.root)


FEEDS = ("transaction_feed", "customer_feed", "customer_feed_prior", "product_feed",
         "product_feed_prior")


def profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every feed column."""
    return quality.union_all([quality.profile(read_feed(spark, data_dir, f), f) for f in FEEDS])


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse check with its violation count and whether it passed."""
    star = scenarios.refreshed(spark, data_dir)
    rebuilt = tables.rebuilt_fact(spark, star)  # differs from a full rebuild's star in nothing but its own fact
    counts = [
        ("unique_keys", unique_key_violations(spark, star).agg(F.count(F.lit(1)))),
        ("fact_not_null", quality.null_counts(rebuilt, list(FACT_KEYS)).agg(F.sum("null_rows"))),
        ("fact_references", reference_violations(spark, star).agg(F.sum("fact_rows"))),
        ("accepted_values", accepted_value_violations(spark, star).agg(F.sum("rows"))),
        ("malformed_baskets", tables.basket_validation(spark, data_dir).agg(F.count(F.lit(1)))),
        ("quarantined_customers", read_table(spark, star, "customer_set_aside").agg(F.count(F.lit(1)))),
        ("quarantined_products", read_table(spark, star, "product_set_aside").agg(F.count(F.lit(1)))),
    ]
    frames = [df.select(F.lit(name).alias("check_name"),
                        F.coalesce(F.col(df.columns[0]), F.lit(0)).cast("long").alias("violations"))
              for name, df in counts]
    return quality.union_all(frames).withColumn("passed", F.col("violations") == 0)


def duplicate_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids found on more than one row of a raw extract, and how many differ."""
    frames = []
    for name, key in (("customer_feed", "customer_id"), ("customer_feed_prior", "customer_id"),
                      ("product_feed", "id"), ("product_feed_prior", "id")):
        df = read_feed(spark, data_dir, name)
        everything = F.struct(*[F.col(c) for c in df.columns])
        frames.append(df.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).cast("long").alias("occurrences"),
            F.count_distinct(everything).cast("long").alias("distinct_rows"),
        ).filter(F.col("occurrences") > 1).select(
            F.lit(name).alias("table_name"), F.col(key).cast("long").alias("key_value"),
            "occurrences", "distinct_rows"))
    return quality.union_all(frames)


def calendar_gaps(paid_lines: DataFrame) -> DataFrame:
    """Lines whose order or ship-by time is NULL or outside the calendar."""
    def outside(c):
        col = F.col(c)
        return (col.isNull() | (col < F.lit(CALENDAR_START).cast("timestamp_ntz"))
                | (col >= F.lit(CALENDAR_END).cast("timestamp_ntz")))
    a, b = outside("created_at"), outside("shipment_date_limit")
    which = F.when(a & b, "both").when(a, "created_at").when(b, "shipment_date_limit")
    return paid_lines.filter(a | b).select("booking_id", "product_id", "created_at",
                                           "shipment_date_limit", which.alias("which"))


def calendar_gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid lines that get NULL date keys because their times fall off the calendar."""
    lines = tables.transaction_ods(spark, data_dir)
    return calendar_gaps(lines.filter(F.col("is_payment_success")))


def booking_totals(fact: DataFrame) -> DataFrame:
    """One row per booking, with the order's discount and fee counted once."""
    agg = fact.groupBy("booking_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_amount_eur").cast(MONEY).alias("revenue_eur"),
        F.max("promo_amount_eur").alias("discount_eur"),
        F.max("shipment_fee_eur").alias("shipment_fee_eur"),
        F.min("fk_date").alias("fk_date"))
    net = (F.col("revenue_eur") - F.coalesce(F.col("discount_eur"), F.lit(0))
           + F.coalesce(F.col("shipment_fee_eur"), F.lit(0))).cast(MONEY)
    return agg.select("booking_id", "lines", "units", "revenue_eur", "discount_eur",
                      "shipment_fee_eur", net.alias("net_eur"), "fk_date")


def booking_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid bookings with revenue, discount and fee, from the current-version fact."""
    return booking_totals(tables.fact_sales_current_versions(spark, data_dir))


def version_fanout(fact_all: DataFrame, fact_current: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product, the rows and revenue the all-versions join adds."""
    ids = dim_product.select(F.col("sk_product").alias("fk_product"), "product_id")
    versions = dim_product.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("versions"))

    def per_product(fact, suffix):
        return fact.join(ids, "fk_product").groupBy("product_id").agg(
            F.count(F.lit(1)).cast("long").alias(f"fact_rows_{suffix}"),
            F.coalesce(F.sum("total_amount_eur"), F.lit(0)).cast(MONEY).alias(f"revenue_{suffix}"))
    a = per_product(fact_all, "all")
    c = per_product(fact_current, "current")
    joined = a.join(c, "product_id", "left").join(versions, "product_id", "left")
    rows_c = F.coalesce(F.col("fact_rows_current"), F.lit(0)).cast("long")
    rev_c = F.coalesce(F.col("revenue_current"), F.lit(0)).cast(MONEY)
    return joined.filter(F.col("fact_rows_all") > rows_c).select(
        "product_id", "versions", "fact_rows_all", rows_c.alias("fact_rows_current"),
        "revenue_all", rev_c.alias("revenue_current"),
        (F.col("revenue_all") - rev_c).cast(MONEY).alias("excess_revenue"))


def version_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue the all-versions product join adds, per product."""
    root = scenarios.full_star(spark, data_dir)
    return version_fanout(read_table(spark, root, "fact_sales"),
                          tables.current_version_fact(spark, root),
                          read_table(spark, root, "dim_product"))


def repointed_promo_keys(fact: DataFrame, promo_then: DataFrame, promo_now: DataFrame) -> DataFrame:
    """Stored promo keys whose code changed when the dimension was renumbered."""
    used = fact.filter(F.col("fk_promo").isNotNull()).groupBy("fk_promo").agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"))
    then = promo_then.select(F.col("sk_promo").alias("fk_promo"), F.col("promo_code").alias("code_at_load"))
    now = promo_now.select(F.col("sk_promo").alias("fk_promo"), F.col("promo_code").alias("code_now"))
    out = used.join(then, "fk_promo", "left").join(now, "fk_promo", "left")
    return out.filter(~F.col("code_at_load").eqNullSafe(F.col("code_now"))).select(
        "fk_promo", "code_at_load", "code_now", "fact_rows")


def promo_key_repoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact rows whose promo key now names another code."""
    first = scenarios.first_load(spark, data_dir)
    now = scenarios.refreshed(spark, data_dir)
    return repointed_promo_keys(read_table(spark, now, "fact_sales"),
                                read_table(spark, first, "dim_promo"),
                                read_table(spark, now, "dim_promo"))


def skipped_bookings(incremental: DataFrame, full: DataFrame, mark: int | None) -> DataFrame:
    """Bookings a full rebuild stores but the incremental fact lacks, and why."""
    missing = full.join(incremental.select("booking_id").distinct(), "booking_id", "left_anti")
    agg = missing.groupBy("booking_id").agg(
        F.max("fk_date").alias("_last"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("total_amount_eur").cast(MONEY).alias("revenue"))
    m = F.lit(mark).cast("long")
    reason = (F.when(F.col("_last").isNull(), "no_date_key")
              .when(m.isNotNull() & (F.col("_last") <= m), "below_mark").otherwise("other"))
    return agg.select("booking_id", reason.alias("reason"), "rows", "revenue")


def late_rows_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings the default incremental load never stores but a rebuild does."""
    first = read_table(spark, scenarios.first_load(spark, data_dir), "fact_sales")
    root = scenarios.refreshed(spark, data_dir)
    return skipped_bookings(read_table(spark, root, "fact_sales"), tables.rebuilt_fact(spark, root), high_water_mark(first))


def repeated_lines(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """(booking, product) pairs on more than one line, with the feed deliveries behind them."""
    pairs = lines.groupBy("booking_id", "product_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_amount_eur").cast(MONEY).alias("revenue_eur"),
    ).filter(F.col("lines") > 1)
    deliveries = cleaning.kept_bookings(feed).groupBy("booking_id").agg(
        F.count_distinct("ingested_at").cast("long").alias("feed_rows"))
    return pairs.join(deliveries, "booking_id", "left").select(
        "booking_id", "product_id", "lines", F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"),
        "units", "revenue_eur")


def duplicate_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines repeated for one booking and product."""
    return repeated_lines(tables.transaction_ods(spark, data_dir),
                          read_feed(spark, data_dir, "transaction_feed"))


# Moment at which customer attributes are looked up.
AS_OF_MOMENT = "2024-01-15 00:00:00"


def customer_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF_MOMENT) -> DataFrame:
    """Each customer's version valid at ``at`` (half-open validity)."""
    dim = tables.dim_customer(spark, data_dir)
    t = F.lit(at).cast("timestamp_ntz")
    return dim.filter((F.col("valid_from") <= t) & (t < F.col("valid_to"))).select(
        "customer_id", "sk_customer", "email", "home_location", "home_country", "valid_from")


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked attribute changes between consecutive customer versions."""
    return history.change_log(tables.customer_snapshot(spark, data_dir),
                              history.CUSTOMER_KEY, history.CUSTOMER_TRACKED)


def compare_extracts(prior: DataFrame, current: DataFrame, key: str,
                     tracked: tuple[str, ...], entity: str) -> DataFrame:
    """Counts of new, departed, changed and unchanged ids between two extracts.

    Ids repeated within either extract are left out of the comparison.
    """
    def singles(df):
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                   *[F.first(c).alias(c) for c in tracked])
    p = singles(prior.filter(F.col(key).isNotNull()))
    c = singles(current.filter(F.col(key).isNotNull()))
    repeated = p.filter("_n > 1").select(key).unionByName(c.filter("_n > 1").select(key))
    p = p.filter("_n = 1").join(repeated, key, "left_anti")
    c = c.filter("_n = 1").join(repeated, key, "left_anti")
    j = p.select(key, *[F.col(t).alias(f"p_{t}") for t in tracked], F.lit(True).alias("_p")) \
        .join(c.select(key, *[F.col(t).alias(f"c_{t}") for t in tracked], F.lit(True).alias("_c")),
              key, "full_outer")
    same = F.lit(True)
    for t in tracked:
        same = same & F.col(f"p_{t}").eqNullSafe(F.col(f"c_{t}"))
    status = (F.when(F.col("_p").isNull(), "new").when(F.col("_c").isNull(), "departed")
              .when(same, "unchanged").otherwise("changed"))
    return j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).cast("long").alias("ids")) \
        .select(F.lit(entity).alias("entity"), "status", "ids")


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, departed, changed and unchanged ids between the two extracts."""
    cust = compare_extracts(
        cleaning.clean_customers(read_feed(spark, data_dir, "customer_feed_prior")),
        cleaning.clean_customers(read_feed(spark, data_dir, "customer_feed")),
        history.CUSTOMER_KEY, history.CUSTOMER_TRACKED, "customer")
    prod = compare_extracts(
        cleaning.clean_products(read_feed(spark, data_dir, "product_feed_prior")),
        cleaning.clean_products(read_feed(spark, data_dir, "product_feed")),
        history.PRODUCT_KEY, history.PRODUCT_TRACKED, "product")
    return cust.unionByName(prod)

