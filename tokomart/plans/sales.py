"""Sales and refunds by booking, where a re-sent booking counts once.

The sales fact keeps every delivery of a booking. The questions here need what was
sold in the end: the paid lines of each booking's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.functions.money import EUR_TYPE, to_eur
from tokomart.operators import cleaning
from tokomart.operators.ranks import rank_score
from tokomart.plans.selection import Selection
from tokomart.sources.feeds import read_feed
from tokomart.sources.storage import new_run_dir, read_table, write_table

MONEY = "decimal(38,2)"


def latest_paid_lines(feed: DataFrame) -> DataFrame:
    """The order lines of every booking's latest version, if it was paid."""
    latest = cleaning.latest_bookings(cleaning.read_bookings(cleaning.spread(feed)))
    return cleaning.order_lines(latest.where("is_payment_success"))


def _total(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def buyer_scores(lines: DataFrame) -> DataFrame:
    """Every buyer's last order, orders and revenue, each with a score from 1 to 5 among all buyers.

    Lines are summed per booking first, so a buyer with very many of them is
    spread over many tasks.
    """
    bookings = lines.groupBy("customer_id", "booking_id").agg(F.max("created_at").alias("at"), F.sum("total_amount_eur").alias("eur"))
    buyers = bookings.groupBy("customer_id").agg(F.max("at").alias("last_order"), F.count("*").alias("orders"), _total("eur").alias("revenue_eur"))
    folder = new_run_dir(lines.sparkSession, "buyers")
    buyers.write.parquet(folder)
    buyers = lines.sparkSession.read.parquet(folder)
    return buyers.select("*", rank_score(buyers, "last_order").alias("recency_score"),
                         rank_score(buyers, "orders").alias("frequency_score"), rank_score(buyers, "revenue_eur").alias("revenue_score"))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and revenue scores of every buyer, the usual base of customer segments."""
    return buyer_scores(latest_paid_lines(read_feed(spark, data_dir, "transaction_feed")))


def fact_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refund fact: one row per refund, with its product's current version and calendar hour."""
    return Selection(spark, data_dir).table("fact_refunds")


def refunds_by_booking(refunds: DataFrame) -> DataFrame:
    """Number and sums of the refunds of each booking; copies of a refund count once, NULL is one group."""
    return refunds.dropDuplicates(["refund_id"]).groupBy("booking_id").agg(
        F.count("*").alias("refunds"), F.coalesce(F.sum("refund_amount"), F.lit(0)).alias("refund_idr"),
        _total(to_eur(F.col("refund_amount").cast("double"))).alias("refund_eur"))


def net_revenue(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Revenue per order month before and after refunds.

    Both sides are summed per booking before they meet, so neither multiplies
    the other. Refunds of bookings without sales have a row of their own, with
    no month.
    """
    sold = lines.groupBy("booking_id").agg(F.min("created_at").alias("at"), F.sum("total_amount_eur").alias("eur"), F.lit(True).alias("sold"))
    both = sold.join(refunds_by_booking(refunds), "booking_id", "full_outer")
    month = both.groupBy(F.year("at").cast("bigint").alias("year"), F.month("at").cast("bigint").alias("month")).agg(
        F.count("sold").alias("orders"), F.count(F.when(F.col("sold"), F.col("refunds"))).alias("refunded_orders"),
        _total("eur").alias("revenue_eur"), _total("refund_eur").alias("refund_eur"))
    return month.withColumn("net_revenue_eur", (F.col("revenue_eur") - F.col("refund_eur")).cast(MONEY))


def net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order month before and after refunds and cancellations."""
    return net_revenue(latest_paid_lines(read_feed(spark, data_dir, "transaction_feed")), read_feed(spark, data_dir, "refund_feed"))


def uncovered_refunds(feed: DataFrame, refunds: DataFrame) -> DataFrame:
    """Bookings refunded without being known or paid, or for more than was sold."""
    sold = latest_paid_lines(feed).groupBy("booking_id").agg(F.coalesce(F.sum("total_amount_idr"), F.lit(0.0)).alias("sold_amount_idr"),
                                                             F.lit(True).alias("sold"))
    known = feed.select("booking_id").distinct().withColumn("known", F.lit(True))
    joined = refunds_by_booking(refunds).join(sold, "booking_id", "left").join(known, "booking_id", "left")
    amount = F.coalesce("sold_amount_idr", F.lit(0.0))
    issue = (F.when(F.col("known").isNull(), "unknown_booking").when(F.col("sold").isNull(), "not_paid")
             .when(F.col("refund_idr") > amount, "over_refunded"))
    return joined.select("booking_id", issue.alias("issue"), "refunds", F.col("refund_idr").cast("bigint").alias("refund_amount_idr"),
                         amount.alias("sold_amount_idr")).where("issue is not null")


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose refunds the sales don't cover."""
    return uncovered_refunds(read_feed(spark, data_dir, "transaction_feed"), read_feed(spark, data_dir, "refund_feed"))


def net_lines(lines: DataFrame) -> DataFrame:
    """Order lines with their own parts of the order's discount and shipping fee.

    An order's amount is dealt by the lines' amounts: a line gets the whole cents
    that are due up to and with it, less those due before it. So the parts add
    up to the amount, and none is a cent or more away from its exact share. An
    order's lines come from one basket, so one task can hold them.
    """
    order = "partition by booking_id"
    sequence = f"{order} order by product_id, quantity, total_amount_eur rows unbounded preceding"
    # Weights in cents; all lines count alike where no line has a positive amount.
    weighed = (lines.withColumn("own", F.expr("cast(greatest(coalesce(total_amount_eur, 0), 0) * 100 as decimal(19,0))"))
               .withColumn("weight", F.expr(f"if(sum(own) over ({order}) > 0, own, 1)"))
               .withColumn("whole", F.expr(f"cast(sum(weight) over ({order}) as decimal(19,0))"))
               .withColumn("upto", F.expr(f"cast(sum(weight) over ({sequence}) as decimal(19,0))")))

    def part(amount: str):
        cents = f"cast(abs({amount}) * 100 as decimal(19,0))"
        return F.expr(f"cast(sign({amount}) * ({cents} * upto div whole - {cents} * (upto - weight) div whole) as decimal(18,0)) / 100").cast(EUR_TYPE)

    parts = weighed.select("booking_id", "customer_id", "product_id", "quantity", "created_at", "total_amount_eur",
                           part("promo_amount_eur").alias("discount_eur"), part("shipment_fee_eur").alias("shipment_fee_eur"))
    return parts.withColumn("net_amount_eur", F.expr(
        "total_amount_eur - coalesce(discount_eur, 0) + coalesce(shipment_fee_eur, 0)").cast(EUR_TYPE))


def line_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid lines with the order's discount and shipping fee spread over them, stored as a table."""
    root = new_run_dir(spark, "line-net-sales")
    write_table(net_lines(latest_paid_lines(read_feed(spark, data_dir, "transaction_feed"))), root, "line_net_sales")
    return read_table(spark, root, "line_net_sales")
