"""How customers buy: products bought together, what to suggest next, and the time between orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.operators.facts import hot_keys, salted_left_join
from tokomart.plans import tables
from tokomart.sources.storage import new_run_dir

# Each product lends its buyers this many of its neighbours; each buyer is also offered as many best-sellers.
NEIGHBOURS = 20


def _pair(mirrored: bool = False) -> Column:
    one, other = ("also_product_id", "product_id") if mirrored else ("product_id", "also_product_id")
    return F.struct(F.col(one).alias("product_id"), F.col(other).alias("also_product_id"))


def bought_together(lines: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products found in most of the same paid orders.

    An order counts once for a pair of products, however many lines name them;
    ties go to the smaller product id.
    """
    baskets = lines.where("is_payment_success and product_id is not null").groupBy("booking_id").agg(
        F.collect_set("product_id").alias("products"))
    # A product's pair with itself counts its orders. Lines without an order count as one, but are not together.
    others = F.when(F.col("booking_id").isNull(), F.array("product_id")).otherwise(F.col("products"))
    pairs = (baskets.select("booking_id", "products", F.explode("products").alias("product_id"))
             .select("product_id", F.explode(others).alias("also_product_id")).where("product_id <= also_product_id")
             .groupBy("product_id", "also_product_id").agg(F.count("*").alias("orders_together")))
    mirrored = pairs.select("orders_together", F.explode(F.when(F.col("product_id") == F.col("also_product_id"), F.array(_pair()))
                                                         .otherwise(F.array(_pair(), _pair(mirrored=True)))).alias("p"))
    best = Window.partitionBy("product_id").orderBy((F.col("product_id") == F.col("also_product_id")).desc(),
                                                    F.desc("orders_together"), "also_product_id")
    ranked = mirrored.select("p.*", "orders_together").withColumns({
        "place": F.row_number().over(best),
        "baskets": F.first("orders_together").over(best.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    return ranked.where((F.col("place") <= k + 1) & (F.col("place") > 1)).select(
        "product_id", (F.col("place") - 1).alias("rank"), "also_product_id", "orders_together",
        (F.col("orders_together") / F.col("baskets")).alias("share"))


def suggestions(lines: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each buyer that the buyer has not bought, best first.

    A product scores the sum, over the products bought, of the share of their
    orders that hold it too. So what orders like the buyer's hold comes first;
    best-sellers, with a score of 0, fill the places left. Only a buyer who has all of
    these already gets fewer than ``k``. Ties go to the product with more buyers, then
    to the smaller id. Lines without a buyer or product are left out.
    """
    spark, folder = lines.sparkSession, new_run_dir(lines.sparkSession, "suggestions")
    (lines.where("is_payment_success and customer_id is not null and product_id is not null")
     .select("customer_id", "product_id").distinct().write.parquet(f"{folder}/bought"))
    bought_together(lines, NEIGHBOURS).select("product_id", "also_product_id", "share").write.parquet(f"{folder}/together")
    bought, together = spark.read.parquet(f"{folder}/bought"), spark.read.parquet(f"{folder}/together")

    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    best = buyers.orderBy(F.desc("buyers"), "product_id").limit(NEIGHBOURS).collect()
    sellers = F.lit([row.product_id for row in best]).cast("array<bigint>"), F.lit([row.buyers for row in best]).cast("array<bigint>")
    # Each product brings its number of buyers along, so that what is offered to a buyer is shuffled only by buyer.
    offers = together.join(buyers.withColumnRenamed("product_id", "also_product_id"), "also_product_id")
    near = salted_left_join(bought, offers, "product_id", hot_keys(bought, "product_id")).where("share is not null").select(
        "customer_id", F.col("also_product_id").alias("product_id"), "share", "buyers", F.lit(False).alias("owned"))
    popular = bought.select("customer_id").distinct().select(
        "customer_id", F.inline(F.arrays_zip(sellers[0].alias("product_id"), sellers[1].alias("buyers")))).select(
        "customer_id", "product_id", F.lit(0.0).alias("share"), "buyers", F.lit(False).alias("owned"))
    owned = bought.select("customer_id", "product_id", F.lit(0.0).alias("share"), F.lit(0).cast("bigint").alias("buyers"),
                          F.lit(True).alias("owned"))
    scored = near.unionByName(popular).unionByName(owned).groupBy("customer_id", "product_id").agg(
        F.round(F.sum("share"), 9).alias("score"), F.max("buyers").alias("buyers"), F.max("owned").alias("owned"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.desc("buyers"), "product_id")
    return scored.where("not owned").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "customer_id", "rank", "product_id", "score")


def days_between_orders(lines: DataFrame) -> DataFrame:
    """How many days pass between a buyer's consecutive paid orders, with the share up to each number of days.

    Orders are counted per buyer and day first, so the window over a buyer's
    days stays as short as the calendar, however often the buyer orders.
    """
    dated = lines.where("is_payment_success").groupBy("customer_id", "booking_id").agg(
        F.to_date(F.min("created_at")).alias("day"))
    daily = dated.groupBy("customer_id", "day").agg(F.count("*").alias("orders"))
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    found = daily.withColumn("gap", gap).select("customer_id", F.explode(F.array(
        F.struct(F.lit(0).alias("days"), (F.col("orders") - 1).alias("n")),
        F.struct(F.col("gap").alias("days"), F.lit(1).cast("bigint").alias("n")))).alias("i"))
    per_buyer = found.where("i.n > 0 and i.days is not null").groupBy("customer_id", "i.days").agg(F.sum("i.n").alias("n"))
    counted = per_buyer.groupBy("days").agg(F.sum("n").alias("intervals"), F.count("*").alias("buyers"))
    up_to, everything = Window.orderBy("days"), Window.partitionBy()
    return counted.withColumn("cumulative_share",
                              F.sum("intervals").over(up_to) / F.sum("intervals").over(everything))


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most often bought together with each product."""
    return bought_together(tables.transaction_ods(spark, data_dir))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive paid orders, over all buyers."""
    return days_between_orders(tables.transaction_ods(spark, data_dir))


def personal_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products to suggest to each buyer, from orders that resemble the buyer's own."""
    return suggestions(tables.transaction_ods(spark, data_dir))
