"""What is likely to be sold: buyers who will order again, and the coming month's demand.

Both learn by counting, so the same sales always give the same figures, and
neither looks at sales after the moment it predicts from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.plans.sales import latest_paid_lines
from tokomart.plans.selection import Selection
from tokomart.sources.feeds import read_feed
from tokomart.sources.storage import new_run_dir

# Buyers are judged at this moment, on whether they order within the half-year after it.
JUDGED_AT = dt.datetime(2022, 2, 1)
HALF_YEAR_BEFORE, HALF_YEAR_AFTER = dt.datetime(2021, 8, 1), dt.datetime(2022, 8, 1)

# A group of buyers counts as if it had this many more, who behave like the larger group around it.
PRIOR_BUYERS = 10

# The month to come, and how many past months are forecast too.
COMING_MONTH = dt.date(2022, 8, 1)
PAST_FORECASTS = 12

# Weights of the last three months' units, the latest first.
MONTH_WEIGHTS = (3, 2, 1)


def _moment(at: dt.datetime) -> Column:
    return F.lit(str(at)).cast("timestamp_ntz")


def _buyers_at(orders: DataFrame, at: dt.datetime, until: dt.datetime) -> DataFrame:
    """Buyers known at a moment, grouped by orders and days since the last one, and whether they order until another.

    Both groupings double in width: 1, 2-3, 4-7, ... orders; up to 30, 60, 120, ... days.
    """
    known, later = F.col("at") < _moment(at), (F.col("at") >= _moment(at)) & (F.col("at") < _moment(until))
    buyers = orders.groupBy("customer_id").agg(F.count(F.when(known, 1)).alias("orders"), F.max(F.when(known, F.col("at"))).alias("last"),
                                               F.coalesce(F.max(later), F.lit(False)).alias("reordered"))
    days = F.datediff(F.lit(at.date()), F.to_date("last"))
    return buyers.where("orders > 0").select("customer_id", "reordered", F.least(F.floor(F.log2("orders")), F.lit(7)).alias("often"),
                                             F.least(F.ceil(F.log2(F.greatest(days / 30, F.lit(1)))), F.lit(6)).alias("recent"))


def reorder_chances(lines: DataFrame) -> DataFrame:
    """Every buyer's chance of another order within half a year, and whether it came.

    The chance is the share of buyers with a like number of orders and a like time
    since the last who ordered again in the half-year before. Small groups lean on all
    buyers with as many orders, and those on all buyers. Without any earlier
    buyers the chance is one half.
    """
    folder = new_run_dir(lines.sparkSession, "buyer-orders")
    lines.where("customer_id is not null").select("customer_id", "booking_id", F.col("created_at").alias("at")).distinct().write.parquet(folder)
    orders = lines.sparkSession.read.parquet(folder)

    past = _buyers_at(orders, HALF_YEAR_BEFORE, JUDGED_AT).groupBy("often", "recent").agg(
        F.count("*").alias("n"), F.count_if("reordered").alias("again"))  # at most 8 x 7 groups
    everyone, as_often = Window.partitionBy(), Window.partitionBy("often")

    def share(again: Column, n: Column, around: Column) -> Column:
        return (again + PRIOR_BUYERS * around) / (n + PRIOR_BUYERS)

    overall = F.sum("again").over(everyone) / F.sum("n").over(everyone)
    of_often = share(F.sum("again").over(as_often), F.sum("n").over(as_often), overall)
    learned = past.select("often", "recent", overall.alias("overall"), of_often.alias("of_often"),
                          share(F.col("again"), F.col("n"), of_often).alias("of_both"))

    now = _buyers_at(orders, JUDGED_AT, HALF_YEAR_AFTER)
    by_often = learned.groupBy("often").agg(F.max("of_often").alias("of_often"))
    average = learned.agg(F.coalesce(F.max("overall"), F.lit(0.5)).alias("overall")).first()["overall"]
    return (now.join(F.broadcast(learned.select("often", "recent", "of_both")), ["often", "recent"], "left")
            .join(F.broadcast(by_often), "often", "left")
            .select("customer_id", F.coalesce("of_both", "of_often", F.lit(average)).alias("probability"), "reordered"))


def reorder_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each buyer is to order again within half a year, to choose whom to win back."""
    return reorder_chances(latest_paid_lines(read_feed(spark, data_dir, "transaction_feed")))


def monthly_forecasts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units expected of each article type in the coming month and the twelve before it, beside those sold.

    The forecast is the weighted mean of the three months before, in which a month
    without sales counts as 0. An article type is forecast from the month after its first
    sale. Lines are summed by product first, so popular products meet the
    catalog once a month; what is left is one row per article type and month.
    """
    month = F.trunc("created_at", "month").alias("month")
    sold = lines.where(F.col("created_at") < _moment(dt.datetime.combine(COMING_MONTH, dt.time()))).groupBy("product_id", month).agg(
        F.sum("quantity").alias("units"))
    kinds = products.where("is_current and article_type is not null").select("product_id", "article_type")
    by_kind = sold.join(kinds, "product_id").groupBy("article_type", "month").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))

    # A month's units count in its own row and, weighted, in those of the three months after it.
    first = F.add_months(F.lit(COMING_MONTH), -PAST_FORECASTS)
    effects = F.array(F.struct("month", "units", F.lit(0).cast("bigint").alias("weighted")), *[
        F.struct(F.add_months("month", after).alias("month"), F.lit(0).cast("bigint").alias("units"), (F.col("units") * weight).alias("weighted"))
        for after, weight in enumerate(MONTH_WEIGHTS, 1)])
    summed = by_kind.select("article_type", F.explode(effects).alias("e")).groupBy("article_type", "e.month").agg(
        F.sum("e.units").alias("units"), F.sum("e.weighted").alias("weighted"))
    asked = by_kind.groupBy("article_type").agg(F.min("month").alias("since")).select(
        "article_type", "since", F.explode(F.sequence(first, F.lit(COMING_MONTH), F.expr("interval 1 month"))).alias("month")).where("month > since")
    units = F.when(F.col("month") < F.lit(COMING_MONTH), F.coalesce("units", F.lit(0)))
    expected = F.greatest(F.coalesce("weighted", F.lit(0)), F.lit(0)) / sum(MONTH_WEIGHTS)
    return asked.join(summed, ["article_type", "month"], "left").select(
        "article_type", F.year("month").cast("bigint").alias("year"), F.month("month").cast("bigint").alias("month"),
        expected.alias("forecast_units"), units.cast("bigint").alias("units"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's units of each article type, with a year of past forecasts to judge them by."""
    return monthly_forecasts(latest_paid_lines(read_feed(spark, data_dir, "transaction_feed")), Selection(spark, data_dir).table("dim_product"))
