"""Business reports on the star.

Definitions: revenue is the sum of total_amount_eur; orders count distinct
booking ids; units sum the quantity; region is the customer's home_location;
age is completed years at the order hour, in ten-year bands. Dimensions are
left-joined, so rows with a NULL or unmatched key form their own group and
every report's revenue adds up to the fact's.

Calendar attributes are derived from the hour key itself, so no report joins
the calendar table. Order-level amounts (discount, shipping fee), which the
fact copies onto every line of an order, are first reduced to one value per
booking.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.functions.calendar_keys import age_band, calendar_parts, completed_years
from tokomart.functions.text import NO_CODE
from tokomart.operators.facts import hot_keys, salted_left_join
from tokomart.plans import scenarios, tables
from tokomart.sources.storage import read_table

MONEY = "decimal(38,2)"


@dataclass
class Star:
    """The sales fact and the dimensions reports join to it."""

    fact: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_device: DataFrame
    dim_payment: DataFrame
    dim_promo: DataFrame

    @classmethod
    def stored(cls, spark: SparkSession, root: str) -> "Star":
        return cls(*(read_table(spark, root, n) for n in (
            "fact_sales", "dim_customer", "dim_product", "dim_device", "dim_payment",
            "dim_promo")))

    def with_calendar(self, df: DataFrame | None = None, key: str = "fk_date") -> DataFrame:
        df = self.fact if df is None else df
        parts = calendar_parts(key)
        return df.withColumns({n: parts[n] for n in ("year", "month", "hour", "day_name",
                                                      "is_weekend", "date_day")})

    def _lookup(self, df: DataFrame, dim: DataFrame, key: str, fk: str, cols) -> DataFrame:
        """Left-join a versioned dimension, splitting hot and NULL keys over tasks by booking."""
        d = dim.select(F.col(key).alias(fk), *cols)
        return salted_left_join(df, d, fk, hot_keys(df, fk), spread_by=("booking_id",))

    def with_customer(self, df: DataFrame | None = None, *cols: str) -> DataFrame:
        df = self.fact if df is None else df
        cols = cols or ("customer_id", "home_location", "gender", "fk_birth_date")
        return self._lookup(df, self.dim_customer, "sk_customer", "fk_customer", cols)

    def product_sums(self, *cols: str) -> DataFrame:
        """Quantity and euro amount summed per product version, with its attributes.

        Summing comes before the join, so popular products reach it as one row each.
        """
        sums = self.fact.groupBy("fk_product").agg(F.sum("quantity").alias("quantity"),
                                                   F.sum("total_amount_eur").alias("total_amount_eur"))
        return sums.join(self.dim_product.select(F.col("sk_product").alias("fk_product"), *cols), "fk_product", "left")

    def with_code(self, dim: DataFrame, key: str, fk: str, *cols: str,
                  df: DataFrame | None = None) -> DataFrame:
        """Left-join a code dimension; Spark broadcasts it when its stored size is small."""
        df = self.fact if df is None else df
        return df.join(dim.select(F.col(key).alias(fk), *cols), fk, "left")


def revenue(col: str = "total_amount_eur") -> Column:
    """Sum of a euro column as decimal(38,2); 0.00 when every value is NULL."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def orders(col: str = "booking_id") -> Column:
    return F.count_distinct(col).cast("long")


def units(col: str = "quantity") -> Column:
    return F.sum(col).cast("long")


def _change(df: DataFrame, period: list[str]) -> DataFrame:
    """Revenue minus the previous non-NULL period's, NULL for the first."""
    known = F.col(period[0]).isNotNull()
    w = Window.partitionBy(known).orderBy(*period)
    prev = F.lag("revenue").over(w)
    return df.withColumn("revenue_change",
                         F.when(known, (F.col("revenue") - prev).cast(MONEY)))


def revenue_trend(star: Star, grain: str = "year") -> DataFrame:
    """Revenue and orders per year or month, with the change from the period before."""
    period = ["year"] if grain == "year" else ["year", "month"]
    agg = star.with_calendar().groupBy(*period).agg(revenue().alias("revenue"),
                                                    orders().alias("orders"))
    return _change(agg, period).select(*period, "revenue", "orders", "revenue_change")


def purchase_times(star: Star) -> DataFrame:
    """Orders and revenue by weekday, weekend flag and hour of day."""
    return star.with_calendar().groupBy("day_name", "is_weekend", "hour").agg(
        orders().alias("orders"), revenue().alias("revenue"))


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def regional_sales(star: Star) -> DataFrame:
    """Orders, revenue, revenue share and rank per home region."""
    agg = star.with_customer(None, "home_location").groupBy("home_location").agg(
        orders().alias("orders"), revenue().alias("revenue"))
    everything = Window.partitionBy()
    return agg.select(
        "home_location", "orders", "revenue",
        _share(F.col("revenue"), F.sum("revenue").over(everything)).alias("revenue_share"),
        F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int").alias("revenue_rank"),
    )


def regional_promos(star: Star) -> DataFrame:
    """Per region, the share of orders with a promo code and the discount given."""
    df = star.with_customer(None, "home_location")
    df = star.with_code(star.dim_promo, "sk_promo", "fk_promo", "promo_code", df=df)
    per_order = df.groupBy("home_location", "booking_id").agg(
        F.max(F.coalesce(F.col("promo_code") != F.lit(NO_CODE), F.lit(False))).alias("promo_used"),
        F.max("promo_amount_eur").alias("discount"))
    return per_order.groupBy("home_location").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if("promo_used").cast("long").alias("promo_orders"),
        F.sum("discount").cast(MONEY).alias("discount_eur"),
    ).select("home_location", "orders", "promo_orders",
             _share(F.col("promo_orders"), F.col("orders")).alias("promo_share"),
             "discount_eur")


CATEGORY_LEVELS = ("master_category", "sub_category", "article_type")


def category_sales(star: Star) -> DataFrame:
    """Units and revenue by category levels, with subtotals and a grand total.

    The fact is first summed per leaf category, then the few leaf rows are
    rolled up, so the fact itself is never multiplied by the rollup. An empty
    fact still has its grand total.
    """
    leaf = star.product_sums(*CATEGORY_LEVELS).groupBy(*CATEGORY_LEVELS).agg(
        F.sum("quantity").alias("u"), F.sum("total_amount_eur").alias("r"), F.lit(1).alias("real"))
    spark = leaf.sparkSession
    total_only = spark.createDataFrame([], leaf.schema).agg(*[F.first(c).alias(c) for c in leaf.columns])
    rolled = leaf.union(total_only).rollup(*CATEGORY_LEVELS).agg(
        F.count("real").alias("leaves"),
        (F.grouping("master_category") + F.grouping("sub_category")
         + F.grouping("article_type")).cast("int").alias("level"),
        F.sum("u").cast("long").alias("units"),
        F.coalesce(F.sum("r"), F.lit(0)).cast(MONEY).alias("revenue"))
    return rolled.where("leaves > 0 or level = 3").select("level", *CATEGORY_LEVELS, "units", "revenue")


def _top(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """First ``k`` rows in ``order`` numbered 1..k; a per-task top-k, then a merge."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_products(star: Star, k: int = 10) -> DataFrame:
    """The k best-selling products by units, ties by smaller product id."""
    agg = star.product_sums("product_id").filter(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(units().alias("units"), revenue().alias("revenue"))
    return _top(agg, [F.desc("units"), F.asc("product_id")], k, ["product_id", "units", "revenue"])


def top_article_types(star: Star, k: int = 10) -> DataFrame:
    """The k best-selling article types by units; NULL is one group and sorts last."""
    agg = star.product_sums("article_type").groupBy("article_type").agg(
        units().alias("units"), revenue().alias("revenue"))
    return _top(agg, [F.desc_nulls_last("units"), F.asc_nulls_last("article_type")], k,
                ["article_type", "units", "revenue"])


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue, with their orders and units."""
    agg = star.with_customer(None, "customer_id").filter(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(revenue().alias("revenue"), orders().alias("orders"),
                                    units().alias("units"))
    return _top(agg, [F.desc("revenue"), F.asc("customer_id")], k,
                ["customer_id", "revenue", "orders", "units"])


def seasonal_demand(star: Star) -> DataFrame:
    """Units and revenue by article type and the product version's season."""
    return star.product_sums("article_type", "season").groupBy("article_type", "season") \
        .agg(units().alias("units"), revenue().alias("revenue"))


def with_age_band(star: Star, df: DataFrame) -> DataFrame:
    """Adds age_band: completed years from the birth day to the order hour."""
    order_hour = calendar_parts("fk_date")["date_day"]
    birth_day = calendar_parts("fk_birth_date")["date_day"]
    return df.withColumn("age_band", age_band(completed_years(birth_day, order_hour)))


def customer_demographics(star: Star) -> DataFrame:
    """Buyers and revenue by gender and ten-year age band at the order."""
    df = with_age_band(star, star.with_customer(None, "customer_id", "gender", "fk_birth_date"))
    return df.groupBy("gender", "age_band").agg(
        F.count_distinct("customer_id").cast("long").alias("buyers"), revenue().alias("revenue"))


def device_share(star: Star) -> DataFrame:
    """Share of all buyers seen per device type (a buyer may count in several)."""
    pairs = star.fact.select("fk_customer", "fk_device").distinct()
    buyers = pairs.join(star.dim_customer.select(F.col("sk_customer").alias("fk_customer"), "customer_id"),
                        "fk_customer", "left")
    buyers = star.with_code(star.dim_device, "sk_device", "fk_device", "device_type", df=buyers)
    counted = buyers.rollup("device_type").agg(F.count_distinct("customer_id").cast("long").alias("buyers"),
                                               F.grouping("device_type").alias("overall"))
    everyone = F.max(F.when(F.col("overall") == 1, F.col("buyers"))).over(Window.partitionBy())
    return counted.withColumn("buyer_share", _share(F.col("buyers"), everyone)).where("overall = 0").drop("overall")


def payment_by_age(star: Star) -> DataFrame:
    """Mix of payment methods within each age band; shares add to 1 per band."""
    df = with_age_band(star, star.with_customer(None, "fk_birth_date"))
    df = star.with_code(star.dim_payment, "sk_payment", "fk_payment", "payment_method", df=df)
    agg = df.groupBy("age_band", "payment_method").agg(orders().alias("orders"))
    band = Window.partitionBy("age_band")
    return agg.select("age_band", "payment_method", "orders",
                      _share(F.col("orders"), F.sum("orders").over(band)).alias("share"))


def promo_code_usage(star: Star) -> DataFrame:
    """Orders, revenue and discount per promo code; each order's discount once."""
    df = star.with_code(star.dim_promo, "sk_promo", "fk_promo", "promo_code")
    per_order = df.groupBy("promo_code", "booking_id").agg(
        F.sum("total_amount_eur").alias("r"), F.max("promo_amount_eur").alias("d"))
    return per_order.groupBy("promo_code").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.coalesce(F.sum("r"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.sum("d").cast(MONEY).alias("discount_eur"))


def monthly_buyers(star: Star) -> DataFrame:
    """Buyers, first-time buyers, orders and revenue per order month."""
    df = star.with_calendar(star.with_customer(None, "customer_id"))
    agg = df.groupBy("year", "month").agg(
        F.count_distinct("customer_id").cast("long").alias("buyers"),
        orders().alias("orders"), revenue().alias("revenue"))
    first = df.filter(F.col("year").isNotNull() & F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.min(F.struct("year", "month")).alias("p")) \
        .groupBy(F.col("p.year").alias("year"), F.col("p.month").alias("month")) \
        .agg(F.count(F.lit(1)).cast("long").alias("new_buyers"))
    out = agg.join(first, ["year", "month"], "left")
    return out.select("year", "month", "buyers",
                      F.coalesce("new_buyers", F.lit(0)).cast("long").alias("new_buyers"),
                      "orders", "revenue")


def cohort_retention(star: Star) -> DataFrame:
    """Buyers of each first-purchase month still buying 0, 1, 2, ... months later.

    A buyer's cohort is the first order month in the fact; for each later
    month in which the buyer orders, they count once. Work is spread by
    (customer, month) pairs, so a hot buyer adds one row per month, not per
    order.
    """
    df = star.with_calendar(star.with_customer(None, "customer_id")) \
        .filter(F.col("customer_id").isNotNull() & F.col("year").isNotNull())
    active = df.select("customer_id", (F.col("year") * 12 + F.col("month") - 1).alias("m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    counted = active.join(first, "customer_id").groupBy("cohort", (F.col("m") - F.col("cohort")).alias("k")) \
        .agg(F.count(F.lit(1)).cast("long").alias("buyers"))
    size = Window.partitionBy("cohort")
    return counted.select(
        F.floor(F.col("cohort") / 12).cast("long").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("long").alias("cohort_month"),
        F.col("k").cast("int").alias("months_since_first"),
        "buyers",
        F.sum(F.when(F.col("k") == 0, F.col("buyers"))).over(size).cast("long").alias("cohort_buyers"),
    ).withColumn("retention", _share(F.col("buyers"), F.col("cohort_buyers")))


def basket_mix(lines: DataFrame) -> DataFrame:
    """Paid bookings by the number of distinct products in them, with units and revenue.

    ``lines`` are cleaned order lines: the fact repeats a line for every version
    of its product, which would count units several times.
    """
    per_order = lines.where("is_payment_success").groupBy("booking_id").agg(
        F.count_distinct("product_id").cast("int").alias("distinct_products"),
        F.sum("quantity").alias("u"), F.sum("total_amount_eur").alias("r"))
    return per_order.groupBy("distinct_products").agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        F.sum("u").cast("long").alias("units"),
        F.coalesce(F.sum("r"), F.lit(0)).cast(MONEY).alias("revenue"))


def payment_success_by_method(lines: DataFrame) -> DataFrame:
    """Per payment method, booked orders and those with a paid line."""
    agg = lines.groupBy("payment_method").agg(
        orders().alias("bookings"),
        F.count_distinct(F.when(F.col("is_payment_success"), F.col("booking_id")))
        .cast("long").alias("paid_bookings"))
    return agg.withColumn("paid_share", _share(F.col("paid_bookings"), F.col("bookings")))


# Reports whose revenue column must add up to the fact's total.
RECONCILED = ("revenue_trend_yearly", "revenue_trend_monthly", "purchase_times", "regional_sales",
              "seasonal_demand", "customer_demographics", "promo_code_usage", "category_sales")


def revenue_reconciliation(star: Star) -> DataFrame:
    """Each report's revenue total against the fact's total."""
    totals = {
        "revenue_trend_yearly": revenue_trend(star, "year"),
        "revenue_trend_monthly": revenue_trend(star, "month"),
        "purchase_times": purchase_times(star),
        "regional_sales": regional_sales(star),
        "seasonal_demand": seasonal_demand(star),
        "customer_demographics": customer_demographics(star),
        "promo_code_usage": promo_code_usage(star),
        "category_sales": category_sales(star).filter(F.col("level") == 3),
    }
    fact_total = star.fact.agg(revenue().alias("fact_total"))
    parts = [df.agg(revenue("revenue").alias("report_total")).select(F.lit(name).alias("report"),
                                                             "report_total")
             for name, df in totals.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.crossJoin(fact_total).select(
        "report", "report_total", "fact_total",
        (F.col("report_total") - F.col("fact_total")).cast(MONEY).alias("difference"),
    ).withColumn("matches", F.col("difference") == F.lit(0).cast(MONEY))


def _on_star(report, **kw):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(Star.stored(spark, scenarios.full_star(spark, data_dir)), **kw)
    query.__doc__ = report.__doc__
    return query


revenue_trend_yearly = _on_star(revenue_trend, grain="year")
revenue_trend_monthly = _on_star(revenue_trend, grain="month")
purchase_times_report = _on_star(purchase_times)
regional_sales_report = _on_star(regional_sales)
regional_promos_report = _on_star(regional_promos)
category_sales_report = _on_star(category_sales)
top_products_report = _on_star(top_products)
top_article_types_report = _on_star(top_article_types)
top_customers_report = _on_star(top_customers)
seasonal_demand_report = _on_star(seasonal_demand)
customer_demographics_report = _on_star(customer_demographics)
device_share_report = _on_star(device_share)
payment_by_age_report = _on_star(payment_by_age)
promo_code_usage_report = _on_star(promo_code_usage)
monthly_buyers_report = _on_star(monthly_buyers)
revenue_reconciliation_report = _on_star(revenue_reconciliation)
cohort_retention_report = _on_star(cohort_retention)


def basket_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid bookings by their number of distinct products, from all order lines."""
    return basket_mix(tables.transaction_ods(spark, data_dir))


def payment_success_by_method_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid share of booked orders per payment method, from all order lines."""
    return payment_success_by_method(tables.transaction_ods(spark, data_dir))
