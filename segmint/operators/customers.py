"""Customer-grain aggregates over the order and line populations.

Profile lines arrive hash-partitioned on order_id (from the line join). The
order-level pre-aggregate reuses that partitioning, and the customer-level
aggregate then shuffles one row per order with map-side partial sums, so a
hot customer (the walk-in till account) collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.functions.scalars import whole_days_between

MONTH_COLUMNS = [f"m{i:02d}" for i in range(1, 13)]


def dataset_bounds(lines: DataFrame) -> DataFrame:
    """One row: the latest order time and the first and last calendar years of profile lines."""
    return (lines.agg(F.max("order_ts").alias("latest_ts"),
                      F.min(F.year("order_ts")).cast("int").alias("first_year"),
                      F.max(F.year("order_ts")).cast("int").alias("last_year"))
            .withColumn("span", (F.col("last_year") - F.col("first_year")).cast("int")))


def order_level(lines: DataFrame) -> DataFrame:
    """Profile lines folded to one row per (customer, order): amount, discount, line count."""
    return (lines.groupBy("customer_id", "order_id")
            .agg(F.max("order_ts").alias("order_ts"),
                 F.sum("amount").alias("amount"),
                 F.sum("discount").alias("discount"),
                 F.count(F.lit(1)).alias("lines")))


def customer_lines_summary(lines: DataFrame) -> DataFrame:
    """Per customer: last order time, distinct orders, spend, discount and lines per month of year."""
    orders = order_level(lines)
    month = F.month("order_ts")
    month_counts = [F.sum(F.when(month == i, F.col("lines")).otherwise(F.lit(0))).cast("long").alias(c)
                    for i, c in enumerate(MONTH_COLUMNS, start=1)]
    return (orders.groupBy("customer_id")
            .agg(F.max("order_ts").alias("last_ts"),
                 F.min("order_ts").alias("first_ts"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum("amount").alias("monetary"),
                 F.coalesce(F.sum("discount"), F.lit(0).cast("decimal(28,2)")).alias("discount"),
                 F.sum("lines").cast("long").alias("lines"),
                 *month_counts))


def customer_product_range(lines: DataFrame) -> DataFrame:
    """Distinct products per customer, as (customer, product) pairs counted per customer."""
    return (lines.select("customer_id", "product_id").distinct()
            .groupBy("customer_id").agg(F.count("product_id").alias("product_range")))


def customer_rfm(summary: DataFrame, latest_ts) -> DataFrame:
    """Recency (whole days to ``latest_ts``), frequency and monetary value per customer."""
    return summary.select(
        "customer_id",
        whole_days_between(F.col("last_ts"), latest_ts).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("decimal(28,2)").alias("monetary"))


def first_year_sales(clean: DataFrame) -> DataFrame:
    """Header totals of each customer's first calendar year of clean orders."""
    per_year = clean.groupBy("customer_id", "year").agg(F.sum("total").alias("sales"))
    first = per_year.groupBy("customer_id").agg(F.min(F.struct("year", "sales")).alias("f"))
    return first.select("customer_id",
                        F.col("f.year").cast("int").alias("first_year"),
                        F.col("f.sales").cast("decimal(28,2)").alias("first_year_sales"))


def channel_counts(raw_orders: DataFrame, retail: str = "Retail", website: str = "Website") -> DataFrame:
    """Raw orders per customer placed exactly in the retail and website channels."""
    ch = F.col("channel")
    return (raw_orders.groupBy("customer_id")
            .agg(F.count_if(ch == retail).cast("long").alias("retail"),
                 F.count_if(ch == website).cast("long").alias("website")))


def online_share(retail="retail", website="website"):
    r, w = F.col(retail).cast("double"), F.col(website).cast("double")
    return F.try_divide(w, r + w)
