"""What orders add to their customers' figures, as sums that can be taken out again.

Orders and their lines are folded to sums per customer before any customer table is joined, so
a customer with very many orders (the walk-in till account) is a few rows by then. Every sum is
plain addition over orders: the sums of some orders can be subtracted when one of them changes,
and sums over separate sets of orders add up.

Profile sums have four kinds of rows, told apart by the key that is set besides ``customer_id``:

* ``order_ts`` - orders with profile lines at that time: their number, amount, discount, lines;
* ``product_id`` - profile lines of that product;
* ``year`` - clean orders of that calendar year: their number and header total;
* none - raw orders of any date by channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, SegmentationConfig
from segmint.functions.scalars import calendar_columns
from segmint.operators import cleaning
from segmint.operators.customers import MONTH_COLUMNS
from segmint.operators.rollups import PERIODS

PROFILE_KEYS = ["customer_id", "order_ts", "product_id", "year"]
PROFILE_SUMS = ["orders", "amount", "discount", "lines", "retail", "website"]
PERIOD_KEYS = ["customer_id", *PERIODS]
PERIOD_SUMS = ["revenue", "orders"]

_TYPES = {"order_ts": "timestamp_ntz", "product_id": "long", "year": "int", "amount": "decimal(28,2)",
          "discount": "decimal(28,2)"}


def _rows(df: DataFrame, **found: Column) -> DataFrame:
    """``df`` in the shape of the profile sums: keys that are not given are null, sums are 0."""
    def column(name):
        kind = _TYPES.get(name, "long")
        missing = F.lit(None) if name in PROFILE_KEYS else F.lit(0)
        return F.coalesce(found[name], missing).cast(kind) if name in found else missing.cast(kind)
    return df.select("customer_id", *[column(c).alias(c) for c in PROFILE_KEYS[1:] + PROFILE_SUMS])


def profile_sums(headers: DataFrame, order_detail: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG,
                 order_filter: Column | None = None) -> DataFrame:
    """Profile sums of validated headers and raw order lines, one row per key; all customer ids, known or not.

    ``headers`` is read four times and should be materialised.
    """
    raw = cleaning.raw_order_headers(headers)
    clean = cleaning.clean_orders(raw)
    if order_filter is not None:
        clean = clean.where(order_filter)
    lines = cleaning.positive_lines(order_detail).where(F.col("product_id").isNotNull())
    # Folded by order id alone, there are fewer rows to sort for the join.
    per_order = lines.groupBy("order_id").agg(
        F.sum("amount").alias("amount"), F.sum("discount").alias("discount"), F.count(F.lit(1)).alias("lines"))
    visits = per_order.join(clean.select("order_id", "customer_id", "order_ts"), "order_id").groupBy("customer_id", "order_ts").agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in ("amount", "discount", "lines")])
    products = lines.select("order_id", "product_id").join(
        clean.select("order_id", "customer_id"), "order_id").groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))
    years = clean.groupBy("customer_id", "year").agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("amount"))
    channels = raw.groupBy("customer_id").agg(
        F.count_if(F.col("channel") == config.retail_channel).alias("retail"),
        F.count_if(F.col("channel") == config.website_channel).alias("website"))
    parts = [(visits, ["order_ts", "orders", "amount", "discount", "lines"]), (products, ["product_id", "lines"]),
             (years, ["year", "orders", "amount"]), (channels, ["retail", "website"])]
    out = None
    for df, names in parts:
        rows = _rows(df, **{n: F.col(n) for n in names})
        out = rows if out is None else out.unionByName(rows)
    return out


def customer_frame(sums: DataFrame) -> DataFrame:
    """The customer-grain profile inputs from profile sums; customers without profile lines drop out."""
    visit = F.col("order_ts").isNotNull()
    of_visits = lambda c: F.sum(F.when(visit, F.col(c)))
    wide = sums.withColumn("month", F.month("order_ts")).groupBy("customer_id").agg(
        F.max("order_ts").alias("last_ts"), F.min("order_ts").alias("first_ts"),
        of_visits("orders").cast("long").alias("frequency"),
        of_visits("amount").cast("decimal(28,2)").alias("monetary"),
        F.count("product_id").alias("product_range"),
        of_visits("discount").cast("decimal(28,2)").alias("discount"),
        *[F.coalesce(F.sum(F.when(F.col("month") == i, F.col("lines"))), F.lit(0)).cast("long").alias(c)
          for i, c in enumerate(MONTH_COLUMNS, start=1)],
        of_visits("lines").cast("long").alias("lines"),
        F.min("year").alias("first_year"), F.min_by("amount", "year").cast("decimal(28,2)").alias("first_year_sales"),
        F.sum("retail").cast("long").alias("retail"), F.sum("website").cast("long").alias("website"))
    return wide.where(F.col("frequency") > 0)


def period_sums(headers: DataFrame, order_detail: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue and orders per customer and calendar week of the report years, split where a month or year ends."""
    first_day = F.lit(f"{config.report_after_year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    orders = cleaning.clean_orders(cleaning.raw_order_headers(headers)).where(F.col("order_ts") >= first_day)
    per_order = (cleaning.positive_lines(order_detail).groupBy("order_id").agg(F.sum("amount").alias("revenue"))
                 .join(orders.select("order_id", "customer_id", "order_ts"), "order_id"))
    parts = calendar_columns("order_ts")
    return (per_order.select("customer_id", *[parts[p].alias(p) for p in PERIODS], "revenue")
            .groupBy(*PERIOD_KEYS)
            .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def difference(new: DataFrame, old: DataFrame | None, keys: list[str], sums: list[str]) -> DataFrame:
    """``new`` less ``old`` by key, without rows where nothing is left."""
    both = new if old is None else new.unionByName(old.select(*keys, *[(-F.col(c)).alias(c) for c in sums]))
    return merged(both, keys, sums)


def merged(parts: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Sums by key, without rows where every sum is 0."""
    total = parts.groupBy(*keys).agg(*[F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in sums])
    something = F.lit(False)
    for c in sums:
        something = something | (F.col(c) != 0)
    return total.where(something)
