"""Order and line cleaning: one current version per order, validation and populations.

Populations, from widest to narrowest:

* raw orders   - current, non-conflicting orders of known customers (channel mix);
* clean orders - raw orders without staff, with a positive total and a valid date;
* profile lines - valid lines with a product and a positive amount of clean orders;
* report lines - clean orders after the first report year with positive lines
  (a missing product is accepted), tagged with stored segments and region.

All joins are equi-joins on exact keys. Repeated delivery rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.functions.scalars import parse_order_date

HEADER_VALUE_COLUMNS = ("customer_id", "channel", "total", "order_date")

HEADER_DEFECTS = ("version_conflict", "no_customer", "no_date", "bad_date", "bad_total")


def merge_order_versions(order_header: DataFrame) -> DataFrame:
    """Fold every delivered version of an order into one summary row per order_id.

    Exact repeats count once. The current version is the row with the greatest
    ``loaded_at``; ``top_rows`` counts the different rows sharing that time
    (more than one is a version conflict). Rows are hash-partitioned on
    order_id once, and the three aggregates below reuse that partitioning, so
    the header table is shuffled a single time.
    """
    value = F.struct(*[F.col(c) for c in HEADER_VALUE_COLUMNS])
    distinct_rows = (order_header
                     .select("order_id", "loaded_at", *HEADER_VALUE_COLUMNS)
                     .repartition("order_id")
                     .distinct())
    per_load = (distinct_rows
                .groupBy("order_id", "loaded_at")
                .agg(F.count(F.lit(1)).alias("rows_at_load"),
                     F.max(value).alias("row")))
    return (per_load
            .groupBy("order_id")
            .agg(F.sum("rows_at_load").alias("versions"),
                 F.max_by(F.struct("rows_at_load", "row"), "loaded_at").alias("top"),
                 F.max("loaded_at").alias("loaded_at"))
            .select("order_id",
                    *[F.col(f"top.row.{c}").alias(c) for c in HEADER_VALUE_COLUMNS],
                    "loaded_at",
                    F.col("versions").cast("long").alias("versions"),
                    F.col("top.rows_at_load").cast("long").alias("top_rows")))


def upsert_orders(order_header: DataFrame) -> DataFrame:
    """The merged orders table: the latest version of each order, conflicts left out."""
    merged = merge_order_versions(order_header)
    return (merged.where(F.col("top_rows") == 1)
            .select("order_id", *HEADER_VALUE_COLUMNS, "loaded_at", "versions"))


def version_conflicts(order_header: DataFrame) -> DataFrame:
    """Orders whose latest load time holds two or more different rows (the quarantine)."""
    merged = merge_order_versions(order_header)
    return (merged.where(F.col("top_rows") > 1)
            .select("order_id", "loaded_at", F.col("top_rows").alias("conflicting_rows"), "versions"))


def validate_headers(order_header: DataFrame) -> DataFrame:
    """One row per order_id with a parsed ``order_ts`` and its first defect (null when good)."""
    merged = merge_order_versions(order_header).withColumn("_ts", parse_order_date("order_date"))
    conflict = F.col("top_rows") > 1
    defect = (F.when(conflict, "version_conflict")
              .when(F.col("customer_id").isNull(), "no_customer")
              .when(F.col("order_date").isNull(), "no_date")
              .when(F.col("_ts").isNull(), "bad_date")
              .when(F.col("total").isNull() | (F.col("total") <= 0), "bad_total"))
    keep = ~conflict
    return merged.select(
        "order_id",
        F.when(keep, F.col("customer_id")).alias("customer_id"),
        F.when(keep, F.col("channel")).alias("channel"),
        F.when(keep, F.col("total")).alias("total"),
        F.when(keep, F.col("_ts")).alias("order_ts"),
        "loaded_at",
        defect.alias("defect"),
    )


def validate_lines(order_detail: DataFrame, order_header: DataFrame) -> DataFrame:
    """One row per distinct line with its first defect (null when good).

    The known order ids are a one-column distinct of the headers (cheap, with
    map-side de-duplication). Lines with a null order_id are orphans by
    definition and are split off before the join, so they never pile up in
    the null-key partition.
    """
    lines = order_detail.withColumnRenamed("total_computed", "amount")
    cols = ["item_id", "order_id", "product_id", "status", "discount", "amount"]
    known = order_header.select("order_id").distinct().withColumn("_known", F.lit(True))
    keyed = (lines.where(F.col("order_id").isNotNull())
             .select(*cols)
             .repartition("order_id")
             .distinct()
             .join(known, "order_id", "left"))
    unkeyed = (lines.where(F.col("order_id").isNull()).select(*cols).distinct()
               .withColumn("_known", F.lit(None).cast("boolean")))
    both = keyed.select(*cols, "_known").unionByName(unkeyed.select(*cols, "_known"))
    amount = F.col("amount")
    defect = (F.when(F.col("_known").isNull(), "no_order")
              .when(amount.isNull() | (amount <= 0), "bad_amount")
              .when(F.col("product_id").isNull(), "no_product"))
    return both.select("item_id", "order_id", "product_id", "status", "discount", "amount",
                       defect.alias("defect"))


def positive_lines(order_detail: DataFrame) -> DataFrame:
    """Distinct lines with an order id and a positive amount, whether or not their order has arrived."""
    return (order_detail.where(F.col("order_id").isNotNull() & (F.col("total_computed") > 0))
            .select("item_id", "order_id", "product_id", "status", "discount", F.col("total_computed").alias("amount"))
            .repartition("order_id").distinct())


def raw_order_headers(headers: DataFrame) -> DataFrame:
    """Validated headers that may enter the raw population (a date or total may be bad)."""
    return headers.where(F.col("defect").isNull()
                         | F.col("defect").isin("no_date", "bad_date", "bad_total"))


def customer_orders(headers: DataFrame, customer_detail: DataFrame) -> DataFrame:
    """Raw orders: attach each order to its known customer (exact id) and the customer's state."""
    customers = customer_detail.select("customer_id", "state")
    return (raw_order_headers(headers)
            .join(customers, "customer_id", "inner")
            .select("order_id", "customer_id", "state", "channel", "total", "order_ts"))


def staff_ids(employee_detail: DataFrame) -> DataFrame:
    return employee_detail.select(F.col("employee_id").alias("customer_id")).distinct()


def exclude_employees(raw_orders: DataFrame, employee_detail: DataFrame) -> DataFrame:
    """Drop staff purchases with one anti-join on the exact customer id."""
    return raw_orders.join(staff_ids(employee_detail), "customer_id", "left_anti") \
        .select(*raw_orders.columns)


def staff_orders(raw_orders: DataFrame, employee_detail: DataFrame) -> DataFrame:
    """The raw orders that :func:`exclude_employees` drops."""
    return raw_orders.join(staff_ids(employee_detail), "customer_id", "left_semi") \
        .select(*raw_orders.columns)


def clean_orders(non_staff_orders: DataFrame) -> DataFrame:
    """Non-staff raw orders with a positive total and a valid date, plus their calendar year."""
    return (non_staff_orders
            .where((F.col("total") > 0) & F.col("order_ts").isNotNull())
            .withColumn("year", F.year("order_ts").cast("int")))


def profile_lines(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Valid lines (a product and a positive amount) of clean orders."""
    good = lines.where(F.col("defect").isNull())
    orders = clean.select("order_id", "customer_id", "order_ts")
    return (good.join(orders, "order_id", "inner")
            .select("item_id", "order_id", "customer_id", "product_id", "amount", "discount", "order_ts"))
