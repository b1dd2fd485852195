"""Upkeep of stored data: revenue that changed after it was reported, and customers to be forgotten."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators import cleaning
from segmint.plans.profiles import ProfileRun
from segmint.session import scratch_path
from segmint.sources.tables import Tables, load_tables
from segmint.sources.versioned import PublishStore


# -- restated revenue -----------------------------------------------------------------------

def order_states(order_header: DataFrame) -> DataFrame:
    """Each order as it stood after every load month that brought rows of it, and the month of its next rows.

    What an order was after a month follows from that month's latest rows alone, since rows of earlier months
    are older; version conflicts count as they stood then.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")), "month")
    by_month = order_header.withColumn("order_id", F.struct("order_id", month.alias("load_month")))
    following = Window.partitionBy("order_id").orderBy("load_month")
    return cleaning.validate_headers(by_month).select("order_id.*", "customer_id", "total", "order_ts", "defect").withColumn(
        "next_month", F.lead("load_month").over(following))


def revenue_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Orders and revenue of each order month after every load month that changed them.

    A state adds its order when it begins and takes it out again when the next one does; the running totals
    of these changes are the reports as they stood. They are summed per customer id before customers are joined.
    """
    run = ProfileRun(load_tables(spark, source))
    clean = order_states(run.tables.order_header).where(F.col("defect").isNull())
    change = lambda at, sign: F.struct(F.col(at).alias("load_month"), F.lit(sign).alias("orders"),
                                       (F.col("total") * sign).cast("decimal(28,2)").alias("revenue"))
    keys = ["order_month", "load_month"]
    changes = (clean.select("customer_id", F.trunc(F.to_date("order_ts"), "month").alias("order_month"),
                            F.explode(F.array(change("load_month", 1), change("next_month", -1))).alias("c"))
               .select("customer_id", "order_month", "c.*").where(F.col("load_month").isNotNull())
               .groupBy("customer_id", *keys).agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    per_month = run.profiled_customers(changes).groupBy(*keys).agg(
        F.sum("orders").alias("orders_change"), F.sum("revenue").cast("decimal(28,2)").alias("revenue_change"))
    so_far = Window.partitionBy("order_month").orderBy("load_month")
    return (per_month.where((F.col("orders_change") != 0) | (F.col("revenue_change") != 0))
            .select(*keys, F.sum("orders_change").over(so_far).cast("long").alias("orders"),
                    F.sum("revenue_change").over(so_far).cast("decimal(28,2)").alias("revenue"), "revenue_change"))


# -- erasure ----------------------------------------------------------------------------------

CUSTOMER_TABLES = ("customer_detail", "order_header", "cohort_profile", "segment_traits", "segment_list_history",
                   "recency_list_history")


class StillNamed(RuntimeError):
    """A stored table names a customer who was to be erased."""


def same_person(customer_id: str) -> Column:
    """An id without white space at its ends and in lower case."""
    return F.lower(F.regexp_replace(F.col(customer_id), r"^\s+|\s+$", ""))


def without_customers(tables: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    """The customer tables and order lines without the customers that ``requests`` (``customer_id``) names.

    A line goes if all header rows of its order go; lines of orders that never arrived stay.
    """
    named = requests.select(same_person("customer_id").alias("_person")).where(F.col("_person").isNotNull()).distinct()

    def kept(name: str, how: str = "left_anti") -> DataFrame:
        rows = getattr(tables, name)
        return rows.join(named, same_person("customer_id") == F.col("_person"), how)

    left = {name: kept(name) for name in CUSTOMER_TABLES}
    orders = left["order_header"].select("order_id").distinct()
    gone = kept("order_header", "left_semi").select("order_id").distinct().join(orders, "order_id", "left_anti")
    lines = tables.order_detail
    return left | {"order_detail": lines.join(gone, "order_id", "left_anti").select(*lines.columns)}


def erase(tables: Tables, requests: DataFrame, store: PublishStore, submission_id: str) -> DataFrame:
    """Store all tables without the requested customers, switched together; rows before, erased and left of each.

    Before the switch the written tables are searched for the requested customers.
    """
    written = {name: store.write_version(name, rows, [], ()) for name, rows in without_customers(tables, requests).items()}
    named = requests.select(same_person("customer_id").alias("_person")).distinct()
    for name in CUSTOMER_TABLES:
        if not store.written(written[name]).join(named, same_person("customer_id") == F.col("_person"), "left_semi").isEmpty():
            raise StillNamed(name)
    store.commit([entry for entries in written.values() for entry in entries], submission_id)
    counted = [getattr(tables, name).agg(F.count(F.lit(1)).alias("rows_before")).select(
        F.lit(name).alias("table_name"), "rows_before",
        store.written(entries).agg(F.count(F.lit(1))).scalar().alias("rows_left")) for name, entries in written.items()]
    return reduce(DataFrame.unionByName, counted).select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left")


def erase_customers(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """Erase every listed employee's customer data from all stored tables."""
    tables = load_tables(spark, source)
    requests = tables.employee_detail.select(F.col("employee_id").alias("customer_id"))
    return erase(tables, requests, PublishStore(spark, store_root or scratch_path(spark, "erasure")), "erasure")
