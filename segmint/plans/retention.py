"""Who comes back, how soon, and who is slipping away.

* ``repeat_purchase_intervals`` - days between a customer's consecutive orders, per trait segment;
* ``next_year_buyers`` - the probability that a customer buys in a year, learnt from the year before;
* ``churn_watchlist`` - customers whose recency band fell from one published list to the next;
* ``published_list_outcomes`` - what the customers on each published list bought while it was current.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.functions.scalars import ntz_epoch_seconds, whole_days_between
from segmint.operators import cleaning
from segmint.plans.profiles import ProfileRun
from segmint.session import cut_lineage, scratch_path
from segmint.sources.tables import load_tables

#: ``next_year_buyers`` learns who bought in this year and predicts the next.
TRAINING_YEAR = 2019

# Steps of the three traits that describe a customer before a year; the last step of each is open.
ORDER_STEPS, QUARTER_STEPS, RECENT_STEPS = 16, 16, 4


def _clean_headers(run: ProfileRun) -> DataFrame:
    """Clean orders of all customer ids; customers are looked up after the orders are folded."""
    return cleaning.clean_orders(cleaning.raw_order_headers(run.merged_orders))


# -- repeat purchases ---------------------------------------------------------------------

def purchase_gaps(orders: DataFrame) -> DataFrame:
    """``customer_id, days, intervals``: whole days from each order to the customer's next, counted.

    Orders of one customer and calendar day are folded first: the intervals between them are 0 days. Only
    the gap from one day's last order to the next day's first is left to look up, so even an account with a
    large share of all orders has no more rows than the calendar has days.
    """
    days = orders.groupBy("customer_id", F.to_date("order_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_ts").alias("first_ts"), F.max("order_ts").alias("last_ts"))
    before = F.lag("last_ts").over(Window.partitionBy("customer_id").orderBy("day"))
    gap = days.select("customer_id", (F.col("orders") - 1).alias("same_day"),
                      whole_days_between(before, F.col("first_ts")).alias("days"))
    found = F.array(F.struct(F.lit(0).alias("days"), F.col("same_day").alias("intervals")),
                    F.struct(F.col("days"), F.lit(1).cast("long").alias("intervals")))
    return (gap.select("customer_id", F.explode(found).alias("f")).select("customer_id", "f.*")
            .where(F.col("days").isNotNull() & (F.col("intervals") > 0))
            .groupBy("customer_id", "days").agg(F.sum("intervals").alias("intervals")))


def repeat_purchase_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Distribution of the days between consecutive clean orders of a customer, per trait segment."""
    run = ProfileRun(load_tables(spark, source))
    segments = run.behaviour.select("customer_id", "trait_segment")  # known customers without staff
    counts = (purchase_gaps(_clean_headers(run)).join(segments, "customer_id")
              .groupBy("trait_segment", "days").agg(F.sum("intervals").cast("long").alias("intervals")))
    segment = Window.partitionBy("trait_segment")
    up_to = segment.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("intervals").over(segment).cast("double")
    return counts.select("trait_segment", "days", "intervals", (F.col("intervals") / total).alias("share"),
                         (F.sum("intervals").over(up_to) / total).alias("cumulative_share"))


# -- next year's buyers -------------------------------------------------------------------

def order_years(run: ProfileRun) -> DataFrame:
    """Per profiled customer and calendar year: clean orders and the time of the last one."""
    return run.profiled_customers(_clean_headers(run).groupBy("customer_id", "year").agg(
        F.count(F.lit(1)).alias("orders"), F.max("order_ts").alias("last_ts")))


def customers_before(years: DataFrame, year: int) -> DataFrame:
    """Customers with an order before ``year``: their orders until then, three traits in steps, and whether they bought in it."""
    before, start = F.col("year") < year, F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    known = years.groupBy("customer_id").agg(
        F.sum(F.when(before, F.col("orders"))).cast("long").alias("orders_before"),
        F.max(F.when(before, F.col("last_ts"))).alias("last_ts"),
        F.coalesce(F.sum(F.when(F.col("year") == year - 1, F.col("orders"))), F.lit(0)).alias("recent"),
        F.max(F.col("year") == year).alias("bought")).where(F.col("orders_before").isNotNull())
    orders = F.col("orders_before")
    # Single steps for up to 8 orders, then one for each doubling.
    order_step = F.when(orders <= 8, orders - 1).otherwise(F.floor(F.log2(orders.cast("double"))) + 5)
    quarter = F.floor(whole_days_between(F.col("last_ts"), start) / 91)
    return known.select("customer_id", "orders_before", "bought",
                        F.least(order_step, F.lit(ORDER_STEPS - 1)).cast("int").alias("order_step"),
                        F.least(quarter, F.lit(QUARTER_STEPS - 1)).cast("int").alias("quarter_step"),
                        F.least("recent", F.lit(RECENT_STEPS - 1)).cast("int").alias("recent_step"))


STEPS = {"order_step": ORDER_STEPS, "quarter_step": QUARTER_STEPS, "recent_step": RECENT_STEPS}


def _features() -> Column:
    """The steps as numbers from 0 to 1, and a mark for each single step."""
    numbers = [F.col(c) / (n - 1) for c, n in STEPS.items()]
    marks = [(F.col(c) == k).cast("double") for c, n in STEPS.items() for k in range(n)]
    return array_to_vector(F.array(*numbers, *marks))


def fit_buyers(customers: DataFrame) -> LogisticRegressionModel:
    """Logistic regression of ``bought`` on the steps.

    Customers alike in steps and outcome are one weighted row, so the model is fitted on a small table of
    counts, whatever the number of customers, and equal counts give the same model. Half a buyer and half a
    non-buyer are added, so that it is defined without either.
    """
    spark = customers.sparkSession
    counts = customers.groupBy(*STEPS, "bought").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    prior = spark.createDataFrame([(0, 0, 0, b, 0.5) for b in (False, True)],
                                  "order_step int, quarter_step int, recent_step int, bought boolean, weight double")
    rows = counts.unionByName(prior).coalesce(1).sortWithinPartitions(*STEPS, "bought", "weight")
    training = cut_lineage(rows.select(_features().alias("features"), F.col("bought").cast("double").alias("label"), "weight"))
    return LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=200).fit(training)


def next_year_buyers(spark: SparkSession, source: str, model_path: str | None = None) -> DataFrame:
    """Every customer's probability of buying in the year after the training year, from a stored model."""
    years = cut_lineage(order_years(ProfileRun(load_tables(spark, source))))
    path = model_path or scratch_path(spark, "buyer-model")
    fit_buyers(customers_before(years, TRAINING_YEAR)).save(path)
    scored = LogisticRegressionModel.load(path).transform(
        customers_before(years, TRAINING_YEAR + 1).withColumn("features", _features()))
    return scored.select("customer_id", "orders_before", vector_to_array("probability")[1].alias("probability"), "bought")


# -- churn ----------------------------------------------------------------------------------

SCOPE = ["project_id", "widget_id"]
LISTED = ["recency_band", "recency", "frequency", "monetary"]


def list_versions(history: DataFrame) -> DataFrame:
    """Every published version of a scope with the one just before it."""
    order = Window.partitionBy(*SCOPE).orderBy("created_at")
    return history.select(*SCOPE, "created_at").distinct().withColumn("previous_at", F.lag("created_at").over(order))


def clear_entries(history: DataFrame) -> DataFrame:
    """One row per version and customer; repeated rows count once, customers with different rows in a version are left out."""
    rows = history.distinct().groupBy(*SCOPE, "created_at", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.any_value(F.struct(*LISTED)).alias("entry"))
    return rows.where(F.col("rows") == 1).select(*SCOPE, "created_at", "customer_id", "entry.*")


def churn_watchlist(spark: SparkSession, source: str) -> DataFrame:
    """Customers who were Active in one published version and Dormant or Lost in the next of the same scope."""
    history = load_tables(spark, source).recency_list_history
    entries = clear_entries(history)
    fallen = entries.where(F.col("recency_band").isin("Dormant", "Lost")).join(list_versions(history), [*SCOPE, "created_at"])
    active = entries.where(F.col("recency_band") == "Active").select(
        *SCOPE, F.col("created_at").alias("previous_at"), "customer_id")
    return fallen.join(active, [*SCOPE, "previous_at", "customer_id"]).select(
        *SCOPE, "previous_at", F.col("created_at").alias("published_at"), "customer_id", *LISTED)


def published_list_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Buyers, orders and revenue of each published version and recency band, until the next version took its place.

    Orders are joined on the exact customer id and count in the one version of a scope that was current at
    their time, so each counts at most once per scope.
    """
    tables = load_tables(spark, source)
    history, run = tables.recency_list_history, ProfileRun(tables)
    following = Window.partitionBy(*SCOPE).orderBy("created_at")
    versions = list_versions(history).withColumn("replaced_at", F.lead("created_at").over(following)).drop("previous_at")
    listed = clear_entries(history).join(versions, [*SCOPE, "created_at"]).select(
        *SCOPE, "created_at", "replaced_at", "customer_id", "recency_band")
    orders = _clean_headers(run).select("customer_id", "total", F.timestamp_seconds(ntz_epoch_seconds("order_ts")).alias("at"))
    customers = run.profiled_customers(listed.select("customer_id").distinct())
    current = (F.col("at") >= F.col("created_at")) & (F.col("replaced_at").isNull() | (F.col("at") < F.col("replaced_at")))
    entry = [*SCOPE, "created_at", "customer_id"]
    bought = (listed.join(customers, "customer_id", "left_semi").join(orders, "customer_id").where(current)
              .groupBy(*entry).agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")))
    return (listed.join(bought, entry, "left")
            .groupBy(*SCOPE, F.col("created_at").alias("published_at"), "replaced_at", "recency_band")
            .agg(F.count(F.lit(1)).alias("listed"), F.count("orders").alias("buyers"),
                 F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
            .withColumn("buyer_share", F.col("buyers").cast("double") / F.col("listed")))
