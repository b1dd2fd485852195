"""Ten products for each customer that customers of like taste buy.

Taste is read from who buys what. Each product starts with random signs, one for each axis; then customers
take the mean of their products, products the mean of their customers, and so on. Differences inside a circle
of products bought by the same people fade first, those between circles last. The signs of the slowest axes
part customers into taste groups, and each group has its own ranking of products. All sums are of whole
numbers, so the same purchases give the same groups in whatever order they are read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators import cleaning
from segmint.operators.numbering import number_within_groups
from segmint.plans.profiles import ProfileRun
from segmint.session import cut_lineage
from segmint.sources.tables import load_tables

#: Purchases before this year are learnt from; later ones only show whether a recommendation came true.
FIRST_LATER_YEAR = 2020
LIST_LENGTH = 10
#: Axes tried, the slowest of them kept (each doubles the taste groups), and rounds of averaging.
AXES, KEPT_AXES, ROUNDS = 6, 2, 12
#: Weight of a product's share among all customers beside its share in the taste group.
COMMON_WEIGHT = 0.25
#: Places of a ranking that are looked up together.
BLOCK = 64

_UNIT = 1 << 20
_TASTES = [f"taste_{k}" for k in range(AXES)]


def customer_products(run: ProfileRun) -> DataFrame:
    """``customer_id, product_id, first_ts``: when each profiled customer first bought each product."""
    orders = cleaning.clean_orders(cleaning.raw_order_headers(run.headers)).select("order_id", "customer_id", "order_ts")
    lines = run.tables.order_detail.where("total_computed > 0 and product_id is not null").select("order_id", "product_id")
    return run.profiled_customers(lines.join(orders, "order_id").groupBy("customer_id", "product_id").agg(
        F.min("order_ts").alias("first_ts")))


def _means(rows: DataFrame, key: str) -> DataFrame:
    """Whole-number means of the tastes for each ``key``, and its number of rows."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[F.sum(t).alias(t) for t in _TASTES]).select(
        key, "n", *[F.expr(f"{t} div n").alias(t) for t in _TASTES])


def taste_groups(purchases: DataFrame) -> DataFrame:
    """``customer_id, taste, n``: each customer's taste group and number of products, from distinct purchases."""
    sign = lambda k: F.when(F.xxhash64("product_id", F.lit(k)) < 0, F.lit(-_UNIT)).otherwise(F.lit(_UNIT)).cast("long")
    products = purchases.select("product_id").distinct().select("product_id", *[sign(k).alias(t) for k, t in enumerate(_TASTES)])
    slowness = dict.fromkeys(_TASTES, 0.0)
    for _ in range(ROUNDS):
        customers = _means(purchases.join(products, "product_id"), "customer_id").drop("n")
        moved = cut_lineage(_means(purchases.join(customers, "customer_id"), "product_id"))
        sums = moved.agg(F.sum("n").alias("n"), *[F.sum(F.col(t) * F.col("n")).alias(t) for t in _TASTES]).first()
        if not sums["n"]:
            break
        centred = {t: F.col(t) - sums[t] // sums["n"] for t in _TASTES}
        spread = moved.agg(*[F.sum(F.abs(c) * F.col("n")).alias(t) for t, c in centred.items()]).first()
        size = {t: max(1, spread[t] // sums["n"]) for t in _TASTES}
        for t in _TASTES:
            slowness[t] += math.log(size[t] / _UNIT)
        products = moved.select("product_id", *[F.floor(c * _UNIT / size[t]).cast("long").alias(t) for t, c in centred.items()])
    slowest = sorted(_TASTES, key=lambda t: (-slowness[t], t))[:KEPT_AXES]
    group = sum((F.when(F.col(t) >= 0, 1 << k).otherwise(0) for k, t in enumerate(slowest)), F.lit(0))
    return _means(purchases.join(products, "product_id"), "customer_id").select("customer_id", group.alias("taste"), "n")


def taste_rankings(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """``taste, block, products``: every product's place in each taste group's ranking, in blocks of places."""
    tastes = range(1 << KEPT_AXES)
    counts = cut_lineage(purchases.join(customers, "customer_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("taste") == g).alias(f"in_{g}") for g in tastes]))
    total = counts.agg(*[F.sum(c).alias(c) for c in counts.columns[1:]]).first()
    share = lambda c: F.col(c) / F.lit(float(max(1, total[c] or 0)))
    scored = counts.select("product_id", F.explode(F.array(*[
        F.struct(F.lit(g).alias("taste"), (share(f"in_{g}") + COMMON_WEIGHT * share("all")).alias("score")) for g in tastes])).alias("s"))
    placed, _ = number_within_groups(scored.select("product_id", "s.*"), "taste", [F.desc("score"), F.col("product_id")], "place")
    return placed.groupBy("taste", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "product_id"))).alias("products"))


def recommend(purchases: DataFrame) -> DataFrame:
    """``customer_id, rank, product_id``: the best products that a customer has not bought, ten or all there are.

    ``purchases`` holds distinct ``customer_id, product_id`` and is read many times. Someone with k products
    finds ten new ones among the first k + 10 places of a ranking, so candidates grow with the purchases,
    not with customers times products.
    """
    customers = cut_lineage(taste_groups(purchases))
    rankings = taste_rankings(purchases, customers)
    needed = F.col("n") + LIST_LENGTH
    wanted = customers.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((needed - 1) / BLOCK))))
    candidates = (wanted.join(rankings, ["taste", "block"])
                  .select("customer_id", needed.alias("needed"), F.explode("products").alias("p"))
                  .where(F.col("p.place") < F.col("needed")).select("customer_id", "p.*"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return (candidates.join(purchases, ["customer_id", "product_id"], "left_anti")
            .withColumn("rank", rank).where(F.col("rank") <= LIST_LENGTH).select("customer_id", "rank", "product_id"))


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Ten products for every customer, learnt from the years before, and whether they were bought since."""
    found = cut_lineage(customer_products(ProfileRun(load_tables(spark, source))))
    later = F.year("first_ts") >= FIRST_LATER_YEAR
    purchases = cut_lineage(found.where(~later).select("customer_id", "product_id"))
    since = found.where(later).select("customer_id", "product_id", F.lit(True).alias("since"))
    return recommend(purchases).join(since, ["customer_id", "product_id"], "left").select(
        "customer_id", "rank", "product_id", F.coalesce("since", F.lit(False)).alias("bought"))
