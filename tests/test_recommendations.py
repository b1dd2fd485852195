"""Recommendations against a list of best sellers, for customers with different tastes, and for odd inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from segmint.plans import recommendations
from segmint.plans.profiles import ProfileRun
from segmint.sources.tables import load_tables
from tests.conftest import scale_dir

PURCHASES = "customer_id string, product_id long"


def test_as_good_as_best_sellers_and_later_lines_change_nothing(spark):
    folder = scale_dir("sf0.01")
    found = recommendations.product_recommendations(spark, folder).collect()
    pairs = recommendations.customer_products(ProfileRun(load_tables(spark, folder))).collect()
    before, since = defaultdict(set), set()
    for r in pairs:
        if r.first_ts.year < 2020:
            before[r.customer_id].add(r.product_id)
        else:
            since.add((r.customer_id, r.product_id))
    sold = Counter(p for held in before.values() for p in held)
    best = sorted(sold, key=lambda p: (-sold[p], p))
    plain = 0
    for customer, held in before.items():
        new = (p for p in best if p not in held)
        plain += sum((customer, p) in since for _, p in zip(range(10), new))
    hits = sum(r.bought for r in found)
    assert hits >= 0.9 * plain
    lists = defaultdict(dict)
    for r in found:
        assert r.product_id not in before[r.customer_id] and r.bought == ((r.customer_id, r.product_id) in since)
        lists[r.customer_id][r.rank] = r.product_id
    assert lists.keys() == before.keys()
    assert all(set(ranks) == set(range(1, 11)) and len(set(ranks.values())) == 10 for ranks in lists.values())

    alone = spark.createDataFrame([(c, p) for c, held in before.items() for p in held], PURCHASES).repartition(5)
    assert {(r.customer_id, r.rank, r.product_id) for r in recommendations.recommend(alone).collect()} == {
        (r.customer_id, r.rank, r.product_id) for r in found}


def test_customers_get_products_of_their_own_taste(spark):
    """Two circles of customers that share no product, one larger and with clearer favourites."""
    draw = random.Random(3)
    rows = set()
    for c in range(2600):
        first, size, lean = (0, 1400, 2) if c < 1500 else (5000, 1200, 1)
        rows |= {(f"c{c}", first + int(size * draw.random() ** lean)) for _ in range(draw.randint(3, 9))}
    purchases = spark.createDataFrame(sorted(rows), PURCHASES)
    many = purchases.groupBy("customer_id").count().where("count >= 5")
    own = (F.substring("customer_id", 2, 9).cast("int") < 1500) == (F.col("product_id") < 5000)
    share = recommendations.recommend(purchases).join(many, "customer_id").agg(F.avg(own.cast("int"))).first()[0]
    assert share >= 0.7


def test_few_products_and_none(spark):
    few = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("b", 3), ("c", 1), ("c", 2), ("c", 3)], PURCHASES)
    assert {(r.customer_id, r.rank, r.product_id) for r in recommendations.recommend(few).collect()} == {("a", 1, 3), ("b", 1, 1)}
    assert recommendations.recommend(few.limit(0)).collect() == []
