"""Every classifier on its boundary values, and all 64 score triples."""

from __future__ import annotations

import itertools
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from segmint.functions import rules


def _one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def _micro(r, f, m):
    if r == f == m == 1:
        return "Best Customer"
    if f == 1:
        return "Loyal Customers"
    if m == 1:
        return "Big Spenders"
    if r <= 2 and f >= 3 and m <= 2:
        return "New High Spenders"
    if r <= 2 and f >= 3 and m >= 3:
        return "New Low Spenders"
    if f in (2, 3) and m >= 3:
        return "Low Loyal Customers"
    if f >= 3 and m <= 2:
        return "Rare High Spenders"
    if r == 3 and f == 4 and m == 3:
        return "At Risk Customers"
    if r >= 3 and f == 4 and m == 3:
        return "Churned Customers"
    if r >= 3 and f >= 3 and m >= 3:
        return "Churned Cheap Customers"
    return "Failed"


def test_all_score_triples(spark):
    triples = list(itertools.product(range(1, 5), repeat=3))
    got = _one(spark, rules.micro_segment("r", "f", "m"), "r int, f int, m int", triples)
    assert got == [_micro(*t) for t in triples]
    cells = {}
    for t, label in zip(triples, got):
        cells[label] = cells.get(label, 0) + 1
    assert cells == {"Best Customer": 1, "Loyal Customers": 15, "Big Spenders": 12, "New High Spenders": 4,
                     "New Low Spenders": 8, "Low Loyal Customers": 12, "Rare High Spenders": 4,
                     "At Risk Customers": 1, "Churned Customers": 1, "Churned Cheap Customers": 2, "Failed": 4}


def test_quartile_scores_on_cut_points(spark):
    vals = [(1.0,), (1.5,), (2.0,), (2.5,), (3.0,), (3.5,), (None,)]
    rec = _one(spark, rules.quartile_score("v", 1.0, 2.0, 3.0, best_high=False), "v double", vals)
    fm = _one(spark, rules.quartile_score("v", 1.0, 2.0, 3.0, best_high=True), "v double", vals)
    assert rec == [1, 2, 2, 3, 3, 4, 4]
    assert fm == [4, 3, 3, 2, 2, 1, 1]


def test_spend_band_edges(spark):
    rows = [(Decimal(v), 1) for v in ("80", "80.01", "300", "300.01", "1000", "1000.01", "2000", "2000.01")]
    rows += [(Decimal("160"), 2), (None, 1)]
    got = _one(spark, rules.spend_band("m", "f"), "m decimal(28,2), f long", rows)
    assert got == ["Frugal", "Prudent", "Prudent", "Premium", "Premium", "Splurge", "Splurge", "Lavish",
                   "Frugal", "Lavish"]


def test_frequency_and_range_bands(spark):
    vals = [(0,), (1,), (2,), (4,), (5,), (15,), (16,), (None,)]
    assert _one(spark, rules.frequency_band("v"), "v long", vals) == \
        [None, "Oneoff", "Occasional", "Occasional", "Regular", "Regular", "Regular", None]
    assert _one(spark, rules.range_band("v"), "v long", vals) == \
        ["Singleton", "Singleton", "Assortment", "Assortment", "Collector", "Collector", "Medley", "Singleton"]


def test_recency_and_channel_bands(spark):
    assert _one(spark, rules.recency_band("v"), "v int", [(201,), (202,), (658,), (659,), (None,)]) == \
        ["Active", "Dormant", "Dormant", "Lost", None]
    shares = [(0.0,), (0.5,), (0.51,), (0.99,), (1.0,), (None,)]
    assert _one(spark, rules.channel_band("v"), "v double", shares) == \
        ["Always Offline", "Mostly Offline", "Mostly Online", "Mostly Online", "Always Online", "missing"]


def test_growth_band(spark):
    vals = [(-1,), (0,), (1,), (2,), (5,), (6,), (None,)]
    assert _one(spark, rules.growth_band("v"), "v long", vals) == \
        ["Declining", "Stagnant", "Single Transaction", "Stagnant", "Stagnant", "Growing", None]


def test_calendar_affinity_needs_more_than_half(spark):
    cols = [f"m{i:02d}" for i in range(1, 13)]
    rows = [tuple([3] + [0] * 11 + [5]), tuple([0, 3] + [0] * 10 + [6]), tuple([0] * 12 + [0])]
    schema = ", ".join(f"{c} long" for c in cols) + ", lines long"
    assert _one(spark, rules.calendar_affinity(cols, "lines"), schema, rows) == \
        ["January Shoppers", "Sporadic Shoppers", "Sporadic Shoppers"]


def test_discount_habits(spark):
    inf = math.inf
    bands = ["Always Offline", "Mostly Offline", "Mostly Online", "Always Online", "missing"]
    rows = [(r, b) for b in bands for r in (-1.0, 0.0, 100.0, 100.01, inf)]
    off = _one(spark, rules.discount_offline("r", "b"), "r double, b string", rows)
    on = _one(spark, rules.discount_online("r", "b"), "r double, b string", rows)
    offline_labels = [None, "Full Price Shopper Offline", "Occasional Discounter Offline",
                      "Bargain Hunter offline", "Bargain Hunter offline"]
    online_labels = [None, "Full Price Shopper Online", "Occasional Discounter Online",
                     "Bargain Hunter Online", "Bargain Hunter Online"]
    assert off == offline_labels * 2 + [None] * 15
    assert on == [None] * 10 + online_labels * 2 + [None] * 5


def test_trait_segment_priority(spark):
    rows = [("Occasional", "Premium", "Assortment"), ("Regular", "Lavish", "Medley"),
            ("Oneoff", "Prudent", "Singleton"), ("Oneoff", "Premium", "Singleton"), (None, None, None)]
    assert _one(spark, rules.trait_segment("f", "s", "r"), "f string, s string, r string", rows) == \
        ["Potential Enthusiasts", "Enthusiasts", "Thrifty", "Core", "Core"]


def test_income_and_age_bands(spark):
    incomes = [(None,), (0,), (49,), (50,), (100,), (101,), (150,), (151,)]
    assert _one(spark, rules.income_band("v"), "v int", incomes) == \
        ["", "", "<$50K", "$50k-$100K", "$50k-$100K", "$100k-$150K", "$100k-$150K", ">150K"]
    ages = [("<35",), ("35-54",), ("55-64",), ("55-65",), ("65+",), ("n/a",), ("18-24 ",), (None,)]
    assert _one(spark, rules.age_band("v"), "v string", ages) == \
        ["<35", "35-54", "55-65", "55-65", "65+", None, None, None]


def test_segment_order(spark):
    vals = [("Enthusiasts",), ("Thrifty",), ("Core",), ("core",), ("Potential Enthusiasts",), (None,)]
    assert _one(spark, rules.segment_order("v"), "v string", vals) == [1, 3, 4, 2, 2, 2]


@pytest.mark.parametrize("rank,name", [(0, "Low Loyalty"), (1, "Medium Loyalty"), (2, "High Loyalty")])
def test_tier_names(spark, rank, name):
    assert _one(spark, rules.loyalty_tier_name(F.col("v")), "v int", [(rank,)]) == [name]
