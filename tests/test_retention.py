"""Retention reports against SQL; the buyer model against a plain ranking and later orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmint.plans import profiles, retention
from segmint.plans.retention_sql import CHURN_WATCHLIST_SQL, PUBLISHED_LIST_OUTCOMES_SQL, REPEAT_PURCHASE_INTERVALS_SQL
from segmint.sources.tables import load_tables
from tests.conftest import assert_same_rows, duck_for, scale_dir

CASES = [(retention.repeat_purchase_intervals, REPEAT_PURCHASE_INTERVALS_SQL), (retention.churn_watchlist, CHURN_WATCHLIST_SQL),
         (retention.published_list_outcomes, PUBLISHED_LIST_OUTCOMES_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", CASES)
def test_matches_sql(spark, query, sql, scale):
    got, want = query(spark, scale_dir(scale)), duck_for(scale_dir(scale)).execute(sql)
    assert [d[0] for d in want.description] == got.columns
    rows = got.collect()
    assert rows
    assert_same_rows(rows, want.fetchall(), got.columns)


def test_gaps_of_one_busy_account(spark):
    times = [dt.datetime(2020, 1, 1, 8), dt.datetime(2020, 1, 1, 9), dt.datetime(2020, 1, 1, 9), dt.datetime(2020, 1, 2, 8, 59),
             dt.datetime(2020, 1, 3, 9), dt.datetime(2020, 3, 1)]
    orders = spark.createDataFrame([("a", t) for t in times] + [("b", times[0])], "customer_id string, order_ts timestamp_ntz")
    found = {(r.customer_id, r.days): r.intervals for r in retention.purchase_gaps(orders).collect()}
    assert found == {("a", 0): 3, ("a", 1): 1, ("a", 57): 1}


def _area(scores, outcomes):
    """Share of (buyer, other) pairs in which the buyer scores higher; ties count half."""
    buyers = [s for s, b in zip(scores, outcomes) if b]
    others = [s for s, b in zip(scores, outcomes) if not b]
    return sum((b > o) + (b == o) / 2 for b in buyers for o in others) / (len(buyers) * len(others))


def test_buyers_are_ranked_and_later_orders_change_nothing(spark):
    folder = scale_dir("sf0.01")
    found = retention.next_year_buyers(spark, folder).collect()
    assert len(found) > 1000 and all(0 <= r.probability <= 1 for r in found)
    bought = [r.bought for r in found]
    assert _area([r.probability for r in found], bought) >= _area([r.orders_before for r in found], bought) - 0.05
    tables = load_tables(spark, folder)
    run = profiles.ProfileRun(tables.replaced(order_header=tables.order_header.where("order_date < '2020'")))
    years = retention.order_years(run)
    model = retention.fit_buyers(retention.customers_before(years, retention.TRAINING_YEAR))
    scored = model.transform(retention.customers_before(years, 2020).withColumn("features", retention._features()))
    alone = {r.customer_id: r.p for r in scored.select("customer_id", F.element_at(retention.vector_to_array("probability"), 2).alias("p")).collect()}
    assert alone == {r.customer_id: r.probability for r in found}


def test_buyers_without_orders(spark):
    years = spark.createDataFrame([], "customer_id string, year int, orders long, last_ts timestamp_ntz")
    model = retention.fit_buyers(retention.customers_before(years, 2019))
    assert abs(model.intercept) < 1e-6
