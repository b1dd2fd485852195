"""Plan shape: no Python UDFs, scans read only the needed columns, and results survive repartitioning."""

from __future__ import annotations

import pytest

from segmint.plans import analytics, profiles, reports
from tests.conftest import assert_same_rows, scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [profiles.clean_orders, profiles.profile_lines, reports.report_lines,
                                analytics.product_customer_reach, lambda s, p: profiles.run(s, p).profiles,
                                lambda s, p: reports.run(s, p).report_lines])
def test_no_python_in_plans(spark, fn):
    plan = _plan(fn(spark, scale_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scans_are_pruned(spark):
    plan = _plan(profiles.clean_orders(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:string,state:string>" in plan
    assert "ReadSchema: struct<employee_id:string>" in plan


def test_result_independent_of_partitioning(spark):
    folder = scale_dir("sf0.001")
    base = reports.rollup_year(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = reports.rollup_year(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(again, base, ["t", "m", "r", "y", "c", "rev", "o"])


def test_grains_add_up(spark):
    df = reports.segment_period_report(spark, scale_dir("sf0.001"))
    totals = {r["grain"]: (r["rev"], r["o"]) for r in
              df.groupBy("grain").agg({"revenue": "sum", "orders": "sum"})
              .withColumnRenamed("sum(revenue)", "rev").withColumnRenamed("sum(orders)", "o").collect()}
    assert len(set(totals.values())) == 1


def test_profiles_independent_of_partitioning(spark):
    folder = scale_dir("sf0.001")
    base = profiles.customer_profiles(spark, folder).drop("loyalty_tier")
    cols = base.columns
    want = base.collect()
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        again = profiles.customer_profiles(spark, folder).drop("loyalty_tier").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(again, want, cols)


@pytest.mark.parametrize("build", [lambda s, p: profiles.run(s, p).build_customer_base(), reports.rollup_week,
                                   profiles.first_year_sales, profiles.channel_crosstab])
def test_orders_are_folded_before_customers_are_joined(spark, build):
    """No join on the customer id lies below the aggregates over orders."""
    plan = build(spark, scale_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    folds = [k for k, line in enumerate(plan) if "Aggregate [" in line and "customer_id" in line.split("]")[0]]
    joins = [k for k, line in enumerate(plan) if "Join " in line and "customer_id" in line]
    assert joins and folds and max(joins) < max(folds)
    depth = lambda k: len(plan[k]) - len(plan[k].lstrip(" :+-"))
    assert max(map(depth, joins)) < max(map(depth, folds))


def test_order_versions_are_merged_once(spark):
    """The sums of a customer read orders that were merged before, not one merge each."""
    plan = profiles.run(spark, scale_dir("sf0.001")).build_customer_base()._jdf.queryExecution().optimizedPlan().toString()
    assert "rows_at_load" not in plan
