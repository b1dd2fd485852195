"""Each query against an independent SQL statement of the same rules, over the same tables."""

from __future__ import annotations

import pytest

from segmint.operators.lookups import KeyConflict
from segmint.plans import analytics, analytics_sql, profiles, profiles_sql, reports, reports_sql
from tests.conftest import assert_same_rows, duck_for, scale_dir

CASES = {
    "upsert_orders": (profiles.upsert_orders, profiles_sql.UPSERT_ORDERS_SQL),
    "load_order_headers": (profiles.load_order_headers, profiles_sql.LOAD_ORDER_HEADERS_SQL),
    "load_order_lines": (profiles.load_order_lines, profiles_sql.LOAD_ORDER_LINES_SQL),
    "customer_orders": (profiles.customer_orders, profiles_sql.CUSTOMER_ORDERS_SQL),
    "exclude_employees": (profiles.exclude_employees, profiles_sql.EXCLUDE_EMPLOYEES_SQL),
    "clean_orders": (profiles.clean_orders, profiles_sql.CLEAN_ORDERS_SQL),
    "profile_lines": (profiles.profile_lines, profiles_sql.PROFILE_LINES_SQL),
    "dataset_bounds": (profiles.dataset_bounds, profiles_sql.DATASET_BOUNDS_SQL),
    "customer_rfm": (profiles.customer_rfm, profiles_sql.CUSTOMER_RFM_SQL),
    "customer_range_discount": (profiles.customer_range_discount, profiles_sql.CUSTOMER_RANGE_DISCOUNT_SQL),
    "population_totals": (profiles.population_totals, profiles_sql.POPULATION_TOTALS_SQL),
    "first_year_sales": (profiles.first_year_sales, profiles_sql.FIRST_YEAR_SALES_SQL),
    "month_crosstab": (profiles.month_crosstab, profiles_sql.MONTH_CROSSTAB_SQL),
    "channel_crosstab": (profiles.channel_crosstab, profiles_sql.CHANNEL_CROSSTAB_SQL),
    "rfm_quartiles": (profiles.rfm_quartiles, profiles_sql.RFM_QUARTILES_SQL),
    "rfm_scores": (profiles.rfm_scores, profiles_sql.RFM_SCORES_SQL),
    "micro_segment": (profiles.micro_segment, profiles_sql.MICRO_SEGMENT_SQL),
    "customer_value_metrics": (profiles.customer_value_metrics, profiles_sql.CUSTOMER_VALUE_METRICS_SQL),
    "spend_band": (profiles.spend_band, profiles_sql.SPEND_BAND_SQL),
    "frequency_band": (profiles.frequency_band, profiles_sql.FREQUENCY_BAND_SQL),
    "range_band": (profiles.range_band, profiles_sql.RANGE_BAND_SQL),
    "recency_band": (profiles.recency_band, profiles_sql.RECENCY_BAND_SQL),
    "online_share": (profiles.online_share, profiles_sql.ONLINE_SHARE_SQL),
    "channel_band": (profiles.channel_band, profiles_sql.CHANNEL_BAND_SQL),
    "calendar_affinity": (profiles.calendar_affinity, profiles_sql.CALENDAR_AFFINITY_SQL),
    "spend_growth": (profiles.spend_growth, profiles_sql.SPEND_GROWTH_SQL),
    "growth_band": (profiles.growth_band, profiles_sql.GROWTH_BAND_SQL),
    "discount_habits": (profiles.discount_habits, profiles_sql.DISCOUNT_HABITS_SQL),
    "trait_segment": (profiles.trait_segment, profiles_sql.TRAIT_SEGMENT_SQL),
    "customer_demographics": (profiles.customer_demographics, profiles_sql.CUSTOMER_DEMOGRAPHICS_SQL),
    "income_band": (profiles.income_band, profiles_sql.INCOME_BAND_SQL),
    "age_band": (profiles.age_band, profiles_sql.AGE_BAND_SQL),
    "segment_order": (profiles.segment_order, profiles_sql.SEGMENT_ORDER_SQL),
    "customer_profiles": (lambda s, p: profiles.customer_profiles(s, p).drop("loyalty_tier"),
                          profiles_sql.CUSTOMER_PROFILES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = scale_dir(scale)
    df = fn(spark, folder)
    got = df.collect()
    con = duck_for(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert cols == df.columns
    assert_same_rows(got, want, cols)


REPORT_CASES = {
    "region_lookup": (reports.region_lookup, reports_sql.REGION_LOOKUP_SQL),
    "lookup_conflicts": (reports.lookup_conflicts, reports_sql.LOOKUP_CONFLICTS_SQL),
    "calendar_parts": (reports.calendar_parts, reports_sql.CALENDAR_PARTS_SQL),
    "report_lines": (reports.report_lines, reports_sql.REPORT_LINES_SQL),
    "rollup_year": (reports.rollup_year, reports_sql.ROLLUP_YEAR_SQL),
    "rollup_quarter": (reports.rollup_quarter, reports_sql.ROLLUP_QUARTER_SQL),
    "rollup_month": (reports.rollup_month, reports_sql.ROLLUP_MONTH_SQL),
    "rollup_week": (reports.rollup_week, reports_sql.ROLLUP_WEEK_SQL),
    "segment_period_report": (reports.segment_period_report, reports_sql.SEGMENT_PERIOD_REPORT_SQL),
    "audit_counts": (reports.audit_counts, reports_sql.AUDIT_COUNTS_SQL),
}


# The odd tables hold a state code that normalises to one key but names two
# regions; every query that looks up regions must refuse to run on them.
REGION_QUERIES = {"region_lookup", "report_lines", "rollup_year", "rollup_quarter", "rollup_month",
                  "rollup_week", "segment_period_report", "audit_counts", "channel_mix_by_region_year",
                  "region_segment_mix", "segment_revenue_share"}


def _refuses_conflicting_lookup(spark, fn, name, scale) -> bool:
    if scale != "odd" or name not in REGION_QUERIES:
        return False
    with pytest.raises(KeyConflict):
        fn(spark, scale_dir(scale)).collect()
    return True


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_CASES))
def test_report_matches_sql(spark, name, scale):
    fn, sql = REPORT_CASES[name]
    if _refuses_conflicting_lookup(spark, fn, name, scale):
        return
    folder = scale_dir(scale)
    df = fn(spark, folder)
    got = df.collect()
    con = duck_for(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert cols == df.columns
    assert_same_rows(got, want, cols)


ANALYTICS_CASES = {
    "orphan_lines": (analytics.orphan_lines, analytics_sql.ORPHAN_LINES_SQL),
    "staff_purchase_audit": (analytics.staff_purchase_audit, analytics_sql.STAFF_PURCHASE_AUDIT_SQL),
    "order_quality_report": (analytics.order_quality_report, analytics_sql.ORDER_QUALITY_REPORT_SQL),
    "channel_mix_by_region_year": (analytics.channel_mix_by_region_year, analytics_sql.CHANNEL_MIX_BY_REGION_YEAR_SQL),
    "first_purchase_cohorts": (analytics.first_purchase_cohorts, analytics_sql.FIRST_PURCHASE_COHORTS_SQL),
    "product_customer_reach": (analytics.product_customer_reach, analytics_sql.PRODUCT_CUSTOMER_REACH_SQL),
    "segment_revenue_share": (analytics.segment_revenue_share, analytics_sql.SEGMENT_REVENUE_SHARE_SQL),
    "demographic_segment_mix": (analytics.demographic_segment_mix, analytics_sql.DEMOGRAPHIC_SEGMENT_MIX_SQL),
    "region_segment_mix": (analytics.region_segment_mix, analytics_sql.REGION_SEGMENT_MIX_SQL),
    "top_customers_per_segment": (analytics.top_customers_per_segment, analytics_sql.TOP_CUSTOMERS_PER_SEGMENT_SQL),
    "segment_migration": (analytics.segment_migration, analytics_sql.SEGMENT_MIGRATION_SQL),
    "segment_value_summary": (analytics.segment_value_summary, analytics_sql.SEGMENT_VALUE_SUMMARY_SQL),
    "segment_list_changes": (analytics.segment_list_changes, analytics_sql.SEGMENT_LIST_CHANGES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ANALYTICS_CASES))
def test_analytics_matches_sql(spark, name, scale):
    fn, sql = ANALYTICS_CASES[name]
    if _refuses_conflicting_lookup(spark, fn, name, scale):
        return
    folder = scale_dir(scale)
    df = fn(spark, folder)
    got = df.collect()
    con = duck_for(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert cols == df.columns
    assert_same_rows(got, want, cols)


def test_repeated_code_with_two_regions(spark):
    # The same code text twice, with different regions: the listing names the conflict and the lookup refuses it.
    rows = {r.state_key: r for r in reports.lookup_conflicts(spark, scale_dir("odd")).collect()}
    assert (rows["fq"].codes, rows["fq"].conflict) == (1, True)
    with pytest.raises(KeyConflict):
        reports.region_lookup(spark, scale_dir("odd")).collect()
