"""SQL restatements (DuckDB dialect) for the analytics reports."""

from segmint.plans.profiles_sql import ORDER_POPULATIONS_CTES, _LABEL_CTES
from segmint.plans.reports_sql import REPORT_LINES_CTES


def _with(body: str) -> str:
    return "WITH " + ORDER_POPULATIONS_CTES + body


def _labelled(body: str) -> str:
    return "WITH " + ORDER_POPULATIONS_CTES + _LABEL_CTES + body


def _report(body: str) -> str:
    return "WITH " + ORDER_POPULATIONS_CTES + REPORT_LINES_CTES + body


ORPHAN_LINES_SQL = _with("SELECT item_id, order_id, product_id, amount FROM lines WHERE defect = 'no_order'")

STAFF_PURCHASE_AUDIT_SQL = _with("""
SELECT customer_id AS employee_id, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(*) FILTER (WHERE total > 0 AND order_ts IS NOT NULL) AS BIGINT) AS valid_orders,
  CAST(coalesce(sum(total) FILTER (WHERE total > 0 AND order_ts IS NOT NULL), 0) AS DECIMAL(28,2)) AS revenue,
  max(order_ts) FILTER (WHERE total > 0 AND order_ts IS NOT NULL) AS last_order_ts
FROM raw_orders WHERE customer_id IN (SELECT employee_id FROM employee_detail) GROUP BY customer_id
""")

ORDER_QUALITY_REPORT_SQL = _with("""
SELECT 'delivered' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM order_header
UNION ALL SELECT 'repeat', CAST((SELECT count(*) FROM order_header) - (SELECT count(*) FROM delivered) AS BIGINT)
UNION ALL SELECT 'superseded', CAST((SELECT count(*) FROM delivered) - (SELECT count(*) FROM current_rows WHERE top_rows = 1) AS BIGINT)
UNION ALL SELECT d, CAST((SELECT count(*) FROM headers WHERE defect = d) AS BIGINT)
  FROM (VALUES ('version_conflict'), ('no_customer'), ('no_date'), ('bad_date'), ('bad_total')) v(d)
UNION ALL SELECT 'unknown_customer', CAST(count(*) AS BIGINT) FROM headers h
  WHERE defect IS NULL AND NOT EXISTS (SELECT 1 FROM customer_detail c WHERE c.customer_id = h.customer_id)
UNION ALL SELECT 'staff', CAST((SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM non_staff) AS BIGINT)
UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT) FROM clean
""")

CHANNEL_MIX_BY_REGION_YEAR_SQL = _report("""
SELECT coalesce(r.region, 'others') AS region, c.year, coalesce(c.channel, 'unknown') AS channel,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(c.total) AS DECIMAL(28,2)) AS revenue
FROM clean c LEFT JOIN region_keys r ON r.state_key = CASE WHEN c.state IS NULL THEN 'others'
     ELSE regexp_replace(lower(trim(c.state)), '[^\\p{L}\\p{N}_]', '', 'g') END
GROUP BY ALL
""")

FIRST_PURCHASE_COHORTS_SQL = _with("""
, firsts AS (SELECT customer_id, min(year) AS first_year FROM clean GROUP BY customer_id),
sizes AS (SELECT first_year, count(*) AS cohort_size FROM firsts GROUP BY first_year)
SELECT CAST(f.first_year AS INTEGER) AS first_year, CAST(c.year AS INTEGER) AS year,
  CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size,
  CAST(count(DISTINCT c.customer_id) AS BIGINT) AS active_customers, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(c.total) AS DECIMAL(28,2)) AS revenue
FROM clean c JOIN firsts f USING (customer_id) JOIN sizes s ON s.first_year = f.first_year
GROUP BY f.first_year, c.year
""")

PRODUCT_CUSTOMER_REACH_SQL = _with("""
SELECT product_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM profile_lines GROUP BY product_id
""")

SEGMENT_REVENUE_SHARE_SQL = _report("""
, g AS (SELECT year, micro_segment, sum(amount) AS revenue, count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_id) AS customers FROM report_lines GROUP BY ALL)
SELECT year, micro_segment, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
  CAST(customers AS BIGINT) AS customers, revenue::DOUBLE / sum(revenue) OVER (PARTITION BY year)::DOUBLE AS share
FROM g
""")

DEMOGRAPHIC_SEGMENT_MIX_SQL = _labelled("""
SELECT income_band, age_band, trait_segment, CAST(count(*) AS BIGINT) AS customers,
  avg(monetary::DOUBLE) AS avg_monetary FROM labelled3 GROUP BY ALL
""")

REGION_SEGMENT_MIX_SQL = "WITH " + ORDER_POPULATIONS_CTES + _LABEL_CTES + REPORT_LINES_CTES + """
, cust AS (
  SELECT l.customer_id, l.trait_segment, l.micro_segment, coalesce(r.region, 'others') AS region
  FROM labelled3 l JOIN customer_detail c USING (customer_id)
  LEFT JOIN region_keys r ON r.state_key = CASE WHEN c.state IS NULL THEN 'others'
       ELSE regexp_replace(lower(trim(c.state)), '[^\\p{L}\\p{N}_]', '', 'g') END
), g AS (SELECT region, trait_segment, micro_segment, count(*) AS customers FROM cust GROUP BY ALL)
SELECT region, trait_segment, micro_segment, CAST(customers AS BIGINT) AS customers,
  customers::DOUBLE / sum(customers) OVER (PARTITION BY region) AS share FROM g
"""

TOP_CUSTOMERS_PER_SEGMENT_SQL = _labelled("""
SELECT micro_segment, CAST(seg_rank AS INTEGER) AS seg_rank, customer_id, monetary, frequency, recency FROM (
  SELECT *, row_number() OVER (PARTITION BY micro_segment ORDER BY monetary DESC, customer_id COLLATE "binary") AS seg_rank
  FROM labelled3) WHERE seg_rank <= 10
""")

SEGMENT_MIGRATION_SQL = _labelled("""
, m AS (
  SELECT CASE WHEN s.customer_id IS NULL THEN 'absent' ELSE coalesce(s.micro_segments, 'unknown') END AS old_segment,
         CASE WHEN l.customer_id IS NULL THEN 'absent' ELSE l.micro_segment END AS new_segment
  FROM segment_traits s FULL OUTER JOIN labelled3 l ON s.customer_id = l.customer_id
)
SELECT old_segment, new_segment, CAST(count(*) AS BIGINT) AS customers FROM m GROUP BY ALL
""")

SEGMENT_VALUE_SUMMARY_SQL = _labelled("""
, totals AS (SELECT count(*) AS n, sum(frequency)::DOUBLE / count(*) AS rate FROM rfm)
SELECT micro_segment, CAST(count(*) AS BIGINT) AS customers, avg(recency::DOUBLE) AS avg_recency,
  avg(frequency::DOUBLE) AS avg_frequency, CAST(sum(monetary) AS DECIMAL(28,2)) AS monetary,
  avg(monetary::DOUBLE / frequency / n * rate * (SELECT span FROM bounds) / 2) AS avg_lifetime_value
FROM labelled3, totals GROUP BY micro_segment
""")

SEGMENT_LIST_CHANGES_SQL = """
WITH versions AS (
  SELECT project_id, widget_id, created_at,
    dense_rank() OVER (PARTITION BY project_id, widget_id ORDER BY created_at DESC) AS v
  FROM (SELECT DISTINCT project_id, widget_id, created_at FROM segment_list_history)
), tagged AS (
  SELECT h.project_id, h.widget_id, v.v, h.customer_id, min(h.micro_segment) AS seg
  FROM segment_list_history h JOIN versions v USING (project_id, widget_id, created_at)
  WHERE v.v <= 2 GROUP BY ALL
), cur AS (SELECT * FROM tagged WHERE v = 1), prev AS (SELECT * FROM tagged WHERE v = 2),
scopes AS (SELECT DISTINCT project_id, widget_id FROM versions WHERE v = 2)
SELECT coalesce(c.project_id, p.project_id) AS project_id, coalesce(c.widget_id, p.widget_id) AS widget_id,
  coalesce(c.customer_id, p.customer_id) AS customer_id, p.seg AS previous_segment, c.seg AS current_segment,
  CASE WHEN p.customer_id IS NULL THEN 'entered' WHEN c.customer_id IS NULL THEN 'left' ELSE 'moved' END AS change
FROM cur c FULL OUTER JOIN prev p ON c.project_id = p.project_id AND c.widget_id = p.widget_id
  AND c.customer_id = p.customer_id
WHERE (coalesce(c.project_id, p.project_id), coalesce(c.widget_id, p.widget_id)) IN (SELECT (project_id, widget_id) FROM scopes)
  AND (p.customer_id IS NULL OR c.customer_id IS NULL OR p.seg IS DISTINCT FROM c.seg)
"""
