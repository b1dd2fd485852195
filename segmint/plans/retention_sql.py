"""SQL restatements (DuckDB dialect) of the retention reports."""

from segmint.plans.profiles_sql import ORDER_POPULATIONS_CTES, TRAIT_SEGMENT_SQL

REPEAT_PURCHASE_INTERVALS_SQL = TRAIT_SEGMENT_SQL.replace("WITH ", "WITH traits AS (WITH ", 1) + """
), """ + ORDER_POPULATIONS_CTES.strip() + """
, gaps AS (
  SELECT customer_id, CAST(floor((epoch(order_ts) - epoch(lag(order_ts) OVER w)) / 86400) AS INTEGER) AS days
  FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts)
),
counts AS (
  SELECT trait_segment, days, count(*) AS intervals FROM gaps JOIN traits USING (customer_id)
  WHERE days IS NOT NULL GROUP BY ALL
)
SELECT trait_segment, days, CAST(intervals AS BIGINT) AS intervals,
  intervals / sum(intervals) OVER (PARTITION BY trait_segment) AS share,
  sum(intervals) OVER (PARTITION BY trait_segment ORDER BY days) / sum(intervals) OVER (PARTITION BY trait_segment)
    AS cumulative_share
FROM counts
"""

CHURN_WATCHLIST_SQL = """
WITH entries AS (SELECT DISTINCT * FROM recency_list_history),
clear AS (
  SELECT * FROM entries QUALIFY count(*) OVER (PARTITION BY project_id, widget_id, created_at, customer_id) = 1
),
versions AS (
  SELECT *, lag(created_at) OVER (PARTITION BY project_id, widget_id ORDER BY created_at) AS previous_at
  FROM (SELECT DISTINCT project_id, widget_id, created_at FROM entries)
)
SELECT c.project_id, c.widget_id, v.previous_at, c.created_at AS published_at, c.customer_id, c.recency_band,
  c.recency, c.frequency, c.monetary
FROM clear c JOIN versions v USING (project_id, widget_id, created_at)
JOIN clear p ON p.project_id = c.project_id AND p.widget_id = c.widget_id AND p.created_at = v.previous_at
  AND p.customer_id = c.customer_id
WHERE p.recency_band = 'Active' AND c.recency_band IN ('Dormant', 'Lost')
"""

PUBLISHED_LIST_OUTCOMES_SQL = "WITH " + ORDER_POPULATIONS_CTES + """
, entries AS (SELECT DISTINCT * FROM recency_list_history),
clear AS (
  SELECT * FROM entries QUALIFY count(*) OVER (PARTITION BY project_id, widget_id, created_at, customer_id) = 1
),
versions AS (
  SELECT *, lead(created_at) OVER (PARTITION BY project_id, widget_id ORDER BY created_at) AS replaced_at
  FROM (SELECT DISTINCT project_id, widget_id, created_at FROM entries)
),
outcomes AS (
  SELECT l.project_id, l.widget_id, l.created_at, v.replaced_at, l.recency_band, l.customer_id,
         count(o.order_id) AS orders, coalesce(sum(o.total), 0) AS revenue
  FROM clear l JOIN versions v USING (project_id, widget_id, created_at)
  LEFT JOIN clean o ON o.customer_id = l.customer_id AND o.order_ts::TIMESTAMPTZ >= l.created_at
    AND (v.replaced_at IS NULL OR o.order_ts::TIMESTAMPTZ < v.replaced_at)
  GROUP BY ALL
)
SELECT project_id, widget_id, created_at AS published_at, replaced_at, recency_band, count(*) AS listed,
  count(*) FILTER (WHERE orders > 0) AS buyers, CAST(sum(orders) AS BIGINT) AS orders,
  CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, count(*) FILTER (WHERE orders > 0) / count(*) AS buyer_share
FROM outcomes GROUP BY ALL
"""
