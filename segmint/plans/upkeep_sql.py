"""SQL restatements (DuckDB dialect) of the upkeep reports."""

REVENUE_RESTATEMENTS_SQL = """
WITH delivered AS (
  SELECT DISTINCT order_id, loaded_at, customer_id, channel, total, order_date,
         CAST(date_trunc('month', loaded_at) AS DATE) AS loaded_month
  FROM order_header
),
months AS (SELECT DISTINCT loaded_month AS load_month FROM delivered),
standing AS (
  SELECT m.load_month, d.* FROM months m JOIN delivered d ON d.loaded_month <= m.load_month
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY m.load_month, order_id)
),
single AS (SELECT * FROM standing QUALIFY count(*) OVER (PARTITION BY load_month, order_id) = 1),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
    THEN coalesce(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_date, '%Y-%m-%d')) END AS order_ts
  FROM single WHERE total > 0 AND customer_id IN (SELECT customer_id FROM customer_detail)
    AND customer_id NOT IN (SELECT employee_id FROM employee_detail)
),
reported AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, load_month, count(*) AS orders, sum(total) AS revenue
  FROM dated WHERE order_ts IS NOT NULL GROUP BY ALL
),
every_month AS (
  SELECT o.order_month, m.load_month, coalesce(r.orders, 0) AS orders, coalesce(r.revenue, 0) AS revenue
  FROM (SELECT DISTINCT order_month FROM reported) o CROSS JOIN months m
  LEFT JOIN reported r ON r.order_month = o.order_month AND r.load_month = m.load_month
),
compared AS (
  SELECT *, lag(orders, 1, 0) OVER w AS orders_before, lag(revenue, 1, 0) OVER w AS revenue_before
  FROM every_month WINDOW w AS (PARTITION BY order_month ORDER BY load_month)
)
SELECT order_month, load_month, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(28,2)) AS revenue,
  CAST(revenue - revenue_before AS DECIMAL(28,2)) AS revenue_change
FROM compared WHERE orders <> orders_before OR revenue <> revenue_before
"""

_ERASED = """
SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE {gone}) AS rows_erased,
  count(*) FILTER (WHERE NOT {gone}) AS rows_left FROM {name}"""
_NAMED = r"coalesce(lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) IN (SELECT person FROM named), false)"

ERASE_CUSTOMERS_SQL = r"""
WITH named AS (
  SELECT DISTINCT lower(regexp_replace(employee_id, '^\s+|\s+$', '', 'g')) AS person FROM employee_detail
  WHERE employee_id IS NOT NULL
),
gone AS (SELECT order_id FROM order_header GROUP BY order_id HAVING bool_and(""" + _NAMED + "))" + " UNION ALL".join(
    [_ERASED.format(name=name, gone=_NAMED) for name in (
        "customer_detail", "order_header", "cohort_profile", "segment_traits", "segment_list_history", "recency_list_history")]
    + [_ERASED.format(name="order_detail", gone="coalesce(order_id IN (SELECT order_id FROM gone), false)")])
