"""SQL restatements (DuckDB dialect) for the report queries.

The report line population restated over the raw tables, then each rollup
and the numbered period report, for comparison with the Spark jobs.
"""

from segmint.plans.profiles_sql import ORDER_POPULATIONS_CTES

REPORT_LINES_CTES = r"""
, region_keys AS (
  SELECT regexp_replace(lower(trim(state_code)), '[^\p{L}\p{N}_]', '', 'g') AS state_key, max(region) AS region
  FROM state_region WHERE state_code IS NOT NULL GROUP BY 1
),
report_lines AS (
  SELECT l.item_id, l.order_id, o.customer_id, l.amount, o.order_ts,
    CAST(year(o.order_ts) AS INTEGER) AS year, CAST(quarter(o.order_ts) AS INTEGER) AS quarter,
    CAST(month(o.order_ts) AS INTEGER) AS month_num, strftime(o.order_ts, '%b') AS month,
    CAST(weekofyear(o.order_ts) AS INTEGER) AS week,
    s.traits_segment AS trait_segment, s.micro_segments AS micro_segment,
    coalesce(r.region, 'others') AS region
  FROM lines l
  JOIN clean o ON l.order_id = o.order_id
  JOIN segment_traits s ON s.customer_id = o.customer_id
  LEFT JOIN region_keys r ON r.state_key = CASE WHEN o.state IS NULL THEN 'others'
       ELSE regexp_replace(lower(trim(o.state)), '[^\p{L}\p{N}_]', '', 'g') END
  WHERE (l.defect IS NULL OR l.defect = 'no_product') AND o.year > 2014
    AND s.traits_segment IS NOT NULL AND s.micro_segments IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + ORDER_POPULATIONS_CTES + REPORT_LINES_CTES + body


def _rollup(periods: str) -> str:
    keys = "trait_segment, micro_segment, region, year" + (", " + periods if periods else "")
    return _with(f"""
SELECT {keys}, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM report_lines GROUP BY {keys}
""")


REPORT_LINES_SQL = _with("SELECT * FROM report_lines")
ROLLUP_YEAR_SQL = _rollup("")
ROLLUP_QUARTER_SQL = _rollup("quarter")
ROLLUP_MONTH_SQL = _rollup("month, month_num")
ROLLUP_WEEK_SQL = _rollup("week")

SEGMENT_PERIOD_REPORT_SQL = _with("""
, grains AS (
  SELECT 'year' AS grain, trait_segment, micro_segment, region, year, NULL::INTEGER AS quarter,
    NULL::VARCHAR AS month, NULL::INTEGER AS month_num, NULL::INTEGER AS week,
    count(DISTINCT customer_id) AS customers, sum(amount) AS revenue, count(DISTINCT order_id) AS orders
  FROM report_lines GROUP BY ALL
  UNION ALL
  SELECT 'quarter', trait_segment, micro_segment, region, year, quarter, NULL, NULL, NULL,
    count(DISTINCT customer_id), sum(amount), count(DISTINCT order_id) FROM report_lines GROUP BY ALL
  UNION ALL
  SELECT 'month', trait_segment, micro_segment, region, year, NULL, month, month_num, NULL,
    count(DISTINCT customer_id), sum(amount), count(DISTINCT order_id) FROM report_lines GROUP BY ALL
  UNION ALL
  SELECT 'week', trait_segment, micro_segment, region, year, NULL, NULL, NULL, week,
    count(DISTINCT customer_id), sum(amount), count(DISTINCT order_id) FROM report_lines GROUP BY ALL
)
SELECT grain,
  CAST(row_number() OVER (PARTITION BY grain ORDER BY trait_segment COLLATE "binary", micro_segment COLLATE "binary",
       region COLLATE "binary", year, quarter, month COLLATE "binary", month_num, week) - 1 AS BIGINT) AS sno,
  trait_segment, micro_segment, region, year, quarter, month, month_num, week,
  CAST(customers AS BIGINT) AS customers, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
  CAST(CASE trait_segment WHEN 'Enthusiasts' THEN 1 WHEN 'Thrifty' THEN 3 WHEN 'Core' THEN 4 ELSE 2 END AS INTEGER) AS segment_order
FROM grains
""")

AUDIT_COUNTS_SQL = _with("""
SELECT (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM report_lines) AS report_customers,
       (SELECT CAST(count(customer_id) AS BIGINT) FROM raw_orders) AS raw_order_customer_ids
""")

REGION_LOOKUP_SQL = r"""
WITH region_keys AS (
  SELECT regexp_replace(lower(trim(state_code)), '[^\p{L}\p{N}_]', '', 'g') AS state_key, max(region) AS region
  FROM state_region WHERE state_code IS NOT NULL GROUP BY 1
), keyed AS (
  SELECT customer_id, CASE WHEN state IS NULL THEN 'others'
    ELSE regexp_replace(lower(trim(state)), '[^\p{L}\p{N}_]', '', 'g') END AS state_key FROM customer_detail
)
SELECT k.customer_id, k.state_key, coalesce(r.region, 'others') AS region
FROM keyed k LEFT JOIN region_keys r USING (state_key)
"""

LOOKUP_CONFLICTS_SQL = r"""
SELECT state_key, CAST(count(DISTINCT state_code) AS BIGINT) AS codes,
  CAST(count(DISTINCT region) AS BIGINT) AS regions, count(DISTINCT region) > 1 AS conflict
FROM (SELECT DISTINCT regexp_replace(lower(trim(state_code)), '[^\p{L}\p{N}_]', '', 'g') AS state_key, state_code, region
      FROM state_region WHERE state_code IS NOT NULL)
GROUP BY state_key HAVING count(*) > 1
"""

CALENDAR_PARTS_SQL = "WITH " + ORDER_POPULATIONS_CTES + """
SELECT order_id, CAST(year(order_ts) AS INTEGER) AS year, CAST(quarter(order_ts) AS INTEGER) AS quarter,
  CAST(month(order_ts) AS INTEGER) AS month_num, strftime(order_ts, '%b') AS month,
  CAST(weekofyear(order_ts) AS INTEGER) AS week
FROM headers WHERE order_ts IS NOT NULL
"""
