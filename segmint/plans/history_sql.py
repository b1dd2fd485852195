"""SQL restatement (DuckDB dialect) of the segment history: every year end computed from all lines before it."""

from segmint.plans.profiles_sql import ORDER_POPULATIONS_CTES

SEGMENT_HISTORY_SQL = "WITH " + ORDER_POPULATIONS_CTES + """
, ends AS (SELECT DISTINCT make_date(year(order_ts), 12, 31) AS as_of FROM profile_lines),
states AS (
  SELECT e.as_of, p.customer_id, max(p.order_ts) AS last_ts, count(DISTINCT p.order_id) AS frequency,
         sum(p.amount) AS monetary, count(DISTINCT p.product_id) AS product_range
  FROM ends e JOIN profile_lines p ON year(p.order_ts) <= year(e.as_of) GROUP BY ALL
),
aged AS (
  SELECT *, floor((epoch(max(last_ts) OVER (PARTITION BY as_of)) - epoch(last_ts)) / 86400) AS recency FROM states
),
cuts AS (
  SELECT as_of, quantile_cont(recency::DOUBLE, [0.25, 0.5, 0.75]) AS qr,
         quantile_cont(frequency::DOUBLE, [0.25, 0.5, 0.75]) AS qf,
         quantile_cont(monetary::DOUBLE, [0.25, 0.5, 0.75]) AS qm
  FROM aged GROUP BY as_of
),
scores AS (
  SELECT a.*, 1 + (recency > qr[1])::INT + (recency > qr[2])::INT + (recency > qr[3])::INT AS r,
    4 - (frequency > qf[1])::INT - (frequency > qf[2])::INT - (frequency > qf[3])::INT AS f,
    4 - (monetary::DOUBLE > qm[1])::INT - (monetary::DOUBLE > qm[2])::INT - (monetary::DOUBLE > qm[3])::INT AS m
  FROM aged a JOIN cuts USING (as_of)
)
SELECT as_of, customer_id, CAST(recency AS INTEGER) AS recency, CAST(frequency AS BIGINT) AS frequency,
  CAST(monetary AS DECIMAL(28,2)) AS monetary, r::VARCHAR || f::VARCHAR || m::VARCHAR AS rfm_code,
  CASE WHEN r = 1 AND f = 1 AND m = 1 THEN 'Best Customer'
       WHEN f = 1 THEN 'Loyal Customers'
       WHEN m = 1 THEN 'Big Spenders'
       WHEN r <= 2 AND f >= 3 THEN CASE WHEN m <= 2 THEN 'New High Spenders' ELSE 'New Low Spenders' END
       WHEN f <= 3 AND m >= 3 THEN 'Low Loyal Customers'
       WHEN f >= 3 AND m <= 2 THEN 'Rare High Spenders'
       WHEN r = 3 AND f = 4 AND m = 3 THEN 'At Risk Customers'
       WHEN r = 4 AND f = 4 AND m = 3 THEN 'Churned Customers'
       WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Churned Cheap Customers'
       ELSE 'Failed' END AS micro_segment,
  CASE WHEN frequency >= 2 AND monetary > 300 * frequency AND product_range BETWEEN 2 AND 4 THEN 'Potential Enthusiasts'
       WHEN frequency >= 2 AND monetary > 1000 * frequency AND product_range >= 5 THEN 'Enthusiasts'
       WHEN frequency = 1 AND monetary <= 300 AND product_range <= 1 THEN 'Thrifty'
       ELSE 'Core' END AS trait_segment
FROM scores
"""
