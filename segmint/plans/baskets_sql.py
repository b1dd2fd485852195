"""SQL restatement (DuckDB dialect) of the basket report."""

from segmint.plans.profiles_sql import ORDER_POPULATIONS_CTES, TRAIT_SEGMENT_SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = TRAIT_SEGMENT_SQL.replace("WITH ", "WITH traits AS (WITH ", 1) + """
), """ + ORDER_POPULATIONS_CTES.strip() + """
, items AS (SELECT DISTINCT trait_segment, order_id, product_id FROM profile_lines JOIN traits USING (customer_id)),
held AS (SELECT trait_segment, product_id, count(*) AS orders FROM items GROUP BY ALL),
totals AS (SELECT trait_segment, count(DISTINCT order_id) AS n FROM items GROUP BY ALL),
pairs AS (
  SELECT a.trait_segment, a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT p.trait_segment, product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
  orders_both::DOUBLE * n / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs p JOIN totals t ON t.trait_segment IS NOT DISTINCT FROM p.trait_segment
JOIN held a ON a.trait_segment IS NOT DISTINCT FROM p.trait_segment AND a.product_id = product_a
JOIN held b ON b.trait_segment IS NOT DISTINCT FROM p.trait_segment AND b.product_id = product_b
"""
