"""SQL restatements (DuckDB dialect) for the profile queries.

Each constant restates one query's result declaratively over the raw tables
(order_header, order_detail, customer_detail, employee_detail,
cohort_profile), so tests can compare the Spark jobs with an independent
formulation. The shared common table expressions build the populations.
"""

ORDER_POPULATIONS_CTES = r"""
delivered AS (
  SELECT DISTINCT order_id, loaded_at, customer_id, channel, total, order_date FROM order_header
),
latest AS (
  SELECT order_id, max(loaded_at) AS loaded_at, count(*) AS versions FROM delivered GROUP BY order_id
),
current_rows AS (
  SELECT d.*, l.versions, count(*) OVER (PARTITION BY d.order_id) AS top_rows
  FROM delivered d JOIN latest l ON d.order_id = l.order_id AND d.loaded_at = l.loaded_at
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN coalesce(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_date, '%Y-%m-%d'))
    END AS ts
  FROM current_rows
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id, channel, total, order_date) = 1
),
headers AS (
  SELECT order_id,
    CASE WHEN top_rows = 1 THEN customer_id END AS customer_id,
    CASE WHEN top_rows = 1 THEN channel END AS channel,
    CASE WHEN top_rows = 1 THEN total END AS total,
    CASE WHEN top_rows = 1 THEN ts END AS order_ts,
    loaded_at,
    CASE WHEN top_rows > 1 THEN 'version_conflict'
         WHEN customer_id IS NULL THEN 'no_customer'
         WHEN order_date IS NULL THEN 'no_date'
         WHEN ts IS NULL THEN 'bad_date'
         WHEN total IS NULL OR total <= 0 THEN 'bad_total' END AS defect
  FROM parsed
),
raw_orders AS (
  SELECT h.order_id, h.customer_id, c.state, h.channel, h.total, h.order_ts
  FROM headers h JOIN customer_detail c ON h.customer_id = c.customer_id
  WHERE h.defect IS NULL OR h.defect IN ('no_date', 'bad_date', 'bad_total')
),
non_staff AS (
  SELECT * FROM raw_orders r
  WHERE NOT EXISTS (SELECT 1 FROM employee_detail e WHERE e.employee_id = r.customer_id)
),
clean AS (
  SELECT *, CAST(year(order_ts) AS INTEGER) AS year FROM non_staff WHERE total > 0 AND order_ts IS NOT NULL
),
distinct_lines AS (
  SELECT DISTINCT item_id, order_id, product_id, status, discount, total_computed AS amount FROM order_detail
),
lines AS (
  SELECT l.*,
    CASE WHEN l.order_id IS NULL OR l.order_id NOT IN (SELECT order_id FROM order_header) THEN 'no_order'
         WHEN l.amount IS NULL OR l.amount <= 0 THEN 'bad_amount'
         WHEN l.product_id IS NULL THEN 'no_product' END AS defect
  FROM distinct_lines l
),
profile_lines AS (
  SELECT l.item_id, l.order_id, o.customer_id, l.product_id, l.amount, l.discount, o.order_ts
  FROM lines l JOIN clean o ON l.order_id = o.order_id WHERE l.defect IS NULL
),
bounds AS (
  SELECT max(order_ts) AS latest_ts, CAST(min(year(order_ts)) AS INTEGER) AS first_year,
         CAST(max(year(order_ts)) AS INTEGER) AS last_year,
         CAST(max(year(order_ts)) - min(year(order_ts)) AS INTEGER) AS span
  FROM profile_lines
),
rfm AS (
  SELECT customer_id,
    CAST(floor((epoch((SELECT latest_ts FROM bounds)) - epoch(max(order_ts))) / 86400) AS INTEGER) AS recency,
    CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
    CAST(sum(amount) AS DECIMAL(28,2)) AS monetary,
    CAST(count(DISTINCT product_id) AS BIGINT) AS product_range,
    CAST(coalesce(sum(discount), 0) AS DECIMAL(28,2)) AS discount,
    CAST(count(*) AS BIGINT) AS lines
  FROM profile_lines GROUP BY customer_id
)
"""


def _with(body: str) -> str:
    return "WITH " + ORDER_POPULATIONS_CTES + body


UPSERT_ORDERS_SQL = _with("""
SELECT order_id, customer_id, channel, total, order_date, loaded_at, CAST(versions AS BIGINT) AS versions
FROM current_rows WHERE top_rows = 1
""")

LOAD_ORDER_HEADERS_SQL = _with("SELECT * FROM headers")

LOAD_ORDER_LINES_SQL = _with("SELECT item_id, order_id, product_id, status, discount, amount, defect FROM lines")

CUSTOMER_ORDERS_SQL = _with("SELECT * FROM raw_orders")

EXCLUDE_EMPLOYEES_SQL = _with("SELECT * FROM non_staff")

CLEAN_ORDERS_SQL = _with("SELECT * FROM clean")

PROFILE_LINES_SQL = _with("SELECT * FROM profile_lines")

DATASET_BOUNDS_SQL = _with("SELECT * FROM bounds")

CUSTOMER_RFM_SQL = _with("SELECT customer_id, recency, frequency, monetary FROM rfm")

CUSTOMER_RANGE_DISCOUNT_SQL = _with("SELECT customer_id, product_range, discount FROM rfm")

POPULATION_TOTALS_SQL = _with("""
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(sum(frequency) AS BIGINT) AS total_orders,
       sum(frequency)::DOUBLE / count(*) AS rate FROM rfm
""")

FIRST_YEAR_SALES_SQL = _with("""
, first_years AS (SELECT customer_id, min(year) AS first_year FROM clean GROUP BY customer_id)
SELECT f.customer_id, CAST(f.first_year AS INTEGER) AS first_year,
       CAST(sum(c.total) AS DECIMAL(28,2)) AS first_year_sales
FROM first_years f JOIN clean c ON c.customer_id = f.customer_id AND c.year = f.first_year
GROUP BY f.customer_id, f.first_year
""")

MONTH_CROSSTAB_SQL = _with("""
SELECT customer_id,
""" + ",\n".join(
    f"  CAST(count(*) FILTER (WHERE month(order_ts) = {i}) AS BIGINT) AS m{i:02d}" for i in range(1, 13)
) + """,
  CAST(count(*) AS BIGINT) AS lines
FROM profile_lines GROUP BY customer_id
""")

CHANNEL_CROSSTAB_SQL = _with("""
SELECT customer_id, CAST(count(*) FILTER (WHERE channel = 'Retail') AS BIGINT) AS retail,
       CAST(count(*) FILTER (WHERE channel = 'Website') AS BIGINT) AS website
FROM raw_orders GROUP BY customer_id
""")

RFM_QUARTILES_SQL = _with("""
SELECT 'recency' AS metric, quantile_cont(recency::DOUBLE, 0.25) AS q25,
       quantile_cont(recency::DOUBLE, 0.5) AS q50, quantile_cont(recency::DOUBLE, 0.75) AS q75 FROM rfm
UNION ALL
SELECT 'frequency', quantile_cont(frequency::DOUBLE, 0.25), quantile_cont(frequency::DOUBLE, 0.5),
       quantile_cont(frequency::DOUBLE, 0.75) FROM rfm
UNION ALL
SELECT 'monetary', quantile_cont(monetary::DOUBLE, 0.25), quantile_cont(monetary::DOUBLE, 0.5),
       quantile_cont(monetary::DOUBLE, 0.75) FROM rfm
""")

_SCORES_CTES = """
, q AS (
  SELECT quantile_cont(recency::DOUBLE, [0.25, 0.5, 0.75]) AS qr,
         quantile_cont(frequency::DOUBLE, [0.25, 0.5, 0.75]) AS qf,
         quantile_cont(monetary::DOUBLE, [0.25, 0.5, 0.75]) AS qm FROM rfm
),
scores AS (
  SELECT r.*,
    CASE WHEN recency <= qr[1] THEN 1 WHEN recency <= qr[2] THEN 2 WHEN recency <= qr[3] THEN 3 ELSE 4 END AS r_score,
    CASE WHEN frequency <= qf[1] THEN 4 WHEN frequency <= qf[2] THEN 3 WHEN frequency <= qf[3] THEN 2 ELSE 1 END AS f_score,
    CASE WHEN monetary::DOUBLE <= qm[1] THEN 4 WHEN monetary::DOUBLE <= qm[2] THEN 3
         WHEN monetary::DOUBLE <= qm[3] THEN 2 ELSE 1 END AS m_score
  FROM rfm r, q
),
coded AS (
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
    CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
    CASE WHEN r_score = 1 AND f_score = 1 AND m_score = 1 THEN 'Best Customer'
         WHEN f_score = 1 THEN 'Loyal Customers'
         WHEN m_score = 1 THEN 'Big Spenders'
         WHEN r_score <= 2 AND f_score >= 3 AND m_score <= 2 THEN 'New High Spenders'
         WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'New Low Spenders'
         WHEN f_score IN (2, 3) AND m_score >= 3 THEN 'Low Loyal Customers'
         WHEN f_score >= 3 AND m_score <= 2 THEN 'Rare High Spenders'
         WHEN r_score = 3 AND f_score = 4 AND m_score = 3 THEN 'At Risk Customers'
         WHEN r_score >= 3 AND f_score = 4 AND m_score = 3 THEN 'Churned Customers'
         WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Churned Cheap Customers'
         ELSE 'Failed' END AS micro_segment
  FROM scores
)
"""

RFM_SCORES_SQL = _with(_SCORES_CTES + """
SELECT customer_id, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score, rfm_code, rfm_total FROM coded
""")

MICRO_SEGMENT_SQL = _with(_SCORES_CTES + "SELECT customer_id, rfm_code, micro_segment FROM coded")

_LABEL_CTES = _SCORES_CTES + """
, fys AS (
  SELECT customer_id, arg_min(y_total, year) AS first_year_sales
  FROM (SELECT customer_id, year, sum(total) AS y_total FROM clean GROUP BY customer_id, year)
  GROUP BY customer_id
),
top_month AS (
  SELECT customer_id, arg_max(m, n) AS m, max(n) AS n FROM (
    SELECT customer_id, month(order_ts) AS m, count(*) AS n FROM profile_lines GROUP BY ALL) GROUP BY customer_id
),
channels AS (
  SELECT customer_id, count(*) FILTER (WHERE channel = 'Retail') AS retail,
         count(*) FILTER (WHERE channel = 'Website') AS website FROM raw_orders GROUP BY customer_id
),
demo AS (
  SELECT DISTINCT customer_id, income_group, age_group FROM cohort_profile
),
labelled AS (
  SELECT c.*,
    CASE WHEN c.monetary <= 80 * c.frequency THEN 'Frugal' WHEN c.monetary <= 300 * c.frequency THEN 'Prudent'
         WHEN c.monetary <= 1000 * c.frequency THEN 'Premium' WHEN c.monetary <= 2000 * c.frequency THEN 'Splurge'
         ELSE 'Lavish' END AS spend_band,
    CASE WHEN c.frequency = 1 THEN 'Oneoff' WHEN c.frequency BETWEEN 2 AND 4 THEN 'Occasional'
         WHEN c.frequency > 4 THEN 'Regular' END AS frequency_band,
    CASE WHEN c.product_range BETWEEN 2 AND 4 THEN 'Assortment' WHEN c.product_range BETWEEN 5 AND 15 THEN 'Collector'
         WHEN c.product_range > 15 THEN 'Medley' ELSE 'Singleton' END AS range_band,
    CASE WHEN c.recency <= 201 THEN 'Active' WHEN c.recency <= 658 THEN 'Dormant' ELSE 'Lost' END AS recency_band,
    CASE WHEN ch.retail + ch.website > 0 THEN ch.website::DOUBLE / (ch.retail + ch.website) END AS online_share,
    CASE WHEN 2 * tm.n > c.lines THEN
      ['January','February','March','April','May','June','July','August','September','October',
       'November','December'][tm.m] || ' Shoppers' ELSE 'Sporadic Shoppers' END AS calendar_affinity,
    CASE WHEN (SELECT span FROM bounds) > 0 THEN
      CAST(round_even(100 * (pow(c.monetary::DOUBLE / f.first_year_sales::DOUBLE, 1.0 / (SELECT span FROM bounds)) - 1), 0) AS BIGINT)
    END AS growth_pct,
    CASE WHEN c.discount = 0 THEN 'Infinity'::DOUBLE ELSE 100 * c.monetary::DOUBLE / c.discount::DOUBLE END AS discount_ratio,
    TRY_CAST(nullif(regexp_extract(d.income_group, '[0-9]+', 0), '') AS INTEGER) AS income,
    CASE WHEN d.age_group = '55-64' THEN '55-65' WHEN d.age_group IN ('<35', '35-54', '55-65', '65+') THEN d.age_group END AS age_band
  FROM coded c
  LEFT JOIN fys f USING (customer_id)
  LEFT JOIN top_month tm USING (customer_id)
  LEFT JOIN channels ch USING (customer_id)
  LEFT JOIN demo d USING (customer_id)
),
labelled2 AS (
  SELECT *,
    CASE WHEN online_share IS NULL THEN 'missing' WHEN online_share = 0 THEN 'Always Offline'
         WHEN online_share <= 0.5 THEN 'Mostly Offline' WHEN online_share < 1 THEN 'Mostly Online'
         ELSE 'Always Online' END AS channel_band,
    CASE WHEN growth_pct = 1 THEN 'Single Transaction' WHEN growth_pct BETWEEN 0 AND 5 THEN 'Stagnant'
         WHEN growth_pct > 5 THEN 'Growing' WHEN growth_pct < 0 THEN 'Declining' END AS growth_band,
    CASE WHEN frequency_band IN ('Occasional', 'Regular') AND spend_band IN ('Premium', 'Splurge', 'Lavish')
              AND range_band = 'Assortment' THEN 'Potential Enthusiasts'
         WHEN frequency_band IN ('Occasional', 'Regular') AND spend_band IN ('Splurge', 'Lavish')
              AND range_band IN ('Collector', 'Medley') THEN 'Enthusiasts'
         WHEN frequency_band = 'Oneoff' AND spend_band IN ('Frugal', 'Prudent') AND range_band = 'Singleton' THEN 'Thrifty'
         ELSE 'Core' END AS trait_segment,
    CASE WHEN coalesce(income, 0) = 0 THEN '' WHEN income < 50 THEN '<$50K' WHEN income <= 100 THEN '$50k-$100K'
         WHEN income <= 150 THEN '$100k-$150K' ELSE '>150K' END AS income_band
  FROM labelled
),
labelled3 AS (
  SELECT *,
    CASE WHEN channel_band IN ('Always Offline', 'Mostly Offline') THEN
      CASE WHEN discount_ratio > 100 THEN 'Bargain Hunter offline'
           WHEN discount_ratio > 0 THEN 'Occasional Discounter Offline'
           WHEN discount_ratio = 0 THEN 'Full Price Shopper Offline' END END AS discount_offline,
    CASE WHEN channel_band IN ('Always Online', 'Mostly Online') THEN
      CASE WHEN discount_ratio > 100 THEN 'Bargain Hunter Online'
           WHEN discount_ratio > 0 THEN 'Occasional Discounter Online'
           WHEN discount_ratio = 0 THEN 'Full Price Shopper Online' END END AS discount_online
  FROM labelled2
)
"""

SPEND_BAND_SQL = _with(_LABEL_CTES + """
SELECT customer_id, monetary::DOUBLE / frequency AS value_per_visit, spend_band FROM labelled3
""")

FREQUENCY_BAND_SQL = _with(_LABEL_CTES + "SELECT customer_id, frequency, frequency_band FROM labelled3")
RANGE_BAND_SQL = _with(_LABEL_CTES + "SELECT customer_id, product_range, range_band FROM labelled3")
RECENCY_BAND_SQL = _with(_LABEL_CTES + "SELECT customer_id, recency, recency_band FROM labelled3")
ONLINE_SHARE_SQL = _with(_LABEL_CTES + "SELECT customer_id, online_share FROM labelled3")
CHANNEL_BAND_SQL = _with(_LABEL_CTES + "SELECT customer_id, online_share, channel_band FROM labelled3")
CALENDAR_AFFINITY_SQL = _with(_LABEL_CTES + "SELECT customer_id, calendar_affinity FROM labelled3")
SPEND_GROWTH_SQL = _with(_LABEL_CTES + "SELECT customer_id, growth_pct FROM labelled3")
GROWTH_BAND_SQL = _with(_LABEL_CTES + "SELECT customer_id, growth_pct, growth_band FROM labelled3")
DISCOUNT_HABITS_SQL = _with(_LABEL_CTES + "SELECT customer_id, discount_offline, discount_online FROM labelled3")
TRAIT_SEGMENT_SQL = _with(_LABEL_CTES + "SELECT customer_id, trait_segment FROM labelled3")
INCOME_BAND_SQL = _with(_LABEL_CTES + "SELECT customer_id, income, income_band FROM labelled3")
AGE_BAND_SQL = _with(_LABEL_CTES + "SELECT customer_id, age_band FROM labelled3")

CUSTOMER_VALUE_METRICS_SQL = _with("""
, totals AS (SELECT count(*) AS n, sum(frequency)::DOUBLE / count(*) AS rate FROM rfm)
SELECT customer_id,
  monetary::DOUBLE / frequency AS value_per_visit,
  CASE WHEN discount = 0 THEN 'Infinity'::DOUBLE ELSE 100 * monetary::DOUBLE / discount::DOUBLE END AS discount_ratio,
  monetary::DOUBLE / frequency / n AS purchase_value,
  monetary::DOUBLE / frequency / n * rate AS customer_value,
  monetary::DOUBLE / frequency / n * rate * (SELECT span FROM bounds) / 2 AS lifetime_value
FROM rfm, totals
""")

CUSTOMER_PROFILES_SQL = _with(_LABEL_CTES + """
SELECT customer_id, recency, frequency, monetary, product_range, CAST(r_score AS INTEGER) AS r_score,
  CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score, rfm_code, rfm_total,
  micro_segment, growth_pct, spend_band, frequency_band, range_band, recency_band, channel_band,
  calendar_affinity, growth_band, discount_offline, discount_online, trait_segment, income, age_band
FROM labelled3
""")

CUSTOMER_DEMOGRAPHICS_SQL = """
SELECT customer_id, income_group,
  TRY_CAST(nullif(regexp_extract(income_group, '[0-9]+', 0), '') AS INTEGER) AS income,
  CASE WHEN coalesce(TRY_CAST(nullif(regexp_extract(income_group, '[0-9]+', 0), '') AS INTEGER), 0) = 0 THEN ''
       WHEN TRY_CAST(nullif(regexp_extract(income_group, '[0-9]+', 0), '') AS INTEGER) < 50 THEN '<$50K'
       WHEN TRY_CAST(nullif(regexp_extract(income_group, '[0-9]+', 0), '') AS INTEGER) <= 100 THEN '$50k-$100K'
       WHEN TRY_CAST(nullif(regexp_extract(income_group, '[0-9]+', 0), '') AS INTEGER) <= 150 THEN '$100k-$150K'
       ELSE '>150K' END AS income_band,
  age_group,
  CASE WHEN age_group = '55-64' THEN '55-65' WHEN age_group IN ('<35', '35-54', '55-65', '65+') THEN age_group END AS age_band
FROM (SELECT DISTINCT customer_id, income_group, age_group FROM cohort_profile)
"""

SEGMENT_ORDER_SQL = """
SELECT traits_segment,
  CAST(CASE traits_segment WHEN 'Enthusiasts' THEN 1 WHEN 'Thrifty' THEN 3 WHEN 'Core' THEN 4 ELSE 2 END AS INTEGER) AS segment_order
FROM (SELECT DISTINCT traits_segment FROM segment_traits)
"""
