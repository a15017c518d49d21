"""Reference SQL (DuckDB dialect) for the sales analytics queries."""

from __future__ import annotations

from feedmart.plans.marts_sql import BASIC_CTE, DEDUP_CTE

LINES = f"WITH {DEDUP_CTE},\n{BASIC_CTE}"

MONTHLY_SALES_BY_REGION_SQL = LINES + """
SELECT region, date_trunc('month', order_date)::DATE AS month, count(*) AS lines,
       count(DISTINCT order_id) AS orders, sum(sales) AS sales, sum(profit) AS profit, sum(quantity) AS quantity
FROM basic WHERE order_date IS NOT NULL GROUP BY ALL
"""

CATEGORY_SALES_ROLLUP_SQL = LINES + """
SELECT year(order_date)::INT AS year, 2 AS level, category, sub_category, count(*) AS lines,
       sum(sales) AS sales, sum(profit) AS profit
FROM basic WHERE order_date IS NOT NULL GROUP BY 1, 3, 4
UNION ALL
SELECT year(order_date)::INT, 1, category, NULL, count(*), sum(sales), sum(profit)
FROM basic WHERE order_date IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT year(order_date)::INT, 0, NULL, NULL, count(*), sum(sales), sum(profit)
FROM basic WHERE order_date IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_BY_SEGMENT_SQL = LINES + """
SELECT segment, customer_id, rank::INT AS rank, sales, lines FROM (
  SELECT segment, customer_id, sum(sales) AS sales, count(*) AS lines,
         row_number() OVER (PARTITION BY segment ORDER BY coalesce(sum(sales), 0) DESC, customer_id) AS rank
  FROM basic WHERE customer_id IS NOT NULL GROUP BY segment, customer_id)
WHERE rank <= 10
"""

ORDER_TOTALS_SQL = LINES + """
SELECT order_id, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       min(order_date) AS first_order_date, max(ship_date) AS last_ship_date, sum(sales) AS sales,
       sum(profit) AS profit, sum(quantity) AS quantity, max(discount) AS max_discount
FROM basic WHERE order_id IS NOT NULL GROUP BY order_id
"""

SHIP_LAG_BY_MODE_SQL = LINES + """
SELECT ship_mode, count(*) AS lines, avg(ship_date - order_date)::DOUBLE AS avg_lag_days,
       min(ship_date - order_date)::INT AS min_lag_days, max(ship_date - order_date)::INT AS max_lag_days,
       count(*) FILTER (WHERE ship_date < order_date) AS early_lines
FROM basic WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ship_mode
"""

DISCOUNT_BAND_PROFIT_SQL = LINES + """
SELECT band, count(*) AS lines, sum(sales) AS sales, sum(profit) AS profit,
       count(*) FILTER (WHERE profit < 0) AS loss_lines,
       CASE WHEN sum(sales) IS NULL OR sum(sales) = 0 THEN NULL ELSE sum(profit) / sum(sales) END AS margin
FROM (SELECT *, CASE WHEN discount IS NULL THEN 'missing'
                     WHEN discount < 0 OR discount > 1 THEN 'out_of_range'
                     WHEN discount = 0 THEN 'none' WHEN discount <= 0.2 THEN 'low'
                     WHEN discount <= 0.4 THEN 'mid' ELSE 'high' END AS band FROM basic)
GROUP BY band
"""

CUSTOMER_ORDER_HISTORY_SQL = LINES + """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(sales) AS sales,
       count(DISTINCT customer_name) AS names
FROM basic WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

MONTHLY_COHORT_RETENTION_SQL = LINES + """,
cm AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM basic
       WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
co AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY customer_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month)
SELECT co.cohort_month, ((year(cm.month) - year(co.cohort_month)) * 12
                         + month(cm.month) - month(co.cohort_month))::INT AS months_since,
       count(*) AS active_customers, any_value(sz.cohort_size) AS cohort_size
FROM cm JOIN co USING (customer_id) JOIN sz ON sz.cohort_month = co.cohort_month
GROUP BY 1, 2
"""

RUNNING_CUSTOMER_SALES_SQL = LINES + """
SELECT customer_id, month, sales,
       sum(sales) OVER (PARTITION BY customer_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS running_sales
FROM (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales), 0) AS sales
      FROM basic WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
"""

PRODUCT_PAIR_COUNTS_SQL = LINES + """,
op AS (SELECT DISTINCT order_id, product_id FROM basic WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

YOY_SUBCATEGORY_GROWTH_SQL = LINES + """,
per AS (SELECT sub_category, year(order_date)::INT AS year, coalesce(sum(sales), 0) AS sales
        FROM basic WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT c.sub_category, c.year, c.sales, p.sales AS prev_sales,
       CASE WHEN p.sales IS NULL OR p.sales = 0 THEN NULL ELSE (c.sales - p.sales) / p.sales END AS growth
FROM per c LEFT JOIN per p ON c.sub_category IS NOT DISTINCT FROM p.sub_category AND p.year = c.year - 1
"""

CUSTOMER_RFM_SCORES_SQL = LINES + """,
per AS (SELECT customer_id, max(order_date) AS last, count(DISTINCT order_id) AS frequency,
               coalesce(sum(sales), 0) AS monetary
        FROM basic WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(order_date) IS NOT NULL),
m AS (SELECT (SELECT max(order_date) FROM basic) AS latest, p.* FROM per p)
SELECT customer_id, (latest - last)::INT AS recency_days, frequency, monetary,
       (6 - ntile(5) OVER (ORDER BY latest - last, customer_id))::INT AS r_score,
       (6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id))::INT AS f_score,
       (6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id))::INT AS m_score
FROM m
"""
