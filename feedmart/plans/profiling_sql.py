"""Reference SQL (DuckDB dialect) for the exact profiling and history queries."""

from __future__ import annotations

from feedmart.plans.marts_sql import BASIC_CTE, DEDUP_CTE, FEED, sql_date, sql_num

LINES = f"WITH {DEDUP_CTE},\n{BASIC_CTE}"

HEAVY_HITTER_CUSTOMERS_SQL = """
WITH n AS (SELECT count(*) AS n FROM order_lines)
SELECT customer_id, count(*)::DOUBLE AS est_lines, count(*)::DOUBLE / any_value(n.n) AS share
FROM order_lines, n WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 0.01 * any_value(n.n)
"""

_NORM = ", ".join(f"lower(trim({c}))" for c in FEED.split(", "))

NORMALIZED_DUPLICATE_GROUPS_SQL = f"""
WITH exact AS (
  SELECT {FEED}, count(*) AS copies, min({{'file_name': file_name, 'row_pos': row_pos}}) AS first FROM order_lines GROUP BY ALL)
SELECT min(first).file_name AS first_file, min(first).row_pos AS first_pos, sum(copies)::BIGINT AS rows,
       count(*) AS variants
FROM exact GROUP BY {_NORM} HAVING count(*) >= 2
"""

LATE_ARRIVAL_LINES_SQL = LINES + """,
arr AS (SELECT file_name, min(modified_at) AS modified_at FROM feed_files
        WHERE folder = 'archive' AND NOT coalesce(is_dir, false) GROUP BY file_name),
d AS (SELECT b.sales, a.modified_at, (a.modified_at::DATE - b.order_date) AS delay
      FROM basic b JOIN arr a ON a.file_name = b.file_name WHERE b.order_date IS NOT NULL)
SELECT date_trunc('month', modified_at)::DATE AS delivery_month, count(*) AS lines,
       count(*) FILTER (WHERE delay > 45) AS late_lines, max(delay)::INT AS max_delay_days,
       coalesce(sum(sales) FILTER (WHERE delay > 45), 0) AS late_sales
FROM d GROUP BY 1
"""

MONTHLY_SALES_RESTATEMENTS_SQL = f"""
WITH arr AS (SELECT file_name, date_trunc('month', min(modified_at))::DATE AS delivery_month FROM feed_files
             WHERE folder = 'archive' AND NOT coalesce(is_dir, false) GROUP BY file_name),
l AS (SELECT {FEED}, min(delivery_month) AS delivery_month FROM order_lines JOIN arr USING (file_name) GROUP BY ALL),
t AS (SELECT date_trunc('month', {sql_date('order_date')})::DATE AS order_month, delivery_month, {sql_num('sales')} AS sales
      FROM l WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL AND sales IS NOT NULL),
m AS (SELECT order_month, delivery_month, count(*) AS new_lines, coalesce(sum(sales), 0) AS new_sales
      FROM t WHERE order_month IS NOT NULL GROUP BY ALL)
SELECT *, sum(new_sales) OVER (PARTITION BY order_month ORDER BY delivery_month) AS sales_to_date FROM m
"""

FEED_FORMAT_PROFILE_SQL = f"""
WITH cells AS (SELECT file_name, unnest([{", ".join(f"'{c}'" for c in FEED.split(", "))}]) AS column_name, unnest([{FEED}]) AS value FROM order_lines)
SELECT column_name, regexp_replace(regexp_replace(value, '\\p{{L}}+', 'a', 'g'), '[0-9]', '9', 'g') AS format, count(*) AS row_count,
       count(DISTINCT value) AS value_count, count(DISTINCT file_name) AS file_count, min(value) AS example
FROM cells GROUP BY ALL
"""

CUSTOMER_SCD2_HISTORY_SQL = LINES + """,
l AS (SELECT customer_id, order_date, file_name, row_pos, customer_name, segment,
             lag(customer_name) OVER w AS pn, lag(segment) OVER w AS ps, row_number() OVER w AS rn
      FROM basic WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, file_name, row_pos)),
v AS (SELECT *, sum(CASE WHEN rn = 1 OR pn IS DISTINCT FROM customer_name OR ps IS DISTINCT FROM segment
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY order_date, file_name, row_pos ROWS UNBOUNDED PRECEDING)
                AS version
      FROM l),
g AS (SELECT customer_id, version::INT AS version, arg_min({'n': customer_name, 's': segment},
             (order_date, file_name, row_pos)) AS val, min(order_date) AS valid_from, count(*) AS lines
      FROM v GROUP BY customer_id, version)
SELECT customer_id, version, val.n AS customer_name, val.s AS segment, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current, lines
FROM g
"""
