"""Reference SQL (DuckDB dialect) for the warehouse audits and segment totals."""

from __future__ import annotations

PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, k AS key_value, CASE WHEN k IS NULL THEN 'null' ELSE 'repeated' END AS problem, "
    f"n AS row_count FROM (SELECT CAST({k} AS BIGINT) AS k, count(*) AS n FROM {t} GROUP BY {k}) "
    f"WHERE k IS NULL OR n > 1"
    for t, k in [("wh_segments", "segment_id"), ("wh_customers", "customer_key"), ("wh_sales", "order_key")])

FOREIGN_KEY_AUDIT_SQL = """
SELECT 'wh_customers' AS child_table, 'segment_id' AS child_column, CAST(segment_id AS BIGINT) AS value,
       count(*) AS orphan_rows
FROM wh_customers
WHERE segment_id IS NOT NULL AND segment_id NOT IN (SELECT segment_id FROM wh_segments WHERE segment_id IS NOT NULL)
GROUP BY segment_id
UNION ALL
SELECT 'wh_sales', 'customer_key', customer_key, count(*)
FROM wh_sales
WHERE customer_key IS NOT NULL
  AND customer_key NOT IN (SELECT customer_key FROM wh_customers WHERE customer_key IS NOT NULL)
GROUP BY customer_key
"""

WH_SALES_BY_SEGMENT_SQL = """
WITH latest AS (
  SELECT customer_key, segment_id FROM wh_customers
  QUALIFY row_number() OVER (PARTITION BY customer_key
                             ORDER BY loaded_at DESC NULLS LAST, segment_id ASC NULLS LAST) = 1),
seg AS (SELECT segment_id, min(segment_name) AS segment_name FROM wh_segments GROUP BY segment_id)
SELECT g.segment_name, count(*) AS lines, count(DISTINCT s.customer_key) AS customers,
       CAST(sum(s.sales) AS DECIMAL(20,2)) AS sales, CAST(sum(s.quantity) AS BIGINT) AS quantity,
       CAST(sum(s.profit) AS DECIMAL(20,2)) AS profit
FROM wh_sales s
LEFT JOIN latest c ON s.customer_key = c.customer_key
LEFT JOIN seg g ON c.segment_id = g.segment_id
GROUP BY g.segment_name
"""
