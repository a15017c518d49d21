"""Reference SQL (DuckDB dialect) for the exact model query."""

from __future__ import annotations

from feedmart.plans.marts_sql import BASIC_CTE, DEDUP_CTE

PROFIT_MARGIN_MODEL_SQL = f"""
WITH {DEDUP_CTE},
{BASIC_CTE},
t AS (SELECT category, discount AS x, profit / sales AS y FROM basic
      WHERE sales > 0 AND profit IS NOT NULL AND discount BETWEEN 0 AND 1)
SELECT category, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM t GROUP BY category
"""
