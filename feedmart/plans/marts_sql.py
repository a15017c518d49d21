"""Reference SQL (DuckDB dialect) for the cleaning and mart queries.

First appearance is spelled out with window functions over the whole table,
the simplest statement of the rule; the Spark jobs compute the same keys
without any single-partition window.
"""

from __future__ import annotations

from feedmart.plans.quality_sql import sql_date, sql_num, sql_zip

FEED = ("row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, "
        "country, city, state, postal_code, region, product_id, category, sub_category, product_name, "
        "sales, quantity, discount, profit")


def dedup_cte(source: str = "order_lines") -> str:
    return f"""dedup AS (
  SELECT *, count(*) OVER (PARTITION BY {FEED}) AS copies FROM {source}
  QUALIFY row_number() OVER (PARTITION BY {FEED} ORDER BY file_name, row_pos) = 1)"""


DEDUP_CTE = dedup_cte()

BASIC_CTE = f"""basic AS (
  SELECT file_name, row_pos, row_id, order_id, {sql_date('order_date')} AS order_date,
         {sql_date('ship_date')} AS ship_date, ship_mode, customer_id,
         coalesce(customer_name, 'Unknown') AS customer_name, segment, country, city, state,
         postal_code, region, product_id, category, sub_category, product_name,
         {sql_num('sales')} AS sales, {sql_num('quantity')} AS quantity,
         {sql_num('discount')} AS discount, {sql_num('profit')} AS profit
  FROM dedup
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_date IS NOT NULL AND sales IS NOT NULL)"""

STRICT_CTE = f"""strict AS (
  SELECT * FROM basic
  WHERE NOT coalesce(sales = 0 AND quantity = 0, false)
    AND NOT coalesce(ship_date < order_date, false)
    AND profit >= 0
    AND {sql_zip('postal_code')})"""

CLEAN_CTES = f"{DEDUP_CTE},\n{BASIC_CTE},\n{STRICT_CTE}"


def first_key(cols: list[str], name: str, nulls_zero: bool = True) -> str:
    """Distinct `cols` of strict numbered from 1 by first (file_name, row_pos)."""
    c = ", ".join(cols)
    where = ("WHERE " + " AND ".join(f"{x} IS NOT NULL" for x in cols)) if nulls_zero else ""
    return f"""(SELECT {c}, row_number() OVER (ORDER BY file_name, row_pos) AS {name} FROM (
    SELECT {c}, file_name, row_pos FROM strict {where}
    QUALIFY row_number() OVER (PARTITION BY {c} ORDER BY file_name, row_pos) = 1))"""


def _same(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def mart_ctes(source: str = "order_lines") -> str:
    return f"""{dedup_cte(source)},
{BASIC_CTE},
{STRICT_CTE},
seg_keys AS {first_key(['segment'], 'segment_id')},
sub_keys AS {first_key(['sub_category'], 'sub_category_id')},
geo_keys AS {first_key(['country', 'state', 'postal_code'], 'geography_id', nulls_zero=False)},
region_keys AS {first_key(['region'], 'region_id')},
cat_keys AS {first_key(['category'], 'category_id')},
dim_customer AS (
  SELECT d.customer_id, d.customer_name, d.segment, coalesce(k.segment_id, 0) AS segment_id
  FROM (SELECT DISTINCT customer_id, customer_name, segment FROM strict) d
  LEFT JOIN seg_keys k ON {_same('d', 'k', ['segment'])}),
dim_product AS (
  SELECT d.product_id, d.product_name, d.sub_category, d.category,
         coalesce(k.sub_category_id, 0) AS sub_category_id
  FROM (SELECT DISTINCT product_id, product_name, sub_category, category FROM strict) d
  LEFT JOIN sub_keys k ON {_same('d', 'k', ['sub_category'])}),
dim_geography AS (
  SELECT d.country, d.state, d.city, d.postal_code, d.region, g.geography_id,
         coalesce(r.region_id, 0) AS region_id
  FROM (SELECT DISTINCT country, state, city, postal_code, region FROM strict) d
  LEFT JOIN geo_keys g ON {_same('d', 'g', ['country', 'state', 'postal_code'])}
  LEFT JOIN region_keys r ON {_same('d', 'r', ['region'])}),
dim_time AS {first_key(['order_date', 'ship_date'], 'date_id', nulls_zero=False)},
dim_segment AS (SELECT DISTINCT segment_id, segment AS segment_name FROM dim_customer),
dim_product_category AS (
  SELECT d.sub_category_id, d.category, coalesce(k.category_id, 0) AS category_id,
         d.category AS category_name
  FROM (SELECT DISTINCT sub_category_id, category FROM dim_product) d
  LEFT JOIN cat_keys k ON {_same('d', 'k', ['category'])}),
dim_region AS (SELECT DISTINCT region AS region_name, region_id FROM dim_geography),
fact_base AS (
  SELECT s.file_name, s.row_pos, s.order_id, s.product_id, s.customer_id, s.order_date, s.ship_date,
         s.sales, s.quantity, s.discount, s.profit, s.postal_code, s.country, s.state, t.date_id
  FROM strict s LEFT JOIN dim_time t ON {_same('s', 't', ['order_date', 'ship_date'])}),
fact_sales AS (
  SELECT f.file_name, f.row_pos, f.order_id, f.product_id, f.customer_id, f.order_date, f.ship_date,
         f.sales, f.quantity, f.discount, f.profit, f.postal_code, f.date_id, g.geography_id
  FROM fact_base f LEFT JOIN dim_geography g ON f.postal_code = g.postal_code),
category_hierarchy AS (
  SELECT p.sub_category_id, p.sub_category AS sub_category_name, c.category_id
  FROM (SELECT DISTINCT sub_category_id, sub_category, category FROM dim_product) p
  LEFT JOIN dim_product_category c
    ON p.sub_category_id = c.sub_category_id AND p.category IS NOT DISTINCT FROM c.category)"""


MART_CTES = mart_ctes()

DEDUPE_FEED_ROWS_SQL = f"WITH {DEDUP_CTE}\nSELECT file_name, row_pos, {FEED}, copies FROM dedup"
CLEAN_BASIC_SQL = f"WITH {DEDUP_CTE},\n{BASIC_CTE}\nSELECT * FROM basic"
CLEAN_STRICT_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM strict"

CLEANING_DROP_REASONS_SQL = f"""
WITH {DEDUP_CTE},
survivors AS (
  SELECT o.file_name, o.row_pos,
         (o.order_id IS NULL OR o.product_id IS NULL OR o.customer_id IS NULL
          OR o.order_date IS NULL OR o.sales IS NULL) AS miss,
         {sql_date('o.order_date')} AS od, {sql_date('o.ship_date')} AS sd,
         {sql_num('o.sales')} AS s, {sql_num('o.quantity')} AS q, {sql_num('o.profit')} AS p,
         o.postal_code
  FROM order_lines o SEMI JOIN dedup d ON o.file_name = d.file_name AND o.row_pos = d.row_pos)
SELECT o.file_name, o.row_pos, 'duplicate' AS reason
FROM order_lines o ANTI JOIN dedup d ON o.file_name = d.file_name AND o.row_pos = d.row_pos
UNION ALL
SELECT file_name, row_pos, reason FROM (
  SELECT file_name, row_pos, CASE
    WHEN miss THEN 'missing_essential'
    WHEN coalesce(s = 0 AND q = 0, false) THEN 'zero_sales_quantity'
    WHEN coalesce(sd < od, false) THEN 'ship_before_order'
    WHEN NOT coalesce(p >= 0, false) THEN 'bad_profit'
    WHEN NOT {sql_zip('postal_code')} THEN 'invalid_postal_code' END AS reason
  FROM survivors) WHERE reason IS NOT NULL
"""


def _mart(name: str, cols: str = "*") -> str:
    return f"WITH {MART_CTES}\nSELECT {cols} FROM {name}"


DIM_CUSTOMER_SQL = _mart("dim_customer")
DIM_PRODUCT_SQL = _mart("dim_product")
DIM_GEOGRAPHY_SQL = _mart("dim_geography")
DIM_TIME_SQL = _mart("dim_time")
DIM_SEGMENT_SQL = _mart("dim_segment")
DIM_PRODUCT_CATEGORY_SQL = _mart("dim_product_category")
DIM_REGION_SQL = _mart("dim_region")
FACT_SALES_SQL = _mart("fact_sales")
CATEGORY_HIERARCHY_SQL = _mart("category_hierarchy")

FACT_SALES_NATURAL_JOIN_SQL = f"""
WITH {MART_CTES}
SELECT f.file_name, f.row_pos, f.order_id, f.product_id, f.customer_id, f.order_date, f.ship_date,
       f.sales, f.quantity, f.discount, f.profit, f.postal_code, f.date_id, g.geography_id
FROM fact_base f
LEFT JOIN (SELECT DISTINCT country, state, postal_code, geography_id FROM dim_geography) g
  ON {_same('f', 'g', ['country', 'state', 'postal_code'])}
"""

_STATS = [("Customer_Dimension", "dim_customer", "customer_id"),
          ("Product_Dimension", "dim_product", "product_id"),
          ("Geography_Dimension", "dim_geography", "geography_id"),
          ("Time_Dimension", "dim_time", "date_id"),
          ("Segment_Dimension", "dim_segment", "segment_id"),
          ("Product_Category_Dimension", "dim_product_category", "category_id"),
          ("Region_Dimension", "dim_region", "region_id"),
          ("Sales_Fact", "fact_sales", "order_id")]

def mart_stats_sql(ctes: str) -> str:
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS distinct_key_count, "
    + ("(SELECT count(*) FROM (SELECT DISTINCT date_id FROM fact_sales))" if t == "fact_sales"
       else "CAST(NULL AS BIGINT)") + " AS distinct_date_id_count"
    for name, t, k in _STATS)


MART_STATS_SQL = mart_stats_sql(MART_CTES)

SUB_CATEGORY_CONFLICTS_SQL = f"""
WITH {CLEAN_CTES}
SELECT c.sub_category, c.categories, coalesce(p.product_count, 0) AS product_count FROM (
  SELECT sub_category, list_sort(list(DISTINCT category)) AS categories
  FROM strict WHERE sub_category IS NOT NULL AND category IS NOT NULL
  GROUP BY sub_category HAVING count(DISTINCT category) > 1) c
LEFT JOIN (
  SELECT sub_category, count(DISTINCT product_id) AS product_count
  FROM strict WHERE sub_category IS NOT NULL AND category IS NOT NULL
  GROUP BY sub_category) p ON c.sub_category = p.sub_category
"""

FACT_FANOUT_ORDERS_SQL = f"""
WITH {MART_CTES},
b AS (SELECT order_id, count(*) AS lines, sum(sales) AS sales_before FROM strict GROUP BY order_id),
a AS (SELECT order_id, count(*) AS fact_rows, sum(sales) AS sales_after FROM fact_sales GROUP BY order_id)
SELECT b.order_id, b.lines, a.fact_rows, b.sales_before, a.sales_after
FROM b JOIN a ON b.order_id IS NOT DISTINCT FROM a.order_id
WHERE a.fact_rows > b.lines
"""

_KEYS = [("Customers", "dim_customer", "customer_id"), ("Products", "dim_product", "product_id"),
         ("ProductSubCategories", "category_hierarchy", "sub_category_id"),
         ("ProductCategories", "dim_product_category", "category_id"),
         ("Geographies", "dim_geography", "geography_id"), ("Regions", "dim_region", "region_id"),
         ("Segments", "dim_segment", "segment_id"), ("Time", "dim_time", "date_id"),
         ("Sales", "fact_sales", "order_id")]

MART_KEY_AUDIT_SQL = f"WITH {MART_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{tn}' AS table_name, CAST(k AS VARCHAR) AS key_value, "
    f"CASE WHEN k IS NULL THEN 'null' ELSE 'repeated' END AS problem, n AS row_count "
    f"FROM (SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY {k}) WHERE k IS NULL OR n > 1"
    for tn, t, k in _KEYS)

_REFS = [("fact_sales", "fact_sales", "customer_id", "dim_customer", "customer_id"),
         ("fact_sales", "fact_sales", "product_id", "dim_product", "product_id"),
         ("fact_sales", "fact_sales", "date_id", "dim_time", "date_id"),
         ("fact_sales", "fact_sales", "geography_id", "dim_geography", "geography_id"),
         ("dim_customer", "dim_customer", "segment_id", "dim_segment", "segment_id"),
         ("category_hierarchy", "category_hierarchy", "category_id", "dim_product_category", "category_id"),
         ("dim_geography", "dim_geography", "region_id", "dim_region", "region_id")]

MART_FOREIGN_KEY_AUDIT_SQL = f"WITH {MART_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{cn}' AS child_table, '{col}' AS child_column, CAST(c.{col} AS VARCHAR) AS value, "
    f"count(*) AS orphan_rows FROM {ct} c WHERE c.{col} IS NOT NULL "
    f"AND c.{col} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY c.{col}"
    for cn, ct, col, pt, pc in _REFS)
