"""Reference SQL (DuckDB dialect) stating what each quality query returns.

The tests run these statements with DuckDB over the same Parquet tables,
registered as views under their table names, and compare the results with
the Spark queries. They are specifications, written for clarity rather than
speed, and are not used by the Spark jobs.
"""

from __future__ import annotations

from feedmart.operators.rules import MISSING_DESCRIPTION, MISSING_SUGGESTION, ROW_RULES


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# The rule catalogue as a VALUES list: the texts are the library's own.
CATALOG_VALUES = ",\n  ".join(
    f"({_q(label)}, {_q(desc)}, {_q(sugg)})"
    for label, desc, sugg in [("Missing Columns", MISSING_DESCRIPTION, MISSING_SUGGESTION)]
    + [(r.label, r.description, r.suggestion) for r in ROW_RULES])


def sql_date(x: str) -> str:
    """Trimmed yyyy-MM-dd or M/d/yyyy text naming a real day, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime(trim({x}), '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match(trim({x}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime(trim({x}), '%m/%d/%Y')::DATE END)")


def sql_num(x: str) -> str:
    """Trimmed plain decimal text as DOUBLE, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END)")


def sql_zip(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[0-9]{{5}}(-[0-9]{{4}})?'), false)"


REQUIRED_LIST = ("['Order ID', 'Order Date', 'Ship Date', 'Customer ID', 'Customer Name', "
                 "'Sales', 'Quantity', 'Discount', 'Profit', 'Postal Code', 'Country']")

HEADERS_CTE = """headers AS (
  SELECT file_name,
         string_split(regexp_replace(min(header_line), '^[ \\r]+|[ \\r]+$', '', 'g'), '|') AS cols
  FROM feed_files
  WHERE folder = 'archive' AND header_line IS NOT NULL AND NOT coalesce(is_dir, false)
  GROUP BY file_name)"""

CONTEXT_CTES = HEADERS_CTE + """,
conflicts AS (
  SELECT file_name, customer_name FROM order_lines
  WHERE customer_name IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY file_name, customer_name HAVING count(DISTINCT customer_id) > 1),
ctx AS (
  SELECT o.*, coalesce(h.cols, []::VARCHAR[]) AS cols, c.file_name IS NOT NULL AS conflict
  FROM order_lines o
  LEFT JOIN headers h ON o.file_name = h.file_name
  LEFT JOIN conflicts c ON o.file_name = c.file_name AND o.customer_name = c.customer_name)"""


def _has(*names: str) -> str:
    return " AND ".join(f"list_contains(cols, '{n}')" for n in names)


# (label, condition over ctx) for the nine row-level rules, in report order.
RULE_CONDITIONS: list[tuple[str, str, str]] = [
    ("invalid_order_dates", "Invalid Data Formats",
     f"{_has('Order Date')} AND {sql_date('order_date')} IS NULL"),
    ("zero_sales_and_quantity", "Zero Sales and Quantity",
     f"{_has('Sales', 'Quantity')} AND {sql_num('sales')} = 0 AND {sql_num('quantity')} = 0"),
    ("negative_sales", "Negative Sales Values",
     f"{_has('Sales', 'Quantity')} AND {sql_num('sales')} < 0"),
    ("discount_out_of_range", "Unrealistic Discount Values",
     f"{_has('Discount')} AND ({sql_num('discount')} < 0 OR {sql_num('discount')} > 1)"),
    ("invalid_postal_codes", "Invalid Postal Codes",
     f"{_has('Postal Code')} AND NOT {sql_zip('postal_code')}"),
    ("inconsistent_country_names", "Inconsistent Country Names",
     f"{_has('Country')} AND (country IS NULL OR country <> 'United States')"),
    ("ship_before_order", "Mismatched Order and Ship Dates",
     f"{_has('Order Date', 'Ship Date')} AND {sql_date('ship_date')} < {sql_date('order_date')}"),
    ("inconsistent_customer_ids", "Inconsistent Customer IDs",
     f"{_has('Customer ID', 'Customer Name')} AND conflict"),
    ("negative_profit", "Negative Profit Values",
     f"{_has('Profit')} AND {sql_num('profit')} < 0"),
]

_COND = {name: cond for name, _, cond in RULE_CONDITIONS}

MISSING_REQUIRED_COLUMNS_SQL = f"""
WITH {HEADERS_CTE}
SELECT o.file_name,
       list_filter({REQUIRED_LIST}, lambda x: NOT list_contains(h.cols, x)) AS missing_columns,
       count(*) AS row_count
FROM order_lines o JOIN headers h ON o.file_name = h.file_name
GROUP BY o.file_name, h.cols
HAVING len(list_filter({REQUIRED_LIST}, lambda x: NOT list_contains(h.cols, x))) > 0
"""


def _rule_sql(name: str, select: str) -> str:
    return f"WITH {CONTEXT_CTES}\nSELECT {select} FROM ctx WHERE {_COND[name]}"


INVALID_ORDER_DATES_SQL = _rule_sql("invalid_order_dates", "file_name, row_pos, order_date")
ZERO_SALES_AND_QUANTITY_SQL = _rule_sql("zero_sales_and_quantity", "file_name, row_pos")
NEGATIVE_SALES_SQL = _rule_sql("negative_sales", f"file_name, row_pos, {sql_num('sales')} AS sales")
DISCOUNT_OUT_OF_RANGE_SQL = _rule_sql("discount_out_of_range",
                                      f"file_name, row_pos, {sql_num('discount')} AS discount")
INVALID_POSTAL_CODES_SQL = _rule_sql("invalid_postal_codes", "file_name, row_pos, postal_code")
INCONSISTENT_COUNTRY_NAMES_SQL = _rule_sql("inconsistent_country_names", "file_name, row_pos, country")
SHIP_BEFORE_ORDER_SQL = _rule_sql(
    "ship_before_order",
    f"file_name, row_pos, {sql_date('order_date')} AS order_date, {sql_date('ship_date')} AS ship_date")
INCONSISTENT_CUSTOMER_IDS_SQL = _rule_sql("inconsistent_customer_ids",
                                          "file_name, row_pos, customer_name, customer_id")
NEGATIVE_PROFIT_SQL = _rule_sql("negative_profit", f"file_name, row_pos, {sql_num('profit')} AS profit")

_ROW_FINDINGS = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS inconsistency_type, ctx.* FROM ctx WHERE {cond}"
    for _, label, cond in RULE_CONDITIONS)

_FINDINGS_CTES = f"""{CONTEXT_CTES},
row_findings AS ({_ROW_FINDINGS}),
missing AS ({MISSING_REQUIRED_COLUMNS_SQL})"""

QUALITY_FINDINGS_SQL = f"""
WITH {_FINDINGS_CTES}
SELECT 'Missing Columns' AS inconsistency_type, file_name, CAST(NULL AS BIGINT) AS row_pos FROM missing
UNION ALL
SELECT inconsistency_type, file_name, row_pos FROM row_findings
"""

RULE_SUMMARY_SQL = f"""
WITH {_FINDINGS_CTES},
catalog(inconsistency_type, description, suggestion) AS (VALUES
  {CATALOG_VALUES})
SELECT c.inconsistency_type, c.description, c.suggestion, n.row_count FROM (
  SELECT 'Missing Columns' AS inconsistency_type, sum(row_count)::BIGINT AS row_count FROM missing
  UNION ALL
  SELECT inconsistency_type, count(*) AS row_count FROM row_findings GROUP BY inconsistency_type) n
JOIN catalog c ON c.inconsistency_type = n.inconsistency_type
WHERE n.row_count > 0
"""

_FEED = ("row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, "
         "country, city, state, postal_code, region, product_id, category, sub_category, product_name, "
         "sales, quantity, discount, profit")

RULE_EXAMPLES_SQL = f"""
WITH {_FINDINGS_CTES},
firsts AS (
  SELECT o.* FROM order_lines o WHERE o.file_name IN (SELECT file_name FROM missing)
  QUALIFY row_number() OVER (PARTITION BY o.file_name ORDER BY o.row_pos) <= 2)
SELECT 'Missing Columns' AS inconsistency_type, file_name, row_pos, {_FEED} FROM firsts
UNION ALL
SELECT inconsistency_type, file_name, row_pos, {_FEED} FROM row_findings
QUALIFY row_number() OVER (PARTITION BY inconsistency_type, file_name ORDER BY row_pos) <= 2
"""

RULE_DETAIL_SQL = f"""
WITH {_FINDINGS_CTES},
catalog(inconsistency_type, description, suggestion) AS (VALUES
  {CATALOG_VALUES}),
firsts AS (
  SELECT o.file_name, o.row_pos FROM order_lines o WHERE o.file_name IN (SELECT file_name FROM missing)
  QUALIFY row_number() OVER (PARTITION BY o.file_name ORDER BY o.row_pos) <= 2)
SELECT 'Missing Columns' AS inconsistency_type, f.file_name, f.row_pos,
       {_q(MISSING_DESCRIPTION + ": ")} || array_to_string(m.missing_columns, ', ') AS description
FROM firsts f JOIN missing m ON f.file_name = m.file_name
UNION ALL
SELECT r.inconsistency_type, r.file_name, r.row_pos, c.description
FROM row_findings r JOIN catalog c ON c.inconsistency_type = r.inconsistency_type
"""

FILE_QUALITY_COUNTS_SQL = f"""
WITH {CONTEXT_CTES},
rules(name, label, needs) AS (VALUES
  ('invalid_order_dates', 'Invalid Data Formats', ['Order Date']),
  ('zero_sales_and_quantity', 'Zero Sales and Quantity', ['Sales', 'Quantity']),
  ('negative_sales', 'Negative Sales Values', ['Sales', 'Quantity']),
  ('discount_out_of_range', 'Unrealistic Discount Values', ['Discount']),
  ('invalid_postal_codes', 'Invalid Postal Codes', ['Postal Code']),
  ('inconsistent_country_names', 'Inconsistent Country Names', ['Country']),
  ('ship_before_order', 'Mismatched Order and Ship Dates', ['Order Date', 'Ship Date']),
  ('inconsistent_customer_ids', 'Inconsistent Customer IDs', ['Customer ID', 'Customer Name']),
  ('negative_profit', 'Negative Profit Values', ['Profit'])),
per_file AS (
  SELECT file_name, any_value(cols) AS cols, count(*) AS row_count,
         {", ".join(f"count(*) FILTER (WHERE {c}) AS n_{n}" for n, _, c in RULE_CONDITIONS)}
  FROM ctx GROUP BY file_name)
SELECT p.file_name, r.label AS inconsistency_type, p.row_count,
       CASE r.name {" ".join(f"WHEN '{n}' THEN p.n_{n}" for n, _, _ in RULE_CONDITIONS)} END AS flagged_count
FROM per_file p CROSS JOIN rules r
WHERE len(list_filter(r.needs, lambda x: NOT list_contains(p.cols, x))) = 0
"""

CUSTOMER_ID_CONFLICTS_SQL = f"""
WITH {HEADERS_CTE}
SELECT o.file_name, o.customer_name, count(DISTINCT o.customer_id) AS id_count,
       list_sort(list(DISTINCT o.customer_id)) AS customer_ids
FROM order_lines o JOIN headers h ON o.file_name = h.file_name
WHERE o.customer_name IS NOT NULL AND o.customer_id IS NOT NULL
  AND list_contains(h.cols, 'Customer ID') AND list_contains(h.cols, 'Customer Name')
GROUP BY o.file_name, o.customer_name
HAVING count(DISTINCT o.customer_id) > 1
"""

CUSTOMER_ID_CONFLICTS_ALL_FILES_SQL = """
SELECT customer_name, count(DISTINCT customer_id) AS id_count,
       count(DISTINCT file_name) AS file_count, count(*) AS row_count
FROM order_lines
WHERE customer_name IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_name
HAVING count(DISTINCT customer_id) > 1
"""
