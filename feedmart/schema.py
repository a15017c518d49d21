"""Column model of the retail sales feed.

Every feed file is pipe-delimited text with its own header. Internally the
library works with snake_case names; the display names below are the header
names a delivered file uses, and they are what header checks compare against.
"""

from __future__ import annotations

# The 21 feed columns in delivery order: (internal name, header name).
FEED_COLUMNS: list[tuple[str, str]] = [
    ("row_id", "Row ID"),
    ("order_id", "Order ID"),
    ("order_date", "Order Date"),
    ("ship_date", "Ship Date"),
    ("ship_mode", "Ship Mode"),
    ("customer_id", "Customer ID"),
    ("customer_name", "Customer Name"),
    ("segment", "Segment"),
    ("country", "Country"),
    ("city", "City"),
    ("state", "State"),
    ("postal_code", "Postal Code"),
    ("region", "Region"),
    ("product_id", "Product ID"),
    ("category", "Category"),
    ("sub_category", "Sub-Category"),
    ("product_name", "Product Name"),
    ("sales", "Sales"),
    ("quantity", "Quantity"),
    ("discount", "Discount"),
    ("profit", "Profit"),
]

FEED_COLS: list[str] = [c for c, _ in FEED_COLUMNS]
HEADER_NAME: dict[str, str] = dict(FEED_COLUMNS)

# Lineage columns added to every feed row: source file and zero-based position.
FILE_COL = "file_name"
POS_COL = "row_pos"
LINEAGE_COLS = [FILE_COL, POS_COL]

# Header names a file must carry, in the order they are reported when absent.
REQUIRED_HEADER = [
    "Order ID", "Order Date", "Ship Date", "Customer ID", "Customer Name",
    "Sales", "Quantity", "Discount", "Profit", "Postal Code", "Country",
]

# A row missing any of these (as text, before parsing) is dropped by cleaning.
ESSENTIAL_COLS = ["order_id", "product_id", "customer_id", "order_date", "sales"]

DATE_COLS = ["order_date", "ship_date"]
MEASURE_COLS = ["sales", "quantity", "discount", "profit"]

# Text that the typed reader turns into NULL (besides the empty field).
NULL_TOKENS = [
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Mart output names, in the order the statistics table lists them.
MART_NAMES = [
    "Customer_Dimension", "Product_Dimension", "Geography_Dimension", "Time_Dimension",
    "Segment_Dimension", "Product_Category_Dimension", "Region_Dimension", "Sales_Fact",
]


def feed_select_list() -> list[str]:
    """Lineage columns followed by the 21 feed columns."""
    return LINEAGE_COLS + FEED_COLS
