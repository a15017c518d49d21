"""Quality rules over the uncleaned feed, evaluated per file.

A rule flags rows of a file. It applies to a file only when the file's header
holds every column the rule needs, so a column absent from a file is never
confused with a column whose values are NULL. Rules run on the uncleaned
rows: a repeated row is flagged once per occurrence.

All ten rules are evaluated in one projection over the rows (a single scan):
each rule yields its label when it fires, and the labels are exploded into
one finding per (rule, row). Only "Inconsistent Customer IDs" needs context
beyond the row; it is computed with one partially aggregated shuffle keyed on
(file, customer name) and joined back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.parse import header_columns, matches_zip, parse_date, parse_number
from feedmart.schema import FEED_COLS, REQUIRED_HEADER

HEADER_COL = "__header"
CONFLICT_COL = "__name_conflict"

MISSING_COLUMNS = "Missing Columns"


@dataclass(frozen=True)
class Rule:
    name: str
    label: str
    needs: tuple[str, ...]
    predicate: Callable[[], Column]
    description: str
    suggestion: str

    def applies(self) -> Column:
        """TRUE when the row's file header carries every column the rule needs."""
        cond = F.lit(True)
        for h in self.needs:
            cond = cond & F.array_contains(F.col(HEADER_COL), h)
        return cond

    def fires(self) -> Column:
        """TRUE when the rule applies to the row's file and flags the row (NULL never flags)."""
        return self.applies() & F.coalesce(self.predicate(), F.lit(False))


FIX = "Fix programmatically"

# The nine row-level rules in report order. Labels are the names reports use.
ROW_RULES: list[Rule] = [
    Rule("invalid_order_dates", "Invalid Data Formats", ("Order Date",),
         lambda: parse_date("order_date").isNull(),
         "Order Date is missing or is not a valid yyyy-MM-dd or M/d/yyyy calendar date",
         FIX + ": re-derive or re-request the order date, or drop the row"),
    Rule("zero_sales_and_quantity", "Zero Sales and Quantity", ("Sales", "Quantity"),
         lambda: (parse_number("sales") == 0) & (parse_number("quantity") == 0),
         "Sales and Quantity are both zero",
         FIX + ": remove lines that record no sale"),
    Rule("negative_sales", "Negative Sales Values", ("Sales", "Quantity"),
         lambda: parse_number("sales") < 0,
         "Sales is negative",
         FIX + ": correct the sign or treat the line as a return"),
    Rule("discount_out_of_range", "Unrealistic Discount Values", ("Discount",),
         lambda: (parse_number("discount") < 0) | (parse_number("discount") > 1),
         "Discount lies outside the range 0 to 1",
         FIX + ": clamp or correct discounts to the range 0 to 1"),
    Rule("invalid_postal_codes", "Invalid Postal Codes", ("Postal Code",),
         lambda: ~F.coalesce(matches_zip("postal_code"), F.lit(False)),
         "Postal Code is missing or is not a five-digit ZIP or ZIP+4 code",
         FIX + ": restore lost leading zeros and look up codes from city and state"),
    Rule("inconsistent_country_names", "Inconsistent Country Names", ("Country",),
         lambda: F.col("country").isNull() | (F.col("country") != F.lit("United States")),
         "Country is missing or is not spelled exactly 'United States'",
         FIX + ": map country spellings to 'United States'"),
    Rule("ship_before_order", "Mismatched Order and Ship Dates", ("Order Date", "Ship Date"),
         lambda: parse_date("ship_date") < parse_date("order_date"),
         "Ship Date falls before Order Date",
         "Investigate: confirm the true order and ship dates with the source system"),
    Rule("inconsistent_customer_ids", "Inconsistent Customer IDs", ("Customer ID", "Customer Name"),
         lambda: F.col(CONFLICT_COL),
         "The Customer Name carries more than one Customer ID within the file",
         FIX + ": map each customer name to one customer ID"),
    Rule("negative_profit", "Negative Profit Values", ("Profit",),
         lambda: parse_number("profit") < 0,
         "Profit is negative",
         "Ask the business: confirm whether loss-making lines are expected"),
]

RULES_BY_NAME: dict[str, Rule] = {r.name: r for r in ROW_RULES}

MISSING_DESCRIPTION = "The file header lacks required columns"
MISSING_SUGGESTION = "Ask a subject expert: agree the file layout with the data provider"

# Report order of all ten labels.
ALL_LABELS = [MISSING_COLUMNS] + [r.label for r in ROW_RULES]


def file_headers(feed_files: DataFrame, folder: str = "archive") -> DataFrame:
    """(file_name, columns) for the delimited files of one folder of the listing.

    The header columns come from the listed first line, with carriage returns
    and blanks removed at both ends, split on every '|'. A file listed twice
    keeps one header, so joins on file_name never multiply rows.
    """
    return (feed_files
            .filter((F.col("folder") == folder) & F.col("header_line").isNotNull()
                    & ~F.coalesce(F.col("is_dir"), F.lit(False)))
            .groupBy("file_name")
            .agg(F.min("header_line").alias("header_line"))
            .select("file_name", header_columns("header_line").alias("columns")))


def with_header(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Attaches each row's file header as `__header` (empty when the file is not listed)."""
    h = headers.select("file_name", F.col("columns").alias(HEADER_COL))
    return (rows.join(h, "file_name", "left")
            .withColumn(HEADER_COL, F.coalesce(F.col(HEADER_COL), F.array().cast("array<string>"))))


def name_conflicts(rows: DataFrame, scope: str = "file") -> DataFrame:
    """Customer names carrying two or more distinct non-NULL customer IDs.

    With scope 'file' the test is made per (file_name, customer_name); with
    'all' across files. Distinct (name, ID) pairs are formed first and then
    counted, two hash aggregations that both combine before the shuffle, so a
    name holding a large share of rows costs one row per ID and map task.
    """
    keys = ["file_name", "customer_name"] if scope == "file" else ["customer_name"]
    return (rows.filter(F.col("customer_name").isNotNull() & F.col("customer_id").isNotNull())
            .select(*keys, "customer_id").distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("__ids"))
            .filter(F.col("__ids") > 1)
            .select(*keys, F.lit(True).alias(CONFLICT_COL)))


def with_rule_context(rows: DataFrame, headers: DataFrame, scope: str = "file", feed: DataFrame | None = None) -> DataFrame:
    """Rows with their header and the customer-name conflict flag, ready for the rules.

    If `rows` are only a part of the feed, `feed` holds all rows, among which conflicts are found.
    """
    r = with_header(rows, headers)
    conflicts = name_conflicts(r if feed is None else feed, scope)
    keys = ["file_name", "customer_name"] if scope == "file" else ["customer_name"]
    return (r.join(conflicts, keys, "left")
            .withColumn(CONFLICT_COL, F.coalesce(F.col(CONFLICT_COL), F.lit(False))))


def flag_rule(ctx: DataFrame, rule: Rule) -> DataFrame:
    """Rows (with context) that `rule` flags."""
    return ctx.filter(rule.fires())


def missing_required_columns(rows: DataFrame, headers: DataFrame,
                             required: list[str] | None = None) -> DataFrame:
    """Files whose header lacks required columns: (file_name, missing_columns, row_count).

    Missing columns are listed in required order. row_count counts the file's
    rows, repeats included. Files with rows but no listed header are skipped.
    """
    req = F.array(*[F.lit(c) for c in (required or REQUIRED_HEADER)])
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.join(headers, "file_name", "inner")
            .select("file_name", F.array_except(req, F.col("columns")).alias("missing_columns"),
                    "row_count")
            .filter(F.size("missing_columns") > 0))


def row_findings(ctx: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per (row, rule that flags it), carrying all the row's columns.

    The rules are one projection of plain flags, so they share one pass over
    the rows and Spark's compiled code parses each value once. Column pruning
    drops the carried columns when callers do not select them.
    """
    rules = rules or ROW_RULES
    cols = [c for c in ctx.columns if c not in (HEADER_COL, CONFLICT_COL)]
    flags = ctx.select(*cols, *[r.fires().alias(f"__{r.name}") for r in rules])
    labels = F.array(*[F.when(F.col(f"__{r.name}"), F.lit(r.label)) for r in rules])
    return (flags.select(F.explode(labels).alias("inconsistency_type"), *cols)
            .filter(F.col("inconsistency_type").isNotNull()))


def quality_findings(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """All findings: (inconsistency_type, file_name, row_pos).

    Row-level rules give one row per flagged row; Missing Columns gives one row
    per file with row_pos NULL.
    """
    ctx = with_rule_context(rows, headers)
    per_row = row_findings(ctx).select("inconsistency_type", "file_name", "row_pos")
    per_file = missing_required_columns(rows, headers).select(
        F.lit(MISSING_COLUMNS).alias("inconsistency_type"), "file_name",
        F.lit(None).cast("bigint").alias("row_pos"))
    return per_file.unionByName(per_row)


def feed_columns_present(df: DataFrame) -> DataFrame:
    """Adds any absent feed column as NULL text, so rules and cleaning always resolve."""
    missing = [c for c in FEED_COLS if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else df
