"""Quality profiling of the archived feed.

Each function takes a session and the folder holding the feed's tables and
returns a lazy DataFrame. The rows are `order_lines`; each file's header comes
from its entry in the `feed_files` listing (folder `archive`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.parse import parse_date, parse_number
from feedmart.operators import reports
from feedmart.operators.rules import (
    RULES_BY_NAME, file_headers, flag_rule, missing_required_columns as _missing,
    quality_findings as _findings, with_rule_context,
)
from feedmart.sources import tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.order_lines(spark, data_dir), file_headers(tables.feed_files(spark, data_dir))


def _flagged(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    rows, headers = _inputs(spark, data_dir)
    return flag_rule(with_rule_context(rows, headers), RULES_BY_NAME[rule])


def missing_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose header lacks required columns, with the absent ones and the file's row count."""
    rows, headers = _inputs(spark, data_dir)
    return _missing(rows, headers)


def invalid_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose Order Date is missing or not a real yyyy-MM-dd or M/d/yyyy date."""
    return _flagged(spark, data_dir, "invalid_order_dates").select("file_name", "row_pos", "order_date")


def zero_sales_and_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose Sales and Quantity both parse to zero."""
    return _flagged(spark, data_dir, "zero_sales_and_quantity").select("file_name", "row_pos")


def negative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a negative Sales value, with the parsed value."""
    return _flagged(spark, data_dir, "negative_sales").select(
        "file_name", "row_pos", parse_number("sales").alias("sales"))


def discount_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose Discount lies outside 0..1, with the parsed value."""
    return _flagged(spark, data_dir, "discount_out_of_range").select(
        "file_name", "row_pos", parse_number("discount").alias("discount"))


def invalid_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose Postal Code, as delivered, is not a ZIP or ZIP+4 code (NULL included)."""
    return _flagged(spark, data_dir, "invalid_postal_codes").select("file_name", "row_pos", "postal_code")


def inconsistent_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose Country is not exactly 'United States' (NULL included)."""
    return _flagged(spark, data_dir, "inconsistent_country_names").select("file_name", "row_pos", "country")


def ship_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose parsed Ship Date is strictly before the parsed Order Date."""
    return _flagged(spark, data_dir, "ship_before_order").select(
        "file_name", "row_pos", parse_date("order_date").alias("order_date"),
        parse_date("ship_date").alias("ship_date"))


def inconsistent_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of a file whose Customer Name carries two or more Customer IDs in that file."""
    return _flagged(spark, data_dir, "inconsistent_customer_ids").select(
        "file_name", "row_pos", "customer_name", "customer_id")


def negative_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a negative Profit value, to be referred to the business."""
    return _flagged(spark, data_dir, "negative_profit").select(
        "file_name", "row_pos", parse_number("profit").alias("profit"))


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten rules over every file: (inconsistency_type, file_name, row_pos)."""
    rows, headers = _inputs(spark, data_dir)
    return _findings(rows, headers)


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rule that fired, with description, suggestion and flagged-row count."""
    rows, headers = _inputs(spark, data_dir)
    return reports.rule_summary(rows, headers)


def rule_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to two example rows per (rule, file) with all feed columns."""
    rows, headers = _inputs(spark, data_dir)
    return reports.rule_examples(rows, headers)


def rule_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding by rule, file and position, with a description."""
    rows, headers = _inputs(spark, data_dir)
    return reports.rule_detail(rows, headers)


def file_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and flagged rows per (file, applicable rule)."""
    rows, headers = _inputs(spark, data_dir)
    return reports.file_quality_counts(rows, headers)


def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, customer names with several customer IDs, and the sorted IDs."""
    rows, headers = _inputs(spark, data_dir)
    return reports.customer_id_conflicts(rows, headers)


def customer_id_conflicts_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names with several customer IDs anywhere in the feed."""
    return reports.customer_id_conflicts_all_files(tables.order_lines(spark, data_dir))


def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings per rule, the headline number of the quality report."""
    return quality_findings(spark, data_dir).groupBy("inconsistency_type").agg(
        F.count(F.lit(1)).alias("findings"))
