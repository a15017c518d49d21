"""Sales analytics queries over the cleaned archived feed (`clean_basic` of `order_lines`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators import analytics as a, cleansing
from feedmart.session import materialize
from feedmart.sources import tables


def _lines(spark: SparkSession, data_dir: str, shared: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned lines. A query that reads them several times names the columns to compute once as `shared`."""
    lines = cleansing.clean_basic(tables.order_lines(spark, data_dir))
    return materialize(lines.select(*shared)) if shared else lines


def monthly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit, quantity, lines and orders per region and order month."""
    return a.monthly_sales_by_region(_lines(spark, data_dir))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales and profit by category and sub-category, with subtotals."""
    return a.category_sales_rollup(_lines(spark, data_dir))


def top_customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most sales in each segment."""
    return a.top_customers_by_segment(_lines(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with its dates, customers and totals."""
    return a.order_totals(_lines(spark, data_dir))


def ship_lag_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment per ship mode, with early shipments counted."""
    return a.ship_lag_by_mode(_lines(spark, data_dir))


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit and margin per discount band."""
    return a.discount_band_profit(_lines(spark, data_dir))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first and last order, orders, lines, sales and name count."""
    return a.customer_order_history(_lines(spark, data_dir))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per first-order-month cohort and months since."""
    return a.monthly_cohort_retention(_lines(spark, data_dir, ("customer_id", "order_date")))


def running_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per customer with a running total."""
    return a.running_customer_sales(_lines(spark, data_dir))


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    return a.product_pair_counts(_lines(spark, data_dir, ("order_id", "product_id")))


def yoy_subcategory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sub-category's yearly sales against the previous year."""
    return a.yoy_subcategory_growth(_lines(spark, data_dir, ("sub_category", "order_date", "sales")))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return a.customer_rfm_scores(_lines(spark, data_dir, ("customer_id", "order_id", "order_date", "sales")))
