"""Mart queries: the seven dimensions, the sales fact, statistics and audits.

All marts derive from the strictly cleaned archived feed. A dimension keeps
only its members from it; queries that read the cleaned rows more than once
store the columns they need (`session.materialize`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.parse import month_start
from feedmart.operators import cleansing, marts as m
from feedmart.plans.jobs import output_dir
from feedmart.session import materialize
from feedmart.sources import sinks, tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.clean_strict(tables.order_lines(spark, data_dir), keep_ordinal=True)


def _clean(spark: SparkSession, data_dir: str, cols: set[str]) -> DataFrame:
    """The cleaned rows' `cols`, stored for several readers."""
    return materialize(_lines(spark, data_dir).select("__ord", *sorted(cols)))


FACT_INPUT = {*m.FACT_COLS, *m.GEOGRAPHY_COLS}
MART_INPUT = {*FACT_INPUT, *m.CUSTOMER_COLS, *m.PRODUCT_COLS}


def _marts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, m.Marts]:
    clean = _clean(spark, data_dir, MART_INPUT)
    return clean, m.build_marts(clean)


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.members(_lines(spark, data_dir), m.PRODUCT_COLS)


def _fact(clean: DataFrame, on: str = "postal") -> DataFrame:
    return m.fact_sales(clean, m.dim_time(m.members(clean, m.TIME_COLS)), m.dim_geography(m.members(clean, m.GEOGRAPHY_COLS)), on)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ID, name and segment, with a segment key by first appearance."""
    return m.dim_customer(m.members(_lines(spark, data_dir), m.CUSTOMER_COLS))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product ID, name, sub-category and category, with a sub-category key."""
    return m.dim_product(_products(spark, data_dir))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct geographies keyed by (country, state, postal code), with a region key."""
    return m.dim_geography(m.members(_lines(spark, data_dir), m.GEOGRAPHY_COLS))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (order date, ship date) pairs keyed by first appearance."""
    return m.dim_time(m.members(_lines(spark, data_dir), m.TIME_COLS))


def dim_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment key and name, from the customer dimension."""
    return m.dim_segment(m.dim_customer(m.members(_lines(spark, data_dir), m.CUSTOMER_COLS)))


def dim_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (sub-category key, category), with a category key."""
    products = _products(spark, data_dir)
    return m.dim_product_category(products, m.dim_product(products))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region name and key, from the geography dimension."""
    return m.dim_region(m.dim_geography(m.members(_lines(spark, data_dir), m.GEOGRAPHY_COLS)))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-grain fact; geography joined on postal code alone, repeats kept."""
    return _fact(_clean(spark, data_dir, FACT_INPUT))


def fact_sales_natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-grain fact; geography joined on (country, state, postal code), no repeats."""
    return _fact(_clean(spark, data_dir, FACT_INPUT), on="natural")


def mart_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row and distinct-key counts for the eight marts, which are also written as CSV."""
    _, marts = _marts(spark, data_dir)
    stats = materialize(m.mart_stats(marts))
    sinks.write_csv(stats, f"{output_dir(spark, 'mart_stats', out_dir)}/Data_Marts_Rows")
    return stats


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-categories pointing to category keys, as the warehouse declares them."""
    products = _products(spark, data_dir)
    product = m.dim_product(products)
    return m.category_hierarchy(product, m.dim_product_category(products, product))


def sub_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-categories filed under more than one category."""
    return m.sub_category_conflicts(_products(spark, data_dir))


def fact_fanout_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose fact rows multiply through the postal-code join."""
    clean = _clean(spark, data_dir, FACT_INPUT)
    return m.fact_fanout_orders(clean, _fact(clean))


def mart_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated declared primary keys in the built marts."""
    clean, marts = _marts(spark, data_dir)
    return m.mart_key_audit(marts, m.category_hierarchy(marts.product, marts.product_category))


def mart_foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart references with no parent row (expected empty)."""
    clean, marts = _marts(spark, data_dir)
    return m.mart_foreign_key_audit(marts, m.category_hierarchy(marts.product, marts.product_category))


def sales_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales, profit and losses per order month as delivered, after each cleaning, and in the sales fact."""
    feed = tables.order_lines(spark, data_dir)
    basic = materialize(cleansing.clean_basic(feed, keep_ordinal=True).select("__ord", *sorted(FACT_INPUT)))
    clean = reduce(DataFrame.transform, cleansing.STRICT_STEPS, basic)
    stages = {"delivered": cleansing.coerce_types(feed), "basic": basic, "strict": clean,
              "fact": _fact(clean)}
    parts = [df.groupBy(month_start("order_date").alias("order_month"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                  F.count_if(F.col("profit") < 0).alias("loss_lines"))
             .select(F.lit(stage).alias("stage"), "order_month", "lines", "sales", "profit", "loss_lines")
             for stage, df in stages.items()]
    return reduce(DataFrame.unionByName, parts)
