"""Profiling, history and identity queries over the archived feed."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import cleansing, graph, history, profiling
from feedmart.operators.drift import DriftMonitor
from feedmart.operators.rules import feed_columns_present
from feedmart.plans.jobs import LANDING, output_dir
from feedmart.session import materialize
from feedmart.sources import landing, tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(cleansing.clean_basic(tables.order_lines(spark, data_dir)))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer IDs grouped into parties linked through shared customer names."""
    return graph.id_name_components(tables.order_lines(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per order month (HyperLogLog++, 0.5% standard error)."""
    return profiling.approx_distinct_customers_by_month(cleansing.clean_basic(tables.order_lines(spark, data_dir)))


def approx_sales_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per category, rank error below 0.01%."""
    return profiling.approx_sales_quantiles_by_category(cleansing.clean_basic(tables.order_lines(spark, data_dir)))


def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least one percent of all feed lines."""
    return profiling.heavy_hitter_customers(tables.order_lines(spark, data_dir))


def stratified_row_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Up to one hundred uniformly drawn rows per feed file, repeatable by seed."""
    return profiling.stratified_row_sample(feed_columns_present(tables.order_lines(spark, data_dir)), seed=seed)


def normalized_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat once case and surrounding blanks are ignored, beyond exact copies."""
    return profiling.normalized_duplicate_groups(feed_columns_present(tables.order_lines(spark, data_dir)))


def late_arrival_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late lines arrive after their order date, per delivery month."""
    return history.late_arrival_lines(cleansing.clean_basic(tables.order_lines(spark, data_dir)), history.arrivals(tables.feed_files(spark, data_dir)))


def monthly_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales of each order month as they stood after each later delivery."""
    return history.monthly_restatements(tables.order_lines(spark, data_dir), history.arrivals(tables.feed_files(spark, data_dir)))


def feed_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formats in which each feed column's values arrive, with their rows, values and files."""
    return profiling.format_profile(tables.order_lines(spark, data_dir))


def customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each customer's name and segment."""
    return history.customer_scd2_history(_lines(spark, data_dir))


HISTORY_SCHEMA = ("customer_id string, version int, customer_name string, segment string, "
                  "valid_from date, valid_to date, is_current boolean, merge int")


def merge_into_history(spark: SparkSession, history_dir: str, lines: DataFrame) -> DataFrame:
    """Merges cleaned feed lines into the history table in `history_dir`; returns the merged history.

    Each merge adds one partition with the versions it closed and all current
    ones. Current versions count only in the latest partition, so nothing
    stored is rewritten, and a merge that fails leaves the history as it was.
    """
    try:
        parts = spark.read.schema(HISTORY_SCHEMA).parquet(history_dir)
    except Exception as e:  # no history stored yet
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        parts = spark.createDataFrame([], HISTORY_SCHEMA)
    last = parts.agg(F.coalesce(F.max("merge"), F.lit(0))).first()[0]
    rows = history.merge_history(parts.filter(F.col("merge") == last), lines)
    rows.withColumn("merge", F.lit(last + 1)).write.mode("append").partitionBy("merge").parquet(history_dir)
    return (spark.read.schema(HISTORY_SCHEMA).parquet(history_dir)
            .filter(~F.col("is_current") | (F.col("merge") == last + 1)).drop("merge"))


def customer_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer history of the archive, stored anew, with the landing files merged into it."""
    out = f"{output_dir(spark, 'customer_history')}/{uuid4().hex}"
    merge_into_history(spark, out, cleansing.clean_basic(tables.order_lines(spark, data_dir)))
    landed = landing.landing_lines(tables.feed_files(spark, data_dir), tables.feed_lines(spark, data_dir), LANDING)
    return merge_into_history(spark, out, cleansing.clean_basic(landing.read_feed_typed(landed)))


def fact_sales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and partner sales lines with the customer's name and segment on the order date, beside today's segment."""
    own = tables.order_lines(spark, data_dir)
    lines = cleansing.clean_strict(landing.union_feeds([own, tables.load(spark, data_dir, "partner_lines")]))
    columns = ["file_name", "row_pos", "order_id", "customer_id", "order_date", "sales", "profit"]
    return history.with_valid_version(materialize(lines.select(columns)), materialize(history.customer_scd2_history(cleansing.clean_basic(own))))


def delivery_drift_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each archived file's measures compared with those of all earlier files, from summaries stored anew."""
    monitor = DriftMonitor(spark, out_dir or f"{output_dir(spark, 'delivery_drift')}/{uuid4().hex}")
    return monitor.observe(tables.order_lines(spark, data_dir), history.arrivals(tables.feed_files(spark, data_dir)))
