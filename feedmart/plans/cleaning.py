"""Cleaning queries over the archived feed (`order_lines`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators import cleansing
from feedmart.operators.rules import feed_columns_present
from feedmart.sources import tables


def dedupe_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of identical feed rows: the first occurrence and its copy count."""
    return cleansing.dedupe_rows(feed_columns_present(tables.order_lines(spark, data_dir)))


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, essentials present, dates and measures typed."""
    return cleansing.clean_basic(tables.order_lines(spark, data_dir))


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """`clean_basic` plus the four mart filters."""
    return cleansing.clean_strict(tables.order_lines(spark, data_dir))


def cleaning_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first cleaning step that removes each dropped row."""
    return cleansing.cleaning_drop_reasons(tables.order_lines(spark, data_dir))
