"""Readers for the feed's tables stored as Parquet.

`load(spark, data_dir, name)` reads `<data_dir>/<name>.parquet`. Reading is
lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived feed: one row per data line, feed columns as delivered text."""
    return load(spark, data_dir, "order_lines")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory listing of the archive and landing folders."""
    return load(spark, data_dir, "feed_files")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw physical lines of the landing files: (file_name, line_no, line)."""
    return load(spark, data_dir, "feed_lines")
