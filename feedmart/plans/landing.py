"""Landing-folder queries: manifest, quarantine and the two readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.sources import landing, tables


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited files of each folder with header columns and status."""
    return landing.file_manifest(tables.feed_files(spark, data_dir))


def read_feed_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files read by their own headers, quotes honoured, NULL tokens as NULL."""
    return landing.read_feed_typed(tables.feed_lines(spark, data_dir))


def read_feed_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files read literally: stripped lines split on every pipe."""
    return landing.read_feed_raw(tables.feed_lines(spark, data_dir))


def quarantined_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files each reader must skip whole, with the reason and first bad line."""
    return landing.quarantined_files(tables.feed_files(spark, data_dir),
                                     tables.feed_lines(spark, data_dir))


def landing_reader_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, skipped blank lines and NULL tokens of each landing file, for each of the two readers."""
    return landing.reader_counts(tables.feed_files(spark, data_dir), tables.feed_lines(spark, data_dir))
