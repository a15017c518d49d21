"""Reads a real landing folder into the listing and line tables the readers use.

`list_folder` lists the files of a folder (not recursing) with size and
modification time, using the `binaryFile` source without reading contents,
and adds each file's first line. `read_lines` reads the physical lines of
the files with the text source, keeping a trailing carriage return, and
numbers them per file.

Line numbers come from the scan: Spark splits a large file into several
byte ranges, and within a range `monotonically_increasing_id` follows the
line order; ordering by (range start, id) gives the file's line order, and
`number_rows` turns it into 0, 1, 2, ... without a single-task window.
Spark's file listing skips hidden files (names starting with '_' or '.'), and
an empty file yields no lines; `sources.delivered` lists and reads those too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.sequence import number_rows


def read_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """(file_name, line_no, line): every physical line, line 0 being the header."""
    raw = (spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").option("recursiveFileLookup", False)
           .text(path)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("__start"),
                   F.monotonically_increasing_id().alias("__id"),
                   F.col("value").alias("line")))
    numbered = number_rows(raw, ["__start", "__id"], bucket_on="__id", out="line_no",
                           partition_by=["file_name"], start=0)
    return numbered.select("file_name", "line_no", "line")


def list_folder(spark: SparkSession, path: str, folder: str, glob: str = "*.csv",
                lines: DataFrame | None = None) -> DataFrame:
    """Listing of `path` shaped like the feed_files table, with each file's first line."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
             .select(F.col("path").alias("__uri"), F.col("modificationTime").alias("modified_at"),
                     F.col("length").alias("size_bytes"))
             .withColumn("file_name", F.element_at(F.split(F.col("__uri"), "/"), -1)))
    lines = lines if lines is not None else read_lines(spark, path, glob)
    first = lines.filter(F.col("line_no") == 0).select("file_name", F.col("line").alias("header_line"))
    return (files.join(first, "file_name", "left")
            .select(F.concat(F.lit(folder + "/"), F.col("file_name")).alias("path"),
                    F.lit(folder).alias("folder"), "file_name", "size_bytes", "modified_at",
                    F.lit(False).alias("is_dir"), "header_line"))
