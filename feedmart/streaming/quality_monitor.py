"""Continuous quality profiling of arriving feed files.

Each micro-batch holds whole files, so the batch rule engine runs on it
unchanged: rules per file, uncleaned rows, header guards. Per batch, findings
are counted per (delivery month, rule) and written under the batch id; the
running result is the sum over batches, and since every file is in exactly
one batch, file counts add up too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.operators.rules import (
    MISSING_COLUMNS, missing_required_columns, row_findings, with_rule_context,
)
from feedmart.streaming.feed_stream import batch_output, read_batches, start_per_batch

RESULT_SCHEMA = "delivery_month date, inconsistency_type string, flagged_rows bigint, files bigint"


def batch_counts(rows: DataFrame, headers: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Findings of whole files counted per (delivery month, rule): flagged rows and files."""
    per_row = (row_findings(with_rule_context(rows, headers))
               .groupBy("file_name", "inconsistency_type").agg(F.count(F.lit(1)).alias("n")))
    per_file = missing_required_columns(rows, headers).select(
        "file_name", F.lit(MISSING_COLUMNS).alias("inconsistency_type"), F.col("row_count").alias("n"))
    month = F.trunc(F.to_date("modified_at"), "month").alias("delivery_month")
    return (per_row.unionByName(per_file).join(arrivals, "file_name")
            .groupBy(month, "inconsistency_type")
            .agg(F.sum("n").cast("bigint").alias("flagged_rows"), F.count(F.lit(1)).alias("files")))


def start_quality_monitor(stream: DataFrame, headers: DataFrame, arrivals: DataFrame, out_dir: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch_counts(batch, headers, arrivals)
         .write.mode("overwrite").parquet(batch_output(out_dir, batch_id)))

    return start_per_batch(stream, handle, checkpoint, available_now=available_now)


def monitor_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts so far: one row per (delivery month, rule) with findings."""
    return (read_batches(spark, out_dir, RESULT_SCHEMA)
            .groupBy("delivery_month", "inconsistency_type")
            .agg(F.sum("flagged_rows").cast("bigint").alias("flagged_rows"),
                 F.sum("files").cast("bigint").alias("files")))
