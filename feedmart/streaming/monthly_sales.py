"""Streaming monthly sales that close each month sixty days after it ends.

For a file f, W(f) is the largest order date seen in files that arrived
before it. A line with order date d is on time when W(f) is unknown or lies
before the first day of the month after d plus `close_days`; otherwise it is
late and counted separately rather than dropped. A month closes once W passes
that point; its totals are then final.

Spark's built-in watermark would drop late lines without counting them, so
the state is kept explicitly: each micro-batch writes a snapshot of the month
totals and W under its batch id, built from the snapshot of the batch before.
A replayed batch rewrites its own snapshot, so a restart gives the same
totals. The state is one row per month, small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.streaming.feed_stream import batch_output, start_per_batch

STATE_SCHEMA = "month date, lines bigint, sales double, late_lines bigint, w date"


def _previous_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    try:
        snaps = spark.read.parquet(state_dir)
    except Exception as e:  # no snapshot yet
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return None
    earlier = snaps.filter(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id")).first()[0]
    return None if last is None else earlier.filter(F.col("batch_id") == last).drop("batch_id")


def month_closes(month: F.Column, close_days: int) -> F.Column:
    return F.date_add(F.add_months(month, 1), close_days)


def start_monthly_sales(stream: DataFrame, out_dir: str, checkpoint: str, close_days: int = 60,
                        available_now: bool = True) -> StreamingQuery:
    """Stream of cleaned lines with `arrived_at`; writes month totals per batch under `out_dir`."""
    state_dir = f"{out_dir.rstrip('/')}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _previous_state(spark, state_dir, batch_id)
        w_prev = None if prev is None else prev.agg(F.max("w")).first()[0]
        per_file = batch.groupBy("file_name", "arrived_at").agg(F.max("order_date").alias("__fmax"))
        before = Window.orderBy(F.col("arrived_at").asc_nulls_last(), "file_name") \
            .rowsBetween(Window.unboundedPreceding, -1)
        w_file = per_file.select(
            "file_name", F.greatest(F.lit(w_prev).cast("date"), F.max("__fmax").over(before)).alias("__w"))
        lines = batch.filter(F.col("order_date").isNotNull()).join(w_file, "file_name")
        month = F.trunc("order_date", "month")
        on_time = F.col("__w").isNull() | (F.col("__w") < month_closes(month, close_days))
        counts = (lines.groupBy(month.alias("month"))
                  .agg(F.count_if(on_time).alias("lines"), F.sum(F.when(on_time, F.col("sales"))).alias("sales"),
                       F.count_if(~on_time).alias("late_lines")))
        w_new = batch.agg(F.max("order_date")).first()[0]
        w_all = max([x for x in (w_prev, w_new) if x is not None], default=None)
        merged = counts if prev is None else (
            prev.drop("w").unionByName(counts).groupBy("month")
            .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"),
                 F.sum("late_lines").alias("late_lines")))
        (merged.select("month", F.col("lines").cast("bigint"), F.col("sales").cast("double"),
                       F.col("late_lines").cast("bigint"), F.lit(w_all).cast("date").alias("w"))
         .write.mode("overwrite").parquet(batch_output(state_dir, batch_id)))

    return start_per_batch(stream, handle, checkpoint, available_now=available_now)


def monthly_sales_result(spark: SparkSession, out_dir: str, close_days: int = 60) -> DataFrame:
    """Latest month totals, with whether each month has closed."""
    state_dir = f"{out_dir.rstrip('/')}/state"
    snaps = spark.read.parquet(state_dir)
    last = snaps.agg(F.max("batch_id")).first()[0]
    cur = snaps.filter(F.col("batch_id") == last)
    return cur.select("month", "lines", "sales", "late_lines",
                      (F.col("w") >= month_closes(F.col("month"), close_days)).alias("closed"))
