"""Continuous ingestion of landing files, each readable file exactly once.

The stream carries the physical lines of arriving files (file_name, line_no,
line); a file's lines arrive together. Each micro-batch is read with the
typed reader, so headers, quoting and row numbering work per file as in batch.
Rows are written into the feed table partitioned by file, overwriting only
the batch's files: a micro-batch replayed after a restart rewrites the same
partitions, so no row is loaded twice and none is lost. Files the reader must
skip are reported under the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.schema import FEED_COLS
from feedmart.sources import landing
from feedmart.streaming.feed_stream import batch_output, start_per_batch

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def start_landing_ingest(stream: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = landing.read_feed_typed(batch)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(f"{out}/feed"))
        skipped = landing.long_row_files(batch, landing.TYPED).select(
            "file_name", F.lit(landing.TYPED).alias("reader"), F.lit("long_row").alias("reason"),
            "first_bad_line")
        skipped.write.mode("overwrite").parquet(batch_output(f"{out}/quarantined", batch_id))
        batch.unpersist()

    return start_per_batch(stream, handle, checkpoint, available_now=available_now)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "file_name string, row_pos bigint, " + ", ".join(f"{c} string" for c in FEED_COLS)
    try:
        return spark.read.parquet(f"{out_dir.rstrip('/')}/feed").select("file_name", "row_pos", *FEED_COLS)
    except Exception as e:  # nothing ingested yet
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)
