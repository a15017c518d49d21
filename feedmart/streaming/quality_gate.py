"""A gate for delivered files: rows that break no quality rule pass, the others are held for review.

The stream takes each file of a landing folder once. Every micro-batch holds
whole files, which are read with the typed reader and checked by the row rules
against their own header. Its passed rows, held rows and file report go to
folders named by the batch, so a batch that is run again after a restart
replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.operators.rules import ROW_RULES, with_rule_context
from feedmart.schema import FEED_COLS
from feedmart.sources import delivered, landing
from feedmart.streaming.feed_stream import batch_output, read_batches, start_per_batch

ROWS = "file_name string, row_pos bigint, " + ", ".join(f"{c} string" for c in FEED_COLS) + ", broken_rules array<string>"
FILES = "file_name string, size_bytes bigint, columns array<string>, status string, reason string, data_rows bigint"


def checked_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The data rows of readable files with `broken_rules`, the labels of the rules each row breaks."""
    rows = with_rule_context(landing.read_feed_typed(lines.filter("line_no is not null")), files.select("file_name", "columns"))
    labels = F.array_compact(F.array(*[F.when(r.fires(), F.lit(r.label)) for r in ROW_RULES]))
    return rows.select("file_name", "row_pos", *FEED_COLS, labels.alias("broken_rules"))


def start_quality_gate(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Watches `folder` and writes the tables passed, held and files below `out_dir`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        files = delivered.folder_manifest(batch).persist()
        rows = checked_rows(batch, files).persist()
        for name, df in (("files", files), ("passed", rows.filter("size(broken_rules) = 0")), ("held", rows.filter("size(broken_rules) > 0"))):
            df.write.mode("overwrite").parquet(batch_output(f"{out_dir.rstrip('/')}/{name}", batch_id))
        for df in (rows, files, batch):
            df.unpersist()

    return start_per_batch(delivered.stream_folder(spark, folder, f"{checkpoint}/taken"), handle, checkpoint, available_now=available_now)


def gate_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """(file_name, row_pos, broken_rules, passed) of all rows so far."""
    passed, held = (read_batches(spark, f"{out_dir.rstrip('/')}/{name}", ROWS) for name in ("passed", "held"))
    return (passed.withColumn("passed", F.lit(True)).unionByName(held.withColumn("passed", F.lit(False)))
            .select("file_name", "row_pos", "broken_rules", "passed"))
