"""Warehouse queries and jobs: audits, segment totals, load, customer upsert, ingestion."""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators import cleansing, marts as m, warehouse as wh
from feedmart.operators.sequence import dense_ids
from feedmart.plans.jobs import LANDING, output_dir
from feedmart.session import materialize
from feedmart.sources import landing, tables
from feedmart.schema import FEED_COLS


def _wh(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tables.load(spark, data_dir, "wh_segments"), tables.load(spark, data_dir, "wh_customers"),
            tables.load(spark, data_dir, "wh_sales"))


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the warehouse tables."""
    return wh.primary_key_audit(*_wh(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse references that point to no parent row."""
    return wh.foreign_key_audit(*_wh(spark, data_dir))


def wh_sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse sales, quantity and profit per customer segment."""
    segments, customers, sales = _wh(spark, data_dir)
    return wh.sales_by_segment(sales, customers, segments)


def customer_dimension_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the feed's customers into the warehouse customer table and writes the result.

    Existing keys never change; new customers get keys above the current
    maximum. Returns the merged table as written.
    """
    segments, customers, _ = _wh(spark, data_dir)
    clean = cleansing.clean_strict(tables.order_lines(spark, data_dir), keep_ordinal=True)
    merged = wh.customer_upsert(clean, customers, segments)
    out = output_dir(spark, "wh_customers_merged", out_dir)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).drop("loaded_at")


def _marts(spark: SparkSession, data_dir: str) -> tuple[m.Marts, DataFrame]:
    """The marts of the archive and the partners' feed together, and the cleaned rows they are built from."""
    feed = tables.order_lines(spark, data_dir).unionByName(tables.load(spark, data_dir, "partner_lines"))
    clean = materialize(cleansing.clean_strict(feed, keep_ordinal=True))
    return m.build_marts(clean), clean


def warehouse_load_job(spark: SparkSession, data_dir: str, prefix: str = "retail_dwh") -> DataFrame:
    """Creates the warehouse, conforms the marts to the declared types and loads them.

    Returns loaded and rejected row counts per table; rejects are kept in
    `<prefix>_staging.load_rejects`.
    """
    return wh.load_warehouse(spark, *_marts(spark, data_dir), prefix, output_dir(spark, prefix))


def warehouse_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the warehouse load sets aside, one for each column that can't hold its value unchanged."""
    return wh.load_rejects(wh.conform_marts(*_marts(spark, data_dir))).drop("problem_no")


def warehouse_key_audit(spark: SparkSession, data_dir: str, prefix: str = "retail_dwh") -> DataFrame:
    """Loads the warehouse and checks its nine tables against their declared primary and foreign keys."""
    warehouse_load_job(spark, data_dir, prefix)
    return wh.warehouse_key_audit(wh.warehouse_tables(spark, prefix))


def due_files(feed_files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Landing files whose latest load attempt is missing or did not finish as 'done'."""
    candidates = (landing.file_manifest(feed_files).filter(F.col("folder") == LANDING)
                  .select("file_name").distinct())
    w = Window.partitionBy("file_name").orderBy(F.col("started_at").desc(), F.col("log_id").desc())
    latest = (load_log.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
              .select("file_name", "status"))
    return (candidates.join(latest, "file_name", "left")
            .filter(F.col("status").isNull() | (F.col("status") != "done")).select("file_name"))


def due_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the next incremental run loads: every data row of each due, readable landing file.

    This is the read side of `run_incremental_ingest`, computed from the
    listed load log alone; it has no side effects.
    """
    files = tables.feed_files(spark, data_dir)
    due = due_files(files, tables.load(spark, data_dir, "load_log"))
    lines = tables.feed_lines(spark, data_dir).join(due, "file_name", "left_semi")
    return landing.read_feed_typed(lines)


def incremental_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landing files that the listed load log leaves due into a new feed table; returns their rows."""
    return run_incremental_ingest(spark, data_dir, f"{output_dir(spark, 'landing_ingest')}/{uuid4().hex}")


def incremental_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load-log entries that one ingestion run writes: started, then done with its rows, or failed."""
    state = f"{output_dir(spark, 'landing_ingest')}/{uuid4().hex}"
    run_incremental_ingest(spark, data_dir, state)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{state}/load_log").select("log_id", "run_id", "file_name", "status", "rows_read")


LOG_SCHEMA = ("log_id bigint, run_id bigint, file_name string, started_at timestamp, "
              "finished_at timestamp, status string, rows_read bigint")


def run_incremental_ingest(spark: SparkSession, data_dir: str, state_dir: str,
                           stop_after_rows: bool = False) -> DataFrame:
    """Loads due landing files into the feed table under `state_dir`, logging each attempt.

    Steps: log 'started' for every due file; write their rows into the feed
    table, partitioned by file and overwriting only those partitions, so rows
    of an earlier attempt that stopped midway are replaced, never doubled;
    then log 'done' with the row count, or 'failed' for files the reader must
    skip. A rerun after a stop finds the file not 'done' and loads it again.
    `stop_after_rows` ends the run before the final log entries, as a crash
    would. Returns the rows this run loaded.
    """
    state = state_dir.rstrip("/")
    log_path, feed_path = f"{state}/load_log", f"{state}/feed"
    files = tables.feed_files(spark, data_dir)
    all_lines = tables.feed_lines(spark, data_dir)
    log = tables.load(spark, data_dir, "load_log").select(*[c.split()[0] for c in LOG_SCHEMA.split(", ")])
    try:
        log = log.unionByName(spark.read.schema(LOG_SCHEMA).parquet(log_path))
    except Exception as e:  # the state folder is new on the first run
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
    due = due_files(files, log).cache()
    run_id, last_log = log.agg(F.coalesce(F.max("run_id"), F.lit(0)), F.coalesce(F.max("log_id"), F.lit(0))).first()
    run_id += 1
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")

    def log_entries(df: DataFrame, status: str, start: int) -> DataFrame:
        return (dense_ids(df, ["file_name"], "log_id", start=start)
                .select("log_id", F.lit(run_id).cast("bigint").alias("run_id"), "file_name",
                        now.alias("started_at"),
                        (F.lit(None) if status == "started" else now).cast("timestamp").alias("finished_at"),
                        F.lit(status).alias("status"),
                        (F.col("rows_read") if "rows_read" in df.columns
                         else F.lit(None)).cast("bigint").alias("rows_read")))

    n_due = due.count()
    log_entries(due, "started", last_log + 1).write.mode("append").parquet(log_path)

    lines = all_lines.join(due, "file_name", "left_semi")
    rows = landing.read_feed_typed(lines)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(feed_path))
    # This run's files are those that its own log entries name; `due` may be computed again after they changed.
    own = (spark.read.schema(LOG_SCHEMA).parquet(log_path)
           .filter((F.col("run_id") == run_id) & (F.col("status") == "started")).select("file_name"))
    loaded = spark.read.schema(rows.schema).parquet(feed_path).join(own, "file_name", "left_semi")
    if stop_after_rows:
        due.unpersist()
        return loaded.select("file_name", "row_pos", *FEED_COLS)

    skipped = (landing.quarantined_files(files, all_lines, LANDING)
               .filter(F.col("reader") == landing.TYPED).select("file_name"))
    counts = loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_read"))
    done = (due.join(skipped, "file_name", "left_anti").join(counts, "file_name", "left")
            .withColumn("rows_read", F.coalesce(F.col("rows_read"), F.lit(0))))
    failed = due.join(skipped, "file_name", "left_semi")
    start = last_log + 1 + n_due
    n_done = done.count()
    log_entries(done, "done", start).unionByName(log_entries(failed, "failed", start + n_done)) \
        .write.mode("append").parquet(log_path)
    due.unpersist()
    return loaded.select("file_name", "row_pos", *FEED_COLS)
