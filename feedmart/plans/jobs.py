"""End-to-end jobs over a landing folder: the quality report and the data marts.

Both jobs read the landing files listed in the manifest (folder `incoming`),
skip files their reader cannot read, and publish their tables by writing them
in parallel, overwriting earlier output. The returned DataFrame is the job's
headline table.

Output goes to `out_dir` when given, else below the folder named by the
session setting `spark.feedmart.output.dir`, else below the SQL warehouse folder.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import cleansing, marts as m, profiling, repair, reports
from feedmart.operators.history import arrivals
from feedmart.operators.refresh import MartStore
from feedmart.operators.rules import file_headers
from feedmart.session import materialize
from feedmart.sources import folder, landing, sinks, tables

LANDING = "incoming"


class NoReadableFileError(RuntimeError):
    """Raised when a landing folder holds no file the reader can read."""


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    base = spark.conf.get("spark.feedmart.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}"


def _landing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    files = tables.feed_files(spark, data_dir)
    all_lines = tables.feed_lines(spark, data_dir)
    return files, all_lines, landing.landing_lines(files, all_lines, LANDING)


def _landing_headers(files: DataFrame) -> DataFrame:
    return (landing.file_manifest(files).filter(F.col("folder") == LANDING)
            .groupBy("file_name").agg(F.first("columns").alias("columns")))


def quality_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles each readable landing file against the ten rules and publishes the report.

    Writes Inconsistencies_Summary, Inconsistencies_Examples, Quality_Report,
    plus the manifest and the quarantined files, and returns the summary.
    """
    files, all_lines, _ = _landing(spark, data_dir)
    return quality_report(spark, files, all_lines, output_dir(spark, "quality_report", out_dir))


def quality_report_for_folder(spark: SparkSession, landing_path: str, out_dir: str) -> DataFrame:
    """The quality report over the delimited files of a real landing folder."""
    all_lines = folder.read_lines(spark, landing_path)
    files = folder.list_folder(spark, landing_path, LANDING, lines=all_lines)
    return quality_report(spark, files, all_lines, out_dir)


def quality_report(spark: SparkSession, files: DataFrame, all_lines: DataFrame, out: str) -> DataFrame:
    lines = landing.landing_lines(files, all_lines, LANDING)
    rows = materialize(landing.read_feed_typed(lines))
    headers = _landing_headers(files)
    quarantine = landing.quarantined_files(files, all_lines, LANDING).filter(F.col("reader") == landing.TYPED)
    sinks.write_tables([
        ("File_Manifest", landing.file_manifest(files).filter(F.col("folder") == LANDING)),
        ("Quarantined_Files", quarantine),
        ("Inconsistencies_Summary", reports.rule_summary(rows, headers)),
        ("Inconsistencies_Examples", reports.rule_examples(rows, headers)),
        ("Quality_Report", reports.rule_detail(rows, headers)),
    ], out)
    return spark.read.parquet(f"{out}/Inconsistencies_Summary")


def readable_files(files: DataFrame, all_lines: DataFrame, reader: str) -> DataFrame:
    candidates = landing.file_manifest(files).filter(F.col("folder") == LANDING).select("file_name").distinct()
    skipped = landing.quarantined_files(files, all_lines, LANDING).filter(F.col("reader") == reader)
    return candidates.join(skipped, "file_name", "left_anti")


def data_marts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads landing files literally, cleans strictly, writes the eight marts and statistics.

    Fails with `NoReadableFileError`, before writing anything, when no landing
    file is readable. Returns the mart statistics.
    """
    files, all_lines, _ = _landing(spark, data_dir)
    return data_marts(spark, files, all_lines, output_dir(spark, "data_marts", out_dir), data_dir)


def data_marts_for_folder(spark: SparkSession, landing_path: str, out_dir: str) -> DataFrame:
    """The data marts job over the delimited files of a real landing folder."""
    all_lines = folder.read_lines(spark, landing_path)
    files = folder.list_folder(spark, landing_path, LANDING, lines=all_lines)
    return data_marts(spark, files, all_lines, out_dir, landing_path)


def data_marts(spark: SparkSession, files: DataFrame, all_lines: DataFrame, out: str, source: str) -> DataFrame:
    lines = landing.landing_lines(files, all_lines, LANDING)
    if readable_files(files, all_lines, landing.RAW).limit(1).count() == 0:
        raise NoReadableFileError(f"no readable landing file under {source}")
    clean = materialize(cleansing.clean_strict(landing.read_feed_raw(lines), keep_ordinal=True))
    marts = m.build_marts(clean)
    sinks.write_marts([(name, df) for name, df, _ in marts.named()], out)
    stats = m.mart_stats(marts)
    sinks.write_csv(stats, f"{out}/Data_Marts_Rows")
    return stats


def refresh_marts(spark: SparkSession, store: MartStore, files: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Adds the landing files to stored marts; files that can't be read are listed beside them. Returns the new fact rows."""
    quarantine = landing.quarantined_files(files, all_lines, LANDING).filter(F.col("reader") == landing.RAW)
    sinks.write_tables([("Quarantined_Files", quarantine)], store.path)
    return store.refresh(landing.read_feed_raw(landing.landing_lines(files, all_lines, LANDING)))


def mart_incremental_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds the marts from the archive in a new folder, then adds the landing files; returns their fact rows."""
    store = MartStore(spark, out_dir or f"{output_dir(spark, 'stored_marts')}/{uuid4().hex}")
    store.refresh(tables.order_lines(spark, data_dir))
    return refresh_marts(spark, store, tables.feed_files(spark, data_dir), tables.feed_lines(spark, data_dir))


def delivery_recall_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds the marts from the archive in a new folder, then takes the quarter-end deliveries back out.

    Returns the sales lines that left and the copies from other files that took their place.
    """
    store = MartStore(spark, out_dir or f"{output_dir(spark, 'recalled_marts')}/{uuid4().hex}")
    feed = tables.order_lines(spark, data_dir)
    store.refresh(feed)
    recalled = arrivals(tables.feed_files(spark, data_dir)).filter(F.month("modified_at").isin(1, 4, 7, 10)).select("file_name")
    changed = store.settle(feed.join(recalled, "file_name", "left_anti"), recalled)
    return changed.select("file_name", "row_pos", "action", "order_id", "sales", "profit")


def mart_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports the marts of own and partner lines as CSV, reads them back and profiles each column.

    Fails if a mart read back differs from the mart as built.
    """
    out = out_dir or f"{output_dir(spark, 'exported_marts')}/{uuid4().hex}"
    feed = landing.union_feeds([tables.order_lines(spark, data_dir), tables.load(spark, data_dir, "partner_lines")])
    marts = m.build_marts(materialize(cleansing.clean_strict(feed, keep_ordinal=True)))
    profiles = []
    for name, built, _ in marts.named():
        built = built.drop("file_name", "row_pos")
        digest = profiling.digest_while(built, lambda rows: sinks.write_lossless_csv(rows, f"{out}/{name}", compression="gzip"))
        back = sinks.read_lossless_csv(spark, f"{out}/{name}", built.schema)
        if profiling.row_digest(back) != digest:
            raise RuntimeError(f"{name} read back from {out} differs from the mart as built")
        profiles.append(profiling.column_profile(back, name))
    return reduce(DataFrame.unionByName, profiles)


def feed_repair_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mends flagged values of the archived feed, writes the repaired feed and returns the log of changes.

    The log is written first and the feed repaired from it, so both always agree.
    """
    out = out_dir or f"{output_dir(spark, 'feed_repair')}/{uuid4().hex}"
    rows = tables.order_lines(spark, data_dir)
    sinks.write_tables([("Repair_Log", repair.repairs(rows, file_headers(tables.feed_files(spark, data_dir))))], out)
    log = spark.read.parquet(f"{out}/Repair_Log")
    sinks.write_tables([("Repaired_Feed", repair.repaired(rows, log))], out)
    return log
