"""Spark session settings for feed jobs.

Jobs run on whatever session the caller provides. `build_session` gives the
settings the library is tuned for: adaptive execution (so joins against small
derived tables become broadcasts only when their measured size is small, and
skewed shuffle partitions are split), and no web UI.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "feedmart", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    Jobs that cut lineage or keep streaming state write below it, so it must be
    a folder every executor can reach (HDFS, S3, a shared mount).
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Sets `spark.checkpoint.dir` to `fallback` only when the session has none."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", fallback)
    return checkpoint_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Computes `df` once for the several branches of a plan that read it.

    With `spark.checkpoint.dir` set they are written as Parquet to a new folder
    in that shared one, which also cuts the lineage, so a task retried after an
    executor loss restarts from written data. Parquet is compressed and gives
    each branch only its columns. Without the setting the rows are persisted in
    memory and on local disk of the executors.
    """
    spark = df.sparkSession
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        path = f"{d.rstrip('/')}/rows-{uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
