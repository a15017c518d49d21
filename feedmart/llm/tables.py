"""Reading a corpus table, and keeping intermediate tables where every executor can read them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Hands Python `rows` texts at a time, unless the session has its own setting.

    Texts are long, so Spark's usual 10,000 rows would fill much memory in
    executors and in their Python workers.
    """
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, str(rows))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """`spark.checkpoint.dir`, or a folder in the SQL warehouse where that is unset; both are shared by a cluster."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate").rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed once and written as Parquet to a new shared folder.

    It cuts the lineage: a task that an executor loses later starts from these
    files, and several readers don't compute the rows again.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
