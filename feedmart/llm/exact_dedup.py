"""Exact removal of repeated texts against an index of all texts seen so far.

The index is a table of SHA-256 digests that lasts between runs, split into
buckets by digest and sorted by it. A batch of documents is reduced to one row
for each digest, joined with the index by an anti-join that merges sorted
buckets without shuffling the index, and what is left is appended as new.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import shared_folder, stored


def digest(text: Column) -> Column:
    """The 32-byte SHA-256 of the text in UTF-8; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


class DigestIndex:
    """An index of texts in the folder `path`, which every executor must reach.

    `buckets` is fixed when the index is made. Choose it so that the digests of
    one bucket fit in a task, for instance one for each ten million texts.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int = 64):
        self.spark, self.path = spark, path or f"{shared_folder(spark)}/digests-{uuid4().hex}"
        self.table = f"digest_index_{uuid4().hex}"  # the table is only this session's name for the folder
        columns, location = "digest BINARY, doc_id BIGINT, copies BIGINT, batch STRING", self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.createDataFrame([], columns).write.partitionBy("batch").mode("append").parquet(self.path)  # makes the folder
        spark.sql(f"CREATE TABLE {self.table} ({columns}) USING parquet PARTITIONED BY (batch) "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")

    def entries(self) -> DataFrame:
        """(digest, doc_id, copies, batch): each text's digest, the document that stays, its copies in the batch that brought it."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Adds the documents' texts and returns (doc_id, digest, keep_id, group_size, kept) of each row of `docs`.

        Of equal texts in a batch, the largest doc_id stays; null ids come last.
        `keep_id` is null and `kept` false where an earlier batch has the text.
        `group_size` counts the rows of this batch with the text. A repeated row
        gives the same answer twice. A batch that is added again, for instance
        after a failure, replaces what it had added before.
        """
        rows = stored(docs.select(F.col("doc_id").cast("long"), digest(F.col("text")).alias("digest")))
        texts = rows.groupBy("digest").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        others = self.entries().filter(F.col("batch") != batch).select("digest")
        new = texts.join(others.hint("merge"), "digest", "left_anti").withColumn("batch", F.lit(batch))
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            new.write.insertInto(self.table, overwrite=True)
        finally:
            self.spark.conf.set(mode, before)
        # Read as plain files, both sides are shuffled, and Spark can split a text that fills much of a batch
        added = (self.spark.read.schema(self.entries().schema).parquet(self.path).filter(F.col("batch") == batch)
                 .select("digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"), F.lit(True).alias("new")))
        if self.entries().filter(F.col("batch") != batch).isEmpty():
            known = added
        else:
            known = added.unionByName(texts.join(others.hint("merge"), "digest", "left_semi")
                                      .select("digest", F.lit(None).cast("long").alias("keep_id"), F.col("copies").alias("group_size"), F.lit(False).alias("new")))
        return rows.join(known, "digest").select("doc_id", "digest", "keep_id", "group_size", (F.col("new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"))

    def new_documents(self, docs: DataFrame, batch: str) -> DataFrame:
        """Adds the documents' texts and returns one whole row of `docs` for each text that no earlier batch has."""
        kept = self.add(docs, batch).filter("kept").select(F.col("doc_id").alias("_kept_id"), F.col("digest").alias("_digest")).distinct()
        match = F.col("doc_id").cast("long").eqNullSafe(F.col("_kept_id")) & (F.col("_text_digest") == F.col("_digest"))
        rows = docs.withColumn("_text_digest", digest(F.col("text"))).join(kept, match)
        return rows.dropDuplicates(["_text_digest"]).select(*[F.col(f"`{c}`") for c in docs.columns])
