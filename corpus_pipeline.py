"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept and returns
documents; the last returns token sequences. `run` writes the result of each
stage as Parquet to the shared folder and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm import language, packing, personal_data, simhash
from feedmart.llm.tables import read, small_batches, stored


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; those in another one, without letters or of random letters go.

    The languages, and how much of their texts is usually known, are learned
    from the labels of the documents themselves.
    """
    small_batches(spark)
    filters = language.learn(docs)
    return language.in_known_language(docs, filters, language.usual_shares(docs, filters))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    small_batches(spark)
    return simhash.without_near_duplicates(docs, words=3, max_bits=2)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked in their texts."""
    small_batches(spark)
    return personal_data.without_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2,048."""
    small_batches(spark)
    return packing.sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("language", in_a_language),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table `documents` in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
