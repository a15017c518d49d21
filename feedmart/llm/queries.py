"""The operators applied to whole corpus tables: functions of (spark, data_dir).

`data_dir` holds `documents.parquet` and `pages.parquet`. Tokenizer files are
read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import byte_bpe, collocations, exact_dedup, imatch, language, licenses, likelihood, packing, personal_data, search, simhash, url_filter
from feedmart.llm.tables import read, stored


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int) -> Column:
    """Whether a document is held out from training: one in `folds`, by its id's checksum."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones of three folds in four."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", in_fold(4))
    return language.identified(docs, language.learn(docs.filter("not held_out")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint of three-word shingles and the first document of its near-duplicate group."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2,048 tokens, with a checksum of its ids."""
    docs = read(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, packing.group_count(docs.count()), capacity=2048)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of the bytes decoded from them."""
    encoded = byte_bpe.encode(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    both = read(spark, data_dir, "documents").select("doc_id", encoded.alias("bpe")).select("doc_id", "bpe.*")
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts of well-formed data, their digest, and all accepted spans."""
    found = stored(read(spark, data_dir, "documents").select("doc_id", personal_data.candidates("text").alias("spans")))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in range(len(personal_data.KINDS))]
    counts = [n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, personal_data.KINDS, strict=True)]
    accepted = personal_data.accepted(F.col("spans"), personal_data.learned_signs(found))
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(base), 256).alias("base_sha256"),
                        personal_data.as_text(accepted).alias("spans"))


def document_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """I-Match fingerprints of each document and of its edited text, and how alike they are.

    In the edited text, the second half gives way to the start of the next
    document in order of doc_id; the last document is followed by the first.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = imatch.lexicon(docs)
    both = imatch.with_next(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.substring("next_text", F.lit(1), half))
    signed = both.withColumn("edited", edited)
    return signed.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         imatch.compared(terms, F.col("text"), F.col("edited"), F.col("next_text")).alias("prints")).select(
                             "doc_id", "n_chars", "edited_sha256", "prints.*")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's text is to word counts and to a subword lattice, both learned from six folds in seven."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", in_fold(7).alias("held_out"))
    return likelihood.scored(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states or contains, and in which of its sentences."""
    return licenses.licences(read(spark, data_dir, "documents"))


URL_RULES = [
    url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/es/"), url_filter.Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    return url_filter.judged(read(spark, data_dir, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each document whose id is divisible by 20."""
    docs = read(spark, data_dir, "documents")
    return search.best_matches(docs, docs.filter("doc_id % 20 = 0"), k=10)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays of those with its text, found through a new index of texts."""
    answers = exact_dedup.DigestIndex(spark).add(read(spark, data_dir, "documents"), "documents")
    return answers.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of the documents."""
    return collocations.collocations(read(spark, data_dir, "documents"))
