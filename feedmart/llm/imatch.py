"""I-Match fingerprints with several randomised lexicons.

Of a text's distinct terms, those whose inverse document frequency lies in a
chosen band say what it is about: they are neither in every text nor slips of
the pen. Hashing these sorted terms gives one signature, equal only for texts
with exactly the same ones. To stand small edits, more signatures are made,
each from a random part of the lexicon: texts that share most terms agree in
some. The parts range from an eighth of the lexicon to few terms, for short and
long texts alike.

The band is a share of all documents, so the lexicon's size is bounded: a
document frequency of at least N / `RAREST` leaves at most `RAREST` times the
mean number of distinct terms of a document, however many documents there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh32_hexdigest, xxh32_intdigest, xxh64_intdigest

RAREST, COMMONEST = 2_000, 4
"""A term is used if it is in one of 2,000 documents at least and in one of 4 at most."""
SHARES = (1.0, *(0.5 ** k for k in range(3, 10) for _ in range(9)))
"""The share of the lexicon in each part: the whole, then nine random parts of each size."""
HEX = 4
NONE = "0" * HEX


def terms(text: str | None) -> set[bytes]:
    """Distinct words between ASCII white space, with A-Z in lower case."""
    return set((text or "").encode().lower().split())


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(term, n): the 64-bit hash of each term and the number of texts that have it.

    Each task counts the terms of its texts, and Spark sums these counts.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(terms(text.as_py()))
                if len(seen) > 500_000:
                    yield rows(seen)
                    seen = Counter()
        yield rows(seen)

    def rows(seen: Counter) -> pa.RecordBatch:
        hashes = np.fromiter(map(xxh64_intdigest, seen), np.uint64, len(seen)).view(np.int64)
        return pa.record_batch([pa.array(hashes), pa.array(seen.values(), pa.int64())], ["term", "n"])

    return docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def lexicon(docs: DataFrame) -> dict[int, tuple[int, ...]]:
    """The terms of all documents within the band, as hashes, each with the random parts that it is in."""
    total = docs.count()
    found = (document_frequencies(docs)
             .filter((F.col("n") * RAREST >= total) & (F.col("n") * COMMONEST <= total)).select("term").collect())
    return {r.term % 2 ** 64: parts_of(r.term % 2 ** 64) for r in found}


def parts_of(term: int) -> tuple[int, ...]:
    """The random parts of the lexicon that hold a term's hash; the same in every run."""
    term = term.to_bytes(8, "little")
    return tuple(k for k, share in enumerate(SHARES) if k and xxh32_intdigest(term, k) < share * 2 ** 32)


def signature(text: str | None, lexicon: dict[int, tuple[int, ...]]) -> str:
    """One hash for each part of the lexicon, `HEX` digits each; zeros where the text has no term of that part.

    A text without any term of the lexicon is fingerprinted by all its terms,
    with another hash in every place, so that different texts hardly ever agree
    in all. An empty text has its own fingerprint.
    """
    own = sorted(terms(text))
    chosen: list[list[bytes]] = [[] for _ in SHARES]
    for term in own:
        parts = lexicon.get(xxh64_intdigest(term))
        if parts is not None:
            chosen[0].append(term)
            for k in parts:
                chosen[k].append(term)
    if not chosen[0]:
        return "".join(xxh32_hexdigest(b" ".join(own), 7 + k)[:HEX] for k in range(len(SHARES)))
    return "".join(xxh32_hexdigest(b" ".join(c))[:HEX] if c else NONE for c in chosen)


def likeness(a: str, b: str) -> float:
    """The share of equal hashes of two signatures, from 0 to 1, among the parts where either has a term."""
    if a == b:
        return 1.0
    pairs = [(a[k:k + HEX], b[k:k + HEX]) for k in range(0, len(a), HEX)]
    used = [x == y for x, y in pairs if x != NONE or y != NONE]
    return sum(used) / len(used)


def compared(lexicon: dict[int, tuple[int, ...]], text: Column, edited: Column, other: Column) -> Column:
    """Signatures of a text and its edited form, and the likeness of the first to the second and to another text's."""
    shared = SparkSession.active().sparkContext.broadcast(lexicon)

    @F.arrow_udf("struct<fingerprint: string, edited_fingerprint: string, near_edited: double, near_next: double>")
    def compare(*texts: pa.Array) -> pa.Array:
        rows = []
        for three in zip(*texts, strict=True):
            first, second, third = (signature(t.as_py(), shared.value) for t in three)
            rows.append((first, second, likeness(first, second), likeness(first, third)))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        names = ["fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        return pa.StructArray.from_arrays([pa.array(c, pa.float64() if n.startswith("near") else pa.string()) for n, c in zip(names, columns, strict=True)], names)

    return compare(text, edited, other)


def with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """(doc_id, text, next_text): each row with the text of the next one by doc_id, the last with the first's.

    Rows are dealt out by ranges of doc_id. The first row of a range is also
    sent to the range before it, where it ends the order. Repeated ids are
    ordered by their text; a null id comes first.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63))
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", "text", key.alias("_key"))
    bounds = sorted(set(keyed.approxQuantile("_key", [k / parts for k in range(1, parts)], 0.1 / parts)))
    part = F.lit(0)
    if bounds:
        part = F.aggregate(F.lit(bounds), F.lit(0), lambda n, b: n + (F.col("_key") > b).cast("int"))
    placed = keyed.withColumn("_part", part)
    firsts = [(r["_part"], r["_key"]) for r in placed.groupBy("_part").agg(F.min("_key").alias("_key")).orderBy("_part").collect()]
    before = docs.sparkSession.createDataFrame(
        [(key, firsts[k - 1][0]) for k, (_, key) in enumerate(firsts)], "_key long, _part int")  # a row for each range
    heads = placed.drop("_part").join(F.broadcast(before), "_key")
    rows = placed.withColumn("_copy", F.lit(False)).unionByName(heads.withColumn("_copy", F.lit(True)))
    order = Window.partitionBy("_part").orderBy("_copy", "_key", "text")
    return rows.withColumn("next_text", F.lead("text").over(order)).filter("not _copy").select("doc_id", "text", "next_text")
