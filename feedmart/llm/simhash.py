"""Near-duplicate groups by SimHash, with candidates from a Golay code.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of all its word shingles. Two documents are linked if their
fingerprints differ in at most two bits; linked documents form groups.

A fingerprint is cut into three segments. Of two linked fingerprints, at least
one segment is equal, since two errors can't reach all three, and the segment
after it has two errors at most. The perfect binary Golay code assigns each
23-bit word to the one codeword within three bits. A segment gets the indices
of the codewords of all words within one bit of it, six at most. A word
half-way between two segments is within one bit of both, so they share an
index. An equal segment together with a shared index of the next one is the
key on which fingerprints are joined; the bit distance is then verified.

Only distinct fingerprints are joined. Where more than `CROWD` of them share a
key, pairs are not formed: each of these fingerprints is linked through the
words half-way to its neighbours, which finds exactly the same groups with a
fixed number of rows for each fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.llm.components import components
from feedmart.llm.tables import stored

SEGMENTS = ((0, 22), (22, 21), (43, 21))
"""First bit and number of bits of each segment."""
GENERATOR = 0b101011100011
"""Generator polynomial of the (23, 12) binary Golay code."""
CROWD = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """64 bits as an unsigned number; zero for a text without words.

    A-Z is lower-cased and words lie between ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    whole = b" ".join(found)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in found)]
    starts = [0, *(e + 1 for e in ends)]
    hashes = np.array([xxh64_intdigest(whole[a:b], 42) for a, b in zip(starts, ends[min(words, len(ends)) - 1:], strict=False)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, words: int = 3) -> Column:
    """`fingerprint` of a text column, as a signed long with the same bits."""
    @F.arrow_udf(T.LongType())
    def made(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return made(text)


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words after division by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _errors() -> np.ndarray:
    """The one pattern of at most three wrong bits for each of the 2,048 remainders."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_remainders(patterns)] = patterns
    return table


def golay_keys(prints: np.ndarray, errors: np.ndarray | None = None) -> np.ndarray:
    """Keys of each fingerprint, a row with repeats for each; two within two bits share a key."""
    errors = _errors() if errors is None else errors
    parts = [(prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in SEGMENTS]
    keys = []
    for k, part in enumerate(parts):
        after = (k + 1) % len(parts)
        near = parts[after][:, None] ^ np.array([0, *(1 << b for b in range(SEGMENTS[after][1]))])
        index = (near ^ errors[_remainders(near)]) >> 11
        keys.append((k << 34 | part << 12)[:, None] | index)
    return np.concatenate(keys, axis=1)


def _keyed(prints: DataFrame) -> DataFrame:
    """(fp, key) for each distinct key of each fingerprint."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = _errors()
        for batch in batches:
            prints = batch["fp"].to_numpy()
            keys = np.sort(golay_keys(prints, errors), axis=1)
            new = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
            yield pa.record_batch([pa.array(np.repeat(prints, new.sum(axis=1))), pa.array(keys[new])], ["fp", "key"])

    return prints.select("fp").mapInArrow(keyed, "fp long, key long")


def _half_way(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints through words that only those within `max_bits` of each other share."""
    flips = prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
    if max_bits == 1:  # equal but for one bit: that bit and the others
        words = flips.select("fp", "bit", F.expr("fp & ~shiftleft(1L, bit)").alias("word"))
    else:
        words = (flips.select("fp", F.lit(0).alias("bit"), F.expr("fp ^ shiftleft(1L, bit)").alias("word"))
                 .unionByName(prints.select("fp", F.lit(0).alias("bit"), F.col("fp").alias("word"))))
    least = words.groupBy("bit", "word").agg(F.min("fp").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return words.join(least, ["bit", "word"]).select(F.col("fp").alias("a"), "b")


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints `fp` within `max_bits` of each other into groups."""
    if max_bits not in (0, 1, 2):
        raise ValueError("the keys find fingerprints that differ in 0, 1 or 2 bits")
    keys = _keyed(prints)
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(keys.join(shared, "key"))
    few = members.filter(F.col("n") <= CROWD)
    pairs = (few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key")
             .filter(F.expr("a < b") & (F.bit_count(F.expr("a ^ b")) <= max_bits)).select("a", "b"))
    if max_bits == 0:
        return pairs
    return pairs.unionByName(_half_way(members.filter(F.col("n") > CROWD).select("fp").distinct(), max_bits))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, row: Column | None = None) -> DataFrame:
    """(doc_id, row, fp, root, component_id) for each row of `docs`.

    `component_id` is the smallest doc_id of the group and `root` the group's
    smallest fingerprint. Null texts and texts without words have fingerprint
    zero and are linked like any other. Repeated rows and ids stay; a null
    doc_id gets a group but never names one, unless the group has no other.
    `row` adds a long value of the row, such as a hash, to the result.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), (F.lit(0) if row is None else row).cast("long").alias("row"),
                              fingerprints(F.col("text"), words).alias("fp")))
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = distinct.join(components(links(distinct, max_bits)), F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    firsts = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(roots.select("fp", "root").join(firsts, "root"), "fp").select("doc_id", "row", "fp", "root", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` with one row of each near-duplicate group: that with the smallest doc_id, and of its repeats one.

    Rows are told apart by a hash of all their columns, which is then joined.
    """
    content = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))
    kept = (near_duplicates(docs, words, max_bits, content).groupBy("root", "doc_id", "row").agg(F.count("*").alias("copies"))
            .groupBy("root").agg(F.min_by(F.struct("row", "copies"), F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("kept")))
    # Always a merge join: the kept rows grow with the documents, so a plan for small tables would not last
    kept = stored(kept.select(F.col("kept.row").alias("_row"), F.col("kept.copies").alias("_copies")))
    marked = docs.withColumn("_row", content)
    once = marked.join(kept.filter("_copies = 1").select("_row").hint("merge"), "_row", "left_semi")
    repeated = marked.join(kept.filter("_copies > 1").select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(repeated).drop("_row")
