"""Phrases whose words occur together more often than their parts suggest.

A phrase of several words is counted as a pair: the phrase without its last
word, and that word. A task numbers its words by frequency, which splits the
table of all pairs into tiles. Tiles with many occurrences are counted in
directly addressed arrays, the others as sorted pairs. Pairs that are frequent
in the whole corpus get numbers by frequency themselves and are paired with the
next word, and so on.

Which phrases are frequent is told to the tasks by a sieve of fixed size. It may
let others through; the counts over all tasks decide. A phrase is known by the
64-bit hashes of its words, which are different for different words but for a
chance of one in a thousand among a hundred million words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.tables import stored

STOPS = b".,;:!?\n\x0b\x0c\r"
SEPARATED = bytes.maketrans(STOPS + b"\t", b"." * len(STOPS) + b" ")
TILE = 9
"""Bits of a word's number within a tile."""
SIEVE_BITS = 27
"""A sieve has at most two to this power of bits (16 MB), and sixteen for each phrase if that is less."""
TOKENS = 2_000_000
"""Tokens that are counted at a time."""


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit number for each row of word hashes."""
    out = np.full(len(hashes), hashes.shape[1], np.uint64)
    for column in hashes.T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Sieve:
    """Tells of most phrases that aren't frequent that they aren't; never errs on those that are."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.size = bits, 6 + len(bits).bit_length() - 1

    @staticmethod
    def of(phrases: DataFrame) -> Sieve:
        """From the `key` of each frequent phrase: its words' hashes in a row."""
        size = min(SIEVE_BITS, max(10, 4 + phrases.count().bit_length()))

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    at = _mixed(_hashes(batch["key"])) >> np.uint64(64 - size)
                    word, one = (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))
                    order = np.argsort(word, kind="stable")
                    starts = np.flatnonzero(np.diff(word[order], prepend=-1))
                    yield pa.record_batch([pa.array(word[order][starts]), pa.array(np.bitwise_or.reduceat(one[order], starts).view(np.int64))], ["place", "bits"])

        filled = phrases.select("key").mapInArrow(places, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(1 << size - 6, np.uint64)
        bits[filled["place"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
        return Sieve(bits)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = _mixed(hashes) >> np.uint64(64 - self.size)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _hashes(keys: pa.Array) -> np.ndarray:
    """The word hashes of phrases of equal length, a row for each."""
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8").reshape(len(keys), -1)


def _parts(text: str) -> Iterator[list[bytes]]:
    """The text's words and the stops between its pieces, about a megabyte at a time; A-Z are lower-cased."""
    data = text.encode("utf-8", "surrogatepass").lower().translate(SEPARATED).replace(b".", b" . ")
    start = 0
    while start < len(data):
        end = data.find(b" ", start + 1_000_000) if len(data) > start + 1_000_000 else -1
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(left, right, times) of each different pair, and which of them each given pair is.

    Numbers are ranks by frequency, so frequent pairs lie in few tiles.
    """
    wide = (int(right.max(initial=0)) >> TILE) + 1
    tile = (left >> TILE) * wide + (right >> TILE)
    dense = np.bincount(tile) >= 1 << 2 * TILE if len(tile) else np.zeros(0, bool)
    slots = np.cumsum(dense) - 1
    direct = dense[tile]
    which, inside = np.empty(len(left), np.int64), (1 << TILE) - 1

    cell = (slots[tile[direct]] << 2 * TILE) + ((left[direct] & inside) << TILE) + (right[direct] & inside)
    times = np.bincount(cell, minlength=int(dense.sum()) << 2 * TILE)
    cells = np.flatnonzero(times)
    number = np.zeros(len(times), np.int64)
    number[cells] = np.arange(len(cells))
    which[direct] = number[cell]
    of = np.flatnonzero(dense)[cells >> 2 * TILE]
    lefts = (of // wide << TILE) + (cells >> TILE & inside)
    rights = (of % wide << TILE) + (cells & inside)

    sparse, place, more = np.unique((left[~direct] << 32) + right[~direct], return_inverse=True, return_counts=True)
    which[~direct] = len(cells) + place
    return np.concatenate([lefts, sparse >> 32]), np.concatenate([rights, sparse & 0xFFFFFFFF]), np.concatenate([times[cells], more]), which


def _ranked(times: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """A number for each item to keep, 0 for the most frequent; -1 for the others."""
    rank = np.full(len(times), -1)
    kept = np.flatnonzero(keep)
    rank[kept[np.argsort(-times[kept], kind="stable")]] = np.arange(len(kept))
    return rank


def count_phrases(ids: np.ndarray, words: list[bytes], sieves: list[Sieve]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and the count of each phrase with one word more than `sieves`.

    `ids` are places in `words`, 0 for a stop. A phrase is left out if one of its
    parts doesn't pass the sieve for its length.
    """
    import xxhash

    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))[:, None]
    times = np.bincount(ids, minlength=len(words))
    keep = times > 0
    keep[0] = False
    if not sieves:
        return hashes[keep], times[keep]
    rank = _ranked(times, keep & sieves[0].has(hashes))
    single = np.empty((rank.max(initial=-1) + 1, 1), np.uint64)
    single[rank[rank >= 0]] = hashes[rank >= 0]
    word = phrase = rank[ids]
    hashes = single
    for level in range(1, len(sieves) + 1):
        # a phrase starts where its first words and all but its first are frequent
        start = np.flatnonzero((phrase[:-1] >= 0) & (phrase[1:] >= 0))
        left, right, times, which = count_pairs(phrase[start], word[start + level])
        hashes = np.hstack([hashes[left], single[right]])
        if level == len(sieves):
            return hashes, times
        rank = _ranked(times, sieves[level].has(hashes))
        phrase = np.full(len(phrase) - 1, -1)
        phrase[start] = rank[which]
        ordered = np.empty((rank.max(initial=-1) + 1, level + 1), np.uint64)
        ordered[rank[rank >= 0]] = hashes[rank >= 0]
        hashes = ordered
    raise AssertionError


def _counted(docs: DataFrame, sieves: list[Broadcast[Sieve]]) -> DataFrame:
    """(lang, key, word, n) of each phrase with one word more than `sieves`; `word` is null but for single words."""
    def rows(lang: str, ids: list[np.ndarray], words: list[bytes]) -> Iterator[pa.RecordBatch]:
        hashes, n = count_phrases(np.concatenate(ids), words, [s.value for s in sieves])
        keys = np.ascontiguousarray(hashes.astype("<u8"))
        at = (np.arange(len(n) + 1) * 8 * hashes.shape[1]).astype(np.int32)
        binary = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(at), pa.py_buffer(keys)])
        seen = np.bincount(np.concatenate(ids), minlength=len(words)) if not sieves else None
        names = pa.nulls(len(n), pa.binary()) if sieves else pa.array([w for w, m in zip(words[1:], seen[1:].tolist(), strict=True) if m], pa.binary())
        whole = pa.record_batch([pa.repeat(pa.scalar(lang, pa.string()), len(n)), binary, names, pa.array(n)], ["lang", "key", "word", "n"])
        yield from (whole.slice(k, 100_000) for k in range(0, len(n), 100_000))

    def flushed(held: dict[str, tuple[list[np.ndarray], defaultdict]]) -> Iterator[pa.RecordBatch]:
        while held:
            lang, (ids, number) = held.popitem()
            yield from rows(lang, ids, list(number))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[list[np.ndarray], defaultdict]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                if lang not in held:
                    number = defaultdict(count().__next__)
                    held[lang] = [], number
                    number[b"."]
                ids, number = held[lang]
                for part in _parts(text.as_py()):
                    ids.append(np.fromiter(map(number.__getitem__, part), np.int64, len(part)))
                    size += len(part)
                ids.append(np.zeros(1, np.int64))
                if size >= TOKENS:
                    yield from flushed(held)
                    size = 0
        yield from flushed(held)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(counted, "lang string, key binary, word binary, n long")


def _cut(key: str, first: int, words: int) -> F.Column:
    return F.substring(key, 8 * first + 1, 8 * words)


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2_000, absorbed: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of 2 to `longest` words in each language.

    Texts are lower-cased (A-Z) and split into pieces at stops and line ends,
    and those into words at blanks and tabs; no phrase goes over a stop. a is
    the phrase's count and at least `least`; l and r are those of its two parts
    where it is cut, and n counts all words of the language. The score is
    2,000,000 a / (l + r), rounded down, for the cut with the lowest score (the
    first of equal ones). A phrase inside a longer one that has `absorbed` in a
    hundred of its occurrences gives way to that. Equal scores are ordered by a,
    then by phrase. A null text counts as empty, a null lang as `und`; each of
    several repeated rows counts.
    """
    words = stored(_counted(docs, []).groupBy("lang", "key", "word").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent, sieves = [stored(words.filter(F.col("n") >= least).select("lang", "key", "n"))], []
    for _ in range(2, longest + 1):
        sieves.append(docs.sparkSession.sparkContext.broadcast(Sieve.of(frequent[-1])))
        counts = _counted(docs, sieves).groupBy("lang", "key").agg(F.sum("n").alias("n"))
        frequent.append(stored(counts.filter(F.col("n") >= least)))
    for sieve in sieves:
        sieve.destroy()

    known = frequent[0]
    for phrases in frequent[1:]:
        known = known.unionByName(phrases)
    size = F.octet_length("key") / 8
    phrases = known.filter(size > 1)

    inner = F.array(*[F.when(size >= k + w + (k == 0), _cut("key", k, w)) for w in range(2, longest) for k in range(longest - w + 1)])
    longer = phrases.select("lang", F.explode(F.array_compact(inner)).alias("key"), "n").groupBy("lang", "key").agg(F.max("n").alias("longer"))
    kept = phrases.join(longer, ["lang", "key"], "left").filter(
        "longer is null or cast(longer as decimal(20)) * 100 < cast(n as decimal(20)) * " + str(int(absorbed))).drop("longer")

    cuts = F.array(*[F.when(size > k, F.struct(F.lit(k).alias("k"), _cut("key", 0, k).alias("left"), F.substring("key", 8 * k + 1, 8 * longest).alias("right")))
                     for k in range(1, longest)])
    part = lambda side, name: known.select("lang", F.col("key").alias(side), F.col("n").alias(name))
    scored = (kept.withColumn("cut", F.explode(F.array_compact(cuts))).select("lang", "key", F.col("n").alias("a"), "cut.*")
              .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)"))
              .groupBy("lang", "key", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "key", "a", "cut.*"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    likely = scored.withColumn("place", F.rank().over(best)).filter(F.col("place") <= top).drop("place")
    spelled = (likely.select("lang", F.col("key").alias("whole"), F.posexplode(F.filter(F.array(*[_cut("key", k, 1) for k in range(longest)]), lambda x: F.octet_length(x) > 0)).alias("at", "key"))
               .join(words.select("lang", "key", "word"), ["lang", "key"]).groupBy("lang", "whole")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"].cast("string")), " ").alias("phrase")))
    order = best.orderBy(F.desc("score"), F.desc("a"), "phrase")
    named = likely.join(spelled.withColumnRenamed("whole", "key"), ["lang", "key"]).withColumn("rank", F.row_number().over(order).cast("long"))
    return named.filter(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
