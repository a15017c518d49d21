"""Language identification with bit-sliced Bloom filters of n-grams.

A slot of the filter holds one bit for each language. The n-gram's slots,
joined by AND, are a mask of all languages that contain it, so one look-up
answers for every language at once. A text gets a count for each language: the
n-grams whose mask has its bit. A filter also claims n-grams that it never
saw; the expected share of those, known from how full a language's bits are,
is taken off each count. The language with the highest corrected count wins.

A language contains an n-gram if at least one in `RARE` of all n-grams of its
training texts is that one. Quotes and names from other languages stay out.

Related languages share n-grams, so one of them also wins texts in a language
that wasn't learned, with a much smaller share of the n-grams than in texts of
its own. That share, compared with the usual one, tells such texts apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.encoding import text_parts
from feedmart.operators.copies import MAYBE_COPIED, with_possible_copies

LENGTHS = (2, 3, 4)
RARE = 20_000
HASHES = 3
NO_LANGUAGE = "und"
LEAST = 0.6
"""A text is in a language that contains this part of the share of n-grams that is usual for the language's texts."""
DEVIATIONS = 4
"""So many standard deviations may chance add to or take off the share of a text's n-grams."""


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _spread(x: np.ndarray) -> np.ndarray:
    """Mixes the bits of 64-bit numbers."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all texts, and the number of each text.

    A text is lower-cased and every run of other characters than letters is
    one blank; n-grams may hold a blank at an end but not inside.
    """
    low = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(" " + t for t in [*low, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    owner = np.repeat(np.arange(len(low) + 1), [len(t) + 1 for t in [*low, ""]])
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    letter, owner = letter[keep], owner[keep]
    codes = np.where(letter, codes[keep], 0).astype(np.uint64)
    grams, of = [], []
    for n in LENGTHS:
        windows = max(0, len(codes) - n + 1)
        value, inside = np.full(windows, n, np.uint64), np.ones(windows, bool)
        for k in range(n):
            value = value * np.uint64(0x100000001B3) ^ codes[k:windows + k]
            if 0 < k < n - 1:
                inside &= letter[k:windows + k]
        grams.append(_spread(value[inside]))
        of.append(np.where(letter[:windows], owner[:windows], owner[1:windows + 1])[inside])
    return np.concatenate(grams), np.concatenate(of)


class LanguageFilter:
    """Slots with a bit for each language, learned from n-gram hashes by language."""

    def __init__(self, contained: dict[str, np.ndarray]):
        self.languages = sorted(contained)
        most = max([1, *(len(g) for g in contained.values())])
        self.bits = max(10, int(most * HASHES * 2).bit_length())
        self.slots = np.zeros((-(-len(self.languages) // 8) or 1, 1 << self.bits), np.uint8)
        for k, language in enumerate(self.languages):
            for at in self._places(contained[language]):
                self.slots[k // 8][at] |= np.uint8(1 << k % 8)
        full = np.array([(self.slots[k // 8] >> (k % 8) & 1).mean() for k in range(len(self.languages))])
        self.wrong = full ** HASHES

    def _places(self, grams: np.ndarray) -> list[np.ndarray]:
        """The slots of each n-gram: as many as there are hashes."""
        return [(grams >> np.uint64(k * 20) & np.uint64((1 << self.bits) - 1) if k else grams >> np.uint64(64 - self.bits)).astype(np.int64)
                for k in range(HASHES)]

    def _counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The corrected count of each text and language, and the number of n-grams of each text."""
        grams, of = ngrams(texts)
        places = self._places(grams)
        total = np.bincount(of, minlength=len(texts)).astype(float)
        counts = np.zeros((len(texts), len(self.languages)))
        for byte, slots in enumerate(self.slots):
            mask = slots[places[0]]
            for at in places[1:]:
                mask &= slots[at]
            for k in range(8 * byte, min(8 * byte + 8, len(self.languages))):
                counts[:, k] = np.bincount(of[(mask >> (k % 8) & 1).astype(bool)], minlength=len(texts))
        return np.maximum(0, (counts - total[:, None] * self.wrong) / np.maximum(1 - self.wrong, 1e-9)), total

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) of each text; `und` and 0 if it has no letter or nothing was learned.

        The score is the winner's share of all corrected counts, 0 if no
        language contains any of the text's n-grams. Of equal counts, the
        first language in alphabetical order wins.
        """
        if not self.languages or not texts:
            return [(NO_LANGUAGE, 0.0)] * len(texts)
        counts, total = self._counts(texts)
        best, sums = counts.argmax(axis=1), counts.sum(axis=1)
        return [(self.languages[b], float(c[b] / s) if s else 0.0) if n else (NO_LANGUAGE, 0.0)
                for b, c, s, n in zip(best, counts, sums, total, strict=True)]

    def shares(self, texts: list[str | None]) -> list[float]:
        """The winner's corrected count as a share of each text's n-grams; 0 without any."""
        if not self.languages or not texts:
            return [0.0] * len(texts)
        counts, total = self._counts(texts)
        return (counts.max(axis=1) / np.maximum(total, 1)).tolist()

    def recognised(self, texts: list[str | None], usual: dict[str, float]) -> list[bool]:
        """Whether each text is in the language that wins, given the `usual` share of n-grams in texts of each language."""
        if not self.languages or not texts:
            return [False] * len(texts)
        counts, total = self._counts(texts)
        best, n = counts.argmax(axis=1), np.maximum(total, 1)
        share, wrong = counts.max(axis=1) / n, self.wrong[best]
        least = LEAST * np.array([usual.get(language, 1.0) for language in self.languages])[best]
        by_chance = DEVIATIONS * np.sqrt(wrong / np.maximum(1 - wrong, 1e-9) / n)
        return ((share > by_chance) & (share >= least - DEVIATIONS * np.sqrt(least * (1 - least) / n))).tolist()


def _distinct_texts(labelled: DataFrame) -> DataFrame:
    """(lang, text): each text of each language once; rows with a null in either are left out.

    Texts without a copy aren't shuffled.
    """
    marked = with_possible_copies(labelled.filter("text is not null and lang is not null").select("lang", "text"), ["lang", "text"])
    single, repeated = (marked.filter(kept).drop(MAYBE_COPIED) for kept in (~F.col(MAYBE_COPIED), F.col(MAYBE_COPIED)))
    return single.unionByName(repeated.distinct())


def learn(labelled: DataFrame) -> LanguageFilter:
    """Filters from `text` and `lang` of all labelled rows; rows with a null in either teach nothing.

    Each text counts once, however many copies it has. The filters' size doesn't
    follow the corpus, as a language can contain no more than `RARE` n-grams.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                for texts in text_parts(batch["text"].filter(pc.equal(batch["lang"], language))):
                    grams, times = np.unique(ngrams(texts)[0], return_counts=True)
                    yield pa.record_batch([pa.repeat(language, len(grams)), pa.array(grams.view(np.int64)), pa.array(times)], ["lang", "gram", "n"])

    grams = (_distinct_texts(labelled)
             .mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    total = grams.groupBy("lang").agg((F.sum("n") / RARE).alias("least"))
    # a language can have no more than RARE such n-grams
    found = grams.join(F.broadcast(total), "lang").filter("n >= least").groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilter({r.lang: np.array(r.grams, np.int64).view(np.uint64) for r in found})


def _named(docs: DataFrame, filters: LanguageFilter) -> DataFrame:
    """`docs` with a column `_language` that holds the prediction and the score of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        rows = [row for part in text_parts(texts) for row in shared.value.predict(part)]
        names, scores = zip(*rows, strict=True) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return docs.withColumn("_language", predicted(F.col("text")))


def identified(docs: DataFrame, filters: LanguageFilter) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of each row of `docs`."""
    return _named(docs.select("doc_id", "held_out", "text"), filters).select("doc_id", "held_out", "_language.*")


def usual_shares(labelled: DataFrame, filters: LanguageFilter) -> dict[str, float]:
    """The median share of n-grams that the winner contains, over all labelled texts of each language, to four decimals.

    Equal shares are counted before the median is taken, so that it comes from
    at most 10,001 rows for each language. Copies of a text count once.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("double")
    def share(texts: pa.Array) -> pa.Array:
        return pa.array([s for part in text_parts(texts) for s in shared.value.shares(part)], pa.float64())

    shares = (labelled.filter("text is not null and lang is not null").select("lang", F.xxhash64("text").alias("hash"), F.round(share("text"), 4).alias("share"))
              .distinct().groupBy("lang", "share").agg(F.count("*").alias("n")))
    return {r.lang: r.usual for r in shares.groupBy("lang").agg(F.percentile("share", F.lit(0.5), F.col("n")).alias("usual")).collect()}


def in_known_language(docs: DataFrame, filters: LanguageFilter, usual: dict[str, float]) -> DataFrame:
    """The rows of `docs` in a learned language, by the `usual` shares; null texts and those without letters go.

    Fails where rows can't be judged because no language was learned.
    """
    if not filters.languages and not docs.isEmpty():
        raise ValueError("no language was learned: at least one row needs both a text and a lang")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("boolean")
    def recognised(texts: pa.Array) -> pa.Array:
        return pa.array((known for part in text_parts(texts) for known in shared.value.recognised(part, usual)), pa.bool_())

    return docs.filter(recognised("text"))
