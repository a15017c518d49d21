"""How probable texts are, summed over all ways to write them in subwords.

An existing subword vocabulary gives the units. How often each is used in the
training texts, as its tokenizer cuts them, is its unigram score. A word can
mostly be cut in many ways; its probability is the sum over all of them, found
by a forward recursion in log space over the lattice of its units. A text's
probability is the product over its words and one end.

Each distinct word is scored once. Tasks therefore write their texts as numbers
into a dictionary of their own, the dictionaries are joined with the counts
and scores of all words, and each block of texts meets its dictionary again.
So texts are read once, and no shuffle carries a row for each token.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import stored

BLOCK_WORDS, BLOCK_TOKENS = 500_000, 8_000_000
"""A block of texts ends when its dictionary or its texts have so many."""
END = b""
"""Stands for a text's end in dictionaries; no word is empty."""
BLOCK = "block string, word binary, number int, uses long, doc_id long, held_out boolean, numbers binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words (little-endian, 32 bits), then each word with its uses in training texts."""
    names = [x.split()[0] for x in BLOCK.split(", ")]
    types = [pa.string(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]

    def rows(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.record_batch([pa.array(columns[n], t) if n in columns else pa.nulls(size, t)
                                for n, t in zip(names, types, strict=True)], names)

    def dictionary() -> pa.RecordBatch:
        uses = np.bincount(np.concatenate([np.zeros(0, np.int64), *training]).astype(np.int64), minlength=len(numbers))
        return rows(block=[block] * len(numbers), word=list(numbers), number=range(len(numbers)), uses=uses)

    block, numbers, training, tokens = uuid4().hex, {}, [], 0
    for batch in batches:
        texts = []
        for text, held_out in zip(batch["text"], batch["held_out"], strict=True):
            words = [*(text.as_py() or "").encode().lower().split(), END]
            for w in words:
                if w not in numbers:
                    numbers[w] = len(numbers)
            texts.append(np.fromiter(map(numbers.__getitem__, words), "<i4", len(words)))
            tokens += len(words)
            if not held_out.as_py():
                training.append(texts[-1])
        yield rows(block=[block] * len(texts), doc_id=batch["doc_id"], held_out=batch["held_out"], numbers=[t.tobytes() for t in texts])
        if len(numbers) > BLOCK_WORDS or tokens > BLOCK_TOKENS:
            yield dictionary()
            block, numbers, training, tokens = uuid4().hex, {}, [], 0
    if numbers:
        yield dictionary()


@lru_cache(1)
def _vocabulary(path: str) -> tuple:
    """The tokenizer of a file of ranks, and its units by rank."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return tiktoken.Encoding("units", pat_str=r"(?s).{1,200}", mergeable_ranks=ranks, special_tokens={}), sorted(ranks, key=ranks.get)


def unit_scores(words: DataFrame, ranks_file: str) -> dict[bytes, float]:
    """Log probability of each unit and of the end, from `words` with their `uses`.

    A word is cut with a blank before it. Every unit counts as used half a
    time more, so any text has a probability. The result has as many entries
    as the vocabulary, whatever the corpus.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, units = _vocabulary(ranks_file)
        found: Counter[bytes] = Counter()
        for batch in batches:
            for word, uses in zip(batch["word"].to_pylist(), batch["uses"].to_pylist(), strict=True):
                for unit in [units[i] for i in tokenizer.encode_ordinary(" " + word.decode())] if word else [END]:
                    found[unit] += uses
        yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["unit", "n"])

    counts = {bytes(r.unit): r.n for r in words.filter("uses > 0").select("word", "uses").mapInArrow(cut, "unit binary, n long")
              .groupBy("unit").agg(F.sum("n").alias("n")).collect()}
    units = [*_vocabulary(ranks_file)[1], END]
    total = sum(counts.values()) + 0.5 * len(units)
    return {u: float(np.log((counts.get(u, 0) + 0.5) / total)) for u in units}


class Lattice:
    """Scores words by the sum over all ways to cut them into units."""

    MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, scores: dict[bytes, float]):
        self.end = scores[END]
        usable = [u for u in scores if len(u[1:].split()) <= 1 and not u[1:2].isspace() and not u[-1:].isspace() or len(u) == 1]
        self.longest = max(map(len, usable))
        by_length: dict[int, list[bytes]] = {}
        for unit in usable:
            by_length.setdefault(len(unit), []).append(unit)
        self.tables = {}
        for n, units in by_length.items():
            if n:
                hashes = self._hash(np.frombuffer(b"".join(units), np.uint8).reshape(-1, n).T)
                order = np.argsort(hashes)
                self.tables[n] = hashes[order], np.array([scores[u] for u in units])[order]

    def _hash(self, columns: np.ndarray) -> np.ndarray:
        value = np.zeros(columns.shape[1], np.uint64)
        for column in columns:
            value = (value + column + np.uint64(1)) * self.MULTIPLIER
        return value

    def _arcs(self, codes: np.ndarray, longest: int) -> np.ndarray:
        """The score of the unit that starts at each place, by its length."""
        arcs, value = np.full((longest + 1, len(codes)), -np.inf, np.float32), np.zeros(len(codes), np.uint64)
        for n in range(1, longest + 1):
            value = (value[:len(codes) - n + 1] + codes[n - 1:] + np.uint64(1)) * self.MULTIPLIER
            if n in self.tables:
                hashes, scores = self.tables[n]
                at = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
                arcs[n, :len(value)] = np.where(hashes[at] == value, scores[at], -np.inf)
        return arcs

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, with a blank before it; an empty word is a text's end."""
        order = sorted(range(len(words)), key=lambda k: -len(words[k]))
        sizes = np.array([len(words[k]) + 1 for k in order])
        codes = np.frombuffer(b"".join(b" " + words[k] for k in order), np.uint8).astype(np.uint64)
        starts, longest = np.cumsum(sizes) - sizes, min(self.longest, int(sizes[0]))
        arcs = self._arcs(codes, longest)
        forward = np.full(len(codes) + len(words), -np.inf)  # a place for each cut of each word
        cuts = starts + np.arange(len(words))
        forward[cuts] = 0
        for at in range(1, int(sizes[0]) + 1):
            active = int(np.searchsorted(-sizes, -at, side="right"))
            units = np.arange(1, min(at, longest) + 1)
            before = at - units
            paths = forward[cuts[:active, None] + before] + arcs[units, starts[:active, None] + before]
            top = paths.max(axis=1)
            forward[cuts[:active] + at] = top + np.log(np.exp(paths - top[:, None]).sum(axis=1))
        found = np.empty(len(words))
        found[order] = forward[cuts + sizes]
        return np.where([bool(w) for w in words], found, self.end)


def word_scores(words: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """Adds `score`, the log probability of each `word`."""
    shared = words.sparkSession.sparkContext.broadcast(scores)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for batch in batches:
            found, some, size = [], [], 0
            for word in batch["word"].to_pylist():
                some.append(word)
                size += len(word) + 1
                if size > 50_000:
                    found.append(lattice.score(some))
                    some, size = [], 0
            found += [lattice.score(some)] if some else []
            yield pa.record_batch([batch["word"], batch["uses"], pa.array(np.concatenate([[], *found]))], ["word", "uses", "score"])

    return words.select("word", "uses").mapInArrow(scored, "word binary, uses long, score double")


def scored(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Scores of each row of `docs`, learned from the rows whose `held_out` is false.

    A-Z is lower-cased; the tokens of a text are its words between ASCII white
    space and one end. `n_known` of its `n_tokens` are in training texts,
    which have `train_tokens`. `base_score` adds up log10 shares of words,
    smoothed by one; `score` is the log10 probability of the lattice model.
    Null and empty texts have just the end. Without training texts all units
    are equally probable. Repeated rows are scored each.
    """
    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(True)).alias("held_out")).mapInArrow(_blocks, BLOCK))
    entries, texts = blocks.filter("word is not null"), blocks.filter("word is null")
    words = stored(entries.groupBy("word").agg(F.sum("uses").alias("uses")))
    known = words.filter("uses > 0").agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    values = word_scores(words, unit_scores(words, ranks_file))
    dictionary = entries.select("block", "number", "word").join(values, "word").select("block", "number", "uses", "score")

    def summed(texts: pa.Table, dictionary: pa.Table) -> pa.Table:
        order = np.argsort(dictionary["number"].to_numpy())
        uses, score = dictionary["uses"].to_numpy()[order], dictionary["score"].to_numpy()[order] / np.log(10)
        base = np.log10((uses + 1) / (known.tokens + known.words + 1))
        numbers = [np.frombuffer(n.as_py(), "<i4") for n in texts["numbers"]]
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(map(len, numbers), pa.int64()),
            "n_known": pa.array((int((uses[n] > 0).sum()) for n in numbers), pa.int64()),
            "train_tokens": pa.array([known.tokens] * len(numbers), pa.int64()),
            "base_score": pa.array((float(base[n].sum()) for n in numbers), pa.float64()),
            "score": pa.array((float(score[n].sum()) for n in numbers), pa.float64())})

    return (texts.select(F.col("block").alias("of"), "doc_id", "held_out", "numbers").groupBy("of").cogroup(dictionary.groupBy("block"))
            .applyInArrow(summed, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
