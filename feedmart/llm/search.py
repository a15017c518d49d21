"""Exact BM25 search for the best `k` documents, with block-max pruning.

Documents are dealt to a few parts, and each part meets each block of queries
in one task. A task holds its queries and reads its documents shard by shard, so
that its memory doesn't grow with the part. It keeps each query's best documents
so far, which the next shard's must surpass, and returns only the best of its
part. All tasks use the same statistics: the number and mean length of documents,
and how many of them hold a term. A query's best documents of all parts are
therefore merged exactly.

A shard's index lists documents by term, in blocks of `BLOCK` documents that
are alike in length. As in block-max WAND, the largest weight that a term has
in a block bounds what it can add to any document there. Blocks in which the
sum of these bounds can't reach the query's k-th best score so far are skipped.
Terms that many documents hold are kept as matrices, so that a block is scored
for all queries that need it at once; the others as plain lists.

These sums are in single precision and only rule documents out, by more than
their rounding can amount to. What is left is scored again in double precision,
term by term in the order of the terms' hashes, so that documents with the same
words have the same score in every shard.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedmart.llm.imatch import document_frequencies
from feedmart.llm.tables import stored

K1, B = 1.2, 0.75
BLOCK = 128
SHARD_DOCS = 16_000
QUERY_BLOCK = 50_000
"""Queries that one task holds; all documents are sent once for each block of queries."""
PARTS, PART_DOCS = 12, 128_000
"""Least number of parts, and about how many documents one has at most; all queries are sent once for each part."""
COMMON = 16
"""Terms in at least one of 16 documents of a shard are kept as matrices."""
BATCH = 128
"""So many queries are scored together."""
STEP = 0.0011
"""A little more than the last decimal of a score."""
ROUNDING = float(np.finfo(np.float32).eps)
"""For each summed term, a score in single precision is off by less than half this share."""
RESCORED = 500
"""So many documents are scored again at once."""


def counted_terms(docs: DataFrame) -> DataFrame:
    """(doc_id, length, terms, times): hashes of the distinct words of each text and how often it has them.

    A-Z is lower-cased and words lie between ASCII white space. Both lists are
    binary, 64-bit and 32-bit integers, and ordered by hash.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = Counter((text.as_py() or "").encode().lower().split())
                terms, times = np.fromiter(map(xxh64_intdigest, found), "<u8", len(found)), np.fromiter(found.values(), "<i4", len(found))
                order = np.argsort(terms)
                rows.append((found.total(), terms[order].tobytes(), times[order].tobytes()))
            columns = zip(*rows, strict=True) if rows else [()] * 3
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True))],
                                  ["doc_id", "length", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, length long, terms binary, times binary")


def _term_rows(queries: DataFrame) -> DataFrame:
    """(query_id, term, times) for each term of each query."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, 200) for batch in batches for at in range(0, batch.num_rows, 200)):
            terms, times = (np.frombuffer(b"".join(batch[c].to_pylist()), kind) for c, kind in (("terms", "<i8"), ("times", "<i4")))
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(t.as_py()) // 8 for t in batch["terms"]])
            yield pa.record_batch([pa.array(ids), pa.array(terms), pa.array(times)], ["query_id", "term", "times"])

    return queries.select("doc_id", "terms", "times").mapInArrow(explode, "query_id long, term long, times int")


class Shard:
    """The index of some documents: weights of the wanted terms in them, without the terms' rarity."""

    def __init__(self, docs: pa.Table, mean_length: float, wanted: np.ndarray):
        length = docs["length"].to_numpy()
        order = np.lexsort((docs["doc_id"].to_numpy(), length))
        self.size = len(order)
        self.blocks = -(-self.size // BLOCK)
        self.ids = docs["doc_id"].to_numpy()[order]
        place = np.empty(self.size, np.int32)
        place[order] = np.arange(self.size)
        self.norm = K1 * (1 - B + B * length / max(mean_length, 1e-9))
        norm = self.norm.astype(np.float32)
        lists, own, row = [], [], 0
        for batch in docs.select(["terms", "times"]).to_batches(max_chunksize=500):
            sizes = [len(t.as_py()) // 8 for t in batch["terms"]]
            terms, times = (np.frombuffer(b"".join(batch[c].to_pylist()), kind) for c, kind in (("terms", "<i8"), ("times", "<i4")))
            owner = np.repeat(np.arange(row, row + len(sizes)), sizes)
            at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
            used = wanted[at] == terms
            at, owner, times = at[used], owner[used], times[used]
            own.append((times, np.bincount(owner - row, minlength=len(sizes))))
            times = times.astype(np.float32)
            lists.append((at.astype(np.int32), place[owner], times * np.float32(K1 + 1) / (times + norm[owner])))
            row += len(sizes)
        numbers, self.docs, self.weights = map(np.concatenate, zip(*lists, strict=True))
        self.rows, self.row_terms = order, numbers  # each document's own terms, for exact scores
        self.row_times, self.row_sizes = map(np.concatenate, zip(*own, strict=True))
        self.row_starts = np.cumsum(self.row_sizes) - self.row_sizes
        self.asked = np.zeros(len(wanted))
        by_term = np.argsort(numbers, kind="stable")
        self.docs, self.weights = self.docs[by_term], self.weights[by_term]
        self.counts = np.bincount(numbers, minlength=len(wanted))
        self.starts = np.cumsum(self.counts) - self.counts
        common = np.flatnonzero(self.counts * COMMON >= self.size)
        self.row = np.full(len(wanted), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), self.blocks * BLOCK), np.float32)
        for k, term in enumerate(common):
            at = slice(self.starts[term], self.starts[term] + self.counts[term])
            self.common[k, self.docs[at]] = self.weights[at]
        self.most = self.common.reshape(len(common), self.blocks, BLOCK).max(axis=2) if self.size else self.common

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids and scores, to three decimals, of the `k` best documents for each query of wanted terms' numbers and weights.

        Documents that score less than the query's `least` may be missing.
        """
        scores = np.zeros((len(queries), self.blocks * BLOCK), np.float32)
        needs = np.zeros((len(queries), len(self.common)), np.float32)
        held, off = [], np.zeros(len(queries))
        for q, (at, weights) in enumerate(queries):
            there = self.counts[at] > 0
            at, weights = at[there], weights[there]
            held.append((at, weights))
            off[q] = ROUNDING * (len(at) + 8)  # a few roundings lie in the weights themselves
            weights = weights.astype(np.float32)
            rare = self.row[at] < 0
            needs[q, self.row[at[~rare]]] = weights[~rare]
            counts = self.counts[at[rare]]
            places = np.repeat(self.starts[at[rare]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            scores[q] = np.bincount(self.docs[places], self.weights[places] * np.repeat(weights[rare], counts), self.blocks * BLOCK)
        scores[:, self.size:] = -np.inf
        tiled = scores.reshape(len(queries), self.blocks, BLOCK)
        bound = needs @ self.most + tiled.max(axis=2)
        first = np.argsort(-bound, axis=1)[:, :k // BLOCK + 2]  # the most promising blocks set the bar
        chosen = np.zeros(bound.shape, bool)
        np.put_along_axis(chosen, first, True, axis=1)
        self._complete(tiled, needs, chosen)
        seen = np.take_along_axis(tiled, first[:, :, None], axis=1).reshape(len(queries), -1)
        bar = np.partition(seen, -k, axis=1)[:, -k] if seen.shape[1] >= k else np.full(len(queries), -np.inf)
        bar = np.maximum(bar, least) * (1 - off) - STEP  # scores that differ by less may be equal once they are rounded
        rest = ~chosen & (bound * (1 + 2 * off[:, None]) >= bar[:, None])
        self._complete(tiled, needs, rest)
        good = (chosen | rest) & (tiled.max(axis=2) >= bar[:, None])
        for q in range(len(queries)):
            blocks = np.flatnonzero(good[q])
            found = tiled[q, blocks]
            row, place = np.nonzero((found >= bar[q]) & (found > 0))
            found, places = found[row, place], blocks[row] * BLOCK + place
            if len(found) > k:
                places = places[found >= float(np.partition(found, -k)[-k]) * (1 - off[q]) - STEP]
            if not len(places):
                yield self.ids[:0], np.zeros(0)
                continue
            ids, exact = self.ids[places], self._exact(places, *held[q]).round(3)
            best = np.lexsort((ids, -exact))[:k]
            yield ids[best], exact[best]

    def _exact(self, places: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The scores of the documents at some places, summed in the order of their own terms."""
        self.asked[terms] = weights
        scores = [np.zeros(0)]
        for at in range(0, len(places), RESCORED):
            rows = self.rows[places[at:at + RESCORED]]
            sizes = self.row_sizes[rows]
            where = np.repeat(self.row_starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            times = self.row_times[where]
            parts = self.asked[self.row_terms[where]] * (times * (K1 + 1) / (times + np.repeat(self.norm[rows], sizes)))
            scores.append(np.bincount(np.repeat(np.arange(len(rows)), sizes), parts, len(rows)))
        self.asked[terms] = 0
        return np.concatenate(scores)

    def _complete(self, scores: np.ndarray, needs: np.ndarray, chosen: np.ndarray) -> None:
        """Adds the common terms' weights in the chosen blocks of each query."""
        for block in np.flatnonzero(chosen.any(axis=0)):
            rows = np.flatnonzero(chosen[:, block])
            scores[rows, block] += (needs if len(rows) == len(needs) else needs[rows]) @ self.common[:, block * BLOCK:(block + 1) * BLOCK]


class Best:
    """The best documents so far for each of some queries."""

    def __init__(self, queries: pa.Table, k: int):
        self.k, self.ids = k, queries["doc_id"].to_numpy()
        terms, weights = (queries[c].combine_chunks() for c in ("asked", "weights"))
        self.wanted, numbers = np.unique(terms.flatten().to_numpy(), return_inverse=True)
        ends = np.cumsum(terms.value_lengths().to_numpy())[:-1]
        self.queries = list(zip(np.split(numbers.astype(np.int32), ends), np.split(weights.flatten().to_numpy(), ends), strict=True))
        self.found = [(np.zeros(0, np.int64), np.zeros(0))] * len(self.ids)
        self.least = np.full(len(self.ids), -np.inf)

    def add(self, docs: pa.Table, mean_length: float) -> None:
        """Searches more documents."""
        shard = Shard(docs, mean_length, self.wanted)
        for at in range(0, len(self.ids), BATCH):
            some = slice(at, at + BATCH)
            for q, (ids, scores) in enumerate(shard.search(self.queries[some], self.k, self.least[some]), at):
                if len(ids):
                    ids, scores = (np.concatenate(both) for both in zip(self.found[q], (ids, scores), strict=True))
                    best = np.lexsort((ids, -scores))[:self.k]
                    self.found[q] = ids[best], scores[best]
                    if len(best) == self.k:
                        self.least[q] = scores[best[-1]]

    def rows(self) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.ids), 1000):
            ids, scores = zip(*self.found[at:at + 1000], strict=True)
            queries = np.repeat(self.ids[at:at + 1000], [len(i) for i in ids])
            yield pa.record_batch([pa.array(queries), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], ["query_id", "doc_id", "score"])


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score): the `k` documents with the highest BM25 scores for each query.

    Both tables have `doc_id` and `text`; a whole text is a query, and a word
    that it repeats counts as often. Documents that share no word with it don't
    match. Of equal scores, to three decimals, the smaller doc_id comes first.
    Rows with a null doc_id can't be named and are left out, null texts match
    nothing, and of repeated rows each is a document.
    """
    docs, queries = docs.filter("doc_id is not null"), queries.filter("doc_id is not null")
    spark, asked = docs.sparkSession, stored(counted_terms(queries).dropDuplicates(["doc_id"]))
    indexed = counted_terms(docs)
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    total, length = docs.select(F.count("*"), F.coalesce(F.avg(F.size(words)), F.lit(0.0))).first()
    weight = F.col("times") * F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = stored(_term_rows(asked).join(document_frequencies(docs), "term").groupBy("query_id").agg(F.collect_list("term").alias("terms"), F.collect_list(weight).alias("weights")))

    parts, blocks = max(PARTS, -(-total // PART_DOCS)), max(1, -(-asked.count() // QUERY_BLOCK))
    part_docs = 1.05 * total / parts  # parts differ a little in size
    shard_docs = part_docs / max(1, round(part_docs / SHARD_DOCS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, *cols: F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")
    left = indexed.withColumn("part", dealt(parts, "doc_id", "terms")).withColumn("block", every(blocks))
    right = (weighted.select(F.col("query_id").alias("doc_id"), F.col("terms").alias("asked"), "weights")
             .withColumn("block", dealt(blocks, "doc_id")).withColumn("part", every(parts)))
    # Each part and block has a partition of its own, in which the queries come first.
    both = (right.unionByName(left, allowMissingColumns=True).repartitionById(parts * blocks, F.col("part") * blocks + F.col("block"))
            .sortWithinPartitions(F.col("asked").isNull()).select("doc_id", "asked", "weights", "length", "terms", "times"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, docs, best = [], [], None
        for batch in batches:
            asking = batch.num_rows - batch["asked"].null_count
            queries_here, docs_here = batch.slice(0, asking), batch.slice(asking)
            if queries_here.num_rows:
                queries.append(queries_here.select(["doc_id", "asked", "weights"]))
            if docs_here.num_rows and queries:
                best = best or Best(pa.Table.from_batches(queries), k)
                docs.append(docs_here.select(["doc_id", "length", "terms", "times"]))
                if sum(d.num_rows for d in docs) >= shard_docs:
                    best.add(pa.Table.from_batches(docs), length)
                    docs = []
                    pa.default_memory_pool().release_unused()
        if docs:
            best.add(pa.Table.from_batches(docs), length)
        if best:
            yield from best.rows()

    top = both.mapInArrow(search, "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return top.select("query_id", rank.alias("rank"), "doc_id", "score").filter(F.col("rank") <= k)
