"""The trie of conversation prefixes: which openings are shared, by how many, and what sharing them saves.

Conversations are dealt to shards by ranges of their turns, so that equal
openings lie side by side. A shard gives each different turn a number and puts
its conversations into matrices of turn numbers, padded with zeros and sorted.
Where a row differs from the one above in a column or any column before, a node
of that depth starts; sums between starts give the node's figures. Nodes that
hold the first or last conversation of a shard may go on in the next one. They
are few, and are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import stored

TURN_BYTES = 16
WIDTH = 16
"""Columns of a matrix; longer conversations go on in further matrices without the shorter ones."""

NO_ENDS = hashlib.sha256().hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PART = NODE + ", key binary, parent_key binary, words long, ends binary"


def turn_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, words): each conversation's turns as 16 bytes of their digests, and the number of words of each.

    Turns are ordered by `turn`, null first; those with an equal `turn` by role
    and digest. A null role or text counts as empty, and rows without a conv_id
    are left out. One conversation must fit in a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"),
                    F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES).alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    grouped = turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.words").alias("words"))


def _sorted_rows(ids: np.ndarray, first: np.ndarray, lengths: np.ndarray, conv: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Matrices of `WIDTH` columns of turn numbers: (order, places, matrix, changes).

    `order` holds the rows sorted so far, `places` where in it the matrix's rows
    stand, and `changes` where a row differs from the one above up to a column.
    """
    order, places = np.arange(len(conv)), np.arange(len(conv))
    opening = np.zeros(len(conv), np.int64)
    at = 0
    while len(places):
        rows = order[places]
        columns = first[rows, None] + at + np.arange(WIDTH)
        matrix = np.where(at + np.arange(WIDTH) < lengths[rows, None], ids[np.minimum(columns, len(ids) - 1)], 0)
        by = np.lexsort((conv[rows], lengths[rows] > at + WIDTH, *matrix.T[::-1], opening))
        order[places], matrix = rows[by], matrix[by]
        changes = np.ones(matrix.shape, bool)
        changes[1:] = matrix[1:] != matrix[:-1]
        changes[1:, 0] |= opening[1:] != opening[:-1]
        np.logical_or.accumulate(changes, axis=1, out=changes)
        yield order, places, matrix, changes
        at += WIDTH
        further = lengths[order[places]] > at
        places, opening = places[further], np.cumsum(changes[:, -1])[further]


def _prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each prefix of a path, from none of its turns to all."""
    whole = hashlib.blake2b(digest_size=TURN_BYTES)
    keys = [whole.digest()]
    for k in range(0, len(path), TURN_BYTES):
        whole.update(path[k:k + TURN_BYTES])
        keys.append(whole.digest())
    return keys


def shard_nodes(table: pa.Table) -> pa.RecordBatch:
    """The nodes of one shard; those with a `key` may go on in other shards and lack the figures of each other."""
    conv, paths = table["conv_id"].to_numpy(), table["path"].to_pylist()
    lengths = np.array([len(p) // TURN_BYTES for p in paths])
    first = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(paths) or bytes(TURN_BYTES), ">u8").reshape(-1, 2).astype(np.uint64)
    words = np.fromiter((w for row in table["words"].to_pylist() for w in row), np.int64)
    by = np.lexsort((turns[:, 1], turns[:, 0]))
    ids = np.empty(len(turns), np.int64)
    ids[by] = 1 + np.cumsum(np.concatenate([[False], (turns[by][1:] != turns[by][:-1]).any(axis=1)]))

    # one entry for each depth: start and end row, smallest conversation, parent's place a depth above, words, ends
    found = [(np.array([0]), np.array([len(conv)]), np.array([conv.min()]), np.array([0]), np.array([0]), np.array([(lengths == 0).sum()]))]
    holder = np.zeros(len(conv), np.int64)  # each row's node at the last depth
    depth = 0
    for order, places, matrix, changes in _sorted_rows(ids, first, lengths, conv):
        for k in range(WIDTH):
            depth += 1
            starts = np.flatnonzero(changes[:, k])
            there = matrix[starts, k] > 0
            if not there.any():
                break
            rows, last = order[places], np.append(starts[1:], len(places)) - 1
            smallest = np.minimum.reduceat(conv[rows], starts)
            ends = np.add.reduceat((lengths[rows] == depth).astype(np.int64), starts)
            begin = places[starts[there]]
            found.append((begin, places[last[there]] + 1, smallest[there], holder[begin], words[first[rows[starts[there]]] + depth - 1], ends[there]))
            holder[places] = np.repeat(np.cumsum(there) - 1, last - starts + 1)
    conv = conv[order]
    keys = {0: _prefix_keys(paths[order[0]]), len(conv): _prefix_keys(paths[order[-1]])}

    out, below = [], None
    for depth in range(len(found) - 1, -1, -1):
        begin, end, smallest, parent, own_words, ends = found[depth]
        n, open_ = end - begin, (begin == 0) | (end == len(conv))
        children, leaves, saved = np.zeros((3, len(n)), np.int64)
        if below is not None:
            above, figures = below
            starts = np.flatnonzero(np.diff(above, prepend=-1))
            for total, part in zip((children, leaves, saved), figures, strict=True):
                total[above[starts]] = np.add.reduceat(part, starts)
        leaves += ~open_ & (children == 0)
        saved += np.where(open_, 0, (n - 1) * own_words)
        below = parent, [np.where(open_, 0, x) for x in (np.ones_like(n), leaves, saved)]
        named = [",".join(map(str, conv[a:a + m].tolist())).encode() if m else b"" for a, m in zip(begin.tolist(), ends.tolist(), strict=True)]
        key = [keys[0 if a == 0 else len(conv)][depth] if o else None for a, o in zip(begin.tolist(), open_.tolist(), strict=True)]
        above = found[depth - 1] if depth else None
        above_open = (above[0][parent] == 0) | (above[1][parent] == len(conv)) if depth else np.array([False])
        above_key = [keys[0 if a == 0 else len(conv)][depth - 1] if o else None for a, o in zip((above[0][parent] if depth else begin).tolist(), above_open.tolist(), strict=True)]
        out.append((smallest, np.full(len(n), depth), above[2][parent] if depth else smallest, n, children, leaves, saved,
                    [None if o else hashlib.sha256(x).hexdigest() if x else NO_ENDS for x, o in zip(named, open_.tolist(), strict=True)],
                    key, above_key, own_words, [x if o and x else None for x, o in zip(named, open_.tolist(), strict=True)]))
    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
    columns = [pa.array(np.concatenate(c) if kind == pa.int64() else [x for part in c for x in part], kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)]
    return pa.record_batch(columns, [c.split()[0] for c in PART.split(", ")])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if rows := [b for b in batches if b.num_rows]:
        yield shard_nodes(pa.Table.from_batches(rows))


def _joined(table: pa.Table) -> pa.Table:
    """The figures of nodes that lie in several shards, from those of their parts and of each other."""
    rows = sorted(table.to_pylist(), key=lambda r: -r["depth"])
    by_key = {r["key"]: r for r in rows}
    for r in rows:
        r["n_leaves"] += not r["n_children"]
        r["saved_tokens"] += (r["n_convs"] - 1) * r["words"]
        above = by_key.get(r["parent_key"])
        r["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
    return pa.Table.from_pylist([{c: r[c] for c in table.column_names} for r in rows], table.schema)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends_sha256) from sorted parts of the lists of ends, whatever their length."""
    key = whole = None
    for batch in batches:
        for k, part in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if k != key:
                if whole:
                    yield pa.record_batch([[key], [whole.hexdigest()]], ["key", "ends_sha256"])
                key, whole = k, hashlib.sha256(part)
            else:
                whole.update(b"," + part)
    if whole:
        yield pa.record_batch([[key], [whole.hexdigest()]], ["key", "ends_sha256"])


def prefix_trie(paths: DataFrame, turns_in_shard: int = 400_000) -> DataFrame:
    """One row for each node of the trie of `paths` (see `turn_paths`), from the root without turns (depth 0).

    A conversation belongs to the nodes of all its prefixes. conv_id: the
    smallest of the node's conversations; parent_conv_id: that of the node a
    turn above, null at the root; n_convs, n_children; n_leaves: nodes without
    children in the subtree, which includes its top; saved_tokens: words of the
    subtree's turns that need no repetition if each node is stored once;
    ends_sha256: SHA-256 of the ids that end at the node, ascending and joined
    by commas. Without conversations there is no node.
    """
    paths = stored(paths.select("conv_id", "path", "words"))
    size = paths.agg(F.coalesce(F.sum(F.size("words") + 1), F.lit(0))).first()[0]
    shards = paths.repartitionByRange(-(-size // turns_in_shard) or 1, "path", "conv_id")
    nodes = stored(shards.mapInArrow(_nodes, PART))

    names = [c.split()[0] for c in NODE.split(", ")]
    parts = nodes.filter("key is not null").groupBy("key", "parent_key", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    # two nodes of each depth and shard at most, so one task holds them
    shared = stored(parts.groupBy().applyInArrow(_joined, parts.schema))
    ends = (nodes.filter("ends is not null").select("key", "ends").repartition("key")
            .sortWithinPartitions("key", F.substring_index(F.col("ends").cast("string"), ",", 1).cast("long"))
            .mapInArrow(_ends, "key binary, ends_sha256 string"))
    whole = shared.join(ends, "key", "left").fillna(NO_ENDS, ["ends_sha256"]).select(names)
    own = nodes.filter("key is null")
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    below = own.filter("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("_above"))
    return whole.unionByName(below.select(names)).unionByName(own.filter("parent_key is null").select(names))
