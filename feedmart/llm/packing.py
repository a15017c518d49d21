"""Best-fit packing of tokenized documents into training sequences of a fixed length.

A document is its ids and one end id. One that is longer than a sequence is
cut into full sequences, with a shorter piece in front. Pieces are dealt to
groups of bounded size by a hash, and each group is packed by best-two-fit: a
sequence is filled greedily with the longest pieces that still fit; then its
smallest piece makes room for two pieces that fill the gap more tightly, if
there are such. Only a group's last sequences stay partly empty, so the number
of groups costs next to nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.llm.byte_bpe import SPLIT_PATTERN, byte_characters


@lru_cache(2)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Gives a text's ids by the byte-level BPE tokenizer in a `tokenizers` file.

    Another library finds the same ids in a third of the time. It takes a
    token's id for its rank, so ids must follow the order of the merges. Texts
    that it refuses, with millions of blanks in a row, go to `tokenizers` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    names = {c: b for b, c in enumerate(byte_characters())}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {path} don't follow the order of its merges")
    merged = set(merged)
    ordinary = {t: i for t, i in model["vocab"].items() if len(t) == 1 or i in merged}
    ranks = {bytes(map(names.__getitem__, t)): i for t, i in ordinary.items()}
    fast, whole = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), Tokenizer.from_file(path)
    whole.encode_special_tokens = True  # in a text, the name of a special token is ordinary text

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids in pieces of at most `capacity`.

    A null text counts as empty and still has its end id. `ids` holds
    little-endian unsigned 32-bit integers. `tokenizer_file` is a path that
    every executor can open. Repeated rows each give their own pieces.
    """
    names = ["doc_id", "piece", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4").tobytes()
                total = len(ids) // 4
                starts = [0, *range((total - 1) % capacity + 1, total, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True))]
                size += len(ids)
                if size > 4_000_000:
                    yield record_batch(rows)
                    rows, size = [], 0
            yield record_batch(rows)
            pa.default_memory_pool().release_unused()

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence, from 0, and the offset there of each piece.

    Among pieces of equal length, the first comes first. A set of lengths is
    an integer whose bits say which lengths are still unpacked, so the longest
    one that fits is its highest bit below a mask.
    """
    if len(lengths) and (lengths.max() > capacity or lengths.min() < 1):
        raise ValueError(f"a piece must have 1 to {capacity} tokens")
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    following = np.concatenate([[0], np.cumsum(left)[:-1]]).tolist()
    there = sum(1 << int(x) for x in np.flatnonzero(left))
    left = left.tolist()
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(length: int) -> int:
        nonlocal there
        left[length] -= 1
        if not left[length]:
            there ^= 1 << length
        return length

    number = 0
    while there:
        chosen, gap = [], capacity
        while fits := there & ((2 << gap) - 1):
            chosen.append(take(fits.bit_length() - 1))
            gap -= chosen[-1]
        if gap and there.bit_count() and (pair := _tighter_pair(left, there, gap + chosen[-1], chosen[-1])):
            small = chosen.pop()
            chosen += [take(pair[0]), take(pair[1])]
            left[small] += 1
            there |= 1 << small
        at = 0
        for length in chosen:
            row = order[following[length]]
            following[length] += 1
            sequence[row], offset[row] = number, at
            at += length
        number += 1
    return sequence, offset


def _tighter_pair(left: list[int], there: int, room: int, small: int) -> tuple[int, int] | None:
    """Two unpacked lengths with the largest sum above `small` and up to `room`."""
    best, pair, candidates = small, None, there & ((1 << room) - 1)
    while candidates:
        a = candidates.bit_length() - 1
        candidates ^= 1 << a
        if 2 * a <= best:
            break
        others = (there if left[a] > 1 else there ^ (1 << a)) & ((2 << min(a, room - a)) - 1)
        if others and a + others.bit_length() - 1 > best:
            best, pair = a + others.bit_length() - 1, (a, others.bit_length() - 1)
            if best == room:
                break
    return pair


def pack(pieces: DataFrame, groups: int, capacity: int = 2048) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces with a `length`; other columns are kept.

    `groups` tasks' worth of pieces are packed independently; choose it so that
    the pieces of a group fit in a task's memory (`group_count`). A sequence_id
    is unique over all groups. No pieces give no sequences.
    """
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def packed(table: pa.Table) -> pa.Table:
        group = table["_group"][0].as_py()
        table = table.drop_columns(["_group"])
        sequence, offset = best_two_fit(table["length"].to_numpy(), capacity)
        return table.append_column("sequence_id", pa.array(sequence + (group << 40))).append_column("offset", pa.array(offset))

    fixed = [c for c, kind in pieces.dtypes if kind in ("bigint", "int")]
    return (pieces.withColumn("_group", F.pmod(F.xxhash64(*fixed), F.lit(groups)))
            .groupBy("_group").applyInArrow(packed, schema))


def group_count(documents: int, in_group: int = 8_000) -> int:
    """Groups of about `in_group` documents each."""
    return max(1, round(documents / in_group))


def sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """`docs` as packed sequences: each piece with its `ids`, `sequence_id` and `offset` there."""
    return pack(token_pieces(docs, tokenizer_file, capacity), group_count(docs.count()), capacity)
