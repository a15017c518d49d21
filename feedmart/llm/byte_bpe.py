"""Byte-level BPE: whole texts to token ids and back, with the `tokenizers` library over Arrow batches.

A file of ranks (base64 token, rank) is turned into a tokenizer of that
library. Its vocabulary is text, so each byte is written as one printable
character; two neighbouring tokens merge where their joined bytes are a token,
lowest rank first, and a match of the split pattern that is a token itself
stays whole.

Decoding reverses that table byte by byte. A character whose bytes lie in
several tokens is therefore put together again, and any ids give back exactly
the bytes that they stand for.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.llm.encoding import WordCacheEncoder

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if visible in Latin-1, else from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def tokenizer_of(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A tokenizer that merges by `ranks` within each match of `pattern`."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    table = byte_characters()
    text = {token: "".join(table[b] for b in token) for token in ranks}
    merges = [(text[token[:k]], text[token[k:]])
              for token in sorted(ranks, key=ranks.get) for k in range(len(token) - 1, 0, -1)
              if token[:k] in ranks and token[k:] in ranks]
    made = Tokenizer(models.BPE(vocab={text[t]: rank for t, rank in ranks.items()}, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return made


@lru_cache(2)
def _encoder(path: str) -> WordCacheEncoder:
    return WordCacheEncoder(tokenizer_of(read_ranks(path)))


@lru_cache(2)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def decode(ids: bytes | None, ranks_file: str) -> bytes:
    """The bytes that ids stand for; they are little-endian unsigned 32-bit integers."""
    return b"".join(map(_token_bytes(ranks_file).__getitem__, memoryview(ids or b"").cast("I")))


def encode(text: Column, ranks_file: str) -> Column:
    """(ids, decoded) of a text: its ids as little-endian unsigned 32-bit integers, and the bytes decoded from them.

    Both are binary values, empty for a null or empty text. `ranks_file` is a
    path that every executor can open.
    """
    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks_file)
        for texts in batches:
            ids = pa.array((encoder.encode(t.as_py()) for t in texts), pa.binary())
            yield pa.StructArray.from_arrays([ids, pa.array((decode(i.as_py(), ranks_file) for i in ids), pa.binary())], ["ids", "decoded"])
            pa.default_memory_pool().release_unused()

    return encoded(text)


def token_spans(text: str | None, ranks_file: str) -> list[tuple[int, int, int]]:
    """(id, start, end) of each token in code points; tokens that share a character overlap there."""
    found = _encoder(ranks_file).tokenizer.encode(text or "", add_special_tokens=False)
    return [(i, *span) for i, span in zip(found.ids, found.offsets, strict=True)]
