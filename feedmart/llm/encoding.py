"""Token ids of whole texts, each distinct word encoded once and then looked up.

Byte-level BPE tokenizers split a text by a pattern before they merge bytes,
and that pattern always starts a new match at a blank followed by a visible
character. A text may therefore be cut before each such blank and its parts
encoded separately, with the same ids. Parts repeat a lot, so a cache of
their ids saves most of the work; what is not in the cache goes through the
`tokenizers` library itself.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa

CUT = re.compile(r" (?=[^\s᠎​-‏⁠﻿])")
"""Blank before a visible character; odd invisible ones are left uncut to be safe."""

WORD = re.compile(r".*?[^\W\d_]+(?!\w)|.+", re.DOTALL)
"""Up to the end of a run of letters that no digit follows."""


def text_parts(texts: pa.Array, most: int = 500_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about `most` characters; the last may be empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size > most:
            yield part
            part, size = [], 0
    yield part


class _Cache(dict):
    """Ids by text, made by `encode` when first asked for; emptied when it holds `most` entries."""

    def __init__(self, encode: Callable[[str], bytes], most: int, longest: int):
        super().__init__()
        self.encode, self.most, self.longest = encode, most, longest

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[text] = ids
        return ids


class WordCacheEncoder:
    """Encodes texts to ids stored as little-endian unsigned 32-bit integers.

    Parts are cached at two levels: as they stand between blanks, and cut once
    more behind each run of letters, where a match ends as well. Each level
    keeps `cached` entries at most, none longer than `longest` characters.
    """

    def __init__(self, tokenizer, cached: int = 300_000, longest: int = 64):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer, self.longest = tokenizer, longest
        self.words = _Cache(self._whole, cached, longest)
        self.parts = _Cache(self._part, cached, longest)

    def _whole(self, text: str) -> bytes:
        """What the tokenizer itself makes of a text."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        """The ids of a part with the blank before it."""
        if len(part) > self.longest:
            return self._whole(" " + part)
        return b"".join(map(self.words.__getitem__, WORD.findall(" " + part)))

    def encode(self, text: str | None) -> bytes:
        first, *rest = CUT.split(text or "")
        return self.words[first] + b"".join(map(self.parts.__getitem__, rest))
