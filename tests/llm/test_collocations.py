"""Phrase mining against counts of every phrase in a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedmart.llm import collocations
from feedmart.llm.collocations import count_pairs


def brute_force(docs, longest=4, least=30, top=2_000, absorbed=80) -> set[tuple]:
    counts = defaultdict(Counter)
    for lang, text in docs:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for w in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k:k + w]) for k in range(len(words) - w + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {q[i:j] for q, n in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                if j - i < len(q) and 100 * n >= absorbed * f[q[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in gone:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        total = sum(n for p, n in f.items() if len(p) == 1)
        out |= {(lang, k, p.decode(), -a, l, r, total, -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.mark.parametrize("tokens, tile", [(4_000_000, 9), (700, 2)])
def test_phrases_equal_those_of_plain_counts(spark, monkeypatch, tokens, tile):
    monkeypatch.setattr(collocations, "TOKENS", tokens)
    monkeypatch.setattr(collocations, "TILE", tile)
    r = random.Random(3)
    words = [*"abcdefgh", "New York", "new york city", "É", "é", "x\x1cy", "red, green", "end.\tof line\n", "a  b"]
    docs = [(r.choice(["en", "de", None]), " ".join(r.choices(words, range(20, 20 - len(words), -1), k=r.randint(0, 60)))) for _ in range(400)]
    docs += [("en", None), (None, ""), ("fr", ". , ;"), ("en", "a b " * 3000)]
    df = spark.createDataFrame([(k, t, lang, k) for k, (lang, t) in enumerate(docs)], "doc_id long, text string, lang string, n long").repartition(3)
    for top in (2_000, 15):
        got = {tuple(x) for x in collocations.collocations(df, top=top).collect()}
        assert got == brute_force(docs, top=top)


def test_nothing_frequent_gives_no_phrase(odd_docs, no_docs):
    assert collocations.collocations(no_docs).count() == 0
    assert collocations.collocations(odd_docs).count() == 0


def test_tiles_and_sorted_pairs_count_alike(monkeypatch):
    monkeypatch.setattr(collocations, "TILE", 3)
    random_ = np.random.default_rng(2)
    left, right = np.minimum(random_.geometric(0.05, (2, 5_000)), 200)
    lefts, rights, times, which = count_pairs(left, right)
    assert {(a, b): n for a, b, n in zip(lefts.tolist(), rights.tolist(), times.tolist(), strict=True)} == Counter(zip(left.tolist(), right.tolist(), strict=True))
    assert (lefts[which] == left).all() and (rights[which] == right).all()
    assert (times >= 1).all() and len(times) == len(set(zip(lefts.tolist(), rights.tolist(), strict=True)))
