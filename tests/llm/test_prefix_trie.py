"""The prefix trie against one built of dictionaries, in one shard and in many."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from feedmart.llm.prefix_trie import prefix_trie, turn_paths


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    figures, rows = {}, []
    for p in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        own = children[p]
        figures[p] = (sum(figures[x][0] for x in own) or 1, sum(figures[x][1] for x in own) + (len(members[p]) - 1) * words)
        ends = ",".join(str(c) for c in sorted(c for c in members[p] if len(conversations[c]) == len(p)))
        rows.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(own), *figures[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def nodes(spark, conversations, turns_in_shard):
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    paths = turn_paths(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    return sorted((tuple(r) for r in prefix_trie(paths, turns_in_shard).collect()), key=repr)


@pytest.mark.parametrize("turns_in_shard", [10**9, 150, 40])
def test_every_node_has_the_figures_of_a_plain_trie(spark, turns_in_shard):
    r = random.Random(5)
    turn = lambda: (r.choice(["user", "assistant"]), " ".join(r.choices("ab", k=r.randint(0, 2))))
    # Made up for the test: short turns that often agree, many equal conversations, two long ones that part late
    conversations = {c: [turn() for _ in range(r.randint(1, 5))] for c in r.sample(range(1000), 120)}
    conversations |= {c: [("user", "hello there"), ("assistant", "hi")] for c in range(2000, 2060)}
    long = [("user", str(k % 3)) for k in range(70)]
    conversations |= {3000: long, 3001: long[:40], 3002: long[:16], 3003: long[:40] + [("user", "x y")], 3004: long[:32], 3005: long[:16]}
    assert nodes(spark, conversations, turns_in_shard) == brute_force(conversations)


def test_odd_turns_have_a_defined_place(spark):
    rows = [(1, None, None, None, 1), (1, 0, "user", "a b", 1), (1, 0, "user", "a b", 1), (2, 0, "", "", 1), (None, 0, "user", "lost", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, words int")
    got = sorted((tuple(r) for r in prefix_trie(turn_paths(turns)).collect()), key=repr)
    assert got == brute_force({1: [("", ""), ("user", "a b"), ("user", "a b")], 2: [("", "")]})
    assert prefix_trie(turn_paths(turns.limit(0))).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(7, b"", []), (4, b"", []), (5, b"0123456789abcdef", [3])], "conv_id long, path binary, words array<int>")
    got = sorted((r.depth, r.conv_id, r.n_convs, r.ends_sha256) for r in prefix_trie(paths).collect())
    assert got == [(0, 4, 3, hashlib.sha256(b"4,7").hexdigest()), (1, 5, 1, hashlib.sha256(b"5").hexdigest())]
