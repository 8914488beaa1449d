"""The trie of conversation openings against one built turn by turn. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from paddock.llm import prefix_trie


def _plain_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    totals: dict[tuple, tuple[int, int, int]] = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[p] for p in totals if len(p) == len(path) + 1 and p[:-1] == path]
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        totals[path] = (len(below), sum(t[1] for t in below) or 1, sum(t[2] for t in below) + own)
    out = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == path)
        up = min(members[path[:-1]]) if path else None
        out.add((min(convs), len(path), up, len(convs), *totals[path], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [1_000_000, 9])
def test_trie_equals_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    rng = random.Random(block)
    convs = {c: tuple((rng.choice(["user", ""]), rng.choice(["hello there", "", "a b c"])) for _ in range(rng.randint(1, 5)))
             for c in range(120)}
    convs |= {c: (("user", "the same"), ("assistant", "answer")) for c in range(200, 260)}
    convs[300] = tuple(("user", "on and on") for _ in range(400))
    rows = [(c, t, role or None, text or None, 1) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if t == 0 else t, *rest) for c, t, *rest in rows] + [(None, 0, "user", "nobody's", 1)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    got = prefix_trie.prefix_trie(prefix_trie.conversation_turns(table)).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == _plain_trie(convs)


def test_conversations_without_turns(spark):
    turns = "conv_id long, turns array<struct<digest: binary, words: long>>"
    got = prefix_trie.prefix_trie(spark.createDataFrame([(5, []), (12, [])], turns)).collect()
    assert [tuple(r) for r in got] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,12").hexdigest())]
    assert prefix_trie.prefix_trie(spark.createDataFrame([], turns).where(F.lit(True))).count() == 0
