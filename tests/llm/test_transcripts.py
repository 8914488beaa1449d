"""Speakers of invented chat turns: which lines begin one, and roles across blocks."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from paddock.llm import transcripts

KINDS = "conv_id long, turn long, role string, text string, part string, block string"


@pytest.mark.parametrize("text", [
    "A | B\nA | C\nQ | D", "Brand: Foo\nModel: X200\nColour: red", "Model: X200", "Answer\n42 is the answer", "| A | B |\n| Q | C |",
])
def test_lines_that_only_look_like_speakers_stay(text):
    assert transcripts.split_speakers(None, text) == [(-1, text)]


@pytest.mark.parametrize("text, want", [
    ("User: Hi\nAssistant: Hello", [(1, "Hi"), (2, "Hello")]),
    ("Q: Why?\nA: So.\nA | B", [(1, "Why?"), (2, "So.\nA | B")]),
    ("As said:\nHuman: Which?\nAI: Model: X200", [(-1, "As said:"), (1, "Which?"), (2, "Model: X200")]),
    ("<|system|>\nBe kind.\n<|user|>\nHi", [(0, "Be kind."), (1, "Hi")]),
])
def test_speakers_are_split(text, want):
    assert transcripts.split_speakers("", text) == want
    assert transcripts.split_speakers("user", text) == [(1, text)]


def test_block_roles_lie_on_the_best_path():
    rng = np.random.default_rng(0)
    for size in (1, 2, 4):
        scores = [rng.normal(size=(4, 3)) for _ in range(size)]
        total = lambda path: sum(s[r, e] for s, r, e in zip(scores, (3, *path), path))
        best = max(itertools.product(range(3), repeat=size), key=total)
        assert transcripts.block_roles(scores) == list(zip((None, *best), best))


def test_long_conversations_are_decoded_in_blocks(spark):
    rng = random.Random(3)
    rows = [(c, i, rng.choice(["user", "assistant", None, "?"]), rng.choice(["Yes?", "It is so. " * 40, None, ""]), "x", "y")
            for c, n in ((None, 30), (1, 900), (2, 3), (3, 200)) for i in range(n)]
    turns = spark.createDataFrame(rows, KINDS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.conv_id, r.turn): r.role for r in transcripts.format_conversations(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    kinds, want = transcripts.fit_line_kinds(turns), {}
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        decoder, settled = transcripts.Decoder(), []
        for conv, turn, role, text, *_ in group:
            known = role in transcripts.ROLES
            marked = transcripts.ROLES.index(role) if known else -1
            settled += decoder.add(transcripts.evidence(kinds, marked, known, transcripts.line_kind(text or "")), (conv, turn))
        want |= {row: transcripts.ROLES[role] for role, row in settled + decoder.finish()}
    assert got == want and len(got) == len(rows)


def test_no_turns(spark):
    assert transcripts.format_conversations(spark.createDataFrame([], KINDS)).count() == 0
