"""Spelling variants against all pairs, on words made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from paddock.llm import spellings


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("round_words", [10_000_000, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, round_words):
    monkeypatch.setattr(spellings, "ROUND_WORDS", round_words)
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé÷", k=rng.randint(5, 7))): rng.randint(3, 40) for _ in range(300)}
    counts |= {"y" * 3000: 3, "y" * 2999: 9, "lonely": 5}
    rows = [(i, " ".join([w if w[0] != "a" else "A" + w[1:]] * n) + " 12 four Àb", "clash") for i, (w, n) in
            enumerate(counts.items())]
    docs = spark.createDataFrame([*rows, (-1, None, None), (-2, "", None)], "n long, text string, word string")
    got = {r.word: r for r in spellings.spelling_variants(docs).collect()}
    form = {}
    for word, n in counts.items():
        near = [o for o in counts if _one_edit(word, o)]
        best = min(near, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 2 * n:
            form[word] = best
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), form.get(word))
        assert got[word].form_n == counts.get(form.get(word))
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        assert got[word].root == root
    assert set(got) == set(counts)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",), ("rareword",)], "text string")
    assert spellings.spelling_variants(docs).count() == 0
    assert spellings.spelling_variants(docs.where(F.lit(False))).count() == 0
