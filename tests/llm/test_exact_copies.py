"""Exact copies against a plain grouping, on texts made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import exact_copies


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(1)
    for values in ([0], [7], [0, 1, 2, 3], [2**61], rng.integers(0, 2**40, 5000), rng.integers(0, 9000, 5000)):
        values = np.unique(np.array(values, dtype=np.uint64))
        assert (exact_copies.golomb_decode(len(values), *exact_copies.golomb_encode(values)) == values).all()


def test_groups_equal_a_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "SENT", 100)
    texts = [None, "", " ", "a", "A", "a\n", "é", "é", "x" * 200_000] + ["common"] * 300 + [f"t{i // 2}" for i in range(99)]
    rows = [(i * 7 % 1000, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, row int").repartition(7)
    got = {r.doc_id: r for r in exact_copies.exact_copies(docs).collect()}
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert got[i][1:] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())


def test_repeated_and_missing_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_copies.exact_copies(docs)
    assert got.where("kept").count() == 2
    assert {(r.keep_id, r.group_size) for r in got.where("kept").collect()} == {(1, 3), (None, 2)}
    assert exact_copies.exact_copies(docs.where(F.lit(False))).count() == 0
