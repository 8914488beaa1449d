"""Text operators against brute force and the tokenizers' own libraries, on rows
made up for the tests; secrets in them are invented."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from paddock.llm import mixing, quality, secrets, sentencepieces, simhash, token_counts, transcripts

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component string, size string"
TEXTS = [None, "", " \n", "one", "password = hunter22 and token:abc", "the same words again and again " * 9, "é🎉 " * 40,
         "x" * 50_000, "AKIA" + "Z9" * 10, "0123456789abcdef" * 3]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, each twice, with extra columns whose names the operators use too."""
    rows = [(i, t, None, f"s{i % 3}" if i % 4 else None, 0, "c", None) for i, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, COLUMNS)


def test_secrets_equal_regular_expressions():
    words = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token"))
    assign = re.compile(rf"""({words}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    pieces = ["password", "SECRET", "api_key", "=", ":", " ", '"', "AKIA", "AB12CD34EF56", "abc", "0123456789ab", "é", "🎉"]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secrets.find_secrets(text, secrets.BASE) == sorted(want)
    assert secrets.redact("a token=abcdef b") == "a [redacted] b"


def test_token_counts_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.token_counts(docs, path).collect():
        text = TEXTS[row.doc_id % len(TEXTS)] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


def test_near_duplicates_equal_all_pairs(spark, docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == len(TEXTS) * 2
    prints = {i: r.fingerprint % 2**64 for i, r in got.items()}
    group = {i: i for i in got}
    for _ in got:
        for i in got:
            group[i] = min(group[j] for j in got if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: r.component_id for i, r in got.items()} == group


def test_links_within_a_key_join_all_close_fingerprints():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 3)
    values = np.array([b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (40, 2))])
    a, b = simhash._joining_links(np.zeros(len(values), dtype=np.int64), values, 4)
    assert len(a) == len(values) - 3 and (np.bitwise_count(a ^ b) <= 4).all()


def test_sampled_segmentations_follow_their_chances():
    lattice = sentencepieces.Lattice(sentencepieces.default_model())
    found = sentencepieces.sample_segmentations(lattice, ["a the"] * 20_000, list(range(1, 20_001)), 2)
    first = Counter(tuple(f[0][0]) for f in found)
    chance = {tuple(ids): math.exp(p) for f in found for ids, p, _ in f}
    for ids, n in first.items():
        assert abs(n / len(found) - chance[ids]) < 0.015
    assert all(tuple(f[0][0]) != tuple(f[1][0]) for f in found)
    one, = sentencepieces.sample_segmentations(lattice, ["the"], [5], 50)
    assert len({tuple(ids) for ids, _, _ in one}) == len(one)
    assert sum(math.exp(p) for _, p, _ in one) == pytest.approx(1)


def test_encoding_comes_back(spark, docs):
    model = sentencepieces.default_model()
    encoded = sentencepieces.encode_samples(docs, model)
    for row in sentencepieces.decode_pieces(encoded, model).collect():
        assert row.text == (TEXTS[row.doc_id % len(TEXTS)] or "")


def test_stored_documents_are_encoded_and_decoded(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sentencepieces.document_pieces(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS) * 2))
    assert all(r.text == (TEXTS[r.doc_id % len(TEXTS)] or "") for r in rows)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i * 7919 % 300), "big" if i % 3 else f"s{i % 4}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs).toPandas()
    sums = mixed.assign(taken=mixed["size"] * mixed.copies).groupby("source").agg({"target": "max", "taken": "sum"})
    assert mixed.copies.max() <= 3 and (abs(sums.taken / sums.target - 1) < 0.01).all()
    assert sums.target.sum() == pytest.approx(mixed["size"].sum())


def test_small_sources_meet_targets_beside_a_large_one(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "w " * int(n), "large" if i < 4500 else f"s{i % 8}") for i, n in enumerate(rng.lognormal(3.5, 1, 7700))]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    sums = mixed.assign(taken=mixed["size"] * mixed.copies).groupby("source").agg({"target": "max", "taken": "sum"})
    assert abs(sums.taken / sums.target - 1).mean() < 0.0005


def test_flight_keeps_totals():
    rng = np.random.default_rng(3)
    share, size = rng.random(500), rng.integers(1, 900, 500).astype(float)
    flown = mixing.fly(share, size, rng)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert flown.sum() == pytest.approx(share.sum()) and flown @ size == pytest.approx(share @ size)


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert 0 < quality.fit_additive_model(x, np.ones(4000)).score(x[:1])[0] < 1


def _words(seed, n):
    return [f"w{random.Random(f'{seed}-{i}').randrange(10**6)}" for i in range(n)]


def test_roles_are_recovered(spark):
    # Invented turns: one transcript in a single text, one without roles.
    rows = [(1, 0, None, "User: What is this?\nAssistant: A test.\nIt has lines."), (2, 0, "user", "Hi?"),
            (2, 1, None, "Hello " * 150), (3, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part, r.turn): (r.role, r.rendered) for r in transcripts.format_conversations(turns).collect()}
    assert got[1, 0, 0] == ("user", "<|user|>\nWhat is this?\n<|end|>\n")
    assert got[1, 1, 0][0] == got[2, 0, 1][0] == "assistant" and len(got) == 5


def test_stored_roles_stay(spark):
    # Invented turns of one speaker in a row, and a late system turn.
    stored = ["user", "user", "user", "assistant", "system", " Assistant ", "assistant"]
    turns = spark.createDataFrame([(1, i, r, "Yes.") for i, r in enumerate(stored)], "conv_id long, turn long, role string, text string")
    got = transcripts.format_conversations(turns).orderBy("turn").collect()
    assert [r.role for r in got] == [r.strip().lower() for r in stored] and not any(r.recovered for r in got)
