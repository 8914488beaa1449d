"""Decoding against the library, draws of repeated documents, and whole key files. Keys are made up."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

from paddock.llm import secrets, sentencepieces


def test_decoder_equals_the_library():
    processor = SentencePieceProcessor(model_file=sentencepieces.default_model())
    decoder, rng = sentencepieces.Decoder(processor), random.Random(2)
    for _ in range(3000):
        ids = [rng.randrange(len(processor)) for _ in range(rng.randint(0, 12))]
        assert decoder(ids) == processor.decode(ids)
    for text in ("", " ", "  two  spaces ", "Ça va? 🎉 x", "a\nb"):
        ids = processor.encode(text)
        assert decoder(ids) == processor.decode(ids)


def test_repeated_documents_get_other_draws(spark):
    text = "several words that can be cut in many ways " * 5
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string").coalesce(1)
    model = sentencepieces.default_model()
    got = sentencepieces.encode_samples(docs, model, decode=True).collect()
    assert len({tuple(r.ids) for r in got}) == 6 and {r.text.strip() for r in got} == {text.strip()}
    once = sentencepieces.encode_samples(docs.limit(1), model).collect()
    assert [tuple(r.ids) for r in once] == [tuple(r.ids) for r in got[:2]]


def test_whole_key_files_are_hidden():
    body = "\n".join("".join(random.Random(i).choices("ABCxyz019+/", k=64)) for i in range(20)) + "=="
    for name in ("PRIVATE KEY", "RSA PRIVATE KEY"):
        for head in ("", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"):
            key = f"-----BEGIN {name}-----\n{head}{body}\n-----END {name}-----"
            assert secrets.redact(f"see {key} and - then -- more") == "see [redacted] and - then -- more"
    assert secrets.redact("-----BEGIN PRIVATE KEY-----\nnothing -- here") == "[redacted]\nnothing -- here"
