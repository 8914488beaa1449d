"""Token counts of byte-level BPE vocabularies, without making token ids."""

from __future__ import annotations

import json
import os
from heapq import heapify, heappop, heappush

import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import map_texts

#: The pieces that byte-level BPE merges within: contractions, words, numbers, signs and white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others for the next letters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class PieceCounts(dict):
    """Tokens of each piece, counted when first asked for.

    Short pieces are remembered, up to ``most`` of them; then memory starts anew.
    """

    def __init__(self, merges: list, most: int = 500_000):
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.letters, self.most = byte_letters(), most

    def __missing__(self, piece: str) -> int:
        n = self.count([self.letters[b] for b in piece.encode("utf-8", "replace")])
        if len(piece) <= 40:
            if len(self) >= self.most:
                self.clear()
            self[piece] = n
        return n

    def count(self, symbols: list[str]) -> int:
        """Initial symbols minus merges; the adjacent pair of the lowest rank merges first.

        A heap holds the known pairs and a linked list the remaining symbols, so
        a piece of n symbols takes n log n steps. Pairs whose symbols have
        changed since they were queued are skipped.
        """
        ranks, n = self.ranks, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(pair)) is not None]
        heapify(heap)
        left = n
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= n or not symbols[i] or ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (r, h))
        return left


def token_counter(vocabulary: dict):
    """A function that counts the tokens of a text under a ``tokenizers`` JSON vocabulary.

    Strings of added tokens inside a text count as one token each, as the
    library has it by default.
    """
    counts = PieceCounts(vocabulary["model"]["merges"])
    added = sorted((t["content"] for t in vocabulary["added_tokens"]), key=len, reverse=True)
    special = regex.compile("|".join(map(regex.escape, added))) if added else None

    def count(text: str) -> int:
        parts = special.split(text) if special else [text]
        return len(parts) - 1 + sum(sum(map(counts.__getitem__, PIECE.findall(p))) for p in parts)

    return count


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row.

    ``vocabulary`` is the path of a byte-level BPE file, read on the driver and
    handed to the tasks by Spark. Null and empty texts have no bytes and no tokens.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def make():
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            count = token_counter(json.load(file))
        return lambda text: (len(text.encode("utf-8", "replace")), count(text))

    counted = map_texts(docs, "n_bytes long, n_tokens long", make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document; the vocabulary comes from ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
