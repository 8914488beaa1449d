"""Spelling variants of words: which rare words are one edit from a frequent one.

All one-letter edits of a word are tried against Bloom filters of the whole
vocabulary, one filter per word length. Only the few edits that the filters let
through are shuffled to an exact join with the vocabulary, which removes the
false ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize

#: Runs of letters: ASCII and the accented half of Latin-1.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Bits of a Bloom filter per word; a word sets 5 bits of one 64-bit block.
WORD_BITS = 24
#: Words whose filters are broadcast at once (3 bytes each); more words take more rounds.
ROUND_WORDS = 10_000_000
#: Characters of distinct words that a task counts before it hands its counts on.
HELD = 32_000_000
#: Edits tested at once.
EDITS = 2_000_000
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and every other character as it was."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word, n``: runs of letters of at least ``shortest`` letters that occur ``rarest`` times or more.

    Only A-Z are lower-cased. Tasks add up their own words before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, int] = {}
        held = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for word in RUN.findall(lower_ascii(text or "")):
                    if len(word) >= shortest:
                        if word in found:
                            found[word] += 1
                        else:
                            found[word] = 1
                            held += len(word) + 50
                if held > HELD:
                    yield _pairs(found)
                    found, held = {}, 0
        yield _pairs(found)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= rarest)


def _pairs(found: dict[str, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                      ["word", "n"])


def _powers(n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, BASE, np.uint64))])


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hash over all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and letters (Latin-1 codes, one row per word) of the words of each length."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        step = max(1, EDITS // int(size))
        for lo in range(0, len(at), step):
            part = at[lo : lo + step]
            letters = np.frombuffer("".join(words[i] for i in part).encode("latin-1"), np.uint8)
            yield part, letters.reshape(len(part), size)


def _values(letters: np.ndarray) -> np.ndarray:
    return _mix(letters.astype(np.uint64) + np.uint64(1))


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word: its letters' values times the powers of a base."""
    out = np.zeros(len(words), dtype=np.uint64)
    for at, letters in _by_length(words):
        out[at] = (_values(letters) * _powers(letters.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)
    return out


def _bits(mixed: np.ndarray) -> np.ndarray:
    """The 5 bits of a block that a word sets."""
    out = np.zeros(len(mixed), dtype=np.uint64)
    for i in range(5):
        out |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
    return out


def _block(mixed: np.ndarray, blocks: int) -> np.ndarray:
    return ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


class Filters(dict):
    """A blocked Bloom filter per word length, of the words that fall in ``part`` of ``parts``."""

    def __init__(self, blocks: dict[int, np.ndarray], part: int = 0, parts: int = 1):
        super().__init__(blocks)
        self.part, self.parts = part, parts

    def covers(self, hashes: np.ndarray) -> np.ndarray:
        return _mix(hashes + np.uint64(1)) % np.uint64(self.parts) == self.part

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        blocks = self.get(length)
        if blocks is None:
            return np.zeros(len(hashes), dtype=bool)
        mixed = _mix(hashes)
        bits = _bits(mixed)
        held = blocks[_block(mixed, len(blocks))] & bits == bits
        return held & self.covers(hashes) if self.parts > 1 else held


def _filters(hashed: DataFrame, lengths: dict[int, int], part: int, parts: int) -> Filters:
    """Filters of the words of the given lengths (and how many each has in this part).

    Every block is put together in Spark from its words; the driver receives the
    finished blocks, whose number is bounded by the words of a round.
    """
    sizes = {length: max(1, n * WORD_BITS // 64) for length, n in lengths.items()}
    found = Filters({length: np.zeros(n, dtype=np.uint64) for length, n in sizes.items()}, part, parts)
    own_part = Filters({}, part, parts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, hashes = batch.column("length").to_numpy(), batch.column("hash").to_numpy().view(np.uint64)
            chosen = own_part.covers(hashes)
            size, mixed = size[chosen], _mix(hashes[chosen])
            count = np.array([sizes[s] for s in size.tolist()], dtype=np.uint64)
            block = ((mixed >> np.uint64(32)) * count >> np.uint64(32)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(size), pa.array(block), pa.array(_bits(mixed).view(np.int64))], ["length", "block", "bits"])

    chosen = hashed.where(F.col("length").isin(list(sizes))).select("length", "hash")
    table = chosen.mapInArrow(place, "length int, block long, bits long") \
        .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (table.column(c).to_numpy() for c in ("length", "block", "bits"))
    for size, blocks in found.items():
        own = length == size
        blocks[block[own]] = bits[own].view(np.uint64)
    return found


def _edits(letters: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(word, hash, length)`` of the deletions and replacements that the filters let through.

    An insertion is a deletion seen from the other word. Replacements only go to
    later letters, and of equal neighbours only the last is deleted, so every
    pair of words comes up once.
    """
    count, size = letters.shape
    powers, values, new = _powers(size), _values(letters), _values(alphabet)
    parts = values * powers[:-1]
    whole = parts.sum(axis=1, dtype=np.uint64)
    if size - 1 in filters:
        before = np.zeros(count, dtype=np.uint64)
        for i in range(size):
            rest = (whole - before - parts[:, i]) * np.uint64(UNBASE)
            hashes = before + rest
            hit = filters.may_hold(size - 1, hashes)
            if i + 1 < size:
                hit &= letters[:, i] != letters[:, i + 1]
            yield np.flatnonzero(hit), hashes[hit], size - 1
            before = before + parts[:, i]
    if size in filters:
        for i in range(size):
            hashes = (whole - parts[:, i])[:, None] + new * powers[i]
            later = np.flatnonzero((alphabet > letters[:, i, None]).ravel())
            hashes = hashes.ravel()[later]
            hit = filters.may_hold(size, hashes)
            yield later[hit] // len(alphabet), hashes[hit], size


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: every pair of words that differ by one inserted, deleted or replaced letter, once."""
    spark = vocabulary.sparkSession

    def add_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(w) for w in words], pa.int32()),
                 pa.array(word_hashes(words).view(np.int64))], ["word", "n", "length", "hash"])

    hashed = materialize(
        vocabulary.select("word", "n").mapInArrow(add_hash, "word string, n long, length int, hash long"), "vocabulary")
    letters = hashed.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c != ''").distinct()
    alphabet = np.array(sorted(ord(r.c) for r in letters.collect()), dtype=np.uint8)
    hits = None
    for lengths, *part in _rounds({r.length: r["count"] for r in hashed.groupBy("length").count().collect()}):
        filters = spark.sparkContext.broadcast(_filters(hashed, lengths, *part))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column("hash").to_numpy()
                for at, letters in _by_length(batch.column("word").to_pylist()):
                    step = max(1, EDITS // max(len(alphabet), 1))
                    for lo in range(0, len(at), step):
                        for word, found, length in _edits(letters[lo : lo + step], alphabet, filters.value):
                            if len(word):
                                yield pa.RecordBatch.from_arrays(
                                    [pa.array(own[at[lo + word]]), pa.array(np.full(len(word), len(letters[0]), np.int32)),
                                     pa.array(found.view(np.int64)), pa.array(np.full(len(word), length, np.int32))],
                                    ["a_hash", "a_length", "b_hash", "b_length"])

        reach = {*lengths, *(n + 1 for n in lengths)}
        passed = materialize(
            hashed.where(F.col("length").isin(list(reach))).select("word", "hash")
            .repartition(spark.sparkContext.defaultParallelism * 4, "hash")
            .mapInArrow(probe, "a_hash long, a_length int, b_hash long, b_length int"), "edits")
        filters.unpersist()
        hits = passed if hits is None else hits.unionByName(passed)
    if hits is None:
        return vocabulary.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("word").alias("b"),
                                 F.col("n").alias("b_n"))
    end = {e: hashed.select(F.col("word").alias(e), F.col("n").alias(f"{e}_n"), F.col("hash").alias(f"{e}_hash"),
                            F.col("length").alias(f"{e}_length")) for e in "ab"}
    exact = hits.join(end["b"], ["b_hash", "b_length"]).join(end["a"], ["a_hash", "a_length"])
    return exact.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct()


def _rounds(counts: dict[int, int]) -> Iterator[tuple[dict[int, int], int, int]]:
    """``lengths, part, parts`` of each round, which covers about ``ROUND_WORDS`` words at most.

    Short lengths share a round. A length with more words is cut into parts by hash.
    """
    held: dict[int, int] = {}
    for length in sorted(counts):
        parts = -(-counts[length] // ROUND_WORDS)
        if parts > 1:
            yield from (({length: counts[length] // parts}, part, parts) for part in range(parts))
            continue
        if sum(held.values()) + counts[length] > ROUND_WORDS:
            yield held, 0, 1
            held = {}
        held[length] = counts[length]
    if held:
        yield held, 0, 1


def spelling_variants(docs: DataFrame, shortest: int = 5, rarest: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of the texts.

    Words are runs of letters as ``word_counts`` takes them, ``n`` their
    occurrences. ``n_near`` counts the words one edit away. The most frequent of
    them (ties: the first in code point order) is the word's ``form`` if it occurs
    at least ``ratio`` times as often, otherwise the form is null. ``root`` is where
    the chain of forms ends: the word itself if it has none. Null texts have no
    words; other columns are not read.
    """
    words = materialize(word_counts(docs, shortest, rarest), "words")
    pairs = materialize(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"),
                                          F.col("a_n").alias("b_n")))
    best = F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("word")))
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")),
        "forms")
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of every word with a form.

    Every round follows the chains twice as far. They get shorter than the
    logarithm of the largest count, because counts at least double along them.
    """
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"),
                            "roots")
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return roots
