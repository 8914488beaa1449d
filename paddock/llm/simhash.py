"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import map_texts
from paddock.llm.components import connected_components
from paddock.session import materialize

#: Reference fingerprints of the distance tables: hashes of 0 to 15.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(16)], dtype=np.uint64)
#: Fingerprints of one key compared in one task; larger groups are split.
SLICE = 2048


def fingerprint(text: str, words: int) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number.

    A-Z are lower-cased, and words end at ASCII white space. A text of fewer
    words is one shingle; one without words has fingerprint zero. A bit is set
    if over half of the shingle hashes set it.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) of every row."""
    return map_texts(docs, "fingerprint long", lambda: lambda text: (fingerprint(text, words),))


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Edges ``(a, b)`` that join all distinct ``fingerprint`` values at most
    ``distance`` bits apart into their connected groups.

    Fingerprints are cut into blocks; two within the distance agree on all but
    ``distance`` blocks, so they share the key of at least one combination. More
    blocks are used for more fingerprints, which keeps chance meetings rare. The
    fingerprints of a key are compared in one task, or, beyond ``SLICE``, slice
    against slice in many. Pairs whose distances to any pivot differ by more than
    the limit cannot be close; the rest are verified bit by bit. Of the links
    within a key only those that join separate groups are returned.
    """
    n = prints.count()
    blocks = next(
        (k for k in range(distance + 1, 2 * distance + 1) if comb(k, distance) * n < 4 * 2 ** (64 * (k - distance) / k)),
        2 * distance + 1,
    )
    value = F.col("fingerprint")
    keys = [F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(_masks(blocks, distance))]
    keyed = prints.select(value, F.explode(F.array(*keys)).alias("key"))
    hot = keyed.groupBy("key").count().where(F.col("count") > SLICE)
    slices = F.coalesce(F.ceil(F.col("count") / SLICE), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    dealt = (
        keyed.join(hot, "key", "left")
        .select("key", "fingerprint", slices.cast("long").alias("slices"))
        .select("key", "fingerprint", own.alias("own"), other.alias("other"))
        .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in _whole_keys(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _joining_links(keys, values, distance)], ["a", "b"])

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``distance`` bits apart, the row's own included. Null and empty texts
    share fingerprint zero. Copies share a fingerprint and are compared once.
    """
    prints = materialize(fingerprints(docs, words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = materialize(connected_components(fingerprint_links(first.select("fingerprint"), distance)), "groups")
    named = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    least = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(least, "group").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as hexadecimal text."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _masks(blocks: int, distance: int) -> list[int]:
    """Signed masks of all combinations of ``blocks - distance`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of keys and fingerprints in which no key is cut between two yields."""
    keys = values = np.empty(0, dtype=np.int64)
    for batch in batches:
        values = np.concatenate([values, batch.column("fingerprint").to_numpy()])
        keys = np.concatenate([keys, batch.column("key").to_numpy()])
        if len(keys):
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield keys[:cut], values[:cut]
            keys, values = keys[cut:], values[cut:]
    if len(keys):
        yield keys, values


def _joining_links(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between fingerprints with equal keys."""
    bits = values.view(np.uint64)
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    group = np.arange(len(keys))
    found: list[tuple[int, int]] = []
    left = np.arange(len(keys) - 1)
    step = 1
    while len(left := left[left + step < len(keys)]) and len(left := left[keys[left] == keys[left + step]]):
        i = left[group[left] != group[left + step]]
        i = i[np.abs(table[i] - table[i + step]).max(axis=1, initial=0) <= distance]
        i = i[np.bitwise_count(bits[i] ^ bits[i + step]) <= distance]
        for x in i.tolist():
            p, q = group[x], group[x + step]
            if p != q:
                lo, hi = np.searchsorted(keys, keys[x]), np.searchsorted(keys, keys[x], side="right")
                run = group[lo:hi]
                run[run == q] = p
                found.append((values[x], values[x + step]))
        step += 1
    a, b = zip(*found) if found else ((), ())
    return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
