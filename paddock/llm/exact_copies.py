"""Exact copies of documents, found by exchanging compressed fingerprints.

Whole texts move only where a copy is likely. Each sender sorts the fingerprints
of its documents and sends every owner of a hash range its part as Golomb codes,
a few bits per document. The owners answer with one bit per fingerprint: seen
elsewhere or not. Documents so marked are suspects, and only their texts are
shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import materialize

#: Documents whose fingerprints one sender sorts at a time, and about as many as one owner receives.
SENT = 2_000_000
#: Owners of hash ranges at the least, so that small tables are shared out too.
OWNERS = 32
#: Fingerprint bits beyond those that number the documents: one in 1024 is a suspect by chance.
SPARE_BITS = 10


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Ascending distinct whole numbers as ``(k, quotients, remainders)``.

    The gaps between neighbours are split at ``k`` bits. Quotients are written in
    unary and remainders in binary, each in a bit string of its own, so both can
    be read without a loop over the numbers.
    """
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    k = max(int(log2(max(float(gaps.mean()) * 0.69, 1.0))), 0)
    ends = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, dtype=np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(k, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    return k, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def golomb_decode(n: int, k: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``n`` numbers that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(k)
    rest = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * k).reshape(n, k).astype(np.uint64)
    return np.cumsum(gaps + (rest << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64), dtype=np.uint64)


def suspects(prints: DataFrame, rows: int) -> DataFrame:
    """The ``row`` numbers whose ``digest`` may occur more than once among the ``rows`` of ``prints``.

    No copy is missed; about one row in 1024 is reported by chance. A sender
    names each fingerprint once however many of its rows share it, so the copies
    of one text don't pile up with its owner.
    """
    width = min(ceil(log2(max(rows, 2))) + SPARE_BITS, 62)
    owners = max(OWNERS, ceil(rows / SENT))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, flushed, held, found = TaskContext.get().partitionId(), 0, 0, []
        for batch in batches:
            heads = b"".join(d[:8] for d in batch.column("digest").to_pylist())
            found.append((np.frombuffer(heads, ">u8") >> np.uint64(64 - width), batch.column("row").to_numpy()))
            held += batch.num_rows
            if held >= SENT:
                yield _message((task << 20) + flushed, found, owners, width)
                flushed, held, found = flushed + 1, 0, []
        if held:
            yield _message((task << 20) + flushed, found, owners, width)

    lists = materialize(
        prints.select("row", "digest").mapInArrow(
            send, "sender long, owner int, n int, k int, quotients binary, remainders binary, "
                  "rows array<long>, places array<int>"),
        "fingerprint-lists",
    )

    def answer(keys: tuple, messages: pa.Table) -> pa.Table:
        sent = [golomb_decode(*m) for m in zip(*(messages.column(c).to_pylist() for c in
                                                 ("n", "k", "quotients", "remainders")))]
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        seen = [np.packbits(counts[np.searchsorted(values, s)] > 1).tobytes() for s in sent]
        return pa.table({"sender": messages.column("sender"), "owner": messages.column("owner"),
                         "seen": pa.array(seen, pa.binary())})

    answers = lists.select("sender", "owner", "n", "k", "quotients", "remainders") \
        .groupBy("owner").applyInArrow(answer, "sender long, owner int, seen binary")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seen, rows, places in zip(batch.column("seen"), batch.column("rows"), batch.column("places")):
                places = places.values.to_numpy()
                elsewhere = np.unpackbits(np.frombuffer(seen.as_py(), np.uint8))[places]
                here = np.bincount(places)[places] > 1
                yield pa.RecordBatch.from_arrays([pa.array(rows.values.to_numpy()[(elsewhere == 1) | here])], ["row"])

    return lists.select("sender", "owner", "rows", "places").join(answers, ["sender", "owner"]) \
        .select("seen", "rows", "places").mapInArrow(mark, "row long")


def _message(sender: int, found: list, owners: int, width: int) -> pa.RecordBatch:
    """One row per owner: the coded fingerprints of its range, and which rows they stand for."""
    values, rows = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(values, kind="stable")
    values, rows = values[order].astype(np.uint64), rows[order]
    starts = np.array([(o << width) // owners + ((o << width) % owners > 0) for o in range(owners)], dtype=np.uint64)
    cuts = [*np.searchsorted(values, starts), len(values)]
    out = []
    for owner, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        if lo < hi:
            distinct, places = np.unique(values[lo:hi], return_inverse=True)
            out.append((sender, owner, len(distinct), *golomb_encode(distinct), rows[lo:hi], places))
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()),
             pa.list_(pa.int32())]
    names = ["sender", "owner", "n", "k", "quotients", "remainders", "rows", "places"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row.

    Rows with the same text form a group, in which the row with the largest
    ``doc_id`` is kept. A null text equals an empty one. Rows that repeat in both
    columns are told apart by their place alone, and one of them is kept; null
    ids come after all others. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    prints = materialize(
        docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.monotonically_increasing_id().alias("row")),
        "digests",
    )
    found = materialize(prints.join(suspects(prints, prints.count()), "row", "left_semi"), "suspects")
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    texts = docs.select("doc_id", text.alias("text")).join(found.select(F.col("doc_id").alias("id")), same_id, "left_semi")
    equal = texts.groupBy("text").count().where("count > 1").select(F.unhex(F.sha2("text", 256)).alias("digest"))
    last = F.max(F.struct("doc_id", "row")).alias("last")
    groups = found.groupBy("digest").agg(last, F.count("*").alias("size")).join(equal, "digest", "left_semi")
    groups = materialize(groups, "copies")
    alone = F.col("size").isNull()
    return prints.join(groups, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("last.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
