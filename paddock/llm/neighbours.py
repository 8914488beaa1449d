"""Approximate nearest neighbours along shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.vectors import matrix, usable
from paddock.session import materialize

#: Dimensions after projection, and bits of each in a curve position.
PROJECTED, BITS = 6, 10
#: Vectors in a stretch of a curve.
STRETCH = 1024
#: Queries searched exactly to see how wide windows must be.
AUDITED = 128


def hilbert_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (rows of coordinates below ``2**bits``) along the Hilbert curve.

    After Skilling, "Programming the Hilbert curve" (2004).
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(n):
            set_ = (x[i] >> bit & 1).astype(bool)
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        flip ^= np.where(x[n - 1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(n):
            place = place << 1 | (x[i] >> bit & 1)
    return place


def curve_positions(rows: np.ndarray, curve: int) -> np.ndarray:
    """Positions of unit vectors on one curve: a random projection and shift of its own."""
    rng = np.random.default_rng(curve)
    onto = np.linalg.qr(rng.normal(size=(rows.shape[1], min(PROJECTED, rows.shape[1]))))[0]
    # Most components of a projected unit vector are within four deviations.
    scaled = rows @ onto * np.sqrt(rows.shape[1]) / 8 + 0.5 + rng.uniform(-0.1, 0.1, onto.shape[1])
    return hilbert_position(np.clip(scaled * 2**BITS, 0, 2**BITS - 1).astype(np.int64), BITS)


def nearest_neighbours(
    vectors: DataFrame, every: int = 50, k: int = 5, curves: int = 4, recall: float = 0.97
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors by cosine of each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``. All vectors are
    laid out along several curves and cut into stretches; a query is compared with
    the vectors of the stretches around its own on every curve. How many is read
    off a few queries whose neighbours are searched exactly: as many as hold the
    share ``recall`` of them. Equal vectors are indexed once, with the ids that can
    be asked for. Vectors that are null, zero or hold null or non-finite
    components take no part; ties go to the smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    clean = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding").distinct()
    smallest = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = clean.withColumn("place", smallest).where(F.col("place") <= k + 1).groupBy("embedding")
    index = materialize(index.agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    queries = materialize(clean.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id"), "queries")
    parts = max(1, -(-index.count() // STRETCH)) * curves

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                unit = matrix(rows["embedding"])
                for curve in range(curves):
                    yield rows.assign(curve=curve, position=curve_positions(unit, curve))

    laid = index.mapInPandas(lay_out, "embedding array<float>, ids array<long>, curve int, position long")
    laid = laid.repartitionByRange(parts, "curve", "position").withColumn("stretch", F.spark_partition_id())
    laid = materialize(laid.select("curve", "stretch", "embedding", "ids"), "curves")
    homes = queries.join(laid.select("curve", "stretch", "embedding"), "embedding")
    width = _window(queries, index, laid, k, recall)
    around = F.explode(F.sequence(F.col("stretch") - width, F.col("stretch") + width))
    asked = homes.select("query_id", "embedding", around.alias("stretch")).distinct()

    def rerank(asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if len(asked) and len(near):
            return _nearest(asked, near, k)
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "found": pd.Series(dtype=object)})

    found = asked.groupBy("stretch").cogroup(laid.groupBy("stretch")).applyInPandas(rerank, _FOUND)
    return _merged(found, k).select("query_id", F.posexplode("found").alias("rank", "near")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.away")).alias("score")
    )


_FOUND = "query_id long, found array<struct<away:double,vec_id:long>>"


def _merged(found: DataFrame, k: int) -> DataFrame:
    """One list per query: the best ``k`` of all its lists."""
    every = F.array_distinct(F.flatten(F.collect_list("found")))
    return found.groupBy("query_id").agg(F.slice(F.sort_array(every), 1, k).alias("found"))


def _nearest(asked: pd.DataFrame, near: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's best ``k`` among ``near``, as negated cosines with ids."""
    near = near.iloc[np.argsort([ids[0] for ids in near["ids"]], kind="stable")]
    a, b = matrix(asked["embedding"]), matrix(near["embedding"])
    ids = near["ids"].tolist()
    found = []
    for low in range(0, len(a), 256):
        best = np.argsort(-(a[low : low + 256] @ b.T), axis=1, kind="stable")[:, : k + 1]
        for query, row, places in zip(asked["query_id"].iloc[low : low + 256], a[low:], best):
            # The same sum in the same order wherever a pair is met.
            scores = (b[places] * row).sum(axis=1)
            pairs = sorted((-s, int(i)) for s, p in zip(scores.tolist(), places) for i in ids[p] if i != query)
            found.append([{"away": s, "vec_id": i} for s, i in pairs[:k]])
    return pd.DataFrame({"query_id": asked["query_id"].to_numpy(), "found": found})


def _window(queries: DataFrame, index: DataFrame, laid: DataFrame, k: int, recall: float) -> int:
    """Stretches to search on either side so that the audited queries' true neighbours are met."""
    audited = queries.orderBy(F.xxhash64("query_id")).limit(AUDITED).toPandas()
    if audited.empty:
        return 0

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield _nearest(audited, rows, k)

    true = _merged(index.mapInPandas(exact, _FOUND), k).select("query_id", F.explode("found.vec_id").alias("vec_id"))
    places = laid.select("curve", "stretch", F.explode("ids").alias("id"))
    from_ = places.select("curve", F.col("stretch").alias("home"), F.col("id").alias("query_id"))
    own = queries.join(index.select("embedding", F.element_at("ids", 1).alias("id")), "embedding").select("query_id", "id")
    from_ = own.join(from_.withColumnRenamed("query_id", "id"), "id").drop("id")
    apart = (
        true.join(from_, "query_id")
        .join(places.withColumnRenamed("id", "vec_id"), ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("stretch") - F.col("home"))).alias("apart"))
        .toPandas()["apart"]
    )
    return int(np.quantile(apart, recall, method="higher")) if len(apart) else 0


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"))
