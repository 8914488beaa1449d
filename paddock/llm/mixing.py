"""Mixing sources to target weights by balanced sampling of documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import materialize

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Undecided documents balanced in one task.
GROUP = 4096
#: Documents of all lengths that a group keeps for the landing, where every choice is tried.
LANDING = 10


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: float = 3.0, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target``: the whole size shared by weight, at most ``most`` times a source's own.

    What a capped source leaves over goes to the others by weight. Sources reach
    their caps in the order of size per weight, so running sums over one row per
    source give the final shares at once: those of the first in that order that
    stays below its cap.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    cap = F.col("source_size") * most
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    level = left / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    fits = F.col("level") * F.col("weight") <= cap
    return (
        by_source.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("at", F.row_number().over(order))
        .withColumn("level", F.min(F.when(fits, F.struct("at", "level"))).over(everyone)["level"])
        .select("source", "source_size", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target"))
    )


def fly(share: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 while their sum and the expected size stay.

    Three undecided documents at a time have one direction that changes neither
    total. A step along it, either way with the odds that keep every probability
    in the mean, decides at least one of them. At most two stay undecided.
    """
    share = share.copy()
    held: list[int] = []
    draws = rng.random(len(share))
    for new in range(len(share)):
        if not 0 < share[new] < 1:
            continue
        held.append(new)
        if len(held) < 3:
            continue
        a, b, c = held
        way = np.array([size[b] - size[c], size[c] - size[a], size[a] - size[b]], dtype=float)
        if not way.any():
            way = np.array([1.0, -1.0, 0.0])
        way /= np.abs(way).max()
        now = share[held]
        with np.errstate(divide="ignore", invalid="ignore"):
            up = np.where(way > 0, (1 - now) / way, np.where(way < 0, -now / way, np.inf)).min()
            down = np.where(way > 0, now / way, np.where(way < 0, (now - 1) / way, np.inf)).min()
        now = now + way * (up if draws[new] * (up + down) < down else -down)
        now[now < 1e-9] = 0
        now[now > 1 - 1e-9] = 1
        share[held] = now
        held = [i for i in held if 0 < share[i] < 1]
    return share


def land(share: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last documents so that the size and number taken move least."""
    open_ = np.flatnonzero((share > 0) & (share < 1))
    share = share.copy()
    if len(open_):
        choices = (np.arange(2 ** len(open_))[:, None] >> np.arange(len(open_)) & 1).astype(float)
        moved = choices - share[open_]
        share[open_] = choices[(np.abs(moved @ size[open_]) + np.abs(moved.sum(axis=1))).argmin()]
    return share


def mix_documents(docs: DataFrame, most: float = 3.0, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` of every row.

    Each document of a source is due ``target / source_size`` times. The whole
    part is given to all; the fraction is an inclusion probability, settled by
    the cube method in groups of bounded size, then among the groups' few
    undecided documents until one group per source lands. Every group leaves some
    documents of all lengths undecided, so each source has a choice when it lands. Groups and draws depend
    on the rows alone, so reruns agree. Null texts and texts without words have
    size 0 and are not taken; rows that repeat in every column are told apart by
    nothing and get the same number of copies.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = materialize(source_targets(sizes, most, weights), "targets")
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = F.col("source").eqNullSafe(F.col("of"))
    wanted = sizes.join(targets.withColumnRenamed("source", "of"), same).drop("of")
    wanted = wanted.withColumn("due", due).withColumn("whole", F.floor(F.col("due") + 1e-12))
    open_ = (
        wanted.where("size > 0")
        .select("doc_id", "source", "size", F.greatest(F.col("due") - F.col("whole"), F.lit(0.0)).alias("share"))
        .where("share > 1e-12")
        .distinct()
    )
    settled = None
    last = False
    while not last:
        counts = open_.groupBy("source").agg(F.count("*").alias("n"))
        last = (counts.agg(F.max("n")).first()[0] or 0) <= GROUP
        lands = F.col("n") <= GROUP
        part = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n") / GROUP))
        dealt = open_.join(counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        flown = materialize(
            dealt.select("doc_id", "source", "size", "share", part.alias("part"), lands.alias("lands"))
            .groupBy("source", "part", "lands")
            .applyInPandas(_settle, open_.schema),
            "flown",
        )
        done = flown.where("share in (0, 1)")
        settled = done if settled is None else settled.unionByName(done)
        open_ = flown.where("share > 0 and share < 1")
    taken = settled.where("share = 1").select(F.col("doc_id").alias("id"), F.col("source").alias("of"), F.col("size").alias("words"))
    match = F.col("doc_id").eqNullSafe(F.col("id")) & same & (F.col("size") == F.col("words"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.when(F.col("words").isNotNull(), 1).otherwise(0)).otherwise(0)
    return wanted.join(taken, match, "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def _settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Decide the documents of a group, but for a few of all lengths unless its source lands."""
    rows = rows.sort_values(["size", "doc_id"], ignore_index=True)
    size = rows["size"].to_numpy(dtype=float)
    share = rows["share"].to_numpy(copy=True)
    rng = np.random.default_rng(xxhash.xxh64_intdigest(f"{key[:2]} {len(rows)}"))
    flies = np.ones(len(rows), dtype=bool)
    flies[np.linspace(0, len(rows) - 1, LANDING).astype(int)] = False
    share[flies] = fly(share[flies], size[flies], rng)
    return rows.assign(share=land(share, size) if key[2] else share)[["doc_id", "source", "size", "share"]]


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
