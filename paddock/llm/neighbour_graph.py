"""Near-duplicate embeddings: links found in hash tables, counted within connected groups."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.vectors import matrix, usable
from paddock.session import materialize

#: Vectors aimed at in a bucket of a hash table.
BUCKET = 256
#: Vectors in a slice; one task compares the vectors of two slices.
SLICE = 1024


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, missed: float = 1e-6) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    Two vectors link if their labels are equal and not null and their cosine is at
    least ``least``. ``component_id`` is the smallest ``vec_id`` reachable by links;
    that row is kept. Vectors that are null, zero or hold null or non-finite
    components link with nothing. Equal vectors are compared once.

    Random hyperplanes deal the vectors of a label to buckets, in several tables,
    and all vectors of a bucket are compared. There are so many tables that a link
    shares no bucket with a chance of ``missed`` at most, whatever the other
    vectors are. Labels that fit one bucket are compared whole. All links of a
    vector lie in its connected group, where they are counted exactly.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    clean = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull())
    nodes = clean.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    nodes = materialize(nodes, "nodes")
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    groups = connected_components(_joined_in_buckets(nodes, *hash_tables(largest, least, missed), least))
    groups = materialize(groups.select("component", F.col("node").alias("id")), "groups")
    links = _links_in_groups(nodes, groups, least)
    named = nodes.join(groups, "id", "left").join(links, "id", "left")
    named = named.select(
        F.col("label").alias("of_label"),
        F.col("embedding").alias("of_embedding"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    # Zero and null vectors match no node.
    same = (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    return vectors.join(named, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def hash_tables(size: int, least: float, missed: float) -> tuple[int, int]:
    """Hyperplanes of a table, and tables, for ``size`` vectors.

    A hyperplane parts two vectors with a chance of their angle over pi.
    """
    planes = max(0, math.ceil(math.log2(max(size, 1) / BUCKET)))
    together = min((1 - math.acos(least) / math.pi) ** planes, 1 - 1e-9)
    return planes, math.ceil(math.log(missed) / math.log1p(-together)) if planes else 1


def _joined_in_buckets(nodes: DataFrame, planes: int, tables: int, least: float) -> DataFrame:
    """Pairs ``a, b`` that connect all vectors linked within a bucket."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                unit = matrix(rows.pop("embedding"))
                for table in range(tables):
                    normals = np.random.default_rng(table).normal(size=(unit.shape[1], planes))
                    yield rows.assign(table=table, bucket=(unit @ normals > 0) @ (1 << np.arange(planes)))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        unit, ids = matrix(rows["embedding"]), rows["id"].to_numpy()
        pairs = pd.DataFrame({"a": ids, "b": ids[first_linked(unit @ unit.T >= least)]})
        return pairs[pairs["a"] != pairs["b"]]

    at = ["label", "table", "bucket"]
    dealt = nodes.select("label", "id", "embedding").mapInPandas(deal, "label int, id long, table int, bucket long")
    members = _sliced(dealt, at).join(nodes.select("id", "embedding"), "id")
    return members.groupBy(*at, "i", "j").applyInPandas(join, "a long, b long")


def first_linked(near: np.ndarray) -> np.ndarray:
    """The first row that each row reaches by links; ``near`` is symmetric."""
    near = near | np.eye(len(near), dtype=bool)
    first = np.arange(len(near))
    while True:
        lower = first[np.where(near, first, len(near)).min(axis=1)]
        if (lower == first).all():
            return first
        first = lower


def _sliced(members: DataFrame, at: list[str]) -> DataFrame:
    """Members of each ``at`` dealt to pairs of slices ``i <= j``, so that any two meet; lone ones are left out.

    ``own`` is the slice of the member itself.
    """
    sizes = members.groupBy(*at).agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select(*at, F.ceil(F.col("n") / SLICE).alias("slices"))
    dealt = members.join(sizes, at).withColumn("own", F.pmod(F.xxhash64("id"), F.col("slices")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    return dealt.select(*at, "id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _links_in_groups(nodes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """``id, links``: how many vectors, copies counted, each member of a group links with."""

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        unit, copies = matrix(rows["embedding"]), rows["copies"].to_numpy()
        own = rows["own"].to_numpy()
        near = unit @ unit.T >= least
        near &= own[:, None] != own if key[1] != key[2] else ~np.eye(len(rows), dtype=bool)
        return pd.DataFrame({"id": rows["id"], "links": near @ copies})

    members = _sliced(groups, ["component"]).join(nodes.select("id", "embedding", "copies"), "id")
    counted = members.groupBy("component", "i", "j").applyInPandas(count, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
