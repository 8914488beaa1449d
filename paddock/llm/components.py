"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``(a, b)``.

    ``component`` is the smallest node reachable. Each round hangs every node's
    neighbours on the smallest of them, first among larger and then among
    smaller neighbours, so long chains shrink in a logarithmic number of rounds.
    Only edges move, and only two numbers per round reach the driver. Nodes
    without an edge to another node do not appear; self-loops, repeated edges and
    edges with a null end are ignored.
    """
    a, b = F.col("a"), F.col("b")
    stars = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    stars = materialize(stars, "edges")
    before = _checksum(stars)
    while before[0]:
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b"))
        small = small.unionByName(least.withColumnRenamed("least", "b")).distinct()
        stars = materialize(small, "stars")
        after = _checksum(stars)
        if after == before:
            break
        before = after
    return (
        stars.select(a.alias("node"), b.alias("component"))
        .unionByName(stars.select(b.alias("node"), b.alias("component")))
        .distinct()
    )


def _checksum(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
