"""Targets of the sources against a plain loop, on made-up source sizes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paddock.llm.mixing import WEIGHTS, source_targets


def _plain_targets(sizes: list[int], most: float = 3.0) -> list[float]:
    """Share by weight among the open sources; close those above their cap; repeat until none is."""
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))]
    capped: set[int] = set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in capped)
        shared = sum(w for i, w in enumerate(weights) if i not in capped)
        share = [most * s if i in capped else left * weights[i] / shared for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in capped and share[i] > most * s * (1 + 1e-12)}
        if not above:
            return share
        capped |= above


def test_targets_equal_a_plain_loop(spark):
    rng = random.Random(5)
    cases = [[1000] * 4, [10, 10, 2000, 10, 10, 2000], [7], [0, 0, 9], [5, 2, 1], [50, 20, 10, 50, 20, 10], [0, 0]]
    cases += [[rng.choice([0, 1, 10, 50, 10_000]) for _ in range(rng.randint(1, 9))] for _ in range(25)]
    for sizes in cases:
        rows = [(f"s{i}" if i + 1 < len(sizes) else None, part) for i, n in enumerate(sizes) for part in (n // 2, n - n // 2)]
        got = source_targets(spark.createDataFrame(rows, "source string, size long"))
        got = [r.target for r in got.orderBy(F.col("source").asc_nulls_last()).collect()]
        want = _plain_targets(sizes)
        assert all(abs(a - b) <= 1e-6 * max(sum(sizes), 1) for a, b in zip(got, want)), (sizes, got, want)
        assert abs(sum(got) - sum(sizes)) <= 1e-6 * max(sum(sizes), 1)
