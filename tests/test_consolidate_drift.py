"""Consolidated results keep every stored row in count; drift figures equal a plain computation."""

from __future__ import annotations

import numpy as np
import pytest

from paddock.operators.consolidate import consolidate_results
from paddock.plans import results
from paddock.sources.tables import read_calendar, read_table, table_path


def test_consolidating_again_changes_only_copies(spark, odd):
    once = results.consolidate_results(spark, odd)
    again = consolidate_results(once.drop("copies"), read_calendar(spark, table_path(odd, "racedates")))
    assert once.agg({"copies": "sum"}).first()[0] == read_table(spark, odd, "race_results").count()
    rows = [sorted(map(str, t.drop("copies").collect())) for t in (once, again)]
    assert rows[0] == rows[1]


def plain_drift(train: list, card: list) -> tuple:
    t, c = (np.array([v for v in side if v is not None and v == v], dtype=float) for side in (train, card))
    low, high = (t.min(), t.max()) if len(t) else (None, None)
    if not len(t) or not len(c):
        return len(t), len(c), low, high, None, None
    gap = max(abs((t <= v).mean() - (c <= v).mean()) for v in np.concatenate([t, c]))
    return len(t), len(c), low, high, ((c < low) | (c > high)).mean(), gap
