"""The meeting calendar read from a one-column CSV of dates. The dates are made
up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from paddock.sources.tables import read_calendar


def test_calendar_csv_ids_follow_dates(spark):
    folder = tempfile.mkdtemp(prefix="calendar-")
    path = os.path.join(folder, "raceDate.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("RaceDate\n2024-01-07\n2024-01-03\n\n2024-01-03\n2024-02-11\n")
    got = [(r.id, r.RaceDate) for r in read_calendar(spark, path).orderBy("id").collect()]
    assert got == [(1, dt.date(2024, 1, 3)), (2, dt.date(2024, 1, 7)), (3, dt.date(2024, 2, 11))]
