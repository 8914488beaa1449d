"""Hand-derived cases for the cleaning rules, including the odd values scraped
pages produce (padding, dead heats, non-runner codes, doubled blanks)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions import text


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_margins(spark):
    values = [None, "", "-", "  ", "N/A", "SH", "HD", "---", "3/4", "1-1/4", "2-1/2", "10", "1-x", "x-1/2",
              "1-", "5-3", "1/0", " 1/2 ", "2-1/0"]
    want = [None, 0.0, 0.0, 0.0, 0.0, None, None, None, 0.75, 1.25, 2.5, 10.0, None, 0.5,
            None, 3.0, 0.0, 0.5, 2.0]
    assert _one(spark, text.lbw_num, values) == want


def test_placings(spark):
    values = ["1", " 2 ", "2 DH", "WV", "WV-A", "PU", "DISQ", None, "12", "3.0", "1e1", "NaN"]
    want = [1.0, 2.0, None, None, None, None, None, None, 12.0, 3.0, None, None]
    assert _one(spark, text.pla_num, values) == want


def test_running_positions(spark):
    values = ["1 2 3", "4  5\n6 7", "1,2,3", "  8 9 ", None, "x 2 3", "", "1 2 3 4 5"]
    got = [tuple(r) for r in spark.createDataFrame([(v,) for v in values], "x string").select(
        *[text.running_call("x", i) for i in range(3)]).collect()]
    assert got == [(1, 2, 3), (4, 5, 6), (1, 2, 3), (8, 9, None), (None, None, None), (None, 2, 3),
                   (None, None, None), (1, 2, 3)]


def test_horse_names(spark):
    values = ["Lucky Star (A123)", "  lucky star (A123)  ", "Lucky Star", "Two (X) Groups (B9)", None,
              " Nbsp Horse (C1) "]
    assert _one(spark, text.horse_key, values) == ["LUCKY STAR", "LUCKY STAR", "LUCKY STAR", "TWO (X) GROUPS",
                                                   None, "NBSP HORSE"]
    assert _one(spark, text.winplace_name, values) == ["Lucky Star", "lucky star", "Lucky Star", "Two Groups", "",
                                                       "Nbsp Horse"]


def test_claims(spark):
    values = ["J Smith (-5)", "J Smith(-10)", "J Smith", "J (Smith)", None, "A B (-2) "]
    assert _one(spark, text.jockey_without_claim, values) == ["J Smith", "J Smith", "J Smith", "J (Smith)", None,
                                                              "A B (-2)"]
    assert _one(spark, text.claim_pounds, values) == [5, 10, None, None, None, None]


def test_event_time_and_race_key(spark):
    rows = [(dt.date(2024, 1, 3), "ST", 4), (dt.date(2024, 1, 3), "ST", None), (None, "HV", 1),
            (dt.date(2024, 1, 3), None, 2)]
    df = spark.createDataFrame(rows, "race_date date, course string, race_no int")
    got = df.select(text.event_time().alias("t"), text.race_key().alias("k")).collect()
    assert [r.t for r in got] == [dt.datetime(2024, 1, 3, 0, 0, 4), dt.datetime(2024, 1, 3), None,
                                  dt.datetime(2024, 1, 3, 0, 0, 2)]
    assert [r.k for r in got] == ["2024-01-03#ST#4", None, None, None]


@pytest.mark.parametrize("day,season", [(dt.date(2024, 8, 31), 2023), (dt.date(2024, 9, 1), 2024),
                                        (dt.date(2025, 1, 15), 2024)])
def test_season(spark, day, season):
    assert _one(spark, text.season, [day], "date") == [season]
