"""Loading pages loses nothing and repeats nothing; published tables carry over
from run to run. All pages and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from paddock.plans import cards
from paddock.sources import store
from paddock.sources.schemas import schema

DAY = dt.date(2026, 3, 4)
PAGES = "race_date date, course string, race_no int, url string, html string"
CELLS = "".join(f"<td>{c}</td>" for c in ("1", "4", "FAST ONE (K1)", "A Rider", "B Trainer", "120", "1100", "3", "-",
                                          "1 1 1", "1:10.0", "4.5"))
GOOD = f"""<p>Class&nbsp;4 - 1200&nbsp;M</p><table><tr><td>Class 4 - 1200&nbsp;M</td></tr>
<tr><td>Going&nbsp;: GOOD</td></tr><tr><td>Course&nbsp;: TURF - "A" COURSE</td></tr></table>
<table><tr><td>Pla.</td></tr><tr>{CELLS}</tr></table>"""
EMPTY = "<p>Abandoned</p>"


@pytest.fixture()
def tables(spark):
    """A folder with one pending meeting, whose race has an empty page and a good one."""
    root = tempfile.mkdtemp(prefix="stores-")
    rows = [(DAY, "ST", 1, f"u{i}", EMPTY) for i in range(4)] + [(DAY, "ST", 1, "good", GOOD), (DAY, "HV", 2, "g2", GOOD)]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{root}/result_pages.parquet")
    spark.createDataFrame([], schema("race_results")).write.parquet(f"{root}/race_results.parquet")
    spark.createDataFrame([(1, DAY)], "id int, RaceDate date").write.parquet(f"{root}/racedates.parquet")
    return root


def test_empty_pages_hide_no_race_and_reruns_load_nothing(spark, tables):
    target = tempfile.mkdtemp(prefix="results-")
    assert cards.ingest_result_pages(spark, tables, store_dir=target).count() == 2
    assert cards.ingest_result_pages(spark, tables, store_dir=target).count() == 0
    loaded = store.loaded_results(spark, target)
    assert loaded.count() == loaded.select("id").distinct().count() == 2


def test_run_stopped_before_loading_is_repeated(spark, tables):
    target = tempfile.mkdtemp(prefix="results-")
    spark.range(1).write.parquet(f"{target}/rejected/run=stopped")
    assert cards.ingest_result_pages(spark, tables, store_dir=target).count() == 2


def test_expected_races_of_a_pending_meeting(spark, tables):
    got = {(r.course, r.race_no) for r in cards.expected_races(spark, tables).collect()}
    assert got == {("ST", n) for n in range(1, 12)}


def test_natural_ids_are_unique(spark):
    keys = spark.range(0, 40_000).select(
        F.date_add(F.lit(DAY), (F.col("id") % 50).cast("int")).alias("d"),
        F.element_at(F.array(*map(F.lit, ("ST", "HV", "S", "LONGCODE"))), (F.col("id") / 50 % 4).cast("int") + 1).alias("c"),
        (F.col("id") / 200 % 12).cast("int").alias("r"), (F.col("id") / 2400).cast("int").alias("n")).distinct()
    assert keys.select(store.natural_id("d", "c", "r", "n")).distinct().count() == keys.count()


def test_published_predictions_build_on_the_last_run(spark, odd):
    target = tempfile.mkdtemp(prefix="published-")
    first, second = (dt.datetime(2030, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2))
    cards.upsert_prior_predictions(spark, odd, first, target)
    before = store.read_latest(spark, target)
    cards.upsert_prior_predictions(spark, odd, second, target)
    after = store.read_latest(spark, target)
    assert after.count() == before.count() and len(store.list_versions(spark, target)) == 2
    fresh = store.upsert_by_id(None, before.drop("updated_at"), first)
    assert fresh.count() == before.count()


def test_replaced_predictions_hold_the_last_run_only(spark, odd):
    target = tempfile.mkdtemp(prefix="replaced-")
    out = cards.replace_race_predictions(spark, odd, target)
    keys = spark.read.parquet(f"{odd}/future_races.parquet").dropna(subset=["race_date", "course", "race_no", "horse_no"])
    assert out.count() == keys.select("race_date", "course", "race_no", "horse_no").distinct().count()
    top3 = F.abs(F.col("mc_top3_pct") - F.col("mc_win_pct") - F.col("mc_2nd_pct") - F.col("mc_3rd_pct"))
    assert out.where(top3 > 1e-9).count() == 0


def test_ranked_report_comes_back_unchanged(spark, odd):
    root = tempfile.mkdtemp(prefix="report-")
    kinds = spark.read.parquet(f"{odd}/prior_predictions.parquet").schema
    odd_texts = ["", None, " a ", 'say "x", \\ ', "two\r\nlines\n", "é\\N", '"', "NULL"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)], "id long, horse string")
    for f in kinds:
        if f.name not in rows.columns:
            rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    rows = rows.withColumn("win_odds", F.when(F.col("id") == 3, F.lit(0.1) + 0.2).when(F.col("id") == 4, F.lit(float("nan"))))
    rows.select(kinds.names).write.parquet(f"{root}/prior_predictions.parquet")
    back = {r.id: r for r in cards.export_ranked_predictions(spark, root).collect()}
    assert [back[i].horse for i in range(len(odd_texts))] == odd_texts
    assert [back[i].line_no for i in range(len(odd_texts))] == list(range(1, len(odd_texts) + 1))
    assert back[3].win_odds == 0.1 + 0.2 and back[4].win_odds is None
