"""Appending features meeting by meeting gives the same table as computing them
for every row at once, and a rerun with nothing new adds nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from paddock.models import features
from paddock.plans import incremental
from paddock.sources.tables import read_table


def test_incremental_equals_full_recompute(spark, odd):
    results = read_table(spark, odd, "race_results")
    last = results.agg(F.max("raceDateId")).first()[0]
    stepped = tempfile.mkdtemp(prefix="form-stepped-")
    for mark in (last - 300, last - 40, last - 3, None):
        incremental.update_form_store(spark, results, stepped, up_to=mark)
    assert incremental.update_form_store(spark, results, stepped) == last
    whole = tempfile.mkdtemp(prefix="form-whole-")
    incremental.update_form_store(spark, results, whole)

    a = incremental.read_form_store(spark, stepped)
    b = incremental.read_form_store(spark, whole)
    assert len(incremental.committed_runs(spark, stepped)) == 4
    assert a.count() == b.count() == results.where(F.col("race_date").isNotNull()).count()
    rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in a.dtypes]
    assert a.select(*rounded).exceptAll(b.select(*rounded)).count() == 0


def test_late_race_is_loaded_and_counts_from_then_on(spark, odd):
    """A race that arrives after later ones gets the features it would have had in
    time, and so does every race stored after it."""
    results = read_table(spark, odd, "race_results").where(F.col("race_date").isNotNull())
    days = [r.race_date for r in results.select("race_date").distinct().orderBy("race_date").collect()]
    late = F.col("race_date") == days[-30]
    folder = tempfile.mkdtemp(prefix="form-late-")
    incremental.update_form_store(spark, results.where((F.col("race_date") < days[-10]) & ~late), folder)
    before = incremental.read_form_store(spark, folder).cache()
    before.count()
    incremental.update_form_store(spark, results.where(F.col("race_date") < days[-5]), folder)
    incremental.update_form_store(spark, results, folder)
    got = incremental.read_form_store(spark, folder)
    whole = tempfile.mkdtemp(prefix="form-in-time-")
    incremental.update_form_store(spark, results, whole)
    want = incremental.read_form_store(spark, whole)
    assert got.count() == results.count() == got.select("id").distinct().count()
    rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in got.dtypes]
    new = got.join(before.select("id"), "id", "left_anti")
    assert new.where(late).count() > 0
    assert new.select(*rounded).exceptAll(want.select(*rounded)).count() == 0
    assert before.select(*rounded).exceptAll(got.select(*rounded)).count() == 0


def test_first_rows_are_their_own_history(spark, sf001):
    results = read_table(spark, sf001, "race_results").where("id <= 600 AND race_date IS NOT NULL")
    runs = features.typed_history(results, "raceDateId")
    histories = dict.fromkeys(incremental.KEPT, runs)
    alone, looked_up = incremental._features(histories), incremental._features(histories, runs)
    assert alone.count() == 600 - read_table(spark, sf001, "race_results").where("id <= 600 AND race_date IS NULL").count()
    assert alone.exceptAll(looked_up).isEmpty()
