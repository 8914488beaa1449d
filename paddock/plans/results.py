"""Jobs over the stored results and the calendar: cleaning, reports and audits.

Each job takes a session and the folder holding the stored tables and returns a
DataFrame; jobs that also persist something write under a fresh folder of the
session's shared checkpoint location and leave the stored tables untouched.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import duck as D
from paddock.functions import text
from paddock.operators import calendar as cal
from paddock.operators import consolidate, form, reports, validate
from paddock.session import work_path
from paddock.sources.tables import read_calendar, read_table, table_path


def _results(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "race_results", columns)


def _calendar(spark: SparkSession, root: str) -> DataFrame:
    return read_calendar(spark, table_path(root, "racedates"))


def canonical_horse_names(spark: SparkSession, root: str) -> DataFrame:
    """Horse names in the top-3 style (code removed, upper case) and the win/place
    style (every bracket group removed, case kept)."""
    r = _results(spark, root, ["id", "horse"])
    return r.select("id", text.horse_key("horse").alias("top3_name"), text.winplace_name("horse").alias("winplace_name"))


def clean_margins(spark: SparkSession, root: str) -> DataFrame:
    """Lengths behind the winner as a number."""
    return _results(spark, root, ["id", "lbw"]).select("id", text.lbw_num("lbw").alias("lbw_num"))


def split_running_positions(spark: SparkSession, root: str) -> DataFrame:
    """The first three running-position calls as integers."""
    r = _results(spark, root, ["id", "running_position"])
    return r.select("id", *[text.running_call("running_position", i).alias(n)
                            for i, n in enumerate(["rp_early", "rp_mid", "rp_late"])])


def race_keys(spark: SparkSession, root: str) -> DataFrame:
    """Race identity and event time of each result row."""
    r = _results(spark, root, ["id", "race_date", "course", "race_no"])
    return r.select("id", text.event_time().alias("event_time"), text.race_key().alias("race_key"))


def type_result_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed result layer as Parquet partitioned by race year, and return it.

    The write goes to ``out``, or a new folder under the checkpoint location."""
    typed = form.type_results(_results(spark, root))
    target = out or work_path(spark, "typed-results")
    # Cluster by meeting, not by year: a year holds a growing share of all rows,
    # while a meeting's rows are few, so no task receives a whole year.
    typed.withColumn("race_year", F.year("race_date")).repartition("race_year", "race_date", "course") \
        .sortWithinPartitions("race_year") \
        .write.mode("errorifexists").partitionBy("race_year").parquet(target)
    return spark.read.parquet(target).select(*typed.columns)


def jockey_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rides, wins, places and strike rates per jockey and season."""
    return reports.jockey_season_stats(_results(spark, root, ["jockey", "race_date", "pla"]))


def trainer_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Runners, wins, places, strike rates and horses per trainer and season."""
    return reports.trainer_season_stats(_results(spark, root, ["trainer", "race_date", "pla", "horse"]))


def horse_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Career summary per horse code."""
    return reports.horse_career_summary(_results(spark, root, ["id", "horse", "race_date", "pla"]))


def draw_stats(spark: SparkSession, root: str) -> DataFrame:
    """Top-3 rate by course, distance, track and draw."""
    return reports.draw_stats(_results(spark, root, ["course", "distance", "track", "draw_no", "pla"]))


def favourite_performance(spark: SparkSession, root: str) -> DataFrame:
    """How often the market favourite wins or places, by course and class."""
    return reports.favourite_performance(
        _results(spark, root, ["race_date", "course", "race_no", "race_class", "win_odds", "pla"]))


def duplicate_race_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Races loaded more than once; also writes the deduplicated result table
    (smallest id per group of copies) to ``out`` or a new work folder."""
    results = _results(spark, root)
    target = out or work_path(spark, "deduplicated-results")
    reports.deduplicate_results(results).write.mode("errorifexists").parquet(target)
    return reports.duplicate_race_audit(results)


def consolidate_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The results store with one row per runner of a race, written to ``out`` or a
    new work folder and read back."""
    target = out or work_path(spark, "consolidated-results")
    rows = consolidate.consolidate_results(_results(spark, root), _calendar(spark, root))
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def field_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Runners and finishers per race."""
    return reports.field_sizes(_results(spark, root, ["race_date", "course", "race_no", "pla"]))


def quarantine_result_rows(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Result rows that break a store rule, with the first rule broken. The rows
    that pass are written to ``loaded`` under ``store_dir`` (a new work folder by
    default), the others with their reason to ``rejected``."""
    base = (store_dir or work_path(spark, "quarantine")).rstrip("/")
    ruled = validate.with_store_rule(_results(spark, root), _calendar(spark, root))
    ruled.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{base}/rejected")
    ruled.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{base}/loaded")
    return spark.read.parquet(f"{base}/rejected").select("id", "reason")


def load_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The meeting calendar with explicit types. Rows that break its rules stay,
    and a warning says how many there are; ``calendar_report`` lists them."""
    calendar = _calendar(spark, root).select("id", "RaceDate")
    if broken := cal.calendar_problems(calendar).count():
        warnings.warn(f"{broken} calendar rows repeat an id or lack an ascending date", stacklevel=2)
    return calendar


def calendar_report(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows breaking the id and date rules."""
    return cal.calendar_problems(_calendar(spark, root))


def recent_meetings(spark: SparkSession, root: str, n: int = 400) -> DataFrame:
    """Results of the last ``n`` calendar meetings."""
    return cal.recent_meetings(_results(spark, root, ["id", "raceDateId"]), _calendar(spark, root), n)


def pending_meetings(spark: SparkSession, root: str, offset: int = 1, size: int = 20) -> DataFrame:
    """Calendar meetings due for loading."""
    return cal.pending_meetings(_calendar(spark, root), _results(spark, root, ["raceDateId"]), offset, size)


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Meetings up to the last loaded one that have no stored results."""
    return cal.calendar_gaps(_calendar(spark, root), _results(spark, root, ["raceDateId"]))


def result_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Result rows whose date disagrees with their calendar meeting."""
    return cal.result_date_mismatch(_results(spark, root, ["id", "race_date", "raceDateId"]), _calendar(spark, root))


# Reference SQL (DuckDB) for the tests, over the stored tables registered as views.

CANONICAL_HORSE_NAMES_SQL = f"""
SELECT id, {D.horse_key('horse')} AS top3_name, {D.winplace_name('horse')} AS winplace_name FROM race_results
"""

CLEAN_MARGINS_SQL = f"SELECT id, {D.lbw_num('lbw')} AS lbw_num FROM race_results"

SPLIT_RUNNING_POSITIONS_SQL = f"""
SELECT id, {D.running_call('running_position', 0)} AS rp_early, {D.running_call('running_position', 1)} AS rp_mid,
       {D.running_call('running_position', 2)} AS rp_late
FROM race_results
"""

RACE_KEYS_SQL = f"""
SELECT id, {D.event_time()} AS event_time,
       CASE WHEN race_date IS NULL OR course IS NULL OR race_no IS NULL THEN NULL
            ELSE strftime(race_date, '%Y-%m-%d') || '#' || course || '#' || CAST(race_no AS VARCHAR) END AS race_key
FROM race_results
"""

TYPE_RESULT_TABLE_SQL = f"""
SELECT * EXCLUDE (distance, track, going) FROM ({D.typed_results()})
"""

CALENDAR_REPORT_SQL = """
WITH c AS (SELECT id, RaceDate, last_value(RaceDate IGNORE NULLS) OVER (
                  ORDER BY id, RaceDate NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
                  count(*) OVER (PARTITION BY id) AS n FROM racedates),
r AS (SELECT id, RaceDate, CASE WHEN n > 1 THEN 'duplicate_id' WHEN RaceDate IS NULL THEN 'null_date'
                               WHEN prev IS NOT NULL AND RaceDate <= prev THEN 'not_ascending' END AS problem FROM c)
SELECT * FROM r WHERE problem IS NOT NULL
"""
