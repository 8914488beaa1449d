"""One stored row per runner of a race, from rows that were loaded twice or in part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNNER = ["race_date", "course", "race_no", "horse_no"]
#: The number that padded page rows carry; it names no runner.
NO_NUMBER = "N/A"


def fill_meetings(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Results with a missing date taken from their meeting, and a missing meeting
    from their date. Where the calendar has no answer, or several, it stays NULL."""

    def answers(key: str, value: str, name: str) -> DataFrame:
        one = F.when(F.min(value) == F.max(value), F.min(value))
        return calendar.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{name}_of")).agg(one.alias(name))

    dates, meetings = answers("id", "RaceDate", "_date"), answers("RaceDate", "id", "_meeting")
    filled = results.join(dates, results["raceDateId"] == dates["_date_of"], "left")
    filled = filled.join(meetings, results["race_date"] == meetings["_meeting_of"], "left")
    values = {"race_date": F.coalesce(results["race_date"], "_date"),
              "raceDateId": F.coalesce(results["raceDateId"], "_meeting")}
    return filled.select(*[values.get(c, results[c]).alias(c) for c in results.columns])


def consolidate_results(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per runner, with ``copies``, the number of stored rows behind it.

    The lowest id stays, and every other column takes its value from the lowest id
    that has one (the smaller value, where an id repeats). Rows that don't name
    their runner stay on their own. Copies are combined before the shuffle, so a
    runner loaded many times is no burden.
    """
    rows = fill_meetings(results, calendar)
    named = F.coalesce(F.col("horse_no") != NO_NUMBER, F.lit(False))
    for c in RUNNER[:-1]:
        named = named & F.col(c).isNotNull()

    def first_value(c: str):
        ranked = F.struct(F.col("id").isNull().alias("no_id"), "id", F.col(c).alias("value"))
        return F.min(F.when(F.col(c).isNotNull(), ranked))["value"].alias(c)

    others = [c for c in rows.columns if c not in RUNNER and c != "id"]
    runners = rows.where(named).groupBy(*RUNNER).agg(
        F.min("id").alias("id"), *map(first_value, others), F.count(F.lit(1)).alias("copies"))
    alone = rows.where(~named).withColumn("copies", F.lit(1).cast("long"))
    return runners.select(*alone.columns).unionByName(alone)


_OTHERS = ["race_info", "pla", "horse", "jockey", "trainer", "act_wt", "declared_wt", "draw_no", "lbw",
           "running_position", "finish_time", "win_odds", "url", "raceDateId", "race_class", "distance", "surface",
           "track", "going"]
_FIRST = ", ".join(f"first({c} ORDER BY id NULLS LAST, {c}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _OTHERS)

_ORDER = ", ".join(["id", *RUNNER[:3], *_OTHERS[:2], "horse_no", *_OTHERS[2:]])

CONSOLIDATE_RESULTS_SQL = f"""
WITH d AS (SELECT id AS k, min(RaceDate) AS v FROM racedates GROUP BY id HAVING min(RaceDate) = max(RaceDate)),
m AS (SELECT RaceDate AS k, min(id) AS v FROM racedates GROUP BY RaceDate HAVING min(id) = max(id)),
f AS (SELECT r.* REPLACE (coalesce(r.race_date, d.v) AS race_date, coalesce(r.raceDateId, m.v) AS raceDateId)
      FROM race_results r LEFT JOIN d ON r.raceDateId = d.k LEFT JOIN m ON r.race_date = m.k),
n AS (SELECT *, race_date IS NOT NULL AND course IS NOT NULL AND race_no IS NOT NULL AND horse_no IS NOT NULL
                AND horse_no <> '{NO_NUMBER}' AS named FROM f),
g AS (SELECT {', '.join(RUNNER)}, min(id) AS id, {_FIRST}, count(*) AS copies FROM n WHERE named GROUP BY ALL)
SELECT {_ORDER}, copies FROM g
UNION ALL SELECT {_ORDER}, 1 FROM n WHERE NOT named
"""
