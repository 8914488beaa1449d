"""Summary reports over stored results: riders, yards, horses, draws, the market.

All of these are grouped aggregations. Spark aggregates partially before the
shuffle, so a rider or trainer with a large share of the rows costs one small
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import duck as D
from paddock.functions import text

RACE = ["race_date", "course", "race_no"]


def _rate(num: str, den: str) -> F.Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def jockey_season_stats(results: DataFrame) -> DataFrame:
    """Rides, wins, top-3 finishes and strike rates per jockey (claim removed) and season."""
    pla = text.pla_num("pla")
    rows = results.select(text.jockey_without_claim("jockey").alias("jockey"), text.season("race_date").alias("season"),
                          pla.alias("pla_num")).where(F.col("jockey").isNotNull())
    agg = rows.groupBy("jockey", "season").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("pla_num") == 1).alias("wins"),
        F.count_if(F.col("pla_num") <= 3).alias("top3"),
    )
    return agg.select("jockey", "season", "rides", "wins", "top3",
                      _rate("wins", "rides").alias("win_rate"), _rate("top3", "rides").alias("top3_rate"))


def trainer_season_stats(results: DataFrame) -> DataFrame:
    """Runners, wins, top-3 finishes, strike rates and distinct horses per trainer and season."""
    rows = results.where(F.col("trainer").isNotNull()).select(
        "trainer", text.season("race_date").alias("season"), text.pla_num("pla").alias("pla_num"),
        text.horse_name_without_code("horse").alias("horse_name"))
    agg = rows.groupBy("trainer", "season").agg(
        F.count(F.lit(1)).alias("runners"),
        F.count_if(F.col("pla_num") == 1).alias("wins"),
        F.count_if(F.col("pla_num") <= 3).alias("top3"),
        F.count_distinct("horse_name").alias("distinct_horses"),
    )
    return agg.select("trainer", "season", "runners", "wins", "top3",
                      _rate("wins", "runners").alias("win_rate"), _rate("top3", "runners").alias("top3_rate"),
                      "distinct_horses")


def horse_career_summary(results: DataFrame) -> DataFrame:
    """Career of each horse code: latest name, first and last run, runs, wins,
    top-3 finishes, best placing and distinct race days."""
    rows = results.select(
        text.horse_code("horse").alias("code"), text.horse_name_without_code("horse").alias("name"),
        "race_date", "id", text.pla_num("pla").alias("pla_num"),
    ).where(F.col("code").isNotNull())
    return rows.groupBy("code").agg(
        F.max_by("name", F.struct("race_date", "id")).alias("name"),
        F.min("race_date").alias("first_date"),
        F.max("race_date").alias("last_date"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("pla_num") == 1).alias("wins"),
        F.count_if(F.col("pla_num") <= 3).alias("top3"),
        F.min("pla_num").alias("best"),
        F.count_distinct("race_date").alias("race_days"),
    )


def draw_stats(results: DataFrame) -> DataFrame:
    """Top-3 rate by course, distance, track and draw over all stored runs."""
    rows = results.select("course", "distance", "track", text.integer_value("draw_no").alias("draw"),
                          text.pla_num("pla").alias("pla_num")).where(F.col("draw").isNotNull())
    agg = rows.groupBy("course", "distance", "track", "draw").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("pla_num") <= 3).alias("top3"))
    return agg.select("course", "distance", "track", "draw", "runs", "top3", _rate("top3", "runs").alias("top3_rate"))


def favourite_performance(results: DataFrame) -> DataFrame:
    """How often the market favourite (shortest numeric win odds, ties all count)
    wins or finishes top 3, by course and class."""
    rows = results.select(*RACE, "race_class", text.plain_number("win_odds").alias("odds"),
                          text.pla_num("pla").alias("pla_num"))
    # A race is a handful of runners, so a window per race is a bounded group.
    w = Window.partitionBy(*RACE)
    fav = rows.withColumn("_min", F.min("odds").over(w)).where(F.col("odds").isNotNull() & (F.col("odds") == F.col("_min")))
    agg = fav.groupBy("course", "race_class").agg(
        F.count_distinct(F.struct(*RACE)).alias("races"),
        F.count(F.lit(1)).alias("favourites"),
        F.count_if(F.col("pla_num") == 1).alias("fav_wins"),
        F.count_if(F.col("pla_num") <= 3).alias("fav_top3"),
    )
    return agg.select("course", "race_class", "races", "favourites", "fav_wins", "fav_top3",
                      _rate("fav_wins", "favourites").alias("win_rate"))


def copy_columns(results: DataFrame) -> list[str]:
    """Columns that make two stored rows copies of each other (all but id and url)."""
    return [c for c in results.columns if c not in ("id", "url")]


def duplicate_race_audit(results: DataFrame) -> DataFrame:
    """Races whose rows were loaded more than once, with row and copy counts."""
    cols = copy_columns(results)
    agg = results.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return agg.select(*RACE, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_rows"),
                      "min_id", "max_id").where(F.col("extra_rows") > 0)


def deduplicate_results(results: DataFrame) -> DataFrame:
    """One row per group of copies, keeping the smallest id and its url.

    A partial aggregation, so even a row copied many times is combined map-side."""
    cols = copy_columns(results)
    kept = results.groupBy(*cols).agg(F.min("id").alias("id"), F.min_by("url", "id").alias("url"))
    return kept.select(*results.columns)


def field_sizes(results: DataFrame) -> DataFrame:
    """Runners (copies included) and finishers with a numeric placing per race."""
    return results.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("runners"),
        F.count_if(text.pla_num("pla").isNotNull()).alias("finishers"),
    )


def card_history_match(cards: DataFrame, results: DataFrame) -> DataFrame:
    """For each card row: stored runs of the same normalised name before the
    card's date, the latest such date, and how many horse codes share the name."""
    hist = results.select(text.horse_key("horse").alias("horse_key"), "race_date",
                          text.horse_code("horse").alias("code")).where(F.col("horse_key").isNotNull())
    per_day = hist.groupBy("horse_key", "race_date").agg(F.count(F.lit(1)).alias("n"))
    codes = hist.groupBy("horse_key").agg(F.count_distinct("code").alias("codes"))
    c = cards.select("id", text.horse_key("horse").alias("horse_key"), F.col("race_date").alias("card_date"))
    runs = c.join(per_day, (c.horse_key == per_day.horse_key) & (per_day.race_date < c.card_date)) \
        .groupBy("id").agg(F.sum("n").alias("past_runs"), F.max("race_date").alias("last_run_date"))
    out = c.join(runs, "id", "left").join(codes, "horse_key", "left")
    return out.select("id", F.coalesce("past_runs", F.lit(0)).cast("long").alias("past_runs"), "last_run_date",
                      F.coalesce("codes", F.lit(0)).cast("long").alias("codes"))


# Reference SQL (DuckDB) for the tests.
_PLA = D.plain_number("pla")
_JOCKEY = D.strip_ws(r"regexp_replace(jockey, '[\s\p{Z}]*\(-([0-9]+)\)$', '')")
_SEASON = "(year(race_date) - CASE WHEN month(race_date) < 9 THEN 1 ELSE 0 END)"
_NAME = D.strip_ws(rf"regexp_replace({D.strip_ws('horse')}, '[\s\p{{Z}}]*\([^)]*\)[\s\p{{Z}}]*$', '')")
HORSE_CODE_SQL = rf"nullif(regexp_extract({D.strip_ws('horse')}, '\(([^()]*)\)[\s\p{{Z}}]*$', 1), '')"

JOCKEY_SEASON_STATS_SQL = f"""
SELECT jockey, season::INTEGER AS season, count(*) AS rides, count(*) FILTER (WHERE p = 1) AS wins,
       count(*) FILTER (WHERE p <= 3) AS top3,
       (count(*) FILTER (WHERE p = 1))::DOUBLE / count(*) AS win_rate,
       (count(*) FILTER (WHERE p <= 3))::DOUBLE / count(*) AS top3_rate
FROM (SELECT {_JOCKEY} AS jockey, {_SEASON} AS season, {_PLA} AS p FROM race_results) r
WHERE jockey IS NOT NULL GROUP BY jockey, season
"""

TRAINER_SEASON_STATS_SQL = f"""
SELECT trainer, season::INTEGER AS season, count(*) AS runners, count(*) FILTER (WHERE p = 1) AS wins,
       count(*) FILTER (WHERE p <= 3) AS top3,
       (count(*) FILTER (WHERE p = 1))::DOUBLE / count(*) AS win_rate,
       (count(*) FILTER (WHERE p <= 3))::DOUBLE / count(*) AS top3_rate,
       count(DISTINCT name) AS distinct_horses
FROM (SELECT trainer, {_SEASON} AS season, {_PLA} AS p, {_NAME} AS name FROM race_results) r
WHERE trainer IS NOT NULL GROUP BY trainer, season
"""

HORSE_CAREER_SUMMARY_SQL = f"""
WITH r AS (SELECT {HORSE_CODE_SQL} AS code, {_NAME} AS name, race_date, id, {_PLA} AS p FROM race_results),
latest AS (SELECT code, name, row_number() OVER (PARTITION BY code ORDER BY race_date DESC NULLS LAST, id DESC) AS k
           FROM r WHERE code IS NOT NULL)
SELECT r.code, any_value(latest.name) AS name, min(race_date) AS first_date, max(race_date) AS last_date,
       count(*) AS runs, count(*) FILTER (WHERE p = 1) AS wins, count(*) FILTER (WHERE p <= 3) AS top3,
       min(p) AS best, count(DISTINCT race_date) AS race_days
FROM r JOIN latest ON r.code = latest.code AND latest.k = 1
GROUP BY r.code
"""

DRAW_STATS_SQL = f"""
SELECT course, distance, track, draw, count(*) AS runs, count(*) FILTER (WHERE p <= 3) AS top3,
       (count(*) FILTER (WHERE p <= 3))::DOUBLE / count(*) AS top3_rate
FROM (SELECT course, distance, track, {D.integer_value('draw_no')} AS draw, {_PLA} AS p FROM race_results) r
WHERE draw IS NOT NULL GROUP BY course, distance, track, draw
"""

FAVOURITE_PERFORMANCE_SQL = f"""
WITH r AS (SELECT race_date, course, race_no, race_class, {D.plain_number('win_odds')} AS odds, {_PLA} AS p
           FROM race_results),
m AS (SELECT *, min(odds) OVER (PARTITION BY race_date, course, race_no) AS mn FROM r),
f AS (SELECT * FROM m WHERE odds IS NOT NULL AND odds = mn)
SELECT course, race_class, count(DISTINCT (race_date, course, race_no)) AS races, count(*) AS favourites,
       count(*) FILTER (WHERE p = 1) AS fav_wins, count(*) FILTER (WHERE p <= 3) AS fav_top3,
       (count(*) FILTER (WHERE p = 1))::DOUBLE / count(*) AS win_rate
FROM f GROUP BY course, race_class
"""

DUPLICATE_RACE_AUDIT_SQL = """
WITH d AS (SELECT race_date, course, race_no, count(*) AS rows, min(id) AS min_id, max(id) AS max_id
           FROM race_results GROUP BY ALL),
u AS (SELECT race_date, course, race_no, count(*) AS distinct_rows FROM (
        SELECT DISTINCT * EXCLUDE (id, url) FROM race_results) x GROUP BY ALL)
SELECT d.race_date, d.course, d.race_no, rows, distinct_rows, rows - distinct_rows AS extra_rows, min_id, max_id
FROM d JOIN u ON d.race_date IS NOT DISTINCT FROM u.race_date AND d.course IS NOT DISTINCT FROM u.course
             AND d.race_no IS NOT DISTINCT FROM u.race_no
WHERE rows > distinct_rows
"""

FIELD_SIZES_SQL = f"""
SELECT race_date, course, race_no, count(*) AS runners, count({_PLA}) AS finishers
FROM race_results GROUP BY race_date, course, race_no
"""
