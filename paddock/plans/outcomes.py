"""Jobs that learn from how races came out: settled predictions, speed figures from
finish times, and true top-three chances behind market shares."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import duck as D
from paddock.functions import text
from paddock.operators import probabilities
from paddock.plans.features import latest_cards
from paddock.session import work_path
from paddock.sources import store
from paddock.sources.tables import read_table

RACE = ["race_date", "course", "race_no"]


def settle_predictions(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Write every past prediction that counts with its outcome, and report per
    month how well the top three were picked."""
    settled = settled_predictions(read_table(spark, root, "past_predictions"), read_table(spark, root, "race_results"))
    return monthly_scores(store.write_snapshot(spark, settled, store_dir or work_path(spark, "settled-predictions")))


def settled_predictions(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """One row per race and horse: the last prediction made on the race day or
    before, with ``settled`` (the horse has a stored result) and ``came_in`` (it was
    placed in the top three)."""
    horse = text.horse_key("horse").alias("horse_key")
    named = predictions.select("*", F.col("course_raw").alias("course"), horse).dropna(subset=[*RACE, "horse_key"])
    made = F.date_from_unix_date(F.floor(F.unix_micros("updated_at") / 86_400_000_000).cast("int"))  # the day in UTC
    in_time = named.where(made <= F.col("race_date"))
    last = in_time.groupBy(*RACE, "horse_key").agg(
        F.max_by(F.struct("id", "proba_top3", "pred_top3", "rank_in_race", "updated_at"), F.struct("updated_at", "id")).alias("p"))
    ran = results.select(*RACE, horse, text.flag(text.pla_num("pla") <= 3).alias("in")) \
        .groupBy(*RACE, "horse_key").agg((F.max("in") == 1).alias("came_in"))
    return last.join(ran, [*RACE, "horse_key"], "left").select(
        "p.*", *RACE, "horse_key", F.col("came_in").isNotNull().alias("settled"), F.coalesce("came_in", F.lit(False)).alias("came_in"))


def monthly_scores(settled: DataFrame) -> DataFrame:
    """Counts, precision, recall and F1 of the settled predictions by month of the race."""
    picked, came_in = F.coalesce(F.col("pred_top3") == 1, F.lit(False)), F.col("came_in")
    months = settled.groupBy(F.trunc("race_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("predictions"), F.count_if("settled").alias("settled"),
        F.count_if(F.col("settled") & picked & came_in).alias("tp"), F.count_if(F.col("settled") & picked & ~came_in).alias("fp"),
        F.count_if(F.col("settled") & ~picked & came_in).alias("fn"))

    def share(top: F.Column, whole: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(top.cast("double"), whole), F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return months.withColumns({"precision": share(tp, tp + fp), "recall": share(tp, tp + fn), "f1": share(2 * tp, 2 * tp + fp + fn)})


FINISH_TIME = r"^(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)$"


def speed_figures(spark: SparkSession, root: str) -> DataFrame:
    """Each runner's speed against the usual time of its course, distance and
    surface, with the day's conditions taken out."""
    return runner_speeds(read_table(spark, root, "race_results"))


def runner_speeds(results: DataFrame) -> DataFrame:
    """``id, horse_key, seconds, standard, day_factor, figure`` of rows with a finish
    time and a full race. ``standard`` is the median winning time of the course,
    distance and surface, ``day_factor`` the median of winning times over their
    standards on the day. ``figure`` is 100 for a run as fast as both suggest, and
    higher for faster ones. Races count once however often they were loaded."""
    race = [*RACE, "distance", "surface"]
    time = text.strip_ws("finish_time")
    minutes = F.coalesce(F.regexp_extract(time, FINISH_TIME, 1).try_cast("double"), F.lit(0.0))
    seconds = minutes * 60 + F.regexp_extract(time, FINISH_TIME, 2).try_cast("double")
    runs = results.select("id", text.horse_key("horse").alias("horse_key"), *race, seconds.alias("seconds")) \
        .dropna(subset=race).where("seconds > 0")
    races = runs.groupBy(*race).agg(F.min("seconds").alias("best"))
    standards = races.groupBy("course", "distance", "surface").agg(F.median("best").alias("standard"))
    days = races.join(standards, ["course", "distance", "surface"]) \
        .groupBy("race_date", "course", "surface").agg(F.median(F.col("best") / F.col("standard")).alias("day_factor"))
    return runs.join(standards, ["course", "distance", "surface"]).join(days, ["race_date", "course", "surface"]).select(
        "id", "horse_key", "seconds", "standard", "day_factor",
        (100 * F.col("standard") * F.col("day_factor") / F.col("seconds")).alias("figure"))


def calibrated_top3_chances(spark: SparkSession, root: str) -> DataFrame:
    """The market share of every card entrant and the top-three chance that such
    shares have had in stored races."""
    past = past_shares(read_table(spark, root, "race_results"))
    cards = probabilities.odds_implied_shares(latest_cards(spark, root))
    cards = cards.select("id", *RACE, "horse_no", F.round("proba_top3", 6).alias("share"))
    return with_chances(cards, past)


def past_shares(results: DataFrame) -> DataFrame:
    """``share, top3, runners``: of all past runners with the same share of their race's
    summed 1/odds (to 6 decimals), how many there were and the mean of ``top3``."""
    runners = results.select("id", *RACE, "horse_no", text.plain_number("win_odds").alias("odds"),
                             text.flag(text.pla_num("pla") <= 3).alias("top3"))
    runners = runners.where("odds > 0").dropna(subset=[*RACE, "horse_no"]).groupBy(*RACE, "horse_no") \
        .agg(F.min_by(F.struct((1 / F.col("odds")).alias("weight"), "top3"), "id").alias("r"))
    totals = runners.groupBy(*RACE).agg(F.sum("r.weight").alias("total"))
    share = F.round(F.col("r.weight") / F.col("total"), 6).alias("share")
    return runners.join(totals, RACE).groupBy(share).agg(F.avg("r.top3").alias("top3"), F.count(F.lit(1)).cast("double").alias("runners"))


def with_chances(cards: DataFrame, past: DataFrame) -> DataFrame:
    """``cards`` with ``top3_chance``: the never-falling curve of least squared error
    through the past shares, read at each card's share. Shares of 6 decimals keep
    the fitted table under a million rows, whatever the number of races."""
    if past.isEmpty():
        return cards.withColumn("top3_chance", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="share", labelCol="top3", weightCol="runners", predictionCol="top3_chance").fit(past)
    return curve.transform(cards)


SETTLE_PREDICTIONS_SQL = f"""
WITH c AS (SELECT *, course_raw AS course, {D.horse_key('horse')} AS horse_key FROM past_predictions
           WHERE (updated_at AT TIME ZONE 'UTC')::DATE <= race_date),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_date, course, race_no, horse_key
                                                  ORDER BY updated_at DESC, id DESC) AS n FROM c
      WHERE race_date IS NOT NULL AND course IS NOT NULL AND race_no IS NOT NULL AND horse_key IS NOT NULL) x WHERE n = 1),
r AS (SELECT race_date, course, race_no, {D.horse_key('horse')} AS horse_key,
             bool_or(coalesce({D.plain_number('pla')} <= 3, false)) AS came_in FROM race_results GROUP BY ALL),
s AS (SELECT date_trunc('month', race_date)::DATE AS month, came_in, coalesce(pred_top3 = 1, false) AS picked
      FROM k LEFT JOIN r USING (race_date, course, race_no, horse_key)),
m AS (SELECT month, count(*) AS predictions, count(came_in) AS settled, count(*) FILTER (WHERE picked AND came_in) AS tp,
             count(*) FILTER (WHERE picked AND NOT came_in) AS fp, count(*) FILTER (WHERE NOT picked AND came_in) AS fn
      FROM s GROUP BY month)
SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM m
"""

SPEED_FIGURES_SQL = f"""
WITH t AS (SELECT id, {D.horse_key('horse')} AS horse_key, race_date, course, race_no, distance, surface,
                  regexp_extract({D.strip_ws('finish_time')}, '^(?:([0-9]+):)?([0-9]+(?:\\.[0-9]+)?)$', ['m', 's']) AS p
           FROM race_results WHERE race_date IS NOT NULL AND course IS NOT NULL AND race_no IS NOT NULL
             AND distance IS NOT NULL AND surface IS NOT NULL),
u AS (SELECT *, coalesce(TRY_CAST(p.m AS DOUBLE), 0) * 60 + TRY_CAST(p.s AS DOUBLE) AS seconds FROM t),
v AS (SELECT * FROM u WHERE seconds > 0),
b AS (SELECT race_date, course, race_no, distance, surface, min(seconds) AS best FROM v GROUP BY ALL),
st AS (SELECT course, distance, surface, median(best) AS standard FROM b GROUP BY ALL),
d AS (SELECT race_date, course, surface, median(best / standard) AS day_factor
      FROM b JOIN st USING (course, distance, surface) GROUP BY ALL)
SELECT id, horse_key, seconds, standard, day_factor, 100 * standard * day_factor / seconds AS figure
FROM v JOIN st USING (course, distance, surface) JOIN d USING (race_date, course, surface)
"""
