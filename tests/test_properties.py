"""Laws the feature and probability jobs must keep, checked on stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.models import features as feat
from paddock.operators import form
from paddock.plans import cards
from paddock.sources.tables import read_table

RACE = ["race_date", "course", "race_no"]


def _rounded(df):
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_changing_a_result_never_changes_earlier_features(spark, sf001):
    results = read_table(spark, sf001, "race_results")
    race = results.where(F.col("race_date").isNotNull()).groupBy(*RACE).count() \
        .orderBy(F.col("race_date").asc(), "course", "race_no").limit(1).collect()
    races = results.select(*RACE).where(F.col("race_date").isNotNull()).distinct().orderBy(*RACE).collect()
    target = races[len(races) // 2]
    in_race = (F.col("race_date") == target.race_date) & (F.col("course") == target.course) & \
        (F.col("race_no") == target.race_no)
    changed = results.withColumn("pla", F.when(in_race, F.lit("WV")).otherwise(F.col("pla"))) \
        .withColumn("lbw", F.when(in_race, F.lit("99")).otherwise(F.col("lbw")))
    assert race and changed.where(in_race).count() > 0

    def features(res):
        typed = feat.typed_history(res)
        out = form.recent_form(typed).drop("horse_key").join(form.entity_form(typed), "id") \
            .join(form.pace_profile(typed.where(F.col("horse_key").isNotNull())), "id") \
            .join(form.draw_bias(typed), "id")
        cut = F.timestamp_add("SECOND", F.lit(target.race_no), F.lit(target.race_date).cast("timestamp_ntz"))
        return _rounded(out.where(F.col("event_time") <= cut).drop("event_time"))

    before, after = features(results), features(changed)
    assert before.count() > 0
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_a_past_race_fed_as_a_card_gets_its_training_features(spark, sf001):
    results = read_table(spark, sf001, "race_results")
    train = feat.top3_feature_table(results)
    period = feat.in_period(results).where(F.col("horse").isNotNull())
    day = period.select(F.max("race_date")).first()[0]
    as_cards = period.where(F.col("race_date") == day).select(
        "id", "race_info", F.col("horse_no").try_cast("int"), "horse", F.col("draw_no").try_cast("int"),
        F.col("act_wt").try_cast("int"), "jockey", "trainer", F.col("win_odds").try_cast("double"),
        F.lit(None).cast("double").alias("place_odds"), *RACE, "race_class", "distance", "surface", "track", "going")
    scored = feat.card_feature_table(results, as_cards)
    compare = ["avg_finish_pos_last3", "best_finish_pos_last3", "avg_lbw_last3", "trend_finish_pos_last3",
               "horse_top3_rate_5", "jockey_top3_rate_200", "trainer_top3_rate_200", "draw_bias_rate",
               "h2h_avg_vs_field", "pace_front_tendency"]
    a = _rounded(scored.select("id", *compare))
    b = _rounded(train.join(as_cards.select("id"), "id").select("id", *compare))
    assert a.count() == as_cards.count() > 0
    assert a.exceptAll(b).count() == 0


def test_shares_and_podium_positions_sum_to_one(spark, odd):
    shares = cards.odds_implied_shares(spark, odd).groupBy(*RACE).agg(F.sum("proba_top3").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    latest = cards.latest_cards(spark, odd).select("id", *RACE)
    pod = cards.podium_probabilities(spark, odd).join(latest, "id")
    sums = pod.groupBy(*RACE).agg(F.count(F.lit(1)).alias("n"), F.sum("mc_win_pct").alias("w"),
                                  F.sum("mc_2nd_pct").alias("s"), F.sum("mc_3rd_pct").alias("t"))
    full = sums.where(F.col("n") >= 3)
    assert full.count() > 0
    off = full.where((F.abs(F.col("w") - 1) > 1e-9) | (F.abs(F.col("s") - 1) > 1e-9) | (F.abs(F.col("t") - 1) > 1e-9))
    assert off.count() == 0


def test_features_do_not_depend_on_partitioning(spark, odd):
    results = read_table(spark, odd, "race_results")
    a = _rounded(form.entity_form(feat.typed_history(results)))
    b = _rounded(form.entity_form(feat.typed_history(results.repartition(3, "id"))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
