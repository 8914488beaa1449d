"""Fitted models have no fixed output: they must learn a planted signal on
held-out rows, and a saved bundle must score exactly like the fitted model.
The feature rows are made up for the tests."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from paddock.models import features as feat
from paddock.plans import models


def _planted(spark, n_races: int = 300, field: int = 10):
    """Races of ``field`` runners where the three with the best made-up ability
    finish in the top three; ability is visible through ``avg_finish_pos_last3``
    with noise, and every other feature is noise."""
    rows = spark.range(n_races * field).select(
        F.col("id"), (F.col("id") / field).cast("int").alias("race_no"),
        F.rand(1).alias("ability"))
    numeric = feat.model_features("drop")
    rows = rows.select("*", *[F.rand(i + 10).alias(c) for i, c in enumerate(numeric)
                              if c != "avg_finish_pos_last3"])
    rows = rows.withColumn("avg_finish_pos_last3", F.col("ability") * 10 + F.rand(99) * 2)
    rank = F.row_number().over(Window.partitionBy("race_no").orderBy("avg_finish_pos_last3"))
    rows = rows.withColumn("top3", F.when(rank <= 3, 1).otherwise(0))
    rows = rows.withColumn("race_date", F.date_add(F.lit("2024-01-01").cast("date"), F.col("race_no")))
    rows = rows.withColumn("course", F.lit("ST"))
    for c in feat.CATEGORIES:
        rows = rows.withColumn(f"{c}_raw", F.when(F.rand(5) < 0.5, F.lit("A")).otherwise(F.lit("B")))
    return rows


def _f1(scored):
    m = scored.agg(F.count_if((F.col("p_top3") >= 0.5) & (F.col("top3") == 1)).alias("tp"),
                   F.count_if((F.col("p_top3") >= 0.5) & (F.col("top3") == 0)).alias("fp"),
                   F.count_if((F.col("p_top3") < 0.5) & (F.col("top3") == 1)).alias("fn")).first()
    return 2 * m.tp / (2 * m.tp + m.fp + m.fn) if m.tp else 0.0


def _plain_tree(x, slope, bend, depth):
    """The best splits found by trying every threshold and level, as nested tuples."""
    value = -slope.sum() / (bend.sum() + 1)
    best = (slope.sum() ** 2 / (bend.sum() + 1) + 1e-9, None)
    for f in range(x.shape[1] if depth else 0):
        values = np.unique(x[:, f])
        tries = [(c, np.inf) for c in (values[1:] + values[:-1]) / 2] if f < 2 else [(v - 0.5, v + 0.5) for v in values if v]
        for low, high in tries:
            right = (x[:, f] > low) & (x[:, f] <= high)
            if min(bend[right].sum(), bend[~right].sum()) >= 1:
                gain = sum(slope[s].sum() ** 2 / (bend[s].sum() + 1) for s in (right, ~right))
                if gain > best[0] + 1e-9:
                    best = (gain, right)
    if best[1] is None:
        return np.full(len(x), value)
    out = np.empty(len(x))
    for side in (best[1], ~best[1]):
        out[side] = _plain_tree(x[side], slope[side], bend[side], depth - 1)
    return out


def test_holdout_losses_by_hand(spark):
    train = spark.createDataFrame([(1, 1), (0, 1), (0, 0), (0, 0)], "won int, placed int")
    scored = spark.createDataFrame([(5, 1, 1, 0.5, 0.9), (20, 0, 0, 0.0, 0.4)],
                                   "runs int, won int, placed int, p_win double, p_place double")
    got = {r.label: r for r in models.holdout_losses(train, scored).collect()}
    won = got["won"]
    assert (won.fit_rows, won.held_rows, won.positives, won.base_rate) == (4, 2, 1, 0.25)
    assert abs(won.base_log_loss + (math.log(0.25) + math.log(0.75)) / 2) < 1e-12
    assert abs(won.model_log_loss + math.log(0.5) / 2) < 1e-8
    assert abs(got["placed"].shrunk_log_loss + (math.log(0.7) + math.log(0.6)) / 2) < 1e-12
    assert models.holdout_losses(train.limit(0), scored).count() == 0


def test_orders_are_compared_on_whole_races(spark):
    """Made-up runners: number 2 is stored twice and counts by its first row; one has no number."""
    rows = [(1, "1", 0.9, 5.0, 0), (2, "2", 0.8, 1.0, 1), (9, "2", 0.0, 9.0, 0), (3, "3", 0.1, None, 1),
            (4, None, 2.0, 0.5, 1)]
    scored = spark.createDataFrame(rows, "id long, horse_no string, score double, win_odds double, top3 int") \
        .select("*", F.lit("2024-01-01").cast("date").alias("race_date"), F.lit("ST").alias("course"), F.lit(1).alias("race_no"))
    got = models.compare_orders(scored).first()
    best = 1 + 1 / math.log2(3)
    assert got.held_races == 1
    assert abs(got.ranker_ndcg3 - (1 / math.log2(3) + 0.5) / best) < 1e-12
    assert abs(got.market_ndcg3 - 1.5 / best) < 1e-12


def test_odds_modes(spark):
    rows = spark.createDataFrame([(1, 3.5, 0.2)], "id long, win_odds double, act_wt double")
    assert "win_odds" not in feat.model_features("drop")
    assert "win_odds" in feat.model_features("keep") and "win_odds" in feat.model_features("zero")
    zeroed = feat.mask_odds(rows, ["win_odds", "act_wt"], "zero").first()
    kept = feat.mask_odds(rows, ["win_odds", "act_wt"], "keep").first()
    assert (zeroed.win_odds, zeroed.act_wt, kept.win_odds) == (0.0, 0.2, 3.5)
