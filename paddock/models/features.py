"""The top-3 model's feature table, shared by training rows and upcoming cards.

Training rows and cards pass through the same functions: a card is a target that
is not part of history, so it gets exactly the state a past runner at the card's
event time would have had. The category vocabulary is computed from the training
rows and stored with the model, never refitted on cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import text
from paddock.operators import form, h2h

START, END, H2H_YEARS = "2021-09-01", "2026-08-01", 2
CATEGORIES = ["course", "track", "race_class", "surface", "going"]
NUMERIC = ["act_wt", "declared_wt", "draw_no", "win_odds", "distance", "race_no_int"]
FORM = ["avg_finish_pos_last3", "best_finish_pos_last3", "avg_lbw_last3", "trend_finish_pos_last3"]
PACE = ["rp_early_mean5", "rp_mid_mean5", "rp_late_mean5", "pace_front_tendency"]
ENTITY = [f"{p}_{s}" for p, n in (("horse", 5), ("jockey", 200), ("trainer", 200))
          for s in ("prev_runs", f"top3_rate_{n}", "days_since")]
FEATURES = NUMERIC + FORM + ["h2h_avg_vs_field"] + PACE + ENTITY + ["draw_bias_rate"]
ODDS_WORDS = ("win_odds", "place_odds", "implied_prob", "log_odds", "odds_rank")

DEFAULTS = {
    "avg_finish_pos_last3": 99.0, "best_finish_pos_last3": 99.0, "avg_lbw_last3": 9.9,
    "trend_finish_pos_last3": 0.0, "h2h_avg_vs_field": 0.5, "draw_bias_rate": 0.0,
    **{c: 0.0 for c in PACE},
    **{c: (form.DEBUT_DAYS if c.endswith("days_since") else 0) for c in ENTITY},
}


def typed_history(results: DataFrame, *extra: str) -> DataFrame:
    """Typed results with the condition columns the features need, and ``extra`` ones."""
    return form.type_results(results, extra=("distance", "track", "going", "race_class", "surface", *extra))


def in_period(df: DataFrame, start: str | None = START, end: str | None = END) -> DataFrame:
    if start is not None:
        df = df.where(F.col("race_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("race_date") <= F.lit(end).cast("date"))
    return df


def h2h_cutoff(end: str = END, years: int | None = H2H_YEARS) -> F.Column | None:
    return None if years is None else F.add_months(F.lit(end).cast("date"), -12 * years)


def card_targets(cards: DataFrame) -> DataFrame:
    """Latest card rows in the typed layout the feature functions read. Card
    tracks are brought to the results' vocabulary: a trailing 'COURSE' is cut and
    all-weather spellings become 'ALL WEATHER TRACK'."""
    aw = F.upper(F.regexp_replace(F.coalesce(F.col("surface"), F.lit("")), r"\s", "")).isin("ALLWEATHER", "AWT")
    track = F.when(aw, F.lit("ALL WEATHER TRACK")).otherwise(
        F.nullif(text.strip_ws(F.regexp_replace(F.upper("track"), r"(?U)\s*COURSE\s*$", "")), F.lit("")))
    return cards.select(
        "id", "race_date", "course", "race_no", text.horse_key("horse").alias("horse_key"), "jockey", "trainer",
        F.col("act_wt").cast("double").alias("act_wt_num"), F.lit(None).cast("double").alias("declared_wt_num"),
        F.col("draw_no").cast("double").alias("draw_num"), F.col("win_odds").alias("win_odds_num"),
        text.event_time().alias("event_time"), "distance", track.alias("track"), "going", "race_class",
        F.when(aw, F.lit("ALL WEATHER TRACK")).otherwise(F.col("surface")).alias("surface"),
        "horse_no", "place_odds",
    )


def form_features(history: DataFrame, targets: DataFrame | None = None, end: str = END,
                  years: int | None = H2H_YEARS, pairs: DataFrame | None = None) -> DataFrame:
    """All 25 numeric features, the label (for history rows) and the raw category
    columns, one row per target (per history row with a horse key by default).

    ``history`` is ``typed_history`` rows already limited to the history period;
    ``targets`` are ``card_targets`` rows. Head-to-head records and draw bias
    count only races from ``end`` minus ``years``. ``pairs`` is a stored
    ``pair_history`` of the same history and period (see ``cached_pair_history``);
    without it the pair history is built here.
    """
    # Training rows need a horse; a card without one still gets its rider,
    # trainer and draw features (horse features take their defaults).
    base = history.where(F.col("horse_key").isNotNull()) if targets is None else targets
    cutoff = h2h_cutoff(end, years)
    recent_hist = history if cutoff is None else history.where(F.col("race_date") >= cutoff)
    draw_hist = recent_hist.where(F.col("race_date") <= F.lit(end).cast("date"))

    horse = form.horse_form(history, targets)
    riders = form.entity_form(history, targets, entities=form.ENTITY_WINDOWS[1:])
    if targets is None:
        db = form.draw_bias(draw_hist)
        runners = history
    else:
        db = form.draw_bias(draw_hist, targets)
        runners = targets
    if pairs is None:
        race_pairs = h2h.race_pairs(recent_hist)
        if targets is not None:
            # Only pairs led by a target's horse can be looked up; each kept pair keeps its whole history.
            horses = targets.select(F.col("horse_key").alias("horse_i")).where(F.col("horse_i").isNotNull()) \
                .distinct()
            race_pairs = race_pairs.join(horses, "horse_i", "left_semi")
        pairs = h2h.pair_history(race_pairs, end, years)
    hh = h2h.h2h_vs_field(runners, pairs)

    cols = [
        "id", "race_date", "course", "race_no",
        *([F.col("top3")] if targets is None else []),
        F.col("act_wt_num").alias("act_wt"), F.col("declared_wt_num").alias("declared_wt"),
        F.coalesce(F.col("draw_num"), F.lit(-1.0)).alias("draw_no"), F.col("win_odds_num").alias("win_odds"),
        F.coalesce(F.col("distance"), F.lit(-1)).alias("distance"),
        F.coalesce(F.col("race_no"), F.lit(0)).alias("race_no_int"),
        *[F.coalesce(F.col(c), F.lit("UNK")).alias(f"{c}_raw") for c in CATEGORIES],
    ]
    out = base.select(*cols)
    # Each part is as long as the base, though its estimated size can look small enough to be sent whole.
    for part in (horse, hh, riders, db):
        out = out.join(part.hint("merge"), "id", "left")
    return out.fillna(DEFAULTS)


def top3_feature_table(results: DataFrame, start: str = START, end: str = END,
                       years: int | None = H2H_YEARS) -> DataFrame:
    """Features and label of every past runner in ``[start, end]`` with a horse key,
    with history limited to the same period."""
    hist = in_period(typed_history(results), start, end)
    return form_features(hist, None, end, years)


def card_feature_table(results: DataFrame, cards: DataFrame, start: str = START, end: str = END,
                       years: int | None = H2H_YEARS) -> DataFrame:
    """The same features for upcoming card rows, from history since ``start``."""
    hist = in_period(typed_history(results), start, None)
    return form_features(hist, card_targets(cards), end, years)


def category_vocabulary(features: DataFrame, columns: list[str] = CATEGORIES) -> DataFrame:
    """Levels of each category column among training rows, in binary string order:
    ``rows``, 1-based ``position``, and ``dropped`` = 1 for the first level (the
    one left out of the one-hot encoding). Small: one row per level."""
    levels = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_raw").alias("level")) for c in columns]
    counts = features.select(F.explode(F.array(*levels)).alias("l")).select("l.*").groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("level").cast("binary"))
    counts = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return counts.withColumn("dropped", F.when(F.col("position") == 1, 1).otherwise(0).cast("int"))


ODDS_MODES = ("drop", "keep", "zero")


def odds_features(names: list[str]) -> list[str]:
    """The features among ``names`` that carry market odds."""
    return [n for n in names if any(w in n for w in ODDS_WORDS)]


def model_features(odds_mode: str = "drop", declared_weight: bool = False) -> list[str]:
    """Numeric feature names for a model, and without the declared weight (cards
    lack it) unless asked for. ``odds_mode``: 'drop' trains without the odds
    features; 'keep' trains and scores with them; 'zero' trains with them and
    scores with them set to 0 (see ``mask_odds``)."""
    if odds_mode not in ODDS_MODES:
        raise ValueError(f"odds_mode must be one of {ODDS_MODES}")
    names = [f for f in FEATURES if declared_weight or f != "declared_wt"]
    if odds_mode == "drop":
        names = [f for f in names if f not in odds_features(names)]
    return names


def mask_odds(rows: DataFrame, numeric: list[str], odds_mode: str) -> DataFrame:
    """Scoring rows with every odds feature set to 0 when the bundle's mode is
    'zero'; unchanged otherwise."""
    if odds_mode != "zero":
        return rows
    return rows.withColumns({c: F.lit(0.0) for c in odds_features(numeric)})
