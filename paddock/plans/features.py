"""Jobs that build point-in-time features from stored results and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import duck as D
from paddock.functions import text
from paddock.models import features as feat
from paddock.operators import calendar as cal
from paddock.operators import cards as cards_op
from paddock.operators import drift, evaluation, form, h2h, history, reports
from paddock.operators.calendar import RECENT_MEETINGS_SQL
from paddock.operators.cards import LATEST_CARDS_CTE
from paddock.operators.evaluation import MONTHLY_FOLDS_SQL
from paddock.operators.form import ENTITY_FORM_SQL, RECENT_FORM_SQL
from paddock.operators.history import PRIOR_RUN_SUMMARY_SQL
from paddock.operators.reports import HORSE_CODE_SQL
from paddock.session import materialize
from paddock.sources.cache import cache_root
from paddock.sources.tables import read_calendar, read_table, table_path

END = feat.END


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "race_results")


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return feat.typed_history(_results(spark, root))


def latest_cards(spark: SparkSession, root: str) -> DataFrame:
    return cards_op.latest_card_rows(read_table(spark, root, "future_races"))


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Placing and margin form over each past runner's previous three runs."""
    return form.recent_form(_typed(spark, root))


def pace_profile(spark: SparkSession, root: str) -> DataFrame:
    """Running-position profile over each past runner's previous five runs."""
    typed = _typed(spark, root).where(F.col("horse_key").isNotNull() & F.col("race_date").isNotNull())
    return form.pace_profile(typed)


def entity_form(spark: SparkSession, root: str) -> DataFrame:
    """Horse, jockey and trainer form before each past run."""
    return form.entity_form(_typed(spark, root))


def draw_bias(spark: SparkSession, root: str, end: str = END, years: int = 2) -> DataFrame:
    """Top-3 rate of the same draw in the same conditions over the previous 200
    such runs, for runs in the last ``years`` before ``end``."""
    typed = _typed(spark, root)
    period = typed.where(F.col("race_date").between(F.add_months(F.lit(end).cast("date"), -12 * years),
                                                    F.lit(end).cast("date")))
    return form.draw_bias(period)


def race_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Directed pairs of finishers in each race with who beat whom."""
    return h2h.race_pairs(_typed(spark, root)).drop("event_time")


def pair_history(spark: SparkSession, root: str, end: str = END, years: int = 2,
                 cache: str | None = None) -> DataFrame:
    """Running head-to-head win rate of each ordered pair over recent races,
    stored as a reusable cache (under ``cache``, by default the shared cache
    folder) keyed by a fingerprint of the input rows and the period; it is
    rebuilt when either changes."""
    folder = cache or f"{cache_root(spark)}/pair-history"
    return h2h.cached_pair_history(_typed(spark, root), folder, end, years)


def h2h_vs_field(spark: SparkSession, root: str, end: str = END, years: int = 2) -> DataFrame:
    """Mean head-to-head rate of each past runner against the field it had met."""
    typed = _typed(spark, root)
    return h2h.h2h_vs_field(typed, h2h.pair_history(h2h.race_pairs(typed), end, years))


def prior_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Win/place history features of each past runner."""
    return history.prior_run_summary(history.history_rows(_results(spark, root)), columns=history.PRIOR_RUN_COLUMNS)


def recent_modes(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent class, conditions, course and connections over the last ten runs."""
    return history.prior_run_summary(history.history_rows(_results(spark, root)), columns=history.MODE_COLUMNS)


TOP3_FEATURE_COLUMNS = ["id", "top3", "act_wt", "declared_wt", "draw_no", "win_odds", "distance", "race_no_int",
                        "avg_finish_pos_last3", "best_finish_pos_last3", "avg_lbw_last3", "trend_finish_pos_last3",
                        "h2h_avg_vs_field", "pace_front_tendency", "horse_top3_rate_5", "jockey_top3_rate_200",
                        "trainer_top3_rate_200", "draw_bias_rate"]

CARD_FEATURE_COLUMNS = ["id", "avg_finish_pos_last3", "best_finish_pos_last3", "avg_lbw_last3",
                        "trend_finish_pos_last3", "horse_prev_runs", "horse_top3_rate_5", "horse_days_since",
                        "jockey_top3_rate_200", "trainer_top3_rate_200", "draw_bias_rate", "h2h_avg_vs_field"]


def typed_period(spark: SparkSession, root: str, start: str | None = feat.START,
                 end: str | None = feat.END) -> DataFrame:
    """Typed results of ``[start, end]`` written once to the shared checkpoint
    folder: every feature of the table reads this narrow layer instead of
    parsing the stored text again."""
    return materialize(feat.in_period(feat.typed_history(_results(spark, root)), start, end), "typed-history")


def top3_training_table(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """All training-period features (numeric, label and raw categories), with
    the head-to-head history read from, or saved to, the pair-history cache."""
    hist = typed_period(spark, root)
    pairs = h2h.cached_pair_history(hist, cache or f"{cache_root(spark)}/pair-history", feat.END, feat.H2H_YEARS)
    return feat.form_features(hist, None, pairs=pairs)


def top3_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The top-3 model's features and label for every past runner in the training period."""
    return top3_training_table(spark, root).select(*TOP3_FEATURE_COLUMNS)


def card_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The same form features for each upcoming card entrant."""
    cards = latest_cards(spark, root)
    targets = materialize(feat.card_targets(cards), "card-targets")
    fe = feat.form_features(typed_period(spark, root, end=None), targets)
    return targets.select("id").join(fe, "id", "left").fillna(feat.DEFAULTS).select(*CARD_FEATURE_COLUMNS)


def card_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per model feature, how far the upcoming cards lie from the training rows."""
    targets = materialize(feat.card_targets(latest_cards(spark, root)), "card-targets")
    cards = feat.form_features(typed_period(spark, root, end=None), targets)
    return drift.value_drift(top3_training_table(spark, root), cards, feat.model_features("keep"))


def card_history_match(spark: SparkSession, root: str) -> DataFrame:
    """Which card horses have stored history under their normalised name."""
    return reports.card_history_match(latest_cards(spark, root), _results(spark, root))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Category levels the top-3 encoder stores."""
    rows = feat.in_period(feat.typed_history(_results(spark, root))).where(F.col("horse_key").isNotNull())
    raw = rows.select(*[F.coalesce(F.col(c), F.lit("UNK")).alias(f"{c}_raw") for c in feat.CATEGORIES])
    return feat.category_vocabulary(raw)


def win_place_training_rows(spark: SparkSession, root: str, n: int = 400) -> DataFrame:
    """Recent-meeting runners with win/place history features, labels and the
    last run's placing and odds known (debuts excluded)."""
    results = _results(spark, root)
    calendar = read_calendar(spark, table_path(root, "racedates"))
    # Earlier runs count only if they lie in the recent meetings too, as on scoring.
    recent = cal.recent_meetings(results, calendar, n)
    feats = history.prior_run_summary(history.history_rows(recent))
    rows = recent.select("id", "pla").join(feats.hint("merge"), "id") \
        .where(F.col("last_place").isNotNull() & F.col("last_odds").isNotNull())
    place = text.integer_value("pla")
    return rows.withColumn("placed", F.when(place.between(1, 3), 1).otherwise(0)) \
        .withColumn("won", F.when(place == 1, 1).otherwise(0))


def base_rates(spark: SparkSession, root: str) -> DataFrame:
    """Means of placing and winning over the win/place training rows."""
    rows = win_place_training_rows(spark, root)
    return rows.agg(F.avg("placed").alias("placed_rate"), F.avg("won").alias("won_rate"),
                    F.count(F.lit(1)).alias("rows"))


def monthly_folds(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward backtest folds over race months of the training period."""
    return evaluation.monthly_folds(evaluation.in_period(_results(spark, root)))


def odds_baseline_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Market baseline (three shortest prices) scored on each backtest fold."""
    return evaluation.odds_baseline_backtest(evaluation.in_period(_results(spark, root)))


def odds_baseline_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean precision, recall and F1 of the market baseline over folds."""
    return evaluation.cv_summary(odds_baseline_backtest(spark, root))


# Reference SQL (DuckDB) for the tests: brute-force self-joins and as-of joins
# over the stored tables, written independently of the Spark plans above.

_TYPED = D.typed_results()
_RACE_OK = "race_date IS NOT NULL AND course IS NOT NULL AND race_no IS NOT NULL"

PACE_PROFILE_SQL = f"""
WITH t AS ({_TYPED}),
h AS (SELECT * FROM t WHERE horse_key IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT a.id, b.rp_early, b.rp_mid, b.rp_late,
             row_number() OVER (PARTITION BY a.id ORDER BY b.event_time DESC, b.id DESC) AS k
      FROM h a JOIN h b ON a.horse_key = b.horse_key AND b.event_time < a.event_time),
q AS (SELECT id, avg(rp_early) AS e, avg(rp_mid) AS m, avg(rp_late) AS l FROM p WHERE k <= 5 GROUP BY id)
SELECT h.id, coalesce(q.e, 0.0) AS rp_early_mean5, coalesce(q.m, 0.0) AS rp_mid_mean5,
       coalesce(q.l, 0.0) AS rp_late_mean5, 0.0 - coalesce(q.e, 0.0) AS pace_front_tendency
FROM h LEFT JOIN q USING (id)
"""

DRAW_BIAS_SQL = f"""
WITH t AS ({_TYPED}),
h AS (SELECT id, course, coalesce(distance, -1) AS dist, track, coalesce(going, 'UNK') AS gng,
             coalesce(draw_num, -1.0) AS drw, event_time, top3
      FROM t WHERE race_date BETWEEN DATE '2024-08-01' AND DATE '2026-08-01'),
p AS (SELECT a.id, b.top3, row_number() OVER (PARTITION BY a.id ORDER BY b.event_time DESC, b.id DESC) AS k
      FROM h a JOIN h b ON a.course IS NOT DISTINCT FROM b.course AND a.dist = b.dist
        AND a.track IS NOT DISTINCT FROM b.track AND a.gng = b.gng AND a.drw = b.drw AND b.event_time < a.event_time),
q AS (SELECT id, avg(top3) AS r FROM p WHERE k <= 200 GROUP BY id)
SELECT h.id, coalesce(q.r, 0.0) AS draw_bias_rate FROM h LEFT JOIN q USING (id)
"""

_PAIRS = f"""
r AS (SELECT race_date, course, race_no, event_time, horse_key, pla_num FROM t
      WHERE pla_num IS NOT NULL AND horse_key IS NOT NULL AND {_RACE_OK}),
pr AS (SELECT a.race_date, a.course, a.race_no, a.event_time, a.horse_key AS horse_i, b.horse_key AS horse_j,
              CASE WHEN a.pla_num < b.pla_num THEN 1 ELSE 0 END AS win_ij
       FROM r a JOIN r b ON a.race_date = b.race_date AND a.course = b.course AND a.race_no = b.race_no
        AND a.horse_key <> b.horse_key)"""

RACE_PAIRS_SQL = f"""
WITH t AS ({_TYPED}), {_PAIRS}
SELECT race_date, course, race_no, horse_i, horse_j, win_ij FROM pr
"""

_PAIR_HISTORY = """
ph AS (SELECT horse_i, horse_j, event_time,
              avg(win_ij) OVER (PARTITION BY horse_i, horse_j ORDER BY event_time
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h2h_rate
       FROM pr WHERE race_date >= DATE '2024-08-01')"""

PAIR_HISTORY_SQL = f"""
WITH t AS ({_TYPED}), {_PAIRS}, {_PAIR_HISTORY}
SELECT horse_i, horse_j, event_time, h2h_rate FROM ph
"""

H2H_VS_FIELD_SQL = f"""
WITH t AS ({_TYPED}), {_PAIRS}, {_PAIR_HISTORY},
runners AS (SELECT id, race_date, course, race_no, event_time, horse_key FROM t
            WHERE horse_key IS NOT NULL AND {_RACE_OK}),
opp AS (SELECT DISTINCT race_date, course, race_no, horse_key FROM runners),
q AS (SELECT r.id, r.horse_key AS horse_i, o.horse_key AS horse_j, r.event_time
      FROM runners r JOIN opp o USING (race_date, course, race_no) WHERE r.horse_key <> o.horse_key),
s AS (SELECT DISTINCT horse_i, horse_j, event_time, h2h_rate FROM ph),
m AS (SELECT q.id, avg(s.h2h_rate) AS a FROM q ASOF JOIN s
        ON q.horse_i = s.horse_i AND q.horse_j = s.horse_j AND q.event_time > s.event_time GROUP BY q.id)
SELECT runners.id, coalesce(m.a, 0.5) AS h2h_avg_vs_field FROM runners LEFT JOIN m USING (id)
"""

CARD_HISTORY_MATCH_SQL = f"""
WITH c AS ({LATEST_CARDS_CTE}),
ck AS (SELECT id, {D.horse_key('horse')} AS k, race_date FROM c),
h AS (SELECT {D.horse_key('horse')} AS k, race_date, {HORSE_CODE_SQL} AS code FROM race_results),
runs AS (SELECT ck.id, count(*) AS n, max(h.race_date) AS last FROM ck JOIN h ON h.k = ck.k AND h.race_date < ck.race_date
         GROUP BY ck.id),
codes AS (SELECT k, count(DISTINCT code) AS codes FROM h WHERE k IS NOT NULL GROUP BY k)
SELECT ck.id, coalesce(runs.n, 0) AS past_runs, runs.last AS last_run_date, coalesce(codes.codes, 0) AS codes
FROM ck LEFT JOIN runs USING (id) LEFT JOIN codes ON codes.k = ck.k
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH t AS (SELECT * FROM race_results
           WHERE race_date BETWEEN DATE '2021-09-01' AND DATE '2026-08-01' AND {D.horse_key('horse')} IS NOT NULL),
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, coalesce({c}, 'UNK') AS level FROM t"
                          for c in ["course", "track", "race_class", "surface", "going"])}),
g AS (SELECT column_name, level, count(*) AS rows FROM u GROUP BY column_name, level)
SELECT column_name, level, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY CAST(level AS BLOB)) AS INTEGER) AS position,
       CASE WHEN row_number() OVER (PARTITION BY column_name ORDER BY CAST(level AS BLOB)) = 1 THEN 1 ELSE 0 END
         AS dropped
FROM g
"""

WIN_PLACE_ROWS_SQL = f"""
WITH recent_results AS (SELECT * FROM race_results WHERE id IN (SELECT id FROM ({RECENT_MEETINGS_SQL}) rm))
SELECT r.id, {D.integer_value('r.pla')} AS pl
FROM ({PRIOR_RUN_SUMMARY_SQL.replace("race_results", "recent_results")}) prs JOIN recent_results r USING (id)
WHERE prs.last_place IS NOT NULL AND prs.last_odds IS NOT NULL
"""

BASE_RATES_SQL = f"""
SELECT avg(CASE WHEN pl BETWEEN 1 AND 3 THEN 1.0 ELSE 0.0 END) AS placed_rate,
       avg(CASE WHEN pl = 1 THEN 1.0 ELSE 0.0 END) AS won_rate, count(*) AS rows
FROM ({WIN_PLACE_ROWS_SQL}) x
"""

ODDS_BASELINE_BACKTEST_SQL = f"""
WITH f AS ({MONTHLY_FOLDS_SQL}),
r AS (SELECT id, race_date, course, race_no, horse_no, {D.plain_number('win_odds')} AS odds,
             CASE WHEN {D.plain_number('pla')} <= 3 THEN 1 ELSE 0 END AS top3
      FROM race_results WHERE race_date BETWEEN DATE '2021-09-01' AND DATE '2026-08-01'),
pk AS (SELECT *, CASE WHEN odds IS NOT NULL AND row_number() OVER (PARTITION BY race_date, course, race_no
                   ORDER BY odds ASC NULLS LAST, horse_no ASC NULLS LAST) <= 3 THEN 1 ELSE 0 END AS pred FROM r),
m AS (SELECT fold, count(*) FILTER (WHERE pred = 1 AND top3 = 1) AS tp, count(*) FILTER (WHERE pred = 1 AND top3 <> 1)
             AS fp, count(*) FILTER (WHERE pred <> 1 AND top3 = 1) AS fn
      FROM f JOIN pk ON pk.race_date >= f.val_start AND pk.race_date < f.val_end GROUP BY fold),
pr AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM m)
SELECT fold, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""

ODDS_BASELINE_SUMMARY_SQL = f"""
SELECT avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1, count(*) AS folds
FROM ({ODDS_BASELINE_BACKTEST_SQL}) m
"""

# The training table: the stored results cut to the training period (the CTE
# shadows the stored view, so every feature query below sees only that period),
# each feature query run over it, and the parts joined by row id.
TOP3_FEATURE_TABLE_SQL = f"""
WITH race_results AS (SELECT * FROM main.race_results
                      WHERE race_date BETWEEN DATE '2021-09-01' AND DATE '2026-08-01'),
t AS ({_TYPED}),
rf AS ({RECENT_FORM_SQL}),
pace AS ({PACE_PROFILE_SQL}),
ent AS ({ENTITY_FORM_SQL}),
db AS ({DRAW_BIAS_SQL}),
hh AS ({H2H_VS_FIELD_SQL})
SELECT t.id, t.top3, t.act_wt_num AS act_wt, t.declared_wt_num AS declared_wt,
       coalesce(t.draw_num, -1.0) AS draw_no, t.win_odds_num AS win_odds,
       CAST(coalesce(t.distance, -1) AS INTEGER) AS distance, CAST(coalesce(t.race_no, 0) AS INTEGER) AS race_no_int,
       coalesce(rf.avg_finish_pos_last3, 99.0) AS avg_finish_pos_last3,
       coalesce(rf.best_finish_pos_last3, 99.0) AS best_finish_pos_last3,
       coalesce(rf.avg_lbw_last3, 9.9) AS avg_lbw_last3,
       coalesce(rf.trend_finish_pos_last3, 0.0) AS trend_finish_pos_last3,
       coalesce(hh.h2h_avg_vs_field, 0.5) AS h2h_avg_vs_field,
       coalesce(pace.pace_front_tendency, 0.0) AS pace_front_tendency,
       coalesce(ent.horse_top3_rate_5, 0.0) AS horse_top3_rate_5,
       coalesce(ent.jockey_top3_rate_200, 0.0) AS jockey_top3_rate_200,
       coalesce(ent.trainer_top3_rate_200, 0.0) AS trainer_top3_rate_200,
       coalesce(db.draw_bias_rate, 0.0) AS draw_bias_rate
FROM t LEFT JOIN rf USING (id) LEFT JOIN pace USING (id) LEFT JOIN ent USING (id) LEFT JOIN db USING (id)
     LEFT JOIN hh USING (id)
WHERE t.horse_key IS NOT NULL
"""

# Card entrants as targets that are not history: each card row looks up the
# stored runs strictly before its own event time (history from the training
# start), its draw group in the results' vocabulary, and the head-to-head rates
# against the other card horses in its race.
_CARD_TRACK = (rf"CASE WHEN upper(regexp_replace(coalesce(surface, ''), '\s', '', 'g')) IN ('ALLWEATHER', 'AWT') "
               rf"THEN 'ALL WEATHER TRACK' ELSE nullif({D.strip_ws(r"regexp_replace(upper(track), '[\s\p{Z}]*COURSE[\s\p{Z}]*$', '')")}, '') END")


def _card_rate_sql(name: str, key: str, n: int) -> str:
    return f"""
{name} AS (SELECT id, count(*) AS runs, avg(top3) FILTER (WHERE k <= {n}) AS rate, max(bt) AS last_t FROM (
    SELECT ck.id, b.top3, b.event_time AS bt,
           row_number() OVER (PARTITION BY ck.id ORDER BY b.event_time DESC, b.id DESC) AS k
    FROM ck JOIN h b ON b.{key} = ck.{key} AND b.event_time < ck.event_time) x GROUP BY id)"""


CARD_FEATURE_TABLE_SQL = f"""
WITH race_results AS (SELECT * FROM main.race_results WHERE race_date >= DATE '2021-09-01'),
h AS ({_TYPED}),
c AS ({LATEST_CARDS_CTE}),
ck AS (SELECT id, race_date, course, race_no, {D.horse_key('horse')} AS horse_key, jockey, trainer,
              {D.event_time()} AS event_time, coalesce(distance, -1) AS dist, {_CARD_TRACK} AS trk,
              coalesce(going, 'UNK') AS gng, coalesce(CAST(draw_no AS DOUBLE), -1.0) AS drw FROM c),
rf AS (SELECT id, avg(pla_num) AS m, min(pla_num) AS b, avg(lbw_num) AS l, count(pla_num) AS cnt,
              max(CASE WHEN k = 1 THEN pla_num END) AS newest, max(CASE WHEN k = 3 THEN pla_num END) AS oldest
       FROM (SELECT ck.id, b.pla_num, b.lbw_num,
                    row_number() OVER (PARTITION BY ck.id ORDER BY b.event_time DESC, b.id DESC) AS k
             FROM ck JOIN h b ON b.horse_key = ck.horse_key AND b.event_time < ck.event_time) x
       WHERE k <= 3 GROUP BY id),
{_card_rate_sql("hs", "horse_key", 5)},
{_card_rate_sql("js", "jockey", 200)},
{_card_rate_sql("ts", "trainer", 200)},
dh AS (SELECT id, course, coalesce(distance, -1) AS dist, track AS trk, coalesce(going, 'UNK') AS gng,
              coalesce(draw_num, -1.0) AS drw, event_time, top3
       FROM h WHERE race_date BETWEEN DATE '2024-08-01' AND DATE '2026-08-01'),
db AS (SELECT id, avg(top3) AS r FROM (
         SELECT ck.id, b.top3, row_number() OVER (PARTITION BY ck.id ORDER BY b.event_time DESC, b.id DESC) AS k
         FROM ck JOIN dh b ON b.course IS NOT DISTINCT FROM ck.course AND b.dist = ck.dist
           AND b.trk IS NOT DISTINCT FROM ck.trk AND b.gng = ck.gng AND b.drw = ck.drw
           AND b.event_time < ck.event_time) x WHERE k <= 200 GROUP BY id),
t AS (SELECT * FROM h),
{_PAIRS}, {_PAIR_HISTORY},
runners AS (SELECT id, race_date, course, race_no, event_time, horse_key FROM ck
            WHERE horse_key IS NOT NULL AND {_RACE_OK}),
opp AS (SELECT DISTINCT race_date, course, race_no, horse_key FROM runners),
q AS (SELECT r.id, r.horse_key AS horse_i, o.horse_key AS horse_j, r.event_time
      FROM runners r JOIN opp o USING (race_date, course, race_no) WHERE r.horse_key <> o.horse_key),
s AS (SELECT DISTINCT horse_i, horse_j, event_time, h2h_rate FROM ph),
hh AS (SELECT q.id, avg(s.h2h_rate) AS a FROM q ASOF JOIN s
         ON q.horse_i = s.horse_i AND q.horse_j = s.horse_j AND q.event_time > s.event_time GROUP BY q.id)
SELECT ck.id,
       coalesce(rf.m, 99.0) AS avg_finish_pos_last3, coalesce(rf.b, 99.0) AS best_finish_pos_last3,
       coalesce(rf.l, 9.9) AS avg_lbw_last3,
       CASE WHEN rf.cnt = 3 THEN (rf.oldest - rf.newest) / 2.0 ELSE 0.0 END AS trend_finish_pos_last3,
       CAST(coalesce(hs.runs, 0) AS INTEGER) AS horse_prev_runs, coalesce(hs.rate, 0.0) AS horse_top3_rate_5,
       CASE WHEN hs.last_t IS NULL THEN 9999.0
            ELSE least(greatest(epoch_us(ck.event_time - hs.last_t) / 86400000000.0, 0.0), 9999.0) END
         AS horse_days_since,
       coalesce(js.rate, 0.0) AS jockey_top3_rate_200, coalesce(ts.rate, 0.0) AS trainer_top3_rate_200,
       coalesce(db.r, 0.0) AS draw_bias_rate, coalesce(hh.a, 0.5) AS h2h_avg_vs_field
FROM ck LEFT JOIN rf USING (id) LEFT JOIN hs USING (id) LEFT JOIN js USING (id) LEFT JOIN ts USING (id)
     LEFT JOIN db USING (id) LEFT JOIN hh USING (id)
"""
