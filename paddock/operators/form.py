"""Point-in-time form features of the top-3 model.

Every feature describes a runner as it stood before its race: only history rows
with an earlier event time count, so rows of the same race never see each other
and a training row never sees its own result. The same functions score upcoming
cards: pass the cards as ``targets`` and they get the state a past runner at the
card's event time would have had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import duck as _duck
from paddock.functions import text
from paddock.operators.sequence import _field, array_mean, lookback_rows, lookback_sums, position_rows

DEBUT_DAYS = 9999.0


def type_results(results: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned view of stored results, one row per stored row (copies kept).
    ``extra`` stored columns are carried along unchanged."""
    return results.select(
        "id", "race_date", "course", "race_no",
        text.horse_key("horse").alias("horse_key"),
        "jockey", "trainer",
        text.pla_num("pla").alias("pla_num"),
        text.flag(text.pla_num("pla") <= 3).alias("top3"),
        text.flag(text.pla_num("pla").between(1, 3)).alias("placed"),
        text.flag(text.pla_num("pla") == 1).alias("won"),
        text.plain_number("act_wt").alias("act_wt_num"),
        text.plain_number("declared_wt").alias("declared_wt_num"),
        text.plain_number("draw_no").alias("draw_num"),
        text.plain_number("win_odds").alias("win_odds_num"),
        text.lbw_num("lbw").alias("lbw_num"),
        text.running_call("running_position", 0).alias("rp_early"),
        text.running_call("running_position", 1).alias("rp_mid"),
        text.running_call("running_position", 2).alias("rp_late"),
        text.event_time("race_date", "race_no").alias("event_time"),
        *extra,
    )


def _events(history: DataFrame, targets: DataFrame | None, key: Column, cols: list[str]) -> DataFrame:
    """History rows (counted) and target rows (not counted) with a common layout.

    With targets, history is first cut to the keys the targets carry (a left
    semi-join): a key's state depends only on its own rows, so scoring a few
    cards touches only their horses', riders' and draws' histories."""
    h = history.select("id", key.alias("_key"), "event_time", *cols).withColumn("_src", F.lit(0)) \
        .withColumn("_counted", F.lit(1))
    if targets is None:
        return h
    t = targets.select("id", key.alias("_key"), "event_time",
                       *[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in cols]) \
        .withColumn("_src", F.lit(1)).withColumn("_counted", F.lit(0))
    h = h.join(t.select("_key").where(F.col("_key").isNotNull()).distinct(), "_key", "left_semi")
    return h.unionByName(t)


def _positioned(ev: DataFrame, sums: list[str] = ()) -> DataFrame:
    ev = ev.withColumn("_day", F.to_date("event_time"))
    return position_rows(ev, ["_key"], "event_time", ["_src", "id"], "_day", "_counted", sums)


def recent_form(history: DataFrame, targets: DataFrame | None = None, n: int = 3) -> DataFrame:
    """Placing mean, best placing and margin mean over the horse's previous ``n``
    runs, and the form trend (oldest minus newest placing, halved, when all three
    placings exist). Debutants get 99, 99, 9.9 and a trend of 0.

    ``history`` is typed results; ``targets`` rows need ``id``, ``horse_key`` and
    ``event_time``. Returns one row per target (per history row by default) with
    a non-NULL horse key and event time.
    """
    ev = _events(history, targets, F.col("horse_key"), ["pla_num", "lbw_num"])
    pos = _positioned(ev)
    out = lookback_rows(pos, ["_key"], n, ["pla_num", "lbw_num"], F.col("_src") == (0 if targets is None else 1))
    places = F.transform("_recent", lambda r: r["pla_num"])
    margins = F.transform("_recent", lambda r: r["lbw_num"])
    newest, oldest = F.get(places, 0), F.get(places, n - 1)
    full = (F.size(F.filter(places, lambda x: x.isNotNull())) == n) & (F.size(places) == n)
    return out.select(
        "id", F.col("_key").alias("horse_key"), "event_time",
        F.coalesce(array_mean(places), F.lit(99.0)).alias("avg_finish_pos_last3"),
        F.coalesce(F.array_min(places).cast("double"), F.lit(99.0)).alias("best_finish_pos_last3"),
        F.coalesce(array_mean(margins), F.lit(9.9)).alias("avg_lbw_last3"),
        F.when(F.coalesce(full, F.lit(False)), (oldest - newest) / 2.0).otherwise(F.lit(0.0))
        .alias("trend_finish_pos_last3"),
    )


def pace_profile(history: DataFrame, targets: DataFrame | None = None, n: int = 5) -> DataFrame:
    """Mean early, middle and third-call running positions over the horse's
    previous ``n`` runs (0 when none), and ``pace_front_tendency`` = -early mean."""
    cols = ["rp_early", "rp_mid", "rp_late"]
    ev = _events(history, targets, F.col("horse_key"), cols)
    pos = _positioned(ev)
    out = lookback_rows(pos, ["_key"], n, cols, F.col("_src") == (0 if targets is None else 1))
    means = {c: F.coalesce(array_mean(F.transform("_recent", _field(c))), F.lit(0.0)) for c in cols}
    return out.select(
        "id",
        means["rp_early"].alias("rp_early_mean5"),
        means["rp_mid"].alias("rp_mid_mean5"),
        means["rp_late"].alias("rp_late_mean5"),
        (F.lit(0.0) - means["rp_early"]).alias("pace_front_tendency"),
    )


def horse_form(history: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Every horse-keyed feature from one pass over the horse's history: the
    ``recent_form`` columns (latest 3 earlier runs), the ``pace_profile``
    columns (latest 5), and ``horse_prev_runs``, ``horse_top3_rate_5`` and
    ``horse_days_since`` as ``entity_form`` defines them. The latest 5 earlier
    runs hold everything the three need, so the horse's rows are positioned and
    gathered once. One row per target with a horse key and event time."""
    cols = ["pla_num", "lbw_num", "rp_early", "rp_mid", "rp_late", "top3"]
    ev = _events(history, targets, F.col("horse_key"), cols)
    pos = _positioned(ev)
    out = lookback_rows(pos, ["_key"], 5, cols, F.col("_src") == (0 if targets is None else 1))
    last3 = F.slice(F.coalesce(F.col("_recent"), F.array()), 1, 3)
    places = F.transform(last3, _field("pla_num"))
    full = (F.size(F.filter(places, lambda x: x.isNotNull())) == 3) & (F.size(places) == 3)
    pace = {c: F.coalesce(array_mean(F.transform("_recent", _field(c))), F.lit(0.0))
            for c in ["rp_early", "rp_mid", "rp_late"]}
    top3 = F.transform("_recent", _field("top3"))
    days = text.days_between("event_time", "_prev_time")
    return out.select(
        "id",
        F.coalesce(array_mean(places), F.lit(99.0)).alias("avg_finish_pos_last3"),
        F.coalesce(F.array_min(places).cast("double"), F.lit(99.0)).alias("best_finish_pos_last3"),
        F.coalesce(array_mean(F.transform(last3, _field("lbw_num"))), F.lit(9.9)).alias("avg_lbw_last3"),
        F.when(full, (F.get(places, 2) - F.get(places, 0)) / 2.0).otherwise(F.lit(0.0))
        .alias("trend_finish_pos_last3"),
        pace["rp_early"].alias("rp_early_mean5"), pace["rp_mid"].alias("rp_mid_mean5"),
        pace["rp_late"].alias("rp_late_mean5"), (F.lit(0.0) - pace["rp_early"]).alias("pace_front_tendency"),
        F.col("_before").cast("int").alias("horse_prev_runs"),
        F.coalesce(array_mean(top3), F.lit(0.0)).alias("horse_top3_rate_5"),
        F.when(F.col("_prev_time").isNull(), F.lit(DEBUT_DAYS))
        .otherwise(F.least(F.greatest(days, F.lit(0.0)), F.lit(DEBUT_DAYS))).alias("horse_days_since"),
    )


def lagged_rate(history: DataFrame, targets: DataFrame | None, key: Column, n: int, value: str = "top3") -> DataFrame:
    """For each target: ``prev_runs`` (earlier counted rows of its key), ``rate``
    (mean ``value`` over the latest ``n`` of them, 0 when none) and ``days_since``
    (fractional days since the latest earlier one, in [0, 9999], 9999 when none).
    Targets with a NULL key or time are not returned."""
    ev = _events(history, targets, key, [value])
    pos = _positioned(ev, [value])
    # Counted history rows stay in until the window sums are taken: they are the
    # rows the lookback subtracts, and targets themselves are never counted.
    win = lookback_sums(pos, ["_key"], n, [value]).where(F.col("_src") == (0 if targets is None else 1))
    days = text.days_between("event_time", "_prev_time")
    return win.select(
        "id",
        F.col("_before").cast("int").alias("prev_runs"),
        F.when(F.col("_win_n") > 0, F.col(f"_win_{value}") / F.col("_win_n")).otherwise(F.lit(0.0)).alias("rate"),
        F.when(F.col("_prev_time").isNull(), F.lit(DEBUT_DAYS))
        .otherwise(F.least(F.greatest(days, F.lit(0.0)), F.lit(DEBUT_DAYS))).alias("days_since"),
    )


ENTITY_WINDOWS = (("horse", "horse_key", 5), ("jockey", "jockey", 200), ("trainer", "trainer", 200))


def entity_form(history: DataFrame, targets: DataFrame | None = None,
                entities: tuple = ENTITY_WINDOWS) -> DataFrame:
    """Previous runs, recent top-3 rate and days since the last run for the
    runner's horse (last 5), jockey and trainer (last 200 each). A NULL entity
    gives 0, 0 and 9999. One row per target with a non-NULL event time."""
    base = (history if targets is None else targets).where(F.col("event_time").isNotNull()).select("id")
    out = base
    for prefix, column, n in entities:
        st = lagged_rate(history, targets, F.col(column), n)
        out = out.join(st.select(
            "id",
            F.col("prev_runs").alias(f"{prefix}_prev_runs"),
            F.col("rate").alias(f"{prefix}_top3_rate_{n}"),
            F.col("days_since").alias(f"{prefix}_days_since"),
        ).hint("merge"), "id", "left")
    fills = {}
    for prefix, _, n in entities:
        fills.update({f"{prefix}_prev_runs": 0, f"{prefix}_top3_rate_{n}": 0.0, f"{prefix}_days_since": DEBUT_DAYS})
    return out.fillna(fills)


DRAW_KEYS = ("course", "distance", "track", "going", "draw")


def draw_group(df: DataFrame, keys: tuple[str, ...] = DRAW_KEYS) -> Column:
    """Conditions a draw is judged in: by default course, distance, track, going
    and draw. Judging draws without the going is ``keys`` without 'going'."""
    parts = {
        "course": F.col("course"),
        "distance": F.coalesce(F.col("distance"), F.lit(-1)),
        "track": F.col("track"),
        "going": F.coalesce(F.col("going"), F.lit("UNK")),
        "draw": F.coalesce(F.col("draw_num"), F.lit(-1.0)),
    }
    return F.struct(*[parts[k].alias(k) for k in keys])


def draw_bias(history: DataFrame, targets: DataFrame | None = None, n: int = 200,
              keys: tuple[str, ...] = DRAW_KEYS) -> DataFrame:
    """Top-3 rate of the same draw in the same conditions over the previous ``n``
    such runs (0 when none). ``history`` needs the typed columns plus ``distance``,
    ``track`` and ``going``; NULL course or track form their own group."""
    st = lagged_rate(history, targets, draw_group(history, keys), n)
    return st.select("id", F.col("rate").alias("draw_bias_rate"))


# Reference SQL (DuckDB) for the tests: brute-force self-joins over the typed layer.


RECENT_FORM_SQL = f"""
WITH t AS ({_duck.typed_results()}),
h AS (SELECT * FROM t WHERE horse_key IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT a.id, b.pla_num, b.lbw_num,
             row_number() OVER (PARTITION BY a.id ORDER BY b.event_time DESC, b.id DESC) AS k
      FROM h a JOIN h b ON a.horse_key = b.horse_key AND b.event_time < a.event_time),
q AS (SELECT id, avg(pla_num) AS m, min(pla_num) AS b, avg(lbw_num) AS l, count(pla_num) AS c,
             max(CASE WHEN k = 1 THEN pla_num END) AS newest, max(CASE WHEN k = 3 THEN pla_num END) AS oldest
      FROM p WHERE k <= 3 GROUP BY id)
SELECT h.id, h.horse_key, h.event_time,
       coalesce(q.m, 99.0) AS avg_finish_pos_last3,
       coalesce(q.b, 99.0) AS best_finish_pos_last3,
       coalesce(q.l, 9.9) AS avg_lbw_last3,
       CASE WHEN q.c = 3 THEN (q.oldest - q.newest) / 2.0 ELSE 0.0 END AS trend_finish_pos_last3
FROM h LEFT JOIN q USING (id)
"""


def _entity_sql(prefix: str, column: str, n: int) -> str:
    return f"""
{prefix}_e AS (SELECT id, {column} AS ent, event_time, top3 FROM t WHERE event_time IS NOT NULL),
{prefix}_p AS (SELECT a.id, b.top3, b.event_time AS bt,
                row_number() OVER (PARTITION BY a.id ORDER BY b.event_time DESC, b.id DESC) AS k
          FROM {prefix}_e a JOIN {prefix}_e b ON a.ent = b.ent AND b.event_time < a.event_time),
{prefix}_q AS (SELECT id, count(*) AS runs, avg(top3) FILTER (WHERE k <= {n}) AS rate, max(bt) AS last_t
          FROM {prefix}_p GROUP BY id)"""


def _entity_cols(prefix: str, n: int) -> str:
    return f"""coalesce({prefix}_q.runs, 0)::INTEGER AS {prefix}_prev_runs,
       coalesce({prefix}_q.rate, 0.0) AS {prefix}_top3_rate_{n},
       CASE WHEN {prefix}_q.last_t IS NULL THEN 9999.0 ELSE least(greatest(
         epoch_us(base.event_time - {prefix}_q.last_t) / 86400000000.0, 0.0), 9999.0) END AS {prefix}_days_since"""


ENTITY_FORM_SQL = f"""
WITH t AS ({_duck.typed_results()}),
base AS (SELECT id, event_time FROM t WHERE event_time IS NOT NULL),
{",".join(_entity_sql(p, c, n) for p, c, n in ENTITY_WINDOWS)}
SELECT base.id,
       {",".join(_entity_cols(p, n) for p, _, n in ENTITY_WINDOWS)}
FROM base
{" ".join(f"LEFT JOIN {p}_q ON base.id = {p}_q.id" for p, _, _ in ENTITY_WINDOWS)}
"""
