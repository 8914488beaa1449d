"""Jobs over stored pages and cards: extraction, ingestion, market probabilities
and the published prediction table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import duck as D
from paddock.functions import text
from paddock.operators import calendar as cal
from paddock.operators import cards as cards_op
from paddock.operators import extract, probabilities, validate
from paddock.operators.cards import LATEST_CARDS_CTE
from paddock.plans.features import WIN_PLACE_ROWS_SQL, latest_cards, win_place_training_rows
from paddock.session import materialize, work_path
from paddock.sources import store
from paddock.sources.pages import parse_pages
from paddock.sources.schemas import RESULT_TEXT_LIMITS
from paddock.sources.tables import read_calendar, read_table, table_path

RACE = ["race_date", "course", "race_no"]


def _parsed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return parse_pages(read_table(spark, root, name))


def extract_result_rows(spark: SparkSession, root: str) -> DataFrame:
    """Runner rows of every stored result page, by cell position."""
    return extract.extract_result_rows(_parsed(spark, root, "result_pages"))


def extract_result_headers(spark: SparkSession, root: str) -> DataFrame:
    """Race info, class and distance of every stored result page."""
    return extract.extract_result_headers(_parsed(spark, root, "result_pages"))


def extract_result_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Surface, track and going of every stored result page."""
    return extract.extract_result_conditions(_parsed(spark, root, "result_pages"))


def extract_card_rows(spark: SparkSession, root: str) -> DataFrame:
    """Entrant rows of every stored card page."""
    return extract.extract_card_rows(_parsed(spark, root, "card_pages")).drop("_row_pos")


def extract_card_headers(spark: SparkSession, root: str) -> DataFrame:
    """Race line and conditions of every stored card page."""
    return extract.extract_card_headers(_parsed(spark, root, "card_pages"))


def apply_weight_claims(spark: SparkSession, root: str) -> DataFrame:
    """Card entrants with apprentice claims cut from the name and taken off the weight."""
    rows = extract.extract_card_rows(_parsed(spark, root, "card_pages"))
    return extract.apply_weight_claims(rows).select(*RACE, "horse_no", "jockey", "act_wt")


def parsed_result_pages(pages: DataFrame) -> DataFrame:
    """Parsed pages that have a result table, so an empty page never stands for its race."""
    parsed = parse_pages(pages)
    return parsed.where(extract.result_table(F.col("tables")).isNotNull())


#: Where a page came in among those of its table: the file's time and name, then its row.
ARRIVAL = "format_string('%020d %s %020d', unix_micros(_metadata.file_modification_time), _metadata.file_path, " \
          "_metadata.row_index) AS _arrived"


def card_updates(card_pages: DataFrame) -> DataFrame:
    """Card rows from pages, one per card key, with headers and claims applied.

    Of several pages of a race, the last one in order of ``_arrived`` counts (see
    ``ARRIVAL``), or any one where the pages lack that column. Pages without
    entrants never stand for their race."""
    if "_arrived" not in card_pages.columns:
        card_pages = card_pages.withColumn("_arrived", F.xxhash64("url", "html"))
    parsed = parse_pages(card_pages).where(extract.lists_entrants())
    latest = parsed.groupBy(*RACE).agg(F.max_by(F.struct("texts", "tables"), "_arrived").alias("_p"))
    latest = latest.select(*RACE, "_p.*")
    headed = extract.extract_card_headers(latest, carry=("tables",))
    rows = extract.apply_weight_claims(extract.extract_card_rows(headed, carry=tuple(extract.CARD_HEADERS)))
    values = [c for c in rows.columns if c not in (*RACE, "horse_no")]
    return rows.groupBy(*RACE, "horse_no").agg(F.max_by(F.struct(*values), "_row_pos").alias("_r")) \
        .select(*RACE, "horse_no", "_r.*").drop("_row_pos")


def ingest_card_pages(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Refresh stored cards from card pages and write the result as a new snapshot.

    Current cards are ``future_races``; the snapshot goes to a new version under
    ``store_dir`` (a new work folder by default), never over what was read."""
    current = read_table(spark, root, "future_races")
    updates = materialize(card_updates(read_table(spark, root, "card_pages").selectExpr("*", ARRIVAL)), "card-updates")
    target = store_dir or work_path(spark, "cards")
    return store.write_snapshot(spark, cards_op.upsert_cards(current, updates), target)


def ingest_rows(pages: DataFrame, results: DataFrame, calendar: DataFrame, meetings: DataFrame | None) -> DataFrame:
    """Rows to append from result pages: pages of the given meetings (all when
    None), for races not stored yet, one page per race, with headers, conditions,
    the calendar id and ``reason`` (NULL when the row may be stored)."""
    if meetings is not None:
        days = meetings.select(F.col("RaceDate").alias("race_date")).distinct()
        pages = pages.join(days, "race_date", "left_semi")
    stored = results.select(*RACE).where(F.col("race_date").isNotNull()).distinct()
    pages = pages.join(stored, RACE, "left_anti")
    parsed = parsed_result_pages(pages.withColumn("_pick", F.xxhash64("url", "html")))
    one = parsed.groupBy(*RACE).agg(F.min_by(F.struct("url", "texts", "tables"), "_pick").alias("_p"))
    parsed = extract.with_result_headers(one.select(*RACE, "_p.*"))
    rows = extract.extract_result_rows(parsed, carry=tuple(extract.RESULT_HEADERS))
    return result_store_rows(rows, calendar)


def result_store_rows(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Extracted rows with headers in the store's layout: the calendar id of the
    race date and ``reason``, the first store rule the row breaks (NULL when it
    may be stored)."""
    ids = calendar.select(F.col("RaceDate").alias("race_date"), F.col("id").alias("raceDateId"))
    out = rows.join(ids, "race_date", "left")
    limits = [(c, n) for c, n in RESULT_TEXT_LIMITS if c not in ("race_class", "surface", "track", "going")]
    reason = F.lit(None).cast("string")
    for c, n in reversed(limits):
        reason = F.when(F.length(c) > n, F.lit(f"too_long:{c}")).otherwise(reason)
    return out.withColumn("reason", reason)


INGEST_COLUMNS = ["race_date", "course", "race_no", "race_info", "pla", "horse_no", "horse", "jockey", "trainer",
                  "act_wt", "declared_wt", "draw_no", "lbw", "running_position", "finish_time", "win_odds", "url",
                  "raceDateId", "race_class", "distance", "surface", "track", "going"]


def ingest_result_pages(spark: SparkSession, root: str, offset: int = 1, size: int = 20,
                        store_dir: str | None = None) -> DataFrame:
    """Load pending result pages: extract rows of races not stored yet, append
    them with new ids under ``store_dir`` and keep rejected rows apart with a reason.
    Races that earlier runs loaded into ``store_dir`` are skipped too. Returns the
    rows that this run loaded."""
    results = read_table(spark, root, "race_results")
    calendar = read_calendar(spark, table_path(root, "racedates"))
    meetings = cal.pending_meetings(calendar, results, offset, size)
    target = store_dir or work_path(spark, "results")
    earlier = store.loaded_results(spark, target)
    stored = results.select(*RACE) if earlier is None else results.select(*RACE).unionByName(earlier.select(*RACE))
    rows = ingest_rows(read_table(spark, root, "result_pages"), stored, calendar, meetings)
    loaded = store.append_results(spark, rows, target)
    return loaded.select(*INGEST_COLUMNS)


def expected_races(spark: SparkSession, root: str, limits: dict[str, int] | None = None,
                   offset: int = 1, size: int = 20) -> DataFrame:
    """Races to fetch for pending meetings: race 1 up to the course's limit for
    each course whose race-1 page that day has a result table. Only pages of the
    pending meetings are parsed."""
    results = read_table(spark, root, "race_results")
    calendar = read_calendar(spark, table_path(root, "racedates"))
    pages = read_table(spark, root, "result_pages")
    meetings = cal.pending_meetings(calendar, results, offset, size)
    known = {"ST": 11, "HV": 9, **(limits or {})}
    lim = pages.groupBy("course").agg(F.max("race_no").alias("_seen"))
    mapping = F.create_map(*[x for k, v in known.items() for x in (F.lit(k), F.lit(v))])
    lim = lim.select("course", F.coalesce(mapping[F.col("course")], F.col("_seen")).alias("limit"))
    days = meetings.select(F.col("RaceDate").alias("race_date"))
    first = pages.where(F.col("race_no") == 1).select("race_date", "course", "html").join(days, "race_date", "left_semi")
    ok = parsed_result_pages(first).select("race_date", "course").distinct().join(lim, "course")
    return ok.select("race_date", "course", F.explode(F.sequence(F.lit(1), F.col("limit"))).alias("race_no"))


def odds_implied_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each card entrant's odds-implied share of its race."""
    return probabilities.odds_implied_shares(latest_cards(spark, root))


def rank_in_race(spark: SparkSession, root: str, csv_dir: str | None = None) -> DataFrame:
    """Card entrants ranked by odds-implied share, as an ordered report exported to CSV."""
    ranked = probabilities.rank_in_race(probabilities.odds_implied_shares(latest_cards(spark, root)))
    report = probabilities.ranked_report(ranked.select(
        "id", *RACE, "horse_no", "proba_top3", "rank_in_race", "pred_top3"))
    store.export_csv(report, csv_dir or work_path(spark, "rank-report"))
    return report


def latest_card_rows(spark: SparkSession, root: str) -> DataFrame:
    """The latest scrape of each stored card key."""
    return latest_cards(spark, root).select("id", *RACE, "horse_no", "horse", "jockey", "trainer", "draw_no", "act_wt",
                                            "win_odds", "place_odds")


def podium_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Exact podium chances from market odds for every card entrant."""
    return probabilities.podium_probabilities(probabilities.odds_weights(latest_cards(spark, root)))


def _card_runs(cards: DataFrame, results: DataFrame) -> DataFrame:
    """How often each card horse ran on earlier dates, under its win/place name."""
    name = text.winplace_name("horse").alias("name_wp")
    # A row per horse and day, so a name that many rows share stays small.
    days = results.where(F.col("race_date").isNotNull()).groupBy(name, F.col("race_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    earlier = (F.col("day") < F.col("race_date")) & (F.col("name_wp") == F.col("card_name"))
    return cards.select("id", text.winplace_name("horse").alias("card_name"), "race_date").join(days, earlier, "left") \
        .groupBy("id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("runs"))


def shrink_to_base_rate(spark: SparkSession, root: str) -> DataFrame:
    """Market stand-in probabilities shrunk toward base rates by experience."""
    cards = latest_cards(spark, root)
    rates = base_rates_row(spark, root)
    runs = _card_runs(cards, read_table(spark, root, "race_results"))
    ent = cards.select("id", F.when(F.col("win_odds") > 0, 1.0 / F.col("win_odds")).alias("p_win"),
                       F.when(F.col("place_odds") > 0, F.least(F.lit(1.0), 1.0 / F.col("place_odds")))
                       .alias("p_place")).join(runs, "id", "left")
    out = probabilities.shrink_to_base_rate(ent, rates["won_rate"], rates["placed_rate"])
    return out.select("id", F.col("runs").cast("int"), "win_probability", "place_probability")


def base_rates_row(spark: SparkSession, root: str) -> dict:
    """The two base rates as literal columns, from one aggregation over the
    training rows (only the two means reach the driver); NULL without rows."""
    rates = win_place_training_rows(spark, root).agg(F.avg("won").alias("won_rate"),
                                                    F.avg("placed").alias("placed_rate")).first()
    return {k: F.lit(rates[k]).cast("double") for k in ("won_rate", "placed_rate")}


def sanitize_prediction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Published predictions made safe to write."""
    rows = read_table(spark, root, "prior_predictions")
    return validate.sanitize(rows).select("id", "proba_top3", "win_odds", "place_odds", "horse", "jockey", "trainer")


def market_prediction_updates(cards: DataFrame) -> DataFrame:
    """Stand-in top-3 predictions from the market: each entrant's share of its
    race's summed 1/odds (0 without positive odds, NULL for a race with no weight),
    ranked within the race."""
    w = F.when(F.col("win_odds") > 0, 1.0 / F.col("win_odds")).otherwise(0.0)
    race = Window.partitionBy(*RACE)
    scored = cards.withColumn("_w", w).withColumn("proba_top3", F.try_divide(F.col("_w"), F.nullif(
        F.sum("_w").over(race), F.lit(0.0))))
    return probabilities.rank_in_race(scored).drop("_w")


def published_predictions(spark: SparkSession, root: str, store_dir: str) -> DataFrame | None:
    """The latest published version under ``store_dir``, else the stored table, else None."""
    latest = store.read_latest(spark, store_dir)
    if latest is not None:
        return latest
    fs, p = store._fs(spark, table_path(root, "prior_predictions"))
    return read_table(spark, root, "prior_predictions") if fs.exists(p) else None


def upsert_prior_predictions(spark: SparkSession, root: str, run_time: dt.datetime | None = None,
                             store_dir: str | None = None) -> DataFrame:
    """Upsert stand-in market predictions into the published table by id and
    write the merged table as a new snapshot version. Touched rows are stamped
    ``run_time``, by default the current time."""
    target = store_dir or work_path(spark, "predictions")
    updates = market_prediction_updates(latest_cards(spark, root))
    current = published_predictions(spark, root, target)
    merged = store.upsert_by_id(current, predictions_layout(updates), run_time or dt.datetime.now(dt.timezone.utc))
    out = store.write_snapshot(spark, merged, target)
    return out.select("id", "proba_top3", "pred_top3", "rank_in_race", "updated_at")


def report_order() -> list[F.Column]:
    order = [F.asc_nulls_last(c) for c in ("race_date", "course_raw", "race_no", "rank_in_race")]
    return [*order, F.desc_nulls_last("proba_top3"), F.asc_nulls_last("id")]


def export_ranked_predictions(spark: SparkSession, root: str, csv_dir: str | None = None) -> DataFrame:
    """The published top-3 table as a CSV report in race and rank order, read back
    with ``line_no``, each row's place in the report. NaN becomes NULL."""
    path = csv_dir or work_path(spark, "ranked-report")
    rows = read_table(spark, root, "prior_predictions").drop("updated_at")
    rows = rows.select(*[F.nullif(F.col(c), F.lit(float("nan"))).alias(c) if t == "double" else F.col(c)
                         for c, t in rows.dtypes])
    store.export_csv(rows.orderBy(*report_order()), path)
    back = store.read_csv(spark, path, rows.schema)
    # Lines are counted within a day; the days before it add their rows.
    day = Window.partitionBy("race_date").orderBy(*report_order())
    days = back.groupBy(F.col("race_date").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.asc_nulls_last("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    lined = back.withColumn("_line", F.row_number().over(day)).join(days, F.col("race_date").eqNullSafe(F.col("_day")))
    return lined.select((F.col("_before") + F.col("_line")).alias("line_no"), *rows.columns)


def win_place_layout(shrunk: DataFrame) -> DataFrame:
    """Entrants with win and place probabilities and their exact podium chances, as published."""
    pod = probabilities.podium_probabilities(shrunk.select(
        "id", *RACE, F.coalesce("win_probability", F.lit(0.0)).alias("w"),
        F.coalesce("place_probability", F.lit(0.0)).alias("p")))
    return shrunk.join(pod, "id", "left").select(
        "race_date", "course", F.col("race_no").cast("long"), F.col("horse_no").cast("long"), "horse",
        "win_probability", "place_probability", "mc_win_pct", "mc_2nd_pct", "mc_3rd_pct", "mc_top3_pct")


def replace_race_predictions(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Publish market win and place chances from the first and then from the latest
    scrape of each card; the table read back holds the second run's entrants only."""
    target = store_dir or work_path(spark, "race-predictions")
    cards = read_table(spark, root, "future_races").dropna(subset=cards_op.CARD_KEY)
    values = F.struct("id", "horse", "win_odds", "place_odds")

    def chance(odds: str) -> F.Column:
        return F.when((F.col(odds) > 0) & ~F.isnan(odds), F.least(F.lit(1.0), 1.0 / F.col(odds)))

    for pick in (F.min_by, F.max_by):
        rows = cards.groupBy(*cards_op.CARD_KEY).agg(pick(values, F.col("id")).alias("_r"))
        rows = rows.select(*cards_op.CARD_KEY, "_r.*").withColumn("win_probability", chance("win_odds"))
        store.write_snapshot(spark, win_place_layout(rows.withColumn("place_probability", chance("place_odds"))), target)
    return store.read_latest(spark, target)


def predictions_layout(scored: DataFrame) -> DataFrame:
    """Card rows with scores in the published table's columns (without ``updated_at``)."""
    return scored.select(
        "id", "race_date", F.coalesce(F.col("course"), F.lit("UNK")).alias("course_raw"), "race_no", "horse_no",
        "horse", "jockey", "trainer", "draw_no", "act_wt", "distance",
        F.coalesce(F.col("race_class"), F.lit("UNK")).alias("race_class_raw"),
        F.coalesce(F.col("surface"), F.lit("UNK")).alias("surface_raw"),
        F.coalesce(F.col("track"), F.lit("UNK")).alias("track_raw"),
        F.coalesce(F.col("going"), F.lit("UNK")).alias("going_raw"),
        "win_odds", "place_odds", "proba_top3", F.col("pred_top3").cast("tinyint"), "rank_in_race",
    )


# Reference SQL (DuckDB) for the tests, over the stored tables registered as views.

_RACE_ID = ("coalesce(CAST(race_date AS VARCHAR), '~') || '#' || coalesce(course, '~') || '#' || "
            "coalesce(CAST(race_no AS VARCHAR), '~')")

ODDS_IMPLIED_SHARES_SQL = f"""
WITH c AS ({LATEST_CARDS_CTE}), k AS (SELECT * FROM c WHERE win_odds > 0)
SELECT id, race_date, course, race_no, horse_no,
       (1.0 / win_odds) / sum(1.0 / win_odds) OVER (PARTITION BY race_date, course, race_no) AS proba_top3
FROM k
"""

RANK_IN_RACE_SQL = f"""
WITH s AS ({ODDS_IMPLIED_SHARES_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY race_date, course, race_no
                      ORDER BY proba_top3 DESC NULLS LAST, horse_no ASC NULLS LAST, id) AS INTEGER) AS rank_in_race FROM s)
SELECT id, race_date, course, race_no, horse_no, proba_top3, rank_in_race,
       CAST(CASE WHEN rank_in_race <= 3 THEN 1 ELSE 0 END AS TINYINT) AS pred_top3
FROM r
"""

PODIUM_PROBABILITIES_SQL = f"""
WITH c AS ({LATEST_CARDS_CTE}),
e AS (SELECT id, {_RACE_ID} AS rk, CASE WHEN win_odds > 0 THEN 1.0 / win_odds ELSE 0.0 END AS w,
             CASE WHEN place_odds > 0 THEN 1.0 / place_odds ELSE 0.0 END AS p FROM c),
r AS (SELECT *, count(*) OVER (PARTITION BY rk) AS n, sum(w) OVER (PARTITION BY rk) AS wt,
             sum(p) OVER (PARTITION BY rk) AS pt, count(*) FILTER (WHERE w > 0) OVER (PARTITION BY rk) AS nw,
             count(*) FILTER (WHERE p > 0) OVER (PARTITION BY rk) AS np FROM e),
f1 AS (SELECT *, CASE WHEN nw > 0 THEN w / wt ELSE 1.0 / n END AS f1 FROM r),
pairs AS (SELECT i.rk, i.id AS i, j.id AS j, i.p AS p_i, j.p AS p_j, i.n, i.pt, i.np,
                 i.f1 * CASE WHEN i.np - CAST(i.p > 0 AS INTEGER) > 0 THEN j.p / (i.pt - i.p)
                             ELSE 1.0 / (i.n - 1) END AS q
          FROM f1 i JOIN f1 j ON i.rk = j.rk AND i.id <> j.id),
triples AS (SELECT pr.*, k.id AS k,
                   pr.q * CASE WHEN pr.np - CAST(pr.p_i > 0 AS INTEGER) - CAST(pr.p_j > 0 AS INTEGER) > 0
                               THEN k.p / (pr.pt - pr.p_i - pr.p_j) ELSE 1.0 / (pr.n - 2) END AS t
            FROM pairs pr JOIN f1 k ON k.rk = pr.rk AND k.id <> pr.i AND k.id <> pr.j),
s2 AS (SELECT j AS id, sum(q) AS v FROM pairs GROUP BY j),
s3 AS (SELECT k AS id, sum(t) AS v FROM triples GROUP BY k)
SELECT f1.id, f1.f1 AS mc_win_pct, coalesce(s2.v, 0.0) AS mc_2nd_pct, coalesce(s3.v, 0.0) AS mc_3rd_pct,
       f1.f1 + coalesce(s2.v, 0.0) + coalesce(s3.v, 0.0) AS mc_top3_pct
FROM f1 LEFT JOIN s2 USING (id) LEFT JOIN s3 USING (id)
"""

SHRINK_TO_BASE_RATE_SQL = f"""
WITH c AS ({LATEST_CARDS_CTE}),
rates AS (SELECT avg(CASE WHEN pl BETWEEN 1 AND 3 THEN 1.0 ELSE 0.0 END) AS placed_rate,
                 avg(CASE WHEN pl = 1 THEN 1.0 ELSE 0.0 END) AS won_rate FROM ({WIN_PLACE_ROWS_SQL}) x),
h AS (SELECT {D.winplace_name('horse')} AS name_wp, race_date FROM race_results),
runs AS (SELECT c.id, count(h.race_date) AS runs FROM c LEFT JOIN h
           ON h.name_wp = {D.winplace_name('c.horse')} AND h.race_date < c.race_date GROUP BY c.id),
e AS (SELECT c.id, CAST(runs.runs AS INTEGER) AS runs, least(runs.runs / 10.0, 1.0) AS a,
             CASE WHEN win_odds > 0 THEN 1.0 / win_odds END AS p_win,
             CASE WHEN place_odds > 0 THEN least(1.0, 1.0 / place_odds) END AS p_place
      FROM c JOIN runs USING (id))
SELECT id, runs, a * p_win + (1 - a) * rates.won_rate AS win_probability,
       a * p_place + (1 - a) * rates.placed_rate AS place_probability
FROM e, rates
"""

UPSERT_PRIOR_PREDICTIONS_SQL = f"""
WITH c AS ({LATEST_CARDS_CTE}),
w AS (SELECT *, CASE WHEN win_odds > 0 THEN 1.0 / win_odds ELSE 0.0 END AS wt FROM c),
s AS (SELECT *, CASE WHEN sum(wt) OVER (PARTITION BY race_date, course, race_no) = 0 THEN NULL
                     ELSE wt / sum(wt) OVER (PARTITION BY race_date, course, race_no) END AS proba_top3 FROM w),
u AS (SELECT id, proba_top3, CAST(row_number() OVER (PARTITION BY race_date, course, race_no
                   ORDER BY proba_top3 DESC NULLS LAST, horse_no ASC NULLS LAST, id) AS INTEGER) AS rank_in_race FROM s)
SELECT id, proba_top3, CAST(CASE WHEN rank_in_race <= 3 THEN 1 ELSE 0 END AS TINYINT) AS pred_top3, rank_in_race,
       TIMESTAMPTZ '2028-01-01 00:00:00+00' AS updated_at FROM u
UNION ALL
SELECT id, proba_top3, pred_top3, rank_in_race, updated_at FROM prior_predictions
WHERE id NOT IN (SELECT id FROM u)
"""
