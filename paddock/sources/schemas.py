"""Explicit schemas of the stored tables; nothing is inferred on read."""

from __future__ import annotations


RACEDATES = "id INT, RaceDate DATE"

RACE_RESULTS = (
    "id BIGINT, race_date DATE, course STRING, race_no INT, race_info STRING, pla STRING, "
    "horse_no STRING, horse STRING, jockey STRING, trainer STRING, act_wt STRING, declared_wt STRING, "
    "draw_no STRING, lbw STRING, running_position STRING, finish_time STRING, win_odds STRING, "
    "url STRING, raceDateId INT, race_class STRING, distance INT, surface STRING, track STRING, going STRING"
)

PAGES = "race_date DATE, course STRING, race_no INT, url STRING, html STRING"

FUTURE_RACES = (
    "id BIGINT, race_info STRING, horse_no INT, horse STRING, draw_no INT, act_wt INT, jockey STRING, "
    "trainer STRING, win_odds DOUBLE, place_odds DOUBLE, race_date DATE, course STRING, race_no INT, "
    "race_class STRING, distance INT, surface STRING, track STRING, going STRING"
)

PRIOR_PREDICTIONS = (
    "id BIGINT, race_date DATE, course_raw STRING, race_no INT, horse_no INT, horse STRING, jockey STRING, "
    "trainer STRING, draw_no INT, act_wt INT, distance INT, race_class_raw STRING, surface_raw STRING, "
    "track_raw STRING, going_raw STRING, win_odds DOUBLE, place_odds DOUBLE, proba_top3 DOUBLE, "
    "pred_top3 TINYINT, rank_in_race INT, updated_at TIMESTAMP"
)

RACE_PREDICTIONS = (
    "race_date DATE, course STRING, race_no BIGINT, horse_no BIGINT, horse STRING, win_probability DOUBLE, "
    "place_probability DOUBLE, mc_win_pct DOUBLE, mc_2nd_pct DOUBLE, mc_3rd_pct DOUBLE, mc_top3_pct DOUBLE"
)

TABLES = {
    "racedates": RACEDATES,
    "race_results": RACE_RESULTS,
    "result_pages": PAGES,
    "card_pages": PAGES,
    "future_races": FUTURE_RACES,
    "prior_predictions": PRIOR_PREDICTIONS,
    "past_predictions": PRIOR_PREDICTIONS,
}

# Longest text each results-store column accepts, in table order.
RESULT_TEXT_LIMITS = [
    ("course", 10), ("race_info", 255), ("pla", 10), ("horse_no", 10), ("horse", 100), ("jockey", 100),
    ("trainer", 100), ("act_wt", 10), ("declared_wt", 10), ("draw_no", 10), ("lbw", 10),
    ("running_position", 50), ("finish_time", 20), ("win_odds", 10), ("race_class", 100),
    ("surface", 100), ("track", 100), ("going", 100),
]


def schema(name: str) -> str:
    """The DDL schema of a stored table, as accepted by ``DataFrameReader.schema``."""
    return TABLES[name]
