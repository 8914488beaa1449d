"""DuckDB spellings of the text rules in ``paddock.functions.text``.

Reference SQL for the library's own tests is written for DuckDB over the same
tables; these fragments keep the cleaning rules identical on both sides.
Each takes a SQL expression and returns one.
"""

from __future__ import annotations


def strip_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def plain_number(x: str) -> str:
    s = strip_ws(x)
    return rf"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST({s} AS DOUBLE) END)"


def integer_value(x: str) -> str:
    s = strip_ws(x)
    return rf"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def digits_int(x: str) -> str:
    s = strip_ws(x)
    return rf"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def horse_key(x: str) -> str:
    return rf"upper(regexp_replace({strip_ws(x)}, '[\s\p{{Z}}]*\([^)]*\)[\s\p{{Z}}]*$', ''))"


def winplace_name(x: str) -> str:
    return rf"coalesce({strip_ws(rf"regexp_replace({x}, '[\s\p{{Z}}]*\(.*?\)', '', 'g')")}, '')"


def event_time(date: str = "race_date", race_no: str = "race_no") -> str:
    return f"(CAST({date} AS TIMESTAMP) + to_seconds(coalesce({race_no}, 0)))"


def _fraction(x: str) -> str:
    parts = f"string_split({x}, '/')"
    num = plain_number(f"{parts}[1]")
    den = plain_number(f"{parts}[2]")
    return (f"(CASE WHEN len({parts}) = 2 AND {num} IS NOT NULL AND {den} IS NOT NULL AND {den} <> 0 "
            f"THEN {num} / {den} ELSE 0.0 END)")


def lbw_num(x: str) -> str:
    s = strip_ws(x)
    dash = f"strpos({s}, '-')"
    left = f"substr({s}, 1, {dash} - 1)"
    rest = f"substr({s}, {dash} + 1)"
    whole = f"coalesce({plain_number(left)}, 0.0)"
    return (
        f"(CASE WHEN {s} IS NULL THEN NULL WHEN {s} IN ('', '-') THEN 0.0 "
        f"WHEN {dash} > 0 THEN (CASE WHEN strpos({rest}, '/') > 0 THEN {whole} + {_fraction(strip_ws(rest))} "
        f"ELSE {plain_number(rest)} END) "
        f"WHEN strpos({s}, '/') > 0 THEN {_fraction(s)} ELSE {plain_number(s)} END)"
    )


def running_call(x: str, i: int) -> str:
    toks = rf"list_filter(regexp_split_to_array({x}, '[,\s\p{{Z}}]+'), lambda t: t <> '')"
    tok = f"{toks}[{i + 1}]"
    return f"(CASE WHEN regexp_full_match({tok}, '[0-9]+') THEN TRY_CAST({tok} AS INTEGER) END)"


def typed_results(table: str = "race_results") -> str:
    """A SELECT producing the typed result layer, for use as a CTE body."""
    pla = plain_number("pla")
    return f"""SELECT id, race_date, course, race_no, {horse_key('horse')} AS horse_key, jockey, trainer,
  {pla} AS pla_num,
  CASE WHEN {pla} <= 3 THEN 1 ELSE 0 END AS top3,
  CASE WHEN {pla} BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS placed,
  CASE WHEN {pla} = 1 THEN 1 ELSE 0 END AS won,
  {plain_number('act_wt')} AS act_wt_num, {plain_number('declared_wt')} AS declared_wt_num,
  {plain_number('draw_no')} AS draw_num, {plain_number('win_odds')} AS win_odds_num,
  {lbw_num('lbw')} AS lbw_num,
  {running_call('running_position', 0)} AS rp_early, {running_call('running_position', 1)} AS rp_mid,
  {running_call('running_position', 2)} AS rp_late,
  {event_time()} AS event_time,
  distance, track, going
FROM {table}"""
