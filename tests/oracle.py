"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RACING_TABLES = ["racedates", "race_results", "result_pages", "card_pages", "future_races", "prior_predictions", "past_predictions"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RACING_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def frames_equal(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str] | None = None) -> list[str]:
    """Return a list of differences (empty when equal as multisets of rows)."""
    problems = []
    cols = list(spark_pdf.columns)
    if [c.lower() for c in duck_pdf.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {cols} vs {list(duck_pdf.columns)}")
        return problems
    duck_pdf = duck_pdf.copy()
    duck_pdf.columns = cols

    def rows(df):
        out = []
        for rec in df.itertuples(index=False):
            out.append(tuple(_norm(v) for v in rec))
        return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))

    a, b = rows(spark_pdf), rows(duck_pdf)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for x, y in zip(a, b):
        if x != y:
            problems.append(f"first differing rows:\n spark {x}\n sql   {y}")
            break
    return problems
