"""Store rules for result rows and output cleaning before writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import text
from paddock.sources.schemas import RESULT_TEXT_LIMITS


def store_rule(df: DataFrame, calendar: DataFrame | None) -> F.Column:
    """The first store rule a result row breaks, else NULL: 'unknown_meeting'
    (needs ``_known`` from a calendar join), then 'too_long:<column>' for the first
    column in table order whose text is longer than the store allows."""
    rule = F.when(F.lit(False), F.lit(None).cast("string"))
    if calendar is not None:
        rule = F.when(F.col("raceDateId").isNull() | F.col("_known").isNull(), F.lit("unknown_meeting"))
    for column, limit in RESULT_TEXT_LIMITS:
        if column in df.columns:
            rule = rule.when(F.length(column) > limit, F.lit(f"too_long:{column}"))
    return rule


def with_store_rule(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows with ``reason``: the first store rule they break, NULL when they pass.
    The calendar is a fixed-size dimension and is broadcast."""
    cal = F.broadcast(calendar.select(F.col("id").alias("raceDateId"), F.lit(1).alias("_known")).distinct())
    j = results.join(cal, "raceDateId", "left")
    return j.withColumn("reason", store_rule(j, calendar)).drop("_known")


def quarantine_result_rows(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Result rows that break a store rule, with the first rule broken."""
    return with_store_rule(results, calendar).where(F.col("reason").isNotNull()).select("id", "reason")


def sanitize(df: DataFrame, target_schema: T.StructType | None = None) -> DataFrame:
    """Make rows safe to write: NaN and infinite doubles become NULL, text equal to
    'nan' (any case, blanks trimmed) becomes NULL, and columns are cast to the
    sink's types when a schema is given. The row count never changes."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast(f.dataType)).otherwise(c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(F.lower(text.strip_ws(c)) == "nan", F.lit(None).cast("string")).otherwise(c)
        if target_schema is not None and f.name in target_schema.names:
            c = c.cast(target_schema[f.name].dataType)
        out.append(c.alias(f.name))
    return df.select(*out)


def _limit_checks() -> str:
    return " ".join(f"WHEN length({c}) > {n} THEN 'too_long:{c}'" for c, n in RESULT_TEXT_LIMITS)


QUARANTINE_RESULT_ROWS_SQL = f"""
SELECT id, reason FROM (
  SELECT r.id, CASE WHEN r.raceDateId IS NULL OR c.id IS NULL THEN 'unknown_meeting' {_limit_checks()} END AS reason
  FROM race_results r LEFT JOIN racedates c ON r.raceDateId = c.id) x
WHERE reason IS NOT NULL
"""

SANITIZE_PREDICTION_ROWS_SQL = r"""
SELECT id,
  CASE WHEN isnan(proba_top3) OR isinf(proba_top3) THEN NULL ELSE proba_top3 END AS proba_top3,
  CASE WHEN isnan(win_odds) OR isinf(win_odds) THEN NULL ELSE win_odds END AS win_odds,
  CASE WHEN isnan(place_odds) OR isinf(place_odds) THEN NULL ELSE place_odds END AS place_odds,
  CASE WHEN lower(regexp_replace(horse, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'nan' THEN NULL ELSE horse END AS horse,
  CASE WHEN lower(regexp_replace(jockey, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'nan' THEN NULL ELSE jockey END AS jockey,
  CASE WHEN lower(regexp_replace(trainer, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'nan' THEN NULL ELSE trainer END AS trainer
FROM prior_predictions
"""
