"""The latest earlier runs of a key, and how they are brought together."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from paddock.operators import form, sequence


def _runs(spark, n=400):
    """Made-up runs of three horses, two of each horse a day."""
    return spark.range(n).select(
        "id", F.concat(F.lit("H"), (F.col("id") % 3).cast("string")).alias("horse_key"),
        F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") / 6).cast("int")).alias("race_date"),
        F.lit("ST").alias("course"), F.lit(1).alias("race_no"), (F.col("id") % 14 + 1).cast("double").alias("pla_num"),
    ).withColumn("event_time", F.col("race_date").cast("timestamp"))


@pytest.mark.parametrize("k", [1, 3, 10])
def test_latest_runs_across_blocks(spark, k):
    events = _runs(spark).withColumn("_counted", F.when(F.col("id") % 5 == 4, 0).otherwise(1))
    placed = sequence.position_rows(events, ["horse_key"], "event_time", ["id"], "race_date", "_counted")
    found = sequence.lookback_rows(placed, ["horse_key"], k, ["id"], F.lit(True)).select("id", "_recent").collect()
    rows = events.collect()
    assert len(found) == len(rows) > 3 * sequence.BLOCK
    for r in found:
        me = rows[r.id]
        earlier = [x.id for x in rows if x.horse_key == me.horse_key and x._counted and x.event_time < me.event_time]
        assert [x.id for x in r._recent or ()] == sorted(earlier, reverse=True)[:k]
