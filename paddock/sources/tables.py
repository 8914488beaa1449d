"""Typed scans of the stored racing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paddock.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one stored table with its explicit schema, projected to ``columns``.

    The projection and any later filters reach the Parquet scan, so only the
    needed columns are read.
    """
    df = spark.read.schema(schemas.schema(name)).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read a meeting calendar stored as Parquet (``id``, ``RaceDate``) or as a
    one-column CSV of ISO dates with a header; CSV ids follow date order."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    if path.endswith(".csv"):
        raw = spark.read.schema("racedate DATE").option("header", True).csv(path)
        dates = raw.where(F.col("racedate").isNotNull()).select(F.col("racedate").alias("RaceDate")).distinct()
        # The calendar is a fixed-size dimension (one row per meeting), so one ordered window is safe.
        return dates.select(F.row_number().over(Window.orderBy("RaceDate")).cast("int").alias("id"), "RaceDate")
    return spark.read.schema(schemas.schema("racedates")).parquet(path)
