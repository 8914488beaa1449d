"""Sinks: versioned snapshots, appends with rejects, keyed upserts and CSV export.

Plain Parquet has no MERGE, so an upserted table is written as a new version
folder next to the old ones and never over the version being read. Version
names sort by write time, so the newest is the one with the greatest name.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, base: str) -> list[str]:
    """Version folders under ``base``, oldest first."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(VERSION_PREFIX))


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest version whose write committed, or None."""
    for name in reversed(list_versions(spark, base)):
        path = f"{base.rstrip('/')}/{name}"
        fs, done = _fs(spark, f"{path}/_SUCCESS")
        if fs.exists(done):
            return spark.read.parquet(path)
    return None


def new_version_path(base: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(spark: SparkSession, df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as a new version under ``base`` and return it read back."""
    path = new_version_path(base)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upsert_by_id(current: DataFrame | None, updates: DataFrame, at: dt.datetime, key: str = "id",
                 stamp: str = "updated_at") -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with the same ``key`` and
    are stamped ``at``; other current rows keep their values and stamps. With no
    current table the updates alone form it."""
    upd = updates.withColumn(stamp, F.lit(at).cast("timestamp"))
    if current is None:
        return upd
    kept = current.join(updates.select(key), key, "left_anti")
    return kept.unionByName(upd.select(*current.columns))


def natural_id(date: str, course: str, race: str, item: str) -> F.Column:
    """A 62-bit id made of the row's own key: the day, up to four bytes of the
    course code, the race and the item within it (a runner or a row).

    Different keys give different ids, every task can assign them without
    coordination, and a rerun assigns them again. They lie far above ids assigned
    by counting. Keys with a longer code or numbers out of range are hashed."""
    day = F.datediff(F.col(date), F.lit("1970-01-01").cast("date")).cast("long")
    code = F.conv(F.hex(F.encode(F.col(course), "utf-8")), 16, 10).cast("long")
    fits = (day.between(1, 2 ** 16 - 1) & (F.octet_length(course) <= 4) & F.col(race).between(0, 63)
            & F.col(item).between(0, 255))
    packed = F.shiftleft(day, 46) + F.shiftleft(code, 14) + F.shiftleft(F.col(race).cast("long"), 8) + F.col(item)
    hashed = F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in (date, course, race, item)]), F.lit(2 ** 62))
    return F.when(fits, packed).otherwise(hashed + F.lit(2 ** 62))


def append_results(spark: SparkSession, rows: DataFrame, base: str, reason: str = "reason") -> DataFrame:
    """Append the rows without a ``reason`` to ``base/loaded`` with new ids, and
    the others to ``base/rejected`` with their reason. Each run writes its own
    folders, the rejected rows first: a run that stops between the two has loaded
    nothing, and the next one takes its races again. Returns the loaded rows."""
    run = f"run={dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    tagged = rows.withColumn("id", natural_id("race_date", "course", "race_no", "row_no"))
    loaded_path = f"{base.rstrip('/')}/loaded/{run}"
    rejected_path = f"{base.rstrip('/')}/rejected/{run}"
    tagged.where(F.col(reason).isNotNull()).write.mode("errorifexists").parquet(rejected_path)
    tagged.where(F.col(reason).isNull()).drop(reason).write.mode("errorifexists").parquet(loaded_path)
    return spark.read.parquet(loaded_path)


def loaded_results(spark: SparkSession, base: str) -> DataFrame | None:
    """Rows that earlier runs appended to ``base``, or None; unfinished runs don't count."""
    fs, p = _fs(spark, f"{base.rstrip('/')}/loaded")
    runs = [s.getPath().toString() for s in fs.listStatus(p)] if fs.exists(p) else []
    runs = [r for r in runs if fs.exists(_fs(spark, f"{r}/_SUCCESS")[1])]
    return spark.read.parquet(*runs) if runs else None


#: Text survives as it is: blanks stay, quotes are doubled, NULL and '' differ.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": '""'}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row, keeping its row order across files."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, escapeQuotes=True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of an exported CSV with the types they had."""
    # An unquoted nothing is NULL; a quoted one comes as this mark, and then as ''.
    empty = "\0"
    rows = spark.read.schema(schema).options(**{**CSV_OPTIONS, "emptyValue": empty}, multiLine=True).csv(path)
    return rows.select(*[F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                         for c, t in rows.dtypes])
