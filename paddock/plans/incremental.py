"""Incremental form features: features of newly loaded races only, appended to a
stored feature table.

The store holds one row per stored result row: recent form, pace, horse, jockey
and trainer form, and draw bias, each as the runner stood before its race (only
history with an earlier event time counts). Beside them it keeps the state that
the next rows start from: per horse, jockey, trainer and draw group the latest
runs that a feature can look back on, and how many there were before. An update
reads the new rows and this state, so its cost doesn't grow with the history.

Rows of races that come in late, before ones already stored, are worked out from
the whole history. Features that were stored before stay as they were: they say
what was known when the row was loaded.

Each run writes its own folder and is visible once its write committed, so a run
that fails part way leaves nothing behind that readers would pick up; rerunning
it computes the same rows again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.models import features as feat
from paddock.operators import form
from paddock.session import materialize, work_path
from paddock.sources import store
from paddock.sources.tables import read_table

RUN = "run=n"
STORE_COLUMNS = ["id", "raceDateId", "race_date", "course", "race_no", "horse_key",
                 "avg_finish_pos_last3", "best_finish_pos_last3", "avg_lbw_last3", "trend_finish_pos_last3",
                 *feat.PACE, *feat.ENTITY, "draw_bias_rate"]
#: Latest runs kept per key: as many as any feature of the role looks back on.
KEPT = {**{role: n for role, _, n in form.ENTITY_WINDOWS}, "draw": 200}


def committed_runs(spark: SparkSession, store_dir: str) -> list[tuple[int, str]]:
    """(number, path) of every committed run folder, oldest first."""
    fs, p = store._fs(spark, store_dir)
    if not fs.exists(p):
        return []
    runs = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        path = f"{store_dir.rstrip('/')}/{name}"
        if st.isDirectory() and name.startswith(RUN) and fs.exists(store._fs(spark, f"{path}/features/_SUCCESS")[1]):
            runs.append((int(name[len(RUN):].split("-")[0]), path))
    # One run for each number: two that ran at once started from the same store.
    return sorted({number: path for number, path in sorted(runs, reverse=True)}.items())


def read_form_store(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The stored feature table (committed runs only), or None when empty."""
    paths = [f"{p}/features" for _, p in committed_runs(spark, store_dir)]
    return spark.read.parquet(*paths).select(*STORE_COLUMNS) if paths else None


def with_meeting(results: DataFrame) -> DataFrame:
    """``results`` with the meeting of every row. A row without one takes that of
    its date, or 0, so that the first update has it."""
    days = results.where(F.col("race_date").isNotNull()).groupBy(F.col("race_date").alias("_day"))
    days = days.agg(F.max("raceDateId").alias("_id"))
    return results.join(days, F.col("race_date") == F.col("_day"), "left").withColumn(
        "raceDateId", F.coalesce("raceDateId", "_id", F.lit(0))).drop("_day", "_id")


def _missing(results: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Result rows without stored features. Days with as many stored rows as result
    rows are complete, so only the ids of the others are compared."""
    results = results.where(F.col("race_date").isNotNull())
    if stored is None:
        return results
    have = stored.groupBy("race_date").agg(F.count(F.lit(1)).alias("_have"))
    open_ = results.groupBy("race_date").agg(F.count(F.lit(1)).alias("_n")).join(have, "race_date", "left") \
        .where(F.coalesce("_have", F.lit(0)) < F.col("_n")).select("race_date")
    return results.join(open_, "race_date", "left_semi") \
        .join(stored.join(open_, "race_date", "left_semi").select("id"), "id", "left_anti")


def _draw_period(rows: DataFrame) -> DataFrame:
    """Rows in the years that draw rates are taken from."""
    return rows.where(F.col("race_date").between(F.add_months(F.lit(feat.END).cast("date"), -12 * feat.H2H_YEARS),
                                                 F.lit(feat.END).cast("date")))


def _key(runs: DataFrame, role: str) -> F.Column:
    """What the role's runs are grouped by, as text."""
    columns = {name: column for name, column, _ in form.ENTITY_WINDOWS}
    return F.to_json(form.draw_group(runs)) if role == "draw" else F.col(columns[role])


def _features(histories: dict[str, DataFrame], targets: DataFrame | None = None) -> DataFrame:
    """Form features of ``targets`` from the runs that each role's history holds.
    Without ``targets``, the roles share one history and each of its runs gets them."""
    drawn = None if targets is None else _draw_period(targets)
    parts = [form.horse_form(histories["horse"], targets),
             *[form.entity_form(histories[e[0]], targets, (e,)) for e in form.ENTITY_WINDOWS[1:]],
             form.draw_bias(_draw_period(histories["draw"]), drawn)]
    targets = histories["horse"] if targets is None else targets
    out = targets.select("id", "raceDateId", "race_date", "course", "race_no", "horse_key",
                         *[_key(targets, role).alias(f"_{role}") for role in KEPT if role != "draw"])
    for part in parts:
        out = out.join(part, "id", "left")
    return out.fillna({c: v for c, v in feat.DEFAULTS.items() if c in STORE_COLUMNS})


def _next_state(runs: DataFrame, state: DataFrame | None) -> DataFrame:
    """The latest runs per role and key among the state's and the new ``runs``, with
    ``_cut``, the number of the key's runs that are not kept."""
    parts = []
    for role, n in KEPT.items():
        new = (_draw_period(runs) if role == "draw" else runs).withColumn("_key", _key(runs, role)).where("_key is not null")
        pool = new.withColumn("_cut", F.lit(0).cast("long"))
        if state is not None:
            # Only keys with new runs change.
            old = state.where(F.col("_role") == role).drop("_role")
            parts.append(old.join(new.select("_key").distinct(), "_key", "left_anti").withColumn("_role", F.lit(role)))
            pool = pool.unionByName(old.join(new.select("_key").distinct(), "_key", "left_semi"))
        totals = pool.groupBy("_key").agg((F.count(F.lit(1)) + F.max("_cut")).alias("_all"))
        latest = Window.partitionBy("_key").orderBy(F.col("event_time").desc(), F.col("id").desc())
        kept = pool.drop("_cut").withColumn("_k", F.row_number().over(latest)).where(F.col("_k") <= n).drop("_k")
        parts.append(kept.join(totals, "_key").withColumn("_cut", F.greatest(F.col("_all") - n, F.lit(0)))
                     .drop("_all").withColumn("_role", F.lit(role)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _from_state(targets: DataFrame, new: DataFrame, state: DataFrame) -> DataFrame:
    """Features of ``targets``, which run after everything in ``state``."""
    histories = {role: state.where(F.col("_role") == role).drop("_role", "_key", "_cut").unionByName(new) for role in KEPT}
    out = _features(histories, targets)
    for role, _, _ in form.ENTITY_WINDOWS:
        cut = state.where(F.col("_role") == role).groupBy(F.col("_key").alias(f"_{role}")).agg(F.max("_cut").alias("_more"))
        runs = f"{role}_prev_runs"
        out = out.join(cut, f"_{role}", "left") \
            .withColumn(runs, (F.col(runs) + F.coalesce("_more", F.lit(0))).cast("int")).drop("_more")
    return out


def update_form_store(spark: SparkSession, results: DataFrame, store_dir: str, up_to: int | None = None) -> int:
    """Append the features of every result row that the store lacks, of meetings up
    to ``up_to`` (the last loaded one by default). Returns that meeting."""
    last = results.agg(F.max("raceDateId")).first()[0] or 0
    up_to = last if up_to is None else min(up_to, last)
    runs = committed_runs(spark, store_dir)
    state = spark.read.parquet(f"{runs[-1][1]}/state") if runs else None
    known = with_meeting(results).where(F.col("raceDateId") <= up_to)
    meetings = _missing(known, read_form_store(spark, store_dir))
    new = materialize(feat.typed_history(meetings, "raceDateId"), "new-runs")
    if new.isEmpty():
        return up_to
    mark = None if state is None else state.agg(F.max("event_time")).first()[0]
    out = None
    if mark is None:
        # The first rows are their own history.
        out = _features(dict.fromkeys(KEPT, new)).select(*STORE_COLUMNS)
    else:
        late = new.where(F.col("event_time") <= F.lit(mark))
        if not late.isEmpty():
            history = materialize(feat.typed_history(known, "raceDateId"), "all-runs")
            out = _features(dict.fromkeys(KEPT, history), late).select(*STORE_COLUMNS)
        on_time = _from_state(new.where(F.col("event_time") > F.lit(mark)), new, state).select(*STORE_COLUMNS)
        out = on_time if out is None else out.unionByName(on_time)
    target = f"{store_dir.rstrip('/')}/{RUN}{runs[-1][0] + 1 if runs else 0:09d}-{uuid.uuid4().hex[:8]}"
    _next_state(new, state).write.mode("errorifexists").parquet(f"{target}/state")
    out.write.mode("errorifexists").parquet(f"{target}/features")
    return up_to


def incremental_form_update(spark: SparkSession, root: str, out_dir: str | None = None,
                            last_meetings: int = 20) -> DataFrame:
    """Build the feature store up to all but the last ``last_meetings`` loaded
    meetings, then apply the incremental update for those meetings; returns the
    stored table."""
    results = read_table(spark, root, "race_results")
    store_dir = out_dir or work_path(spark, "form-store")
    last = results.agg(F.max("raceDateId")).first()[0] or 0
    update_form_store(spark, results, store_dir, up_to=last - last_meetings)
    update_form_store(spark, results, store_dir)
    return read_form_store(spark, store_dir)
