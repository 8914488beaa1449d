"""Point-in-time state per key, computed without one task per key.

Form features ask, for every runner, about the latest rows of the same horse,
jockey, trainer or draw group that came strictly before it. The usual answer is a
window partitioned by the key, but a window sends all rows of a key to one task,
and here a single jockey rides in most races and a single trainer saddles a tenth
of all runners. These helpers give the same answers with bounded groups only:

1. ``position_rows`` numbers the counted rows of each key in time order with a
   two-level prefix sum: running totals inside each (key, day) group, then
   running totals of the day totals per key. The calendar is fixed (about 1,400
   meetings), so the per-key level never holds more than one row per meeting,
   however much the data grows. Each row learns how many counted rows of its key
   came strictly earlier (``_before``), their sums, and the latest earlier time.
2. ``lookback_sums`` turns running sums into sums over the latest ``n`` earlier
   rows with one equi-join on (key, sequence number).
3. ``lookback_rows`` gathers the latest ``k`` earlier rows themselves, for small
   ``k``, in blocks of consecutive sequence numbers.

The joined sides have about as many rows as the history. Stored compactly, they
can look small enough to be sent whole to every executor, so both joins ask for
a sort-merge join.

Targets that are not history (upcoming cards) join the same pass as rows that
are not counted, so training rows and cards get their state from one code path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def _time_number(c: Column, dtype: str) -> Column:
    """A time as a whole number that orders like it: days for a date, microseconds
    for a timestamp. RANGE frames need a numeric order key."""
    if dtype == "date":
        return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long")
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast(dtype), c)


def position_rows(events: DataFrame, keys: Sequence[str], time: str, order: Sequence[str],
                  chunk: str, counted: str, sums: Sequence[str] = ()) -> DataFrame:
    """Attach each row's place in its key's history.

    ``events`` holds history rows (``counted`` = 1) and target rows (0). Rows with
    a NULL key or time are dropped; callers left-join the result back by id.
    ``chunk`` is a coarse time bucket derived from ``time`` (the race date).

    Adds ``_before`` (counted rows of the key with an earlier time), ``_prev_time``
    (the latest such time), ``_before_<c>`` (their sums of ``c``), and for counted
    rows ``_seq`` (1-based position in (time, order) order) and ``_cum_<c>``
    (inclusive running sums).

    Two levels, three shuffles: windows over (key, day) give positions inside
    the day, and a window over the day totals of each key (at most one row per
    meeting) gives what came before the day.
    """
    keys = list(keys)
    ev = events
    for k in [*keys, time]:
        ev = ev.where(F.col(k).isNotNull())
    cnt = F.col(counted)
    sum_cols = {c: F.when(cnt == 1, F.col(c)) for c in sums}
    ev = ev.withColumn("_tn", _time_number(F.col(time), ev.schema[time].dataType.simpleString()))

    # Level 1, inside one (key, day): strictly earlier times (RANGE frame), and
    # the running position in (time, order) order.
    day = Window.partitionBy(*keys, chunk)
    earlier = day.orderBy("_tn").rangeBetween(UNBOUNDED, -1)
    running = day.orderBy("_tn", *order).rowsBetween(UNBOUNDED, 0)
    ev = ev.select(
        "*",
        F.coalesce(F.sum(cnt).over(earlier), F.lit(0)).alias("_nb1"),
        F.max(F.when(cnt == 1, F.col(time))).over(earlier).alias("_tb1"),
        F.sum(cnt).over(running).alias("_run1"),
        *[F.coalesce(F.sum(e).over(earlier), F.lit(0.0)).alias(f"_sb1_{c}") for c, e in sum_cols.items()],
        *[F.coalesce(F.sum(e).over(running), F.lit(0.0)).alias(f"_rs1_{c}") for c, e in sum_cols.items()],
    )

    # Level 2: day totals, running per key; at most one row per meeting and key.
    t2 = ev.groupBy(*keys, chunk).agg(
        F.sum(cnt).alias("_n_c"),
        F.max(F.when(cnt == 1, F.col(time))).alias("_tmax_c"),
        *[F.coalesce(F.sum(e), F.lit(0.0)).alias(f"_sc_{c}") for c, e in sum_cols.items()],
    )
    w2 = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(UNBOUNDED, -1)
    t2 = t2.select(
        *keys, chunk,
        F.coalesce(F.sum("_n_c").over(w2), F.lit(0)).alias("_nb2"),
        F.max("_tmax_c").over(w2).alias("_tb2"),
        *[F.coalesce(F.sum(f"_sc_{c}").over(w2), F.lit(0.0)).alias(f"_sb2_{c}") for c in sums],
    )

    out = ev.join(t2.hint("merge"), [*keys, chunk])
    out = out.withColumn("_before", (F.col("_nb1") + F.col("_nb2")).cast("long")) \
        .withColumn("_prev_time", F.coalesce(F.col("_tb1"), F.col("_tb2"))) \
        .withColumn("_seq", F.when(cnt == 1, F.col("_nb2") + F.col("_run1")))
    for c in sums:
        out = out.withColumn(f"_before_{c}", F.col(f"_sb1_{c}") + F.col(f"_sb2_{c}")) \
            .withColumn(f"_cum_{c}", F.when(cnt == 1, F.col(f"_sb2_{c}") + F.col(f"_rs1_{c}")))
    helpers = ["_tn", "_nb1", "_tb1", "_run1", "_nb2", "_tb2",
               *[f"_{p}_{c}" for c in sums for p in ("sb1", "rs1", "sb2")]]
    return out.drop(*helpers)


def lookback_sums(positioned: DataFrame, keys: Sequence[str], n: int, sums: Sequence[str]) -> DataFrame:
    """Add ``_win_<c>`` (sum of ``c`` over the latest ``n`` counted rows strictly
    earlier) and ``_win_n`` (how many rows that window holds)."""
    keys = list(keys)
    hist = positioned.where(F.col("_seq").isNotNull()).select(
        *keys, F.col("_seq").alias("_lk"), *[F.col(f"_cum_{c}").alias(f"_lkcum_{c}") for c in sums]
    )
    probe = positioned.withColumn("_lk", F.col("_before") - F.lit(n))
    joined = probe.join(hist.hint("merge"), [*keys, "_lk"], "left")
    for c in sums:
        joined = joined.withColumn(f"_win_{c}", F.col(f"_before_{c}") - F.coalesce(F.col(f"_lkcum_{c}"), F.lit(0.0)))
    joined = joined.withColumn("_win_n", F.least(F.col("_before"), F.lit(n)))
    return joined.drop("_lk", *[f"_lkcum_{c}" for c in sums])


#: Counted rows that share a block in ``lookback_rows``.
BLOCK = 64


def lookback_rows(positioned: DataFrame, keys: Sequence[str], k: int, payload: Sequence[str], target: Column,
                  name: str = "_recent") -> DataFrame:
    """The rows where ``target`` holds with ``name``, an array of the latest ``k``
    (at most ``BLOCK``) earlier counted rows as structs of ``payload``, newest
    first; NULL without an earlier one.

    A key's history is cut into blocks of ``BLOCK`` rows, and each block starts
    with copies of the ``k`` - 1 rows before it. A target thus finds all its rows in
    one block, and every row moves about once, however large ``k`` is."""
    before, seq, block = F.col("_before"), F.col("_seq"), F.col("_block")

    def block_of(place: Column) -> Column:
        return F.floor((place - 1) / BLOCK)

    own = block_of(F.greatest(before, F.lit(1)))
    first, last = block_of(seq), block_of(seq + (k - 1))
    blocks = F.array_distinct(F.array_compact(F.array(F.when(target, own), first, last)))
    rows = positioned.withColumn("_block", F.explode(blocks))
    whole = Window.partitionBy(*keys, "_block").orderBy("_seq").rowsBetween(UNBOUNDED, Window.unboundedFollowing)
    held = F.collect_list(F.when(block.between(first, last), F.struct(*payload))).over(whole)
    rows = rows.withColumn("_held", held).where(target & (block == own))
    start = F.greatest(block * BLOCK - (k - 2), F.lit(1))
    count = F.least(before, F.lit(k))
    latest = F.slice("_held", (before - count + 1 - start + 1).cast("int"), count.cast("int"))
    return rows.withColumn(name, F.when(before > 0, F.reverse(latest))).drop("_held", "_block")


def _field(name: str):
    """A one-argument lambda taking field ``name`` of a struct element."""
    return lambda r: r[name]


def array_mean(arr: Column) -> Column:
    """Mean of the non-NULL elements of a numeric array; NULL when there are none."""
    nn = F.filter(arr, lambda x: x.isNotNull())
    total = F.aggregate(nn, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(nn) > 0, total / F.size(nn))


def array_mode(arr: Column) -> Column:
    """Most frequent non-NULL element; a tie goes to the smallest value."""
    nn = F.filter(arr, lambda x: x.isNotNull())
    scored = F.transform(
        F.array_distinct(nn),
        lambda v: F.struct((F.lit(0) - F.size(F.filter(nn, lambda x: x == v))).alias("c"), v.alias("v")),
    )
    return F.get(F.array_sort(scored), 0)["v"]


def asof_strict(queries: DataFrame, states: DataFrame, keys: Sequence[str], time: str,
                values: Sequence[str], strict: bool = True) -> DataFrame:
    """For each query row, the ``values`` of the latest state row with equal
    ``keys`` and a time strictly before the query's (at or before it when
    ``strict`` is False); NULL when there is none.

    Both sides are tagged and unioned, then one window per key carries the
    latest state forward as a single struct, so a NULL field is never filled
    from an older state. Use it for keys whose groups are bounded, such as an
    ordered pair of horses.
    """
    keys, values = list(keys), list(values)
    q = queries.withColumn("_side", F.lit(0)).withColumn("_state", F.lit(None).cast(
        states.select(F.struct(*values).alias("s")).schema["s"].dataType))
    s = states.select(*keys, time, F.struct(*values).alias("_state")).withColumn("_side", F.lit(1))
    for c in q.columns:
        if c not in s.columns:
            s = s.withColumn(c, F.lit(None).cast(q.schema[c].dataType))
    u = q.unionByName(s.select(*q.columns))
    # Strict: queries sort before states of the same time, so equal times never
    # match. Otherwise states sort first and a query sees a state of its own time.
    side = F.col("_side").asc() if strict else F.col("_side").desc()
    w = Window.partitionBy(*keys).orderBy(time, side).rowsBetween(UNBOUNDED, -1)
    u = u.withColumn("_found", F.last("_state", ignorenulls=True).over(w))
    out = u.where(F.col("_side") == 0).drop("_side", "_state")
    for v in values:
        out = out.withColumn(v, F.col("_found")[v])
    return out.drop("_found")
