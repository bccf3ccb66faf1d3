"""Entry/exit intervals from ordered events.

Pairing looks at each event's neighbours in a person's time order.  A plain
window partitioned by person would put all events of one busy card (a shared
visitor card can hold a large share of the log) into one task, so the window
is partitioned by person *and* time bucket.  The first and last event of each
(person, bucket) are then lined up per person - at most two rows per occupied
bucket, so that step stays small - to give the first event of a bucket its
predecessor and the last event its successor.  The result is identical to an
unbucketed window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRY = "in"
EXIT = "out"


def neighbours(events: DataFrame, key: str, order: Sequence[str], payload: Sequence[str],
               bucket: F.Column) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of ``payload`` of the adjacent events per ``key``.

    Events are ordered by ``order`` within ``key``; ``bucket`` must be
    non-decreasing in that order (for example the event time truncated to
    the hour).  NULL ``key`` values are not allowed.

    A window per ``(key, bucket)`` finds neighbours inside a bucket.  Only the
    first and last event of a bucket can have a neighbour in another bucket;
    a second window supplies it, in which those edge events (at most two per
    key and bucket) share a partition and all others stay in their buckets.
    No aggregate, join or second reading of the events is needed.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    rec = F.struct(*[F.col(c) for c in fields])
    tagged = events.withColumn("_bucket", bucket).withColumn("_rec", rec)
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = (tagged.withColumn("_prev", F.lag("_rec").over(inner))
             .withColumn("_next", F.lead("_rec").over(inner)))
    is_edge = F.col("_prev").isNull() | F.col("_next").isNull()
    across = Window.partitionBy(key, "_inside").orderBy(*order)
    beyond = (local.withColumn("_inside", F.when(~is_edge, F.col("_bucket")))
              .select("*", F.lag("_rec").over(across).alias("_before"), F.lead("_rec").over(across).alias("_after")))
    return (beyond.withColumn("_prev", F.coalesce("_prev", "_before")).withColumn("_next", F.coalesce("_next", "_after"))
            .drop("_rec", "_bucket", "_inside", "_before", "_after"))


def running_count(rows: DataFrame, key: str, order: Sequence[str], flag: F.Column, bucket: F.Column,
                  name: str) -> DataFrame:
    """Add how many rows up to this one have the flag, per ``key`` in the given order.

    The count runs inside each bucket (see ``neighbours``) and starts from
    what the key's earlier buckets hold, so no key is counted through in one task.
    """
    rows = rows.withColumn("_bucket", bucket).withColumn("_flag", F.coalesce(flag.cast("long"), F.lit(0)))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(key, "_bucket").agg(F.sum("_flag").alias("_flags"))
               .select(key, "_bucket", F.coalesce(F.sum("_flags").over(earlier), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn(name, F.sum("_flag").over(inside)).join(offsets, [key, "_bucket"])
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_bucket", "_flag", "_offset"))


def pair_events(events: DataFrame, key: str = "full_name", time_col: str = "moment",
                id_col: str = "event_id", direction_col: str = "direction",
                attrs: Sequence[str] = ("position_name", "path", "outstaff"),
                bucket_unit: str = "hour", carry: Sequence[str] = ()) -> DataFrame:
    """One row per pair or orphan; every event with a non-NULL key is in exactly one row.

    An exit pairs with the key's immediately preceding event when that is an
    entry.  Unpaired entries get a NULL exit, unpaired exits a NULL entry.
    ``attrs`` are taken from the entry event, else from the exit event.
    Each row is produced by one event (the exit, or an unpaired entry);
    ``carry`` columns are copied from that event.
    """
    order = [time_col, id_col]
    ev = events.where(F.col(key).isNotNull())
    nb = neighbours(ev, key, order, [direction_col, *attrs], F.date_trunc(bucket_unit, F.col(time_col)))
    makes_row, fields = pair_row(F.col, F.col("_prev"), F.col("_next"), time_col, id_col, direction_col, attrs)
    return nb.where(makes_row).select(F.col(key), *fields, *[F.col(c) for c in carry])


def pair_row(event: Callable[[str], Column], before: Column, after: Column, time_col: str = "moment",
             id_col: str = "event_id", direction_col: str = "direction",
             attrs: Sequence[str] = ("position_name", "path", "outstaff")) -> tuple[Column, list[Column]]:
    """Whether an event produces a row of ``pair_events``, and the fields of that row.

    ``event`` gives a field of the event by name; ``before`` and ``after`` are
    its neighbours in time as structs, NULL where there is none.
    """
    is_exit = event(direction_col) == EXIT
    after_entry = F.coalesce(before[direction_col] == ENTRY, F.lit(False))
    before_exit = F.coalesce(after[direction_col] == EXIT, F.lit(False))
    paired = is_exit & after_entry
    open_entry = (event(direction_col) == ENTRY) & ~before_exit

    def of_entry(name: str) -> Column:
        return F.when(paired, before[name]).when(open_entry, event(name))

    fields = [of_entry(id_col).alias("entry_event_id"), F.when(is_exit, event(id_col)).alias("exit_event_id"),
              of_entry(time_col).alias("entry"), F.when(is_exit, event(time_col)).alias("exit"),
              *[F.when(paired, before[a]).otherwise(event(a)).alias(a) for a in attrs]]
    return is_exit | open_entry, fields


def split_at_midnight(intervals: DataFrame, start: str = "entry", end: str = "exit") -> DataFrame:
    """Cut complete intervals spanning two dates at the first midnight after ``start``.

    Part 1 runs to that midnight and part 2 from it to ``end`` (which may be
    days later); everything else passes through as part 1.
    """
    s, e = F.col(start), F.col(end)
    crosses = s.isNotNull() & e.isNotNull() & (F.to_date(s) != F.to_date(e))
    midnight = F.date_add(F.to_date(s), 1).cast("timestamp_ntz")
    parts = F.when(crosses, F.array(
        F.struct(F.lit(1).alias("part"), s.alias("_s"), midnight.alias("_e")),
        F.struct(F.lit(2).alias("part"), midnight.alias("_s"), e.alias("_e")),
    )).otherwise(F.array(F.struct(F.lit(1).alias("part"), s.alias("_s"), e.alias("_e"))))
    others = [c for c in intervals.columns if c not in (start, end)]
    out = intervals.select(*others, F.inline(parts))
    return out.withColumnRenamed("_s", start).withColumnRenamed("_e", end)
