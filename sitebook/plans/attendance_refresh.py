"""Keeps the shift attendance table current by rewriting only the work dates that new events touch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.plans.attendance import (PERIOD_END, PERIOD_START, SHIFT_KEYS, assign_shifts, gate_event_feed, paths_table,
                                       shift_rows)
from sitebook.sources.parts import PartedTable
from sitebook.sources.store import TableStore, default_store
from sitebook.sources.tables import read_tables

FIRST_LOAD = dt.datetime(2025, 12, 15, 5, 45)


class ShiftTable:
    """The rows of ``shift_rows`` with one part per work date, for people and org paths that stay the same."""

    def __init__(self, store: TableStore, people: DataFrame, paths: DataFrame, name: str = "shift_attendance_by_date"):
        self.people, self.paths = people, paths
        empty = store.spark.createDataFrame(
            [], "event_id long, moment timestamp_ntz, direction string, full_name string, position_name string, "
                "function_name string, path string, outstaff int")
        self.table = PartedTable(store, name, "work_date", shift_rows(assign_shifts(empty)).schema)

    def _shifts(self, events: DataFrame, start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END) -> DataFrame:
        return assign_shifts(gate_event_feed(events, self.people, self.paths, start=start, end=end))

    def refresh(self, events: DataFrame, since: dt.datetime | None = None) -> DataFrame:
        """Bring the table up to date with the gate log ``events``; ``since`` is when the last refresh read it.

        Returns one row per work date that events received from then on count
        toward: work_date, new_events, old_rows, row_count and changed_rows (new, or with another
        entry or exit).  Running it again gives the same table.
        """
        new = events if since is None else events.where(F.col("received_at") >= F.lit(since).cast("timestamp_ntz"))
        dates = self.table.store.replace_and_read(f"{self.table.name}_dates", self._shifts(new).groupBy("work_date").agg(
            F.count("*").alias("new_events")))
        first, last = dates.agg(F.min("work_date"), F.max("work_date")).first()
        before = self.table.read().join(F.broadcast(dates.select("work_date")), "work_date", "left_semi")  # one row per date
        if first is None:
            rows = self.table.read().limit(0)
        else:
            # A work date ends with the exits of the next morning.
            start = max(dt.datetime.combine(first, dt.time()), PERIOD_START)
            end = min(dt.datetime.combine(last + dt.timedelta(days=2), dt.time()), PERIOD_END)
            shifts = self._shifts(events, start, end).join(F.broadcast(dates.select("work_date")), "work_date", "left_semi")
            rows = self.table.replace(shift_rows(shifts).select(self.table.schema.names), dates.select("work_date"))
        times = ["entry", "exit"]
        old = before.select(*SHIFT_KEYS, *[F.col(c).alias(f"old_{c}") for c in times], F.lit(1).alias("old"))
        same = F.col("old").isNotNull() & F.col("entry").eqNullSafe(F.col("old_entry")) & F.col("exit").eqNullSafe(
            F.col("old_exit"))
        counts = (rows.withColumn("now", F.lit(1)).join(old, SHIFT_KEYS, "full").groupBy("work_date").agg(
            F.count("old").alias("old_rows"), F.count("now").alias("row_count"),
            F.count_if(F.col("now").isNotNull() & ~same).alias("changed_rows")))
        return dates.join(counts, "work_date", "left").fillna(0).select(
            "work_date", "new_events", "old_rows", "row_count", "changed_rows")


def attendance_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the events received before FIRST_LOAD, then all others, and returns what the second load touched."""
    t = read_tables(spark, source_dir, "gate_events", "people")
    store = TableStore(spark, default_store(spark).new_scratch("attendance_refresh"))
    shifts = ShiftTable(store, t["people"], paths_table(spark, source_dir))
    shifts.refresh(t["gate_events"].where(F.col("received_at") < F.lit(FIRST_LOAD).cast("timestamp_ntz")))
    return shifts.refresh(t["gate_events"], FIRST_LOAD)
