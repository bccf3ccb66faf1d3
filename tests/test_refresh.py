"""Refreshing single work dates equals a full load and leaves all other dates alone."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sitebook.plans import attendance, attendance_refresh
from sitebook.sources.parts import PartedTable
from sitebook.sources.store import TableStore
from sitebook.sources.tables import read_tables
from tests.compare import duckdb_rows


def new_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_parts_are_replaced_alone(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("b", 3, "z"), ("c", 4, "w")], "day string, n int, t string")
    table = PartedTable(new_store(spark), "log", "day", rows.schema)
    assert table.read().count() == 0
    table.replace(rows, rows.select("day"))
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, rows.collect()))
    files = set(glob.glob(f"{table.root}/*/day=a/*.parquet"))
    # b gets other rows, c loses all of its own
    new = rows.where("n = 2").withColumn("n", F.lit(9))
    parts = spark.createDataFrame([("b",), ("c",), ("new",)], "day string")
    assert [tuple(r) for r in table.replace(new, parts).collect()] == [("b", 9, "y")]
    assert sorted(map(tuple, table.read().collect())) == [("a", 1, "x"), ("b", 9, "y")]
    assert set(glob.glob(f"{table.root}/*/day=a/*.parquet")) == files
    # a write that stopped before its commit is never seen
    os.makedirs(f"{table.root}/write=stopped")
    rows.where("n = 1").write.partitionBy("day").mode("append").parquet(f"{table.root}/write=stopped")
    assert table.read().count() == 2


CHANGES_SQL = """
WITH changed AS (SELECT * FROM read_parquet('{before}/*.parquet')), now AS (SELECT * FROM read_parquet('{after}/*.parquet'))
SELECT work_date, count(*) FILTER (NOT EXISTS (
  SELECT 1 FROM changed b WHERE b.full_name = n.full_name AND b.position_name = n.position_name AND b.path = n.path
   AND b.function_name = n.function_name AND b.outstaff = n.outstaff AND b.shift = n.shift AND b.work_date = n.work_date
   AND b.entry IS NOT DISTINCT FROM n.entry AND b.exit IS NOT DISTINCT FROM n.exit)) AS changed, count(*) AS rows
FROM now n GROUP BY work_date
"""


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_refreshed_table_equals_a_full_load(spark, request, folder):
    source = request.getfixturevalue(folder)
    t = read_tables(spark, source, "gate_events", "people")
    paths, store = attendance.paths_table(spark, source), new_store(spark)
    shifts = attendance_refresh.ShiftTable(store, t["people"], paths)
    cut = attendance_refresh.FIRST_LOAD
    early = t["gate_events"].where(F.col("received_at") < F.lit(cut).cast("timestamp_ntz"))

    def full(events):
        return attendance.shift_rows(attendance.assign_shifts(attendance.gate_event_feed(events, t["people"], paths)))

    first = {r.work_date: r for r in shifts.refresh(early).collect()}
    assert all(r.old_rows == 0 and r.changed_rows == r.row_count for r in first.values())
    before, after = store.replace("before", full(early)), store.replace("after", full(t["gate_events"]))
    got = {r.work_date: r for r in shifts.refresh(t["gate_events"], cut).collect()}
    expected = spark.read.parquet(after)
    table = shifts.table.read()
    assert table.exceptAll(expected.select(table.columns)).isEmpty() and table.count() == expected.count()
    new = attendance.assign_shifts(attendance.gate_event_feed(
        t["gate_events"].where(F.col("received_at") >= F.lit(cut).cast("timestamp_ntz")), t["people"], paths))
    assert {d: r.new_events for d, r in got.items()} == {
        r.work_date: r["count"] for r in new.groupBy("work_date").count().collect()}
    _, rows = duckdb_rows(CHANGES_SQL.format(before=before, after=after), source)
    assert all((got[d].changed_rows, got[d].row_count) == (changed, n) if d in got else changed == 0 for d, changed, n in rows)
    assert all(r.old_rows == (first[d].row_count if d in first else 0) for d, r in got.items())
    # nothing new: no date is touched
    assert shifts.refresh(early, cut).count() == 0 and shifts.table.read().count() == expected.count()
