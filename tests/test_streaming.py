"""Streaming gate jobs: stopped and restarted runs end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from sitebook.plans import attendance
from sitebook.streaming import gate_stream
from tests.compare import assert_frames_equal


def _landing_folder(spark, source_dir: str, slices: int = 5) -> str:
    """Write the gate log as files in arrival (received_at) order, one file per slice."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    log = spark.read.parquet(f"{source_dir}/gate_events.parquet")
    # A single ordered window is fine for this small test log.
    ranked = log.withColumn("_slice", F.ntile(slices).over(
        Window.orderBy("received_at", "event_id")))
    for i in range(1, slices + 1):
        (ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part={i:03d}"))
    return folder + "/*/*.parquet"


def test_hourly_traffic_survives_restart(spark, sf001):
    source = _landing_folder(spark, sf001)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    gate_stream.run_hourly_traffic(spark, source, out, max_files_per_trigger=1,
                                   stop_after_batches=2)
    result = gate_stream.run_hourly_traffic(spark, source, out, max_files_per_trigger=1)
    events = attendance.dedupe_events(spark.read.parquet(f"{sf001}/gate_events.parquet"))
    expected = (events.where(F.col("transaction_type").isin("Normal entry", "Normal exit"))
                .groupBy("system_code", "territory_type",
                         F.date_trunc("hour", "moment").alias("hour_start"))
                .agg(F.count_if(F.col("transaction_type") == "Normal entry").alias("entries"),
                     F.count_if(F.col("transaction_type") == "Normal exit").alias("exits")))
    assert_frames_equal(result, expected)


def test_gate_pairs_survive_restart(spark, sf001):
    source = _landing_folder(spark, sf001)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    gate_stream.run_gate_pairs(spark, source, sf001, out, max_files_per_trigger=1,
                               stop_after_batches=2)
    result = gate_stream.run_gate_pairs(spark, source, sf001, out, max_files_per_trigger=1)
    expected = attendance.split_for(spark, sf001)
    assert_frames_equal(result, expected)


def test_gate_pairs_match_batch_on_odd_rows_in_many_batches(spark, odd_dir):
    """NULLs, copies and repeated keys, fed in many small micro-batches."""
    source = _landing_folder(spark, odd_dir, slices=12)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = gate_stream.run_gate_pairs(spark, source, odd_dir, out, max_files_per_trigger=1)
    expected = attendance.split_for(spark, odd_dir)
    assert_frames_equal(result, expected)


def test_gate_pairs_keep_state_per_hour_on_disk(spark):
    """Copies of events and repeated card holders, with one state store that holds hours, not single events."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = [(i, dt.datetime(2025, 3, 5, hour, 10), person, kind, "SYS-NORTH", "turnstile", 1,
            dt.datetime(2025, 3, 5, hour, 11)) for i, hour, person, kind in
           [(1, 8, 1, "Normal entry"), (1, 8, 1, "Normal entry"), (2, 8, 2, "Normal entry"), (3, 17, 1, "Normal exit"),
            (4, 18, 2, "Normal exit"), (3, 17, 1, "Normal exit"), (5, 19, 1, "Normal entry")]]
    people = [(1, "A", "B", "C", 2, "Welder", "F", 0), (2, "D", "E", "F", 2, "Guard", "F", 1),
              (2, "D", "E", "F", 2, "Guard", "F", 1)]
    spark.createDataFrame(log, gate_stream.GATE_SCHEMA).write.parquet(f"{folder}/gate_events.parquet")
    spark.createDataFrame(people, "person_id long, last_name string, first_name string, middle_name string, "
                                  "org_id long, position_name string, function_name string, outstaff int"
                          ).write.parquet(f"{folder}/people.parquet")
    spark.createDataFrame([(1, None, "top"), (2, 1, "North")], "id long, parent_id long, name string"
                          ).write.parquet(f"{folder}/org_units.parquet")
    result = gate_stream.run_gate_pairs(spark, f"{folder}/gate_events.parquet", folder, f"{folder}/out")
    rows = sorted((r.full_name, r.entry_event_id or 0, r.exit_event_id or 0) for r in result.collect())
    assert rows == [("A B C", 1, 3), ("A B C", 5, 0), ("D E F", 0, 4), ("D E F", 2, 0), ("D E F", 2, 4)]
    assert os.listdir(f"{folder}/out/_checkpoint/state") == ["0"]
    assert glob.glob(f"{folder}/out/_checkpoint/state/0/*/*.zip")
