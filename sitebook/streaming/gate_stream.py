"""Gate jobs kept current while the gate log arrives as a stream of files.

Both jobs read the log with Structured Streaming and keep their progress in a
checkpoint folder, so a stopped job restarts from its last committed
micro-batch: nothing is lost and nothing is counted twice.  Events may arrive
up to eleven days after they happened (``LATENESS``); re-sent copies of an
event carry the same ``event_id`` and are dropped.

* ``hourly_gate_traffic`` is a windowed count with an event-time watermark;
  Spark's state store keeps the open hours, and every micro-batch writes the
  hours it changed to its own folder, so a replayed batch overwrites itself.
* ``gate_pairs`` groups each person's events by hour in the same way and pairs
  them there.  A pair can span hours, so the first and last event of an hour are
  stored beside its pairs, and only these are lined up when the result is read.

The first batch may hold years of events, so open state is kept in RocksDB on
the executors' disks, not in their memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitebook.operators.intervals import ENTRY, EXIT, pair_row
from sitebook.plans import attendance
from sitebook.session import ensure_checkpoint_dir
from sitebook.sources.tables import read_tables

LATENESS = "11 days"

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

GATE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("moment", T.TimestampNTZType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("system_code", T.StringType()),
    T.StructField("territory_type", T.StringType()),
    T.StructField("territory_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def read_gate_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """The gate log as a stream of Parquet files (``path`` is a folder or a glob)."""
    reader = spark.readStream.schema(GATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# ------------------------------------------------------------- traffic ---

def event_instant(wall_clock: F.Column) -> F.Column:
    """The wall-clock time read as UTC, as an instant; watermarks need instants.

    No session time zone is involved, so hours stay whole wall-clock hours.
    """
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, wall_clock))


def hour_of(wall_clock):
    """The full hour of a wall-clock time, without regard to any time zone."""
    within = F.make_dt_interval(mins=F.minute(wall_clock), secs=F.extract(F.lit("SECOND"), wall_clock))
    return wall_clock.cast("timestamp_ntz") - within


def traffic_counts(events: DataFrame) -> DataFrame:
    """Streaming entry and exit counts per system, territory type and hour."""
    normal = (events.where(F.col("transaction_type").isin(list(attendance.DIRECTIONS)))
              .withColumn("_event_time", event_instant(F.col("moment"))))
    unique = (normal.withWatermark("_event_time", LATENESS)
              .dropDuplicatesWithinWatermark(["event_id"]))
    return (unique.groupBy("system_code", "territory_type",
                           F.window("_event_time", "1 hour").alias("hour"),
                           hour_of(F.col("moment")).alias("hour_start"))
            .agg(F.count_if(F.col("transaction_type") == "Normal entry").alias("entries"),
                 F.count_if(F.col("transaction_type") == "Normal exit").alias("exits")))


def run_hourly_traffic(spark: SparkSession, source: str, out_root: str,
                       max_files_per_trigger: int | None = None,
                       stop_after_batches: int | None = None) -> DataFrame:
    """Process everything available (or ``stop_after_batches``), then return the current counts."""
    updates_path = f"{out_root}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("system_code", "territory_type", "hour_start", "entries", "exits")
        _overwrite(rows, f"{updates_path}/batch_id={batch_id}")

    counts = traffic_counts(read_gate_stream(spark, source, max_files_per_trigger))
    _drive(spark, counts.writeStream.outputMode("update").foreachBatch(write_batch)
           .option("checkpointLocation", f"{out_root}/_checkpoint"), stop_after_batches)
    return current_traffic(spark, updates_path)


def current_traffic(spark: SparkSession, updates_path: str) -> DataFrame:
    """The latest count of every hour: counts only grow, so the newest batch wins."""
    updates = spark.read.parquet(updates_path)
    latest = updates.groupBy("system_code", "territory_type", "hour_start").agg(
        F.max_by(F.struct("entries", "exits"), "batch_id").alias("c"))
    return latest.select("system_code", "territory_type", "hour_start", "c.entries", "c.exits")


# --------------------------------------------------------------- pairs ---

_EVENT = ("moment timestamp_ntz, event_id bigint, direction string, position_name string, path string, outstaff int, "
          "holder_row int")
_PAIR = ("entry_event_id bigint, exit_event_id bigint, entry timestamp_ntz, exit timestamp_ntz, "
         "position_name string, path string, outstaff int")
_HOURS = (f"full_name string, hour timestamp, pairs array<struct<{_PAIR}>>, "
          f"edges array<struct<{_EVENT}, open boolean>>, batch_id int")


def number_equal_holders(holders: DataFrame) -> DataFrame:
    """Holders with ``holder_row``: 1 for each, counting on where a row is repeated."""
    equal = Window.partitionBy(*holders.columns).orderBy(F.lit(1))
    return holders.withColumn("holder_row", F.row_number().over(equal))


def hourly_events(events: DataFrame, holders: DataFrame) -> DataFrame:
    """Streaming events of each person and hour, in time order; ``holders`` as from ``number_equal_holders``.

    Copies of an event are equal and fall into the same hour, so the hour's set
    of events leaves them out and no state per event is needed.
    """
    passes = (attendance.gate_passes(events).withColumn("_event_time", event_instant(F.col("moment")))
              .withWatermark("_event_time", LATENESS))
    event = F.struct("moment", "event_id", "direction", "position_name", "path", "outstaff", "holder_row")
    return (passes.join(holders, "person_id")
            .groupBy("full_name", F.window("_event_time", "1 hour").alias("hour"))
            .agg(F.array_sort(F.collect_set(event)).alias("events")))


def pair_in_hour(hours: DataFrame) -> DataFrame:
    """The pairs and orphans that an hour's events settle, and its first and last event.

    An exit that comes first and an entry that comes last depend on other
    hours: they make no row here and are marked ``open`` among the edges.
    """
    events = F.col("events")
    placed = F.transform(events, lambda e, i: F.struct(
        e.alias("event"), F.get(events, i - 1).alias("before"), F.get(events, i + 1).alias("after")))

    def is_open(p):
        direction = p["event"]["direction"]
        return (p["before"].isNull() & (direction == EXIT)) | (p["after"].isNull() & (direction == ENTRY))

    def outcome(p):
        return pair_row(lambda name: p["event"][name], p["before"], p["after"])

    settled = F.filter("placed", lambda p: ~is_open(p) & outcome(p)[0])
    ends = F.filter("placed", lambda p: p["before"].isNull() | p["after"].isNull())
    return hours.withColumn("placed", placed).select(
        "full_name", F.col("hour.start").alias("hour"),
        F.transform(settled, lambda p: F.struct(*outcome(p)[1])).alias("pairs"),
        F.transform(ends, lambda p: p["event"].withField("open", is_open(p))).alias("edges"))


def run_gate_pairs(spark: SparkSession, source: str, static_dir: str, out_root: str,
                   max_files_per_trigger: int | None = None,
                   stop_after_batches: int | None = None) -> DataFrame:
    """Process everything available (or ``stop_after_batches``), then return the current pairs.

    Spark's state store keeps the hours that late events can still reach; each
    micro-batch writes the hours it changed to its own folder.
    """
    ensure_checkpoint_dir(spark)
    static = read_tables(spark, static_dir, "people", "org_units")
    holders = attendance.card_holders(static["people"], attendance.org_unit_paths(static["org_units"]))
    holders = number_equal_holders(holders.where(F.col("full_name").isNotNull())).checkpoint()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _overwrite(pair_in_hour(batch), f"{out_root}/hours/batch_id={batch_id}")

    hours = hourly_events(read_gate_stream(spark, source, max_files_per_trigger), holders)
    _drive(spark, hours.writeStream.outputMode("update").foreachBatch(write_batch)
           .option("checkpointLocation", f"{out_root}/_checkpoint"), stop_after_batches)
    return current_pairs(spark, out_root)


def current_pairs(spark: SparkSession, out_root: str) -> DataFrame:
    """All pairs and orphans so far, cut at midnight.

    Hours only gain events, so an hour's newest batch wins.
    """
    updates = spark.read.schema(_HOURS).parquet(f"{out_root}/hours")
    newest = updates.groupBy("full_name", "hour").agg(F.max_by(F.struct("pairs", "edges"), "batch_id").alias("last"))
    edges = newest.select("full_name", F.inline("last.edges"))
    # at most two edges an hour, so one person's stay few
    in_time = Window.partitionBy("full_name").orderBy("moment", "event_id")
    event = F.struct("moment", "event_id", "direction", "position_name", "path", "outstaff")
    placed = edges.withColumns({"before": F.lag(event).over(in_time), "after": F.lead(event).over(in_time)})
    makes_row, fields = pair_row(F.col, F.col("before"), F.col("after"))
    across = placed.where(F.col("open") & makes_row).select("full_name", *fields)
    return attendance.split_intervals_at_midnight(
        newest.select("full_name", F.inline("last.pairs")).unionByName(across))


def _start(spark: SparkSession, writer):
    """Start a query with ``STATE_STORE``; a query keeps the settings it was started with."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _drive(spark: SparkSession, writer, stop_after_batches: int | None) -> None:
    """Run until all available input is processed, or stop after some batches."""
    if stop_after_batches is None:
        _start(spark, writer.trigger(availableNow=True)).awaitTermination()
        return
    query = _start(spark, writer)
    try:
        while True:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
                break
            if not query.isActive:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()


# ------------------------------------------------------------------ jobs ---

def _gate_log(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/gate_events.parquet*"


def hourly_gate_traffic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the traffic stream over the gate log in ``source_dir`` to its end."""
    from sitebook.sources.store import default_store
    out_root = default_store(spark).new_scratch("hourly_gate_traffic")
    return run_hourly_traffic(spark, _gate_log(source_dir), out_root)


def streaming_gate_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the pair stream over the gate log in ``source_dir`` to its end."""
    from sitebook.sources.store import default_store
    out_root = default_store(spark).new_scratch("streaming_gate_pairs")
    return run_gate_pairs(spark, _gate_log(source_dir), source_dir, out_root)
