"""Deep trees, changed source files, interrupted streams and other cases with known answers."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from sitebook.functions.dates import parse_date_any
from sitebook.operators.hierarchy import hierarchy_paths
from sitebook.operators.layouts import parse_number
from sitebook.plans import attendance, procurement, procurement_reports
from sitebook.sources.store import TableStore, default_store
from sitebook.streaming import gate_stream


def _copy(folder: str, *changed: str) -> str:
    """A source folder of links to another one's tables, but copies of those that a test changes."""
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(folder):
        (shutil.copyfile if name in changed else os.symlink)(f"{folder}/{name}", f"{target}/{name}")
    return target


def test_paths_reach_any_depth_and_leave_out_cycles(spark):
    chain = [(i, i - 1, str(i)) for i in range(2, 1502)]
    nodes = spark.createDataFrame([(1, 1, "top"), *chain, (9001, 9003, "a"), (9002, 9001, "b"), (9003, 9002, "c"),
                                   (9004, 9003, "tail"), (9005, 77777, "orphan")], "id long, parent_id long, name string")
    deepest = hierarchy_paths(nodes, [1]).agg(F.count("*"), F.max("depth")).first()
    assert tuple(deepest) == (1500, 1500)


def test_reports_follow_changed_source_files(spark, sf001):
    source = _copy(sf001, "estimate_lines.parquet")
    before = procurement_reports.monthly_provision_job(spark, source).agg(F.sum("est_cost")).first()[0]
    rows = spark.read.parquet(f"{sf001}/estimate_lines.parquet").withColumn("cost", F.col("cost") * 10).toPandas()
    rows.to_parquet(f"{source}/estimate_lines.parquet", coerce_timestamps="us")
    after = procurement_reports.monthly_provision_job(spark, source).agg(F.sum("est_cost")).first()[0]
    assert after > 5 * before > 0


REPORTS = ["audience_monthly_provision", "unmapped_cost_centres", "provision_amount_labels", "annual_kpis",
           "receipt_split"]

RUN_REPORTS = """
import sys
from sitebook.plans import procurement_reports
from sitebook.session import build_session
source, warehouse, *reports = sys.argv[1:]
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.sitebook.warehouse.dir": warehouse})
for name in reports:
    assert getattr(procurement_reports, f"{name}_job")(spark, source).count() > 0
"""


def test_reports_of_another_application_read_the_loaded_mart(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    procurement.run_nightly_load(spark, sf001, store)
    subprocess.run([sys.executable, "-c", RUN_REPORTS, sf001, store.root, *REPORTS], check=True, timeout=300,
                   cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert len(store.versions("procurement_mart")) == 1


def test_staging_writes_its_row_counts(spark, sf001):
    rows = procurement.stage_orders_job(spark, sf001)
    (counts,) = default_store(spark).read("load_counts_orders").collect()
    assert counts.load == "orders" and counts.matches and counts.target_rows == rows.count() == counts.source_rows


def test_gate_pairs_with_an_empty_batch_and_an_unfinished_step(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(f"{sf001}/gate_events.parquet")
    log.where("transaction_type = 'Access denied'").limit(5).coalesce(1).write.parquet(f"{folder}/in/part=1")
    run = {"source": f"{folder}/in/*/*.parquet", "static_dir": sf001, "out_root": f"{folder}/out",
           "max_files_per_trigger": 1}
    assert gate_stream.run_gate_pairs(spark, **run).count() == 0
    log.coalesce(1).write.parquet(f"{folder}/in/part=2")
    rows = gate_stream.run_gate_pairs(spark, **run).count()
    assert rows == attendance.split_for(spark, sf001).count() > 0
    last = max(os.listdir(f"{folder}/out/hours"))
    shutil.copytree(f"{folder}/out/hours/{last}", f"{folder}/out/hours/batch_id=99")  # written, but not committed
    assert gate_stream.current_pairs(spark, f"{folder}/out").count() == rows


def test_hours_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # no 02:30 on that day there
        moments = spark.sql("select timestamp_ntz'2025-03-09 02:30:15.5' m union all select timestamp_ntz'2025-03-09 03:10:00'")
        hours = moments.select(gate_stream.hour_of(F.col("m")).alias("h"))
        assert hours.dtypes == [("h", "timestamp_ntz")]
        assert sorted(r.h for r in hours.collect()) == [dt.datetime(2025, 3, 9, 2), dt.datetime(2025, 3, 9, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_written_dates_and_numbers(spark):
    df = spark.createDataFrame([("2025-12-14 00:00:00", "1.2E-3"), ("2025-12-14 08:30:00", "1E+06"), ("14.12.2025", "-"),
                                ("2025-12-14", "7")], "d string, n string")
    got = [tuple(r) for r in df.select(parse_date_any("d"), parse_number(F.col("n"))).collect()]
    day = dt.date(2025, 12, 14)
    assert got == [(day, 0.0012), (None, 1e6), (day, None), (day, 7.0)]
