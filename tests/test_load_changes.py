"""Comparisons of two loads: small cases with known answers and round trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sitebook.plans import attendance, procurement
from sitebook.plans.procurement import MART_KEYS, MART_MEASURES


def _mart(spark, rows):
    """Mart rows of (contractor, item, est_cost); all other keys NULL, other measures 0."""
    df = spark.createDataFrame(rows, "contractor string, item string, est_cost double")
    keys = [F.col(k) if k in df.columns else F.lit(None).cast("string").alias(k) for k in MART_KEYS]
    return df.select(*keys, *[F.col(m) if m in df.columns else F.lit(0.0).alias(m) for m in MART_MEASURES])


def test_order_lines_and_receipts_do_not_multiply_each_other(spark):
    ddl = "document string, item string, cost double, doc_date date"
    d = dt.date
    orders = spark.createDataFrame([("D", "i", 60.0, d(2025, 1, 5)), ("D", "i", 40.0, None), ("D", "j", 1.0, None)], ddl)
    receipts = spark.createDataFrame([("D", "i", 30.0, d(2025, 1, 2)), ("D", "i", 30.0, None)], ddl)
    got = {r["item"]: (r.ordered_cost, r.received_cost, r.lead_days, r.state)
           for r in procurement.order_fulfilment(orders, receipts).collect()}
    assert got == {"i": (100.0, 60.0, -3, "partial"), "j": (1.0, 0.0, None, "open")}


def test_nightly_attendance_load_counts_its_three_tables(spark, odd_dir):
    counts = {r.table_name: r.row_count for r in attendance.attendance_nightly_load_job(spark, odd_dir).collect()}
    assert counts == {"org_unit_paths": attendance.org_unit_paths_job(spark, odd_dir).count(),
                      "shift_attendance": attendance.shift_rows_for(spark, odd_dir).count(),
                      "sequence_attendance": attendance.sequence_rows_for(spark, odd_dir).count()}
