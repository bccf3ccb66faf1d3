"""Hand-computed cases for the rules, marts, shifts, intervals and wearables reports."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sitebook.functions import (abbreviate_amount, capped_ratio, format_amount, null_sentinels,
                                wrap_words)
from sitebook.operators.layouts import Column, Layout, apply_layout
from sitebook.operators.rules import Rule, RuleTest, label_lines
from sitebook.plans import attendance, procurement, procurement_reports
from sitebook.sources.store import TableStore

T = dt.datetime
D = dt.date

SHARED_DDL = ("contractor string, site string, object string, division string, "
              "plan_type string, item_group string, unit string")


# ----------------------------------------------------------------- rules ---

def test_first_passing_rule_wins_and_null_fails_not_equal(spark):
    rules = [
        Rule(1, "r", 1, "first", (RuleTest("site", "eq", ("A",), False),)),
        Rule(2, "r", 2, "second", (RuleTest("site", "in", ("A", "B"), False),)),
        Rule(3, "r", 3, "third", (RuleTest("division", "ne", ("X",), False),)),
        Rule(4, "r", 4, "nullable", (RuleTest("object", "in", ("-",), True),
                                     RuleTest("site", "eq", ("C",), False))),
    ]
    lines = spark.createDataFrame(
        [("A", "D1", None), ("B", "D1", "o"), ("Z", None, None), ("C", "X", None),
         ("C", "X", "-"), ("c", "X", "x")],
        "site string, division string, object string")
    got = [r.cost_centre for r in label_lines(lines, rules).collect()]
    assert got == ["first", "second", None, "nullable", "nullable", None]


# ----------------------------------------------------------- procurement ---

def _lines(spark, rows, extra_ddl):
    return spark.createDataFrame(rows, extra_ddl)


ORDER_DDL = ("document string, item string, item_type string, " + SHARED_DDL +
             ", year string, month_name string, doc_date date, qty double, cost double, "
             "prior_flag string, planned int, cost_centre string")
RECEIPT_DDL = ("document string, item string, " + SHARED_DDL +
               ", year string, month_name string, doc_date date, qty double, cost double, "
               "cost_centre string")
ESTIMATE_DDL = ("plan_line_id bigint, " + SHARED_DDL + ", year string, month_name string, "
                "doc_date date, qty double, cost double, cost_centre string")


def _shared(site="S"):
    return ("K", site, "-", "Div", "Annual", "Pipes", "m")


def _early_case(spark, order_cost=100.0):
    orders = _lines(spark, [("D1", "A", "t", *_shared(), "2025", "July", D(2025, 7, 1), 1.0,
                             order_cost, "no", 1, "cc")], ORDER_DDL)
    receipts = _lines(spark, [
        ("D1", "A", *_shared(), "2025", "February", D(2025, 2, 1), 1.0, 10.0, "cc"),
        ("D1", "A", *_shared(), "2025", "March", D(2025, 3, 1), 2.0, 20.0, "cc"),
        ("D1", "B", *_shared(), "2025", "September", D(2025, 9, 1), 3.0, 5.0, "cc"),
    ], RECEIPT_DDL)
    estimates = _lines(spark, [(1, *_shared(), "2025", "July", D(2025, 7, 1), 1.0, 1.0, "cc")],
                       ESTIMATE_DDL)
    return orders, receipts, estimates


def test_early_document_totals_count_each_earlier_receipt(spark):
    orders, receipts, estimates = _early_case(spark)
    rows = procurement.early_document_totals(orders, receipts, estimates).collect()
    assert [(r.document, r.item, r.month_no, r.early_cost, r.early_qty) for r in rows] == [
        ("D1", "A", 7, 70.0, 12.0)]


def test_early_totals_need_an_estimated_contractor_site_pair(spark):
    orders, receipts, _ = _early_case(spark)
    other = _lines(spark, [(1, *_shared("Other"), "2025", "July", D(2025, 7, 1), 1.0, 1.0, "cc")],
                   ESTIMATE_DDL)
    assert procurement.early_document_totals(orders, receipts, other).count() == 0


def test_advance_receipts_of_documents_ordered_later(spark):
    orders, receipts, _ = _early_case(spark)
    rows = procurement.advance_receipts(receipts, orders).orderBy("month_no").collect()
    assert [(r.item, r.month_no, r.advance_cost) for r in rows] == [("A", 2, 10.0), ("A", 3, 20.0)]
    nan_orders, _, _ = _early_case(spark, order_cost=float("nan"))
    assert procurement.advance_receipts(receipts, nan_orders).count() == 0


def test_receipt_with_both_flags_counts_in_and_off_plan(spark):
    orders = _lines(spark, [
        ("D1", "A", "t", *_shared(), "2025", "May", D(2025, 5, 1), 1.0, 50.0, "yes", 1, "cc"),
        ("D1", "A", "t", *_shared(), "2025", "May", D(2025, 5, 1), 1.0, 50.0, "", 1, "cc"),
    ], ORDER_DDL)
    receipts = _lines(spark, [
        ("D1", "A", *_shared(), "2025", "May", D(2025, 5, 2), 1.0, 100.0, "cc"),
        ("D9", "A", *_shared(), "2025", "May", D(2025, 5, 2), 1.0, 7.0, "cc"),
    ], RECEIPT_DDL)
    estimates = _lines(spark, [], ESTIMATE_DDL)
    mart = procurement.aggregate_mart(procurement.stack_mart_sources(estimates, orders, receipts))
    cc = spark.createDataFrame([], "cc_key string, code string, cc_group string, name string, "
                                   "sort_no int, audiences array<string>")
    base = procurement_reports.report_base(mart.withColumn("row_id", F.lit(0)), cc)
    split = procurement_reports.receipt_split(base).collect()[0]
    assert (split.off_plan_cost, split.in_plan_cost, split.flagged_total) == (100.0, 100.0, 200.0)
    total = base.agg(F.sum("rcv_cost")).collect()[0][0]
    assert total == 207.0


def test_mart_keeps_lines_without_document_or_item(spark):
    def order(document, item, flag):
        return (document, item, None, *_shared(), "2025", "July", D(2025, 7, 1), 1.0, 50.0, flag, None, "cc")

    def receipt(document, item, cost):
        return (document, item, *_shared(), "2025", "March", D(2025, 3, 1), 1.0, cost, "cc")

    orders = _lines(spark, [order("D1", None, "yes"), order(None, "A", "yes"), order("D2", "A", None),
                            order("D2", "A", "no")], ORDER_DDL)
    receipts = _lines(spark, [receipt("D1", None, 1.0), receipt(None, "A", 10.0), receipt("D2", "A", 100.0)], RECEIPT_DDL)
    estimates = _lines(spark, [(1, *_shared(), "2025", "July", D(2025, 7, 1), 1.0, 7.0, "cc")], ESTIMATE_DDL)
    mart = procurement.aggregate_mart(procurement.stack_mart_sources(estimates, orders, receipts))
    sums = ["est_cost", "ord_cost", "rcv_cost", "early_cost", "advance_cost"]
    got = {(r.document, r.item, r.month_no, r.prior_flag): tuple(r[c] for c in sums) for r in mart.collect()}
    assert got == {
        (None, None, 7, None): (7.0, 0.0, 0.0, 0.0, 0.0),
        ("D1", None, 7, "yes"): (0.0, 50.0, 0.0, 0.0, 0.0), (None, "A", 7, "yes"): (0.0, 50.0, 0.0, 0.0, 0.0),
        ("D2", "A", 7, None): (0.0, 50.0, 0.0, 100.0, 0.0), ("D2", "A", 7, "no"): (0.0, 50.0, 0.0, 100.0, 0.0),
        ("D1", None, 3, None): (0.0, 0.0, 1.0, 0.0, 1.0), (None, "A", 3, None): (0.0, 0.0, 10.0, 0.0, 0.0),
        ("D2", "A", 3, None): (0.0, 0.0, 100.0, 0.0, 100.0), ("D2", "A", 3, "no"): (0.0, 0.0, 100.0, 0.0, 0.0)}


def test_variances_use_their_own_bases(spark):
    base = spark.createDataFrame(
        [(1, "January", "x", "1_G_1_N", "no", "1", "G", "N", 1, 0.0, 200.0, 0.0, 100.0, 0.0, 80.0,
          80.0, 0.0, 0.0, 0.0)],
        "month_no int, month_name string, item_label string, cost_centre string, "
        "prior_flag string, cc_code string, cc_group string, cc_name string, sort_no int, "
        "est_qty double, est_cost double, ord_qty double, ord_cost double, rcv_qty double, "
        "rcv_cost double, rcv_cost_in_plan double, rcv_cost_off_plan double, "
        "rcv_qty_in_plan double, rcv_qty_off_plan double")
    kpi = procurement_reports.annual_kpis(base).collect()[0]
    assert (kpi.ord_vs_est_pct, kpi.in_plan_vs_ord_pct) == (-50, -20)
    var = procurement_reports.cost_centre_variance(base).collect()[0]
    assert (var.ord_vs_est_pct, var.in_plan_vs_ord_pct) == (-50, -25)


def test_amount_labels_and_capped_ratio(spark):
    df = spark.createDataFrame([(999999.0,), (2500.0,), (-5000.0,), (1234567.5,)], "v double")
    got = [(r.full, r.short) for r in df.select(format_amount("v").alias("full"),
                                                 abbreviate_amount("v").alias("short")).collect()]
    assert got == [("999 999", "1000 thousand"), ("2 500", "2 thousand"), ("-5 000", "-5000"),
                   ("1 234 568", "1 mln")]
    ratios = spark.createDataFrame([(4.0, 1.0), (5.0, 0.0), (0.0, 0.0), (1.0, 2.0)],
                                   "n double, d double")
    assert [r[0] for r in ratios.select(capped_ratio("n", "d")).collect()] == [300.0, 300.0, None,
                                                                              50.0]


# ------------------------------------------------------------ attendance ---

FEED_DDL = ("event_id bigint, moment timestamp_ntz, direction string, person_id bigint, "
            "full_name string, position_name string, function_name string, path string, "
            "outstaff int")


def _feed(spark, events):
    rows = [(i, m, d, 1, name, "Welder", "F", "North / Org", 0)
            for i, (m, d, name) in enumerate(events, start=1)]
    return spark.createDataFrame(rows, FEED_DDL)


def test_shift_boundaries(spark):
    feed = _feed(spark, [(T(2025, 3, 5, 16, 59), "in", "a"), (T(2025, 3, 5, 17, 0), "in", "a"),
                         (T(2025, 3, 5, 9, 59), "out", "a"), (T(2025, 3, 5, 10, 0), "out", "a")])
    got = [(r.shift, r.work_date) for r in attendance.assign_shifts(feed).orderBy("event_id").collect()]
    assert got == [("Morning", D(2025, 3, 5)), ("Evening", D(2025, 3, 5)),
                   ("Evening", D(2025, 3, 4)), ("Morning", D(2025, 3, 5))]


def test_shift_attendance_latest_sides_and_wrapped_duration(spark):
    feed = _feed(spark, [(T(2025, 3, 5, 8, 0), "in", "a"), (T(2025, 3, 5, 12, 0), "in", "a"),
                         (T(2025, 3, 5, 17, 30), "out", "a"), (T(2025, 3, 6, 11, 0), "in", "b"),
                         (T(2025, 3, 6, 10, 0), "out", "b")])
    rows = {r.full_name: r for r in attendance.shift_attendance(attendance.assign_shifts(feed))
            .collect()}
    assert (rows["a"].entry, rows["a"].hhmm, rows["a"].seconds) == (T(2025, 3, 5, 12, 0), "05:30",
                                                                    19800)
    assert (rows["b"].hhmm, rows["b"].seconds) == ("23:00", -3600)
    assert rows["a"].is_yesterday and not rows["b"].is_yesterday
    assert rows["a"].average_hours == 14


def test_pairing_in_in_out_out(spark):
    feed = _feed(spark, [(T(2025, 3, 5, 8), "in", "a"), (T(2025, 3, 5, 9), "in", "a"),
                         (T(2025, 3, 5, 10), "out", "a"), (T(2025, 3, 5, 11), "out", "a")])
    rows = attendance.pair_gate_events(feed).orderBy(F.coalesce("entry", "exit")).collect()
    assert [(r.entry_event_id, r.exit_event_id) for r in rows] == [(1, None), (2, 3), (None, 4)]


def test_overnight_interval_is_split_and_both_parts_are_night(spark):
    feed = _feed(spark, [(T(2025, 3, 5, 22), "in", "a"), (T(2025, 3, 6, 6), "out", "a")])
    split = attendance.split_intervals_at_midnight(attendance.pair_gate_events(feed))
    rows = attendance.sequence_attendance(split, as_of=D(2025, 3, 6)).orderBy("part").collect()
    assert [(r.part, r.hhmm, r.shift) for r in rows] == [(1, "02:00", "night"), (2, "06:00", "night")]
    assert rows[0].is_yesterday and rows[0].average_hours == 4.0


def test_day_shift_bounds_are_inclusive(spark):
    feed = _feed(spark, [(T(2025, 3, 5, 6, 30, 0), "in", "a"), (T(2025, 3, 6, 18, 30, 0), "in", "b"),
                         (T(2025, 3, 7, 18, 30, 1), "in", "c"), (T(2025, 3, 8, 9), "out", "d")])
    split = attendance.split_intervals_at_midnight(attendance.pair_gate_events(feed))
    rows = {r.full_name: r.shift for r in attendance.sequence_attendance(split).collect()}
    assert rows == {"a": "day", "b": "day", "c": "night", "d": "night"}


def test_exit_at_midnight_gives_zero_length_second_part(spark):
    feed = _feed(spark, [(T(2025, 3, 5, 20), "in", "a"), (T(2025, 3, 6, 0, 0), "out", "a")])
    rows = attendance.split_intervals_at_midnight(attendance.pair_gate_events(feed)).orderBy("part")
    parts = [(r.entry, r.exit) for r in rows.collect()]
    assert parts == [(T(2025, 3, 5, 20), T(2025, 3, 6)), (T(2025, 3, 6), T(2025, 3, 6))]


def test_attendance_view_parts_and_categories(spark):
    rows = spark.createDataFrame(
        [("a", "Chief Engineer", "F", "North Works / Construction Co / S1 / T1", 0, "Morning",
          D(2025, 3, 5), T(2025, 3, 5, 8), None, "No exit", None, None, True, 8),
         ("b", "Welder", "F", "Unknown", 0, "Morning", D(2025, 3, 5), None, T(2025, 3, 5, 17),
          "No entry", None, None, True, 8)],
        "full_name string, position_name string, function_name string, path string, "
        "outstaff int, shift string, work_date date, entry timestamp_ntz, exit timestamp_ntz, "
        "error string, seconds bigint, hhmm string, is_yesterday boolean, average_hours bigint")
    got = {r.full_name: r for r in attendance.attendance_view(rows).collect()}
    a = got["a"]
    assert (a.site, a.org, a.section, a.category, a.workforce_type) == (
        "North Works", " Construction Co ", " S1 // T1", "managers", "own")
    assert a.entry_local == T(2025, 3, 5, 5) and a.entry_year == 2025 and a.failed_check
    b = got["b"]
    assert (b.site, b.org, b.category, b.workforce_type, b.entry_year) == (
        "Unknown", "", "workers", "subcontractor", None)


# ------------------------------------------------------------- wearables ---

ASSIGN_DDL = ("employee_id bigint, name string, profession string, project string, org string, "
              "assign_time timestamp_ntz, return_time timestamp_ntz, shift string, manager string")
ACTIVITY_DDL = "employee_id bigint, start_date timestamp_ntz, activity_type string, activity_time string"
PEOPLE_DDL = "person_id bigint, has_smartwatch int"


def test_wrap_words_two_per_line(spark):
    df = spark.createDataFrame([("Ivanov  Ivan Ivanovich",), (None,), ("One",)], "n string")
    assert [r[0] for r in df.select(wrap_words("n")).collect()] == ["Ivanov Ivan\nIvanovich", "", "One"]


# ----------------------------------------------------------------- fleet ---

def test_repeated_and_blank_headers_resolve_by_occurrence_and_position(spark):
    layout = Layout("stock", "fleet/stock/", 2, stamp=(1, 1), columns=(
        Column("warehouse", position=1),
        *[Column(f"q{i}", header="Quantity", occurrence=i, kind="number") for i in range(1, 5)]))
    rows = spark.createDataFrame([
        ("fleet/stock/a.xlsx", "Sheet1", 1, [None, "Period: May"]),
        ("fleet/stock/a.xlsx", "Sheet1", 2, ["No.", None, "Quantity", "Quantity", "Quantity",
                                             "Quantity"]),
        ("fleet/stock/a.xlsx", "Sheet1", 3, [None, "W1", "1", "n/a", "-", " 4.5 "]),
        ("fleet/stock/b.xlsx", "Sheet1", 2, ["Quantity"]),
        ("fleet/stock/b.xlsx", "Sheet1", 3, [None, "W2", "1"]),
    ], "file string, sheet string, row_no int, cells array<string>")
    loaded, quarantine = apply_layout(rows, layout)
    got = [(r.warehouse, r.q1, r.q2, r.q3, r.q4, r.report_stamp) for r in loaded.collect()]
    assert got == [("W1", 1.0, None, None, 4.5, "Period: May")]
    assert [r.file for r in quarantine.collect()] == ["fleet/stock/b.xlsx"]


def test_sheets_of_one_file_keep_their_own_headers_and_stamps(spark):
    layout = Layout("x", "x/", 2, stamp=(1, 0), columns=(Column("a", header="A"),))
    rows = spark.createDataFrame([
        ("x/1.xlsx", "S1", 1, ["May"]), ("x/1.xlsx", "S1", 2, ["A", "B"]), ("x/1.xlsx", "S1", 3, ["1", "2"]),
        ("x/1.xlsx", "S2", 1, ["June"]), ("x/1.xlsx", "S2", 2, ["B", "A"]), ("x/1.xlsx", "S2", 3, ["3", "4"]),
    ], "file string, sheet string, row_no int, cells array<string>")
    loaded, quarantine = apply_layout(rows, layout)
    assert sorted((r.a, r.report_stamp) for r in loaded.collect()) == [("1", "May"), ("4", "June")]
    assert quarantine.isEmpty()


def test_directory_category_overrides_keywords(spark):
    rows = spark.createDataFrame(
        [("Chief Welder",), (" Site Foreman ",), ("Guard",), (None,)], "position_name string")
    directory = spark.createDataFrame(
        [("chief welder", "workers"), ("site foreman", "specialists"), ("guard", "")],
        "position string, category string")
    got = [r.category for r in attendance.with_job_category(rows, directory)
           .orderBy(F.col("position_name").asc_nulls_last()).collect()]
    assert got == ["specialists", "workers", "workers", ""]


def test_placeholders_become_null(spark):
    df = spark.createDataFrame([("-",), ("nan",), ("x",), (None,), ("",)], "v string")
    assert [r[0] for r in df.select(null_sentinels("v")).collect()] == [None, None, "x", None, None]


def test_store_creates_a_missing_table_with_its_schema(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    table = store.ensure("t", "a bigint, b string")
    assert table.count() == 0 and table.columns == ["a", "b"]
    store.replace("t", spark.createDataFrame([(1, "x")], "a bigint, b string"))
    assert store.ensure("t", "a bigint, b string").count() == 1
