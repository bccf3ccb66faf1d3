"""Fleet exports: nine spreadsheet layouts loaded into typed, stamped tables.

Each export has banner rows, one header row, data rows and a report stamp
(the period text) in one banner cell.  One layout-driven job serves all nine
(see ``sitebook.operators.layouts``); the morning load runs them all over the
whole folder, writes each table as an atomic replace and writes the
quarantine list of rejected files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitebook.functions import parse_date_any
from sitebook.operators.layouts import (CHECK_HEADERS, CHECK_NON_EMPTY, NUMBER, Column, Layout, apply_layout,
                                        refused_files, routed_rows, sheet_heads, typed_rows, with_layout)
from sitebook.operators.rows import stack_facts
from sitebook.sources.store import TableStore, default_store
from sitebook.sources.tables import read_table
from sitebook.sources.workbooks import decode_folder, list_workbooks, split_decoded

_DEBT_BUCKETS = ["share", "overdue", "overdue_pct", "days", "counter_debt", "expected",
                 "not_due", "d1_29", "d30_179", "d180_plus"]


def _positions(start: int, names: list[str], kind: str = NUMBER) -> list[Column]:
    return [Column(n, position=start + i, kind=kind) for i, n in enumerate(names)]


def _named(pairs: list[tuple]) -> list[Column]:
    out = []
    for p in pairs:
        header, name = p[0], p[1]
        kind = p[2] if len(p) > 2 else "text"
        occ = 1
        if isinstance(header, tuple):
            header, occ = header
        out.append(Column(name, header=header, occurrence=occ, kind=kind))
    return out


LAYOUTS: dict[str, Layout] = {
    "telematics": Layout(
        "telematics", "fleet/telematics/", 9, stamp=(4, 2), check=CHECK_NON_EMPTY,
        columns=(Column("date", position=0), Column("vehicle", position=3),
                 *_positions(6, ["mileage", "moving_hours", "hours", "fuel_level", "fuel_used",
                                 "fuel_per_hour"]))),
    "trip_sheets": Layout(
        "trip_sheets", "fleet/trip_sheets/", 4, stamp=(2, 2), check=CHECK_HEADERS,
        columns=tuple(_named([
            ("Garage No", "garage_no"), ("Driver", "driver"), ("Registrar", "registrar"),
            (("Date", 1), "date"), ("Counterparty", "counterparty"), ("Order", "order_ref"),
            ("End date", "end_date"), ("Closed by driver", "closed_by_driver"),
            ("Business trip", "business_trip"), ("Division", "division"),
            ("Organisation", "org"), (("Date", 2), "date_2"), ("Quantity", "qty", NUMBER)]))),
    "stock": Layout(
        "stock", "fleet/stock/", 10, stamp=(4, 3), check=CHECK_HEADERS,
        columns=(Column("warehouse", position=1), Column("sku", position=4),
                 Column("item", position=5), Column("finance_group", position=8),
                 Column("item_kind", position=9), Column("unit", position=10),
                 *[Column(f"{stage}_{measure}", header=header, occurrence=i + 1, kind=NUMBER)
                   for i, stage in enumerate(["opening", "in", "out", "closing"])
                   for measure, header in (("qty", "Quantity"), ("value", "Value"))])),
    "cost_items": Layout(
        "cost_items", "fleet/cost_items/", 1, stamp=None, check=CHECK_HEADERS,
        columns=tuple(_named([("Cost item", "item"), ("Group", "cost_group")]))),
    "service_costs": Layout(
        "service_costs", "fleet/service_costs/", 8, stamp=(2, 2), check=CHECK_HEADERS,
        columns=tuple(_named([("Asset", "asset"), ("Cost item", "item"),
                              ("Amount", "amount", NUMBER),
                              ("Amount excl. VAT", "amount_ex_vat", NUMBER),
                              ("Records", "records", NUMBER)]))),
    "receivables": Layout(
        "receivables", "fleet/receivables/", 21, stamp=(4, 3), check=CHECK_NON_EMPTY,
        columns=(Column("customer", position=1), Column("amount", position=8, kind=NUMBER),
                 *_positions(11, _DEBT_BUCKETS))),
    "payables": Layout(
        "payables", "fleet/payables/", 22, stamp=(4, 3), check=CHECK_NON_EMPTY,
        columns=(Column("supplier", position=1), Column("amount", position=11, kind=NUMBER),
                 *_positions(14, _DEBT_BUCKETS))),
    "vehicle_orders": Layout(
        "vehicle_orders", "fleet/vehicle_orders/", 6, stamp=(2, 2), check=CHECK_NON_EMPTY,
        columns=(*[Column(n, position=p) for p, n in zip(
            [0, 3, 4, 6, 7, 8, 9, 10, 11, 12],
            ["ownership", "vehicle_type", "order_type", "customer", "requirement", "vehicle",
             "owner", "status", "reject_reason", "order_no"])],
                 *_positions(13, ["opened", "assigned", "rejected", "done", "total"]))),
    "vehicle_costs": Layout(
        "vehicle_costs", "fleet/vehicle_costs/", 4, stamp=(2, 2), check=CHECK_HEADERS,
        columns=tuple(_named([
            ("Document", "document"), ("Counterparty", "counterparty"), ("Division", "division"),
            ("Project", "project"), ("Vehicle", "vehicle"), ("Tariff", "tariff", NUMBER),
            ("Parent type", "parent_type"), ("Day", "day"), ("Hours", "hours", NUMBER),
            ("Amount", "amount", NUMBER)]))),
}


def load_layout(sheet_rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    layout = LAYOUTS[name]
    rows, quarantine = apply_layout(sheet_rows, layout)
    return rows.select(*layout.output_columns), quarantine


@dataclass(frozen=True)
class FolderLoad:
    """The nine written tables by layout, the quarantine list and one row of control totals per layout."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame
    summary: DataFrame


TOTALS = "layout string, files long, quarantined long, row_count long, number_total double, first_date date, last_date date"
DATE_COLUMNS = ("date", "end_date", "date_2", "day")


def control_totals(layout: Layout) -> list[F.Column]:
    """Aggregates of a layout's table: its rows, the sum of all its numbers, its first and last date."""
    numbers = [F.coalesce(F.col(c.name), F.lit(0.0)) for c in layout.columns if c.kind == NUMBER]
    dates = F.array(*[parse_date_any(c.name) for c in layout.columns if c.name in DATE_COLUMNS],
                    F.lit(None).cast("date"))
    return [F.count(F.lit(1)).alias("row_count"),
            F.sum(reduce(F.Column.__add__, numbers, F.lit(0.0))).alias("number_total"),
            F.min(F.array_min(dates)).alias("first_date"), F.max(F.array_max(dates)).alias("last_date")]


def run_folder_load(spark: SparkSession, sheet_rows: DataFrame, store: TableStore | None = None,
                    files: DataFrame | None = None) -> FolderLoad:
    """Load all layouts; write each table and the quarantine list atomically.

    The rows are routed to their layouts in one pass, and each table is made
    from its own part of the result.  Control totals are taken as the tables are written.
    ``files`` names all files that should have rows; those without any are quarantined.
    """
    store = store or default_store(spark)
    layouts = list(LAYOUTS.values())
    heads = sheet_heads(sheet_rows, layouts)
    if files is not None:
        empty = with_layout(files.select("file"), layouts).join(heads.select("file"), "file", "left_anti")
        heads = heads.unionByName(empty.withColumn("reason", F.lit("no rows")), allowMissingColumns=True)
    heads = store.replace_and_read("fleet_sheets", heads)
    routed = store.replace_and_read("fleet_routed_rows", routed_rows(sheet_rows, heads, layouts), ["layout"])
    seen = {name: Observation() for name in LAYOUTS}
    written = store.replace_many({"fleet_quarantine": refused_files(heads)} | {
        f"fleet_{name}": typed_rows(routed, layout).observe(seen[name], *control_totals(layout))
        for name, layout in LAYOUTS.items()})
    refused = F.when(F.col("reason").isNotNull(), F.col("file"))
    counts = {r.layout: r for r in heads.groupBy("layout").agg(  # one row per layout
        F.count_distinct("file").alias("files"), F.count_distinct(refused).alias("quarantined")).collect()}
    totals = [(name, *((counts[name].files, counts[name].quarantined) if name in counts else (0, 0)),
               t["row_count"], t["number_total"] or 0.0, t["first_date"], t["last_date"])
              for name, t in ((name, seen[name].get) for name in LAYOUTS)]
    return FolderLoad({name: written[f"fleet_{name}"] for name in LAYOUTS}, written["fleet_quarantine"],
                      spark.createDataFrame(totals, TOTALS))


def run_workbook_folder_load(spark: SparkSession, workbook_folder: str,
                             store: TableStore | None = None) -> FolderLoad:
    """The morning load straight from a folder of ``.xlsx`` exports.

    Exports are on the first sheet.  Workbooks are decoded in parallel into sheet rows, then loaded as above.
    Files that cannot be decoded are written to ``fleet_undecodable`` and counted nowhere else.
    """
    store = store or default_store(spark)
    # Decoding is the costly step: write its output once, then split the copy.
    decoded = store.replace_and_read("fleet_decoded_workbooks", decode_folder(spark, workbook_folder, first_sheet=True))
    rows, errors = split_decoded(decoded)
    errors = store.replace_and_read("fleet_undecodable", errors)
    return run_folder_load(spark, rows, store,
                           list_workbooks(spark, workbook_folder).join(errors, "file", "left_anti"))


# -------------------------------------------------------------- reports ---

def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).alias(c)


def service_costs_by_group(service_costs: DataFrame, cost_items: DataFrame) -> DataFrame:
    """Service costs per report period and cost group (an item in two groups counts twice)."""
    lookup = (cost_items.where(F.col("item").isNotNull())
                             .select("item", "cost_group").distinct())
    joined = service_costs.join(lookup, "item", "left")
    return (joined.groupBy("report_stamp", "cost_group")
            .agg(_sum0("amount"), _sum0("amount_ex_vat"), _sum0("records"),
                 F.count(F.lit(1)).alias("row_count")))


def debt_ageing_summary(receivables: DataFrame, payables: DataFrame) -> DataFrame:
    """Receivable and payable debt by age bucket per period, footer rows left out."""
    measures = ["amount", "overdue", "not_due", "d1_29", "d30_179", "d180_plus"]
    sides = (receivables.select(F.lit("receivable").alias("side"),
                                F.col("customer").alias("party"), "report_stamp", *measures)
             .unionByName(payables.select(F.lit("payable").alias("side"),
                                          F.col("supplier").alias("party"), "report_stamp",
                                          *measures)))
    kept = sides.where(~F.coalesce(F.trim("party") == "Total", F.lit(False)))
    return (kept.groupBy("side", "report_stamp")
            .agg(F.count_distinct("party").alias("counterparties"),
                 *[_sum0(m) for m in measures]))


def stock_balance_check(stock: DataFrame, tolerance: float = 0.001) -> DataFrame:
    gap = F.col("opening_qty") + F.col("in_qty") - F.col("out_qty") - F.col("closing_qty")
    return (stock.withColumn("gap", gap)
            .where(F.col("gap").isNull() | (F.abs("gap") > tolerance))
            .select("file", "row_no", "warehouse", "sku", "item", "report_stamp", "gap"))


def fleet_fuel_by_vehicle(telematics: DataFrame) -> DataFrame:
    sums = (telematics.where(F.col("vehicle").isNotNull())
            .groupBy("vehicle", "report_stamp")
            .agg(F.count(F.lit(1)).alias("days"), _sum0("mileage"),
                 F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"), _sum0("fuel_used")))
    return sums.withColumn("fuel_per_100km", F.when(F.col("mileage") != 0,
                                                    F.col("fuel_used") / F.col("mileage") * 100))


def vehicle_order_status_totals(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("report_stamp", "ownership", "status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 *[_sum0(c) for c in ("opened", "assigned", "rejected", "done", "total")]))


def vehicle_running_costs(telematics: DataFrame, service_costs: DataFrame,
                          vehicle_costs: DataFrame) -> DataFrame:
    """Mileage, service costs and own charges per vehicle and period, with cost per kilometre."""
    stacked = stack_facts([
        telematics.select("vehicle", "report_stamp", "mileage"),
        service_costs.select(F.col("asset").alias("vehicle"), "report_stamp", F.col("amount").alias("service_cost")),
        vehicle_costs.select("vehicle", "report_stamp", F.col("amount").alias("own_cost")),
    ], ["mileage", "service_cost", "own_cost"])
    sums = (stacked.where(F.col("vehicle").isNotNull()).groupBy("vehicle", "report_stamp")
            .agg(_sum0("mileage"), _sum0("service_cost"), _sum0("own_cost")))
    return (sums.withColumn("total_cost", F.col("service_cost") + F.col("own_cost"))
            .withColumn("cost_per_km", F.when(F.col("mileage") != 0, F.col("total_cost") / F.col("mileage"))))


# ------------------------------------------------------------------ jobs ---

def _sheet_rows(spark, source_dir) -> DataFrame:
    return read_table(spark, source_dir, "sheet_rows")


def _load_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        rows, quarantine = load_layout(_sheet_rows(spark, source_dir), name)
        store = default_store(spark)
        store.replace(f"fleet_{name}_quarantine", quarantine)
        return store.replace_and_read(f"fleet_{name}", rows)
    job.__name__ = f"load_{name}_job"
    job.__doc__ = (f"Loads the {name} exports, writes the table and its quarantine list "
                   "as atomic replaces, and returns the table.")
    return job


load_telematics_job = _load_job("telematics")
load_trip_sheets_job = _load_job("trip_sheets")
load_stock_job = _load_job("stock")
load_cost_items_job = _load_job("cost_items")
load_service_costs_job = _load_job("service_costs")
load_receivables_job = _load_job("receivables")
load_payables_job = _load_job("payables")
load_vehicle_orders_job = _load_job("vehicle_orders")
load_vehicle_costs_job = _load_job("vehicle_costs")


def fleet_folder_load_job(spark, source_dir):
    load = run_folder_load(spark, _sheet_rows(spark, source_dir))
    return load.summary.select("layout", "files", "quarantined", "row_count")


def _layout_rows(spark, source_dir, name) -> DataFrame:
    return load_layout(_sheet_rows(spark, source_dir), name)[0]


def service_costs_by_group_job(spark, source_dir):
    return service_costs_by_group(_layout_rows(spark, source_dir, "service_costs"),
                                  _layout_rows(spark, source_dir, "cost_items"))


def debt_ageing_summary_job(spark, source_dir):
    return debt_ageing_summary(_layout_rows(spark, source_dir, "receivables"),
                               _layout_rows(spark, source_dir, "payables"))


def stock_balance_check_job(spark, source_dir):
    return stock_balance_check(_layout_rows(spark, source_dir, "stock"))


def fleet_fuel_by_vehicle_job(spark, source_dir):
    return fleet_fuel_by_vehicle(_layout_rows(spark, source_dir, "telematics"))


def vehicle_order_status_totals_job(spark, source_dir):
    return vehicle_order_status_totals(_layout_rows(spark, source_dir, "vehicle_orders"))


def vehicle_running_costs_job(spark, source_dir):
    return vehicle_running_costs(*[_layout_rows(spark, source_dir, name)
                                   for name in ("telematics", "service_costs", "vehicle_costs")])
