"""DuckDB reference SQL for the fleet loaders and reports.

The layouts are restated here as plain SQL (1-based list positions), apart
from the Spark loader's own layout table.
"""

_NUM = ("CASE WHEN regexp_full_match({c}, '\\s*[-+]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') "
        "THEN CAST(trim({c}) AS DOUBLE) END")


def _by_position(prefix: str, header_row: int, stamp: tuple[int, int] | None,
                 columns: list[tuple[str, int, bool]]) -> str:
    """Loader SQL for a layout whose header row only has to be non-empty."""
    cols = []
    for name, pos, number in columns:
        cell = f"r.cells[{pos + 1}]"
        cols.append(f"{_NUM.format(c=cell) if number else cell} AS {name}")
    stamp_cte = stamp_col = stamp_join = ""
    if stamp:
        stamp_cte = (f", st AS (SELECT file, cells[{stamp[1] + 1}] AS report_stamp FROM r "
                     f"WHERE row_no = {stamp[0]})")
        stamp_col = ", st.report_stamp"
        stamp_join = " LEFT JOIN st USING (file)"
    return f"""
WITH r AS (SELECT * FROM sheet_rows WHERE starts_with(file, '{prefix}')),
ok AS (SELECT file FROM r WHERE row_no = {header_row}
       AND len(list_filter(cells, lambda x: x IS NOT NULL AND x <> '')) > 0){stamp_cte}
SELECT r.file, CAST(r.row_no AS INTEGER) AS row_no, {', '.join(cols)}{stamp_col}
FROM r JOIN ok USING (file){stamp_join} WHERE r.row_no > {header_row}
"""


def _by_header(prefix: str, header_row: int, stamp: tuple[int, int] | None,
               columns: list[tuple[str, object, bool]]) -> str:
    """Loader SQL for a layout that selects columns by header (name, occurrence) or position."""
    named = [(n, sel) for n, sel, _ in columns if isinstance(sel, tuple)]
    picks = [f"max(pos) FILTER (WHERE name = '{h}' AND occ = {o}) AS p_{n}" for n, (h, o) in named]
    present = " AND ".join(f"p_{n} IS NOT NULL" for n, _ in named)
    cols = []
    for name, sel, number in columns:
        cell = f"r.cells[hp.p_{name}]" if isinstance(sel, tuple) else f"r.cells[{sel + 1}]"
        cols.append(f"{_NUM.format(c=cell) if number else cell} AS {name}")
    stamp_cte = stamp_col = stamp_join = ""
    if stamp:
        stamp_cte = (f", st AS (SELECT file, cells[{stamp[1] + 1}] AS report_stamp FROM r "
                     f"WHERE row_no = {stamp[0]})")
        stamp_col = ", st.report_stamp"
        stamp_join = " LEFT JOIN st USING (file)"
    return f"""
WITH r AS (SELECT * FROM sheet_rows WHERE starts_with(file, '{prefix}')),
cells AS (SELECT file, unnest(cells) AS name, generate_subscripts(cells, 1) AS pos
          FROM r WHERE row_no = {header_row}),
numbered AS (SELECT file, name, pos, row_number() OVER (PARTITION BY file, name ORDER BY pos) AS occ
             FROM cells WHERE name IS NOT NULL AND name <> ''),
hp AS (SELECT file, {', '.join(picks)} FROM numbered GROUP BY file){stamp_cte}
SELECT r.file, CAST(r.row_no AS INTEGER) AS row_no, {', '.join(cols)}{stamp_col}
FROM r JOIN hp USING (file){stamp_join} WHERE r.row_no > {header_row} AND {present}
"""


_DEBT = ["share", "overdue", "overdue_pct", "days", "counter_debt", "expected", "not_due",
         "d1_29", "d30_179", "d180_plus"]

LOAD_TELEMATICS_SQL = _by_position("fleet/telematics/", 9, (4, 2), [
    ("date", 0, False), ("vehicle", 3, False), ("mileage", 6, True), ("moving_hours", 7, True),
    ("hours", 8, True), ("fuel_level", 9, True), ("fuel_used", 10, True),
    ("fuel_per_hour", 11, True)])

LOAD_RECEIVABLES_SQL = _by_position("fleet/receivables/", 21, (4, 3), [
    ("customer", 1, False), ("amount", 8, True),
    *[(n, 11 + i, True) for i, n in enumerate(_DEBT)]])

LOAD_PAYABLES_SQL = _by_position("fleet/payables/", 22, (4, 3), [
    ("supplier", 1, False), ("amount", 11, True),
    *[(n, 14 + i, True) for i, n in enumerate(_DEBT)]])

LOAD_VEHICLE_ORDERS_SQL = _by_position("fleet/vehicle_orders/", 6, (2, 2), [
    ("ownership", 0, False), ("vehicle_type", 3, False), ("order_type", 4, False),
    ("customer", 6, False), ("requirement", 7, False), ("vehicle", 8, False),
    ("owner", 9, False), ("status", 10, False), ("reject_reason", 11, False),
    ("order_no", 12, False), ("opened", 13, True), ("assigned", 14, True),
    ("rejected", 15, True), ("done", 16, True), ("total", 17, True)])

LOAD_TRIP_SHEETS_SQL = _by_header("fleet/trip_sheets/", 4, (2, 2), [
    ("garage_no", ("Garage No", 1), False), ("driver", ("Driver", 1), False),
    ("registrar", ("Registrar", 1), False), ("date", ("Date", 1), False),
    ("counterparty", ("Counterparty", 1), False), ("order_ref", ("Order", 1), False),
    ("end_date", ("End date", 1), False), ("closed_by_driver", ("Closed by driver", 1), False),
    ("business_trip", ("Business trip", 1), False), ("division", ("Division", 1), False),
    ("org", ("Organisation", 1), False), ("date_2", ("Date", 2), False),
    ("qty", ("Quantity", 1), True)])

LOAD_STOCK_SQL = _by_header("fleet/stock/", 10, (4, 3), [
    ("warehouse", 1, False), ("sku", 4, False), ("item", 5, False), ("finance_group", 8, False),
    ("item_kind", 9, False), ("unit", 10, False),
    ("opening_qty", ("Quantity", 1), True), ("opening_value", ("Value", 1), True),
    ("in_qty", ("Quantity", 2), True), ("in_value", ("Value", 2), True),
    ("out_qty", ("Quantity", 3), True), ("out_value", ("Value", 3), True),
    ("closing_qty", ("Quantity", 4), True), ("closing_value", ("Value", 4), True)])

LOAD_COST_ITEMS_SQL = _by_header("fleet/cost_items/", 1, None, [
    ("item", ("Cost item", 1), False), ("cost_group", ("Group", 1), False)])

LOAD_SERVICE_COSTS_SQL = _by_header("fleet/service_costs/", 8, (2, 2), [
    ("asset", ("Asset", 1), False), ("item", ("Cost item", 1), False),
    ("amount", ("Amount", 1), True), ("amount_ex_vat", ("Amount excl. VAT", 1), True),
    ("records", ("Records", 1), True)])

LOAD_VEHICLE_COSTS_SQL = _by_header("fleet/vehicle_costs/", 4, (2, 2), [
    ("document", ("Document", 1), False), ("counterparty", ("Counterparty", 1), False),
    ("division", ("Division", 1), False), ("project", ("Project", 1), False),
    ("vehicle", ("Vehicle", 1), False), ("tariff", ("Tariff", 1), True),
    ("parent_type", ("Parent type", 1), False), ("day", ("Day", 1), False),
    ("hours", ("Hours", 1), True), ("amount", ("Amount", 1), True)])

SERVICE_COSTS_BY_GROUP_SQL = f"""
WITH sc AS ({LOAD_SERVICE_COSTS_SQL}),
ci AS ({LOAD_COST_ITEMS_SQL}),
lookup AS (SELECT DISTINCT item, cost_group FROM ci WHERE item IS NOT NULL)
SELECT sc.report_stamp, lookup.cost_group, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(amount_ex_vat), 0) AS amount_ex_vat, coalesce(sum(records), 0) AS records,
       count(*) AS row_count
FROM sc LEFT JOIN lookup ON lookup.item = sc.item
GROUP BY sc.report_stamp, lookup.cost_group
"""

DEBT_AGEING_SUMMARY_SQL = f"""
WITH rc AS ({LOAD_RECEIVABLES_SQL}), pc AS ({LOAD_PAYABLES_SQL}),
s AS (SELECT 'receivable' AS side, customer AS party, report_stamp, amount, overdue, not_due,
             d1_29, d30_179, d180_plus FROM rc
      UNION ALL
      SELECT 'payable', supplier, report_stamp, amount, overdue, not_due, d1_29, d30_179,
             d180_plus FROM pc)
SELECT side, report_stamp, count(DISTINCT party) AS counterparties,
       coalesce(sum(amount), 0) AS amount, coalesce(sum(overdue), 0) AS overdue,
       coalesce(sum(not_due), 0) AS not_due, coalesce(sum(d1_29), 0) AS d1_29,
       coalesce(sum(d30_179), 0) AS d30_179, coalesce(sum(d180_plus), 0) AS d180_plus
FROM s WHERE party IS NULL OR trim(party) <> 'Total' GROUP BY side, report_stamp
"""

STOCK_BALANCE_CHECK_SQL = f"""
WITH st AS ({LOAD_STOCK_SQL}),
g AS (SELECT *, opening_qty + in_qty - out_qty - closing_qty AS gap FROM st)
SELECT file, row_no, warehouse, sku, item, report_stamp, gap FROM g
WHERE gap IS NULL OR abs(gap) > 0.001
"""

FLEET_FUEL_BY_VEHICLE_SQL = f"""
WITH t AS ({LOAD_TELEMATICS_SQL}),
s AS (SELECT vehicle, report_stamp, count(*) AS days, coalesce(sum(mileage), 0) AS mileage,
             coalesce(sum(hours), 0) AS hours, coalesce(sum(fuel_used), 0) AS fuel_used
      FROM t WHERE vehicle IS NOT NULL GROUP BY vehicle, report_stamp)
SELECT *, CASE WHEN mileage <> 0 THEN fuel_used / mileage * 100 END AS fuel_per_100km FROM s
"""

VEHICLE_ORDER_STATUS_TOTALS_SQL = f"""
WITH v AS ({LOAD_VEHICLE_ORDERS_SQL})
SELECT report_stamp, ownership, status, count(*) AS orders, coalesce(sum(opened), 0) AS opened,
       coalesce(sum(assigned), 0) AS assigned, coalesce(sum(rejected), 0) AS rejected,
       coalesce(sum(done), 0) AS done, coalesce(sum(total), 0) AS total
FROM v GROUP BY report_stamp, ownership, status
"""

VEHICLE_RUNNING_COSTS_SQL = f"""
WITH t AS ({LOAD_TELEMATICS_SQL}), s AS ({LOAD_SERVICE_COSTS_SQL}), v AS ({LOAD_VEHICLE_COSTS_SQL}),
u AS (SELECT vehicle, report_stamp, mileage, 0 AS service_cost, 0 AS own_cost FROM t
      UNION ALL SELECT asset, report_stamp, 0, amount, 0 FROM s
      UNION ALL SELECT vehicle, report_stamp, 0, 0, amount FROM v),
g AS (SELECT vehicle, report_stamp, coalesce(sum(mileage), 0) AS mileage,
             coalesce(sum(service_cost), 0) AS service_cost, coalesce(sum(own_cost), 0) AS own_cost
      FROM u WHERE vehicle IS NOT NULL GROUP BY 1, 2)
SELECT *, service_cost + own_cost AS total_cost,
       CASE WHEN mileage <> 0 THEN (service_cost + own_cost) / mileage END AS cost_per_km FROM g
"""
