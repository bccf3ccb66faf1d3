"""DuckDB reference SQL for the checks on orders and receipts."""

from sitebook.plans.purchase_checks import LINE_COLUMNS, LINE_TABLES

_COST = "CASE WHEN cost IS NULL OR isnan(cost) THEN 0 ELSE cost END"

DOCUMENT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT *, {_COST} AS c, EXISTS (SELECT 1 FROM receipt_lines r WHERE r.document = l.document AND r.item = l.item)
           AS matched FROM order_lines l),
r AS (SELECT *, {_COST} AS c, EXISTS (SELECT 1 FROM order_lines o WHERE o.document = l.document AND o.item = l.item)
      AS matched FROM receipt_lines l)
SELECT document, CAST(sum(o) AS BIGINT) AS order_rows, CAST(sum(r) AS BIGINT) AS receipt_rows,
       sum(o * c) AS ordered_cost, sum(r * c) AS received_cost,
       sum(CASE WHEN matched THEN 0 ELSE o * c END) AS undelivered_cost,
       sum(CASE WHEN matched THEN 0 ELSE r * c END) AS unordered_cost
FROM (SELECT document, c, matched, 1 AS o, 0 AS r FROM o UNION ALL SELECT document, c, matched, 0, 1 FROM r)
GROUP BY document
"""

_GOOD = "{t}.qty > 0 AND NOT isnan({t}.qty) AND {t}.cost > 0 AND NOT isnan({t}.cost)"

ORDER_PRICE_CHECK_SQL = f"""
WITH o AS (SELECT row_number() OVER () AS id, * FROM order_lines),
p AS (SELECT o.id, count(*) AS n, sum(r.cost) / sum(r.qty) AS price
      FROM o JOIN receipt_lines r ON r.item = o.item AND r.unit = o.unit
       AND r.doc_date BETWEEN o.doc_date - 365 AND o.doc_date - 1
      WHERE {_GOOD.format(t='r')} GROUP BY o.id),
u AS (SELECT *, CASE WHEN {_GOOD.format(t='o')} THEN cost / qty END AS unit_price FROM o)
SELECT document, item, unit, doc_date, qty, cost, unit_price, coalesce(n, 0) AS purchases, price AS paid_price,
       unit_price / price AS price_ratio
FROM u LEFT JOIN p USING (id)
"""


def _missing(column: str) -> str:
    if column == "doc_date":
        return "doc_date IS NULL"
    if column in ("qty", "cost"):
        return f"{column} IS NULL OR isnan({column})"
    if column == "month_name":
        return ("month_name IS NULL OR month_name NOT IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', "
                "'August', 'September', 'October', 'November', 'December')")
    return f"{column} IS NULL OR trim({column}) IN ('', '-', ';', 'None', 'Unknown')"


PROCUREMENT_SOURCE_GAPS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS source, '{column}' AS column_name, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table} WHERE {_missing(column)}) AS missing,
       (SELECT coalesce(sum({_COST}), 0.0) FROM {table} WHERE {_missing(column)}) AS missing_cost,
       (SELECT count(*) FROM {table}_before) AS previous_row_count,
       (SELECT count(*) FROM {table}_before WHERE {_missing(column)}) AS previous_missing
""" for table in LINE_TABLES for column in LINE_COLUMNS)
