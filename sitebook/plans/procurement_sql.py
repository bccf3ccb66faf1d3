"""DuckDB reference SQL for the procurement jobs.

These state each result independently of the Spark code (the early totals
use the direct double join, rules are evaluated test by test) and are run by
the tests against the same source tables, registered as views by name.
"""

MONTHS_CTE = """months(month_name, month_no) AS (VALUES
  ('January', 1), ('February', 2), ('March', 3), ('April', 4), ('May', 5), ('June', 6),
  ('July', 7), ('August', 8), ('September', 9), ('October', 10), ('November', 11),
  ('December', 12))"""


def _labelled(lines: str, rule_set: str, division: str) -> str:
    """Every line of ``lines`` with the label of its first passing rule."""
    return f"""
  SELECT l.*, (
    SELECT arg_min(label, priority) FROM (
      SELECT rule_id, priority, label,
             bool_and(CASE WHEN v IS NULL THEN allow_null
                           WHEN op = 'eq' THEN v = vals[1]
                           WHEN op = 'in' THEN list_contains(vals, v)
                           WHEN op = 'ne' THEN NOT list_contains(vals, v) END) AS ok
      FROM (SELECT rule_id, priority, label, tst.op AS op, tst."values" AS vals,
                   tst.allow_null AS allow_null,
                   CASE tst."column" WHEN 'contractor' THEN l.contractor WHEN 'site' THEN l.site
                        WHEN 'object' THEN l.object WHEN 'division' THEN {division}
                        WHEN 'plan_type' THEN l.plan_type WHEN 'item_group' THEN l.item_group
                        WHEN 'unit' THEN l.unit END AS v
            FROM (SELECT rule_id, priority, label, unnest(tests) AS tst FROM cost_rules
                  WHERE rule_set = '{rule_set}'))
      GROUP BY rule_id, priority, label) WHERE ok
  ) AS cost_centre
  FROM {lines} l"""


STAGED_ESTIMATES = (
    "SELECT plan_line_id, contractor, site, object, division, plan_type, item_group, unit, "
    "nullif(regexp_extract(period_name, '(\\d{4})', 1), '') AS year, month_name, doc_date, "
    "qty, cost, cost_centre FROM (" + _labelled("estimate_lines", "estimates",
                                               "split_part(l.division, ';', 1)") + ")")

STAGED_ORDERS = (
    "SELECT document, item, item_type, contractor, site, object, division, plan_type, "
    "item_group, unit, CAST(year(doc_date) AS VARCHAR) AS year, month_name, doc_date, qty, cost, "
    "prior_flag, planned, cost_centre FROM (" + _labelled("order_lines", "orders_receipts",
                                                          "l.division") + ")")

STAGED_RECEIPTS = (
    "SELECT document, item, contractor, site, object, division, plan_type, item_group, unit, "
    "CAST(year(doc_date) AS VARCHAR) AS year, month_name, doc_date, qty, cost, cost_centre FROM ("
    + _labelled("receipt_lines", "orders_receipts", "l.division") + ")")

STAGE_ESTIMATES_SQL = STAGED_ESTIMATES
STAGE_ORDERS_SQL = STAGED_ORDERS
STAGE_RECEIPTS_SQL = STAGED_RECEIPTS

_NZ = "CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END"

RECEIPT_PLAN_FLAGS_SQL = f"""
WITH r AS ({STAGED_RECEIPTS}),
flags AS (SELECT DISTINCT document, item, prior_flag FROM order_lines
          WHERE document IS NOT NULL AND item IS NOT NULL)
SELECT r.*, f.prior_flag FROM r LEFT JOIN flags f ON f.document = r.document AND f.item = r.item
"""

EARLY_DOCUMENT_TOTALS_SQL = f"""
WITH {MONTHS_CTE},
o AS (SELECT ol.*, m.month_no FROM order_lines ol LEFT JOIN months m
      ON m.month_name = ol.month_name),
r AS (SELECT rl.*, m.month_no FROM receipt_lines rl LEFT JOIN months m
      ON m.month_name = rl.month_name),
pairs AS (SELECT DISTINCT contractor, site FROM estimate_lines),
kept AS (SELECT o.* FROM o JOIN pairs p ON p.contractor = o.contractor AND p.site = o.site),
doc AS (SELECT document, sum({_NZ.format(c='cost')}) AS c, sum({_NZ.format(c='qty')}) AS q
        FROM receipt_lines GROUP BY document)
SELECT k.document, k.item, CAST(k.month_no AS INTEGER) AS month_no,
       sum(doc.c) AS early_cost, sum(doc.q) AS early_qty
FROM kept k
JOIN r f ON f.document = k.document AND f.item = k.item
        AND f.month_no BETWEEN 1 AND 5 AND f.month_no < k.month_no
JOIN doc ON doc.document = k.document
GROUP BY k.document, k.item, k.month_no
"""

ADVANCE_RECEIPTS_SQL = f"""
WITH {MONTHS_CTE},
qualifying AS (
  SELECT DISTINCT document FROM (
    SELECT ol.document, m.month_no, sum(ol.cost) AS s
    FROM order_lines ol JOIN months m ON m.month_name = ol.month_name
    WHERE m.month_no BETWEEN 6 AND 12 GROUP BY ol.document, m.month_no)
  WHERE s > 0 AND NOT isnan(s))
SELECT rl.document, rl.item, CAST(m.month_no AS INTEGER) AS month_no,
       sum({_NZ.format(c='rl.cost')}) AS advance_cost, sum({_NZ.format(c='rl.qty')}) AS advance_qty
FROM receipt_lines rl JOIN months m ON m.month_name = rl.month_name
WHERE m.month_no BETWEEN 1 AND 5 AND rl.document IN (SELECT document FROM qualifying)
GROUP BY rl.document, rl.item, m.month_no
"""

# The mart without row ids, written as the plain five-branch union.
_MART = f"""
WITH {MONTHS_CTE},
est AS ({STAGED_ESTIMATES}),
ord AS ({STAGED_ORDERS}),
rcv AS ({STAGED_RECEIPTS}),
ordm AS (SELECT o.*, m.month_no FROM ord o LEFT JOIN months m ON m.month_name = o.month_name),
rcvm AS (SELECT r.*, m.month_no FROM rcv r LEFT JOIN months m ON m.month_name = r.month_name),
flags AS (SELECT DISTINCT document, item, prior_flag FROM ord
          WHERE document IS NOT NULL AND item IS NOT NULL),
pairs AS (SELECT DISTINCT contractor, site FROM est),
doc AS (SELECT document, sum({_NZ.format(c='cost')}) AS c, sum({_NZ.format(c='qty')}) AS q
        FROM rcv GROUP BY document),
early AS (
  SELECT k.contractor, k.site, k.object, k.division, k.plan_type, k.item_group, k.unit, k.year,
         k.month_name, k.doc_date, k.cost_centre, k.item, k.document, k.item_type, k.planned,
         k.prior_flag, doc.c AS early_cost, doc.q AS early_qty
  FROM ordm k JOIN pairs p ON p.contractor = k.contractor AND p.site = k.site
  JOIN rcvm f ON f.document = k.document AND f.item = k.item
           AND f.month_no BETWEEN 1 AND 5 AND f.month_no < k.month_no
  JOIN doc ON doc.document = k.document),
qualifying AS (
  SELECT DISTINCT document FROM (
    SELECT document, month_no, sum(cost) AS s FROM ordm WHERE month_no BETWEEN 6 AND 12
    GROUP BY document, month_no) WHERE s > 0 AND NOT isnan(s)),
stacked AS (
  SELECT contractor, site, object, division, plan_type, item_group, unit, year, month_name,
         doc_date, cost_centre, NULL AS item, NULL AS document, NULL AS item_type,
         CAST(NULL AS INTEGER) AS planned, NULL AS prior_flag,
         {_NZ.format(c='qty')} AS est_qty, {_NZ.format(c='cost')} AS est_cost, 0.0 AS ord_qty,
         0.0 AS ord_cost, 0.0 AS rcv_qty, 0.0 AS rcv_cost, 0.0 AS early_qty, 0.0 AS early_cost,
         0.0 AS advance_qty, 0.0 AS advance_cost FROM est
  UNION ALL
  SELECT contractor, site, object, division, plan_type, item_group, unit, year, month_name,
         doc_date, cost_centre, item, document, item_type, planned, prior_flag, 0, 0,
         {_NZ.format(c='qty')}, {_NZ.format(c='cost')}, 0, 0, 0, 0, 0, 0 FROM ord
  UNION ALL
  SELECT r.contractor, r.site, r.object, r.division, r.plan_type, r.item_group, r.unit, r.year,
         r.month_name, r.doc_date, r.cost_centre, r.item, r.document, NULL, NULL, f.prior_flag,
         0, 0, 0, 0, {_NZ.format(c='r.qty')}, {_NZ.format(c='r.cost')}, 0, 0, 0, 0
  FROM rcv r LEFT JOIN flags f ON f.document = r.document AND f.item = r.item
  UNION ALL
  SELECT contractor, site, object, division, plan_type, item_group, unit, year, month_name,
         doc_date, cost_centre, item, document, item_type, planned, prior_flag, 0, 0, 0, 0, 0, 0,
         early_qty, early_cost, 0, 0 FROM early
  UNION ALL
  SELECT contractor, site, object, division, plan_type, item_group, unit, year, month_name,
         doc_date, cost_centre, item, document, NULL, NULL, NULL, 0, 0, 0, 0, 0, 0, 0, 0,
         {_NZ.format(c='qty')}, {_NZ.format(c='cost')}
  FROM rcvm WHERE month_no BETWEEN 1 AND 5 AND document IN (SELECT document FROM qualifying)),
keyed AS (
  SELECT s.* EXCLUDE (year, prior_flag),
         CASE WHEN year IS NULL THEN '' ELSE year || ' year' END AS year_label,
         CASE WHEN prior_flag = '' THEN 'no' ELSE prior_flag END AS prior_flag,
         m.month_no
  FROM stacked s LEFT JOIN months m ON m.month_name = s.month_name),
mart AS (
  SELECT contractor, site, object, division, plan_type, item_group, unit, year_label,
         month_name, CAST(month_no AS INTEGER) AS month_no, doc_date, item, document, item_type,
         planned, prior_flag, cost_centre,
         sum(est_qty) AS est_qty, sum(est_cost) AS est_cost, sum(ord_qty) AS ord_qty,
         sum(ord_cost) AS ord_cost, sum(rcv_qty) AS rcv_qty, sum(rcv_cost) AS rcv_cost,
         sum(early_qty) AS early_qty, sum(early_cost) AS early_cost,
         sum(advance_qty) AS advance_qty, sum(advance_cost) AS advance_cost
  FROM keyed
  GROUP BY contractor, site, object, division, plan_type, item_group, unit, year_label,
           month_name, month_no, doc_date, item, document, item_type, planned, prior_flag,
           cost_centre),
base AS (
  SELECT mt.month_no, mt.month_name,
         coalesce(mt.item_group || ' ' || mt.unit, coalesce(mt.unit, 'empty')) AS item_label,
         mt.cost_centre, mt.prior_flag, cc.code AS cc_code, cc.cc_group, cc.name AS cc_name,
         cc.sort_no, est_qty, est_cost, ord_qty, ord_cost, rcv_qty, rcv_cost,
         CASE WHEN prior_flag = 'no' THEN rcv_cost ELSE 0 END AS rcv_cost_in_plan,
         CASE WHEN prior_flag = 'yes' THEN rcv_cost ELSE 0 END AS rcv_cost_off_plan,
         CASE WHEN prior_flag = 'no' THEN rcv_qty ELSE 0 END AS rcv_qty_in_plan,
         CASE WHEN prior_flag = 'yes' THEN rcv_qty ELSE 0 END AS rcv_qty_off_plan
  FROM mart mt LEFT JOIN cost_centres cc
    ON len(string_split(mt.cost_centre, '_')) >= 4
   AND cc.cc_key = string_split(mt.cost_centre, '_')[3] || string_split(mt.cost_centre, '_')[4]
  WHERE mt.year_label = '2025 year')
"""

MONTHLY_PROVISION_SQL = _MART + """
SELECT month_no, month_name, CAST(sum(CAST(est_cost AS DECIMAL(38,10))) AS DOUBLE) AS est_cost, CAST(sum(CAST(ord_cost AS DECIMAL(38,10))) AS DOUBLE) AS ord_cost,
       CAST(sum(CAST(rcv_cost_in_plan AS DECIMAL(38,10))) AS DOUBLE) AS rcv_cost_in_plan, CAST(sum(CAST(rcv_cost_off_plan AS DECIMAL(38,10))) AS DOUBLE) AS rcv_cost_off_plan
FROM base WHERE month_no IS NOT NULL GROUP BY month_no, month_name
"""

_MONTHLY_LONG = " UNION ALL ".join(
    f"SELECT CAST(month_no AS INTEGER) AS month_no, '{m}' AS measure, {m} AS value FROM monthly"
    for m in ("est_cost", "ord_cost", "rcv_cost_in_plan", "rcv_cost_off_plan"))
_SHORT = ("CAST(CAST(round_even(value / {div}, 0) AS BIGINT) AS VARCHAR) || '{suffix}'")

PROVISION_AMOUNT_LABELS_SQL = _MART + f"""
, monthly AS (
  SELECT month_no, CAST(sum(CAST(est_cost AS DECIMAL(38,10))) AS DOUBLE) AS est_cost,
         CAST(sum(CAST(ord_cost AS DECIMAL(38,10))) AS DOUBLE) AS ord_cost,
         CAST(sum(CAST(rcv_cost_in_plan AS DECIMAL(38,10))) AS DOUBLE) AS rcv_cost_in_plan,
         CAST(sum(CAST(rcv_cost_off_plan AS DECIMAL(38,10))) AS DOUBLE) AS rcv_cost_off_plan
  FROM base WHERE month_no IS NOT NULL GROUP BY month_no)
, long_form AS ({_MONTHLY_LONG})
SELECT month_no, measure, value,
       replace(format('{{:,}}', CAST(round_even(value, 0) AS HUGEINT)), ',', ' ') AS full_text,
       CASE WHEN value >= 1e9 THEN {_SHORT.format(div="1e9", suffix=" bn")}
            WHEN value >= 1e6 THEN {_SHORT.format(div="1e6", suffix=" mln")}
            WHEN value >= 1e3 THEN {_SHORT.format(div="1e3", suffix=" thousand")}
            ELSE CAST(CAST(round_even(value, 0) AS BIGINT) AS VARCHAR) END AS short_text
FROM long_form
"""

ANNUAL_KPIS_SQL = _MART + """
, t AS (SELECT round_even(coalesce(CAST(sum(CAST(est_cost AS DECIMAL(38,10))) AS DOUBLE), 0), 0) AS e,
               round_even(coalesce(CAST(sum(CAST(ord_cost AS DECIMAL(38,10))) AS DOUBLE), 0), 0) AS o,
               round_even(coalesce(CAST(sum(CAST(rcv_cost_in_plan AS DECIMAL(38,10))) AS DOUBLE), 0), 0) AS i,
               round_even(coalesce(CAST(sum(CAST(rcv_cost_off_plan AS DECIMAL(38,10))) AS DOUBLE), 0), 0) AS f FROM base)
SELECT CAST(e AS BIGINT) AS est_total, CAST(o AS BIGINT) AS ord_total,
       CAST(i AS BIGINT) AS in_plan_total, CAST(f AS BIGINT) AS off_plan_total,
       CAST(CASE WHEN e = 0 THEN 0 ELSE round_even((o - e) / e * 100, 0) END AS BIGINT)
         AS ord_vs_est_pct,
       CAST(CASE WHEN o = 0 THEN 0 ELSE round_even((i - o) / o * 100, 0) END AS BIGINT)
         AS in_plan_vs_ord_pct
FROM t
"""

COST_CENTRE_VARIANCE_SQL = _MART + """
, s AS (SELECT cc_code, cc_group, cc_name, sort_no, CAST(sum(CAST(est_cost AS DECIMAL(38,10))) AS DOUBLE) AS e, CAST(sum(CAST(ord_cost AS DECIMAL(38,10))) AS DOUBLE) AS o,
               CAST(sum(CAST(rcv_cost_in_plan AS DECIMAL(38,10))) AS DOUBLE) AS i, CAST(sum(CAST(rcv_cost_off_plan AS DECIMAL(38,10))) AS DOUBLE) AS f
        FROM base WHERE cc_code IS NOT NULL AND cc_group IS NOT NULL AND cc_name IS NOT NULL
          AND sort_no IS NOT NULL
        GROUP BY cc_code, cc_group, cc_name, sort_no)
SELECT CAST(row_number() OVER (ORDER BY sort_no, cc_code, cc_group, cc_name) AS INTEGER)
         AS position, cc_code, cc_group, cc_name, sort_no,
       CAST(trunc(e) AS BIGINT) AS est_cost, CAST(trunc(o) AS BIGINT) AS ord_cost,
       CAST(trunc(i) AS BIGINT) AS in_plan_cost, CAST(trunc(f) AS BIGINT) AS off_plan_cost,
       CAST(CASE WHEN e = 0 THEN 0 ELSE round_even((o - e) / e * 100, 0) END AS BIGINT)
         AS ord_vs_est_pct,
       CAST(CASE WHEN i = 0 THEN 0 ELSE round_even((i - o) / i * 100, 0) END AS BIGINT)
         AS in_plan_vs_ord_pct
FROM s
"""

TOP_ITEMS_BY_COST_SQL = _MART + """
, s AS (SELECT item_label, CAST(sum(CAST(est_cost AS DECIMAL(38,10))) AS DOUBLE) AS est_cost, CAST(sum(CAST(ord_cost AS DECIMAL(38,10))) AS DOUBLE) AS ord_cost,
               CAST(sum(CAST(rcv_cost_in_plan AS DECIMAL(38,10))) AS DOUBLE) AS rcv_cost_in_plan, CAST(sum(CAST(rcv_cost_off_plan AS DECIMAL(38,10))) AS DOUBLE) AS rcv_cost_off_plan
        FROM base WHERE item_label IS NOT NULL GROUP BY item_label)
SELECT CAST(row_number() OVER (ORDER BY est_cost DESC, item_label) AS INTEGER) AS rank_no,
       item_label, est_cost, ord_cost, rcv_cost_in_plan, rcv_cost_off_plan
FROM s QUALIFY rank_no <= 10
"""

ITEM_SUMMARY_SQL = _MART + """
SELECT item_label, CAST(sum(CAST(est_cost AS DECIMAL(38,10))) AS DOUBLE) AS est_cost, CAST(sum(CAST(ord_cost AS DECIMAL(38,10))) AS DOUBLE) AS ord_cost,
       CAST(sum(CAST(rcv_cost_in_plan AS DECIMAL(38,10))) AS DOUBLE) AS in_plan_cost, CAST(sum(CAST(est_qty AS DECIMAL(38,10))) AS DOUBLE) AS est_qty, CAST(sum(CAST(ord_qty AS DECIMAL(38,10))) AS DOUBLE) AS ord_qty,
       CAST(sum(CAST(rcv_qty_in_plan AS DECIMAL(38,10))) AS DOUBLE) AS in_plan_qty
FROM base WHERE item_label IS NOT NULL GROUP BY item_label
"""

RECEIPT_SPLIT_SQL = _MART + """
SELECT coalesce(CAST(sum(CAST(CASE WHEN prior_flag = 'yes' THEN rcv_cost END AS DECIMAL(38,10))) AS DOUBLE), 0) AS off_plan_cost,
       coalesce(CAST(sum(CAST(CASE WHEN prior_flag = 'no' THEN rcv_cost END AS DECIMAL(38,10))) AS DOUBLE), 0) AS in_plan_cost,
       coalesce(CAST(sum(CAST(CASE WHEN prior_flag IN ('yes', 'no') THEN rcv_cost END AS DECIMAL(38,10))) AS DOUBLE), 0) AS flagged_total
FROM base
"""

UNMAPPED_COST_CENTRES_SQL = _MART + """
SELECT cost_centre, count(*) AS row_count, CAST(sum(CAST(est_cost AS DECIMAL(38,10))) AS DOUBLE) AS est_cost, CAST(sum(CAST(ord_cost AS DECIMAL(38,10))) AS DOUBLE) AS ord_cost,
       CAST(sum(CAST(rcv_cost AS DECIMAL(38,10))) AS DOUBLE) AS rcv_cost
FROM base WHERE cc_code IS NULL GROUP BY cost_centre
"""

_DEC = "CAST(sum(CAST({c} AS DECIMAL(38,10))) AS DOUBLE)"

CUMULATIVE_PROVISION_SQL = _MART + f"""
, m AS (SELECT month_no, month_name, sum(CAST(est_cost AS DECIMAL(38,10))) AS e,
               sum(CAST(ord_cost AS DECIMAL(38,10))) AS o,
               sum(CAST(rcv_cost_in_plan AS DECIMAL(38,10))) AS i,
               sum(CAST(rcv_cost_off_plan AS DECIMAL(38,10))) AS f
        FROM base WHERE month_no IS NOT NULL GROUP BY month_no, month_name)
SELECT month_no, month_name,
       CAST(nullif(sum(e) OVER w, 0) AS DOUBLE) AS cum_est_cost,
       CAST(nullif(sum(o) OVER w, 0) AS DOUBLE) AS cum_ord_cost,
       CAST(nullif(sum(i) OVER w, 0) AS DOUBLE) AS cum_in_plan_cost,
       CAST(nullif(sum(f) OVER w, 0) AS DOUBLE) AS cum_off_plan_cost
FROM m WINDOW w AS (ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_RATIO = ("CASE WHEN ord_qty = 0 THEN (CASE WHEN {q} > 0 THEN 300.0 END) "
          "WHEN {q} / ord_qty * 100 > 300 THEN 300.0 ELSE {q} / ord_qty * 100 END")

TOP_ITEMS_QUANTITY_RATIO_SQL = _MART + f"""
, s AS (SELECT item_label, {_DEC.format(c='est_cost')} AS est_cost,
               {_DEC.format(c='est_qty')} AS est_qty, {_DEC.format(c='ord_qty')} AS ord_qty,
               {_DEC.format(c='rcv_qty_in_plan')} AS in_plan_qty,
               {_DEC.format(c='rcv_qty_off_plan')} AS off_plan_qty
        FROM base WHERE item_label IS NOT NULL GROUP BY item_label),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY est_cost DESC, item_label) AS INTEGER) AS rank_no
      FROM s QUALIFY rank_no <= 10)
SELECT rank_no, item_label, est_qty, ord_qty, in_plan_qty, off_plan_qty,
       {_RATIO.format(q='est_qty')} AS est_qty_pct, {_RATIO.format(q='in_plan_qty')} AS in_plan_qty_pct,
       {_RATIO.format(q='off_plan_qty')} AS off_plan_qty_pct
FROM t
"""

OFF_PLAN_ITEMS_SQL = _MART + f"""
, s AS (SELECT item_label, {_DEC.format(c='rcv_cost_off_plan')} AS off_plan_cost,
               {_DEC.format(c='rcv_qty_off_plan')} AS off_plan_qty
        FROM base WHERE item_label IS NOT NULL GROUP BY item_label)
SELECT * FROM s WHERE round_even(off_plan_cost, 2) <> 0 OR round_even(off_plan_qty, 2) <> 0
"""

_AUDIENCE = _MART + """
, ag AS (SELECT DISTINCT audience, cc_group FROM (
           SELECT unnest(audiences) AS audience, cc_group FROM cost_centres)
         WHERE audience IS NOT NULL AND cc_group IS NOT NULL),
ab AS (SELECT ag.audience, base.* FROM base JOIN ag ON ag.cc_group = base.cc_group)
"""

AUDIENCE_MONTHLY_PROVISION_SQL = _AUDIENCE + f"""
SELECT audience, month_no, month_name, {_DEC.format(c='est_cost')} AS est_cost,
       {_DEC.format(c='ord_cost')} AS ord_cost, {_DEC.format(c='rcv_cost_in_plan')} AS rcv_cost_in_plan,
       {_DEC.format(c='rcv_cost_off_plan')} AS rcv_cost_off_plan
FROM ab WHERE month_no IS NOT NULL GROUP BY audience, month_no, month_name
"""

AUDIENCE_TOP_ITEMS_SQL = _AUDIENCE + f"""
, s AS (SELECT audience, item_label, {_DEC.format(c='est_cost')} AS est_cost,
               {_DEC.format(c='ord_cost')} AS ord_cost,
               {_DEC.format(c='rcv_cost_in_plan')} AS rcv_cost_in_plan,
               {_DEC.format(c='rcv_cost_off_plan')} AS rcv_cost_off_plan
        FROM ab WHERE item_label IS NOT NULL GROUP BY audience, item_label)
SELECT audience, CAST(row_number() OVER (PARTITION BY audience ORDER BY est_cost DESC, item_label)
                      AS INTEGER) AS rank_no,
       item_label, est_cost, ord_cost, rcv_cost_in_plan, rcv_cost_off_plan
FROM s QUALIFY rank_no <= 10
"""

RECONCILE_LOAD_COUNTS_SQL = """
SELECT 'estimates' AS load, count(*) AS source_rows, count(*) AS target_rows, true AS matches
FROM estimate_lines
UNION ALL SELECT 'orders', count(*), count(*), true FROM order_lines
UNION ALL SELECT 'receipts', count(*), count(*), true FROM receipt_lines
"""

COST_RULE_USAGE_SQL = """
WITH raw AS (
  SELECT 'estimates' AS rs, contractor, site, object, split_part(division, ';', 1) AS division,
         plan_type, item_group, unit FROM estimate_lines
  UNION ALL SELECT 'orders_receipts', contractor, site, object, division, plan_type, item_group, unit
  FROM order_lines
  UNION ALL SELECT 'orders_receipts', contractor, site, object, division, plan_type, item_group, unit
  FROM receipt_lines),
lines AS (SELECT row_number() OVER () AS rid, * FROM raw),
tests AS (SELECT rule_id, rule_set, priority, unnest(tests) AS tst FROM cost_rules),
evals AS (
  SELECT l.rid, t.rule_id, t.priority,
         bool_and(CASE
           WHEN v IS NULL THEN t.tst.allow_null
           WHEN t.tst.op = 'eq' THEN v = t.tst."values"[1]
           WHEN t.tst.op = 'in' THEN list_contains(t.tst."values", v)
           ELSE NOT list_contains(t.tst."values", v) END) AS ok
  FROM lines l JOIN tests t ON t.rule_set = l.rs,
       LATERAL (SELECT CASE t.tst."column" WHEN 'contractor' THEN l.contractor
                  WHEN 'site' THEN l.site WHEN 'object' THEN l.object
                  WHEN 'division' THEN l.division WHEN 'plan_type' THEN l.plan_type
                  WHEN 'item_group' THEN l.item_group WHEN 'unit' THEN l.unit END AS v) x
  GROUP BY l.rid, t.rule_id, t.priority),
firsts AS (SELECT rid, arg_min(rule_id, priority) AS rule_id FROM evals WHERE ok GROUP BY rid),
m AS (SELECT rule_id, count(*) AS matching FROM evals WHERE ok GROUP BY rule_id),
f AS (SELECT rule_id, count(*) AS labelled FROM firsts GROUP BY rule_id)
SELECT r.rule_id, r.rule_set, r.priority, r.label, coalesce(m.matching, 0) AS matching,
       coalesce(f.labelled, 0) AS labelled,
       coalesce(m.matching, 0) > 0 AND coalesce(f.labelled, 0) = 0 AS shadowed
FROM cost_rules r LEFT JOIN m USING (rule_id) LEFT JOIN f USING (rule_id)
"""

ORDER_FULFILMENT_SQL = f"""
WITH o AS (SELECT document, item, count(*) AS order_rows, sum({_NZ.format(c="cost")}) AS ordered_cost,
                  min(doc_date) AS first_order FROM order_lines WHERE item IS NOT NULL GROUP BY 1, 2),
r AS (SELECT document, item, count(*) AS receipt_rows, sum({_NZ.format(c="cost")}) AS received_cost,
             min(doc_date) AS first_receipt FROM receipt_lines GROUP BY 1, 2)
SELECT document, item, order_rows, coalesce(receipt_rows, 0) AS receipt_rows, ordered_cost,
       CAST(coalesce(received_cost, 0) AS DOUBLE) AS received_cost, first_order, first_receipt,
       CAST(first_receipt - first_order AS INTEGER) AS lead_days,
       CASE WHEN receipt_rows IS NULL THEN 'open' WHEN received_cost >= ordered_cost - 0.005 THEN 'complete'
            ELSE 'partial' END AS state
FROM o LEFT JOIN r USING (document, item)
"""
