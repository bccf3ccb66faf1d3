"""DuckDB reference SQL for the wearables jobs (report date 2025-12-15)."""

from sitebook.plans.attendance_sql import _FEED

_ACTIVITY = """
WITH h AS (SELECT DISTINCT employee_id, name, profession, project, org, assign_time, return_time,
                  shift, manager FROM watch_assignments),
a AS (
  SELECT employee_id, CAST(start_date AS DATE) AS d, activity_type,
         CASE WHEN regexp_full_match(trim(activity_time), '\\d{1,2}:\\d{2}:\\d{2}')
                   AND CAST(split_part(trim(activity_time), ':', 1) AS INTEGER) < 24
                   AND CAST(split_part(trim(activity_time), ':', 2) AS INTEGER) < 60
                   AND CAST(split_part(trim(activity_time), ':', 3) AS INTEGER) < 60
              THEN CAST(split_part(trim(activity_time), ':', 1) AS INTEGER) * 3600
                   + CAST(split_part(trim(activity_time), ':', 2) AS INTEGER) * 60
                   + CAST(split_part(trim(activity_time), ':', 3) AS INTEGER) END AS s
  FROM activity_log WHERE activity_type IN ('Break', 'Movements', 'Work')),
adj AS (
  SELECT employee_id, d, activity_type,
         CASE WHEN s > 21600 THEN s - CASE activity_type WHEN 'Break' THEN 3070
                                      WHEN 'Movements' THEN 350 ELSE 180 END ELSE s END AS s
  FROM a),
daily AS (
  SELECT employee_id, d,
         max(s) FILTER (WHERE activity_type = 'Break') AS b,
         max(s) FILTER (WHERE activity_type = 'Movements') AS m,
         max(s) FILTER (WHERE activity_type = 'Work') AS w
  FROM adj GROUP BY employee_id, d),
j AS (
  SELECT CAST(h.assign_time AS DATE) AS work_date, h.*,
         CAST(coalesce(p.has_smartwatch, 0) AS INTEGER) AS has_smartwatch,
         CAST(coalesce(daily.b, 0) AS BIGINT) AS break_seconds,
         CAST(coalesce(daily.m, 0) AS BIGINT) AS movements_seconds,
         CAST(coalesce(daily.w, 0) AS BIGINT) AS work_seconds
  FROM h LEFT JOIN daily ON daily.employee_id = h.employee_id
                        AND daily.d = CAST(h.assign_time AS DATE)
  LEFT JOIN people p ON p.person_id = h.employee_id),
activity AS (
  SELECT *, break_seconds + movements_seconds + work_seconds AS total_seconds FROM j),
act AS (
  SELECT *,
    CAST(CASE WHEN total_seconds = 0 THEN 0 ELSE round_even(break_seconds * 100.0 / total_seconds, 0) END AS INTEGER) AS break_pct,
    CAST(CASE WHEN total_seconds = 0 THEN 0 ELSE round_even(movements_seconds * 100.0 / total_seconds, 0) END AS INTEGER) AS movements_pct,
    CAST(CASE WHEN total_seconds = 0 THEN 0 ELSE round_even(work_seconds * 100.0 / total_seconds, 0) END AS INTEGER) AS work_pct,
    CASE WHEN total_seconds = 0 THEN 0 ELSE 100 END AS total_pct
  FROM activity)
"""

ACTIVITY_BY_ASSIGNMENT_SQL = _ACTIVITY + "SELECT * FROM act"

_INVENTORY = """
inv_rows AS (
  SELECT *, coalesce(try_strptime(trim(dt), '%Y-%m-%d'), try_strptime(trim(dt), '%d.%m.%Y'),
                     try_strptime(trim(dt), '%Y-%m-%d %H:%M:%S'))::DATE AS d
  FROM device_sheets),
kept AS (SELECT * FROM inv_rows WHERE d <= DATE '2025-12-14' AND project IS NOT NULL),
inventory AS (
  SELECT o.d AS dt, o.project, o.org, CAST(coalesce(o.required, 0) AS INTEGER) AS required,
         CAST(coalesce(p.stock, 0) AS INTEGER) AS stock,
         CAST(coalesce(p.no_bumper, 0) AS INTEGER) AS no_bumper,
         CAST(coalesce(p.damaged, 0) AS INTEGER) AS damaged,
         CAST(coalesce(p.lost, 0) AS INTEGER) AS lost,
         CAST(coalesce(p.charging_faults, 0) AS INTEGER) AS charging_faults,
         CAST(coalesce(p.technical_faults, 0) AS INTEGER) AS technical_faults
  FROM (SELECT * FROM kept WHERE sheet = 'DailyTable2') o
  LEFT JOIN (SELECT * FROM kept WHERE sheet = 'DailyTable1') p
    ON p.d = o.d AND p.project = o.project)
"""

DEVICE_INVENTORY_SQL = "WITH" + _INVENTORY + "SELECT * FROM inventory"

_BASE = _ACTIVITY + "," + _INVENTORY + """,
base AS (
  SELECT 'assignment' AS source, work_date AS dt, project, org, employee_id, name AS full_name,
         manager, profession, shift, has_smartwatch, assign_time, return_time,
         CASE WHEN return_time IS NULL THEN 1 ELSE 0 END AS not_returned, break_seconds,
         movements_seconds, work_seconds, total_seconds, break_pct, movements_pct, work_pct,
         CAST(NULL AS INTEGER) AS required, CAST(NULL AS INTEGER) AS stock,
         CAST(NULL AS INTEGER) AS no_bumper, CAST(NULL AS INTEGER) AS damaged,
         CAST(NULL AS INTEGER) AS lost, CAST(NULL AS INTEGER) AS charging_faults,
         CAST(NULL AS INTEGER) AS technical_faults
  FROM act
  UNION ALL
  SELECT 'inventory', dt, project, org, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 0, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL, required, stock, no_bumper, damaged, lost,
         charging_faults, technical_faults
  FROM inventory)
"""

WEARABLES_BASE_SQL = _BASE + "SELECT * FROM base"

DEVICE_BALANCE_SQL = _BASE + """,
y AS (SELECT * FROM base WHERE dt = DATE '2025-12-14'),
agg AS (
  SELECT project, coalesce(max(stock), 0) AS stock, coalesce(max(damaged), 0) AS damaged,
         coalesce(max(lost), 0) AS lost,
         coalesce(sum(no_bumper) FILTER (WHERE source = 'inventory'), 0) AS no_bumper,
         coalesce(sum(not_returned) FILTER (WHERE source = 'assignment'), 0) AS not_returned,
         count(*) FILTER (WHERE source = 'assignment' AND assign_time IS NOT NULL) AS issued,
         coalesce(sum(has_smartwatch), 0) AS monitored
  FROM y GROUP BY project),
p AS (SELECT * FROM (VALUES ('Project Aster'), ('Project Borealis')) t(project)),
r AS (
  SELECT p.project, CAST(coalesce(stock, 0) AS BIGINT) AS stock,
         CAST(coalesce(not_returned, 0) AS BIGINT) AS not_returned,
         CAST(coalesce(no_bumper, 0) AS BIGINT) AS no_bumper,
         CAST(coalesce(damaged, 0) AS BIGINT) AS damaged, CAST(coalesce(lost, 0) AS BIGINT) AS lost,
         CAST(coalesce(issued, 0) AS BIGINT) AS issued,
         CAST(coalesce(monitored, 0) AS BIGINT) AS monitored
  FROM p LEFT JOIN agg USING (project))
SELECT *, greatest(monitored - issued, 0) AS no_show,
       stock - not_returned - damaged - lost - issued - greatest(monitored - issued, 0) AS unclaimed
FROM r
"""

ISSUANCE_BY_ORG_SQL = _BASE + """,
g AS (
  SELECT project, org,
         CAST(CASE WHEN project = 'Project Borealis' THEN count(DISTINCT assign_time)
                   ELSE count(assign_time) END AS BIGINT) AS issued,
         CAST(coalesce(sum(coalesce(has_smartwatch, 0)), 0) AS BIGINT) AS monitored
  FROM base WHERE dt = DATE '2025-12-14' AND org IS NOT NULL GROUP BY project, org),
nonzero AS (SELECT project, org, issued, monitored, monitored - issued AS gap FROM g
            WHERE issued <> 0 OR monitored <> 0 OR monitored - issued <> 0),
p AS (SELECT * FROM (VALUES ('Project Aster'), ('Project Borealis')) t(project))
SELECT * FROM nonzero
UNION ALL
SELECT p.project, 'TOTAL', CAST(coalesce(sum(issued), 0) AS BIGINT),
       CAST(coalesce(sum(monitored), 0) AS BIGINT), CAST(coalesce(sum(gap), 0) AS BIGINT)
FROM p LEFT JOIN nonzero USING (project) GROUP BY p.project
"""

ISSUANCE_PLAN_VS_FACT_SQL = _BASE + """
SELECT project, dt,
       CAST(coalesce(max(stock - damaged - lost) FILTER (WHERE source = 'inventory'), 0) AS BIGINT) AS plan,
       CAST(count(*) FILTER (WHERE source = 'assignment' AND assign_time IS NOT NULL) AS BIGINT) AS fact
FROM base WHERE dt BETWEEN DATE '2025-12-01' AND DATE '2025-12-14' GROUP BY project, dt
"""

WORK_SHARE_TREND_SQL = _BASE + """,
pd AS (
  SELECT project, dt, org, employee_id, avg(work_pct) AS m FROM base
  WHERE source = 'assignment' AND work_pct > 0 AND org IS NOT NULL AND dt <= DATE '2025-12-14'
  GROUP BY ALL),
cur AS (SELECT project, dt, org, round_even(avg(m), 0) AS current_pct FROM pd
        WHERE dt >= DATE '2025-12-01' GROUP BY ALL),
prev AS (SELECT project, org, round_even(avg(m), 0) AS previous_pct FROM pd
         WHERE dt BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' GROUP BY ALL)
SELECT cur.project, cur.dt, cur.org, CAST(current_pct AS DOUBLE) AS current_pct,
       CAST(coalesce(previous_pct, 0) AS DOUBLE) AS previous_pct
FROM cur LEFT JOIN prev USING (project, org)
"""

_LOW = """break_seconds > 0 AND movements_seconds > 0 AND work_seconds > 0 AND break_pct > 0
  AND movements_pct > 0 AND work_pct > 0 AND (work_pct < 15 OR break_pct > 60)"""

LOW_ACTIVITY_DAILY_SQL = _BASE + f"""
SELECT project, dt, count(*) AS row_count FROM base
WHERE source = 'assignment' AND dt BETWEEN DATE '2025-12-01' AND DATE '2025-12-14' AND {_LOW}
GROUP BY project, dt
"""

UNRETURNED_DEVICES_SQL = _BASE + """,
d AS (SELECT DISTINCT project, full_name, manager, org FROM base
      WHERE dt = DATE '2025-12-14' AND not_returned = 1)
SELECT project, CAST(row_number() OVER (PARTITION BY project ORDER BY full_name NULLS LAST,
                                         manager NULLS LAST, org NULLS LAST) AS INTEGER) AS position,
       full_name, manager, org
FROM d
"""

LOW_ACTIVITY_DETAIL_SQL = _BASE + f""",
d AS (SELECT *, list_filter(string_split_regex(trim(full_name), '\\s+'), lambda w: w <> '') AS w
      FROM base WHERE source = 'assignment' AND dt = DATE '2025-12-14'
        AND full_name IS NOT NULL AND {_LOW})
SELECT project,
       CAST(row_number() OVER (PARTITION BY project ORDER BY full_name, employee_id, assign_time)
            AS INTEGER) AS position,
       full_name,
       array_to_string(list_transform(range(0, CAST(ceil(len(w) / 2) AS BIGINT)),
                                      lambda i: array_to_string(w[2 * i + 1:2 * i + 2], ' ')),
                       chr(10)) AS name_lines,
       org, manager, profession, shift, employee_id, assign_time, work_seconds, movements_seconds,
       break_seconds, work_pct, movements_pct, break_pct,
       work_pct + movements_pct + break_pct AS total_pct
FROM d
"""

WATCH_COVERAGE_SQL = _FEED + """,
e AS (SELECT DISTINCT CAST(moment AS DATE) AS d, person_id FROM feed WHERE direction = 'in'),
w AS (SELECT DISTINCT CAST(assign_time AS DATE) AS d, employee_id AS person_id FROM watch_assignments),
due AS (SELECT e.d, e.person_id, w.person_id IS NOT NULL AS got
        FROM e JOIN people p ON p.person_id = e.person_id AND p.has_smartwatch = 1
        LEFT JOIN w ON w.d = e.d AND w.person_id = e.person_id)
SELECT d AS work_date, (SELECT count(*) FROM due WHERE due.d = days.d) AS on_site,
       (SELECT count(*) FROM due WHERE due.d = days.d AND got) AS with_watch,
       (SELECT count(*) FROM due WHERE due.d = days.d AND NOT got) AS without_watch,
       (SELECT count(*) FROM w WHERE w.d = days.d AND NOT EXISTS
          (SELECT 1 FROM e WHERE e.d = w.d AND e.person_id = w.person_id)) AS not_seen
FROM (SELECT DISTINCT d FROM w) AS days
"""
