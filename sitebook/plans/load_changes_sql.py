"""DuckDB reference SQL for the jobs that compare two loads."""

from sitebook.plans.attendance_sql import _PATHS, _SHIFTS

_SHIFTS_WITH_ARRIVAL = _SHIFTS.replace("DISTINCT event_id, moment,", "DISTINCT event_id, received_at, moment,").replace(
    "SELECT ev.event_id,", "SELECT ev.received_at, ev.event_id,")

ATTENDANCE_CORRECTIONS_SQL = _SHIFTS_WITH_ARRIVAL + """,
e AS (SELECT *, received_at < CAST(work_date + 1 AS TIMESTAMP) + INTERVAL '5 hours 45 minutes' AS known FROM shifts),
g AS (
  SELECT coalesce(full_name, 'Unknown') AS full_name, coalesce(position_name, 'Unknown') AS position_name,
         coalesce(function_name, 'Unknown') AS function_name, coalesce(path, 'Unknown') AS path, outstaff, shift,
         CAST(work_date AS DATE) AS work_date,
         max(moment) FILTER (WHERE direction = 'in' AND known) AS published_entry,
         max(moment) FILTER (WHERE direction = 'out' AND known) AS published_exit,
         max(moment) FILTER (WHERE direction = 'in') AS entry, max(moment) FILTER (WHERE direction = 'out') AS exit,
         NOT bool_or(known) AS is_new
  FROM e GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT * FROM g WHERE entry IS DISTINCT FROM published_entry OR exit IS DISTINCT FROM published_exit
"""

ORG_PATHS_HISTORY_SQL = f"""
WITH new_paths AS ({_PATHS} SELECT id, path FROM tree),
old_paths AS ({_PATHS.replace("org_units", "org_units_before")} SELECT id, path FROM tree)
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.path AS old_path, n.path AS new_path,
       (SELECT count(*) FROM people p WHERE p.org_id = coalesce(n.id, o.id)) AS people
FROM new_paths n FULL JOIN old_paths o ON n.id = o.id
WHERE n.id IS NULL OR o.id IS NULL OR n.path IS DISTINCT FROM o.path
"""
