"""DuckDB reference SQL for the reports on complete visits, with unbucketed windows."""

from sitebook.plans.attendance_sql import _PAIRS
from sitebook.plans.wearables_sql import _ACTIVITY

_VISITS = _PAIRS + """,
visits AS (SELECT *, coalesce(trim(split_part(path, '/', 1)), '') AS site FROM pairs
           WHERE entry IS NOT NULL AND exit IS NOT NULL)
"""

DUTY_PERIODS_SQL = _VISITS + """,
before AS (
  SELECT *, max(exit) OVER (PARTITION BY full_name ORDER BY entry, entry_event_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM visits),
numbered AS (
  SELECT *, sum(CASE WHEN latest IS NULL OR epoch(entry) - epoch(latest) > 14400 THEN 1 ELSE 0 END)
            OVER (PARTITION BY full_name ORDER BY entry, entry_event_id ROWS UNBOUNDED PRECEDING) AS duty FROM before),
duties AS (
  SELECT full_name, duty, min(entry) AS duty_start, max(exit) AS duty_end, count(*) AS visits,
         CAST(sum(epoch(exit) - epoch(entry)) AS BIGINT) AS on_site_seconds FROM numbered GROUP BY full_name, duty)
SELECT full_name, duty_start, duty_end, visits, on_site_seconds,
       CAST(epoch(duty_start) - epoch(lag(duty_end) OVER (PARTITION BY full_name ORDER BY duty)) AS BIGINT) AS rest_seconds
FROM duties
"""

SITE_PEAK_OCCUPANCY_SQL = _VISITS + """,
days AS (
  SELECT site, full_name, CAST(d AS DATE) AS work_date, greatest(entry, d) AS s, least(exit, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', entry), exit, INTERVAL 1 DAY)) AS d FROM visits)
  WHERE exit > entry AND exit > d),
levels AS (
  SELECT site, work_date, moment, sum(sum(change)) OVER (PARTITION BY site, work_date ORDER BY moment) AS level
  FROM (SELECT site, work_date, s AS moment, 1 AS change FROM days UNION ALL SELECT site, work_date, e, -1 FROM days)
  GROUP BY site, work_date, moment),
peaks AS (SELECT site, work_date, CAST(max(level) AS BIGINT) AS peak, arg_min(moment, (-level, moment)) AS peak_from
          FROM levels GROUP BY site, work_date)
SELECT site, work_date, count(DISTINCT full_name) AS people, any_value(peak) AS peak, any_value(peak_from) AS peak_from
FROM days JOIN peaks USING (site, work_date) GROUP BY site, work_date
"""

WATCH_TIME_ON_SITE_SQL = _VISITS + ", " + _ACTIVITY.strip().removeprefix("WITH") + """,
worn AS (SELECT DISTINCT work_date, employee_id, work_seconds, total_seconds FROM act),
present AS (
  SELECT f.person_id AS employee_id, CAST(v.entry AS DATE) AS work_date, count(*) AS visits,
         CAST(sum(epoch(v.exit) - epoch(v.entry)) AS BIGINT) AS seconds
  FROM visits v JOIN feed f ON f.event_id = v.entry_event_id GROUP BY ALL)
SELECT work_date, employee_id, work_seconds, total_seconds, coalesce(visits, 0) AS visits,
       coalesce(seconds, 0) AS on_site_seconds, CASE WHEN seconds <> 0 THEN seconds - total_seconds END AS unrecorded_seconds,
       CASE WHEN seconds <> 0 THEN work_seconds / seconds END AS work_share
FROM worn LEFT JOIN present USING (work_date, employee_id)
"""
