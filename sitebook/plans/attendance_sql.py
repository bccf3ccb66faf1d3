"""DuckDB reference SQL for the attendance jobs.

The org paths use a recursive CTE and the pairing an unbucketed ``lag`` /
``lead`` per person, so both check the Spark versions independently.
"""

_PATHS = """
WITH RECURSIVE tree(id, root_id, depth, path) AS (
  SELECT id, parent_id, 1, name FROM org_units WHERE parent_id IN (1) AND id <> parent_id
  UNION ALL
  SELECT c.id, t.root_id, t.depth + 1, t.path || ' / ' || c.name
  FROM tree t JOIN org_units c ON c.parent_id = t.id AND c.id <> c.parent_id
  WHERE t.depth < 1000)
"""

ORG_UNIT_PATHS_SQL = _PATHS + """
SELECT id, root_id, CAST(depth AS INTEGER) AS depth, path FROM tree
"""

_FEED = _PATHS + """,
ev AS (SELECT DISTINCT event_id, moment, person_id, transaction_type FROM gate_events
       WHERE system_code = 'SYS-NORTH'
         AND moment BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
         AND transaction_type IN ('Normal entry', 'Normal exit')),
feed AS (
  SELECT ev.event_id, ev.moment,
         CASE ev.transaction_type WHEN 'Normal entry' THEN 'in' ELSE 'out' END AS direction,
         ev.person_id, p.last_name || ' ' || p.first_name || ' ' || p.middle_name AS full_name,
         p.position_name, p.function_name, t.path,
         CASE WHEN p.outstaff = 1 THEN 1 ELSE 0 END AS outstaff
  FROM ev JOIN people p ON p.person_id = ev.person_id JOIN tree t ON t.id = p.org_id)
"""

GATE_EVENT_FEED_SQL = _FEED + "SELECT * FROM feed"

_SHIFTS = _FEED + """,
shifted AS (
  SELECT *, CASE WHEN direction = 'in' THEN (CASE WHEN hour(moment) <= 16 THEN 'Morning' ELSE 'Evening' END)
                 ELSE (CASE WHEN hour(moment) > 9 THEN 'Morning' ELSE 'Evening' END) END AS shift
  FROM feed),
shifts AS (
  SELECT *, CASE WHEN direction = 'out' AND shift = 'Evening'
                 THEN CAST(moment AS DATE) - 1 ELSE CAST(moment AS DATE) END AS work_date
  FROM shifted)
"""

ASSIGN_SHIFTS_SQL = _SHIFTS + "SELECT event_id, direction, moment, shift, CAST(work_date AS DATE) AS work_date FROM shifts"

_SHIFT_ROWS = _SHIFTS + """,
g AS (
  SELECT coalesce(full_name, 'Unknown') AS full_name, coalesce(position_name, 'Unknown') AS position_name,
         coalesce(function_name, 'Unknown') AS function_name, coalesce(path, 'Unknown') AS path,
         outstaff, shift, CAST(work_date AS DATE) AS work_date,
         max(CASE WHEN direction = 'in' THEN moment END) AS entry,
         max(CASE WHEN direction = 'out' THEN moment END) AS exit
  FROM shifts GROUP BY ALL),
s AS (
  SELECT *, CASE WHEN entry IS NULL THEN 'No entry' WHEN exit IS NULL THEN 'No exit' END AS error,
         CAST(epoch(exit) - epoch(entry) AS BIGINT) AS seconds FROM g),
h AS (
  SELECT *, CASE WHEN seconds IS NOT NULL THEN
              lpad(CAST(((seconds % 86400 + 86400) % 86400) // 3600 AS VARCHAR), 2, '0') || ':' ||
              lpad(CAST(((seconds % 3600 + 3600) % 3600) // 60 AS VARCHAR), 2, '0') END AS hhmm
  FROM s),
shift_rows AS (
  SELECT full_name, position_name, function_name, path, outstaff, shift, work_date, entry, exit,
         error, seconds, hhmm,
         coalesce(work_date = (SELECT max(work_date) FROM h) - 1, false) AS is_yesterday,
         (SELECT CAST(round_even(avg(CAST(split_part(hhmm, ':', 1) AS INTEGER)
                  + CAST(split_part(hhmm, ':', 2) AS INTEGER) / 60.0), 0) AS BIGINT)
          FROM h WHERE hhmm IS NOT NULL) AS average_hours
  FROM h)
"""

SHIFT_ATTENDANCE_SQL = _SHIFT_ROWS + "SELECT * FROM shift_rows"

_PAIRS = _FEED + """,
ordered AS (
  SELECT *, lag(direction) OVER w AS prev_dir, lag(event_id) OVER w AS prev_id,
         lag(moment) OVER w AS prev_moment, lag(position_name) OVER w AS prev_position,
         lag(path) OVER w AS prev_path, lag(outstaff) OVER w AS prev_outstaff,
         lead(direction) OVER w AS next_dir
  FROM feed WHERE full_name IS NOT NULL
  WINDOW w AS (PARTITION BY full_name ORDER BY moment, event_id)),
pairs AS (
  SELECT full_name, prev_id AS entry_event_id, event_id AS exit_event_id, prev_moment AS entry,
         moment AS exit, prev_position AS position_name, prev_path AS path,
         prev_outstaff AS outstaff
  FROM ordered WHERE direction = 'out' AND prev_dir = 'in'
  UNION ALL
  SELECT full_name, NULL, event_id, NULL, moment, position_name, path, outstaff
  FROM ordered WHERE direction = 'out' AND (prev_dir IS NULL OR prev_dir <> 'in')
  UNION ALL
  SELECT full_name, event_id, NULL, moment, NULL, position_name, path, outstaff
  FROM ordered WHERE direction = 'in' AND (next_dir IS NULL OR next_dir <> 'out'))
"""

PAIR_GATE_EVENTS_SQL = _PAIRS + "SELECT * FROM pairs"

_SPLIT = _PAIRS + """,
split AS (
  SELECT full_name, entry_event_id, exit_event_id, 1 AS part, entry,
         CASE WHEN entry IS NOT NULL AND exit IS NOT NULL
                   AND CAST(entry AS DATE) <> CAST(exit AS DATE)
              THEN CAST(CAST(entry AS DATE) + 1 AS TIMESTAMP) ELSE exit END AS exit,
         position_name, path, outstaff
  FROM pairs
  UNION ALL
  SELECT full_name, entry_event_id, exit_event_id, 2, CAST(CAST(entry AS DATE) + 1 AS TIMESTAMP),
         exit, position_name, path, outstaff
  FROM pairs WHERE entry IS NOT NULL AND exit IS NOT NULL
                AND CAST(entry AS DATE) <> CAST(exit AS DATE))
"""

SPLIT_INTERVALS_AT_MIDNIGHT_SQL = _SPLIT + """
SELECT full_name, entry_event_id, exit_event_id, CAST(part AS INTEGER) AS part, entry, exit,
       position_name, path, outstaff FROM split
"""

_SEQUENCE = _SPLIT + """,
q AS (
  SELECT *, CAST(epoch(exit) - epoch(entry) AS BIGINT) AS seconds FROM split),
seq AS (
  SELECT full_name, entry_event_id, exit_event_id, CAST(part AS INTEGER) AS part, position_name,
         path, outstaff, CAST(coalesce(CAST(entry AS DATE), CAST(exit AS DATE)) AS DATE) AS work_date,
         entry, exit,
         CASE WHEN entry IS NULL THEN 'No entry' WHEN exit IS NULL THEN 'No exit' ELSE '' END AS error,
         seconds, seconds / 3600.0 AS hours,
         CASE WHEN seconds IS NOT NULL THEN
           lpad(CAST((seconds // 3600) % 24 AS VARCHAR), 2, '0') || ':' ||
           lpad(CAST((seconds % 3600) // 60 AS VARCHAR), 2, '0') END AS hhmm,
         (SELECT avg(seconds / 3600.0) FROM q) AS average_hours,
         CASE WHEN entry IS NOT NULL AND
                   hour(entry) * 3600 + minute(entry) * 60 + second(entry) BETWEEN 23400 AND 66600
              THEN 'day' ELSE 'night' END AS shift,
         coalesce(CAST(entry AS DATE) = DATE '2025-12-31', false) AS is_yesterday
  FROM q)
"""

SEQUENCE_ATTENDANCE_SQL = _SEQUENCE + "SELECT * FROM seq"

MONTHLY_HOURS_BY_SITE_SQL = _SEQUENCE + """
SELECT trim(split_part(coalesce(path, ''), '/', 1)) AS site,
       CAST(date_trunc('month', work_date) AS DATE) AS month, shift,
       count(*) AS intervals, count(DISTINCT full_name) AS people, sum(hours) AS hours
FROM seq WHERE entry IS NOT NULL AND exit IS NOT NULL GROUP BY ALL
"""

_VIEW = _SHIFT_ROWS + """,
parts AS (
  SELECT *, string_split(coalesce(path, ''), '/') AS p, lower(split_part(coalesce(path, ''), '/', 2)) AS lorg
  FROM shift_rows WHERE is_yesterday),
view AS (
  SELECT full_name, shift, work_date,
         trim(coalesce(p[1], '')) AS site, coalesce(p[2], '') AS org,
         coalesce(array_to_string(p[3:7], '//'), '') AS section,
         CASE WHEN lower(position_name) SIMILAR TO '.*(director|manager|head of|chief).*' THEN 'managers'
              WHEN lower(position_name) SIMILAR TO '.*(specialist|engineer|lead|technician|surveyor).*' THEN 'specialists'
              WHEN lower(position_name) LIKE '%foreman%' THEN 'line staff'
              WHEN lower(position_name) SIMILAR TO '.*(electrician|welder|fitter|operator|driver|labourer|worker|painter|rigger|guard|storekeeper).*' THEN 'workers'
              ELSE '' END AS category,
         CASE WHEN lorg SIMILAR TO '.*(construction|mechanical|electrical|logistics|own workforce).*' THEN 'own'
              WHEN lorg SIMILAR TO '.*(outstaff|staffing).*' THEN 'outstaff'
              ELSE 'subcontractor' END AS workforce_type,
         coalesce(ends_with(path, 'Dismissed'), false) AS dismissed,
         entry - INTERVAL 3 HOUR AS entry_local, exit - INTERVAL 3 HOUR AS exit_local,
         CAST(year(entry - INTERVAL 3 HOUR) AS INTEGER) AS entry_year,
         error IS NOT NULL AS failed_check, position_name, function_name, outstaff, path
  FROM parts)
"""

ATTENDANCE_VIEW_SQL = _VIEW + "SELECT * FROM view"

SITE_HEADCOUNT_SQL = _VIEW + """,
c AS (SELECT site, workforce_type, shift, count(DISTINCT full_name) AS people FROM view GROUP BY ALL),
t AS (SELECT site, CAST(sum(people) AS BIGINT) AS site_total FROM c GROUP BY site),
r AS (SELECT site, site_total,
             CAST(dense_rank() OVER (ORDER BY site_total DESC, site) AS INTEGER) AS site_rank FROM t)
SELECT c.site, c.workforce_type, c.shift, c.people, r.site_total, r.site_rank
FROM c JOIN r USING (site)
"""

FAILED_GATE_CHECKS_SQL = _VIEW + """,
c AS (SELECT site, workforce_type, shift, count(*) FILTER (WHERE failed_check) AS failures
      FROM view GROUP BY ALL),
t AS (SELECT site, CAST(sum(failures) AS BIGINT) AS site_total FROM c GROUP BY site),
r AS (SELECT site, site_total,
             CAST(dense_rank() OVER (ORDER BY site_total DESC, site) AS INTEGER) AS site_rank FROM t)
SELECT c.site, c.workforce_type, c.shift, c.failures, r.site_total, r.site_rank
FROM c JOIN r USING (site)
"""

DEDUPE_GATE_EVENTS_SQL = "SELECT DISTINCT * FROM gate_events"

LATE_GATE_EVENTS_SQL = """
SELECT DISTINCT event_id, moment, received_at, person_id, system_code,
       CAST(trunc(epoch(received_at) - epoch(moment)) AS BIGINT) AS delay_seconds
FROM gate_events WHERE received_at > moment + INTERVAL 86400 SECOND
"""

SHARED_FULL_NAMES_SQL = """
SELECT full_name, count(DISTINCT person_id) AS holders, list_sort(list(DISTINCT person_id)) AS person_ids
FROM (SELECT last_name || ' ' || first_name || ' ' || middle_name AS full_name, person_id FROM people)
WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(DISTINCT person_id) >= 2
"""

PEOPLE_ON_SITE_SQL = _FEED + """,
last AS (SELECT person_id, arg_max(direction, (moment, event_id)) AS direction,
                arg_max(moment, (moment, event_id)) AS moment,
                arg_max(path, (moment, event_id)) AS path
         FROM feed GROUP BY person_id)
SELECT trim(split_part(coalesce(path, ''), '/', 1)) AS site, count(*) AS people,
       max(moment) AS latest_entry
FROM last WHERE direction = 'in' GROUP BY 1
"""

ATTENDANCE_EXTRACT_SQL = _SEQUENCE + """,
x AS (SELECT *, string_split(coalesce(path, ''), '/') AS p FROM seq WHERE is_yesterday)
SELECT entry_event_id, exit_event_id, part, full_name, trim(coalesce(p[1], '')) AS site,
       trim(coalesce(p[2], '')) AS org, trim(coalesce(p[3], '')) AS section,
       CASE WHEN lower(trim(coalesce(p[2], ''))) SIMILAR TO
                 '.*(construction|mechanical|electrical|logistics|own workforce).*' THEN 'own'
            WHEN outstaff = 1 THEN 'outstaff' ELSE 'subcontractor' END AS workforce_type,
       CASE WHEN lower(position_name) SIMILAR TO '.*(director|manager|head of|chief).*' THEN 'managers'
            WHEN lower(position_name) SIMILAR TO '.*(specialist|engineer|lead|technician|surveyor).*' THEN 'specialists'
            WHEN lower(position_name) LIKE '%foreman%' THEN 'line staff'
            WHEN lower(position_name) SIMILAR TO '.*(electrician|welder|fitter|operator|driver|labourer|worker|painter|rigger|guard|storekeeper).*' THEN 'workers'
            ELSE '' END AS category,
       shift, work_date, entry, exit, error, hhmm, hours
FROM x
"""

ORG_SUBTREE_HEADCOUNT_SQL = """
WITH RECURSIVE tree(id, depth, path, chain) AS (
  SELECT id, 1, name, [id] FROM org_units WHERE parent_id IN (1) AND id <> parent_id
  UNION ALL
  SELECT c.id, t.depth + 1, t.path || ' / ' || c.name, list_append(t.chain, c.id)
  FROM tree t JOIN org_units c ON c.parent_id = t.id AND c.id <> c.parent_id
  WHERE t.depth < 1000),
ev AS (SELECT DISTINCT person_id FROM gate_events
       WHERE system_code = 'SYS-NORTH'
         AND moment BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
         AND transaction_type IN ('Normal entry', 'Normal exit')),
present AS (SELECT DISTINCT p.person_id, p.org_id FROM ev JOIN people p USING (person_id)
            JOIN tree t ON t.id = p.org_id),
anc AS (SELECT unnest(chain) AS ancestor, id FROM tree),
sub AS (SELECT a.ancestor, count(DISTINCT pr.person_id) AS people
        FROM present pr JOIN anc a ON a.id = pr.org_id GROUP BY a.ancestor),
own AS (SELECT org_id, count(DISTINCT person_id) AS own_people FROM present GROUP BY org_id)
SELECT t.id, t.path, CAST(t.depth AS INTEGER) AS depth, coalesce(sub.people, 0) AS people,
       coalesce(own.own_people, 0) AS own_people
FROM tree t LEFT JOIN sub ON sub.ancestor = t.id LEFT JOIN own ON own.org_id = t.id
"""
