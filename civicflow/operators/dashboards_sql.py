"""DuckDB SQL stating what the dashboard jobs return at as_of = 2026-01-01 00:00:00 UTC.

Each statement starts from the report summaries. Shared predicates:
OPEN = status not null, not empty, upper-cased not RESOLVED/CLOSED;
breaching = OPEN and older than 48 hours.
"""

from civicflow.operators.views_sql import REPORT_SUMMARIES

_AS_OF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
_AGE_US = f"(epoch_us({_AS_OF}) - epoch_us(created_at))"
_OPEN = "(current_status IS NOT NULL AND current_status <> '' AND upper(current_status) NOT IN ('RESOLVED','CLOSED'))"
_OPEN_OR_UNKNOWN = "(COALESCE(upper(NULLIF(current_status, '')), 'UNKNOWN') NOT IN ('RESOLVED','CLOSED'))"
_BREACHING = f"({_OPEN} AND created_at IS NOT NULL AND {_AGE_US} > 48 * 3600e6)"
_LABEL = "upper(COALESCE(severity_label, ''))"
_BUCKET = (f"(CASE WHEN contains({_LABEL}, 'HIGH') THEN 'HIGH' WHEN contains({_LABEL}, 'LOW') THEN 'LOW' "
           f"WHEN contains({_LABEL}, 'MED') THEN 'MEDIUM' ELSE 'OTHER' END)")
_QUEUE_W = f"(CASE WHEN contains({_LABEL}, 'HIGH') THEN 3 WHEN contains({_LABEL}, 'LOW') THEN 1 ELSE 2 END)"
_MIX_W = f"(CASE {_BUCKET} WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 ELSE 1 END)"
_CAT = "lower(COALESCE(category_name, ''))"
_DEPT = (f"(CASE WHEN contains({_CAT}, 'light') OR contains({_CAT}, 'sidewalk') OR contains({_CAT}, 'utility') "
         f"THEN 'Public Works' "
         f"WHEN contains({_CAT}, 'road') OR contains({_CAT}, 'pothole') OR contains({_CAT}, 'traffic') "
         f"OR contains({_CAT}, 'lane') THEN 'Transportation' "
         f"WHEN contains({_CAT}, 'park') OR contains({_CAT}, 'playground') OR contains({_CAT}, 'recreation') "
         f"THEN 'Parks & Rec' ELSE 'City Services' END)")
_AGE_TEXT = f"""(CASE WHEN created_at IS NULL THEN ''
  WHEN floor({_AGE_US} / 60e6) < 1 THEN 'just now'
  WHEN floor({_AGE_US} / 60e6) < 60 THEN CAST(floor({_AGE_US} / 60e6)::BIGINT AS VARCHAR) || ' min ago'
  WHEN floor({_AGE_US} / 3600e6) < 24 THEN CAST(floor({_AGE_US} / 3600e6)::BIGINT AS VARCHAR)
       || CASE WHEN floor({_AGE_US} / 3600e6) = 1 THEN ' hr ago' ELSE ' hrs ago' END
  ELSE CAST(floor({_AGE_US} / 86400e6)::BIGINT AS VARCHAR)
       || CASE WHEN floor({_AGE_US} / 86400e6) = 1 THEN ' day ago' ELSE ' days ago' END END)"""
_S = f"WITH s AS ({REPORT_SUMMARIES})"

# Open flag, age in hours (0 for null time) and 48-hour breach flag per summary.
FLAG_BACKLOG = f"""{_S}
SELECT report_id, {_OPEN} AS is_open, COALESCE({_AGE_US} / 3600e6, 0.0) AS age_hours,
       {_BREACHING} AS is_breaching
FROM s
"""

# Severity bucket, queue and mix weights and display level per summary.
CLASSIFY_SEVERITY = f"""{_S}
SELECT report_id, severity_label, {_BUCKET} AS bucket, {_QUEUE_W}::INTEGER AS queue_weight,
       {_MIX_W}::INTEGER AS mix_weight,
       CASE WHEN severity_label = 'Low' THEN 'Low' WHEN severity_label = 'High' THEN 'High'
            ELSE 'Medium' END AS display_level
FROM s
"""

# Keyword department per summary.
INFER_DEPARTMENT = f"""{_S}
SELECT report_id, category_name, {_DEPT} AS department FROM s
"""

# Headline counts.
REPORT_KPIS = f"""{_S}
SELECT COUNT(*)::BIGINT AS total,
       (COUNT(*) FILTER (WHERE {_OPEN_OR_UNKNOWN}))::BIGINT AS open,
       (COUNT(*) - COUNT(*) FILTER (WHERE {_OPEN_OR_UNKNOWN}))::BIGINT AS closed,
       (COUNT(*) FILTER (WHERE {_OPEN_OR_UNKNOWN} AND {_BUCKET} = 'HIGH'))::BIGINT AS high_open,
       (COUNT(*) FILTER (WHERE {_BREACHING}))::BIGINT AS breaching
FROM s
"""

# Count and rounded share per severity bucket.
SEVERITY_MIX = f"""{_S}, g AS (SELECT {_BUCKET} AS bucket, COUNT(*)::BIGINT AS report_count FROM s GROUP BY 1)
SELECT bucket, report_count,
       FLOOR(1000.0 * report_count / SUM(report_count) OVER () + 0.5) / 10 AS pct
FROM g
"""

# Reports per UTC day over the last 30 days, share of the busiest day.
DAILY_VOLUME = f"""{_S}, g AS (
  SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, COUNT(*)::BIGINT AS report_count
  FROM s WHERE created_at IS NOT NULL AND {_AGE_US} <= 30 * 86400e6 GROUP BY 1)
SELECT day, report_count, 100.0 * report_count / MAX(report_count) OVER () AS pct_of_max FROM g
"""

# Live status counts and state.
LIVE_STATUS = f"""{_S}, c AS (
SELECT (COUNT(*) FILTER (WHERE created_at IS NOT NULL AND {_AGE_US} <= 24 * 3600e6))::BIGINT AS new_reports,
       (COUNT(*) FILTER (WHERE contains({_LABEL}, 'HIGH')))::BIGINT AS high_severity,
       (COUNT(*) FILTER (WHERE {_BREACHING}))::BIGINT AS breaching,
       (COUNT(*) FILTER (WHERE created_at IS NOT NULL AND {_AGE_US} <= 24 * 3600e6
                           AND upper(current_status) IN ('RESOLVED', 'CLOSED')))::BIGINT AS resolved24
FROM s)
SELECT *, CASE WHEN breaching > 0 THEN 'Under strain' ELSE 'Stable' END AS state FROM c
"""

# Department load top ten; summaries carry no department, so all fall under Unassigned.
DEPT_LOAD_TOP = f"""{_S}, g AS (
  SELECT 'Unassigned' AS name, COUNT(*)::BIGINT AS open_count,
         (COUNT(*) FILTER (WHERE {_BUCKET} = 'HIGH'))::BIGINT AS high_open,
         SUM({_MIX_W})::BIGINT AS score
  FROM s WHERE {_OPEN_OR_UNKNOWN} GROUP BY 1)
SELECT name, open_count, high_open, score,
       FLOOR(100.0 * score / GREATEST(MAX(score) OVER (), 1) + 0.5)::BIGINT AS load_index
FROM g ORDER BY load_index DESC, name LIMIT 10
"""

# Area load top twelve.
AREA_LOAD = f"""{_S}, g AS (
  SELECT CASE WHEN area_name IS NULL OR area_name = '' THEN 'Unassigned' ELSE area_name END AS name,
         (COUNT(*) FILTER (WHERE {_OPEN}))::BIGINT AS open_count,
         (COALESCE(SUM({_QUEUE_W}) FILTER (WHERE {_OPEN}), 0))::BIGINT AS open_score
  FROM s GROUP BY 1)
SELECT name, open_count, open_score,
       FLOOR(100.0 * open_score / GREATEST(MAX(open_score) OVER (), 1) + 0.5)::BIGINT AS load_index
FROM g ORDER BY load_index DESC, open_score DESC, name LIMIT 12
"""

_SCORECARD_CTE = f"""{_S}, d AS (SELECT *, {_DEPT} AS department FROM s),
agg AS (
  SELECT department, COUNT(*)::BIGINT AS total,
         (COUNT(*) FILTER (WHERE {_OPEN}))::BIGINT AS open,
         (COUNT(*) FILTER (WHERE {_OPEN} AND contains({_LABEL}, 'HIGH')))::BIGINT AS high_open,
         (COUNT(*) FILTER (WHERE {_BREACHING}))::BIGINT AS breaching,
         (COALESCE(SUM({_QUEUE_W}) FILTER (WHERE {_OPEN}), 0))::BIGINT AS load_score,
         COALESCE(AVG(COALESCE({_AGE_US}, 0) / 3600e6) FILTER (WHERE {_OPEN}), 0.0) AS avg_open_age_hours
  FROM d GROUP BY department),
names AS (SELECT * FROM (VALUES ('Public Works'), ('Transportation'), ('Parks & Rec'),
                                ('City Services')) v(department)),
card0 AS (
  SELECT COALESCE(a.department, n.department) AS department,
         COALESCE(total, 0)::BIGINT AS total, COALESCE(open, 0)::BIGINT AS open,
         COALESCE(high_open, 0)::BIGINT AS high_open, COALESCE(breaching, 0)::BIGINT AS breaching,
         COALESCE(load_score, 0)::BIGINT AS load_score,
         COALESCE(avg_open_age_hours, 0.0) AS avg_open_age_hours,
         LEAST(100, 5 * COALESCE(load_score, 0))::BIGINT AS load_index
  FROM agg a FULL OUTER JOIN names n ON a.department = n.department),
card AS (
  SELECT *,
         CASE WHEN load_index > 80 OR breaching > 5 THEN 'Critical'
              WHEN load_index > 50 OR breaching > 0 THEN 'Under strain' ELSE 'Stable' END AS status,
         CASE WHEN load_index >= 90 THEN 'Severe' WHEN load_index >= 70 THEN 'High'
              WHEN load_index >= 40 THEN 'Moderate' ELSE 'Light' END AS load_label
  FROM card0)"""

# Departments page scorecard.
DEPARTMENT_SCORECARD = f"""{_SCORECARD_CTE}
SELECT department, total, open, high_open, breaching, load_score, avg_open_age_hours, load_index,
       status, load_label
FROM card
"""

# Totals over the scorecard.
DEPARTMENT_TOTALS = f"""{_SCORECARD_CTE}
SELECT COUNT(*)::BIGINT AS departments, SUM(open)::BIGINT AS open,
       SUM(high_open)::BIGINT AS high_open, SUM(breaching)::BIGINT AS breaching
FROM card
"""

# Scorecard ordered by load index, then open count, then name.
RANK_DEPARTMENTS = f"""{_SCORECARD_CTE}
SELECT (ROW_NUMBER() OVER (ORDER BY load_index DESC, open DESC, department))::INTEGER AS position,
       department, load_index, open
FROM card
"""

# The three newest summaries (null times first) with an age caption.
LATEST_REPORTS = f"""{_S}
SELECT (ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, report_id DESC))::INTEGER AS position,
       report_id, title, current_status, area_name, severity_label, created_at, {_AGE_TEXT} AS age_text
FROM s
ORDER BY created_at DESC NULLS FIRST, report_id DESC
LIMIT 3
"""

# Page 3 of 25 rows, newest first, with the page count.
PAGINATE_REPORTS = f"""{_S}, n AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, report_id DESC) AS position,
         GREATEST(1, CEIL(COUNT(*) OVER () / 25.0))::BIGINT AS page_count
  FROM s)
SELECT position::BIGINT AS position, report_id, title, current_status, created_at, page_count
FROM n WHERE position BETWEEN 51 AND 75
"""

# Up to nine newest reports from the last hour, else the nine newest, with label and sentence.
ACTIVITY_FEED = f"""{_S},
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, report_id DESC) AS rn,
             (created_at IS NOT NULL AND {_AGE_US} <= 3600e6) AS recent
      FROM s),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rn) AS rrn FROM o WHERE recent),
pick AS (
  SELECT * FROM r WHERE rrn <= 9
  UNION ALL
  SELECT *, rn AS rrn FROM o WHERE rn <= 9 AND NOT EXISTS (SELECT 1 FROM r)),
t AS (SELECT *,
        CASE WHEN area_name IS NULL OR area_name = '' THEN 'this area' ELSE area_name END AS area,
        lower(COALESCE(severity_label, '')) AS sev,
        COALESCE(title, '') AS ttl
      FROM pick)
SELECT (ROW_NUMBER() OVER (ORDER BY rn))::INTEGER AS position, report_id,
       CASE WHEN {_BREACHING} THEN 'SLA warning' WHEN NOT {_OPEN} THEN 'Resolution'
            ELSE 'New report filed' END AS label,
       CASE WHEN {_BREACHING} THEN ttl || ' in ' || area || ' is breaching its SLA.'
            WHEN NOT {_OPEN} THEN ttl || ' in ' || area || ' has been resolved.'
            ELSE ttl || ' reported in ' || area
                 || CASE WHEN sev = '' THEN '' ELSE ' (' || sev || ' severity)' END || '.' END AS detail,
       {_AGE_TEXT} AS time
FROM t
"""

# Title contains 'lamp' literally, label exactly HIGH (case-blind), open.
TRIAGE_FILTER = f"""{_S}
SELECT report_id, title, current_status, created_at, area_name, severity_label
FROM s
WHERE contains(lower(COALESCE(title, '')), 'lamp')
  AND upper(COALESCE(severity_label, '')) = 'HIGH'
  AND {_OPEN}
"""

# New reports in the last 24 h against the 24 h before, direction and open share.
ACTIVITY_TREND = f"""{_S}, c AS (
  SELECT (COUNT(*) FILTER (WHERE created_at >= {_AS_OF} - INTERVAL 24 HOUR AND created_at <= {_AS_OF}))::BIGINT
           AS current_count,
         (COUNT(*) FILTER (WHERE created_at >= {_AS_OF} - INTERVAL 48 HOUR
                             AND created_at < {_AS_OF} - INTERVAL 24 HOUR))::BIGINT AS previous_count,
         COUNT(*) FILTER (WHERE {_OPEN}) AS open_rows, COUNT(*) AS n
  FROM s)
SELECT current_count, previous_count,
       CASE WHEN current_count > previous_count THEN 'up'
            WHEN current_count < previous_count THEN 'down' ELSE 'flat' END AS direction,
       100.0 * open_rows / NULLIF(n, 0) AS pct_open
FROM c
"""

# Open backlog per (area, category).
BACKLOG_BY_AREA_CATEGORY = f"""{_S}
SELECT area_name, category_name, COUNT(*)::BIGINT AS open_count,
       (COUNT(*) FILTER (WHERE {_BREACHING}))::BIGINT AS breaching_count,
       MIN(created_at) AS oldest_open_at
FROM s WHERE {_OPEN}
GROUP BY area_name, category_name
"""

# The departments page: scorecard rows numbered by load index, open count, then name.
DEPARTMENTS_DASHBOARD_REFRESH = f"""{_SCORECARD_CTE}
SELECT (ROW_NUMBER() OVER (ORDER BY load_index DESC, open DESC, department))::INTEGER AS position,
       department, total, open, high_open, breaching, load_score, avg_open_age_hours, load_index,
       status, load_label
FROM card
"""
