"""DuckDB SQL stating what the metric jobs return, over tables registered under their names.

Each constant is an independent statement of one job's result; the tests
run it next to the Spark job and compare.
"""

from civicflow.operators.views_sql import REPORT_SUMMARIES

# Reports per (area_id, category_id) over reports whose area and category exist.
HOTSPOTS = """
SELECT r.area_id, r.category_id, COUNT(*)::BIGINT AS report_count
FROM reports r
WHERE r.area_id IN (SELECT area_id FROM service_areas)
  AND r.category_id IN (SELECT category_id FROM categories)
GROUP BY r.area_id, r.category_id
"""


# Mean days from acceptance (inactive, accepted assignments) to the latest RESOLVED/CLOSED row.
AVG_RESOLUTION_DAYS = """
WITH acc AS (SELECT DISTINCT report_id, accepted_at FROM assignments
             WHERE NOT is_active AND accepted_at IS NOT NULL),
     res AS (SELECT report_id, MAX(changed_at) AS resolved_at FROM status_updates
             WHERE status IN ('RESOLVED', 'CLOSED') GROUP BY report_id),
     sp AS (SELECT (epoch_us(resolved_at) - epoch_us(accepted_at)) / 86400e6 AS d
            FROM acc JOIN res USING (report_id))
SELECT COALESCE(FLOOR(AVG(d) * 100 + 0.5) / 100, 0.0)::DOUBLE AS avg_resolution_days FROM sp
"""

# Breached clocks over all clocks.
SLA_BREACH_RATIO = """
SELECT (COUNT(*) FILTER (WHERE breached))::DOUBLE / NULLIF(COUNT(*), 0) AS breach_ratio
FROM sla_clocks
"""

# Summaries per upper-cased status, UNKNOWN for null or empty, scaled to the largest count.
STATUS_BREAKDOWN = f"""
WITH s AS ({REPORT_SUMMARIES}),
     g AS (SELECT CASE WHEN current_status IS NULL OR current_status = '' THEN 'UNKNOWN'
                       ELSE upper(current_status) END AS status,
                  COUNT(*)::BIGINT AS report_count
           FROM s GROUP BY 1)
SELECT status, report_count, 100.0 * report_count / MAX(report_count) OVER () AS pct_of_max FROM g
"""

_FIRST_DONE = """
first_done AS (SELECT report_id, MIN(changed_at) AS finished_at FROM status_updates
               WHERE status IN ('RESOLVED', 'CLOSED') GROUP BY report_id),
spans AS (SELECT r.report_id, r.category_id,
                 epoch_us(f.finished_at) - epoch_us(r.created_at) AS us
          FROM reports r JOIN first_done f USING (report_id)
          WHERE r.created_at IS NOT NULL)
"""

# Per category name: resolved reports, mean hours to first resolution, count within 48 h.
RESOLUTION_HOURS_BY_CATEGORY = f"""
WITH {_FIRST_DONE}
SELECT c.name AS category_name, COUNT(*)::BIGINT AS resolved,
       AVG(us) / 3600e6 AS mean_hours,
       (COUNT(*) FILTER (WHERE us <= 48 * 3600e6))::BIGINT AS within_48h
FROM spans JOIN categories c USING (category_id)
GROUP BY c.name
"""

# Clocks and breached clocks per department owning the report's area.
DEPARTMENT_SLA_COMPLIANCE = """
SELECT d.dept_id, d.name AS dept, COUNT(*)::BIGINT AS clocks,
       (COUNT(*) FILTER (WHERE k.breached))::BIGINT AS breached,
       (COUNT(*) FILTER (WHERE k.breached))::DOUBLE / COUNT(*) AS breach_ratio
FROM sla_clocks k
JOIN reports r ON r.report_id = k.report_id
JOIN service_areas a ON a.area_id = r.area_id
JOIN departments d ON d.dept_id = a.dept_id
GROUP BY d.dept_id, d.name
"""

# Active assignments per assignee, those on active reports, the oldest assignment.
ASSIGNEE_WORKLOAD = """
SELECT x.assignee_user_id, u.name AS assignee_name, COUNT(*)::BIGINT AS active_assignments,
       (COUNT(*) FILTER (WHERE r.current_status IN ('SUBMITTED','TRIAGED','IN_PROGRESS','ON_HOLD')))::BIGINT
         AS on_active_reports,
       MIN(x.assigned_at) AS oldest_assigned_at
FROM assignments x
LEFT JOIN reports r ON r.report_id = x.report_id
LEFT JOIN app_users u ON u.user_id = x.assignee_user_id
WHERE x.is_active AND x.assignee_user_id IS NOT NULL
GROUP BY x.assignee_user_id, u.name
"""

# Reports per UTC month and category name, with the RESOLVED/CLOSED ones.
MONTHLY_VOLUME_BY_CATEGORY = """
SELECT date_trunc('month', r.created_at AT TIME ZONE 'UTC')::DATE AS month,
       c.name AS category_name, COUNT(*)::BIGINT AS report_count,
       (COUNT(*) FILTER (WHERE r.current_status IN ('RESOLVED', 'CLOSED')))::BIGINT AS done_count
FROM reports r JOIN categories c USING (category_id)
WHERE r.created_at IS NOT NULL
GROUP BY 1, 2
"""

# Per area with reports: report count, distinct followers and distinct upvoters.
ENGAGEMENT_BY_AREA = """
WITH ra AS (SELECT r.report_id, r.area_id FROM reports r JOIN service_areas a USING (area_id))
SELECT a.area_id, a.name AS area_name,
       (SELECT COUNT(*) FROM ra WHERE ra.area_id = a.area_id)::BIGINT AS reports,
       (SELECT COUNT(DISTINCT s.user_id) FROM subscriptions s JOIN ra USING (report_id)
         WHERE ra.area_id = a.area_id)::BIGINT AS followers,
       (SELECT COUNT(DISTINCT u.user_id) FROM upvotes u JOIN ra USING (report_id)
         WHERE ra.area_id = a.area_id)::BIGINT AS upvoters
FROM service_areas a
WHERE a.area_id IN (SELECT area_id FROM ra)
"""

# Mean minutes from creation to the earliest non-SUBMITTED history row.
FIRST_RESPONSE_TIME = """
WITH f AS (SELECT report_id, MIN(changed_at) AS t FROM status_updates
           WHERE status IS NOT NULL AND status <> 'SUBMITTED' GROUP BY report_id)
SELECT COUNT(*)::BIGINT AS reports_counted,
       AVG(epoch_us(f.t) - epoch_us(r.created_at)) / 60e6 AS avg_first_response_minutes
FROM reports r JOIN f USING (report_id)
WHERE r.created_at IS NOT NULL
"""

# Resolved reports whose first resolution came within 48 hours.
ON_TIME_COMPLETION = f"""
WITH {_FIRST_DONE}
SELECT COUNT(*)::BIGINT AS resolved_reports,
       (COUNT(*) FILTER (WHERE us <= 48 * 3600e6))::BIGINT AS on_time,
       100.0 * (COUNT(*) FILTER (WHERE us <= 48 * 3600e6)) / NULLIF(COUNT(*), 0) AS on_time_pct
FROM spans
"""

# Per category: reports with a RESOLVED/CLOSED history row, and those whose history later
# steps from RESOLVED/CLOSED straight to an active status.
REOPEN_RATE = """
WITH h AS (SELECT DISTINCT status_id, report_id, status, changed_at FROM status_updates),
o AS (SELECT *, LAG(status) OVER (PARTITION BY report_id ORDER BY changed_at, status_id) AS prev FROM h),
r AS (
  SELECT report_id,
         MAX(CASE WHEN status IN ('RESOLVED','CLOSED') THEN 1 ELSE 0 END) AS resolved,
         MAX(CASE WHEN status IN ('SUBMITTED','TRIAGED','IN_PROGRESS','ON_HOLD')
                   AND prev IN ('RESOLVED','CLOSED') THEN 1 ELSE 0 END) AS reopened
  FROM o GROUP BY report_id)
SELECT c.name AS category_name, COUNT(*)::BIGINT AS resolved_reports,
       SUM(r.reopened)::BIGINT AS reopened_reports,
       100.0 * SUM(r.reopened) / COUNT(*) AS reopen_pct
FROM r JOIN reports p ON p.report_id = r.report_id JOIN categories c ON c.category_id = p.category_id
WHERE r.resolved = 1
GROUP BY c.name
"""

# Per report with assignments: episodes, hand-offs, first and last assignment, mean gap in hours.
ASSIGNMENT_HANDOFFS = """
SELECT report_id, COUNT(*)::BIGINT AS episodes, (COUNT(*) - 1)::BIGINT AS handoffs,
       MIN(assigned_at) AS first_assigned_at, MAX(assigned_at) AS last_assigned_at,
       CASE WHEN COUNT(*) > 1
            THEN (epoch_us(MAX(assigned_at)) - epoch_us(MIN(assigned_at))) / 3600e6 / (COUNT(*) - 1)
       END AS mean_gap_hours
FROM assignments
GROUP BY report_id
"""
