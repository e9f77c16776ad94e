"""DuckDB SQL stating what the deterministic maintenance jobs return."""

_STAFF = """
SELECT user_id, ROW_NUMBER() OVER (ORDER BY user_id) AS slot, COUNT(*) OVER () AS n
FROM app_users WHERE role IN ('STAFF', 'MODERATOR', 'ADMIN')
"""

# Every clock of ACTIVE reports that hold an overdue clock is flagged at 2025-12-31 23:00 UTC.
MARK_BREACHED = """
WITH chosen AS (
  SELECT DISTINCT k.report_id FROM sla_clocks k JOIN reports r ON r.report_id = k.report_id
  WHERE k.target_due_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND r.current_status IN ('SUBMITTED','TRIAGED','IN_PROGRESS','ON_HOLD'))
SELECT k.sla_id, k.report_id, k.target_due_at,
       CASE WHEN c.report_id IS NOT NULL THEN true ELSE k.breached END AS breached,
       CASE WHEN c.report_id IS NOT NULL THEN TIMESTAMPTZ '2025-12-31 23:00:00+00'
            ELSE k.breached_at END AS breached_at
FROM sla_clocks k LEFT JOIN chosen c ON c.report_id = k.report_id
"""

# One history row per step of the path to the current status, two hours apart.
EXPAND_LIFECYCLE = f"""
WITH paths(status, path) AS (VALUES
  ('SUBMITTED', ['SUBMITTED']),
  ('TRIAGED', ['SUBMITTED', 'TRIAGED']),
  ('IN_PROGRESS', ['SUBMITTED', 'TRIAGED', 'IN_PROGRESS']),
  ('ON_HOLD', ['SUBMITTED', 'TRIAGED', 'ON_HOLD']),
  ('RESOLVED', ['SUBMITTED', 'TRIAGED', 'IN_PROGRESS', 'RESOLVED']),
  ('CLOSED', ['SUBMITTED', 'TRIAGED', 'IN_PROGRESS', 'RESOLVED', 'CLOSED']),
  ('MERGED', ['SUBMITTED', 'MERGED'])),
steps AS (
  SELECT r.report_id, r.created_at, p.user_id AS changed_by, g.i AS position, pa.path[g.i + 1] AS status
  FROM reports r
  JOIN paths pa ON pa.status = r.current_status
  JOIN ({_STAFF}) p ON p.slot = ((r.report_id % p.n) + p.n) % p.n + 1
  CROSS JOIN LATERAL generate_series(0, len(pa.path) - 1) g(i)
  WHERE r.created_at IS NOT NULL)
SELECT report_id, position::INTEGER AS position, status, 'Auto status: ' || status AS note,
       changed_by, created_at + to_hours(2 * position) AS changed_at
FROM steps
"""

# One PENDING e-mail per distinct (report, subscriber) of an existing report.
BUILD_NOTIFICATIONS = """
SELECT DISTINCT s.report_id, s.user_id AS recipient_user_id, 'EMAIL' AS channel,
       '{"report_id":' || s.report_id || ',"kind":"update"}' AS payload,
       NULL::TIMESTAMPTZ AS sent_at, 'PENDING' AS status
FROM subscriptions s WHERE s.report_id IN (SELECT report_id FROM reports)
"""

# Row counts before and after deleting MERGED reports and their child rows.
DELETE_REPORTS = """
WITH gone AS (SELECT report_id FROM reports WHERE current_status = 'MERGED')
SELECT 'reports' AS table_name, (SELECT COUNT(*) FROM reports)::BIGINT AS rows_before,
       (SELECT COUNT(*) FROM reports WHERE report_id NOT IN (SELECT report_id FROM gone))::BIGINT
         AS rows_after
UNION ALL SELECT 'status_updates', (SELECT COUNT(*) FROM status_updates),
       (SELECT COUNT(*) FROM status_updates WHERE report_id NOT IN (SELECT report_id FROM gone))
UNION ALL SELECT 'assignments', (SELECT COUNT(*) FROM assignments),
       (SELECT COUNT(*) FROM assignments WHERE report_id NOT IN (SELECT report_id FROM gone))
UNION ALL SELECT 'sla_clocks', (SELECT COUNT(*) FROM sla_clocks),
       (SELECT COUNT(*) FROM sla_clocks WHERE report_id NOT IN (SELECT report_id FROM gone))
UNION ALL SELECT 'subscriptions', (SELECT COUNT(*) FROM subscriptions),
       (SELECT COUNT(*) FROM subscriptions WHERE report_id NOT IN (SELECT report_id FROM gone))
UNION ALL SELECT 'upvotes', (SELECT COUNT(*) FROM upvotes),
       (SELECT COUNT(*) FROM upvotes WHERE report_id NOT IN (SELECT report_id FROM gone))
"""
