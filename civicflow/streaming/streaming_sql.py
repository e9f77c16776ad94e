"""DuckDB SQL stating the final results of the deterministic streaming jobs."""

# Latest valid change per report by (changed_at, status_id), whatever the arrival order.
STREAM_STATUS_CHANGES = """
WITH c AS (SELECT DISTINCT status_id, report_id, status, changed_by, changed_at FROM status_updates),
ok AS (
  SELECT c.* FROM c
  WHERE c.report_id IN (SELECT report_id FROM reports)
    AND c.status IN ('SUBMITTED','TRIAGED','IN_PROGRESS','ON_HOLD','RESOLVED','CLOSED','MERGED')
    AND c.changed_by IN (SELECT user_id FROM app_users)),
last AS (
  SELECT report_id, arg_max(status, (changed_at, status_id)) AS s, COUNT(DISTINCT status_id) AS n
  FROM ok GROUP BY report_id)
SELECT r.report_id, CASE WHEN l.s IS NOT NULL THEN l.s ELSE r.current_status END AS current_status,
       COALESCE(l.n, 0)::BIGINT AS changes_applied
FROM reports r LEFT JOIN last l ON l.report_id = r.report_id
"""

# Distinct keys per UTC hour and agency (null agency shown as UNKNOWN).
STREAM_FEED_INTAKE_HOURLY = """
SELECT make_timestamptz((epoch_us(created_date) // 3600000000) * 3600000000) AS hour_start,
       COALESCE(agency, 'UNKNOWN') AS agency, COUNT(DISTINCT unique_key)::BIGINT AS records
FROM feed_311
WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
GROUP BY 1, 2
"""

# Every report once, under the status that STREAM_STATUS_CHANGES ends with.
DASHBOARD_DELTAS = f"""
WITH current AS ({STREAM_STATUS_CHANGES})
SELECT area_id, severity_id, COALESCE(NULLIF(upper(c.current_status), ''), 'UNKNOWN') AS status, COUNT(*)::BIGINT AS reports
FROM reports r JOIN current c USING (report_id)
GROUP BY ALL
"""
