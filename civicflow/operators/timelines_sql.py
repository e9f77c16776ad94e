"""DuckDB statements of what the timeline operators return."""

REPORT_EVENT_LOG = """
WITH events AS (
  SELECT report_id, created_at AS event_at, 1 AS k, 'created' AS event, report_id AS source_id, created_by AS actor_id,
         NULL::VARCHAR AS status FROM reports
  UNION ALL SELECT DISTINCT report_id, changed_at, 2, 'status', status_id, changed_by, status FROM status_updates
  UNION ALL SELECT report_id, assigned_at, 3, 'assigned', assignment_id, NULL, NULL FROM assignments
  UNION ALL SELECT report_id, accepted_at, 4, 'accepted', assignment_id, assignee_user_id, NULL FROM assignments
  UNION ALL SELECT report_id, breached_at, 5, 'breached', sla_id, NULL, NULL FROM sla_clocks
  UNION ALL SELECT report_id, created_at, 6, 'comment', comment_id, user_id, NULL FROM comments
  UNION ALL SELECT report_id, opened_at, 7, 'order_opened', wo_id, NULL, NULL FROM work_orders
  UNION ALL SELECT report_id, closed_at, 8, 'order_closed', wo_id, NULL, NULL FROM work_orders)
SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY event_at, k, source_id) AS seq,
       event_at, event, source_id, actor_id, status
FROM events WHERE event_at IS NOT NULL AND report_id IN (SELECT report_id FROM reports)
"""

TIME_IN_STATUS = """
WITH h AS (SELECT DISTINCT report_id, status_id, status, changed_at FROM status_updates),
steps AS (
  SELECT *, row_number() OVER w AS n, lag(status) OVER w AS before FROM h
  WINDOW w AS (PARTITION BY report_id ORDER BY changed_at, status_id)),
stays AS (
  SELECT report_id, status, changed_at,
         lead(changed_at) OVER (PARTITION BY report_id ORDER BY n) AS ended
  FROM steps WHERE n = 1 OR status IS DISTINCT FROM before)
SELECT category_id, status, count(*) AS stays, count(DISTINCT report_id) AS reports,
       avg(epoch_us(ended) - epoch_us(changed_at)) / 3.6e9 AS mean_hours,
       max(epoch_us(ended) - epoch_us(changed_at)) / 3.6e9 AS longest_hours
FROM stays JOIN reports USING (report_id) WHERE ended IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
"""

BACKLOG_HISTORY = """
WITH h AS (
  SELECT DISTINCT category_id, report_id, status_id, changed_at, (changed_at AT TIME ZONE 'UTC')::DATE AS day,
         coalesce(status IN ('SUBMITTED', 'TRIAGED', 'IN_PROGRESS', 'ON_HOLD'), false) AS active
  FROM status_updates JOIN reports USING (report_id)),
days AS (SELECT DISTINCT category_id, day FROM h),
ends AS (
  SELECT report_id, category_id, day, active FROM h
  QUALIFY row_number() OVER (PARTITION BY report_id, day ORDER BY changed_at DESC, status_id DESC) = 1),
spans AS (
  SELECT *, lead(day) OVER w AS until, coalesce(lag(active) OVER w, false) AS was FROM ends
  WINDOW w AS (PARTITION BY report_id ORDER BY day))
SELECT d.category_id, d.day,
       count(*) FILTER (s.active AND s.day <= d.day AND (s.until IS NULL OR s.until > d.day)) AS active_reports,
       count(*) FILTER (s.day = d.day AND s.active AND NOT s.was) AS entered,
       count(*) FILTER (s.day = d.day AND s.was AND NOT s.active) AS exited
FROM days d JOIN spans s ON s.category_id = d.category_id GROUP BY ALL
"""
