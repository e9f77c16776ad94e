"""DuckDB SQL stating what the view jobs return, over tables registered under their names."""

# Report joined to its area, category and severity names; unknown references drop the report.
REPORT_SUMMARIES = """
SELECT r.report_id, r.title, r.current_status, r.created_at,
       c.name AS category_name, a.name AS area_name, s.label AS severity_label
FROM reports r
JOIN service_areas a ON a.area_id = r.area_id
JOIN categories c ON c.category_id = r.category_id
JOIN severities s ON s.severity_id = r.severity_id
"""

# Active assignment rows, unchanged.
ACTIVE_ASSIGNMENTS = "SELECT * FROM assignments WHERE is_active"

# Clock with report title, category, severity and signed seconds to the deadline at 2026-01-01 UTC.
SLA_STATUS = """
SELECT k.sla_id, k.report_id, r.title, c.name AS category, s.label AS severity,
       k.target_due_at, k.breached, k.breached_at,
       (epoch_us(k.target_due_at) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 1e6
         AS seconds_to_deadline
FROM sla_clocks k
JOIN reports r ON r.report_id = k.report_id
JOIN categories c ON c.category_id = r.category_id
JOIN severities s ON s.severity_id = r.severity_id
"""

# Distinct subscribers and upvoters per report.
REPORT_ENGAGEMENT = """
SELECT r.report_id,
       (SELECT COUNT(DISTINCT s.user_id) FROM subscriptions s WHERE s.report_id = r.report_id)::BIGINT
         AS subscribers,
       (SELECT COUNT(DISTINCT u.user_id) FROM upvotes u WHERE u.report_id = r.report_id)::BIGINT
         AS upvotes
FROM reports r
"""
