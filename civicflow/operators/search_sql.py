"""DuckDB SQL stating what the search and lookup jobs return."""

from civicflow.operators.views_sql import REPORT_SUMMARIES

# Summaries with title ILIKE '%lamp%' in area 1, numbered newest first (null times first).
SEARCH_REPORTS = f"""
WITH s AS ({REPORT_SUMMARIES}), r AS (SELECT report_id, area_id FROM reports)
SELECT ROW_NUMBER() OVER (ORDER BY s.created_at DESC NULLS FIRST, s.report_id DESC)::BIGINT AS position,
       s.*
FROM s JOIN r USING (report_id)
WHERE s.title ILIKE '%lamp%' AND r.area_id = 1
"""

# Areas and categories by name, severities by weight descending, then the seven statuses.
REFERENCE_LISTS = """
SELECT 'area' AS kind, (ROW_NUMBER() OVER (ORDER BY name, area_id))::INTEGER AS position,
       area_id AS item_id, name, NULL::VARCHAR AS description, NULL::INTEGER AS default_sla_hours,
       NULL::DOUBLE AS weight
FROM service_areas
UNION ALL
SELECT 'category', (ROW_NUMBER() OVER (ORDER BY name, category_id))::INTEGER, category_id, name,
       description, default_sla_hours, NULL::DOUBLE
FROM categories
UNION ALL
SELECT 'severity', (ROW_NUMBER() OVER (ORDER BY weight DESC, severity_id))::INTEGER, severity_id,
       label, NULL, NULL, weight::DOUBLE
FROM severities
UNION ALL
SELECT 'status', p::INTEGER, NULL::BIGINT, s, NULL, NULL, NULL
FROM (VALUES (1, 'SUBMITTED'), (2, 'TRIAGED'), (3, 'IN_PROGRESS'), (4, 'ON_HOLD'),
             (5, 'RESOLVED'), (6, 'CLOSED'), (7, 'MERGED')) v(p, s)
"""
