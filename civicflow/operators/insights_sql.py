"""DuckDB statements of what ranked search, resolution curves, deadline alerts and the shared-resident estimate return."""

RANKED_REPORT_SEARCH = r"""
WITH texts AS (
    SELECT report_id, list_transform(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(description, ''), '[\p{L}\p{Nd}]+'),
                                     lambda w: lower(w)) AS words FROM reports
), totals AS (SELECT count(*) AS n, avg(len(words)) AS mean_length FROM texts),
asked AS (
    SELECT DISTINCT query, unnest(list_transform(regexp_extract_all(query, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS word
    FROM (VALUES ('dark street lamp'), ('Water leak near HARBOR'), ('child tripped, broken curb'), ('café')) v(query)
), found AS (
    SELECT report_id, len(words) AS length, word, count(*) AS f
    FROM (SELECT report_id, words, unnest(words) AS word FROM texts) GROUP BY ALL
), holders AS (SELECT word, count(*) AS held FROM found GROUP BY word),
scored AS (
    SELECT query, report_id, round(sum(ln(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * f
                                       / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
    FROM asked JOIN found USING (word) JOIN holders USING (word), totals GROUP BY ALL
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, report_id DESC)::int AS position, report_id, score
FROM scored QUALIFY position <= 20
"""

RESOLUTION_CURVES = """
WITH done AS (SELECT report_id, min(changed_at) AS done_at FROM status_updates WHERE status IN ('RESOLVED', 'CLOSED') GROUP BY 1),
waits AS (
    SELECT category_id, coalesce(done_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00', false) AS resolved, greatest(0, floor(epoch_us(
        CASE WHEN done_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN done_at ELSE TIMESTAMPTZ '2026-01-01 00:00:00+00' END - created_at) / 3.6e9))::bigint AS hour
    FROM reports LEFT JOIN done USING (report_id) WHERE created_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
), steps AS (SELECT category_id, hour, count(*) AS resolved FROM waits WHERE resolved GROUP BY ALL),
risk AS (
    SELECT s.category_id, s.hour, count(*) AS at_risk, any_value(s.resolved) AS resolved
    FROM steps s JOIN waits w ON w.category_id = s.category_id AND w.hour >= s.hour GROUP BY ALL
)
SELECT category_id, hour, at_risk, resolved, product(1 - resolved / at_risk) OVER (PARTITION BY category_id ORDER BY hour) AS still_open FROM risk
"""

MISSED_DEADLINE_ALERTS = """
WITH due AS (SELECT report_id, min(target_due_at) AS due_at FROM sla_clocks GROUP BY 1)
SELECT report_id, due_at FROM due WHERE due_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND NOT EXISTS (
    SELECT 1 FROM status_updates s WHERE s.report_id = due.report_id AND status IN ('RESOLVED', 'CLOSED') AND changed_at <= due_at)
"""

# Exact numbers; the job estimates them.
RESIDENT_OVERLAP = """
WITH r AS (
    SELECT DISTINCT area_id, created_by FROM reports
    WHERE created_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
), n AS (SELECT area_id, count(*) AS n FROM r GROUP BY 1),
shared AS (SELECT a.area_id AS a, b.area_id AS b, count(*) AS n FROM r a JOIN r b USING (created_by) WHERE a.area_id < b.area_id GROUP BY ALL)
SELECT a.area_id AS area_a, b.area_id AS area_b, a.n + b.n - coalesce(s.n, 0) AS in_either, coalesce(s.n, 0) AS in_both
FROM n a JOIN n b ON a.area_id < b.area_id LEFT JOIN shared s ON s.a = a.area_id AND s.b = b.area_id
"""

RECURRING_ISSUES = """
WITH done AS (
    SELECT report_id, min(changed_at) AS finished_at FROM status_updates WHERE status IN ('RESOLVED', 'CLOSED') GROUP BY 1
)
SELECT a.report_id, finished_at, arg_min(b.report_id, (b.created_at, b.report_id)) AS next_report_id, count(*) AS returns,
       (epoch_us(min(b.created_at)) - epoch_us(finished_at)) / 3.6e9 AS hours_until
FROM reports a JOIN done USING (report_id) JOIN reports b ON a.category_id = b.category_id AND a.report_id != b.report_id
    AND abs(a.latitude - b.latitude) <= 0.0005 AND abs(a.longitude - b.longitude) <= 0.0005
    AND b.created_at > finished_at AND epoch_us(b.created_at) <= epoch_us(finished_at) + 90 * 24 * 3600000000
GROUP BY a.report_id, finished_at
"""

STATUS_PATHS = """
WITH RECURSIVE entries AS (
    SELECT DISTINCT ON (status_id) report_id, changed_at, status_id, status FROM status_updates
    WHERE status IN ('SUBMITTED', 'TRIAGED', 'IN_PROGRESS', 'ON_HOLD', 'RESOLVED', 'CLOSED', 'MERGED')
), marked AS (
    SELECT *, row_number() OVER w AS place, lag(status) OVER w AS before FROM entries WINDOW w AS (PARTITION BY report_id ORDER BY changed_at, status_id)
), steps AS (SELECT report_id, place, status FROM marked WHERE before IS DISTINCT FROM status),
paths AS (
    SELECT report_id, status AS path, min(place) AS reached, 1 AS n FROM steps GROUP BY ALL
    UNION ALL
    SELECT p.report_id, path || ' > ' || status, min(place), n + 1 FROM paths p JOIN steps s ON p.report_id = s.report_id AND place > reached
    WHERE n < 5 GROUP BY p.report_id, path || ' > ' || status, n + 1
)
SELECT path, count(*) AS reports, count(*) / (SELECT count(DISTINCT report_id) FROM steps) AS share
FROM paths WHERE n > 1 GROUP BY path HAVING 100 * count(*) >= (SELECT count(DISTINCT report_id) FROM steps)
"""
