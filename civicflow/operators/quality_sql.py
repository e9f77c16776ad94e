"""DuckDB SQL stating what the data-quality audits return."""

_STATUSES = "('SUBMITTED','TRIAGED','IN_PROGRESS','ON_HOLD','RESOLVED','CLOSED','MERGED')"

# Repeated (report, user) pairs per engagement table.
DUPLICATE_ENGAGEMENT = """
SELECT 'subscriptions' AS table_name,
       (SELECT COUNT(*) FROM (SELECT report_id, user_id FROM subscriptions
                              GROUP BY 1, 2 HAVING COUNT(*) > 1))::BIGINT AS repeated_pairs
UNION ALL
SELECT 'upvotes',
       (SELECT COUNT(*) FROM (SELECT report_id, user_id FROM upvotes
                              GROUP BY 1, 2 HAVING COUNT(*) > 1))::BIGINT
"""

# Reports with two or more active assignments.
MULTI_ACTIVE_ASSIGNMENTS = """
SELECT report_id, COUNT(*)::BIGINT AS active_count FROM assignments
WHERE is_active GROUP BY report_id HAVING COUNT(*) > 1
"""

# One row per (row, violated rule).
CHECK_ROWS = f"""
SELECT 'departments' AS table_name, dept_id AS row_id, 'email' AS rule FROM departments
  WHERE email IS NOT NULL AND strpos(email, '@') <= 1
UNION ALL SELECT 'service_areas', area_id, 'geojson' FROM service_areas
  WHERE geojson IS NOT NULL
    AND NOT (json_valid(geojson) AND json_type(geojson) = 'OBJECT' AND rtrim(geojson) LIKE '%}}')
UNION ALL SELECT 'categories', category_id, 'positive:default_sla_hours' FROM categories
  WHERE default_sla_hours <= 0
UNION ALL SELECT 'severities', severity_id, 'positive:weight' FROM severities WHERE weight <= 0
UNION ALL SELECT 'app_users', user_id, 'enum:role' FROM app_users
  WHERE role IS NOT NULL AND role NOT IN ('RESIDENT','STAFF','MODERATOR','ADMIN')
UNION ALL SELECT 'app_users', user_id, 'email' FROM app_users
  WHERE email IS NOT NULL AND strpos(email, '@') <= 1
UNION ALL SELECT 'reports', report_id, 'not_null:created_at' FROM reports WHERE created_at IS NULL
UNION ALL SELECT 'reports', report_id, 'not_null:current_status' FROM reports
  WHERE current_status IS NULL
UNION ALL SELECT 'reports', report_id, 'enum:current_status' FROM reports
  WHERE current_status IS NOT NULL AND current_status NOT IN {_STATUSES}
UNION ALL SELECT 'status_updates', status_id, 'not_null:status' FROM status_updates
  WHERE status IS NULL
UNION ALL SELECT 'status_updates', status_id, 'enum:status' FROM status_updates
  WHERE status IS NOT NULL AND status NOT IN {_STATUSES}
UNION ALL SELECT 'sla_clocks', sla_id, 'breach_time' FROM sla_clocks
  WHERE breached AND breached_at IS NULL
"""


def _dup(table: str, cols: str) -> str:
    value = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols.split(","))
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols.split(","))
    return (f"SELECT '{table}' AS table_name, '{cols}' AS key_columns, {value} AS key_value, "
            f"COUNT(*)::BIGINT AS occurrences FROM {table} WHERE {not_null} "
            f"GROUP BY {cols} HAVING COUNT(*) > 1")


# Key values held by two or more rows, for every declared unique key.
CHECK_UNIQUE = "\nUNION ALL\n".join([
    _dup("departments", "dept_id"), _dup("service_areas", "area_id"),
    _dup("categories", "category_id"), _dup("severities", "severity_id"),
    _dup("app_users", "user_id"), _dup("reports", "report_id"),
    _dup("status_updates", "status_id"), _dup("assignments", "assignment_id"),
    _dup("sla_clocks", "sla_id"), _dup("subscriptions", "sub_id"), _dup("upvotes", "upvote_id"),
    _dup("app_users", "email"), _dup("departments", "name"), _dup("service_areas", "name"),
    _dup("categories", "name"), _dup("sla_clocks", "report_id"),
    _dup("subscriptions", "report_id,user_id"), _dup("upvotes", "report_id,user_id"),
])


def _orphans(child: str, col: str, row_id: str, parent: str, key: str) -> str:
    return (f"SELECT '{child}' AS table_name, '{col}' AS column_name, {row_id} AS row_id, "
            f"{col} AS missing_value FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent})")


# Child rows whose reference matches no parent.
CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join([
    _orphans("service_areas", "dept_id", "area_id", "departments", "dept_id"),
    _orphans("assignments", "dept_id", "assignment_id", "departments", "dept_id"),
    _orphans("reports", "created_by", "report_id", "app_users", "user_id"),
    _orphans("status_updates", "changed_by", "status_id", "app_users", "user_id"),
    _orphans("assignments", "assignee_user_id", "assignment_id", "app_users", "user_id"),
    _orphans("subscriptions", "user_id", "sub_id", "app_users", "user_id"),
    _orphans("upvotes", "user_id", "upvote_id", "app_users", "user_id"),
    _orphans("reports", "category_id", "report_id", "categories", "category_id"),
    _orphans("reports", "severity_id", "report_id", "severities", "severity_id"),
    _orphans("reports", "area_id", "report_id", "service_areas", "area_id"),
    _orphans("status_updates", "report_id", "status_id", "reports", "report_id"),
    _orphans("assignments", "report_id", "assignment_id", "reports", "report_id"),
    _orphans("sla_clocks", "report_id", "sla_id", "reports", "report_id"),
    _orphans("subscriptions", "report_id", "sub_id", "reports", "report_id"),
    _orphans("upvotes", "report_id", "upvote_id", "reports", "report_id"),
])

# Reports whose latest history row (by changed_at, then status_id) disagrees with current_status.
STATUS_DRIFT = """
WITH ranked AS (
  SELECT report_id, status,
         ROW_NUMBER() OVER (PARTITION BY report_id ORDER BY changed_at DESC, status_id DESC) AS rn
  FROM status_updates)
SELECT r.report_id, r.current_status, k.status AS latest_status
FROM reports r JOIN ranked k ON k.report_id = r.report_id AND k.rn = 1
WHERE r.current_status IS DISTINCT FROM k.status
"""

# History rows stamped before their report's creation, once per status_id.
HISTORY_TIME_ANOMALIES = """
WITH u AS (SELECT DISTINCT status_id, report_id, changed_at FROM status_updates)
SELECT u.status_id, u.report_id, u.changed_at, r.created_at,
       (epoch_us(r.created_at) - epoch_us(u.changed_at)) / 1e6 AS lead_seconds
FROM u JOIN reports r ON r.report_id = u.report_id
WHERE r.created_at IS NOT NULL AND u.changed_at < r.created_at
"""

# Clocks whose deadline differs from created_at + hours x weight hours.
SLA_DEADLINE_AUDIT = """
WITH e AS (
  SELECT k.sla_id, k.report_id, k.target_due_at,
         make_timestamptz(epoch_us(r.created_at)
           + CAST(c.default_sla_hours * s.weight * 3600000000 AS BIGINT)) AS expected_due_at
  FROM sla_clocks k
  JOIN reports r ON r.report_id = k.report_id
  JOIN categories c ON c.category_id = r.category_id
  JOIN severities s ON s.severity_id = r.severity_id
  WHERE r.created_at IS NOT NULL)
SELECT sla_id, report_id, target_due_at, expected_due_at,
       (epoch_us(target_due_at) - epoch_us(expected_due_at)) / 1e6 AS diff_seconds
FROM e WHERE target_due_at <> expected_due_at
"""

# Post-load verification figures.
VERIFICATION_RUN = f"""
SELECT 'status:' || COALESCE(current_status, 'NULL') AS figure, COUNT(*)::DOUBLE AS value
FROM reports GROUP BY current_status
UNION ALL
SELECT 'breach_ratio', (COUNT(*) FILTER (WHERE breached))::DOUBLE / COUNT(*) FROM sla_clocks
HAVING COUNT(*) > 0
UNION ALL
SELECT 'repeated_subscription_pairs', COUNT(*)::DOUBLE FROM
  (SELECT 1 FROM subscriptions GROUP BY report_id, user_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'repeated_upvote_pairs', COUNT(*)::DOUBLE FROM
  (SELECT 1 FROM upvotes GROUP BY report_id, user_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'multi_active_reports', COUNT(*)::DOUBLE FROM
  (SELECT 1 FROM assignments WHERE is_active GROUP BY report_id HAVING COUNT(*) > 1)
"""
