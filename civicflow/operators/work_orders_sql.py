"""DuckDB statements of what the work order operators return."""

WORK_ORDER_COSTS = """
SELECT d.dept_id,
  (SELECT count(*) FROM work_orders w WHERE w.dept_id = d.dept_id) AS orders,
  (SELECT count(*) FROM work_orders w WHERE w.dept_id = d.dept_id AND closed_at IS NULL) AS open_orders,
  (SELECT coalesce(sum(cost_estimate), 0) FROM work_orders w
   WHERE w.dept_id = d.dept_id AND cost_actual IS NOT NULL) AS estimate_total,
  (SELECT coalesce(sum(cost_actual), 0) FROM work_orders w
   WHERE w.dept_id = d.dept_id AND cost_estimate IS NOT NULL) AS actual_total,
  (SELECT count(*) FROM work_orders w WHERE w.dept_id = d.dept_id AND cost_actual > cost_estimate) AS over_estimate,
  (SELECT coalesce(sum(qty * unit_cost), 0) FROM work_parts JOIN work_orders w USING (wo_id)
   WHERE w.dept_id = d.dept_id) AS parts_total
FROM departments d
"""

WORK_ORDER_COVERAGE = """
SELECT floor(1000.0 * (SELECT count(*) FROM work_orders) / nullif(count(*), 0) + 0.5) / 10 AS wo_pct FROM reports
"""
