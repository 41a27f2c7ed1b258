"""Reference SQL (DuckDB dialect) stating what some queries return.

Each entry names a query and holds SQL over views named after the input
tables; tests compare the Spark query with it.
"""

from __future__ import annotations

# Readings of the sensors bound in each set; a sid bound twice counts once.
PARAMETERIZED_QUERY_SQL = """
SELECT b.set_name, r.ts, r.sid, r.value, r.flag
FROM sensor_readings r
JOIN (SELECT DISTINCT set_name, sid FROM sensor_bindings WHERE sid IS NOT NULL) b ON r.sid = b.sid
"""

# Every sensor reading, appended unchanged.
BULK_APPEND_SQL = """
SELECT ts, sid, value, flag FROM sensor_readings
"""

# One row per resource entry with its scope, metric-entry and attribute counts.
EXPLODE_RESOURCES_SQL = """
SELECT request_id, received_at, CAST(pos - 1 AS INTEGER) AS resource_pos,
       CAST(len(coalesce(rm.scopeMetrics, [])) AS INTEGER) AS n_scopes,
       CAST(coalesce(list_sum(list_transform(coalesce(rm.scopeMetrics, []), lambda s: len(coalesce(s.metrics, [])))), 0) AS INTEGER) AS n_metric_entries,
       CAST(len(coalesce(rm.resource.attributes, [])) AS INTEGER) AS n_attributes
FROM (
  SELECT request_id, received_at, unnest(resourceMetrics) AS rm, generate_subscripts(resourceMetrics, 1) AS pos
  FROM metric_requests
)
"""

# One row per metric entry, numbered across the resource's scopes in order.
EXPLODE_METRICS_SQL = """
WITH r AS (
  SELECT request_id, received_at, unnest(resourceMetrics) AS rm, generate_subscripts(resourceMetrics, 1) AS rpos
  FROM metric_requests
), s AS (
  SELECT request_id, received_at, rpos, rm, unnest(rm.scopeMetrics) AS sm, generate_subscripts(rm.scopeMetrics, 1) AS spos
  FROM r
), m AS (
  SELECT request_id, received_at, rpos, spos, rm, unnest(sm.metrics) AS m, generate_subscripts(sm.metrics, 1) AS mi
  FROM s
)
SELECT request_id, received_at, CAST(rpos - 1 AS INTEGER) AS resource_pos, CAST(spos - 1 AS INTEGER) AS scope_pos,
       CAST(coalesce(list_sum(list_transform(rm.scopeMetrics[1:spos - 1], lambda x: len(coalesce(x.metrics, [])))), 0) + mi - 1 AS INTEGER) AS metric_pos,
       m.name AS metric,
       CASE WHEN m.gauge IS NOT NULL THEN 'gauge' WHEN m.sum IS NOT NULL THEN 'sum' WHEN m.histogram IS NOT NULL THEN 'histogram'
            WHEN m.summary IS NOT NULL THEN 'summary' WHEN m.exponentialHistogram IS NOT NULL THEN 'exponential_histogram' END AS metric_type,
       CAST(CASE WHEN m.gauge IS NOT NULL THEN coalesce(len(m.gauge.dataPoints), 0) WHEN m.sum IS NOT NULL THEN coalesce(len(m.sum.dataPoints), 0)
            WHEN m.histogram IS NOT NULL THEN coalesce(len(m.histogram.dataPoints), 0) WHEN m.summary IS NOT NULL THEN coalesce(len(m.summary.dataPoints), 0)
            WHEN m.exponentialHistogram IS NOT NULL THEN coalesce(len(m.exponentialHistogram.dataPoints), 0) ELSE 0 END AS INTEGER) AS n_points
FROM m
"""

# Each metric entry, kept when no earlier entry of its resource has the same name (NULL as '').
DEDUP_METRICS_SQL = """
WITH r AS (
  SELECT request_id, received_at, unnest(resourceMetrics) AS rm, generate_subscripts(resourceMetrics, 1) AS rpos
  FROM metric_requests
), s AS (
  SELECT request_id, received_at, rpos, rm, unnest(rm.scopeMetrics) AS sm, generate_subscripts(rm.scopeMetrics, 1) AS spos
  FROM r
), m AS (
  SELECT request_id, received_at, rpos, spos, rm, unnest(sm.metrics) AS m, generate_subscripts(sm.metrics, 1) AS mi
  FROM s
)
SELECT request_id, received_at, CAST(rpos - 1 AS INTEGER) AS resource_pos,
       CAST(coalesce(list_sum(list_transform(rm.scopeMetrics[1:spos - 1], lambda x: len(coalesce(x.metrics, [])))), 0) + mi - 1 AS INTEGER) AS metric_pos,
       m.name AS metric,
       list_position(
         flatten(list_transform(rm.scopeMetrics, lambda x: list_transform(coalesce(x.metrics, []), lambda y: coalesce(y.name, '')))),
         coalesce(m.name, '')
       ) = coalesce(list_sum(list_transform(rm.scopeMetrics[1:spos - 1], lambda x: len(coalesce(x.metrics, [])))), 0) + mi AS kept
FROM m
"""

ORACLE_SQL: dict[str, str] = {
    "parameterized_query": PARAMETERIZED_QUERY_SQL,
    "bulk_append": BULK_APPEND_SQL,
    "explode_resources": EXPLODE_RESOURCES_SQL,
    "explode_metrics": EXPLODE_METRICS_SQL,
    "dedup_metrics": DEDUP_METRICS_SQL,
}
