"""SQL statement (DuckDB dialect) of the activity subtotals."""

from zonelytics.operators.activity_sql import CLASSIFY_ZONES_CTE, INGEST_ACTIVITY_SQL

ACTIVITY_SUBTOTALS_SQL = "WITH RECURSIVE " + CLASSIFY_ZONES_CTE + f""",
work AS (SELECT square_id AS id FROM zones WHERE is_work_square AND square_id BETWEEN 1 AND 10000),
edges AS (
  SELECT a.id AS a, b.id AS b FROM work a, work b
  WHERE abs(a.id - b.id) = 100 OR (abs(a.id - b.id) = 1 AND (a.id - 1) // 100 = (b.id - 1) // 100)
),
reached AS (SELECT id, id AS other FROM work UNION SELECT reached.id, edges.b FROM reached JOIN edges ON other = edges.a),
districts AS (SELECT id AS square_id, min(other) AS district_id FROM reached GROUP BY id),
a AS ({INGEST_ACTIVITY_SQL}),
r AS (
  SELECT square_id, day, coalesce(district_id::VARCHAR, 'none') AS district,
         CASE WHEN dayofweek(day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
         CASE WHEN country_code = 39 THEN 'home' WHEN coalesce(country_code, 0) = 0 THEN 'unknown' ELSE 'foreign' END AS origin,
         coalesce(sms_in_activity::DOUBLE, 0) + coalesce(sms_out_activity::DOUBLE, 0) + coalesce(call_in_activity::DOUBLE, 0)
         + coalesce(call_out_activity::DOUBLE, 0) + coalesce(inet_traffic_activity::DOUBLE, 0) AS amount
  FROM a LEFT JOIN districts USING (square_id)
)
SELECT coalesce(district, 'all') AS district, coalesce(day_type, 'all') AS day_type, coalesce(origin, 'all') AS origin,
       sum(amount) AS activity, count(DISTINCT square_id) AS cells, count(DISTINCT day) AS days
FROM r GROUP BY CUBE (r.district, r.day_type, r.origin) HAVING count(*) > 0"""
