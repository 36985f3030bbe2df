"""SQL statements (DuckDB dialect) of day completeness and of filled hourly series."""

from zonelytics.operators.activity_sql import INGEST_ACTIVITY_SQL
from zonelytics.operators.pollution_sql import PARSED_BY_FORMAT_CTE

DAY_COMPLETENESS_SQL = f"""
WITH a AS ({INGEST_ACTIVITY_SQL}),
r AS (
  SELECT day, coalesce(sms_in_activity::DOUBLE, 0) + coalesce(sms_out_activity::DOUBLE, 0) + coalesce(call_in_activity::DOUBLE, 0)
              + coalesce(call_out_activity::DOUBLE, 0) + coalesce(inet_traffic_activity::DOUBLE, 0) AS amount,
         CAST(epoch_ms(d.arrived_at) AS DATE) AS delivered
  FROM a LEFT JOIN (SELECT square_id, time_interval, country_code, min(arrived_at) AS arrived_at FROM activity_arrivals GROUP BY ALL) d
    ON a.square_id = d.square_id AND a.time_interval = d.time_interval AND a.country_code IS NOT DISTINCT FROM d.country_code
),
g AS (SELECT day, delivered, count(*) AS rows, sum(amount) AS activity FROM r GROUP BY ALL)
SELECT day, delivered, rows, activity,
       CASE WHEN delivered IS NOT NULL THEN
         (SELECT sum(b.activity) FROM g b WHERE b.day = g.day AND b.delivered <= g.delivered)
         / nullif((SELECT sum(b.activity) FROM g b WHERE b.day = g.day), 0) END AS share_so_far
FROM g"""

HOURLY_SERIES_SQL = "WITH " + PARSED_BY_FORMAT_CTE + """,
h AS (
  SELECT sensor_id, date_trunc('hour', reading_time)::TIMESTAMP AS hour, avg(value) AS value FROM ok
  WHERE sensor_id IN (SELECT sensor_id FROM leg WHERE time_instant_format = 'YYYY/MM/DD HH24:MI') GROUP BY ALL
),
n AS (
  SELECT *, lead(hour) OVER w AS next_hour, lead(value) OVER w AS next_value FROM h WINDOW w AS (PARTITION BY sensor_id ORDER BY hour)
),
gaps AS (SELECT *, date_diff('hour', hour, next_hour) AS gap FROM n WHERE date_diff('hour', hour, next_hour) BETWEEN 2 AND 25)
SELECT sensor_id, hour, value, false AS filled FROM h
UNION ALL
SELECT sensor_id, hour + to_hours(step), value + (next_value - value) * step / gap, true
FROM gaps JOIN (SELECT unnest(range(1, 25)) AS step) ON step < gap"""
