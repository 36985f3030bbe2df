"""SQL statements (DuckDB dialect) of the joins of readings with activity, as plain comparisons of all pairs."""

from zonelytics.operators.activity_sql import INGEST_ACTIVITY_SQL, SESSIONS_SQL
from zonelytics.operators.pollution_sql import PARSED_BY_FORMAT_CTE
from zonelytics.plans.zones_sql import INSIDE, QUADS_CTE

# Readings of hourly sensors with their instant, reading times being UTC+1, and the cells of every sensor.
_MATCHED_READINGS_CTE = PARSED_BY_FORMAT_CTE + "," + QUADS_CTE + f""",
m AS (SELECT cell_id, sensor_id FROM quads, leg WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL AND {INSIDE}),
h AS (
  SELECT ok.*, reading_time - INTERVAL 1 HOUR AS read_at FROM ok
  WHERE sensor_id IN (SELECT sensor_id FROM leg WHERE time_instant_format = 'YYYY/MM/DD HH24:MI')
)"""

READINGS_WITH_LATEST_ACTIVITY_SQL = "WITH " + _MATCHED_READINGS_CTE + f""",
a AS ({INGEST_ACTIVITY_SQL}),
slots AS (
  SELECT square_id, slot_start,
         sum(coalesce(sms_in_activity::DOUBLE, 0) + coalesce(sms_out_activity::DOUBLE, 0) + coalesce(call_in_activity::DOUBLE, 0)
             + coalesce(call_out_activity::DOUBLE, 0) + coalesce(inet_traffic_activity::DOUBLE, 0)) AS slot_activity
  FROM a GROUP BY ALL
),
r AS (SELECT h.*, cell_id, row_number() OVER () AS n FROM h JOIN m USING (sensor_id)),
latest AS (
  SELECT n, max(slot_start) AS slot_start FROM r JOIN slots ON square_id = cell_id AND slot_start <= read_at GROUP BY n
)
SELECT sensor_id, reading_time, value, cell_id AS square_id, latest.slot_start, slot_activity
FROM r LEFT JOIN latest USING (n) LEFT JOIN slots ON slots.square_id = cell_id AND slots.slot_start = latest.slot_start"""

ACTIVITY_DURING_OUTAGES_SQL = "WITH " + _MATCHED_READINGS_CTE + f""",
t AS (SELECT DISTINCT sensor_id, read_at FROM h),
o AS (
  SELECT sensor_id, lag(read_at) OVER (PARTITION BY sensor_id ORDER BY read_at) + INTERVAL 1 HOUR AS outage_start, read_at AS outage_end FROM t
),
runs AS ({SESSIONS_SQL})
SELECT sensor_id, cell_id AS square_id, outage_start, session_start, outage_end,
       epoch(least(outage_end, session_end) - greatest(outage_start, session_start)) / 60 AS overlap_minutes
FROM o JOIN m USING (sensor_id) JOIN runs ON square_id = cell_id
WHERE outage_start < outage_end AND greatest(outage_start, session_start) < least(outage_end, session_end)"""
