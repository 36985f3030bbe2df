"""SQL statements (DuckDB dialect) of what the exposure analyses return.

All but the station count use the label keys of zonelytics.functions.labels,
which plain SQL lacks, as SQL functions substance_key and unit_key.
"""

from zonelytics.operators.pollution_sql import PARSED_BY_FORMAT_CTE, SENSOR_STATS_CTE
from zonelytics.plans.zones_sql import INSIDE, QUADS_CTE

SENSOR_STATION_CELLS_SQL = "WITH " + QUADS_CTE + f""",
s AS (SELECT DISTINCT sensor_lat, sensor_long FROM sensor_legend WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL),
m AS (SELECT cell_id, count(*) AS stations FROM quads, s WHERE {INSIDE} GROUP BY cell_id)
SELECT g.cell_id AS square_id, coalesce(m.stations, 0) AS stations FROM city_grid g LEFT JOIN m USING (cell_id)"""

UNDEFINED_ZONE_ESTIMATES_SQL = "WITH " + SENSOR_STATS_CTE + "," + QUADS_CTE + f""",
s AS (
  SELECT sum_measurement::DOUBLE AS v, sensor_long, sensor_lat, substance_key(sensor_type) AS substance, unit_key(uom) AS unit
  FROM stats WHERE sum_measurement IS NOT NULL AND sensor_lat IS NOT NULL AND sensor_long IS NOT NULL
),
m AS (SELECT DISTINCT cell_id FROM quads, s WHERE {INSIDE}),
c AS (
  SELECT cell_id,
         (coordinates[1][1][1] + coordinates[1][2][1] + coordinates[1][3][1] + coordinates[1][4][1]) / 4 AS cx,
         (coordinates[1][1][2] + coordinates[1][2][2] + coordinates[1][3][2] + coordinates[1][4][2]) / 4 AS cy
  FROM city_grid WHERE len(coordinates[1]) >= 4 AND cell_id NOT IN (SELECT cell_id FROM m)
),
d AS (SELECT cell_id, substance, unit, v, sqrt((sensor_long - cx) ^ 2 + (sensor_lat - cy) ^ 2) AS distance FROM c, s)
SELECT cell_id AS square_id, substance, unit,
       coalesce(avg(v) FILTER (WHERE distance = 0),
                sum(v / distance ^ 2) FILTER (WHERE distance > 0) / sum(1 / distance ^ 2) FILTER (WHERE distance > 0)) AS estimate,
       min(distance) AS nearest_distance
FROM d GROUP BY ALL"""

ZONE_GUIDELINE_EXCEEDANCES_SQL = "WITH " + PARSED_BY_FORMAT_CTE + "," + QUADS_CTE + f""",
guidelines(substance, guideline, unit) AS (
  VALUES ('pm2.5', 15.0::DOUBLE, 'ug/m3'), ('pm10', 45.0, 'ug/m3'), ('nitrogendioxide', 25.0, 'ug/m3'),
         ('sulphurdioxide', 40.0, 'ug/m3'), ('carbonmonoxide', 4.0, 'mg/m3')
),
lab AS (
  SELECT sensor_id, sensor_lat, sensor_long, unit_key(uom) AS unit,
         CASE substance_key(sensor_type) WHEN 'sulfurdioxide' THEN 'sulphurdioxide' ELSE substance_key(sensor_type) END AS substance
  FROM leg WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL
),
m AS (SELECT cell_id, sensor_id, substance, guideline FROM quads, lab JOIN guidelines USING (substance, unit) WHERE {INSIDE}),
daily AS (SELECT sensor_id, CAST(reading_time AS DATE) AS day, avg(value) AS mean FROM ok GROUP BY ALL),
z AS (SELECT cell_id, substance, guideline, day, avg(mean) AS value FROM m JOIN daily USING (sensor_id) GROUP BY ALL)
SELECT cell_id AS square_id, substance, guideline, count(*) AS days,
       count(*) FILTER (WHERE value > guideline) AS days_above, max(value) AS worst_value
FROM z GROUP BY ALL"""

ZONE_POLLUTION_EXPOSURE_SQL = "WITH " + PARSED_BY_FORMAT_CTE + "," + QUADS_CTE + f""",
lab AS (
  SELECT sensor_id, sensor_lat, sensor_long, substance_key(sensor_type) AS substance, unit_key(uom) AS unit,
         coalesce(time_instant_format = 'YYYY/MM/DD', false) AS daily
  FROM leg WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL
),
m AS (SELECT cell_id, sensor_id, substance, unit, daily FROM quads, lab WHERE {INSIDE}),
a AS (
  SELECT DISTINCT * FROM cell_activity
  WHERE square_id BETWEEN 1 AND 10000 AND time_interval % 600000 = 0
    AND NOT coalesce(sms_in_activity < 0 OR isnan(sms_in_activity), false)
    AND NOT coalesce(sms_out_activity < 0 OR isnan(sms_out_activity), false)
    AND NOT coalesce(call_in_activity < 0 OR isnan(call_in_activity), false)
    AND NOT coalesce(call_out_activity < 0 OR isnan(call_out_activity), false)
    AND NOT coalesce(inet_traffic_activity < 0 OR isnan(inet_traffic_activity), false)
),
w AS (
  SELECT square_id, epoch_ms(time_interval + 3600000) AS slot,
         coalesce(sms_in_activity::DOUBLE, 0) + coalesce(sms_out_activity::DOUBLE, 0) + coalesce(call_in_activity::DOUBLE, 0)
         + coalesce(call_out_activity::DOUBLE, 0) + coalesce(inet_traffic_activity::DOUBLE, 0) AS amount
  FROM a
),
periods AS (
  SELECT square_id, false AS daily, date_trunc('hour', slot)::TIMESTAMP AS period, sum(amount) AS weight FROM w GROUP BY ALL
  UNION ALL
  SELECT square_id, true, date_trunc('day', slot)::TIMESTAMP, sum(amount) FROM w GROUP BY ALL
),
pairs AS (
  SELECT m.cell_id, m.substance, m.unit, ok.value, periods.weight
  FROM ok JOIN m USING (sensor_id)
  JOIN periods ON periods.square_id = m.cell_id AND periods.daily = m.daily
    AND periods.period = date_trunc(CASE WHEN m.daily THEN 'day' ELSE 'hour' END, ok.reading_time)::TIMESTAMP
  WHERE periods.weight > 0
)
SELECT cell_id AS square_id, substance, unit, count(*) AS readings, avg(value) AS plain_mean,
       sum(value * weight) / sum(weight) AS exposure
FROM pairs GROUP BY ALL"""
