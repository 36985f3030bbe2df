"""SQL statements (DuckDB dialect) of what the sensor operators return.

Each constant states in plain SQL what the matching operator returns, over
the tables ``sensor_readings`` and ``sensor_legend``.
"""

# Strict hourly time, daily time and whole-number value of a reading.
HOURLY_TIME = (
    "CASE WHEN regexp_full_match(time_instant, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(time_instant, '%Y/%m/%d %H:%M') END"
)
DAILY_TIME = (
    "CASE WHEN regexp_full_match(time_instant, '[0-9]{4}/[0-9]{2}/[0-9]{2}') "
    "THEN try_strptime(time_instant, '%Y/%m/%d') END"
)
WHOLE_VALUE = "CASE WHEN regexp_full_match(measurement, '-?[0-9]+') THEN TRY_CAST(measurement AS BIGINT) END"
TRIMMED = "regexp_replace(measurement, '^\\s+|\\s+$', '', 'g')"
DECIMAL_VALUE = (
    f"CASE WHEN regexp_full_match({TRIMMED}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({TRIMMED} AS DOUBLE) END"
)

STRICT_READINGS_CTE = f"""
leg AS (SELECT DISTINCT * FROM sensor_legend),
r AS (SELECT sensor_id, time_instant, measurement, {HOURLY_TIME} AS t, {WHOLE_VALUE} AS v FROM sensor_readings)"""

SENSOR_STATS_CTE = STRICT_READINGS_CTE + """,
tot AS (SELECT sensor_id, sum(v)::BIGINT AS sum_measurement FROM r WHERE month(t) = 12 GROUP BY sensor_id),
stats AS (
  SELECT sensor_id, sum_measurement, sensor_street_name, sensor_lat, sensor_long, sensor_type, uom
  FROM tot JOIN leg USING (sensor_id)
)"""

SENSOR_POLLUTION_STATS_SQL = "WITH " + SENSOR_STATS_CTE + """
SELECT sensor_id, sum_measurement, sensor_street_name, sensor_lat, sensor_long, sensor_type FROM stats"""

SENSOR_MONTH_TOTALS_SQL = "WITH " + STRICT_READINGS_CTE + """
SELECT sensor_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       sum(v)::BIGINT AS total, count(*) AS readings, count(v) AS valued
FROM r WHERE t IS NOT NULL GROUP BY ALL"""

# Distinct readings parsed by each sensor's own layout; unknown sensors are hourly.
PARSED_BY_FORMAT_CTE = f"""
leg AS (SELECT DISTINCT * FROM sensor_legend),
d AS (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings),
p AS (
  SELECT d.sensor_id,
         CASE WHEN leg.time_instant_format = 'YYYY/MM/DD' THEN {DAILY_TIME}
              WHEN leg.time_instant_format IS NULL OR leg.time_instant_format = 'YYYY/MM/DD HH24:MI' THEN {HOURLY_TIME}
         END AS reading_time,
         {DECIMAL_VALUE} AS value
  FROM d LEFT JOIN leg USING (sensor_id)
),
ok AS (SELECT * FROM p WHERE reading_time IS NOT NULL AND value IS NOT NULL AND value >= 0)"""

SENSOR_DAILY_STATS_SQL = "WITH " + PARSED_BY_FORMAT_CTE + """
SELECT sensor_id, CAST(reading_time AS DATE) AS day, count(*) AS n, avg(value) AS mean,
       min(value) AS min, max(value) AS max
FROM ok GROUP BY ALL"""

SENSOR_HOURLY_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings),
p AS (SELECT sensor_id, {HOURLY_TIME} AS t, {DECIMAL_VALUE} AS value FROM d)
SELECT sensor_id, CAST(hour(t) AS INTEGER) AS hour, count(*) AS n, avg(value) AS mean
FROM p WHERE t IS NOT NULL AND value >= 0 GROUP BY ALL"""

SENSOR_READING_GAPS_SQL = f"""
WITH leg AS (SELECT DISTINCT * FROM sensor_legend WHERE time_instant_format = 'YYYY/MM/DD HH24:MI'),
p AS (SELECT sensor_id, {HOURLY_TIME} AS t FROM sensor_readings),
h AS (SELECT DISTINCT sensor_id, CAST(t AS DATE) AS day, hour(t) AS hr FROM p
      WHERE t IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM leg))
SELECT sensor_id, day, CAST(count(*) AS INTEGER) AS present, CAST(24 - count(*) AS INTEGER) AS missing
FROM h GROUP BY ALL"""

READING_OUTLIERS_SQL = f"""
WITH d AS (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings),
p AS (SELECT sensor_id, {HOURLY_TIME} AS reading_time, {WHOLE_VALUE} AS value FROM d),
ok AS (SELECT * FROM p WHERE reading_time IS NOT NULL AND value IS NOT NULL),
m AS (SELECT sensor_id, median(value::DOUBLE) AS med FROM ok GROUP BY sensor_id),
a AS (SELECT sensor_id, median(abs(value - med)) AS mad FROM ok JOIN m USING (sensor_id) GROUP BY sensor_id)
SELECT sensor_id, reading_time, value, med, mad
FROM ok JOIN m USING (sensor_id) JOIN a USING (sensor_id)
WHERE mad > 0 AND abs(value - med) > 5 * mad"""

ORPHAN_READINGS_SQL = f"""
SELECT sensor_id, count(*) AS readings, min(coalesce({HOURLY_TIME}, {DAILY_TIME})) AS first_time,
       max(coalesce({HOURLY_TIME}, {DAILY_TIME})) AS last_time
FROM sensor_readings WHERE sensor_id NOT IN (SELECT sensor_id FROM sensor_legend) GROUP BY sensor_id"""

SILENT_SENSORS_SQL = "WITH " + STRICT_READINGS_CTE + """,
per AS (
  SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE month(t) = 12) AS mt,
         count(*) FILTER (WHERE month(t) = 12 AND v IS NOT NULL) AS mv
  FROM r GROUP BY sensor_id
), s AS (
  SELECT DISTINCT sensor_id FROM sensor_legend
), j AS (
  SELECT s.sensor_id,
         CASE WHEN per.readings IS NULL THEN 'no_readings' WHEN mt = 0 THEN 'no_december_time'
              WHEN mv = 0 THEN 'no_december_value' END AS reason,
         coalesce(per.readings, 0) AS readings
  FROM s LEFT JOIN per USING (sensor_id)
)
SELECT * FROM j WHERE reason IS NOT NULL"""

PARSE_FAILURES_SQL = f"""
WITH r AS (
  SELECT sensor_id,
         CASE WHEN time_instant IS NULL THEN 'time_null'
              WHEN {HOURLY_TIME} IS NOT NULL THEN NULL
              WHEN regexp_full_match(time_instant, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN 'time_date_only'
              ELSE 'time_other' END AS tr,
         CASE WHEN measurement IS NULL THEN 'value_null'
              WHEN regexp_full_match(measurement, '-?[0-9]+') THEN NULL
              WHEN {TRIMMED} = '' THEN 'value_empty'
              WHEN regexp_full_match(measurement, '-?[0-9]+\\.[0-9]+') THEN 'value_decimal'
              WHEN regexp_full_match({TRIMMED}, '-?[0-9]+') THEN 'value_padded'
              ELSE 'value_other' END AS vr
  FROM sensor_readings
), u AS (SELECT sensor_id, tr AS reason FROM r WHERE tr IS NOT NULL
         UNION ALL SELECT sensor_id, vr FROM r WHERE vr IS NOT NULL)
SELECT sensor_id, reason, count(*) AS rows FROM u GROUP BY ALL"""

SENSOR_DECEMBER_TOTALS_DISTINCT_SQL = f"""
WITH d AS (SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings),
r AS (SELECT sensor_id, {HOURLY_TIME} AS t, {WHOLE_VALUE} AS v FROM d)
SELECT sensor_id, sum(v)::BIGINT AS sum_measurement FROM r
WHERE month(t) = 12 AND sensor_id IN (SELECT sensor_id FROM sensor_legend) GROUP BY sensor_id"""

DISTINCT_READINGS_SQL = "SELECT DISTINCT sensor_id, time_instant, measurement FROM sensor_readings"

SENSOR_MONTH_TOTALS_ONCE_SQL = f"""
WITH r AS (SELECT sensor_id, {HOURLY_TIME} AS t, {WHOLE_VALUE} AS v FROM sensor_readings),
once AS (SELECT sensor_id, t, max(v) AS v FROM r WHERE t IS NOT NULL GROUP BY sensor_id, t)
SELECT sensor_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       sum(v)::BIGINT AS total, count(*) AS readings
FROM once GROUP BY ALL"""

INGEST_READINGS_SQL = "WITH " + PARSED_BY_FORMAT_CTE + """
SELECT sensor_id, reading_time, value, CAST(year(reading_time) AS INTEGER) AS year,
       CAST(month(reading_time) AS INTEGER) AS month FROM ok"""


# The statements below use the label keys of zonelytics.functions.labels, which
# plain SQL lacks; the tests register them as SQL functions substance_key,
# unit_key and station_key before running these.

SENSOR_TYPE_VARIANTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM sensor_legend WHERE sensor_type IS NOT NULL)
SELECT substance_key(sensor_type) AS label_key, list_sort(list(DISTINCT sensor_type)) AS variants,
       count(DISTINCT sensor_id) AS sensors
FROM l GROUP BY 1 HAVING count(DISTINCT sensor_type) >= 2"""

STATION_REGISTRY_SQL = """
WITH l AS (SELECT DISTINCT * FROM sensor_legend),
s AS (SELECT station_key(sensor_street_name) AS station_name, sensor_lat, sensor_long, sensor_id,
             substance_key(sensor_type) AS sub FROM l)
SELECT station_name, sensor_lat, sensor_long, list_sort(list(DISTINCT sensor_id)) AS sensors,
       coalesce(list_sort(list(DISTINCT sub) FILTER (WHERE sub IS NOT NULL)), []) AS substances
FROM s WHERE station_name IS NOT NULL GROUP BY station_name, sensor_lat, sensor_long"""

STATION_SUBSTANCE_PIVOT_SQL = "WITH " + SENSOR_STATS_CTE + """,
k AS (SELECT *, substance_key(sensor_type) AS key FROM stats WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL)
SELECT sensor_lat, sensor_long, count(*) AS sensors,
       sum(sum_measurement) FILTER (WHERE key = 'nitrogendioxide')::BIGINT AS nitrogendioxide,
       sum(sum_measurement) FILTER (WHERE key = 'totalnitrogen')::BIGINT AS totalnitrogen,
       sum(sum_measurement) FILTER (WHERE key = 'ozone')::BIGINT AS ozone,
       sum(sum_measurement) FILTER (WHERE key = 'carbonmonoxide')::BIGINT AS carbonmonoxide,
       sum(sum_measurement) FILTER (WHERE key = 'benzene')::BIGINT AS benzene,
       sum(sum_measurement) FILTER (WHERE key = 'pm10')::BIGINT AS pm10,
       sum(sum_measurement) FILTER (WHERE key IS NULL OR key NOT IN
           ('nitrogendioxide', 'totalnitrogen', 'ozone', 'carbonmonoxide', 'benzene', 'pm10'))::BIGINT AS other
FROM k GROUP BY sensor_lat, sensor_long"""

SUBSTANCE_DAILY_CITY_MEAN_SQL = "WITH " + PARSED_BY_FORMAT_CTE + """,
daily AS (SELECT sensor_id, CAST(reading_time AS DATE) AS day, avg(value) AS mean FROM ok GROUP BY ALL),
lab AS (SELECT DISTINCT sensor_id, substance_key(sensor_type) AS substance, unit_key(uom) AS unit FROM leg)
SELECT substance, unit, day, count(*) AS sensors, avg(mean) AS mean_of_means
FROM daily JOIN lab USING (sensor_id) GROUP BY ALL"""

INGEST_LEGEND_SQL = """
SELECT DISTINCT *, substance_key(sensor_type) AS substance, unit_key(uom) AS unit FROM sensor_legend
WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL
  AND sensor_lat BETWEEN -90 AND 90 AND sensor_long BETWEEN -180 AND 180"""
