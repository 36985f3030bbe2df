"""SQL statements (DuckDB dialect, UTC) of what the activity operators return.

Each constant states in plain SQL what the matching operator returns, over
the table ``cell_activity``; tests run both and compare the rows.
"""

# Rows with UTC wall-clock time, day and the 8-hour window they fall in (windows start 01:00).
ACTIVITY_ROWS_CTE = """
act AS (
  SELECT *,
         make_timestamp(time_interval * 1000) AS wall,
         CAST(make_timestamp(time_interval * 1000) AS DATE) AS day,
         make_timestamp(((time_interval - 3600000) // 28800000 * 28800000 + 3600000) * 1000) AS window_start,
         coalesce(sms_in_activity::DOUBLE, 0) + coalesce(sms_out_activity::DOUBLE, 0)
           + coalesce(call_in_activity::DOUBLE, 0) + coalesce(call_out_activity::DOUBLE, 0)
           + coalesce(inet_traffic_activity::DOUBLE, 0) AS activity
  FROM cell_activity
)"""

WINDOW_SUMS_CTE = ACTIVITY_ROWS_CTE + """,
windows AS (
  SELECT square_id, window_start, window_start + INTERVAL 8 HOUR AS window_end,
         sum(sms_in_activity::DOUBLE) AS sum_sms_in_activity,
         sum(sms_out_activity::DOUBLE) AS sum_sms_out_activity,
         sum(call_in_activity::DOUBLE) AS sum_call_in_activity,
         sum(call_out_activity::DOUBLE) AS sum_call_out_activity,
         sum(inet_traffic_activity::DOUBLE) AS sum_inet_traffic_activity,
         sum(sms_in_activity::DOUBLE) + sum(sms_out_activity::DOUBLE) + sum(call_in_activity::DOUBLE)
           + sum(call_out_activity::DOUBLE) + sum(inet_traffic_activity::DOUBLE) AS total_activity,
         hour(window_start) = 9 AS is_working_time
  FROM act GROUP BY square_id, window_start
)"""

ZONE_TOTALS_CTE = WINDOW_SUMS_CTE + """,
totals AS (
  SELECT square_id,
         sum(CASE WHEN is_working_time THEN total_activity ELSE 0 END) AS total_worktime_activity,
         sum(total_activity) AS total_activity
  FROM windows GROUP BY square_id
)"""

WINDOW_SUMS_SQL = "WITH " + WINDOW_SUMS_CTE + " SELECT * FROM windows"

ZONE_TOTALS_SQL = "WITH " + ZONE_TOTALS_CTE + " SELECT * FROM totals"

GLOBAL_THRESHOLDS_SQL = "WITH " + ZONE_TOTALS_CTE + """
SELECT max(total_activity) AS max_activity, min(total_activity) AS min_activity,
       avg(total_activity) AS avg_activity FROM totals"""

CLASSIFY_ZONES_CTE = ZONE_TOTALS_CTE + """,
zones AS (
  SELECT square_id,
         coalesce(total_worktime_activity BETWEEN (SELECT avg(total_activity) FROM totals)
                                              AND (SELECT max(total_activity) FROM totals), false) AS is_work_square
  FROM totals
)"""

CLASSIFY_ZONES_SQL = "WITH " + CLASSIFY_ZONES_CTE + " SELECT * FROM zones"

CLASSIFY_ZONES_BY_MONTH_SQL = "WITH " + WINDOW_SUMS_CTE + """,
mt AS (
  SELECT year(window_start) AS year, month(window_start) AS month, square_id,
         sum(CASE WHEN is_working_time THEN total_activity ELSE 0 END) AS work,
         sum(total_activity) AS total
  FROM windows GROUP BY ALL
), th AS (SELECT year, month, avg(total) AS mean, max(total) AS mx FROM mt GROUP BY ALL),
lab AS (
  SELECT mt.year, mt.month, square_id, coalesce(work BETWEEN mean AND mx, false) AS is_work_square
  FROM mt JOIN th USING (year, month)
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, square_id, is_work_square,
       coalesce(is_work_square <> lag(is_work_square) OVER (PARTITION BY square_id ORDER BY year, month), false) AS changed
FROM lab"""

DAILY_ACTIVITY_SQL = "WITH " + ACTIVITY_ROWS_CTE + """
SELECT square_id, day,
       sum(sms_in_activity::DOUBLE) AS sms_in, sum(sms_out_activity::DOUBLE) AS sms_out,
       sum(call_in_activity::DOUBLE) AS call_in, sum(call_out_activity::DOUBLE) AS call_out,
       sum(inet_traffic_activity::DOUBLE) AS inet_traffic,
       count(*) AS rows, count(DISTINCT country_code) AS countries
FROM act GROUP BY square_id, day"""

HOURLY_PROFILE_SQL = "WITH " + ACTIVITY_ROWS_CTE + """
SELECT square_id,
       CASE WHEN dayofweek(day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(wall) AS INTEGER) AS hour,
       count(DISTINCT day) AS days,
       sum(activity) / count(DISTINCT day) AS mean_activity
FROM act GROUP BY ALL"""

DAY_ACTIVITY_CTE = ACTIVITY_ROWS_CTE + """,
days AS (SELECT square_id, day, sum(activity) AS activity FROM act GROUP BY ALL)"""

WEEKDAY_WEEKEND_SQL = "WITH " + DAY_ACTIVITY_CTE + """,
m AS (
  SELECT square_id,
         avg(CASE WHEN dayofweek(day) NOT IN (0, 6) THEN activity END) AS weekday_mean,
         avg(CASE WHEN dayofweek(day) IN (0, 6) THEN activity END) AS weekend_mean
  FROM days GROUP BY square_id
)
SELECT *, CASE WHEN weekend_mean <> 0 THEN weekday_mean / weekend_mean END AS ratio FROM m"""

COUNTRY_TOTALS_SQL = """
SELECT country_code, count(*) AS rows,
       sum(sms_in_activity::DOUBLE) AS sms_in, sum(sms_out_activity::DOUBLE) AS sms_out,
       sum(call_in_activity::DOUBLE) AS call_in, sum(call_out_activity::DOUBLE) AS call_out,
       sum(inet_traffic_activity::DOUBLE) AS inet_traffic,
       count(*) / (SELECT count(*) FROM cell_activity) AS share_rows
FROM cell_activity GROUP BY country_code"""

ROAMING_SHARE_SQL = "WITH " + ACTIVITY_ROWS_CTE + """,
s AS (
  SELECT square_id,
         sum(CASE WHEN country_code = 39 THEN activity ELSE 0 END) AS home_activity,
         sum(CASE WHEN country_code IS NOT NULL AND country_code NOT IN (0, 39) THEN activity ELSE 0 END) AS foreign_activity,
         sum(CASE WHEN country_code IS NULL OR country_code = 0 THEN activity ELSE 0 END) AS unknown_activity
  FROM act GROUP BY square_id
)
SELECT *, CASE WHEN home_activity + foreign_activity <> 0
               THEN foreign_activity / (home_activity + foreign_activity) END AS foreign_share FROM s"""

TOP_COUNTRIES_SQL = "WITH " + ACTIVITY_ROWS_CTE + """,
c AS (
  SELECT square_id, country_code, sum(activity) AS activity FROM act
  WHERE country_code IS NOT NULL AND country_code NOT IN (0, 39) GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY square_id ORDER BY activity DESC, country_code) AS rank FROM c
)
SELECT square_id, CAST(rank AS INTEGER) AS rank, country_code, activity FROM r WHERE rank <= 3"""

DAILY_RANK_SQL = "WITH " + DAY_ACTIVITY_CTE + """
SELECT day, square_id, activity,
       CAST(rank() OVER (PARTITION BY day ORDER BY activity DESC) AS INTEGER) AS rank FROM days"""

DAY_OVER_DAY_SQL = "WITH " + DAY_ACTIVITY_CTE + """,
l AS (
  SELECT *, lag(day) OVER w AS prev_day, lag(activity) OVER w AS prev_activity
  FROM days WINDOW w AS (PARTITION BY square_id ORDER BY day)
)
SELECT square_id, day, activity, prev_day, prev_activity, activity - prev_activity AS change,
       CASE WHEN prev_activity <> 0 THEN (activity - prev_activity) / prev_activity END AS pct_change FROM l"""

PEAK_WINDOW_SQL = "WITH " + WINDOW_SUMS_CTE + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY square_id ORDER BY total_activity DESC, window_start) AS rn,
         sum(total_activity) OVER (PARTITION BY square_id) AS cell_total
  FROM windows WHERE total_activity IS NOT NULL
)
SELECT square_id, window_start, total_activity,
       CASE WHEN cell_total <> 0 THEN total_activity / cell_total END AS share, is_working_time
FROM r WHERE rn = 1"""

ROLLING_24H_SQL = "WITH " + ACTIVITY_ROWS_CTE + """,
h AS (SELECT square_id, time_interval // 3600000 AS h, sum(activity) AS hour_activity FROM act GROUP BY ALL)
SELECT square_id, make_timestamp(h * 3600000 * 1000) AS hour_start, hour_activity,
       sum(hour_activity) OVER (PARTITION BY square_id ORDER BY h RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS trailing_24h
FROM h"""

CHANNEL_MIX_SQL = """
WITH s AS (
  SELECT square_id,
         coalesce(sum(sms_in_activity::DOUBLE), 0) AS a, coalesce(sum(sms_out_activity::DOUBLE), 0) AS b,
         coalesce(sum(call_in_activity::DOUBLE), 0) AS c, coalesce(sum(call_out_activity::DOUBLE), 0) AS d,
         coalesce(sum(inet_traffic_activity::DOUBLE), 0) AS e
  FROM cell_activity GROUP BY square_id
), t AS (SELECT *, a + b + c + d + e AS total FROM s)
SELECT square_id, total,
       CASE WHEN total <> 0 THEN a / total END AS share_sms_in, CASE WHEN total <> 0 THEN b / total END AS share_sms_out,
       CASE WHEN total <> 0 THEN c / total END AS share_call_in, CASE WHEN total <> 0 THEN d / total END AS share_call_out,
       CASE WHEN total <> 0 THEN e / total END AS share_inet_traffic
FROM t"""

SESSIONS_SQL = "WITH " + ACTIVITY_ROWS_CTE + """,
s AS (SELECT square_id, time_interval, sum(activity) AS activity FROM act GROUP BY ALL),
g AS (
  SELECT *, CASE WHEN time_interval - lag(time_interval) OVER w <= 1200000 THEN 0 ELSE 1 END AS new
  FROM s WINDOW w AS (PARTITION BY square_id ORDER BY time_interval)
), n AS (
  SELECT *, sum(new) OVER (PARTITION BY square_id ORDER BY time_interval ROWS UNBOUNDED PRECEDING) AS session FROM g
)
SELECT square_id, make_timestamp(min(time_interval) * 1000) AS session_start,
       make_timestamp((max(time_interval) + 600000) * 1000) AS session_end,
       count(*) AS slots, sum(activity) AS activity
FROM n GROUP BY square_id, session"""

EXACT_DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM cell_activity GROUP BY ALL HAVING count(*) >= 2"""

KEY_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM cell_activity GROUP BY ALL)
SELECT square_id, time_interval, country_code, count(*) AS versions, sum(n)::BIGINT AS rows
FROM v GROUP BY square_id, time_interval, country_code HAVING count(*) >= 2"""

_QUALITY_CHANNEL_SQL = """
SELECT CAST(make_timestamp(time_interval * 1000) AS DATE) AS day, '{name}' AS channel, count(*) AS rows,
       count(*) FILTER (WHERE {col} IS NULL) AS nulls, count(*) FILTER (WHERE {col} < 0) AS negatives,
       count(*) FILTER (WHERE isnan({col})) AS nans, max({col}::DOUBLE) FILTER (WHERE NOT isnan({col})) AS max_value,
       count(*) FILTER (WHERE square_id NOT BETWEEN 1 AND 10000) AS unknown_cells
FROM cell_activity GROUP BY 1"""

QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _QUALITY_CHANNEL_SQL.format(name=n, col=f"{n}_activity")
    for n in ("sms_in", "sms_out", "call_in", "call_out", "inet_traffic")
)

INGEST_ACTIVITY_SQL = """
SELECT DISTINCT *, make_timestamp(time_interval * 1000) AS slot_start,
       CAST(make_timestamp(time_interval * 1000) AS DATE) AS day
FROM cell_activity
WHERE square_id BETWEEN 1 AND 10000 AND time_interval % 600000 = 0
  AND NOT coalesce(sms_in_activity < 0 OR isnan(sms_in_activity), false)
  AND NOT coalesce(sms_out_activity < 0 OR isnan(sms_out_activity), false)
  AND NOT coalesce(call_in_activity < 0 OR isnan(call_in_activity), false)
  AND NOT coalesce(call_out_activity < 0 OR isnan(call_out_activity), false)
  AND NOT coalesce(inet_traffic_activity < 0 OR isnan(inet_traffic_activity), false)"""

ZONE_CLASS_TRANSITIONS_SQL = "WITH m AS (" + CLASSIFY_ZONES_BY_MONTH_SQL + """),
p AS (SELECT *, lag(is_work_square) OVER (PARTITION BY square_id ORDER BY year, month) AS prev FROM m)
SELECT year, month, count(*) AS cells, count(*) FILTER (WHERE is_work_square) AS work_cells,
       count(*) FILTER (WHERE is_work_square AND NOT prev) AS became_work,
       count(*) FILTER (WHERE NOT is_work_square AND prev) AS became_residential
FROM p GROUP BY year, month"""

# A row is late when its window closed an hour or more before the latest slot delivered earlier.
LATE_ACTIVITY_SQL = """
WITH p AS (
  SELECT *, max(time_interval) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen,
         (time_interval - 3600000) // 28800000 * 28800000 + 3600000 + 28800000 AS window_end
  FROM activity_arrivals
)
SELECT square_id, CAST(epoch_ms(time_interval) AS DATE) AS day, count(*) AS late_rows,
       max(seen - time_interval) / 3600000 AS max_hours_behind
FROM p WHERE window_end <= seen - 3600000 GROUP BY ALL"""
