"""SQL statements (DuckDB dialect) of what the watching streams end with."""

from zonelytics.operators.activity_sql import INGEST_ACTIVITY_SQL

SILENT_CELLS_SQL = f"""
WITH a AS ({INGEST_ACTIVITY_SQL}),
s AS (SELECT DISTINCT square_id, slot_start FROM a),
g AS (
  SELECT square_id, slot_start + INTERVAL 10 MINUTE AS silent_from,
         lead(slot_start) OVER (PARTITION BY square_id ORDER BY slot_start) AS silent_until,
         (SELECT max(slot_start) + INTERVAL 10 MINUTE FROM s) AS latest
  FROM s
)
SELECT square_id, silent_from, silent_until, epoch(coalesce(silent_until, latest) - silent_from) / 3600 AS hours
FROM g WHERE coalesce(silent_until, latest) - silent_from >= INTERVAL 6 HOUR"""

DELIVERY_TIMES_SQL = """
WITH a AS (SELECT DISTINCT * FROM cell_activity),
d AS (
  SELECT square_id, time_interval, country_code, min(arrived_at) AS first, max(arrived_at) AS last, count(*) AS n
  FROM activity_arrivals GROUP BY ALL
)
SELECT a.*, epoch_ms(first) AS first_arrived_at, epoch_ms(last) AS last_arrived_at, coalesce(n, 0) AS deliveries
FROM a LEFT JOIN d ON a.square_id = d.square_id AND a.time_interval = d.time_interval
  AND a.country_code IS NOT DISTINCT FROM d.country_code"""
