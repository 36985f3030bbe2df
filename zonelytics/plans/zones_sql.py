"""SQL statements (DuckDB dialect, UTC) of what the spatial match, fact table and zone reports return.

The cell-sensor match is stated as a brute-force comparison of every cell with
every sensor, an independent check of the tiled join.
"""

from zonelytics.operators.activity_sql import CLASSIFY_ZONES_CTE, WINDOW_SUMS_CTE
from zonelytics.operators.pollution_sql import HOURLY_TIME, SENSOR_STATS_CTE, WHOLE_VALUE

# Monthly labels (as classify_zones_by_month) for the monthly concentration query.
WINDOW_SUMS_CTE_FOR_MONTHS = WINDOW_SUMS_CTE + """,
mt AS (
  SELECT year(window_start) AS year, month(window_start) AS month, square_id,
         sum(CASE WHEN is_working_time THEN total_activity ELSE 0 END) AS work, sum(total_activity) AS total
  FROM windows GROUP BY ALL
), th AS (SELECT year, month, avg(total) AS mean, max(total) AS mx FROM mt GROUP BY ALL),
lab AS (
  SELECT mt.year, mt.month, square_id, coalesce(work BETWEEN mean AND mx, false) AS is_work_square
  FROM mt JOIN th USING (year, month)
)"""

# Buffered quadrilaterals of all grid cells with at least eight corner numbers.
QUADS_CTE = """
flat AS (SELECT cell_id, flatten(flatten(coordinates)) AS f FROM city_grid WHERE coordinates IS NOT NULL),
quads AS (
  SELECT cell_id, f[1] - 0.0003 AS x0, f[2] + 0.0002 AS y0, f[3] + 0.0003 AS x1, f[4] + 0.0002 AS y1,
         f[5] + 0.0003 AS x2, f[6] - 0.0002 AS y2, f[7] - 0.0003 AS x3, f[8] - 0.0002 AS y3
  FROM flat WHERE len(f) - 2 >= 8
)"""


def _inside(px: str, py: str) -> str:
    c = [
        f"((x1 - x0) * ({py} - y0) - (y1 - y0) * ({px} - x0))",
        f"((x2 - x1) * ({py} - y1) - (y2 - y1) * ({px} - x1))",
        f"((x3 - x2) * ({py} - y2) - (y3 - y2) * ({px} - x2))",
        f"((x0 - x3) * ({py} - y3) - (y0 - y3) * ({px} - x3))",
    ]
    return f"(least({', '.join(c)}) >= 0 OR greatest({', '.join(c)}) <= 0)"


INSIDE = _inside("sensor_long::DOUBLE", "sensor_lat::DOUBLE")

SENSOR_CELL_MATCHES_SQL = "WITH " + QUADS_CTE + f""",
s AS (SELECT DISTINCT * FROM sensor_legend WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL)
SELECT cell_id AS square_id, sensor_id, sensor_street_name, sensor_type FROM quads, s WHERE {INSIDE}"""

CELLS_PER_SENSOR_SQL = "WITH " + QUADS_CTE + f""",
s AS (SELECT DISTINCT * FROM sensor_legend WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL),
m AS (SELECT sensor_id, cell_id FROM quads, s WHERE {INSIDE})
SELECT s.sensor_id, count(m.cell_id) AS cells, min(m.cell_id) AS min_cell_id
FROM (SELECT DISTINCT sensor_id FROM s) s LEFT JOIN m USING (sensor_id) GROUP BY s.sensor_id"""

FACT_CTE = CLASSIFY_ZONES_CTE + "," + SENSOR_STATS_CTE + "," + QUADS_CTE + f""",
cells AS (
  SELECT z.square_id, z.is_work_square,
         CAST(list_slice(flatten(flatten(g.coordinates)), 1, greatest(len(flatten(flatten(g.coordinates))) - 2, 0)) AS FLOAT[]) AS coordinates
  FROM zones z JOIN city_grid g ON CAST(z.square_id AS BIGINT) = g.cell_id WHERE g.coordinates IS NOT NULL
),
pairs AS (
  SELECT quads.cell_id, stats.sensor_id, stats.sum_measurement, stats.sensor_type, stats.uom
  FROM quads, stats WHERE stats.sensor_lat IS NOT NULL AND stats.sensor_long IS NOT NULL AND {INSIDE}
),
fact AS (
  SELECT cells.square_id, cells.is_work_square, cells.coordinates, pairs.sum_measurement, pairs.sensor_type,
         pairs.sensor_id, pairs.uom
  FROM cells LEFT JOIN pairs ON CAST(cells.square_id AS BIGINT) = pairs.cell_id
),
rollup AS (
  SELECT square_id, any_value(is_work_square) AS is_work_square, any_value(coordinates) AS coordinates,
         sum(sum_measurement)::BIGINT AS total_concentration, count(sensor_type) AS sensors_count,
         coalesce(string_agg(sensor_type, ',' ORDER BY sensor_type), '') AS sensors_type
  FROM fact WHERE sum_measurement IS NOT NULL GROUP BY square_id
)"""

ZONE_SENSOR_FACT_SQL = "WITH " + FACT_CTE + """
SELECT square_id, is_work_square, coordinates, sum_measurement, sensor_type FROM fact"""


def _top(is_work: bool, polluted: bool) -> str:
    order = "total_concentration DESC" if polluted else "total_concentration ASC"
    return "WITH " + FACT_CTE + f"""
SELECT square_id, coordinates, total_concentration, sensors_count, sensors_type FROM rollup
WHERE is_work_square = {str(is_work).lower()} ORDER BY {order}, square_id LIMIT 5"""


TOP_POLLUTED_WORK_SQL = _top(True, True)
TOP_POLLUTED_RESIDENTIAL_SQL = _top(False, True)
TOP_CLEAN_RESIDENTIAL_SQL = _top(False, False)
TOP_CLEAN_WORK_SQL = _top(True, False)

UNDEFINED_ZONES_SQL = "WITH " + FACT_CTE + """
SELECT square_id, coordinates FROM fact WHERE sum_measurement IS NULL"""

ZONE_RANKING_SQL = "WITH " + FACT_CTE + """
SELECT *,
  CAST(row_number() OVER (PARTITION BY is_work_square ORDER BY total_concentration DESC, square_id) AS INTEGER) AS polluted_rank,
  CAST(row_number() OVER (PARTITION BY is_work_square ORDER BY total_concentration ASC, square_id) AS INTEGER) AS clean_rank
FROM rollup"""

ZONE_SUBSTANCE_CONCENTRATION_SQL = "WITH " + FACT_CTE + """
SELECT square_id, any_value(is_work_square) AS is_work_square, sensor_type, uom,
       sum(sum_measurement)::BIGINT AS total_concentration, count(*) AS sensors_count
FROM fact WHERE sum_measurement IS NOT NULL GROUP BY square_id, sensor_type, uom"""

MEASURED_CELLS_CTE = """
measured AS (
  SELECT quads.cell_id, count(*) AS sensors, sum(stats.sum_measurement)::BIGINT AS concentration
  FROM quads, stats WHERE stats.sum_measurement IS NOT NULL AND stats.sensor_lat IS NOT NULL
    AND stats.sensor_long IS NOT NULL AND """ + INSIDE + """ GROUP BY quads.cell_id
)"""

UNDEFINED_WITH_REASON_SQL = "WITH " + CLASSIFY_ZONES_CTE + "," + SENSOR_STATS_CTE + "," + QUADS_CTE + "," + MEASURED_CELLS_CTE + """
SELECT g.cell_id AS square_id, z.square_id IS NULL AS no_class, m.cell_id IS NULL AS no_pollution, z.is_work_square
FROM city_grid g LEFT JOIN zones z ON g.cell_id = z.square_id LEFT JOIN measured m ON g.cell_id = m.cell_id
WHERE z.square_id IS NULL OR m.cell_id IS NULL"""

ZONE_MAP_LAYER_SQL = "WITH " + CLASSIFY_ZONES_CTE + "," + SENSOR_STATS_CTE + "," + QUADS_CTE + "," + MEASURED_CELLS_CTE + """
SELECT g.cell_id AS square_id, g.coordinates IS NOT NULL AS has_geometry, z.is_work_square,
       coalesce(m.sensors, 0) AS sensors, m.concentration,
       z.is_work_square IS NOT NULL AND coalesce(m.sensors, 0) > 0 AS assessed
FROM city_grid g LEFT JOIN zones z ON g.cell_id = z.square_id LEFT JOIN measured m ON g.cell_id = m.cell_id"""

PARSE_GRID_SQL = """
SELECT cell_id AS square_id,
       CAST(list_slice(flatten(flatten(coordinates)), 1, greatest(len(flatten(flatten(coordinates))) - 2, 0)) AS FLOAT[]) AS coordinates
FROM city_grid WHERE coordinates IS NOT NULL"""

GRID_GEOMETRY_CHECK_SQL = """
WITH o AS (
  SELECT cell_id, geometry_type, coalesce(len(coordinates), 0) AS n_rings, coordinates[1] AS outer_ring
  FROM city_grid
), a AS (
  SELECT *, coalesce(len(outer_ring), 0) AS nv,
         CASE WHEN coalesce(len(outer_ring), 0) >= 4 THEN
           (outer_ring[1][1] * outer_ring[2][2] - outer_ring[2][1] * outer_ring[1][2]
          + outer_ring[2][1] * outer_ring[3][2] - outer_ring[3][1] * outer_ring[2][2]
          + outer_ring[3][1] * outer_ring[4][2] - outer_ring[4][1] * outer_ring[3][2]
          + outer_ring[4][1] * outer_ring[1][2] - outer_ring[1][1] * outer_ring[4][2]) / 2 END AS sa
  FROM o
), b AS (
  SELECT *, coalesce(nv > 0 AND outer_ring[nv] = outer_ring[1], false) AS closed FROM a
)
SELECT cell_id, CAST(n_rings AS INTEGER) AS n_rings, CAST(nv AS INTEGER) AS outer_vertices, closed,
       sa < 0 AS clockwise, abs(sa) AS area,
       coalesce(geometry_type = 'Polygon' AND n_rings = 1 AND closed AND nv = 5 AND sa < 0 AND abs(sa) > 0, false) AS valid
FROM b"""

UNKNOWN_CELLS_SQL = """
WITH a AS (
  SELECT square_id, count(*) AS rows,
         sum(CASE WHEN sms_in_activity IS NULL AND sms_out_activity IS NULL AND call_in_activity IS NULL
                   AND call_out_activity IS NULL AND inet_traffic_activity IS NULL THEN NULL
              ELSE coalesce(sms_in_activity::DOUBLE, 0) + coalesce(sms_out_activity::DOUBLE, 0)
                 + coalesce(call_in_activity::DOUBLE, 0) + coalesce(call_out_activity::DOUBLE, 0)
                 + coalesce(inet_traffic_activity::DOUBLE, 0) END) AS activity
  FROM cell_activity GROUP BY square_id
)
SELECT a.square_id,
       CASE WHEN g.cell_id IS NULL THEN 'not_in_grid' ELSE 'no_geometry' END AS reason, rows, activity
FROM a LEFT JOIN city_grid g ON CAST(a.square_id AS BIGINT) = g.cell_id
WHERE g.cell_id IS NULL OR g.coordinates IS NULL OR len(flatten(flatten(g.coordinates))) - 2 < 8"""


NEAREST_SENSOR_SQL = "WITH " + CLASSIFY_ZONES_CTE + """,
c AS (
  SELECT z.square_id,
         (g.coordinates[1][1][1] + g.coordinates[1][2][1] + g.coordinates[1][3][1] + g.coordinates[1][4][1]) / 4 AS cx,
         (g.coordinates[1][1][2] + g.coordinates[1][2][2] + g.coordinates[1][3][2] + g.coordinates[1][4][2]) / 4 AS cy
  FROM zones z JOIN city_grid g ON CAST(z.square_id AS BIGINT) = g.cell_id
  WHERE g.coordinates IS NOT NULL AND len(g.coordinates[1]) >= 4
), s AS (SELECT DISTINCT sensor_id, sensor_long::DOUBLE AS px, sensor_lat::DOUBLE AS py FROM sensor_legend
         WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL),
d AS (
  SELECT square_id, sensor_id, sqrt((px - cx) ^ 2 + (py - cy) ^ 2) AS distance,
         row_number() OVER (PARTITION BY square_id ORDER BY sqrt((px - cx) ^ 2 + (py - cy) ^ 2), sensor_id) AS rn
  FROM c, s WHERE cx IS NOT NULL AND cy IS NOT NULL
)
SELECT square_id, sensor_id, distance FROM d WHERE rn = 1"""

# Ranked reports in publication order, each row with its 1-based position.
REPORTS_CTE = FACT_CTE + """,
ranked AS (
  SELECT 'Top5pollutedWorkingSquares' AS report, 1 AS ord, * ,
         row_number() OVER (ORDER BY total_concentration DESC, square_id) AS position FROM rollup WHERE is_work_square
  UNION ALL
  SELECT 'Top5pollutedNonWorkingSquares', 2, *,
         row_number() OVER (ORDER BY total_concentration DESC, square_id) FROM rollup WHERE NOT is_work_square
  UNION ALL
  SELECT 'Top5cleanNonWorkingSquares', 3, *,
         row_number() OVER (ORDER BY total_concentration ASC, square_id) FROM rollup WHERE NOT is_work_square
  UNION ALL
  SELECT 'Top5cleanWorkingSquares', 4, *,
         row_number() OVER (ORDER BY total_concentration ASC, square_id) FROM rollup WHERE is_work_square
),
top5 AS (SELECT * FROM ranked WHERE position <= 5)"""

REPORT_WITH_THRESHOLDS_SQL = "WITH " + REPORTS_CTE + """
SELECT report, CAST(position AS INTEGER) AS position, square_id, total_concentration, sensors_count, sensors_type,
       (SELECT avg(total_activity) FROM totals) AS avg_activity,
       (SELECT max(total_activity) FROM totals) AS max_activity,
       last_value(total_concentration) OVER (PARTITION BY report ORDER BY position
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS concentration_threshold
FROM top5"""

ZONE_POLLUTION_REPORTS_SQL = "WITH " + REPORTS_CTE + """
SELECT report, CAST(position AS INTEGER) AS position, square_id, coordinates, total_concentration,
       sensors_count, sensors_type FROM top5
UNION ALL
SELECT 'UndefinedSquares', NULL, square_id, coordinates, NULL, NULL, NULL FROM fact WHERE sum_measurement IS NULL"""

PUBLISH_REPORTS_SQL = "WITH " + REPORTS_CTE + """
SELECT t.name AS table_name,
       coalesce((SELECT count(*) FROM top5 WHERE report = t.name),
                0) + CASE WHEN t.name = 'UndefinedSquares'
                          THEN (SELECT count(*) FROM fact WHERE sum_measurement IS NULL) ELSE 0 END AS rows_written
FROM (VALUES ('Top5pollutedWorkingSquares'), ('Top5pollutedNonWorkingSquares'), ('Top5cleanNonWorkingSquares'),
             ('Top5cleanWorkingSquares'), ('UndefinedSquares')) t(name)"""

MONTHLY_ZONE_CONCENTRATION_SQL = "WITH " + WINDOW_SUMS_CTE_FOR_MONTHS + """,
leg AS (SELECT DISTINCT * FROM sensor_legend),
r AS (SELECT sensor_id, """ + HOURLY_TIME + """ AS t, """ + WHOLE_VALUE + """ AS v FROM sensor_readings),
st AS (
  SELECT sensor_id, year(t) AS year, month(t) AS month, sum(v) AS total FROM r
  WHERE t IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM leg) GROUP BY ALL HAVING sum(v) IS NOT NULL
),
""" + QUADS_CTE + """,
m AS (SELECT quads.cell_id, leg.sensor_id FROM quads, leg
      WHERE leg.sensor_lat IS NOT NULL AND leg.sensor_long IS NOT NULL AND """ + INSIDE + """)
SELECT CAST(lab.year AS INTEGER) AS year, CAST(lab.month AS INTEGER) AS month, lab.square_id,
       any_value(lab.is_work_square) AS is_work_square, sum(st.total)::BIGINT AS total_concentration,
       count(*) AS sensors_count
FROM lab JOIN m ON CAST(lab.square_id AS BIGINT) = m.cell_id
JOIN st ON st.sensor_id = m.sensor_id AND st.year = lab.year AND st.month = lab.month
GROUP BY lab.year, lab.month, lab.square_id"""


# Uses substance_key (see zonelytics.operators.pollution_sql).
CELL_SUBSTANCE_CTE = FACT_CTE + """,
conc AS (
  SELECT square_id, any_value(is_work_square) AS is_work_square, substance_key(sensor_type) AS substance,
         sum(sum_measurement) AS concentration
  FROM fact WHERE sum_measurement IS NOT NULL AND substance_key(sensor_type) IS NOT NULL
  GROUP BY square_id, substance_key(sensor_type)
)"""

CLASS_POLLUTION_SUMMARY_SQL = "WITH " + CELL_SUBSTANCE_CTE + """
SELECT is_work_square, substance, count(*) AS cells, avg(concentration) AS mean_concentration,
       max(concentration)::BIGINT AS max_concentration
FROM conc GROUP BY ALL"""

ACTIVITY_POLLUTION_CORRELATION_SQL = "WITH " + CELL_SUBSTANCE_CTE + """,
p AS (
  SELECT substance, concentration::DOUBLE AS y, total_activity, total_worktime_activity
  FROM conc JOIN totals USING (square_id)
  WHERE total_activity IS NOT NULL AND total_worktime_activity IS NOT NULL
)
SELECT substance, count(*) AS n,
       CASE WHEN var_pop(total_activity) > 0 AND var_pop(y) > 0 THEN corr(total_activity, y) END AS pearson_total,
       CASE WHEN var_pop(total_worktime_activity) > 0 AND var_pop(y) > 0 THEN corr(total_worktime_activity, y) END AS pearson_work
FROM p GROUP BY substance HAVING count(*) >= 3"""

REGRESSION_PAIRS_SQL = "WITH " + CELL_SUBSTANCE_CTE + """
SELECT substance, concentration::DOUBLE AS y, total_worktime_activity AS x1, total_activity AS x2
FROM conc JOIN totals USING (square_id)
WHERE total_activity IS NOT NULL AND total_worktime_activity IS NOT NULL"""

ZONE_CLASS_COVERAGE_SQL = "WITH " + CLASSIFY_ZONES_CTE + "," + SENSOR_STATS_CTE + "," + QUADS_CTE + "," + MEASURED_CELLS_CTE + """,
layer AS (
  SELECT z.is_work_square, g.coordinates IS NOT NULL AS has_geometry, coalesce(m.sensors, 0) AS sensors,
         z.is_work_square IS NOT NULL AND coalesce(m.sensors, 0) > 0 AS assessed
  FROM city_grid g LEFT JOIN zones z ON g.cell_id = z.square_id LEFT JOIN measured m ON g.cell_id = m.cell_id
)
SELECT is_work_square, count(*) AS cells, count(*) FILTER (WHERE has_geometry) AS with_geometry,
       count(*) FILTER (WHERE sensors > 0) AS measured, count(*) FILTER (WHERE assessed) AS assessed,
       count(*) FILTER (WHERE assessed) / count(*) AS assessed_share
FROM layer GROUP BY is_work_square"""
