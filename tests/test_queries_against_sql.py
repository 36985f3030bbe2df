"""Each query with an SQL statement of its result returns exactly the SQL's rows, on regular and odd tables."""

import pytest

from tests.compare import assert_same_rows, duck
from zonelytics import queries as q
from zonelytics.operators import activity_sql as A
from zonelytics.operators import pollution_sql as P
from zonelytics.plans import completeness_sql as D
from zonelytics.plans import crowds_sql as C
from zonelytics.plans import exposure_sql as E
from zonelytics.plans import subtotals_sql as S
from zonelytics.plans import zones_sql as Z
from zonelytics.streaming import watch_sql as W

CASES = [
    (q.activity_window_sums, A.WINDOW_SUMS_SQL),
    (q.activity_zone_totals, A.ZONE_TOTALS_SQL),
    (q.activity_global_thresholds, A.GLOBAL_THRESHOLDS_SQL),
    (q.classify_zones, A.CLASSIFY_ZONES_SQL),
    (q.classify_zones_by_month, A.CLASSIFY_ZONES_BY_MONTH_SQL),
    (q.cell_daily_activity, A.DAILY_ACTIVITY_SQL),
    (q.cell_hourly_profile, A.HOURLY_PROFILE_SQL),
    (q.weekday_weekend_activity, A.WEEKDAY_WEEKEND_SQL),
    (q.country_activity_totals, A.COUNTRY_TOTALS_SQL),
    (q.roaming_share_by_cell, A.ROAMING_SHARE_SQL),
    (q.top_countries_per_cell, A.TOP_COUNTRIES_SQL),
    (q.cell_daily_rank, A.DAILY_RANK_SQL),
    (q.cell_day_over_day_change, A.DAY_OVER_DAY_SQL),
    (q.peak_window_per_cell, A.PEAK_WINDOW_SQL),
    (q.rolling_24h_activity, A.ROLLING_24H_SQL),
    (q.channel_mix_by_cell, A.CHANNEL_MIX_SQL),
    (q.cell_activity_sessions, A.SESSIONS_SQL),
    (q.activity_exact_duplicates, A.EXACT_DUPLICATES_SQL),
    (q.activity_key_conflicts, A.KEY_CONFLICTS_SQL),
    (q.activity_quality_profile, A.QUALITY_PROFILE_SQL),
    (q.activity_unknown_cells, Z.UNKNOWN_CELLS_SQL),
    (q.sensor_pollution_stats, P.SENSOR_POLLUTION_STATS_SQL),
    (q.sensor_month_totals, P.SENSOR_MONTH_TOTALS_SQL),
    (q.sensor_daily_stats, P.SENSOR_DAILY_STATS_SQL),
    (q.sensor_hourly_profile, P.SENSOR_HOURLY_PROFILE_SQL),
    (q.sensor_reading_gaps, P.SENSOR_READING_GAPS_SQL),
    (q.sensor_reading_outliers, P.READING_OUTLIERS_SQL),
    (q.orphan_readings, P.ORPHAN_READINGS_SQL),
    (q.silent_sensors, P.SILENT_SENSORS_SQL),
    (q.readings_parse_failures, P.PARSE_FAILURES_SQL),
    (q.parse_grid_geojson, Z.PARSE_GRID_SQL),
    (q.grid_geometry_check, Z.GRID_GEOMETRY_CHECK_SQL),
    (q.sensor_cell_matches, Z.SENSOR_CELL_MATCHES_SQL),
    (q.cells_per_sensor, Z.CELLS_PER_SENSOR_SQL),
    (q.zone_sensor_fact, Z.ZONE_SENSOR_FACT_SQL),
    (q.top_polluted_work, Z.TOP_POLLUTED_WORK_SQL),
    (q.top_polluted_residential, Z.TOP_POLLUTED_RESIDENTIAL_SQL),
    (q.top_clean_residential, Z.TOP_CLEAN_RESIDENTIAL_SQL),
    (q.top_clean_work, Z.TOP_CLEAN_WORK_SQL),
    (q.undefined_zones, Z.UNDEFINED_ZONES_SQL),
    (q.zone_concentration_ranking, Z.ZONE_RANKING_SQL),
    (q.zone_substance_concentration, Z.ZONE_SUBSTANCE_CONCENTRATION_SQL),
    (q.undefined_zones_with_reason, Z.UNDEFINED_WITH_REASON_SQL),
    (q.zone_map_layer, Z.ZONE_MAP_LAYER_SQL),
    (q.nearest_sensor_per_cell, Z.NEAREST_SENSOR_SQL),
    (q.report_with_thresholds, Z.REPORT_WITH_THRESHOLDS_SQL),
    (q.zone_pollution_reports, Z.ZONE_POLLUTION_REPORTS_SQL),
    (q.publish_reports, Z.PUBLISH_REPORTS_SQL),
    (q.monthly_zone_concentration, Z.MONTHLY_ZONE_CONCENTRATION_SQL),
    (q.ingest_cell_activity, A.INGEST_ACTIVITY_SQL),
    (q.ingest_sensor_readings, P.INGEST_READINGS_SQL),
    (q.stream_activity_window_sums, A.WINDOW_SUMS_SQL),
    (q.stream_cell_daily_activity, A.DAILY_ACTIVITY_SQL),
    (q.stream_classify_zones, A.CLASSIFY_ZONES_SQL),
    (q.stream_readings_dedup, P.DISTINCT_READINGS_SQL),
    (q.stream_sensor_december_totals, P.SENSOR_DECEMBER_TOTALS_DISTINCT_SQL),
    (q.stream_late_activity_audit, A.LATE_ACTIVITY_SQL),
    (q.sensor_station_cells, E.SENSOR_STATION_CELLS_SQL),
    (q.upsert_activity_window_sums, A.WINDOW_SUMS_SQL),
    (q.upsert_sensor_month_totals, P.SENSOR_MONTH_TOTALS_ONCE_SQL),
    (q.zone_class_coverage, Z.ZONE_CLASS_COVERAGE_SQL),
    (q.zone_class_transitions, A.ZONE_CLASS_TRANSITIONS_SQL),
    (q.day_completeness, D.DAY_COMPLETENESS_SQL),
    (q.sensor_hourly_series, D.HOURLY_SERIES_SQL),
    (q.stream_silent_cells, W.SILENT_CELLS_SQL),
    (q.stream_activity_delivery_times, W.DELIVERY_TIMES_SQL),
    (q.activity_subtotals, S.ACTIVITY_SUBTOTALS_SQL),
    (q.readings_with_latest_activity, C.READINGS_WITH_LATEST_ACTIVITY_SQL),
    (q.activity_during_outages, C.ACTIVITY_DURING_OUTAGES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, query, sql, dataset):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), dataset)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)
