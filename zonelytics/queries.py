"""Ready-to-run jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables ``cell_activity``, ``city_grid``, ``sensor_legend`` and
``sensor_readings``, and returns a DataFrame. Jobs that publish or ingest
write their tables under ``out_dir`` (by default a fresh folder inside the
session's shared checkpoint folder) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonelytics.operators import activity as act
from zonelytics.operators import pollution as pol
from zonelytics.operators import levels, quality, spatial
from zonelytics.operators.graph import work_zone_districts as _districts
from zonelytics.plans import analysis, completeness, crowds, exposure, ingest, publish as pub, subtotals, zones
from zonelytics.sources import readers as rd
from zonelytics.sources.sinks import replace_table, work_folder

DEFAULT_TZ = "UTC"
DECEMBER = 12


# ---------------------------------------------------------------- activity

def activity_window_sums(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Channel sums, total and working flag per cell and 8-hour window."""
    return act.window_sums(rd.activity(spark, data_dir), tz)


def activity_zone_totals(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Working-window and total activity per cell: the inputs of the work-zone rule."""
    return act.zone_totals(act.window_sums(rd.activity(spark, data_dir), tz))


def activity_global_thresholds(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """City-wide maximum, minimum and mean of per-cell total activity."""
    return act.global_thresholds(act.zone_totals(act.window_sums(rd.activity(spark, data_dir), tz)))


def classify_zones(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Work or residential label of every cell in the activity feed."""
    return act.classify_zones(rd.activity(spark, data_dir), tz)


def classify_zones_by_month(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The work-zone rule per calendar month, flagging cells whose class changed."""
    return act.classify_zones_by_month(rd.activity(spark, data_dir), tz)


def cell_daily_activity(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily channel totals, rows and distinct countries per cell."""
    return act.daily_activity(rd.activity(spark, data_dir), tz)


def cell_hourly_profile(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean activity per cell and hour of day, for weekdays and weekends."""
    return act.hourly_profile(rd.activity(spark, data_dir), tz)


def weekday_weekend_activity(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean daily activity on weekdays against weekends, per cell."""
    return act.weekday_weekend(rd.activity(spark, data_dir), tz)


def country_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, channel totals and share of rows per caller country."""
    return act.country_totals(rd.activity(spark, data_dir))


def roaming_share_by_cell(spark: SparkSession, data_dir: str, home: int = 39) -> DataFrame:
    """Home, foreign and unknown-country activity per cell and the foreign share."""
    return act.roaming_share(rd.activity(spark, data_dir), home)


def top_countries_per_cell(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k foreign countries with the most activity in each cell."""
    return act.top_countries(rd.activity(spark, data_dir), k)


def cell_daily_rank(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rank of every cell's day activity among all cells of that day."""
    return act.daily_rank(rd.activity(spark, data_dir), tz)


def cell_day_over_day_change(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each cell's day activity against its previous day with data."""
    return act.day_over_day(rd.activity(spark, data_dir), tz)


def peak_window_per_cell(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each cell's busiest 8-hour window and its share of the cell's activity."""
    return act.peak_window(act.window_sums(rd.activity(spark, data_dir), tz))


def rolling_24h_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly activity and trailing 24-hour activity per cell."""
    return act.rolling_24h(rd.activity(spark, data_dir))


def channel_mix_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's activity split by channel as shares of its total."""
    return act.channel_mix(rd.activity(spark, data_dir))


def approx_distinct_countries_per_cell(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Estimated distinct caller countries per cell and day."""
    return act.approx_distinct_countries(rd.activity(spark, data_dir), tz)


def approx_window_total_quantiles(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Approximate median and 90th percentile of each cell's window totals."""
    return act.approx_window_quantiles(act.window_sums(rd.activity(spark, data_dir), tz))


def sample_activity_by_cell(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of activity rows, the same fraction from every cell."""
    return act.sample_rows(rd.activity(spark, data_dir), fraction, seed)


def cell_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of continuous activity per cell, split at gaps of 30 minutes or more."""
    return act.sessions(rd.activity(spark, data_dir))


def activity_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-channel data-quality counters of the activity feed."""
    return quality.quality_profile(rd.activity(spark, data_dir))


def activity_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows delivered more than once, with their number of copies."""
    return quality.exact_duplicates(rd.activity(spark, data_dir))


def activity_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell, slot and country keys delivered with different values."""
    return quality.key_conflicts(rd.activity(spark, data_dir))


def activity_unknown_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity cell ids the grid cannot place, with the reason."""
    return quality.unknown_cells(rd.activity(spark, data_dir), rd.grid(spark, data_dir))


def work_zone_districts(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Connected districts of work cells sharing a grid edge."""
    return _districts(act.classify_zones(rd.activity(spark, data_dir), tz))


def activity_subtotals(spark: SparkSession, data_dir: str, home: int = 39, tz: str = DEFAULT_TZ) -> DataFrame:
    """Activity by work district, day type and origin of the SIMs, with all subtotals."""
    activity = rd.activity(spark, data_dir)
    return subtotals.activity_subtotals(ingest.valid_activity(activity), _districts(act.classify_zones(activity, tz)), home)


def activity_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of days on which a cell's activity kept one level, with the shift from the period before."""
    return levels.level_shifts(ingest.valid_activity(rd.activity(spark, data_dir)))


def cell_load_percentiles(spark: SparkSession, data_dir: str, periods: list | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Typical and peak slot load of each cell per period, from daily summaries stored under ``out_dir``."""
    path = f"{(out_dir or work_folder(spark, 'loads')).rstrip('/')}/load_summaries"
    stored = levels.store_load_summaries(ingest.valid_activity(rd.activity(spark, data_dir)), path)
    return levels.load_percentiles(stored, periods)


# ---------------------------------------------------------------- sensors

def sensor_pollution_stats(spark: SparkSession, data_dir: str, month: int = DECEMBER) -> DataFrame:
    """December total per sensor with street, position and substance."""
    return pol.sensor_pollution_stats(rd.legend(spark, data_dir), rd.readings(spark, data_dir), month)


def sensor_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and counts of readings per sensor, year and month."""
    return pol.sensor_month_totals(rd.readings(spark, data_dir))


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, mean, minimum and maximum of readings per sensor."""
    return pol.sensor_daily_stats(rd.readings(spark, data_dir), rd.legend(spark, data_dir))


def sensor_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per hourly sensor and hour of day."""
    return pol.sensor_hourly_profile(rd.readings(spark, data_dir))


def sensor_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing hourly readings per hourly sensor and day."""
    return pol.sensor_reading_gaps(rd.readings(spark, data_dir), rd.legend(spark, data_dir))


def sensor_reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from their sensor's median by the median-absolute-deviation rule."""
    return pol.reading_outliers(rd.readings(spark, data_dir))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of sensors missing from the legend, per sensor."""
    return pol.orphan_readings(rd.readings(spark, data_dir), rd.legend(spark, data_dir))


def silent_sensors(spark: SparkSession, data_dir: str, month: int = DECEMBER) -> DataFrame:
    """Legend sensors without a December total, with the reason."""
    return pol.silent_sensors(rd.legend(spark, data_dir), rd.readings(spark, data_dir), month)


def readings_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose time or value the strict parser rejects, per sensor and reason."""
    return pol.readings_parse_failures(rd.readings(spark, data_dir))


def sensor_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substance keys spelled in two or more raw ways."""
    return pol.sensor_type_variants(rd.legend(spark, data_dir))


def sensor_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations by normalised name and position with their sensors and substances."""
    return pol.station_registry(rd.legend(spark, data_dir))


def station_substance_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """December totals per station with one column per main substance."""
    return pol.station_substance_pivot(sensor_pollution_stats(spark, data_dir))


def substance_daily_city_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide daily mean of sensor means per substance and unit."""
    return pol.substance_daily_city_mean(rd.readings(spark, data_dir), rd.legend(spark, data_dir))


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate reading percentiles per substance."""
    return pol.approx_reading_percentiles(rd.readings(spark, data_dir), rd.legend(spark, data_dir))


# ---------------------------------------------------------------- grid and spatial

def parse_grid_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid features as one row per cell with the flat corner list."""
    return spatial.parse_grid(rd.grid(spark, data_dir))


def grid_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring count, closure, orientation, area and validity of each grid feature."""
    return spatial.geometry_check(rd.grid(spark, data_dir))


def sensor_cell_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid cell and located sensor where the sensor lies in the buffered cell."""
    return spatial.sensor_cell_matches(rd.grid(spark, data_dir), pol.legend_rows(rd.legend(spark, data_dir)))


def cells_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buffered cells each located sensor falls in."""
    return spatial.cells_per_sensor(rd.grid(spark, data_dir), pol.legend_rows(rd.legend(spark, data_dir)))


def nearest_sensor_per_cell(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Nearest located sensor to the centre of each classified cell."""
    zones_ = act.classify_zones(rd.activity(spark, data_dir), tz)
    return analysis.nearest_sensor_per_cell(zones_, rd.grid(spark, data_dir), rd.legend(spark, data_dir))


# ---------------------------------------------------------------- zone reports

def _cell_totals(spark: SparkSession, data_dir: str, tz: str) -> DataFrame:
    """Per-cell activity totals, materialised once in the shared checkpoint folder.

    The totals are one small row per cell but cost a full scan of the feed;
    snapshotting them lets classes, thresholds and correlations share one scan
    and keeps a retried stage from rescanning the feed.
    """
    return act.zone_totals(act.window_sums(rd.activity(spark, data_dir), tz)).checkpoint(eager=True)


def _fact_inputs(spark: SparkSession, data_dir: str, tz: str, month: int, totals: DataFrame | None = None):
    totals = totals if totals is not None else _cell_totals(spark, data_dir, tz)
    zones_ = act.classify(totals)
    stats = pol.sensor_pollution_stats(rd.legend(spark, data_dir), rd.readings(spark, data_dir), month)
    return zones_, rd.grid(spark, data_dir), stats


def zone_sensor_fact(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, month: int = DECEMBER,
                     out_dir: str | None = None) -> DataFrame:
    """Classified cells with corners and every sensor in the buffered cell, written as a table for the reports."""
    fact = zones.zone_sensor_fact(*_fact_inputs(spark, data_dir, tz, month))
    return replace_table(fact, out_dir or work_folder(spark, "reports"), zones.FACT_TABLE, zones.FACT_DDL)


def _top_zones(spark: SparkSession, data_dir: str, table: str, is_work: bool, polluted: bool, k: int,
               out_dir: str | None) -> DataFrame:
    """Write the fact table, rank one class of its cells, and write that report's table."""
    out_dir = out_dir or work_folder(spark, "reports")
    rolled = zones.zone_rollup(zone_sensor_fact(spark, data_dir, out_dir=out_dir))
    return replace_table(zones.top_zones(rolled, is_work, polluted, k), out_dir, table, zones.RANKED_DDL)


def top_polluted_work(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The k work cells with the highest December concentration."""
    return _top_zones(spark, data_dir, zones.TOP_POLLUTED_WORK, True, True, k, out_dir)


def top_polluted_residential(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The k residential cells with the highest December concentration."""
    return _top_zones(spark, data_dir, zones.TOP_POLLUTED_RESIDENTIAL, False, True, k, out_dir)


def top_clean_residential(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The k measured residential cells with the lowest December concentration."""
    return _top_zones(spark, data_dir, zones.TOP_CLEAN_RESIDENTIAL, False, False, k, out_dir)


def top_clean_work(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The k measured work cells with the lowest December concentration."""
    return _top_zones(spark, data_dir, zones.TOP_CLEAN_WORK, True, False, k, out_dir)


def undefined_zones(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fact rows of classified, located cells without a December measurement."""
    out_dir = out_dir or work_folder(spark, "reports")
    fact = zone_sensor_fact(spark, data_dir, out_dir=out_dir)
    return replace_table(zones.undefined_zones(fact), out_dir, zones.UNDEFINED, zones.UNDEFINED_DDL)


def zone_concentration_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured classified cell ranked within its class both ways."""
    return zones.zone_ranking(zone_sensor_fact(spark, data_dir))


def zone_substance_concentration(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ,
                                 month: int = DECEMBER, totals: DataFrame | None = None) -> DataFrame:
    """Concentration and sensor count per measured cell, raw substance and unit."""
    zones_, grid, stats = _fact_inputs(spark, data_dir, tz, month, totals)
    pairs = zones.zone_sensor_pairs(zones_, grid, stats)
    return zones.zone_substance_concentration(pairs, pol.legend_rows(rd.legend(spark, data_dir)))


def undefined_zones_with_reason(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ,
                                month: int = DECEMBER) -> DataFrame:
    """Every grid cell lacking a class, a pollution level or both."""
    zones_, grid, stats = _fact_inputs(spark, data_dir, tz, month)
    return analysis.undefined_zones_with_reason(grid, zones_, stats)


def zone_map_layer(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, month: int = DECEMBER) -> DataFrame:
    """One row per grid cell with class, concentration and assessability."""
    zones_, grid, stats = _fact_inputs(spark, data_dir, tz, month)
    return analysis.zone_map_layer(grid, zones_, stats)


def class_pollution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum concentration per zone class and substance."""
    return analysis.class_pollution_summary(zone_substance_concentration(spark, data_dir))


def activity_pollution_correlation(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Correlation of activity with concentration across measured cells, per substance."""
    totals = _cell_totals(spark, data_dir, tz)
    conc = zone_substance_concentration(spark, data_dir, tz, totals=totals)
    return analysis.activity_pollution_correlation(totals, conc)


def pollution_activity_regression(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Least-squares fit of concentration on working-time and total activity, per substance."""
    totals = _cell_totals(spark, data_dir, tz)
    conc = zone_substance_concentration(spark, data_dir, tz, totals=totals)
    return analysis.pollution_activity_regression(totals, conc)


def report_with_thresholds(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, k: int = 5) -> DataFrame:
    """The four top-k reports with the thresholds that decided them."""
    totals = _cell_totals(spark, data_dir, tz)
    fact = zones.zone_sensor_fact(*_fact_inputs(spark, data_dir, tz, DECEMBER, totals))
    return analysis.report_with_thresholds(fact, totals, k)


def monthly_zone_concentration(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Zone class and matched reading total per cell for every calendar month."""
    return analysis.monthly_zone_concentration(
        rd.activity(spark, data_dir), rd.grid(spark, data_dir), rd.legend(spark, data_dir),
        rd.readings(spark, data_dir), tz,
    )


def _published(spark: SparkSession, data_dir: str, out_dir: str | None, jdbc_url: str | None,
               tz: str, month: int, k: int):
    out_dir = out_dir or work_folder(spark, "reports")
    fact = zone_sensor_fact(spark, data_dir, tz, month, out_dir)
    return pub.publish(fact, out_dir=out_dir, jdbc_url=jdbc_url, k=k)


def zone_pollution_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           jdbc_url: str | None = None, tz: str = DEFAULT_TZ, month: int = DECEMBER,
                           k: int = 5) -> DataFrame:
    """End-to-end job: publish the five report tables and return their rows, tagged by table."""
    return pub.reports_union(_published(spark, data_dir, out_dir, jdbc_url, tz, month, k), k)


def publish_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    jdbc_url: str | None = None, tz: str = DEFAULT_TZ, month: int = DECEMBER,
                    k: int = 5) -> DataFrame:
    """Publish the five report tables and return how many rows each holds."""
    return pub.published_counts(_published(spark, data_dir, out_dir, jdbc_url, tz, month, k))


def report_contract_check(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          tz: str = DEFAULT_TZ, month: int = DECEMBER, k: int = 5) -> DataFrame:
    """Contract violations per published report table and rule."""
    return pub.contract_check(_published(spark, data_dir, out_dir, None, tz, month, k))


def sensor_station_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many monitoring stations lie in each buffered grid cell, co-located sensors counted once."""
    return exposure.station_cells(rd.grid(spark, data_dir), rd.legend(spark, data_dir))


def undefined_zone_estimates(spark: SparkSession, data_dir: str, month: int = DECEMBER) -> DataFrame:
    """December totals estimated for cells without a sensor, from all sensors weighted by distance."""
    legend = rd.legend(spark, data_dir)
    stats = pol.sensor_pollution_stats(legend, rd.readings(spark, data_dir), month)
    return exposure.undefined_zone_estimates(rd.grid(spark, data_dir), legend, stats)


def zone_guideline_exceedances(spark: SparkSession, data_dir: str, guidelines: dict | None = None) -> DataFrame:
    """Days on which a zone's air exceeded the 24-hour health guideline, per substance."""
    return exposure.guideline_exceedances(rd.grid(spark, data_dir), rd.legend(spark, data_dir), rd.readings(spark, data_dir),
                                          guidelines or exposure.GUIDELINES)


def zone_pollution_exposure(spark: SparkSession, data_dir: str, tz: str = "+01:00") -> DataFrame:
    """Mean reading per zone weighted by the activity at the time, beside the plain mean."""
    return exposure.pollution_exposure(rd.activity(spark, data_dir), rd.grid(spark, data_dir), rd.legend(spark, data_dir),
                                       rd.readings(spark, data_dir), tz)


def readings_with_latest_activity(spark: SparkSession, data_dir: str, tz: str = "+01:00") -> DataFrame:
    """Each hourly reading beside the latest activity of its zone at that moment."""
    return crowds.readings_with_latest_activity(rd.activity(spark, data_dir), rd.grid(spark, data_dir),
                                                rd.legend(spark, data_dir), rd.readings(spark, data_dir), tz)


def activity_during_outages(spark: SparkSession, data_dir: str, tz: str = "+01:00") -> DataFrame:
    """Runs of activity in a zone that fall into an outage of its sensor."""
    return crowds.activity_during_outages(rd.activity(spark, data_dir), rd.grid(spark, data_dir),
                                          rd.legend(spark, data_dir), rd.readings(spark, data_dir), tz)


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's activity fills up as late rows are delivered."""
    return completeness.day_completeness(rd.activity(spark, data_dir), rd.read_table(spark, data_dir, rd.ARRIVALS))


def sensor_hourly_series(spark: SparkSession, data_dir: str, max_gap: int = 24) -> DataFrame:
    """Each hourly sensor's series with short gaps filled and marked."""
    return completeness.hourly_series(rd.readings(spark, data_dir), rd.legend(spark, data_dir), max_gap)


# ---------------------------------------------------------------- ingest

def ingest_cell_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean day-partitioned activity table with quarantine of invalid rows."""
    return ingest.ingest_activity(rd.activity(spark, data_dir), out_dir or work_folder(spark, "ingest"))


def ingest_sensor_legend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean legend table with normalised substance and unit labels."""
    return ingest.ingest_legend(rd.legend(spark, data_dir), out_dir or work_folder(spark, "ingest"))


def ingest_sensor_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings table by each sensor's time layout, with quarantine."""
    return ingest.ingest_readings(rd.readings(spark, data_dir), rd.legend(spark, data_dir),
                                  out_dir or work_folder(spark, "ingest"))


# ---------------------------------------------------------------- streaming and merges

def stream_activity_window_sums(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                tz: str = DEFAULT_TZ) -> DataFrame:
    """Window sums kept current from the activity feed read as a file stream."""
    from zonelytics.streaming import jobs

    return jobs.stream_window_sums(spark, rd.stream_path(data_dir, rd.ACTIVITY), out_dir or work_folder(spark, "stream-windows"), tz)


def stream_cell_daily_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily per-cell activity totals kept current from the activity stream."""
    from zonelytics.streaming import jobs

    return jobs.stream_daily_activity(spark, rd.stream_path(data_dir, rd.ACTIVITY), out_dir or work_folder(spark, "stream-daily"), tz)


def stream_classify_zones(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          tz: str = DEFAULT_TZ) -> DataFrame:
    """Work or residential labels kept current while activity streams in."""
    from zonelytics.streaming import jobs

    return jobs.stream_zone_labels(spark, rd.stream_path(data_dir, rd.ACTIVITY), out_dir or work_folder(spark, "stream-labels"), tz)


def stream_readings_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct reading row passed downstream exactly once."""
    from zonelytics.streaming import jobs

    return jobs.stream_readings_dedup(spark, rd.stream_path(data_dir, rd.READINGS), out_dir or work_folder(spark, "stream-dedup"))


def stream_sensor_december_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  month: int = DECEMBER) -> DataFrame:
    """Per-sensor December totals over distinct rows of the readings stream."""
    from zonelytics.streaming import jobs

    return jobs.stream_december_totals(spark, rd.stream_path(data_dir, rd.READINGS), rd.legend(spark, data_dir),
                                       out_dir or work_folder(spark, "stream-december"), month)


def stream_late_activity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Activity rows delivered after event time had closed their window, per cell and day."""
    from zonelytics.streaming import jobs

    return jobs.stream_late_activity_audit(spark, rd.stream_path(data_dir, rd.ARRIVALS), out_dir or work_folder(spark, "stream-audit"))


def stream_silent_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        min_silence_hours: float = 6) -> DataFrame:
    """A log of the times when a cell had no activity for hours, kept while the feed streams in."""
    from zonelytics.streaming import watch

    return watch.stream_silent_cells(spark, rd.stream_path(data_dir, rd.ACTIVITY), out_dir or work_folder(spark, "stream-silent"),
                                     min_silence_hours)


def stream_activity_delivery_times(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct activity row with when and how often it was delivered, matched while both feeds stream in."""
    from zonelytics.streaming import watch

    return watch.stream_delivery_times(spark, rd.stream_path(data_dir, rd.ACTIVITY), rd.stream_path(data_dir, rd.ARRIVALS),
                                       out_dir or work_folder(spark, "stream-delivered"))


def stream_sensor_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alarms for sensors whose level drifts, raised and corrected while readings stream in."""
    from zonelytics.streaming import watch

    return watch.stream_sensor_drift(spark, rd.stream_path(data_dir, rd.READINGS), rd.legend(spark, data_dir),
                                     out_dir or work_folder(spark, "stream-drift"))


def upsert_activity_window_sums(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                tz: str = DEFAULT_TZ) -> DataFrame:
    """Merge the activity table, as one delivery, into stored window sums; merging it again changes nothing."""
    from zonelytics.streaming import merge

    root = out_dir or work_folder(spark, "upsert-windows")
    delivery = rd.activity(spark, data_dir)
    merge.merge_activity_windows(delivery, merge.delivery_id(delivery, rd.table_path(data_dir, rd.ACTIVITY)), root, tz)
    return merge.stored_window_sums(spark, root)


def upsert_sensor_month_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the readings table, as one delivery, into stored monthly totals; merging it again changes nothing."""
    from zonelytics.streaming import merge

    root = out_dir or work_folder(spark, "upsert-months")
    delivery = rd.readings(spark, data_dir)
    merge.merge_sensor_months(delivery, merge.delivery_id(delivery, rd.table_path(data_dir, rd.READINGS)), root)
    return merge.stored_sensor_months(spark, root)


# ---------------------------------------------------------------- models


def zone_class_coverage(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, month: int = DECEMBER) -> DataFrame:
    """Cells, measured cells and assessed share per zone class, a coverage summary of the sensor network."""
    return analysis.class_coverage(zone_map_layer(spark, data_dir, tz, month))


def zone_class_transitions(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per month, how many cells are work zones and how many flipped class since their previous month."""
    return act.class_transitions(act.classify_zones_by_month(rd.activity(spark, data_dir), tz))
