"""Sensor readings beside the activity of their zone: what was going on when a value was, or wasn't, measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.parsing import HOURLY_FORMAT
from zonelytics.functions.times import epoch_ms
from zonelytics.operators.activity import row_activity, sessions
from zonelytics.operators.pollution import legend_rows, parsed_by_format
from zonelytics.operators.timejoins import HOUR_MS, asof_join, overlap_join
from zonelytics.plans.exposure import sensor_matches
from zonelytics.plans.ingest import valid_activity

MINUTE_MS = 60_000
#: Cell ids that may be sent to every task, 4 bytes each.
SENT_CELLS = 1_000_000


def hourly_readings(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Parsed readings of the sensors that the legend lists as hourly."""
    hourly = legend_rows(legend).where(F.col("time_instant_format") == HOURLY_FORMAT).select("sensor_id")
    return parsed_by_format(readings, legend).join(hourly, "sensor_id", "left_semi")


def _of_cells(activity: DataFrame, matches: DataFrame) -> DataFrame:
    """Activity rows of the cells in ``matches``.

    Few cells have a sensor. Their ids are sent to the scan where they are no more
    than a large grid has, so that other rows are never shuffled.
    """
    cells = matches.select(F.col("square_id").cast("int").alias("square_id")).distinct().checkpoint(eager=True)
    return activity.join(F.broadcast(cells) if cells.count() <= SENT_CELLS else cells, "square_id", "left_semi")


def readings_with_latest_activity(activity: DataFrame, grid: DataFrame, legend: DataFrame, readings: DataFrame,
                                  tz: str = "+01:00") -> DataFrame:
    """Each hourly reading and cell of its sensor with the cell's latest slot of activity at that time.

    Reading times are wall time in ``tz``. A slot's activity adds all channels
    of all its valid rows; slot and activity are null before the cell's first.
    """
    matches = sensor_matches(grid, legend).checkpoint(eager=True)
    slots = valid_activity(_of_cells(activity, matches)).groupBy(
        F.col("square_id").cast("bigint").alias("square_id"), F.col("time_interval").alias("slot")
    ).agg(F.sum(row_activity()).alias("slot_activity")).checkpoint(eager=True)
    read = hourly_readings(readings, legend).join(matches, "sensor_id").withColumn(
        "read_at", epoch_ms(F.col("reading_time"), tz)).checkpoint(eager=True)
    # Both feeds are read once and reduced to what the join needs, which it then reads twice.
    return asof_join(read, slots, ["square_id"], "read_at", "slot").select(
        "sensor_id", "reading_time", "value", "square_id", F.timestamp_millis("slot").alias("slot_start"), "slot_activity")


def sensor_outages(readings: DataFrame, legend: DataFrame, tz: str = "+01:00") -> DataFrame:
    """(sensor_id, outage_from, outage_to) in epoch milliseconds.

    An outage runs from one hour after a reading to the next one, where they
    are more than an hour apart.
    """
    times = hourly_readings(readings, legend).select("sensor_id", epoch_ms(F.col("reading_time"), tz).alias("outage_to")).distinct()
    previous = F.lag("outage_to").over(Window.partitionBy("sensor_id").orderBy("outage_to"))
    return times.withColumn("outage_from", previous + HOUR_MS).where(F.col("outage_from") < F.col("outage_to"))


def activity_during_outages(activity: DataFrame, grid: DataFrame, legend: DataFrame, readings: DataFrame,
                            tz: str = "+01:00") -> DataFrame:
    """Every run of activity in a cell that overlaps an outage of one of its sensors, and for how long."""
    matches = sensor_matches(grid, legend).checkpoint(eager=True)
    outages = sensor_outages(readings, legend, tz).join(matches, "sensor_id").checkpoint(eager=True)
    runs = sessions(_of_cells(activity, matches)).select(
        F.col("square_id").cast("bigint").alias("square_id"), "session_start",
        F.unix_millis("session_start").alias("run_from"), F.unix_millis("session_end").alias("run_to")).checkpoint(eager=True)
    shared = F.least("outage_to", "run_to") - F.greatest("outage_from", "run_from")
    return overlap_join(outages, runs, ["square_id"], ("outage_from", "outage_to"), ("run_from", "run_to")).select(
        "sensor_id", "square_id", F.timestamp_millis("outage_from").alias("outage_start"), "session_start",
        F.timestamp_millis("outage_to").alias("outage_end"), (shared / MINUTE_MS).alias("overlap_minutes"))
