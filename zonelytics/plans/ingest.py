"""Loading the raw feeds into clean, typed tables with quarantine.

Every ingest is an idempotent overwrite: the clean table's partitions and the
quarantine table are recomputed from the input and replace what a previous,
possibly interrupted, run left. Spark stages output and moves it into place
only at job commit, so a restart after a stop completes the same tables with
no row lost or written twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from zonelytics.functions.parsing import parse_decimal_number, parse_time_by_format
from zonelytics.functions.times import instant
from zonelytics.operators.pollution import legend_rows, normalized_legend
from zonelytics.operators.quality import MAX_CELL, MIN_CELL
from zonelytics.schemas import ACTIVITY_CHANNELS, ACTIVITY_SCHEMA

SLOT_MS = 600000


def activity_reason():
    """Why an activity row is invalid, or NULL for a valid row."""
    bad_value = reduce(
        lambda a, b: a | b,
        [F.coalesce((F.col(c) < 0) | F.isnan(F.col(c)), F.lit(False)) for c in ACTIVITY_CHANNELS],
    )
    return (
        F.when(~F.coalesce(F.col("square_id").between(MIN_CELL, MAX_CELL), F.lit(False)), F.lit("unknown_cell"))
        .when(~F.coalesce(F.col("time_interval") % SLOT_MS == 0, F.lit(False)), F.lit("bad_slot"))
        .when(bad_value, F.lit("bad_value"))
    )


def valid_activity(activity: DataFrame) -> DataFrame:
    """The distinct valid rows of the feed, in its own columns."""
    cols = [f.name for f in ACTIVITY_SCHEMA.fields]
    return activity.select(*cols).where(activity_reason().isNull()).dropDuplicates(cols)


def clean_activity(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct rows with slot_start and day, invalid rows with their reason).

    Deduplication runs first as a hash aggregate, which collapses copies
    map-side, so even one row re-sent millions of times never piles up in one
    task. The distinct rows are then rebalanced by day for the day-partitioned
    write: adaptive execution joins small days and splits large ones by their
    measured size, so files are few and no task writes a whole busy day.
    """
    cols = [f.name for f in ACTIVITY_SCHEMA.fields]
    flagged = activity.select(*cols).withColumn("reason", activity_reason())
    day = F.to_date(F.timestamp_add("MILLISECOND", F.col("time_interval"),
                                    F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    valid = (
        valid_activity(activity)
        .withColumn("day", day)
        .hint("rebalance", "day")
        .withColumn("slot_start", instant(F.col("time_interval")))
        .select(*cols, "slot_start", "day")
    )
    return valid, flagged.where(F.col("reason").isNotNull())


def ingest_activity(activity: DataFrame, out_dir: str) -> DataFrame:
    """Write valid activity to ``<out_dir>/activity`` by day and invalid rows to ``quarantine``."""
    valid, invalid = clean_activity(activity)
    path = f"{out_dir.rstrip('/')}/activity"
    (
        valid.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(path)
    )
    invalid.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/activity_quarantine")
    spark = activity.sparkSession
    # A folder without valid rows has no files to take the columns from.
    return spark.read.schema(StructType([*ACTIVITY_SCHEMA.fields, StructField("slot_start", TimestampType()),
                                         StructField("day", DateType())])).parquet(path)


def legend_reason():
    lat, lon = F.col("sensor_lat"), F.col("sensor_long")
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("no_position"))
        .when(~lat.between(-90, 90) | ~lon.between(-180, 180), F.lit("position_out_of_range"))
    )


def ingest_legend(legend: DataFrame, out_dir: str) -> DataFrame:
    """Write sensors with a usable position, with normalised labels; quarantine the rest."""
    rows = normalized_legend(legend).withColumn("reason", legend_reason())
    root = out_dir.rstrip("/")
    rows.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/legend_quarantine")
    rows.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{root}/legend")
    return legend.sparkSession.read.parquet(f"{root}/legend")


def parse_readings(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Distinct raw readings with reading_time, value and the quarantine reason (NULL when valid)."""
    return with_parsed_reading(readings.select("sensor_id", "time_instant", "measurement").distinct(), legend)


def with_parsed_reading(rows: DataFrame, legend: DataFrame) -> DataFrame:
    """Raw readings, of a table or a stream, with reading_time, value and the quarantine reason (NULL when valid)."""
    formats = legend_rows(legend).select("sensor_id", "time_instant_format")
    parsed = rows.join(formats, "sensor_id", "left").withColumns(
        {
            "reading_time": parse_time_by_format(F.col("time_instant"), F.col("time_instant_format")),
            "value": parse_decimal_number(F.col("measurement")),
        }
    )
    reason = (
        F.when(F.col("reading_time").isNull(), F.lit("bad_time"))
        .when(F.col("value").isNull(), F.lit("bad_value"))
        .when(F.col("value") < 0, F.lit("negative_value"))
    )
    return parsed.withColumn("reason", reason)


def ingest_readings(readings: DataFrame, legend: DataFrame, out_dir: str) -> DataFrame:
    """Write valid readings partitioned by year and month; quarantine rows that do not parse."""
    parsed = parse_readings(readings, legend)
    root = out_dir.rstrip("/")
    parsed.where(F.col("reason").isNotNull()).select(
        "sensor_id", "time_instant", "measurement", "reason"
    ).write.mode("overwrite").parquet(f"{root}/readings_quarantine")
    valid = parsed.where(F.col("reason").isNull()).select(
        "sensor_id", "reading_time", "value",
        F.year("reading_time").alias("year"), F.month("reading_time").alias("month"),
    ).hint("rebalance", "year", "month")
    (
        valid.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year", "month")
        .parquet(f"{root}/readings")
    )
    return readings.sparkSession.read.schema(
        "sensor_id bigint, reading_time timestamp_ntz, value double, year int, month int").parquet(f"{root}/readings")
