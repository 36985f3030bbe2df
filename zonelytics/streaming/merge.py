"""Idempotent merging of deliveries into stored aggregate tables.

Each delivery (a file drop, or one Structured Streaming micro-batch) is reduced
to partial aggregates and written under its own id, replacing any earlier
write of the same id. The stored table is then rebuilt only for the days the
delivery touched, from all partials of those days. Applying a delivery twice
rewrites the same partial and rebuilds the same rows, so retries, restarts and
replays never lose or double-count rows, and late rows update their own day.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.operators.activity import SHORT_NAMES, SUM_COLUMNS, WORK_START_HOUR, add_nullable
from zonelytics.operators.activity import window_sums as _window_sums
from zonelytics.functions.times import wall_clock
from zonelytics.schemas import ACTIVITY_CHANNELS
from zonelytics.sources.readers import path_exists

PARTIALS = "partials"
TABLE = "table"

WINDOW_COLUMNS = "square_id int, window_start timestamp_ntz, window_end timestamp_ntz, " + "".join(
    f"{s} double, " for s in SUM_COLUMNS) + "total_activity double, is_working_time boolean, day date"
DAILY_COLUMNS = "square_id int, " + "".join(f"{s} double, " for s in SHORT_NAMES) + "rows bigint, countries bigint, day date"
MONTH_COLUMNS = "sensor_id bigint, total bigint, readings bigint, day date"


def _root(path: str) -> str:
    return path.rstrip("/")


def delivery_id(delivery: DataFrame, source: str) -> str:
    """An id for rows that came from ``source`` (a file, folder or batch name).

    The same rows from the same source are one delivery, however often they are
    merged. Equal rows from another source are another one, and so are other
    rows from the same source. It holds a hash of the source, the row count and
    the sum of the row hashes.
    """
    row = F.xxhash64(*delivery.columns).cast("decimal(38,0)")
    n, total = delivery.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
    return f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{n:x}-{int(total) % 2**64:016x}"


def write_partial(partial: DataFrame, root: str, delivery_id: str) -> list:
    """Replace the partial aggregates of one delivery; return the days it touches.

    Partials lie by day and then by delivery, so a later merge lists and reads
    only the days it touches, however many deliveries came before. The day list
    is a bounded collect: at most the number of days one delivery spans.
    """
    partial = partial.where(F.col("day").isNotNull()).checkpoint(eager=True)
    _write_by_day(partial.withColumn("delivery", F.lit(delivery_id)), f"{_root(root)}/{PARTIALS}", "delivery")
    return [r["day"] for r in partial.select("day").distinct().collect()]


def _write_by_day(rows: DataFrame, path: str, *inner: str) -> None:
    """Replace the partitions present in ``rows``; adaptive execution splits large days over tasks."""
    (
        rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", *inner).parquet(path)
    )


def read_partials(spark: SparkSession, root: str, days: list) -> DataFrame:
    base = f"{_root(root)}/{PARTIALS}"
    return spark.read.option("basePath", base).parquet(*(f"{base}/day={day}" for day in days))


def replace_days(table: DataFrame, root: str) -> None:
    """Overwrite the stored table's day partitions present in ``table``."""
    _write_by_day(table, f"{_root(root)}/{TABLE}")


def read_table(spark: SparkSession, root: str, columns: str) -> DataFrame:
    """The stored table, which is empty before a delivery with rows."""
    path = f"{_root(root)}/{TABLE}"
    return spark.read.schema(columns).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], columns)


# ------------------------------------------------------------ window sums

def window_partial(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per cell and window: the delivery's channel sums (NULL when a channel has no value)."""
    sums = _window_sums(activity, tz)
    return sums.select("square_id", "window_start", "window_end", *SUM_COLUMNS).withColumn(
        "day", F.to_date("window_start")
    )


def merge_window_partials(partials: DataFrame) -> DataFrame:
    """Window sums from partials: sums of non-NULL partial sums, total and working flag."""
    merged = partials.groupBy("day", "square_id", "window_start").agg(
        F.any_value("window_end").alias("window_end"), *[F.sum(s).alias(s) for s in SUM_COLUMNS]
    )
    return merged.select(
        "square_id", "window_start", "window_end", *SUM_COLUMNS,
        add_nullable([F.col(s) for s in SUM_COLUMNS]).alias("total_activity"),
        (F.hour("window_start") == WORK_START_HOUR).alias("is_working_time"),
        "day",
    )


def merge_activity_windows(activity: DataFrame, delivery_id: str, root: str, tz: str = "UTC") -> None:
    """Merge one activity delivery into the stored 8-hour window sums under ``root``."""
    spark = activity.sparkSession
    days = write_partial(window_partial(activity, tz), root, delivery_id)
    if days:
        replace_days(merge_window_partials(read_partials(spark, root, days)), root)


def stored_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """The stored window table in the batch column layout."""
    return read_table(spark, root, WINDOW_COLUMNS).drop("day")


# ------------------------------------------------------------ daily activity

def daily_partial(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per cell, day and country: the delivery's channel sums and row count."""
    day = F.to_date(wall_clock(F.col("time_interval"), tz))
    return activity.groupBy("square_id", day.alias("day"), "country_code").agg(
        *[F.sum(F.col(c).cast("double")).alias(s) for c, s in zip(ACTIVITY_CHANNELS, SHORT_NAMES)],
        F.count(F.lit(1)).alias("rows"),
    )


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """Daily totals from partials; distinct countries are the non-NULL country keys."""
    per_country = partials.groupBy("day", "square_id", "country_code").agg(
        *[F.sum(s).alias(s) for s in SHORT_NAMES], F.sum("rows").alias("rows")
    )
    return per_country.groupBy("day", "square_id").agg(
        *[F.sum(s).alias(s) for s in SHORT_NAMES],
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("country_code").alias("countries"),
    )


def merge_daily_activity(activity: DataFrame, delivery_id: str, root: str, tz: str = "UTC") -> None:
    """Merge one activity delivery into the stored daily per-cell totals under ``root``."""
    spark = activity.sparkSession
    days = write_partial(daily_partial(activity, tz), root, delivery_id)
    if days:
        replace_days(merge_daily_partials(read_partials(spark, root, days)), root)


def stored_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DAILY_COLUMNS).select("square_id", "day", *SHORT_NAMES, "rows", "countries")


# ------------------------------------------------------------ monthly reading totals

def month_partial(readings: DataFrame) -> DataFrame:
    """Per sensor and parsed reading time: the largest counted value of the delivery."""
    from zonelytics.operators.pollution import with_strict_parse

    parsed = with_strict_parse(readings).where(F.col("t").isNotNull())
    return parsed.groupBy("sensor_id", "t").agg(F.max("v").alias("v")).withColumn(
        "day", F.to_date(F.date_trunc("month", F.col("t")))
    )


def merge_month_partials(partials: DataFrame) -> DataFrame:
    """Monthly totals: each (sensor, time) counts once, with its largest value over deliveries."""
    readings = partials.groupBy("day", "sensor_id", "t").agg(F.max("v").alias("v"))
    return readings.groupBy("day", "sensor_id").agg(
        F.sum("v").cast("bigint").alias("total"), F.count(F.lit(1)).alias("readings")
    )


def merge_sensor_months(readings: DataFrame, delivery_id: str, root: str) -> None:
    """Merge one readings delivery into the stored per-sensor monthly totals under ``root``."""
    spark = readings.sparkSession
    days = write_partial(month_partial(readings), root, delivery_id)
    if days:
        replace_days(merge_month_partials(read_partials(spark, root, days)), root)


def stored_sensor_months(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MONTH_COLUMNS).select(
        "sensor_id", F.year("day").alias("year"), F.month("day").alias("month"), "total", "readings"
    )
