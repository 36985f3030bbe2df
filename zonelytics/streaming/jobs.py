"""Structured Streaming jobs over the activity and readings feeds.

Sources are folders of Parquet files read as file streams; each job keeps its
progress in a checkpoint folder, so a restart resumes after the last committed
micro-batch. Aggregating jobs hand every micro-batch to the idempotent merge of
``zonelytics.streaming.merge`` keyed by batch id: a replayed batch rewrites its
own partial instead of adding it twice, and no row is dropped for being late.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.functions.times import wall_clock
from zonelytics.operators import activity as act
from zonelytics.operators.pollution import legend_rows, with_strict_parse
from zonelytics.schemas import ACTIVITY_SCHEMA, ARRIVALS_SCHEMA, READINGS_SCHEMA
from zonelytics.sources.readers import path_exists
from zonelytics.streaming import merge


#: A micro-batch takes new files up to about this volume, and one file at least.
BYTES_PER_BATCH = 64 * 2**30


def file_stream(spark: SparkSession, source_dir: str, schema, name_glob: str | None = None) -> DataFrame:
    """Parquet files of ``source_dir`` (optionally filtered by file name) as a stream."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(source_dir)


def _select(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def run_until_done(stream: DataFrame, checkpoint: str, batch_fn=None, sink=None) -> None:
    """Process everything available now, then stop; progress survives in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = sink(writer)
    writer.start().awaitTermination()


def stream_window_sums(spark: SparkSession, source_dir: str, out_dir: str, tz: str = "UTC",
                       name_glob: str | None = None) -> DataFrame:
    """Keep per-cell 8-hour window sums current from an activity file stream."""
    rows = _select(file_stream(spark, source_dir, ACTIVITY_SCHEMA, name_glob), ACTIVITY_SCHEMA)
    root = f"{out_dir.rstrip('/')}/windows"
    run_until_done(rows, f"{out_dir.rstrip('/')}/_checkpoint",
                   lambda df, bid: merge.merge_activity_windows(df, str(bid), root, tz))
    return merge.stored_window_sums(spark, root)


def stream_daily_activity(spark: SparkSession, source_dir: str, out_dir: str, tz: str = "UTC",
                          name_glob: str | None = None) -> DataFrame:
    """Keep daily per-cell activity totals current from an activity file stream."""
    rows = _select(file_stream(spark, source_dir, ACTIVITY_SCHEMA, name_glob), ACTIVITY_SCHEMA)
    root = f"{out_dir.rstrip('/')}/daily"
    run_until_done(rows, f"{out_dir.rstrip('/')}/_checkpoint",
                   lambda df, bid: merge.merge_daily_activity(df, str(bid), root, tz))
    return merge.stored_daily_activity(spark, root)


def stream_zone_labels(spark: SparkSession, source_dir: str, out_dir: str, tz: str = "UTC",
                       name_glob: str | None = None) -> DataFrame:
    """Keep every cell's work or residential label current while activity streams in.

    Each batch merges its window sums, then relabels all cells from the stored
    windows (the thresholds are city-wide, so any batch may move any label).
    Every batch writes a complete label version under its batch id, so readers
    never see a half-replaced table and a replayed batch rewrites its own
    version; the current labels are the latest version.
    """
    rows = _select(file_stream(spark, source_dir, ACTIVITY_SCHEMA, name_glob), ACTIVITY_SCHEMA)
    base = out_dir.rstrip("/")
    root = f"{base}/windows"

    def relabel(df: DataFrame, bid: int) -> None:
        merge.merge_activity_windows(df, str(bid), root, tz)
        windows = merge.stored_window_sums(df.sparkSession, root)
        act.classify(act.zone_totals(windows)).write.mode("overwrite").parquet(f"{base}/labels/batch={bid}")

    run_until_done(rows, f"{base}/_checkpoint", relabel)
    return current_labels(spark, f"{base}/labels")


def current_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The latest complete label version in ``folder`` (one sub-folder per batch id)."""
    return latest_version(spark, folder, "square_id int, is_work_square boolean")


def latest_version(spark: SparkSession, folder: str, columns: str, before: float = math.inf) -> DataFrame:
    """The table in the ``batch=<id>`` sub-folder of ``folder`` with the largest id below ``before``, or an empty one."""
    ids = []
    if path_exists(spark, folder):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = (status.getPath().getName() for status in found if status.isDirectory())
        ids = [int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")]
    ids = [i for i in ids if i < before]
    if not ids:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{folder.rstrip('/')}/batch={max(ids)}")


def stream_readings_dedup(spark: SparkSession, source_dir: str, out_dir: str,
                          name_glob: str | None = None) -> DataFrame:
    """Pass each distinct reading row downstream exactly once, dropping later copies.

    Streaming deduplication keeps the keys seen so far in the state store; the
    file sink commits each batch atomically, so a restart never re-emits rows.
    """
    rows = _select(file_stream(spark, source_dir, READINGS_SCHEMA, name_glob), READINGS_SCHEMA)
    first = rows.dropDuplicates(["sensor_id", "time_instant", "measurement"])
    base = out_dir.rstrip("/")
    run_until_done(
        first, f"{base}/_checkpoint",
        sink=lambda w: w.format("parquet").option("path", f"{base}/readings").outputMode("append"),
    )
    return spark.read.parquet(f"{base}/readings").select(*[f.name for f in READINGS_SCHEMA.fields])


def stream_december_totals(spark: SparkSession, source_dir: str, legend: DataFrame, out_dir: str,
                           month: int = 12, name_glob: str | None = None) -> DataFrame:
    """Keep per-sensor December totals over distinct rows from a readings stream.

    Streaming deduplication lets each distinct row of the month through once, so
    a batch adds only what is new: its sums per sensor, stored under its batch
    id. The totals are the sums of those few rows; earlier readings are never
    read again.
    """
    rows = _select(file_stream(spark, source_dir, READINGS_SCHEMA, name_glob), READINGS_SCHEMA)
    new = with_strict_parse(rows).where(F.month("t") == month).dropDuplicates(["sensor_id", "time_instant", "measurement"])
    base = out_dir.rstrip("/")

    def apply(df: DataFrame, bid: int) -> None:
        df.groupBy("sensor_id").agg(F.sum("v").alias("sum_measurement")).write.mode("overwrite").parquet(f"{base}/totals/batch={bid}")

    run_until_done(new, f"{base}/_checkpoint", apply)
    if not path_exists(spark, f"{base}/totals"):
        return spark.createDataFrame([], "sensor_id bigint, sum_measurement bigint")
    return (
        spark.read.parquet(f"{base}/totals").join(legend_rows(legend).select("sensor_id"), "sensor_id", "left_semi")
        .groupBy("sensor_id").agg(F.sum("sum_measurement").cast("bigint").alias("sum_measurement"))
    )


HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
WINDOW_MS = 8 * HOUR_MS


def progress_before(latest: DataFrame) -> DataFrame:
    """For every delivery time, the latest slot of all rows delivered before it: (arrived_at, seen).

    ``latest`` holds the latest slot per delivery time. The running maximum is
    taken within each day, and over the days' maxima, so no task orders all.
    """
    latest = latest.groupBy("arrived_at").agg(F.max("latest").alias("latest")).withColumn(
        "day", F.floor(F.col("arrived_at") / DAY_MS))
    before = lambda w: F.max("latest").over(w.rowsBetween(Window.unboundedPreceding, -1))
    days = latest.groupBy("day").agg(F.max("latest").alias("latest"))
    earlier = days.select("day", before(Window.orderBy("day")).alias("earlier"))  # one row per day
    return (
        latest.withColumn("today", before(Window.partitionBy("day").orderBy("arrived_at")))
        .join(earlier, "day").select("arrived_at", F.greatest("today", "earlier").alias("seen"))
    )


def stream_late_activity_audit(spark: SparkSession, source_dir: str, out_dir: str,
                               allowed_delay_hours: int = 1, name_glob: str | None = None) -> DataFrame:
    """Count activity rows delivered after the feed's event time had closed their window.

    The stream reads the collector's log of deliveries. Event-time progress at a
    delivery is the latest slot delivered earlier minus ``allowed_delay_hours``;
    a row is late when its 8-hour window (from 01:00, 09:00 and 17:00 UTC) ended
    at or before that point. Log files should appear in the order of delivery;
    the order of rows inside them does not matter. Every batch stores its counts
    under its batch id, so a replay reproduces them.
    """
    rows = _select(file_stream(spark, source_dir, ARRIVALS_SCHEMA, name_glob), ARRIVALS_SCHEMA)
    base = out_dir.rstrip("/")

    def apply(df: DataFrame, bid: int) -> None:
        df.groupBy("arrived_at").agg(F.max("time_interval").alias("latest")).write.mode("overwrite").parquet(
            f"{base}/progress/batch={bid}")
        stored = df.sparkSession.read.parquet(f"{base}/progress").where(F.col("batch") <= bid)
        slot, behind = F.col("time_interval"), F.col("seen") - F.col("time_interval")
        window_end = F.floor((slot - HOUR_MS) / WINDOW_MS) * WINDOW_MS + HOUR_MS + WINDOW_MS
        # Rows of one cell, slot and delivery share their verdict, so they are counted before they are joined.
        counted = df.groupBy("square_id", "time_interval", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
        late = counted.join(progress_before(stored), "arrived_at").where(
            window_end <= F.col("seen") - allowed_delay_hours * HOUR_MS)
        late.groupBy("square_id", F.to_date(wall_clock(slot)).alias("day")).agg(
            F.sum("n").alias("late_rows"), F.max(behind).alias("behind_ms"),
        ).write.mode("overwrite").parquet(f"{base}/audit/batch={bid}")

    run_until_done(rows, f"{base}/_checkpoint", apply)
    if not path_exists(spark, f"{base}/audit"):
        return spark.createDataFrame([], "square_id int, day date, late_rows bigint, max_hours_behind double")
    return spark.read.parquet(f"{base}/audit").groupBy("square_id", "day").agg(
        F.sum("late_rows").cast("bigint").alias("late_rows"), (F.max("behind_ms") / HOUR_MS).alias("max_hours_behind"))
