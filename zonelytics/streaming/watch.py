"""Streams that keep a log and correct it: silent cells, delivery times and drifting sensors.

Rows may arrive in any order and any batches. Every micro-batch writes its part
under its batch id, so a batch that is run again after a stop replaces what
it wrote before, and the final log depends on the rows alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from zonelytics.functions.times import epoch_ms, local_date, wall_clock
from zonelytics.plans.ingest import SLOT_MS, valid_activity, with_parsed_reading
from zonelytics.schemas import ACTIVITY_CHANNELS, ACTIVITY_SCHEMA, ARRIVALS_SCHEMA, READINGS_SCHEMA
from zonelytics.sources.readers import path_exists
from zonelytics.streaming.jobs import HOUR_MS, file_stream, latest_version, run_until_done

# ------------------------------------------------------------ silent cells

RUN_COLUMNS = "square_id int, run_from bigint, run_to bigint"
SILENCE_COLUMNS = "square_id int, silent_from timestamp, silent_until timestamp, hours double"


def merge_runs(runs: DataFrame, min_silence_ms: int) -> DataFrame:
    """Runs of a cell that lie less than a silence apart, made one."""
    order = Window.partitionBy("square_id").orderBy("run_from", "run_to")
    reached = F.max("run_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = runs.withColumn("first", F.when(F.col("run_from") - reached < min_silence_ms, 0).otherwise(1))
    return parts.withColumn("run", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "square_id", "run").agg(F.min("run_from").alias("run_from"), F.max("run_to").alias("run_to")).drop("run")


def silences(runs: DataFrame, min_silence_ms: int) -> DataFrame:
    """The gaps between merged runs, and those from a cell's last run to the latest slot of any cell."""
    latest = runs.select(F.max("run_to")).scalar()
    until = F.lead("run_from").over(Window.partitionBy("square_id").orderBy("run_from"))
    gaps = runs.select("square_id", F.col("run_to").alias("from"), until.alias("until"))
    length = F.coalesce("until", latest) - F.col("from")
    return gaps.where(length >= min_silence_ms).select(
        "square_id", F.timestamp_millis("from").alias("silent_from"), F.timestamp_millis("until").alias("silent_until"),
        (length / HOUR_MS).alias("hours"))


def stream_silent_cells(spark: SparkSession, source_dir: str, out_dir: str, min_silence_hours: float = 6,
                        name_glob: str | None = None) -> DataFrame:
    """Keep a log of cells without activity for ``min_silence_hours`` or longer, open silences included.

    What is kept of a cell is when its runs of activity began and ended, not its
    slots. A batch merges its slots into the runs and writes a complete log, so
    a late row shortens, splits or removes the silence it falls in.
    """
    base, shortest = out_dir.rstrip("/"), int(min_silence_hours * HOUR_MS)

    def apply(df: DataFrame, bid: int) -> None:
        slots = valid_activity(df).select(
            "square_id", F.col("time_interval").alias("run_from"), (F.col("time_interval") + SLOT_MS).alias("run_to")).distinct()
        known = latest_version(df.sparkSession, f"{base}/runs", RUN_COLUMNS, before=bid)
        merge_runs(slots.unionByName(known), shortest).write.mode("overwrite").parquet(f"{base}/runs/batch={bid}")
        runs = df.sparkSession.read.schema(RUN_COLUMNS).parquet(f"{base}/runs/batch={bid}")
        silences(runs, shortest).write.mode("overwrite").parquet(f"{base}/log/batch={bid}")

    run_until_done(file_stream(spark, source_dir, ACTIVITY_SCHEMA, name_glob), f"{base}/_checkpoint", apply)
    return latest_version(spark, f"{base}/log", SILENCE_COLUMNS)


# ------------------------------------------------------------ delivery times

ROW_KEY = ("square_id", "time_interval", "country_code")
MATCHED_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ACTIVITY_SCHEMA.fields) + (
    ", received boolean, first bigint, last bigint, deliveries bigint")


def match_deliveries(seen: DataFrame, version: Column) -> DataFrame:
    """Distinct activity rows with the first, last and number of their deliveries.

    ``seen`` holds activity rows (``received``), new deliveries, which have no
    number yet, and what earlier calls returned. Deliveries whose activity row
    is still to come are returned as one row that is not ``received``.
    ``version`` is where the row's day is written.

    Rows are shuffled and sorted once, in order of time, so that a task holds
    few days and writes few files.
    """
    day = local_date(F.col("time_interval"))
    placed = seen.where(day.isNotNull()).repartitionByRange("time_interval", "square_id").withColumns({"day": day, "version": version})
    place = ("day", "version", *ROW_KEY)
    key = Window.partitionBy(*place)
    same = Window.partitionBy(*place, "received", *ACTIVITY_CHANNELS).orderBy("time_interval")
    new = ~F.col("received") & F.col("deliveries").isNull()
    known = F.coalesce(F.max("deliveries").over(key), F.lit(0))
    return placed.withColumn("copy", F.row_number().over(same)).select(
        *ACTIVITY_SCHEMA.names, "received", F.min("first").over(key).alias("first"), F.max("last").over(key).alias("last"),
        (known + F.count_if(new).over(key)).alias("deliveries"), "day", "version", "copy",
        F.max("received").over(key).alias("any_received"),
    ).where((F.col("copy") == 1) & (F.col("received") == F.col("any_received"))).drop("copy", "any_received")


def read_matched(spark: SparkSession, root: str, versions: dict) -> DataFrame:
    """The matches of the days in ``versions``, each in the version given there."""
    if not versions:
        return spark.createDataFrame([], MATCHED_COLUMNS)
    return spark.read.schema(MATCHED_COLUMNS).parquet(*(f"{root}/day={day}/version={v}" for day, v in versions.items()))


def stream_delivery_times(spark: SparkSession, activity_dir: str, arrivals_dir: str, out_dir: str) -> DataFrame:
    """Match the activity stream with the collector's delivery log while both arrive.

    Both feeds are read as one stream. A batch matches its rows and deliveries
    with what is stored of the days it touches, deliveries without a row
    included. Either side may come first, however late the other is, and no
    match waits in memory.

    Every day has two versions. A batch writes the one that is not current, and
    then a list of the current versions under its batch id. So a batch that is
    run again after a stop starts from the same matches and counts nothing twice.
    """
    base = out_dir.rstrip("/")
    root = f"{base}/matched"
    rows = file_stream(spark, activity_dir, ACTIVITY_SCHEMA).withColumn("arrived_at", F.lit(None).cast("bigint"))
    log = file_stream(spark, arrivals_dir, ARRIVALS_SCHEMA).select(*ROW_KEY, "arrived_at")

    def current(session: SparkSession, before: float = math.inf) -> dict:
        return {r.day: r.version for r in latest_version(session, f"{base}/current", "day date, version int", before).collect()}

    def apply(df: DataFrame, bid: int) -> None:
        day = local_date(F.col("time_interval"))
        days = [r.day for r in df.select(day.alias("day")).distinct().collect() if r.day]  # as many as a delivery spans
        if not days:
            return
        versions = current(df.sparkSession, before=bid)
        arrived = F.col("arrived_at")
        fresh = df.select(*ACTIVITY_SCHEMA.names, arrived.isNull().alias("received"), arrived.alias("first"),
                          arrived.alias("last"), F.lit(None).cast("bigint").alias("deliveries"))
        known = read_matched(df.sparkSession, root, {d: versions[d] for d in days if d in versions})
        second = day.isin([d for d in days if versions.get(d) == 0])
        match_deliveries(fresh.unionByName(known), second.cast("int")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("day", "version").parquet(root)
        versions |= {d: int(versions.get(d) == 0) for d in days}
        df.sparkSession.createDataFrame(list(versions.items()), "day date, version int").coalesce(1).write.mode(
            "overwrite").parquet(f"{base}/current/batch={bid}")

    run_until_done(rows.unionByName(log, allowMissingColumns=True), f"{base}/_checkpoint", apply)
    return read_matched(spark, root, current(spark)).where("received").select(
        *ACTIVITY_SCHEMA.names, F.timestamp_millis("first").alias("first_arrived_at"),
        F.timestamp_millis("last").alias("last_arrived_at"), "deliveries")


# ------------------------------------------------------------ drifting sensors


def drift_alarms(times: Iterable[int], values: Iterable[float], least: int = 20, slack: float = 0.5,
                 limit: float = 5.0) -> Iterator[tuple[int, str, float]]:
    """(time, direction, score) of every alarm in a series, by cumulative sums of standardised values.

    Each value is measured against the mean and deviation of those before it,
    once there are ``least``. What exceeds ``slack`` adds up, upwards and
    downwards; a sum above ``limit`` is an alarm, and the series starts afresh.
    """
    n, mean, squares, up, down = 0, 0.0, 0.0, 0.0, 0.0
    for time, x in zip(times, values):
        deviation = math.sqrt(squares / (n - 1)) if n >= max(least, 2) else 0.0
        if deviation > 1e-9:
            z = (x - mean) / deviation
            up, down = max(0.0, up + z - slack), max(0.0, down - z - slack)
            if max(up, down) > limit:
                yield time, "up" if up > limit else "down", max(up, down)
                n, mean, squares, up, down = 0, 0.0, 0.0, 0.0, 0.0
                continue
        n += 1
        step = x - mean
        mean += step / n
        squares += step * (x - mean)


def _watch_sensor(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new readings to a sensor's series and return all its alarms if there were any."""
    kept = [np.frombuffer(column) for column in state.get] if state.exists else [np.zeros(0)] * 3
    known = pd.DataFrame({"row": kept[0].view("<i8"), "at": kept[1].view("<i8"), "value": kept[2]})
    series = pd.concat([known, *parts], ignore_index=True)[["row", "at", "value"]].drop_duplicates("row")
    if len(series) == len(known):
        return
    state.update(tuple(series[c].to_numpy().tobytes() for c in ("row", "at", "value")))
    means = series.groupby("at")["value"].mean()
    found = pd.DataFrame(drift_alarms(means.index.tolist(), means.tolist()), columns=["at", "direction", "score"])
    yield pd.DataFrame({"sensor_id": [key[0]], "at": [found["at"].tolist()], "direction": [found["direction"].tolist()],
                        "score": [found["score"].tolist()]})


def stream_sensor_drift(spark: SparkSession, source_dir: str, legend: DataFrame, out_dir: str,
                        name_glob: str | None = None) -> DataFrame:
    """Raise an alarm for every sensor whose level drifts, and correct alarms when late readings arrive.

    The stream's state keeps each sensor's distinct readings, 24 bytes for each. A
    batch goes over the series of the sensors it has new readings for and stores
    their alarms anew; the alarms of a sensor are those of its latest batch.
    """
    base = out_dir.rstrip("/")
    rows = with_parsed_reading(file_stream(spark, source_dir, READINGS_SCHEMA, name_glob), legend).where(
        F.col("reason").isNull() & F.col("sensor_id").isNotNull())
    series = rows.select("sensor_id", F.xxhash64("time_instant", "measurement").alias("row"),
                         epoch_ms(F.col("reading_time")).alias("at"), "value")
    alarms = series.groupBy("sensor_id").applyInPandasWithState(
        _watch_sensor, "sensor_id bigint, at array<bigint>, direction array<string>, score array<double>",
        "row binary, at binary, value binary", "update", GroupStateTimeout.NoTimeout)

    def apply(df: DataFrame, bid: int) -> None:
        df.write.mode("overwrite").parquet(f"{base}/alarms/batch={bid}")

    writer = alarms.writeStream.outputMode("update").option("checkpointLocation", f"{base}/_checkpoint")
    writer.trigger(availableNow=True).foreachBatch(apply).start().awaitTermination()
    if not path_exists(spark, f"{base}/alarms"):
        return spark.createDataFrame([], "sensor_id bigint, reading_time timestamp_ntz, direction string, score double")
    latest = spark.read.schema("sensor_id bigint, at array<bigint>, direction array<string>, score array<double>, batch bigint").parquet(
        f"{base}/alarms").groupBy("sensor_id").agg(F.max_by(F.arrays_zip("at", "direction", "score"), "batch").alias("alarms"))
    return latest.select("sensor_id", F.inline("alarms")).select(
        "sensor_id", wall_clock(F.col("at")).alias("reading_time"), "direction", "score")
