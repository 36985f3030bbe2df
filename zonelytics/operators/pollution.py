"""Sensor operators: parsed readings, December totals and reading statistics.

Readings arrive as text. A reading counts toward the December totals only when
its time is exactly 'yyyy/MM/dd HH:mm' and its value a whole number; other
statistics accept each sensor's own time layout and decimal values. Every
operator aggregates readings per sensor before any join, so joins only ever
see one row per sensor (or per sensor and period).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.labels import substance_key, unit_key
from zonelytics.functions.parsing import (
    DAILY_PATTERN,
    HOURLY_FORMAT,
    WHOLE_NUMBER_PATTERN,
    parse_any_time,
    parse_decimal_number,
    parse_hourly_time,
    parse_time_by_format,
    parse_whole_number,
    strip_space,
)

LEGEND_COLUMNS = (
    "sensor_id",
    "sensor_street_name",
    "sensor_lat",
    "sensor_long",
    "sensor_type",
    "uom",
    "time_instant_format",
)


def legend_rows(legend: DataFrame) -> DataFrame:
    """The legend with identical repeated rows once (one row per sensor)."""
    return legend.select(*LEGEND_COLUMNS).distinct()


def with_strict_parse(readings: DataFrame) -> DataFrame:
    """Adds ``t`` (strict hourly time) and ``v`` (whole-number value)."""
    return readings.withColumns(
        {"t": parse_hourly_time(F.col("time_instant")), "v": parse_whole_number(F.col("measurement"))}
    )


def month_totals_per_sensor(readings: DataFrame, month: int = 12) -> DataFrame:
    """Per sensor with a counted time in ``month`` of any year: the sum of counted values."""
    parsed = with_strict_parse(readings).where(F.month("t") == month)
    return parsed.groupBy("sensor_id").agg(F.sum("v").cast("bigint").alias("sum_measurement"))


def sensor_pollution_stats(legend: DataFrame, readings: DataFrame, month: int = 12) -> DataFrame:
    """December total per sensor with the legend's street, position and substance.

    Readings are reduced to one row per sensor before the join; the legend
    side is tiny, so adaptive execution broadcasts it after measuring it.
    """
    totals = month_totals_per_sensor(readings, month)
    dims = legend_rows(legend).select(
        "sensor_id", "sensor_street_name", "sensor_lat", "sensor_long", "sensor_type"
    )
    return totals.join(dims, "sensor_id").select(
        "sensor_id", "sum_measurement", "sensor_street_name", "sensor_lat", "sensor_long", "sensor_type"
    )


def sensor_month_totals(readings: DataFrame) -> DataFrame:
    """Per sensor, year and month: total of whole-number values and row counts."""
    parsed = with_strict_parse(readings).where(F.col("t").isNotNull())
    return parsed.groupBy(
        "sensor_id", F.year("t").alias("year"), F.month("t").alias("month")
    ).agg(
        F.sum("v").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("readings"),
        F.count("v").alias("valued"),
    )


def parsed_by_format(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Distinct readings parsed by each sensor's own layout; negative values are missing.

    Returns ``sensor_id``, ``reading_time`` (wall time) and ``value`` for rows
    whose time and value both parse.
    """
    formats = legend_rows(legend).select("sensor_id", "time_instant_format")
    rows = readings.select("sensor_id", "time_instant", "measurement").distinct()
    parsed = rows.join(formats, "sensor_id", "left").select(
        "sensor_id",
        parse_time_by_format(F.col("time_instant"), F.col("time_instant_format")).alias("reading_time"),
        parse_decimal_number(F.col("measurement")).alias("value"),
    )
    return parsed.where(
        F.col("reading_time").isNotNull() & F.col("value").isNotNull() & (F.col("value") >= 0)
    )


def sensor_daily_stats(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Daily count, mean, minimum and maximum of parsed readings per sensor."""
    parsed = parsed_by_format(readings, legend)
    return parsed.groupBy("sensor_id", F.to_date("reading_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def sensor_hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean reading per sensor and hour of day, over distinct hourly readings."""
    rows = readings.select("sensor_id", "time_instant", "measurement").distinct()
    parsed = rows.select(
        "sensor_id",
        parse_hourly_time(F.col("time_instant")).alias("t"),
        parse_decimal_number(F.col("measurement")).alias("value"),
    ).where(F.col("t").isNotNull() & (F.col("value") >= 0))
    return parsed.groupBy("sensor_id", F.hour("t").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean")
    )


def sensor_reading_gaps(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Present and missing hourly readings per hourly sensor and day."""
    hourly = legend_rows(legend).where(F.col("time_instant_format") == HOURLY_FORMAT).select("sensor_id")
    parsed = (
        readings.select("sensor_id", parse_hourly_time(F.col("time_instant")).alias("t"))
        .where(F.col("t").isNotNull())
        .join(hourly, "sensor_id", "left_semi")
    )
    per_hour = parsed.select("sensor_id", F.to_date("t").alias("day"), F.hour("t").alias("hour")).distinct()
    return per_hour.groupBy("sensor_id", "day").agg(F.count(F.lit(1)).cast("int").alias("present")).withColumn(
        "missing", (F.lit(24) - F.col("present")).cast("int")
    )


def weighted_median(counts: DataFrame, keys, value: str, weight: str) -> DataFrame:
    """Exact median of ``value`` per ``keys`` from (keys, value, weight) rows.

    Works on value counts, so a group is sorted by its distinct values only;
    the median is the mean of the two middle values when the count is even.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_hi", F.sum(weight).over(w)).withColumn("_lo", F.col("_hi") - F.col(weight) + 1)
    n = F.sum(weight).over(Window.partitionBy(*keys))
    cum = cum.withColumn("_n", n)
    lo_pos = F.floor((F.col("_n") + 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2) + 1
    at = lambda pos: F.when((F.col("_lo") <= pos) & (pos <= F.col("_hi")), F.col(value))
    return cum.groupBy(*keys).agg(((F.max(at(lo_pos)) + F.max(at(hi_pos))) / 2).alias("median"))


def reading_outliers(readings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Readings farther than ``threshold`` median absolute deviations from their sensor's median."""
    rows = readings.select("sensor_id", "time_instant", "measurement").distinct()
    parsed = with_strict_parse(rows).where(F.col("t").isNotNull() & F.col("v").isNotNull()).select(
        "sensor_id", F.col("t").alias("reading_time"), F.col("v").alias("value")
    )
    counts = parsed.groupBy("sensor_id", "value").agg(F.count(F.lit(1)).alias("w"))
    med = weighted_median(counts, ["sensor_id"], "value", "w").withColumnRenamed("median", "med")
    dev = counts.join(med, "sensor_id").select(
        "sensor_id", F.abs(F.col("value") - F.col("med")).alias("d"), "w"
    ).groupBy("sensor_id", "d").agg(F.sum("w").alias("w"))
    mad = weighted_median(dev, ["sensor_id"], "d", "w").withColumnRenamed("median", "mad")
    stats = med.join(mad, "sensor_id")
    return (
        parsed.join(stats, "sensor_id")
        .where((F.col("mad") > 0) & (F.abs(F.col("value") - F.col("med")) > F.lit(threshold) * F.col("mad")))
        .select("sensor_id", "reading_time", F.col("value").cast("bigint"), "med", "mad")
    )


def orphan_readings(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Readings of sensors missing from the legend, per sensor with their time range."""
    orphans = readings.join(legend.select("sensor_id"), "sensor_id", "left_anti")
    t = parse_any_time(F.col("time_instant"))
    return orphans.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min(t).alias("first_time"), F.max(t).alias("last_time")
    )


def silent_sensors(legend: DataFrame, readings: DataFrame, month: int = 12) -> DataFrame:
    """Legend sensors without a December total, with the reason."""
    parsed = with_strict_parse(readings)
    in_month = F.month("t") == month
    per = parsed.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(in_month).alias("month_times"),
        F.count_if(in_month & F.col("v").isNotNull()).alias("month_values"),
    )
    sensors = legend.select("sensor_id").distinct()
    joined = sensors.join(per, "sensor_id", "left")
    reason = (
        F.when(F.col("readings").isNull(), F.lit("no_readings"))
        .when(F.col("month_times") == 0, F.lit("no_december_time"))
        .when(F.col("month_values") == 0, F.lit("no_december_value"))
    )
    return joined.select(
        "sensor_id", reason.alias("reason"), F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings")
    ).where(F.col("reason").isNotNull())


def parse_failure_reasons(readings: DataFrame) -> DataFrame:
    """Per row: why its time and why its value fail the strict parser (NULL when they pass)."""
    ti, me = F.col("time_instant"), F.col("measurement")
    time_reason = (
        F.when(ti.isNull(), F.lit("time_null"))
        .when(parse_hourly_time(ti).isNotNull(), F.lit(None))
        .when(ti.rlike(DAILY_PATTERN), F.lit("time_date_only"))
        .otherwise(F.lit("time_other"))
    )
    trimmed = strip_space(me)
    value_reason = (
        F.when(me.isNull(), F.lit("value_null"))
        .when(parse_whole_number(me).isNotNull() | me.rlike(WHOLE_NUMBER_PATTERN), F.lit(None))
        .when(trimmed == "", F.lit("value_empty"))
        .when(me.rlike(r"^-?[0-9]+\.[0-9]+\z"), F.lit("value_decimal"))
        .when(trimmed.rlike(WHOLE_NUMBER_PATTERN), F.lit("value_padded"))
        .otherwise(F.lit("value_other"))
    )
    return readings.select("sensor_id", time_reason.alias("time_reason"), value_reason.alias("value_reason"))


def readings_parse_failures(readings: DataFrame) -> DataFrame:
    """Rows failing the strict parser, counted per sensor and reason."""
    reasons = parse_failure_reasons(readings)
    exploded = reasons.select(
        "sensor_id", F.explode(F.array_compact(F.array("time_reason", "value_reason"))).alias("reason")
    )
    return exploded.groupBy("sensor_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


def normalized_legend(legend: DataFrame) -> DataFrame:
    """Distinct legend rows with ``substance`` and ``unit`` keys beside the raw labels."""
    return legend_rows(legend).withColumns(
        {"substance": substance_key(F.col("sensor_type")), "unit": unit_key(F.col("uom"))}
    )


def substance_daily_city_mean(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """City-wide mean of sensors' daily means per normalised substance, unit and day."""
    daily = sensor_daily_stats(readings, legend)
    labels = normalized_legend(legend).select("sensor_id", "substance", "unit")
    return daily.join(labels, "sensor_id").groupBy("substance", "unit", "day").agg(
        F.count(F.lit(1)).alias("sensors"), F.avg("mean").alias("mean_of_means")
    )


def approx_reading_percentiles(readings: DataFrame, legend: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of parsed readings per substance."""
    parsed = parsed_by_format(readings, legend)
    labels = normalized_legend(legend).select("sensor_id", "substance")
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (
        parsed.join(labels, "sensor_id")
        .groupBy("substance")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("substance", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def sensor_type_variants(legend: DataFrame) -> DataFrame:
    """Substance keys shared by two or more differently spelled raw labels."""
    rows = legend_rows(legend).where(F.col("sensor_type").isNotNull())
    keyed = rows.withColumn("label_key", substance_key(F.col("sensor_type")))
    return (
        keyed.groupBy("label_key")
        .agg(
            F.array_sort(F.collect_set("sensor_type")).alias("variants"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
        .where(F.size("variants") >= 2)
    )


def station_registry(legend: DataFrame) -> DataFrame:
    """One row per normalised station name and position, with its sensors and substances."""
    from zonelytics.functions.labels import station_key

    rows = legend_rows(legend).withColumns(
        {"station_name": station_key(F.col("sensor_street_name")), "substance": substance_key(F.col("sensor_type"))}
    ).where(F.col("station_name").isNotNull())
    return rows.groupBy("station_name", "sensor_lat", "sensor_long").agg(
        F.array_sort(F.collect_set("sensor_id")).alias("sensors"),
        F.array_sort(F.collect_set("substance")).alias("substances"),
    )


# Substance keys that get their own column in the station pivot, in column order.
MAIN_SUBSTANCES = ("nitrogendioxide", "totalnitrogen", "ozone", "carbonmonoxide", "benzene", "pm10")


def station_substance_pivot(stats: DataFrame) -> DataFrame:
    """December totals per station (distinct position) with one column per main substance.

    A single conditional aggregate per station: each column sums the totals of
    the station's sensors with that substance key, NULL when there are none.
    """
    keyed = stats.where(F.col("sensor_lat").isNotNull() & F.col("sensor_long").isNotNull()).withColumn(
        "key", substance_key(F.col("sensor_type"))
    )
    is_main = F.coalesce(F.col("key").isin(*MAIN_SUBSTANCES), F.lit(False))
    return keyed.groupBy("sensor_lat", "sensor_long").agg(
        F.count(F.lit(1)).alias("sensors"),
        *[F.sum(F.when(F.col("key") == k, F.col("sum_measurement"))).cast("bigint").alias(k) for k in MAIN_SUBSTANCES],
        F.sum(F.when(~is_main, F.col("sum_measurement"))).cast("bigint").alias("other"),
    )
