"""How complete the feeds are: days that still fill up with late rows, and hourly series with gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.times import epoch_ms, local_date, wall_clock
from zonelytics.operators.activity import row_activity
from zonelytics.operators.timejoins import HOUR_MS
from zonelytics.plans.crowds import hourly_readings
from zonelytics.plans.ingest import valid_activity

ROW_KEY = ("square_id", "time_interval", "country_code")


def day_completeness(activity: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Rows and activity per day and date of first delivery, and the share of the day's activity delivered by then.

    Rows that the delivery log doesn't know have a null date and no share. Both
    sides are reduced to one row per cell, slot and country before they meet.
    """
    rows = valid_activity(activity).groupBy(*ROW_KEY).agg(F.count("*").alias("rows"), F.sum(row_activity()).alias("activity"))
    first = arrivals.groupBy(*(F.col(c).alias(f"_{c}") for c in ROW_KEY)).agg(F.min("arrived_at").alias("arrived_at"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROW_KEY]
    daily = rows.join(first, same, "left").groupBy(
        local_date(F.col("time_interval")).alias("day"), local_date(F.col("arrived_at")).alias("delivered")
    ).agg(F.sum("rows").alias("rows"), F.sum("activity").alias("activity"))
    day = Window.partitionBy("day")
    known = F.sum(F.when(F.col("delivered").isNotNull(), F.col("activity"))).over(
        day.orderBy("delivered").rowsBetween(Window.unboundedPreceding, 0))
    share = F.when(F.col("delivered").isNotNull(), F.try_divide(known, F.sum("activity").over(day)))
    return daily.select("day", "delivered", "rows", "activity", share.alias("share_so_far"))


def hourly_series(readings: DataFrame, legend: DataFrame, max_gap: int = 24) -> DataFrame:
    """Each hourly sensor's mean value per clock hour, with gaps of up to ``max_gap`` hours filled on a straight line."""
    hours = hourly_readings(readings, legend).groupBy(
        "sensor_id", F.floor(epoch_ms(F.col("reading_time")) / HOUR_MS).alias("at")).agg(F.avg("value").alias("value"))
    order = Window.partitionBy("sensor_id").orderBy("at")
    gaps = hours.withColumn("gap", F.lead("at").over(order) - F.col("at")).withColumn("next", F.lead("value").over(order))
    steps = F.when(F.col("gap").between(2, max_gap + 1), F.sequence(F.lit(0).cast("long"), F.col("gap") - 1)).otherwise(
        F.array(F.lit(0).cast("long")))
    between = F.col("value") + (F.col("next") - F.col("value")) * F.col("step") / F.col("gap")
    # Rounding must not carry a value past its neighbours.
    inside = F.greatest(F.least("value", "next"), F.least(F.greatest("value", "next"), between))
    return gaps.withColumn("step", F.explode(steps)).select(
        "sensor_id", wall_clock((F.col("at") + F.col("step")) * HOUR_MS).alias("hour"),
        F.when(F.col("step") == 0, F.col("value")).otherwise(inside).alias("value"), (F.col("step") > 0).alias("filled"))
