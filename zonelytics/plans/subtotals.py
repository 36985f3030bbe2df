"""Activity by district, day type and origin of the SIMs, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.times import is_weekend, local_date
from zonelytics.operators.activity import row_activity

LABELS = ("district", "day_type", "origin")


def activity_subtotals(activity: DataFrame, districts: DataFrame, home: int = 39) -> DataFrame:
    """Activity, distinct cells and distinct days for every combination of labels, 'all' standing for any value.

    ``districts`` has one row per work cell (square_id, district_id); other
    cells are in district 'none'. Rows are first reduced to one per cell, day
    and origin, so the eight grouping sets are built over those and not over the feed.
    """
    origin = F.when(F.col("country_code") == home, "home").when(
        F.coalesce(F.col("country_code"), F.lit(0)) == 0, "unknown").otherwise("foreign")
    daily = activity.groupBy("square_id", local_date(F.col("time_interval")).alias("day"), origin.alias("origin")).agg(
        F.sum(row_activity()).alias("activity"))
    labelled = daily.join(districts.select("square_id", "district_id"), "square_id", "left").select(
        "square_id", "day", "activity", "origin",
        F.coalesce(F.col("district_id").cast("string"), F.lit("none")).alias("district"),
        F.when(is_weekend(F.col("day")), "weekend").otherwise("weekday").alias("day_type"))
    # No label is ever null, so a null after the cube stands for a subtotal.
    return labelled.cube(*LABELS).agg(
        F.sum("activity").alias("activity"), F.countDistinct("square_id").alias("cells"), F.countDistinct("day").alias("days"),
    ).select(*(F.coalesce(label, F.lit("all")).alias(label) for label in LABELS), "activity", "cells", "days").where("cells > 0")
