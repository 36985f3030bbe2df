"""Data-quality checks of the activity feed: duplicates, conflicts, bad values, unknown cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.geometry import has_quad
from zonelytics.functions.times import local_date
from zonelytics.operators.activity import SHORT_NAMES
from zonelytics.schemas import ACTIVITY_CHANNELS, ACTIVITY_SCHEMA

ROW_COLUMNS = tuple(f.name for f in ACTIVITY_SCHEMA.fields)
KEY_COLUMNS = ("square_id", "time_interval", "country_code")
# Cell ids the city grid defines.
MIN_CELL, MAX_CELL = 1, 10000


def exact_duplicates(activity: DataFrame) -> DataFrame:
    """Rows occurring two or more times (NULL equals NULL, NaN equals NaN), with their copies."""
    return (
        activity.groupBy(*ROW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def key_conflicts(activity: DataFrame) -> DataFrame:
    """Keys (cell, slot, country) delivered with two or more different rows."""
    versions = activity.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def quality_profile(activity: DataFrame) -> DataFrame:
    """Per UTC day and channel: rows, NULLs, negatives, NaNs, largest value and unknown cells.

    One aggregate per day computes every channel's counters side by side; the
    small per-day result is then unpivoted to one row per channel.
    """
    unknown = ~F.col("square_id").between(MIN_CELL, MAX_CELL)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(unknown).alias("unknown_cells")]
    for c, s in zip(ACTIVITY_CHANNELS, SHORT_NAMES):
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{s}__nulls"),
            F.count_if(v < 0).alias(f"{s}__negatives"),
            F.count_if(F.isnan(v)).alias(f"{s}__nans"),
            F.max(F.when(~F.isnan(v), v.cast("double"))).alias(f"{s}__max"),
        ]
    per_day = activity.groupBy(local_date(F.col("time_interval"), "UTC").alias("day")).agg(*aggs)
    channels = F.array(
        *[
            F.struct(
                F.lit(s).alias("channel"),
                F.col(f"{s}__nulls").alias("nulls"),
                F.col(f"{s}__negatives").alias("negatives"),
                F.col(f"{s}__nans").alias("nans"),
                F.col(f"{s}__max").alias("max_value"),
            )
            for s in SHORT_NAMES
        ]
    )
    return per_day.select("day", "rows", "unknown_cells", F.inline(channels)).select(
        "day", "channel", "rows", "nulls", "negatives", "nans", "max_value", "unknown_cells"
    )


def unknown_cells(activity: DataFrame, grid: DataFrame) -> DataFrame:
    """Activity cell ids missing from the grid, or whose feature has unusable geometry."""
    known = [F.col(c).cast("double") for c in ACTIVITY_CHANNELS]
    any_known = reduce(lambda a, b: a | b, [c.isNotNull() for c in known])
    row_sum = F.when(any_known, reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in known]))
    per_cell = activity.groupBy("square_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_sum).alias("activity")
    )
    cells = grid.select(F.col("cell_id"), has_quad(F.col("coordinates")).alias("usable"))
    joined = per_cell.join(cells, per_cell["square_id"].cast("bigint") == cells["cell_id"], "left")
    reason = (
        F.when(F.col("cell_id").isNull(), F.lit("not_in_grid"))
        .when(~F.col("usable"), F.lit("no_geometry"))
    )
    return joined.select("square_id", reason.alias("reason"), "rows", "activity").where(
        F.col("reason").isNotNull()
    )
