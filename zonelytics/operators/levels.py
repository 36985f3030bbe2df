"""Lasting shifts in a cell's level of activity, and its load over any period.

Shifts are found by splitting a cell's days into the periods that fit them
best; loads are answered from one small stored summary per cell and day.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.times import local_date
from zonelytics.operators.activity import row_activity

#: Size of a load summary: ranks are off by about 0.1 % of the slots, and exact for a few months of one cell.
SUMMARY_SIZE = 4096
SUMMARY_COLUMNS = "square_id int, slots bigint, loads binary, day date"


def best_split(x: np.ndarray) -> list[int]:
    """Where each period of ``x`` begins, for the smallest sum of squares within periods plus a price for each.

    The price is 3 v ln(n), v being half the mean squared step between
    neighbours; without steps there is one period. ``best[t]`` is the least cost of
    the first t values. A start that already costs more than ``best[t]`` before
    paying for its period can't begin the last period of any longer series, so it
    is dropped, which keeps the search short where levels do shift.
    """
    n = len(x)
    v = np.square(np.diff(x)).mean() / 2 if n > 1 else 0.0
    if v < 1e-12:
        return [0]
    price = 3 * v * math.log(n)
    total, squares = np.concatenate(([0], np.cumsum(x))), np.concatenate(([0], np.cumsum(x * x)))
    best, begins = np.zeros(n + 1), np.zeros(n + 1, int)
    starts = np.array([0])
    for t in range(1, n + 1):
        within = squares[t] - squares[starts] - (total[t] - total[starts]) ** 2 / (t - starts)
        cost = best[starts] + within
        found = int(cost.argmin())
        best[t], begins[t] = cost[found] + price, starts[found]
        starts = np.append(starts[cost <= best[t]], t)
    found, t = [], n
    while t > 0:
        t = int(begins[t])
        found.append(t)
    return found[::-1]


@F.udtf(returnType="square_id int, first_day date, last_day date, days bigint, mean_activity double, shift double")
class LevelPeriods:
    """Periods of one cell, whose rows (square_id, day, activity, x) come in the order of days."""

    def __init__(self):
        self.days = []

    def eval(self, row):
        self.days.append((row["square_id"], row["day"], row["activity"], row["x"]))

    def terminate(self):
        if not self.days:
            return
        cell, day, activity, x = zip(*self.days)
        activity, x = np.array(activity), np.array(x)
        before = None
        starts = best_split(x)
        for a, b in zip(starts, [*starts[1:], len(x)]):
            level = float(x[a:b].mean())
            yield cell[0], day[a], day[b - 1], b - a, float(activity[a:b].mean()), None if before is None else level - before
            before = level


def level_shifts(activity: DataFrame) -> DataFrame:
    """Periods of lasting activity per cell, with the step from the period before on a logarithmic scale.

    A day counts against the cell's usual day of the same weekday. Days are the
    only rows that leave the scan, so a cell's series stays short.
    """
    daily = activity.groupBy("square_id", local_date(F.col("time_interval")).alias("day")).agg(
        F.sum(row_activity()).alias("activity"))
    level = F.log1p("activity")
    usual = F.avg(level).over(Window.partitionBy("square_id", F.dayofweek("day")))
    days = daily.select("square_id", "day", "activity", (level - usual).alias("x"))
    return LevelPeriods(days.asTable().partitionBy("square_id").orderBy("day"))


def load_summaries(activity: DataFrame) -> DataFrame:
    """One row per cell and day: its slots and a mergeable sketch of their loads."""
    slots = activity.groupBy("square_id", "time_interval").agg(F.sum(row_activity()).alias("load"))
    return slots.groupBy("square_id", local_date(F.col("time_interval")).alias("day")).agg(
        F.count("*").alias("slots"), F.kll_sketch_agg_double("load", SUMMARY_SIZE).alias("loads"))


def store_load_summaries(activity: DataFrame, path: str) -> DataFrame:
    """Write the summaries of the days in ``activity``, replacing those days only, and return all that are stored."""
    load_summaries(activity).hint("rebalance", "day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return activity.sparkSession.read.schema(SUMMARY_COLUMNS).parquet(path)


def calendar_months(summaries: DataFrame) -> DataFrame:
    """(period_start, period_end) of every month with a summary."""
    return summaries.select(F.trunc("day", "month").alias("period_start"), F.last_day("day").alias("period_end")).distinct()


def load_percentiles(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Slots, median and 95th percentile of each cell's slot loads per period, from stored summaries alone.

    Periods name their first and last day and may overlap. Without any, every
    calendar month with rows is one.
    """
    spans = calendar_months(summaries) if periods is None else summaries.sparkSession.createDataFrame(
        periods, "period_start date, period_end date").distinct()
    days = spans.where(F.col("period_start") <= F.col("period_end")).withColumn(
        "day", F.explode(F.sequence("period_start", "period_end")))
    merged = summaries.join(days, "day").groupBy("period_start", "period_end", "square_id").agg(
        F.sum("slots").alias("slots"), F.kll_merge_agg_double("loads", SUMMARY_SIZE).alias("loads"))
    at = lambda rank: F.kll_sketch_get_quantile_double("loads", F.lit(rank))
    return merged.select("period_start", "period_end", "square_id", "slots", at(0.5).alias("p50"), at(0.95).alias("p95"))
