"""Activity operators: 8-hour window sums, zone totals and the work-zone rule.

Activity is summed per cell and 8-hour tumbling window of wall-clock time
(windows start 01:00, 09:00 and 17:00). The 09:00-17:00 window is the working
one on every day. A cell is a work zone when its working-window activity lies
between the city-wide mean and maximum of per-cell totals.

All grouping goes through hash aggregates with map-side partial aggregation,
so a hot cell or country costs no more than a cold one after the first stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.times import wall_clock
from zonelytics.schemas import ACTIVITY_CHANNELS

WINDOW_LENGTH = "8 hours"
# Windows start at 01:00, 09:00 and 17:00 wall-clock time.
WINDOW_OFFSET = "1 hour"
WORK_START_HOUR = 9

SUM_COLUMNS = tuple(f"sum_{c}" for c in ACTIVITY_CHANNELS)
SHORT_NAMES = ("sms_in", "sms_out", "call_in", "call_out", "inet_traffic")


def row_activity(df: DataFrame | None = None) -> Column:
    """A row's activity: the sum of its non-null channel values, 0 if all are null."""
    return reduce(
        lambda a, b: a + b,
        [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ACTIVITY_CHANNELS],
    )


def add_nullable(cols) -> Column:
    """Plain addition: one NULL term makes the result NULL."""
    return reduce(lambda a, b: a + b, cols)


def window_sums(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per cell and 8-hour window: channel sums, their total and the working flag.

    A channel sum is NULL when the channel has no value in the window, and the
    total is NULL when any channel sum is NULL (sum first, then add).
    """
    w = F.window(wall_clock(F.col("time_interval"), tz), WINDOW_LENGTH, startTime=WINDOW_OFFSET)
    sums = activity.groupBy(F.col("square_id"), w.alias("w")).agg(
        *[F.sum(F.col(c).cast("double")).alias(s) for c, s in zip(ACTIVITY_CHANNELS, SUM_COLUMNS)]
    )
    return sums.select(
        "square_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *SUM_COLUMNS,
        add_nullable([F.col(s) for s in SUM_COLUMNS]).alias("total_activity"),
        (F.hour("w.start") == WORK_START_HOUR).alias("is_working_time"),
    )


def zone_totals(windows: DataFrame, keys=("square_id",)) -> DataFrame:
    """Working-window and all-window activity per cell (and any extra keys).

    Non-working windows add 0 to the working total, so it is 0 for a cell with
    no working window and NULL only when no term is known.
    """
    work = F.when(F.col("is_working_time"), F.col("total_activity")).otherwise(F.lit(0.0))
    return windows.groupBy(*keys).agg(
        F.sum(work).alias("total_worktime_activity"),
        F.sum("total_activity").alias("total_activity"),
    )


def activity_by_working_time(windows: DataFrame) -> DataFrame:
    """Per cell and working flag: the summed window totals (NULL totals skipped)."""
    return windows.groupBy("square_id", "is_working_time").agg(
        F.sum("total_activity").alias("total_activity")
    )


def sorted_windows(windows: DataFrame) -> DataFrame:
    """Window sums ordered by cell and window start, for presentation and export."""
    return windows.orderBy("square_id", "window_start")


def global_thresholds(totals: DataFrame) -> DataFrame:
    """One row: maximum, minimum and mean of per-cell total activity, NULLs skipped."""
    return totals.agg(
        F.max("total_activity").alias("max_activity"),
        F.min("total_activity").alias("min_activity"),
        F.avg("total_activity").alias("avg_activity"),
    )


def work_zone_flag(work: Column, mean: Column, maximum: Column) -> Column:
    """mean <= work <= max, inclusive; any NULL gives false."""
    return F.coalesce(work.between(mean, maximum), F.lit(False))


def classify(totals: DataFrame) -> DataFrame:
    """Label each cell with the city-wide rule.

    The mean and maximum are scalar subqueries: Spark computes them once and
    ships two numbers to every task, with no cross join and no single-partition
    window over all cells.
    """
    mean = totals.select(F.avg("total_activity")).scalar()
    maximum = totals.select(F.max("total_activity")).scalar()
    return totals.select(
        "square_id",
        work_zone_flag(F.col("total_worktime_activity"), mean, maximum).alias("is_work_square"),
    )


def classify_zones(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """Work or residential label of every cell seen in the activity feed."""
    return classify(zone_totals(window_sums(activity, tz)))


def classify_zones_by_month(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """The work-zone rule applied to each calendar month of window starts on its own.

    Monthly thresholds are a small per-month aggregate joined back on the month;
    ``changed`` compares a cell with its latest earlier month.
    """
    windows = window_sums(activity, tz).withColumns(
        {"year": F.year("window_start"), "month": F.month("window_start")}
    )
    totals = zone_totals(windows, keys=("year", "month", "square_id"))
    thresholds = totals.groupBy("year", "month").agg(
        F.avg("total_activity").alias("mean_activity"),
        F.max("total_activity").alias("max_activity"),
    )
    labelled = totals.join(thresholds, ["year", "month"]).select(
        "year",
        "month",
        "square_id",
        work_zone_flag(
            F.col("total_worktime_activity"), F.col("mean_activity"), F.col("max_activity")
        ).alias("is_work_square"),
    )
    prev = F.lag("is_work_square").over(Window.partitionBy("square_id").orderBy("year", "month"))
    return labelled.withColumn(
        "changed", F.coalesce(F.col("is_work_square") != prev, F.lit(False))
    ).select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "square_id",
        "is_work_square",
        "changed",
    )


def with_day(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    return activity.withColumn("day", F.to_date(wall_clock(F.col("time_interval"), tz)))


def daily_activity(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """Daily channel totals per cell with row and distinct-country counts."""
    return with_day(activity, tz).groupBy("square_id", "day").agg(
        *[F.sum(F.col(c).cast("double")).alias(s) for c, s in zip(ACTIVITY_CHANNELS, SHORT_NAMES)],
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("country_code").alias("countries"),
    )


def day_activity(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per cell and date: the summed row activity."""
    return with_day(activity, tz).groupBy("square_id", "day").agg(
        F.sum(row_activity()).alias("activity")
    )


def hourly_profile(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """Mean activity per cell, hour of day and day type (weekday or weekend)."""
    wall = wall_clock(F.col("time_interval"), tz)
    rows = activity.select(
        "square_id",
        F.to_date(wall).alias("date"),
        F.hour(wall).alias("hour"),
        F.when(F.dayofweek(wall).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"),
        row_activity().alias("activity"),
    )
    # Pre-aggregate per date so the distinct-day count shuffles one row per cell-hour-date.
    per_date = rows.groupBy("square_id", "day_type", "hour", "date").agg(
        F.sum("activity").alias("activity")
    )
    return per_date.groupBy("square_id", "day_type", "hour").agg(
        F.count(F.lit(1)).alias("days"),
        (F.sum("activity") / F.count(F.lit(1))).alias("mean_activity"),
    ).select("square_id", "day_type", F.col("hour").cast("int"), "days", "mean_activity")


def weekday_weekend(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """Mean day activity on weekdays and on weekends per cell, and their ratio."""
    days = day_activity(activity, tz)
    weekend = F.dayofweek("day").isin(1, 7)
    out = days.groupBy("square_id").agg(
        F.avg(F.when(~weekend, F.col("activity"))).alias("weekday_mean"),
        F.avg(F.when(weekend, F.col("activity"))).alias("weekend_mean"),
    )
    ratio = F.when(F.col("weekend_mean") != 0, F.col("weekday_mean") / F.col("weekend_mean"))
    return out.withColumn("ratio", ratio)


def country_totals(activity: DataFrame) -> DataFrame:
    """Rows and channel totals per caller country, with each country's share of rows.

    The share divides by the sum over the per-country result. That result has
    one row per dialing code (a few hundred at most), so summing it in one
    partition is cheap and the feed is scanned only once; a scalar subquery
    would be column-pruned into a second scan.
    """
    per = activity.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(c).cast("double")).alias(s) for c, s in zip(ACTIVITY_CHANNELS, SHORT_NAMES)],
    )
    return per.withColumn("share_rows", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def roaming_share(activity: DataFrame, home: int = 39) -> DataFrame:
    """Home, foreign and unknown-country activity per cell and the foreign share."""
    cc = F.col("country_code")
    act = row_activity()
    unknown = cc.isNull() | (cc == 0)
    out = activity.groupBy("square_id").agg(
        F.sum(F.when(cc == home, act).otherwise(0.0)).alias("home_activity"),
        F.sum(F.when(~unknown & (cc != home), act).otherwise(0.0)).alias("foreign_activity"),
        F.sum(F.when(unknown, act).otherwise(0.0)).alias("unknown_activity"),
    )
    denom = F.col("home_activity") + F.col("foreign_activity")
    return out.withColumn("foreign_share", F.when(denom != 0, F.col("foreign_activity") / denom))


def top_countries(activity: DataFrame, k: int = 3, home: int = 39) -> DataFrame:
    """The k foreign countries with the most activity in each cell.

    Aggregating to (cell, country) first bounds each cell's ranking window by
    the number of countries; Spark pushes ``rank <= k`` below the shuffle.
    """
    cc = F.col("country_code")
    per = (
        activity.where(cc.isNotNull() & (cc != home) & (cc != 0))
        .groupBy("square_id", "country_code")
        .agg(F.sum(row_activity()).alias("activity"))
    )
    order = Window.partitionBy("square_id").orderBy(F.desc("activity"), F.asc("country_code"))
    return (
        per.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("square_id", F.col("rank").cast("int"), "country_code", "activity")
    )


def daily_rank(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rank of each cell's day activity among all cells that day (ties share a rank)."""
    days = day_activity(activity, tz)
    order = Window.partitionBy("day").orderBy(F.desc("activity"))
    return days.select("day", "square_id", "activity", F.rank().over(order).cast("int").alias("rank"))


def day_over_day(activity: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each cell's day activity against its latest earlier day with data."""
    days = day_activity(activity, tz)
    w = Window.partitionBy("square_id").orderBy("day")
    out = days.withColumns(
        {"prev_day": F.lag("day").over(w), "prev_activity": F.lag("activity").over(w)}
    )
    change = F.col("activity") - F.col("prev_activity")
    return out.select(
        "square_id",
        "day",
        "activity",
        "prev_day",
        "prev_activity",
        change.alias("change"),
        F.when(F.col("prev_activity") != 0, change / F.col("prev_activity")).alias("pct_change"),
    )


def peak_window(windows: DataFrame) -> DataFrame:
    """Each cell's busiest window (earliest on ties) and its share of the cell's total.

    One hash aggregate: the busiest window is the maximum of a struct ordered by
    total, then by earlier start, so no per-cell sort is needed.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start_s = F.timestamp_diff("SECOND", epoch, F.col("window_start"))
    key = F.struct(
        F.col("total_activity").alias("t"),
        (-start_s).alias("neg_start"),
        F.col("window_start").alias("window_start"),
        F.col("is_working_time").alias("is_working_time"),
    )
    best = (
        windows.where(F.col("total_activity").isNotNull())
        .groupBy("square_id")
        .agg(F.max(key).alias("best"), F.sum("total_activity").alias("cell_total"))
    )
    return best.select(
        "square_id",
        F.col("best.window_start").alias("window_start"),
        F.col("best.t").alias("total_activity"),
        F.when(F.col("cell_total") != 0, F.col("best.t") / F.col("cell_total")).alias("share"),
        F.col("best.is_working_time").alias("is_working_time"),
    )


def rolling_24h(activity: DataFrame) -> DataFrame:
    """Per cell and hour: that hour's activity and the trailing 24 hours' activity.

    Rows are first reduced to one per cell and hour, so the range window sorts
    at most one row per hour of history for each cell.
    """
    hour_ix = F.floor(F.col("time_interval") / F.lit(3600000)).cast("bigint")
    hours = activity.groupBy("square_id", hour_ix.alias("h")).agg(
        F.sum(row_activity()).alias("hour_activity")
    )
    trailing = Window.partitionBy("square_id").orderBy("h").rangeBetween(-23, 0)
    return hours.select(
        "square_id",
        F.timestamp_millis(F.col("h") * F.lit(3600000)).alias("hour_start"),
        "hour_activity",
        F.sum("hour_activity").over(trailing).alias("trailing_24h"),
    )


def channel_mix(activity: DataFrame) -> DataFrame:
    """Each cell's channel totals as shares of its total activity."""
    sums = activity.groupBy("square_id").agg(
        *[F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias(s)
          for c, s in zip(ACTIVITY_CHANNELS, SHORT_NAMES)]
    )
    total = add_nullable([F.col(s) for s in SHORT_NAMES])
    sums = sums.withColumn("total", total)
    return sums.select(
        "square_id",
        "total",
        *[F.when(F.col("total") != 0, F.col(s) / F.col("total")).alias(f"share_{s}") for s in SHORT_NAMES],
    )


def approx_distinct_countries(activity: DataFrame, tz: str = "UTC", lg_config_k: int = 12) -> DataFrame:
    """Exact row count and a HyperLogLog sketch estimate of distinct countries per cell and day.

    DataSketches HLL keeps a compact exact coupon list while a group has few
    distinct values and switches to registers only when it grows, so memory
    per group stays small and small counts stay precise; sketches merge
    map-side like any partial aggregate.
    """
    return with_day(activity, tz).groupBy("square_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("country_code", lg_config_k)).alias("countries_est"),
    )


def approx_window_quantiles(windows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each cell's non-null window totals."""
    q = F.percentile_approx("total_activity", [0.5, 0.9], accuracy)
    return (
        windows.where(F.col("total_activity").isNotNull())
        .groupBy("square_id")
        .agg(F.count(F.lit(1)).alias("windows"), q.alias("q"))
        .select("square_id", "windows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def sample_rows(activity: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row of a Parquet table with probability ``fraction`` (same fraction in every cell).

    The choice hashes the seed with the row's file and place in it, so it does
    not depend on how the scan is split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return activity.where(F.shiftrightunsigned(place, 11) < fraction * 2**53)


SLOT_MS = 600000
# Consecutive slots belong to one session while they start at most 20 minutes apart.
SESSION_MAX_STEP_MS = 1200000


def sessions(activity: DataFrame) -> DataFrame:
    """Runs of 10-minute slots with data per cell, split at gaps of 30 minutes or more.

    Rows are reduced to one per cell and slot before the per-cell window, so a
    cell's sort is bounded by its slots in time, not by its row count.
    """
    slots = activity.groupBy("square_id", "time_interval").agg(
        F.sum(row_activity()).alias("activity")
    )
    w = Window.partitionBy("square_id").orderBy("time_interval")
    gap = F.col("time_interval") - F.lag("time_interval").over(w)
    starts = slots.withColumn("new", F.when(gap <= SESSION_MAX_STEP_MS, 0).otherwise(1))
    numbered = starts.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("square_id", "session").agg(
        F.timestamp_millis(F.min("time_interval")).alias("session_start"),
        F.timestamp_millis(F.max("time_interval") + SLOT_MS).alias("session_end"),
        F.count(F.lit(1)).alias("slots"),
        F.sum("activity").alias("activity"),
    ).drop("session")


def class_transitions(monthly: DataFrame) -> DataFrame:
    """Per month: classified cells, work cells, and cells that flipped to work or to residential.

    Reads the output of ``classify_zones_by_month``; a flip compares a cell with
    its latest earlier month with a label.
    """
    prev = F.lag("is_work_square").over(Window.partitionBy("square_id").orderBy("year", "month"))
    flagged = monthly.withColumn("prev", prev)
    return flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if("is_work_square").alias("work_cells"),
        F.count_if(F.col("is_work_square") & ~F.col("prev")).alias("became_work"),
        F.count_if(~F.col("is_work_square") & F.col("prev")).alias("became_residential"),
    )
