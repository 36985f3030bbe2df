"""How much polluted air reaches each zone, seen from its sensors.

Sensors lie in grid cells by the buffered match that the zone reports use.
Readings and activity are reduced to one row per sensor and period, or per cell
and hour, before they meet, so joins grow with the grid and the sensors, not
with the feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.parsing import DAILY_FORMAT
from zonelytics.functions.times import wall_clock
from zonelytics.operators.pollution import legend_rows, normalized_legend, parsed_by_format, sensor_daily_stats
from zonelytics.operators.spatial import cell_centres, match_points
from zonelytics.plans.analysis import measured_matches
from zonelytics.plans.ingest import valid_activity
from zonelytics.schemas import ACTIVITY_CHANNELS

#: 24-hour air-quality guideline levels of the World Health Organization (2021): substance -> (level, unit).
GUIDELINES = {
    "pm2.5": (15.0, "ug/m3"),
    "pm10": (45.0, "ug/m3"),
    "nitrogendioxide": (25.0, "ug/m3"),
    "sulphurdioxide": (40.0, "ug/m3"),
    "carbonmonoxide": (4.0, "mg/m3"),
}
#: Stands for the hour of what covers its whole date.
WHOLE_DAY = -1


def sensor_matches(grid: DataFrame, legend: DataFrame) -> DataFrame:
    """(square_id, sensor_id) for every located sensor in a buffered cell."""
    cells = grid.select(F.col("cell_id").alias("square_id"), F.col("coordinates").alias("rings"))
    return match_points(cells, legend_rows(legend).select("sensor_id", "sensor_lat", "sensor_long"), "square_id").select(
        "square_id", "sensor_id")


def station_cells(grid: DataFrame, legend: DataFrame) -> DataFrame:
    """How many stations, distinct sensor positions, lie in each buffered cell; 0 without any."""
    stations = legend.select("sensor_lat", "sensor_long").distinct()
    cells = grid.select("cell_id", F.col("coordinates").alias("rings"))
    found = match_points(cells, stations, "cell_id").groupBy("cell_id").agg(F.count(F.lit(1)).alias("stations"))
    return grid.select("cell_id").join(found, "cell_id", "left").select(
        F.col("cell_id").alias("square_id"), F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"))


def undefined_zone_estimates(grid: DataFrame, legend: DataFrame, sensor_stats: DataFrame, blocks: int = 64) -> DataFrame:
    """Monthly total per substance and unit for cells without a measuring sensor, by inverse squared distance.

    Every sensor counts for every such cell. Sensors of one substance at one
    position are summed first; the cells, whose number the grid fixes, are dealt
    into ``blocks``, and each block meets all positions. Partial sums are taken
    where the pairs arise, so pairs are never shuffled or stored.
    """
    measuring = sensor_stats.where(
        F.col("sum_measurement").isNotNull() & F.col("sensor_lat").isNotNull() & F.col("sensor_long").isNotNull())
    measured = measured_matches(grid, measuring).select("cell_id").distinct()
    empty = grid.join(measured, "cell_id", "left_anti").select("cell_id", F.col("coordinates").alias("rings"))
    centres = cell_centres(empty, "cell_id").withColumn("block", F.pmod(F.hash("cell_id"), F.lit(blocks)))

    total = F.col("sum_measurement").cast("double")
    positions = (
        measuring.join(normalized_legend(legend).select("sensor_id", "substance", "unit"), "sensor_id")
        .groupBy("substance", "unit", F.col("sensor_long").cast("double").alias("x"), F.col("sensor_lat").cast("double").alias("y"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(total).alias("total"), F.min(total).alias("low"), F.max(total).alias("high"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    pairs = centres.join(positions, "block").withColumn(
        "d2", (F.col("x") - F.col("cx")) ** 2 + (F.col("y") - F.col("cy")) ** 2)
    here, weight = F.col("d2") == 0, 1 / F.nullif(F.col("d2"), F.lit(0.0))
    sums = pairs.groupBy("cell_id", "substance", "unit").agg(
        F.sum(F.when(here, F.col("total"))).alias("total_here"), F.sum(F.when(here, F.col("n"))).alias("n_here"),
        F.sum(F.col("total") * weight).alias("weighted"), F.sum(F.col("n") * weight).alias("weights"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.sqrt(F.min("d2")).alias("nearest_distance"))
    estimate = F.coalesce(F.col("total_here") / F.col("n_here"), F.col("weighted") / F.col("weights"))
    # Rounding must not push a mean outside the totals that it averages.
    return sums.select(
        F.col("cell_id").alias("square_id"), "substance", "unit",
        F.greatest("low", F.least("high", estimate)).alias("estimate"), "nearest_distance")


def _guideline(guidelines: dict[str, tuple[float, str]]) -> Column:
    """The level for a row's ``substance`` when its ``unit`` is the guideline's, else NULL."""
    levels = [F.when((F.col("substance") == name) & (F.col("unit") == unit), F.lit(float(level)))
              for name, (level, unit) in guidelines.items()]
    return F.coalesce(*levels, F.lit(None).cast("double"))


def guideline_exceedances(grid: DataFrame, legend: DataFrame, readings: DataFrame,
                          guidelines: dict[str, tuple[float, str]] = GUIDELINES) -> DataFrame:
    """Days per zone and substance whose mean over the zone's sensors lies above the guideline."""
    spelled = F.when(F.col("substance") == "sulfurdioxide", F.lit("sulphurdioxide")).otherwise(F.col("substance"))
    limits = (
        normalized_legend(legend).select("sensor_id", spelled.alias("substance"), "unit")
        .withColumn("guideline", _guideline(guidelines)).where(F.col("guideline").isNotNull()).drop("unit")
    )
    daily = sensor_daily_stats(readings, legend).select("sensor_id", "day", "mean")
    values = (
        sensor_matches(grid, legend).join(limits, "sensor_id").join(daily, "sensor_id")
        .groupBy("square_id", "substance", "guideline", "day").agg(F.avg("mean").alias("value"))
    )
    return values.groupBy("square_id", "substance", "guideline").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("value") > F.col("guideline")).alias("days_above"),
        F.max("value").alias("worst_value"))


def pollution_exposure(activity: DataFrame, grid: DataFrame, legend: DataFrame, readings: DataFrame,
                       tz: str = "+01:00") -> DataFrame:
    """Per zone, substance and unit: the plain mean reading and the mean weighted by activity at the time.

    An hourly sensor's reading weighs as much as the cell's activity in its
    clock hour, a daily sensor's as much as the activity of its date; readings
    without any activity are left out. Reading times are wall time in ``tz``.
    """
    # Matches are few, and both feeds are reduced to the cells and sensors that have one.
    matches = sensor_matches(grid, legend).checkpoint(eager=True)
    daily = F.coalesce(F.col("time_instant_format") == DAILY_FORMAT, F.lit(False))
    sensors = normalized_legend(legend).select("sensor_id", "substance", "unit", daily.alias("daily"))
    hour = F.when(F.col("daily"), F.lit(WHOLE_DAY)).otherwise(F.hour("reading_time"))
    per_period = (
        parsed_by_format(readings, legend).join(sensors, "sensor_id")
        .groupBy("sensor_id", "substance", "unit", F.to_date("reading_time").alias("day"), hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    )

    seen = activity.join(matches.select(F.col("square_id").cast("int").alias("square_id")).distinct(), "square_id", "left_semi")
    amount = reduce(lambda a, b: a + b, [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ACTIVITY_CHANNELS])
    slot = wall_clock(F.col("time_interval"), tz)
    weights = (
        valid_activity(seen)
        .groupBy(F.col("square_id").cast("bigint").alias("square_id"), F.to_date(slot).alias("day"), F.hour(slot).alias("hour"))
        .agg(F.sum(amount).alias("weight"))
        .select("square_id", "day", "weight", F.explode(F.array("hour", F.lit(WHOLE_DAY))).alias("hour"))
        .groupBy("square_id", "day", "hour").agg(F.sum("weight").alias("weight")).where(F.col("weight") > 0)
    )

    n, weight = F.col("n"), F.col("weight")
    return (
        matches.join(per_period, "sensor_id").join(weights, ["square_id", "day", "hour"])
        .groupBy("square_id", "substance", "unit")
        .agg(F.sum(n).alias("readings"), (F.sum("total") / F.sum(n)).alias("plain_mean"),
             (F.sum(F.col("total") * weight) / F.sum(n * weight)).alias("exposure"))
    )
