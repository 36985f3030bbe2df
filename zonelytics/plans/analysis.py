"""Analyses built on the zone classes, sensor totals and the spatial match.

These answer what the four top-5 reports leave open: which cells cannot be
assessed and why, what each substance contributes, how activity relates to
pollution, and how classes and totals move month by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.labels import substance_key
from zonelytics.operators import activity as act
from zonelytics.operators.pollution import legend_rows, with_strict_parse
from zonelytics.operators.spatial import DEFAULT_TILE, cell_centres, match_points, nearest_points
from zonelytics.plans.zones import ranked_reports


def measured_matches(grid: DataFrame, sensor_stats: DataFrame, tile: float = DEFAULT_TILE) -> DataFrame:
    """(cell_id, sensor_id, sum_measurement) for sensors with a non-NULL total in buffered grid cells."""
    cells = grid.select(F.col("cell_id"), F.col("coordinates").alias("rings"))
    sensors = sensor_stats.where(F.col("sum_measurement").isNotNull()).select(
        "sensor_id", "sum_measurement", "sensor_lat", "sensor_long"
    )
    return match_points(cells, sensors, "cell_id", tile=tile).select("cell_id", "sensor_id", "sum_measurement")


def undefined_zones_with_reason(grid: DataFrame, zones: DataFrame, sensor_stats: DataFrame) -> DataFrame:
    """Every grid cell lacking a class, a pollution level, or both, once each."""
    measured = measured_matches(grid, sensor_stats).select("cell_id").distinct().withColumn("measured", F.lit(True))
    classes = zones.select(F.col("square_id").cast("bigint").alias("cell_id"), "is_work_square")
    cells = grid.select("cell_id").join(classes, "cell_id", "left").join(measured, "cell_id", "left")
    no_class = F.col("is_work_square").isNull()
    no_pollution = F.col("measured").isNull()
    return cells.where(no_class | no_pollution).select(
        F.col("cell_id").alias("square_id"),
        no_class.alias("no_class"),
        no_pollution.alias("no_pollution"),
        "is_work_square",
    )


def zone_map_layer(grid: DataFrame, zones: DataFrame, sensor_stats: DataFrame) -> DataFrame:
    """One row per grid cell: geometry present, class, measured sensors, concentration, assessed."""
    per_cell = measured_matches(grid, sensor_stats).groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("sensors"), F.sum("sum_measurement").cast("bigint").alias("concentration")
    )
    classes = zones.select(F.col("square_id").cast("bigint").alias("cell_id"), "is_work_square")
    cells = grid.select("cell_id", F.col("coordinates").isNotNull().alias("has_geometry"))
    joined = cells.join(classes, "cell_id", "left").join(per_cell, "cell_id", "left")
    sensors = F.coalesce(F.col("sensors"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("cell_id").alias("square_id"),
        "has_geometry",
        "is_work_square",
        sensors.alias("sensors"),
        "concentration",
        (F.col("is_work_square").isNotNull() & (sensors > 0)).alias("assessed"),
    )


def cell_substance(substance_conc: DataFrame) -> DataFrame:
    """Per cell and substance key: the concentration summed across raw labels and units."""
    keyed = substance_conc.withColumn("substance", substance_key(F.col("sensor_type"))).where(
        F.col("substance").isNotNull()
    )
    return keyed.groupBy("square_id", "substance").agg(
        F.any_value("is_work_square").alias("is_work_square"),
        F.sum("total_concentration").alias("concentration"),
    )


def class_pollution_summary(substance_conc: DataFrame) -> DataFrame:
    """Mean and maximum concentration per zone class and substance."""
    return cell_substance(substance_conc).groupBy("is_work_square", "substance").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("concentration").alias("mean_concentration"),
        F.max("concentration").cast("bigint").alias("max_concentration"),
    )


def _activity_pairs(totals: DataFrame, substance_conc: DataFrame) -> DataFrame:
    conc = cell_substance(substance_conc).select("square_id", "substance", F.col("concentration").cast("double").alias("y"))
    t = totals.where(F.col("total_activity").isNotNull() & F.col("total_worktime_activity").isNotNull())
    return conc.join(t, "square_id")


def activity_pollution_correlation(totals: DataFrame, substance_conc: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Pearson correlation of total and working-time activity with concentration, per substance."""
    pairs = _activity_pairs(totals, substance_conc)

    def pearson(x: str):
        # Not F.corr: it divides by the deviations before a condition can keep it from a zero.
        ok = (F.var_pop(x) > 0) & (F.var_pop("y") > 0)
        return F.when(ok, F.covar_pop(x, "y") / F.stddev_pop(x) / F.stddev_pop("y"))

    return (
        pairs.groupBy("substance")
        .agg(
            F.count(F.lit(1)).alias("n"),
            pearson("total_activity").alias("pearson_total"),
            pearson("total_worktime_activity").alias("pearson_work"),
        )
        .where(F.col("n") >= min_pairs)
    )


def pollution_activity_regression(totals: DataFrame, substance_conc: DataFrame, min_pairs: int = 4) -> DataFrame:
    """Least squares per substance: concentration = b0 + b1 * work activity + b2 * total activity.

    Solves the centred 2 x 2 normal equations from population (co)variances,
    which Spark accumulates in one numerically stable pass per substance.
    """
    pairs = _activity_pairs(totals, substance_conc).withColumnsRenamed(
        {"total_worktime_activity": "x1", "total_activity": "x2"}
    )
    g = pairs.groupBy("substance").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
        F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"),
        F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"), F.var_pop("y").alias("syy"),
    ).where(F.col("n") >= min_pairs)
    s11, s22, s12, s1y, s2y, syy = (F.col(c) for c in ("s11", "s22", "s12", "s1y", "s2y", "syy"))
    det = s11 * s22 - s12 * s12
    unique = det > F.lit(1e-12) * s11 * s22
    b1 = F.when(unique, (s22 * s1y - s12 * s2y) / det)
    b2 = F.when(unique, (s11 * s2y - s12 * s1y) / det)
    out = g.withColumns({"b1": b1, "b2": b2})
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    # Without unique coefficients one predictor explains all that both do.
    explained = (
        F.when(unique, F.col("b1") * s1y + F.col("b2") * s2y)
        .when(s11 > 0, s1y * s1y / s11).when(s22 > 0, s2y * s2y / s22).otherwise(F.lit(0.0))
    )
    r2 = F.when(syy > 0, explained / syy)
    return out.select("substance", "n", b0.alias("b0"), "b1", "b2", r2.alias("r2"))


def report_with_thresholds(fact: DataFrame, totals: DataFrame, k: int = 5) -> DataFrame:
    """The four top-k reports with the activity bounds and each report's concentration cut-off."""
    reports = ranked_reports(fact, k)
    mean = totals.select(F.avg("total_activity")).scalar()
    maximum = totals.select(F.max("total_activity")).scalar()
    # Each report holds at most k rows, so this window is tiny.
    last = F.max_by("total_concentration", "position").over(Window.partitionBy("report"))
    return reports.select(
        "report", "position", F.col("square_id").cast("int").alias("square_id"), "total_concentration",
        "sensors_count", "sensors_type",
        mean.alias("avg_activity"), maximum.alias("max_activity"),
        last.alias("concentration_threshold"),
    )


def monthly_zone_concentration(activity: DataFrame, grid: DataFrame, legend: DataFrame, readings: DataFrame,
                               tz: str = "UTC", tile: float = DEFAULT_TILE) -> DataFrame:
    """Class and matched sensors' reading total per cell for every calendar month."""
    # Monthly labels are one small row per cell and month and feed two branches:
    # snapshot them so the feed is scanned once.
    labels = act.classify_zones_by_month(activity, tz).checkpoint(eager=True)
    sensors = legend_rows(legend)
    totals = (
        with_strict_parse(readings)
        .where(F.col("t").isNotNull())
        .groupBy("sensor_id", F.year("t").alias("year"), F.month("t").alias("month"))
        .agg(F.sum("v").alias("total"))
        .where(F.col("total").isNotNull())
        .join(sensors.select("sensor_id"), "sensor_id", "left_semi")
    )
    classified = labels.select(F.col("square_id").cast("bigint").alias("cell_id")).distinct()
    cells = grid.join(classified, "cell_id", "left_semi").select("cell_id", F.col("coordinates").alias("rings"))
    matches = match_points(cells, sensors.select("sensor_id", "sensor_lat", "sensor_long"), "cell_id", tile=tile)
    per = (
        labels.join(matches, labels["square_id"].cast("bigint") == matches["cell_id"])
        .join(totals, ["sensor_id", "year", "month"])
    )
    return per.groupBy("year", "month", "square_id").agg(
        F.any_value("is_work_square").alias("is_work_square"),
        F.sum("total").cast("bigint").alias("total_concentration"),
        F.count(F.lit(1)).alias("sensors_count"),
    )


def nearest_sensor_per_cell(zones: DataFrame, grid: DataFrame, legend: DataFrame,
                            tile: float = DEFAULT_TILE) -> DataFrame:
    """Nearest located sensor to the centre of each classified cell."""
    cells = zones.join(grid.select("cell_id", F.col("coordinates").alias("rings")),
                       zones["square_id"].cast("bigint") == F.col("cell_id"))
    centres = cell_centres(cells.select("square_id", "rings"), "square_id")
    return nearest_points(centres, legend_rows(legend), "square_id", tile=tile)


def class_coverage(map_layer: DataFrame) -> DataFrame:
    """Per zone class (NULL for cells without activity): how many cells are measured and assessed."""
    return map_layer.groupBy("is_work_square").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if("has_geometry").alias("with_geometry"),
        F.count_if(F.col("sensors") > 0).alias("measured"),
        F.count_if("assessed").alias("assessed"),
        (F.count_if("assessed") / F.count(F.lit(1))).alias("assessed_share"),
    )
