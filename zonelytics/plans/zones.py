"""The zone fact table and the reports built on it.

The fact table holds every classified cell with usable grid geometry, once per
sensor lying in its buffered cell, or once with NULLs when no sensor does.
Rankings roll the fact up per cell: the summed December totals of its
sensors, how many sensors carry a type and their sorted, comma-joined types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.geometry import BUFFER_LAT, BUFFER_LON, grid_coordinates
from zonelytics.operators.spatial import DEFAULT_TILE, match_points

# Report table names, in publication order.
TOP_POLLUTED_WORK = "Top5pollutedWorkingSquares"
TOP_POLLUTED_RESIDENTIAL = "Top5pollutedNonWorkingSquares"
TOP_CLEAN_RESIDENTIAL = "Top5cleanNonWorkingSquares"
TOP_CLEAN_WORK = "Top5cleanWorkingSquares"
UNDEFINED = "UndefinedSquares"
RANKED_REPORTS = (
    (TOP_POLLUTED_WORK, True, True),
    (TOP_POLLUTED_RESIDENTIAL, False, True),
    (TOP_CLEAN_RESIDENTIAL, False, False),
    (TOP_CLEAN_WORK, True, False),
)
REPORT_ORDER = tuple(name for name, _, _ in RANKED_REPORTS) + (UNDEFINED,)

# Declared columns of the stored tables.
FACT_TABLE = "zone_sensor_fact"
FACT_DDL = "square_id int, is_work_square boolean, coordinates array<float>, sum_measurement bigint, sensor_type string"
RANKED_DDL = "square_id int, coordinates array<float>, total_concentration bigint, sensors_count bigint, sensors_type string"
UNDEFINED_DDL = "square_id int, coordinates array<float>"

FACT_COLUMNS = ("square_id", "is_work_square", "coordinates", "sum_measurement", "sensor_type")


def zone_cells(zones: DataFrame, grid: DataFrame) -> DataFrame:
    """Classified cells that have grid geometry: class, flat corner list and raw rings."""
    features = grid.where(F.col("coordinates").isNotNull()).select(
        F.col("cell_id"), F.col("coordinates").alias("rings")
    )
    return zones.join(features, zones["square_id"].cast("bigint") == features["cell_id"]).select(
        "square_id", "is_work_square", grid_coordinates(F.col("rings")).alias("coordinates"), "rings"
    )


def zone_sensor_pairs(zones: DataFrame, grid: DataFrame, sensor_stats: DataFrame,
                      tile: float = DEFAULT_TILE, buffer_lon: float = BUFFER_LON,
                      buffer_lat: float = BUFFER_LAT) -> DataFrame:
    """Fact rows keeping the matched ``sensor_id`` (NULL for a cell without a match).

    Sensors are matched against the grid itself, which does not depend on the
    activity, so the activity feed is scanned once, for the classes. Matches
    are left-joined back on the unique cell id, so a cell never gains extra
    NULL rows.
    """
    cells = zone_cells(zones, grid)
    sensors = sensor_stats.select("sensor_id", "sum_measurement", "sensor_type", "sensor_lat", "sensor_long")
    features = grid.select(F.col("cell_id"), F.col("coordinates").alias("rings"))
    pairs = match_points(features, sensors, "cell_id", tile=tile, buffer_lon=buffer_lon, buffer_lat=buffer_lat)
    joined = cells.join(
        pairs.select("cell_id", "sensor_id", "sum_measurement", "sensor_type"),
        cells["square_id"].cast("bigint") == pairs["cell_id"],
        "left",
    )
    return joined.select(*FACT_COLUMNS, "sensor_id")


def zone_sensor_fact(zones: DataFrame, grid: DataFrame, sensor_stats: DataFrame,
                     tile: float = DEFAULT_TILE, buffer_lon: float = BUFFER_LON,
                     buffer_lat: float = BUFFER_LAT) -> DataFrame:
    """Cells with every matching sensor's December total and type; unmatched cells once with NULLs."""
    return zone_sensor_pairs(zones, grid, sensor_stats, tile, buffer_lon, buffer_lat).select(*FACT_COLUMNS)


def zone_rollup(fact: DataFrame) -> DataFrame:
    """Per measured cell: class, corners, total concentration, typed sensor count and types.

    Sensors are first counted per cell and type, so the list gathered per cell
    holds each distinct type once with its count, however many sensors share
    it; the comma-joined output repeats each type by its count.
    """
    measured = fact.where(F.col("sum_measurement").isNotNull())
    per_type = measured.groupBy("square_id", "sensor_type").agg(
        F.any_value("is_work_square").alias("is_work_square"),
        F.any_value("coordinates").alias("coordinates"),
        F.sum("sum_measurement").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )
    typed = F.col("sensor_type").isNotNull()
    rolled = per_type.groupBy("square_id").agg(
        F.any_value("is_work_square").alias("is_work_square"),
        F.any_value("coordinates").alias("coordinates"),
        F.sum("total").cast("bigint").alias("total_concentration"),
        F.coalesce(F.sum(F.when(typed, F.col("n"))), F.lit(0)).cast("bigint").alias("sensors_count"),
        F.array_sort(F.collect_list(F.when(typed, F.struct("sensor_type", "n")))).alias("types"),
    )
    repeated = F.flatten(F.transform("types", lambda t: F.array_repeat(t["sensor_type"], t["n"].cast("int"))))
    return rolled.select(
        "square_id", "is_work_square", "coordinates", "total_concentration", "sensors_count",
        F.concat_ws(",", repeated).alias("sensors_type"),
    )


REPORT_COLUMNS = ("square_id", "coordinates", "total_concentration", "sensors_count", "sensors_type")


def top_zones(rolled: DataFrame, is_work: bool, polluted: bool, k: int = 5) -> DataFrame:
    """The k most polluted (or cleanest) cells of one class in a rollup; ties to the smaller id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: every partition keeps
    its own k best rows and only those meet in the final merge.
    """
    rolled = rolled.where(F.col("is_work_square") == F.lit(is_work))
    total = F.desc("total_concentration") if polluted else F.asc("total_concentration")
    return rolled.orderBy(total, F.asc("square_id")).limit(k).select(*REPORT_COLUMNS)


def undefined_zones(fact: DataFrame) -> DataFrame:
    """Fact rows without a December measurement: unmatched cells, and cells per NULL-total sensor."""
    return fact.where(F.col("sum_measurement").isNull()).select("square_id", "coordinates")


def zone_ranking(fact: DataFrame) -> DataFrame:
    """Every measured cell with its polluted and clean rank within its class.

    The ranking window is partitioned by class over the per-cell rollup, whose
    size is bounded by the grid, not by the activity or readings volume.
    """
    rolled = zone_rollup(fact)
    by_class = Window.partitionBy("is_work_square")
    return rolled.select(
        "square_id",
        "is_work_square",
        "coordinates",
        "total_concentration",
        "sensors_count",
        "sensors_type",
        F.row_number().over(by_class.orderBy(F.desc("total_concentration"), F.asc("square_id"))).cast("int").alias("polluted_rank"),
        F.row_number().over(by_class.orderBy(F.asc("total_concentration"), F.asc("square_id"))).cast("int").alias("clean_rank"),
    )


def ranked_reports(fact: DataFrame, k: int = 5) -> DataFrame:
    """The four top-k reports as one frame, tagged with table name and 1-based position.

    Positions come from ``row_number`` per class with ``<= k``: Spark keeps each
    partition's best k rows per class before the shuffle, so only a few rows
    per partition move however many cells are measured.
    """
    rolled = zone_rollup(fact)
    by_class = Window.partitionBy("is_work_square")
    parts = []
    for name, is_work, polluted in RANKED_REPORTS:
        order = F.desc("total_concentration") if polluted else F.asc("total_concentration")
        ranked = rolled.where(F.col("is_work_square") == F.lit(is_work)).withColumn(
            "position", F.row_number().over(by_class.orderBy(order, F.asc("square_id"))).cast("int")
        )
        parts.append(ranked.where(F.col("position") <= k).select(
            F.lit(name).alias("report"), "position", *REPORT_COLUMNS
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zone_substance_concentration(pairs: DataFrame, legend_rows: DataFrame) -> DataFrame:
    """Per measured cell, raw sensor type and raw unit: December concentration and sensor count."""
    units = legend_rows.select("sensor_id", "uom")
    measured = pairs.where(F.col("sum_measurement").isNotNull()).join(units, "sensor_id", "left")
    return measured.groupBy("square_id", "sensor_type", "uom").agg(
        F.any_value("is_work_square").alias("is_work_square"),
        F.sum("sum_measurement").cast("bigint").alias("total_concentration"),
        F.count(F.lit(1)).alias("sensors_count"),
    ).select("square_id", "is_work_square", "sensor_type", "uom", "total_concentration", "sensors_count")
