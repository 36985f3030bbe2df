"""Spatial operators: grid features, point-in-buffered-cell joins, nearest sensors.

The join never compares every cell with every sensor. Each buffered cell is
expanded into the few square tiles its bounding box touches, each sensor gets
the one tile it lies in, and Spark runs an ordinary equi-join on the tile
before the exact edge test. One tile per sensor means no duplicate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.geometry import (
    BUFFER_LAT,
    BUFFER_LON,
    grid_coordinates,
    has_quad,
    point_in_quad,
    quad_columns,
    signed_area,
)

# Tile edge in degrees, a little above one buffered cell so a cell touches at most 2 x 2 tiles.
DEFAULT_TILE = 0.005
# Coarsest tile level: edge DEFAULT_TILE * 2**40 exceeds any longitude or latitude span.
MAX_LEVEL = 40


def parse_grid(grid: DataFrame) -> DataFrame:
    """One row per feature with coordinates: ``square_id`` and the flat float corner list."""
    return grid.where(F.col("coordinates").isNotNull()).select(
        F.col("cell_id").alias("square_id"), grid_coordinates(F.col("coordinates")).alias("coordinates")
    )


def _tiles(lo, hi, edge):
    return F.sequence(F.floor(lo / edge), F.floor(hi / edge))


def tiled_cells(cells: DataFrame, key: str, rings: str = "rings", tile: float = DEFAULT_TILE,
                buffer_lon: float = BUFFER_LON, buffer_lat: float = BUFFER_LAT) -> DataFrame:
    """Buffered quadrilaterals of usable cells, one row per touched tile ``(level, tx, ty)``.

    Each cell gets the finest tile level whose edge (``tile * 2**level``) covers
    its extent, so every cell touches at most 2 x 2 tiles of its level: a cell
    with a corrupt far-away vertex costs a few rows, never millions.
    """
    quads = cells.where(has_quad(F.col(rings))).select(
        F.col(key), *quad_columns(F.col(rings), buffer_lon, buffer_lat)
    )
    xs = [F.col(f"q{i}x") for i in range(4)]
    ys = [F.col(f"q{i}y") for i in range(4)]
    extent = F.greatest(F.greatest(*xs) - F.least(*xs), F.greatest(*ys) - F.least(*ys))
    level = F.least(
        F.greatest(F.coalesce(F.ceil(F.log2(extent / F.lit(tile))), F.lit(0)), F.lit(0)), F.lit(MAX_LEVEL)
    ).cast("int")
    with_level = quads.withColumn("level", level).withColumn("edge", F.lit(tile) * F.pow(F.lit(2.0), F.col("level")))
    return (
        with_level.withColumn("tx", F.explode(_tiles(F.least(*xs), F.greatest(*xs), F.col("edge"))))
        .withColumn("ty", F.explode(_tiles(F.least(*ys), F.greatest(*ys), F.col("edge"))))
        .drop("edge")
    )


def located(sensors: DataFrame, tile: float = DEFAULT_TILE, levels: DataFrame | None = None) -> DataFrame:
    """Sensors with a position, with (px, py) as doubles and their tile at each level.

    ``levels`` (column ``level``) limits the levels to those some cell uses;
    a sensor has exactly one tile per level.
    """
    px = F.col("sensor_long").cast("double")
    py = F.col("sensor_lat").cast("double")
    points = sensors.where(F.col("sensor_long").isNotNull() & F.col("sensor_lat").isNotNull()).withColumns(
        {"px": px, "py": py}
    )
    points = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(MAX_LEVEL))))
    if levels is not None:
        points = points.join(levels, "level", "left_semi")
    edge = F.lit(tile) * F.pow(F.lit(2.0), F.col("level"))
    return points.withColumns({"tx": F.floor(F.col("px") / edge), "ty": F.floor(F.col("py") / edge)})


def match_points(cells: DataFrame, sensors: DataFrame, key: str, rings: str = "rings",
                 tile: float = DEFAULT_TILE, buffer_lon: float = BUFFER_LON,
                 buffer_lat: float = BUFFER_LAT) -> DataFrame:
    """Every (cell, sensor) pair whose point lies in the buffered cell, edges included.

    Returns ``key`` plus all sensor columns. Cells with NULL or short geometry
    and sensors without a position match nothing. Each cell sits at one tile
    level and each sensor has one tile per level, so no pair is found twice.
    """
    cell_tiles = tiled_cells(cells, key, rings, tile, buffer_lon, buffer_lat)
    levels = cell_tiles.select("level").distinct()
    points = located(sensors, tile, levels)
    sensor_cols = [c for c in sensors.columns]
    joined = cell_tiles.join(points, ["level", "tx", "ty"])
    return joined.where(point_in_quad(F.col("px"), F.col("py"))).select(key, *sensor_cols)


def sensor_cell_matches(grid: DataFrame, legend_rows: DataFrame, tile: float = DEFAULT_TILE,
                        buffer_lon: float = BUFFER_LON, buffer_lat: float = BUFFER_LAT) -> DataFrame:
    """All grid cells and located sensors where the sensor lies in the buffered cell."""
    cells = grid.select(F.col("cell_id").alias("square_id"), F.col("coordinates").alias("rings"))
    sensors = legend_rows.select("sensor_id", "sensor_street_name", "sensor_type", "sensor_lat", "sensor_long")
    return match_points(cells, sensors, "square_id", tile=tile, buffer_lon=buffer_lon, buffer_lat=buffer_lat).select(
        "square_id", "sensor_id", "sensor_street_name", "sensor_type"
    )


def cells_per_sensor(grid: DataFrame, legend_rows: DataFrame, tile: float = DEFAULT_TILE) -> DataFrame:
    """For each located sensor: how many buffered cells it falls in and the smallest cell id."""
    matches = sensor_cell_matches(grid, legend_rows, tile)
    per = matches.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("cells"), F.min("square_id").alias("min_cell_id")
    )
    sensors = legend_rows.where(F.col("sensor_lat").isNotNull() & F.col("sensor_long").isNotNull()).select(
        "sensor_id"
    ).distinct()
    return sensors.join(per, "sensor_id", "left").select(
        "sensor_id", F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"), "min_cell_id"
    )


def geometry_check(grid: DataFrame) -> DataFrame:
    """Per feature: ring count, outer vertices, closure, orientation, area and validity."""
    rings = F.col("coordinates")
    outer = F.get(rings, 0)
    n_rings = F.coalesce(F.size(rings), F.lit(0))
    n_outer = F.coalesce(F.size(outer), F.lit(0))
    closed = F.coalesce((n_outer > 0) & (F.element_at(outer, -1) == F.get(outer, 0)), F.lit(False))
    xs = [F.get(F.get(outer, i), 0) for i in range(4)]
    ys = [F.get(F.get(outer, i), 1) for i in range(4)]
    area = signed_area(xs, ys)
    four = n_outer >= 4
    clockwise = F.when(four, area < 0)
    abs_area = F.when(four, F.abs(area))
    valid = F.coalesce(
        (F.col("geometry_type") == "Polygon") & (n_rings == 1) & closed & (n_outer == 5)
        & clockwise & (abs_area > 0),
        F.lit(False),
    )
    return grid.select(
        "cell_id",
        n_rings.cast("int").alias("n_rings"),
        n_outer.cast("int").alias("outer_vertices"),
        closed.alias("closed"),
        clockwise.alias("clockwise"),
        abs_area.alias("area"),
        valid.alias("valid"),
    )


def cell_centres(cells: DataFrame, key: str, rings: str = "rings") -> DataFrame:
    """Mean of the first four vertices of each cell's first ring, as (cx, cy)."""
    outer = F.get(F.col(rings), 0)
    usable = F.coalesce(F.size(outer) >= 4, F.lit(False))
    xs = [F.get(F.get(outer, i), 0) for i in range(4)]
    ys = [F.get(F.get(outer, i), 1) for i in range(4)]
    return cells.where(usable).select(
        F.col(key), ((xs[0] + xs[1] + xs[2] + xs[3]) / 4).alias("cx"), ((ys[0] + ys[1] + ys[2] + ys[3]) / 4).alias("cy")
    ).where(F.col("cx").isNotNull() & F.col("cy").isNotNull())


def nearest_points(centres: DataFrame, sensors: DataFrame, key: str, tile: float = DEFAULT_TILE,
                   max_levels: int = 24) -> DataFrame:
    """Exact nearest located sensor to each centre, by planar distance; ties to the smaller id.

    Level ``L`` uses tiles of edge ``tile * 2**L``. A centre looks at the 3 x 3
    tiles around its own, which hold every sensor within one tile edge, so a
    best candidate no farther than the edge is exact. Centres left unresolved
    move to the next, coarser level; only they pay for the wider search.
    """
    # Sensors sharing a position (one station, several substances) tie on every
    # distance and the smallest id wins, so one candidate per position suffices.
    points = (
        sensors.where(F.col("sensor_long").isNotNull() & F.col("sensor_lat").isNotNull())
        .select(F.col("sensor_long").cast("double").alias("px"), F.col("sensor_lat").cast("double").alias("py"),
                "sensor_id")
        .groupBy("px", "py")
        .agg(F.min("sensor_id").alias("sensor_id"))
    )
    pending = centres.select(key, "cx", "cy")
    if points.isEmpty():
        return pending.select(key, F.lit(None).cast("bigint").alias("sensor_id"),
                              F.lit(None).cast("double").alias("distance")).where(F.lit(False))
    resolved = []
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for level in range(max_levels + 1):
        edge = tile * (2 ** level)
        last = level == max_levels
        around = (
            pending.withColumn("dx", F.explode(offsets))
            .withColumn("dy", F.explode(offsets))
            .select(
                key, "cx", "cy",
                (F.floor(F.col("cx") / edge) + F.col("dx")).alias("tx"),
                (F.floor(F.col("cy") / edge) + F.col("dy")).alias("ty"),
            )
        )
        tiled = points.withColumns({"tx": F.floor(F.col("px") / edge), "ty": F.floor(F.col("py") / edge)})
        dist = F.sqrt((F.col("px") - F.col("cx")) ** 2 + (F.col("py") - F.col("cy")) ** 2)
        best = (
            around.join(tiled, ["tx", "ty"])
            .groupBy(key)
            .agg(F.min(F.struct(dist.alias("distance"), F.col("sensor_id").alias("sensor_id"))).alias("b"))
            .select(key, F.col("b.sensor_id").alias("sensor_id"), F.col("b.distance").alias("distance"))
        )
        exact = best if last else best.where(F.col("distance") <= edge)
        exact = exact.checkpoint(eager=True)
        resolved.append(exact)
        pending = pending.join(exact.select(key), key, "left_anti").checkpoint(eager=True)
        if last or pending.isEmpty():
            break
    out = resolved[0]
    for r in resolved[1:]:
        out = out.unionByName(r)
    return out
