"""Point-in-cell, GeoJSON grid reading, sensor totals and the spatial join on hand-made rows."""

import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from zonelytics.functions.geometry import point_in_quad, quad_columns
from zonelytics.operators import pollution as pol
from zonelytics.operators import spatial
from zonelytics.sources.readers import read_grid_geojson

# A made-up grid of slightly skewed cells, corners from the north-west clockwise.
WEST, SOUTH, WIDTH, HEIGHT, SKEW = 12.5, 41.25, 0.004, 0.003, 0.0001
BUFFER_LON, BUFFER_LAT = 0.0003, 0.0002


def corners(column, row):
    x, y = WEST + column * WIDTH, SOUTH + row * HEIGHT
    return [x + SKEW, y + HEIGHT, x + WIDTH + SKEW, y + HEIGHT, x + WIDTH, y, x, y]


def rings(flat, close=True):
    pts = [[float(flat[i]), float(flat[i + 1])] for i in range(0, len(flat), 2)]
    return [pts + [pts[0]]] if close else [pts]


def test_points_against_the_buffered_cell(spark):
    """Points step outwards from the middle of each side; only the buffer's width beyond it still counts."""
    x, y = WEST + WIDTH / 2, SOUTH + HEIGHT / 2
    cases = [(x, y, True), (None, y, False), (x, None, False), (y, x, False)]
    for share, within in ((0.0, True), (0.9, True), (1.1, False), (20.0, False)):
        cases += [(x, SOUTH - share * BUFFER_LAT, within), (x, SOUTH + HEIGHT + share * BUFFER_LAT, within),
                  (WEST + SKEW / 2 - share * BUFFER_LON, y, within), (WEST + WIDTH + SKEW / 2 + share * BUFFER_LON, y, within)]
    points = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, lon double, lat double, want boolean")
    cell = spark.createDataFrame([(rings(corners(0, 0)),)], "r array<array<array<double>>>")
    quad = cell.select(*quad_columns(F.col("r"), BUFFER_LON, BUFFER_LAT))
    found = points.join(quad).select("i", "want", point_in_quad(F.col("lon"), F.col("lat")).alias("got")).collect()
    assert len(found) == len(cases) and all(r.got == r.want for r in found), found


def test_broken_rings_match_nothing(spark):
    whole = rings(corners(2, 1))
    no_latitude = [[[whole[0][0][0], None], *whole[0][1:]]]
    df = spark.createDataFrame([("hole", no_latitude), ("triangle", [whole[0][:3]]), ("whole", whole)],
                               "name string, r array<array<array<double>>>")
    middle = F.lit(WEST + 2.5 * WIDTH), F.lit(SOUTH + 1.5 * HEIGHT)
    got = df.select("name", *quad_columns(F.col("r"))).select("name", point_in_quad(*middle).alias("inside"))
    assert {r.name: r.inside for r in got.collect()} == {"hole": False, "triangle": False, "whole": True}


def test_grid_file_becomes_one_row_per_feature(spark):
    places = {31: (0, 0), 32: (1, 0), 131: (0, 1)}
    features = [{"type": "Feature", "id": i, "properties": {"cellId": cell, "note": "x"},
                 "geometry": {"type": "Polygon", "coordinates": rings(corners(*at))}}
                for i, (cell, at) in enumerate(places.items())]
    path = os.path.join(tempfile.mkdtemp(), "cells.geojson")
    with open(path, "w") as f:
        json.dump({"type": "FeatureCollection", "features": features}, f)
    rows = spatial.parse_grid(read_grid_geojson(spark, path)).collect()
    assert {r.square_id for r in rows} == set(places)
    for r in rows:
        assert r.coordinates == pytest.approx(corners(*places[r.square_id]), abs=1e-5)


def test_monthly_total_takes_december_of_any_year(spark):
    legend = spark.createDataFrame(
        [(17, "Castrena - Via  Prova", 41.3, 12.6, "Ozone", "ug/m3", "YYYY/MM/DD HH24:MI")],
        "sensor_id bigint, sensor_street_name string, sensor_lat float, sensor_long float, "
        "sensor_type string, uom string, time_instant_format string")
    readings = spark.createDataFrame(
        [(17, "2018/12/01 00:00", "4"), (17, "2019/12/31 23:00", "30"), (17, "2019/11/30 23:00", "500"),
         (17, "2019/12/02 01:00\n", "600"), (17, "2019/12/02 01:00", "700\n")],
        "sensor_id bigint, time_instant string, measurement string")
    row = pol.sensor_pollution_stats(legend, readings).first()
    assert (row.sensor_id, row.sum_measurement, row.sensor_type) == (17, 34, "Ozone")


def test_sensors_meet_the_cells_they_lie_in(spark):
    cells = spark.createDataFrame([(10 * r + c, rings(corners(c, r))) for r in range(3) for c in range(3)],
                                  "square_id bigint, rings array<array<array<double>>>")
    sensors = spark.createDataFrame(
        [(c, WEST + (c + 0.5) * WIDTH, SOUTH + 2.5 * HEIGHT) for c in range(3)] + [(9, WEST - 1.0, SOUTH)],
        "sensor_id bigint, sensor_long double, sensor_lat double")
    got = spatial.match_points(cells, sensors, "square_id").collect()
    assert sorted((r.square_id, r.sensor_id) for r in got) == [(20, 0), (21, 1), (22, 2)]


def test_corner_shared_by_four_cells_matches_all_four(spark):
    w, h = 0.003, 0.002
    cells = []
    for i, (cx, cy) in enumerate([(0, 0), (1, 0), (0, 1), (1, 1)]):
        x0, y0 = 9.0 + cx * w, 45.0 + cy * h
        cells.append((i + 1, rings([x0, y0 + h, x0 + w, y0 + h, x0 + w, y0, x0, y0])))
    cdf = spark.createDataFrame(cells, "square_id bigint, rings array<array<array<double>>>")
    sensors = spark.createDataFrame([(1, 9.0 + w, 45.0 + h)], "sensor_id bigint, sensor_long double, sensor_lat double")
    assert spatial.match_points(cdf, sensors, "square_id").count() == 4


def test_tiled_join_equals_nested_loop_on_random_cells(spark):
    rnd = random.Random(11)
    cells, points = [], []
    for i in range(300):
        # Random convex quads around random centres, including negative coordinates.
        cx, cy = rnd.uniform(-0.05, 0.05), rnd.uniform(-0.05, 0.05)
        w, h = rnd.uniform(0.001, 0.006), rnd.uniform(0.001, 0.006)
        sk = rnd.uniform(-0.0005, 0.0005)
        flat = [cx - w + sk, cy + h, cx + w + sk, cy + h, cx + w - sk, cy - h, cx - w - sk, cy - h]
        cells.append((i, rings(flat)))
    for j in range(400):
        # Some points sit exactly on tile edges (multiples of the tile size).
        x = round(rnd.uniform(-0.06, 0.06) / 0.005) * 0.005 if j % 10 == 0 else rnd.uniform(-0.06, 0.06)
        points.append((j, x, rnd.uniform(-0.06, 0.06)))
    cdf = spark.createDataFrame(cells, "square_id bigint, rings array<array<array<double>>>")
    pdf = spark.createDataFrame(points, "sensor_id bigint, sensor_long double, sensor_lat double")
    tiled = {(r.square_id, r.sensor_id) for r in spatial.match_points(cdf, pdf, "square_id").collect()}
    quads = cdf.select("square_id", *quad_columns(F.col("rings")))
    loop = quads.crossJoin(pdf).where(point_in_quad(F.col("sensor_long"), F.col("sensor_lat")))
    brute = {(r.square_id, r.sensor_id) for r in loop.collect()}
    assert tiled == brute and len(brute) > 50


def test_tile_join_plans_without_nested_loop(spark):
    cdf = spark.createDataFrame([(1, rings(corners(0, 0)))], "square_id bigint, rings array<array<array<double>>>")
    pdf = spark.createDataFrame([(1, WEST, SOUTH)], "sensor_id bigint, sensor_long double, sensor_lat double")
    plan = spatial.match_points(cdf, pdf, "square_id")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_nearest_sensor_is_exact_and_ties_go_to_smaller_id(spark):
    rnd = random.Random(5)
    centres = [(i, rnd.uniform(0, 1), rnd.uniform(0, 1)) for i in range(60)]
    pts = [(j, rnd.uniform(0, 1), rnd.uniform(0, 1)) for j in range(1, 40)]
    pts.append((100, pts[0][1], pts[0][2]))  # same place as sensor 1
    cdf = spark.createDataFrame(centres, "square_id int, cx double, cy double")
    pdf = spark.createDataFrame(pts, "sensor_id bigint, sensor_long double, sensor_lat double")
    got = {r.square_id: (r.sensor_id, r.distance) for r in spatial.nearest_points(cdf, pdf, "square_id").collect()}
    for i, cx, cy in centres:
        best = min(((((x - cx) ** 2 + (y - cy) ** 2) ** 0.5, sid) for sid, x, y in pts))
        assert got[i][0] == best[1] and got[i][1] == pytest.approx(best[0])


def test_geojson_awkward_features(spark):
    sq = [[0.0, 1.0], [1.0, 1.0], [1.0, 0.0], [0.0, 0.0]]
    hole = [[0.2, 0.8], [0.8, 0.8], [0.8, 0.2], [0.2, 0.2], [0.2, 0.8]]
    feats = [
        {"id": 0, "geometry": {"type": "Polygon", "coordinates": [sq + [sq[0]]]}, "properties": {"cellId": 1}},
        {"id": 1, "geometry": None, "properties": {"cellId": 2}},
        {"id": 2, "geometry": {"type": "Polygon", "coordinates": [sq + [sq[0]], hole]}, "properties": {"cellId": 3}},
        {"id": 3, "geometry": {"type": "Polygon", "coordinates": [sq]}, "properties": {"cellId": 4}},
        {"id": 4, "geometry": {"type": "Polygon", "coordinates": [list(reversed(sq)) + [sq[-1]]]},
         "properties": {"cellId": 5}},
    ]
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "grid.json"), "w") as f:
        json.dump({"type": "FeatureCollection", "features": feats}, f)
    grid = read_grid_geojson(spark, folder)
    flat = {r.square_id: r.coordinates for r in spatial.parse_grid(grid).collect()}
    assert set(flat) == {1, 3, 4, 5}
    assert len(flat[1]) == 8 and len(flat[3]) == 18 and len(flat[4]) == 6
    checks = {r.cell_id: r for r in spatial.geometry_check(grid).collect()}
    assert checks[1].valid and checks[1].closed and checks[1].clockwise and checks[1].area == pytest.approx(1.0)
    assert (checks[2].n_rings, checks[2].outer_vertices, checks[2].closed, checks[2].valid) == (0, 0, False, False)
    assert checks[3].n_rings == 2 and not checks[3].valid
    assert not checks[4].closed and not checks[4].valid
    assert checks[5].clockwise is False and not checks[5].valid
    # A sensor in the middle matches the cells whose corner lists hold at least eight numbers.
    sensors = spark.createDataFrame([(9, "S", "x", 0.5, 0.5)],
                                    "sensor_id bigint, sensor_street_name string, sensor_type string, sensor_lat double, sensor_long double")
    matched = {r.square_id for r in spatial.sensor_cell_matches(grid, sensors).collect()}
    assert matched == {1, 3, 5}


def test_cell_with_far_vertex_stays_cheap_and_exact(spark):
    # One cell has a corrupt vertex 150 degrees away; it must neither explode nor lose its matches.
    normal = rings([9.0, 45.002, 9.003, 45.002, 9.003, 45.0, 9.0, 45.0])
    corrupt = rings([9.0, 45.002, 159.0, 45.002, 9.003, 45.0, 9.0, 45.0])
    cdf = spark.createDataFrame([(1, normal), (2, corrupt)], "square_id bigint, rings array<array<array<double>>>")
    tiles = spatial.tiled_cells(cdf, "square_id").groupBy("square_id").count().collect()
    assert all(r["count"] <= 4 for r in tiles)
    pdf = spark.createDataFrame([(1, 9.001, 45.001), (2, 80.0, 45.0015)],
                                "sensor_id bigint, sensor_long double, sensor_lat double")
    got = {(r.square_id, r.sensor_id) for r in spatial.match_points(cdf, pdf, "square_id").collect()}
    quads = cdf.select("square_id", *quad_columns(F.col("rings")))
    brute = {(r.square_id, r.sensor_id) for r in
             quads.crossJoin(pdf).where(point_in_quad(F.col("sensor_long"), F.col("sensor_lat"))).collect()}
    assert got == brute and (2, 2) in got and (1, 1) in got


def _random_rect_cells(spark, seed, n=200):
    rnd = random.Random(seed)
    cells = []
    for i in range(n):
        x0, y0 = rnd.uniform(-0.05, 0.05), rnd.uniform(-0.05, 0.05)
        w, h = rnd.uniform(0.001, 0.004), rnd.uniform(0.001, 0.003)
        cells.append((i, rings([x0, y0 + h, x0 + w, y0 + h, x0 + w, y0, x0, y0])))
    pts = [(j, rnd.uniform(-0.055, 0.055), rnd.uniform(-0.055, 0.055)) for j in range(500)]
    return (spark.createDataFrame(cells, "square_id bigint, rings array<array<array<double>>>"),
            spark.createDataFrame(pts, "sensor_id bigint, sensor_long double, sensor_lat double"))


def test_matches_do_not_depend_on_tile_size(spark):
    cdf, pdf = _random_rect_cells(spark, 21)
    runs = [{(r.square_id, r.sensor_id) for r in spatial.match_points(cdf, pdf, "square_id", tile=t).collect()}
            for t in (0.0007, 0.005, 0.3)]
    assert runs[0] == runs[1] == runs[2] and len(runs[0]) > 20


def test_larger_buffer_loses_no_match_on_rectangular_cells(spark):
    cdf, pdf = _random_rect_cells(spark, 33)
    small = {(r.square_id, r.sensor_id) for r in
             spatial.match_points(cdf, pdf, "square_id", buffer_lon=0.0003, buffer_lat=0.0002).collect()}
    large = {(r.square_id, r.sensor_id) for r in
             spatial.match_points(cdf, pdf, "square_id", buffer_lon=0.0006, buffer_lat=0.0004).collect()}
    assert small <= large and len(large) > len(small)
