"""File readers round-trip the tables; areas, rollups and settings behave as documented."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import _close, _norm
from zonelytics.functions.geometry import quad_area, triangle_area
from zonelytics.operators import activity as act
from zonelytics.session import cluster_settings
from zonelytics import queries as q
from zonelytics.sources import readers as rd


def rows_of(df):
    cols = df.columns
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=lambda r: tuple(_norm(v) for v in r))


def assert_same(a, b):
    ra, rb = rows_of(a), rows_of(b.select(*a.columns))
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


def test_activity_tsv_round_trip(spark, odd_dir):
    table = rd.activity(spark, odd_dir)
    folder = os.path.join(tempfile.mkdtemp(), "activity")
    table.write.option("sep", "\t").option("nullValue", "").csv(folder)
    assert_same(table, rd.read_activity_tsv(spark, folder))


def test_legend_and_readings_csv_round_trip(spark, odd_dir):
    legend = rd.legend(spark, odd_dir)
    readings = rd.readings(spark, odd_dir)
    tmp = tempfile.mkdtemp()
    keep = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    legend.write.options(**keep).csv(os.path.join(tmp, "legend"))
    readings.write.options(**keep).csv(os.path.join(tmp, "readings"))
    assert_same(legend, rd.read_legend_csv(spark, os.path.join(tmp, "legend")))
    assert_same(readings, rd.read_readings_csv(spark, os.path.join(tmp, "readings")))


def test_delimited_text_keeps_awkward_fields(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "part-0.csv"), "w", newline="") as f:
        f.write('1,,""\n2," a, ""b"" ","two\nlines"\nx,\\ , 7 \n')  # made-up readings
    rows = {tuple(r) for r in rd.read_readings_csv(spark, folder).collect()}
    assert rows == {(1, None, ""), (2, ' a, "b" ', "two\nlines"), (None, "\\ ", " 7 ")}


def test_jobs_read_raw_files_like_tables(spark, sf0001):
    raw = tempfile.mkdtemp()
    rd.activity(spark, sf0001).write.option("sep", "\t").csv(f"{raw}/cell_activity.tsv")
    keep = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rd.legend(spark, sf0001).write.options(**keep).csv(f"{raw}/sensor_legend.csv")
    rd.readings(spark, sf0001).write.options(**keep).csv(f"{raw}/sensor_readings.csv")
    features = [{"id": r.feature_id, "properties": {"cellId": r.cell_id},
                 "geometry": r.coordinates and {"type": r.geometry_type, "coordinates": r.coordinates}}
                for r in rd.grid(spark, sf0001).collect()]
    with open(f"{raw}/city_grid.geojson", "w") as f:
        json.dump({"type": "FeatureCollection", "features": features}, f)
    assert_same(q.zone_pollution_reports(spark, sf0001), q.zone_pollution_reports(spark, raw))


def test_triangle_and_cell_areas(spark):
    row = spark.range(1).select(
        triangle_area((F.lit(0.0), F.lit(0.0)), (F.lit(10.0), F.lit(0.0)), (F.lit(0.0), F.lit(10.0))).alias("t"),
        quad_area((F.lit(0.0), F.lit(10.0)), (F.lit(10.0), F.lit(10.0)), (F.lit(10.0), F.lit(0.0)), (F.lit(0.0), F.lit(0.0))).alias("q"),
    ).first()
    assert row.t == 50.0 and row.q == 100.0


def test_working_time_rollup_and_sort(spark):
    windows = spark.createDataFrame(
        [(2, "2019-12-01 09:00:00", 5.0, True), (1, "2019-12-01 17:00:00", None, False),
         (1, "2019-12-01 01:00:00", 3.0, False), (1, "2019-12-01 09:00:00", 4.0, True)],
        "square_id int, window_start string, total_activity double, is_working_time boolean",
    ).withColumn("window_start", F.col("window_start").cast("timestamp_ntz"))
    got = {(r.square_id, r.is_working_time): r.total_activity for r in act.activity_by_working_time(windows).collect()}
    assert got == {(1, False): 3.0, (1, True): 4.0, (2, True): 5.0}
    order = [(r.square_id, r.window_start.hour) for r in act.sorted_windows(windows).collect()]
    assert order == [(1, 1), (1, 9), (1, 17), (2, 9)]


def test_cluster_settings_scale_with_input():
    small = cluster_settings(10 * 2**30, executor_cores=4, executors=10)
    large = cluster_settings(100 * 2**40, executor_cores=4, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 120
    assert int(large["spark.sql.shuffle.partitions"]) == 12000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
