"""Streams and delivery merges end in the same state as the batch jobs.

Inputs are the small tables split by the test into several Parquet files, so
each stream runs several micro-batches; restarts and replays must neither lose
nor double-count rows.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import _close, _norm
from zonelytics import queries as q
from zonelytics.operators import activity as act
from zonelytics.operators import pollution as pol
from zonelytics.sources import readers as rd
from zonelytics.streaming import jobs, merge


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    """Several small batches, so that merging between batches is tested."""
    monkeypatch.setattr(jobs, "BYTES_PER_BATCH", 1)


def same_rows(a, b):
    cols = a.columns
    ra = sorted([tuple(r[c] for c in cols) for r in a.collect()], key=lambda r: tuple(_norm(v) for v in r))
    rb = sorted([tuple(r[c] for c in cols) for r in b.select(*cols).collect()], key=lambda r: tuple(_norm(v) for v in r))
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


def split_into_files(df, parts: int, folder: str, prefix: str):
    """Write ``df`` as ``parts`` files, one write each, so file order is delivery order."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"{prefix}-{i}")
        )
    return [os.path.join(folder, f"{prefix}-{i}") for i in range(parts)]


def gather(paths, dest):
    """Move written part files into one flat source folder, in order."""
    os.makedirs(dest, exist_ok=True)
    n = 0
    for p in paths:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(dest, f"part-{n:04d}.parquet"))
                n += 1
                os.utime(os.path.join(dest, f"part-{n - 1:04d}.parquet"), (1_000_000 + n, 1_000_000 + n))
    return dest


@pytest.fixture(scope="module")
def activity_small(spark, sf0001):
    return rd.activity(spark, sf0001)


def test_stream_window_sums_equal_batch_over_several_batches(spark, activity_small):
    tmp = tempfile.mkdtemp()
    src = gather(split_into_files(activity_small, 3, tmp, "a"), os.path.join(tmp, "src"))
    out = jobs.stream_window_sums(spark, src, os.path.join(tmp, "out"))
    same_rows(out, act.window_sums(activity_small))
    assert len(os.listdir(os.path.join(tmp, "out", "windows", "partials"))) >= 3


def test_stream_restart_resumes_without_double_counting(spark, activity_small):
    tmp = tempfile.mkdtemp()
    parts = split_into_files(activity_small, 3, tmp, "a")
    src = os.path.join(tmp, "src")
    gather(parts[:2], src)
    jobs.stream_window_sums(spark, src, os.path.join(tmp, "out"))
    # More files arrive after a stop; the restart continues from the checkpoint.
    later = os.path.join(tmp, "later")
    gather(parts[2:], later)
    for f in os.listdir(later):
        os.link(os.path.join(later, f), os.path.join(src, "z-" + f))
    out = jobs.stream_window_sums(spark, src, os.path.join(tmp, "out"))
    same_rows(out, act.window_sums(activity_small))


def test_replayed_delivery_changes_nothing(spark, activity_small):
    root = tempfile.mkdtemp()
    first, second = activity_small.randomSplit([0.5, 0.5], seed=7)
    merge.merge_activity_windows(first, "d1", root)
    merge.merge_activity_windows(second, "d2", root)
    merge.merge_activity_windows(first, "d1", root)
    same_rows(merge.stored_window_sums(spark, root), act.window_sums(activity_small))


def test_stream_daily_activity_equals_batch(spark, activity_small):
    tmp = tempfile.mkdtemp()
    src = gather(split_into_files(activity_small, 3, tmp, "a"), os.path.join(tmp, "src"))
    out = jobs.stream_daily_activity(spark, src, os.path.join(tmp, "out"))
    same_rows(out, act.daily_activity(activity_small))


def test_stream_labels_equal_batch_classification(spark, activity_small):
    tmp = tempfile.mkdtemp()
    src = gather(split_into_files(activity_small, 3, tmp, "a"), os.path.join(tmp, "src"))
    out = jobs.stream_zone_labels(spark, src, os.path.join(tmp, "out"))
    same_rows(out, act.classify_zones(activity_small))


def test_readings_dedup_passes_each_row_once(spark, sf001):
    readings = rd.readings(spark, sf001)
    tmp = tempfile.mkdtemp()
    # The second delivery re-sends a copy of part of the first.
    paths = split_into_files(readings, 2, tmp, "r")
    resent = readings.sample(fraction=0.3, seed=3)
    resent.coalesce(1).write.parquet(os.path.join(tmp, "resent"))
    src = gather(paths + [os.path.join(tmp, "resent")], os.path.join(tmp, "src"))
    out = jobs.stream_readings_dedup(spark, src, os.path.join(tmp, "out"))
    same_rows(out, readings.distinct())


def test_december_totals_stream_counts_copies_once(spark, sf001):
    readings = rd.readings(spark, sf001)
    legend = rd.legend(spark, sf001)
    tmp = tempfile.mkdtemp()
    paths = split_into_files(readings, 2, tmp, "r")
    readings.sample(fraction=0.5, seed=5).coalesce(1).write.parquet(os.path.join(tmp, "resent"))
    src = gather(paths + [os.path.join(tmp, "resent")], os.path.join(tmp, "src"))
    out = jobs.stream_december_totals(spark, src, legend, os.path.join(tmp, "out"))
    expected = pol.sensor_pollution_stats(legend, readings.distinct()).select("sensor_id", "sum_measurement")
    same_rows(out, expected)


def test_month_totals_merge_keeps_largest_value_once(spark):
    root = tempfile.mkdtemp()
    d1 = spark.createDataFrame(
        [(1, "2019/12/01 10:00", "5"), (1, "2019/12/01 11:00", "x"), (2, "2018/12/31 23:00", "7")],
        "sensor_id bigint, time_instant string, measurement string",
    )
    # A late delivery re-sends one reading with a larger value and adds one more.
    d2 = spark.createDataFrame(
        [(1, "2019/12/01 10:00", "9"), (1, "2019/12/02 00:00", "1")],
        "sensor_id bigint, time_instant string, measurement string",
    )
    merge.merge_sensor_months(d1, "a", root)
    merge.merge_sensor_months(d2, "b", root)
    merge.merge_sensor_months(d1, "a", root)
    got = {(r.sensor_id, r.year, r.month): (r.total, r.readings) for r in merge.stored_sensor_months(spark, root).collect()}
    assert got == {(1, 2019, 12): (10, 3), (2, 2018, 12): (7, 1)}


@pytest.mark.parametrize("files", [1, 3])
def test_late_audit_counts_rows_behind_event_time(spark, files):
    hour = 3600000
    base = 1575158400000  # 2019-12-01 00:00 UTC
    deliveries = [(1, i, i + 1) for i in range(30)]  # cell, slot hour, delivery hour
    deliveries += [(1, 0, 31), (2, 2, 32), (2, 25, 33)]  # the last one's window is still open
    rows = [(n, base + at * hour, cell, base + slot * hour, 39) for n, (cell, slot, at) in enumerate(deliveries)]
    tmp, parts, size = tempfile.mkdtemp(), [], -(-len(rows) // files)
    for i in range(0, len(rows), size):
        parts.append(f"{tmp}/d{i}")
        spark.createDataFrame(rows[i:i + size][::-1], "arrival_id bigint, arrived_at bigint, square_id int, "
                              "time_interval bigint, country_code int").coalesce(1).write.parquet(parts[-1])
    out = jobs.stream_late_activity_audit(spark, gather(parts, f"{tmp}/src"), f"{tmp}/out").collect()
    assert {(r.square_id, str(r.day)): (r.late_rows, r.max_hours_behind) for r in out} == {
        (1, "2019-12-01"): (1, 29.0), (2, "2019-12-01"): (1, 27.0)}


def _as_folders(spark, data_dir, *tables):
    """The tables as folders of several part files, as Spark writes them."""
    root = tempfile.mkdtemp()
    for t in tables:
        spark.read.parquet(f"{data_dir}/{t}.parquet").repartition(3).write.parquet(f"{root}/{t}.parquet")
    return root


def _rows(df):
    return sorted((tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_stream_queries_read_folder_tables(spark, sf0001):
    data = _as_folders(spark, sf0001, "cell_activity", "sensor_readings", "sensor_legend")
    assert _rows(q.stream_activity_window_sums(spark, data)) == _rows(q.activity_window_sums(spark, sf0001))
    assert _rows(q.stream_classify_zones(spark, data)) == _rows(q.classify_zones(spark, sf0001))
    assert _rows(q.stream_sensor_december_totals(spark, data)) == _rows(q.stream_sensor_december_totals(spark, sf0001)) != []


def test_two_deliveries_add_up_and_repeats_change_nothing(spark, sf0001):
    activity = spark.read.parquet(f"{sf0001}/cell_activity.parquet")
    halves, out = [tempfile.mkdtemp() for _ in range(2)], tempfile.mkdtemp()
    for n, half in enumerate(halves):
        activity.where(F.pmod("square_id", F.lit(2)) == n).write.parquet(f"{half}/cell_activity.parquet")
    for half in (*halves, halves[0]):
        stored = q.upsert_activity_window_sums(spark, half, out)
    assert _rows(stored) == _rows(q.activity_window_sums(spark, sf0001))


def test_equal_rows_of_two_deliveries_count_twice(spark, sf0001, tmp_path):
    activity = spark.read.parquet(f"{sf0001}/cell_activity.parquet")
    for name in ("monday", "tuesday"):
        activity.write.parquet(f"{tmp_path}/{name}/cell_activity.parquet")
    for name in ("monday", "tuesday", "monday"):
        stored = q.upsert_activity_window_sums(spark, f"{tmp_path}/{name}", str(tmp_path / "out"))
    assert _rows(stored) == _rows(act.window_sums(activity.unionByName(activity)))
