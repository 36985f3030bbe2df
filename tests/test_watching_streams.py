"""Streams that correct their log: several batches, late rows and a stop end like one pass over all rows."""

import os
import random
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tests.test_streaming import gather, one_file_per_batch, split_into_files
from zonelytics import queries as q
from zonelytics.schemas import ACTIVITY_CHANNELS, ARRIVALS_SCHEMA
from zonelytics.sources import readers as rd
from zonelytics.streaming import watch
from zonelytics.streaming.watch_sql import DELIVERY_TIMES_SQL, SILENT_CELLS_SQL

HOUR = 3_600_000
START = 1575158400000  # 2019-12-01 00:00 UTC


def _in_two_runs(spark, df, run, parts=3):
    """``run(source, out)`` once with all files but the last, and again, after that one has arrived, with all."""
    tmp = tempfile.mkdtemp()
    files = split_into_files(df, parts, tmp, "p")
    source = gather(files[:-1], os.path.join(tmp, "src"))
    run(source, os.path.join(tmp, "out"))
    later = gather(files[-1:], os.path.join(tmp, "later"))
    for name in os.listdir(later):
        os.link(os.path.join(later, name), os.path.join(source, f"z-{name}"))
    return run(source, os.path.join(tmp, "out"))


def test_silences_are_corrected_over_batches_and_a_stop(spark, sf0001):
    rows = rd.activity(spark, sf0001)
    log = _in_two_runs(spark, rows, lambda source, out: watch.stream_silent_cells(spark, source, out))
    assert assert_same_rows(log, duck(sf0001), SILENT_CELLS_SQL) > 0


def test_a_late_row_splits_an_open_silence(spark):
    def slots(*hours):  # made-up activity of cells 1 and 2
        return spark.createDataFrame([(cell, START + int(h * HOUR), 39, 1.0, None, None, None, None) for cell, h in hours],
                                     "square_id int, time_interval bigint, country_code int, sms_in_activity float, sms_out_activity "
                                     "float, call_in_activity float, call_out_activity float, inet_traffic_activity float")

    tmp, logs = tempfile.mkdtemp(), []
    for n, delivery in enumerate([slots((1, 0), (2, 20)), slots((1, 10), (1, 0)), slots((1, 15), (1, 5))]):
        delivery.coalesce(1).write.parquet(f"{tmp}/d{n}")
        gather([f"{tmp}/d{i}" for i in range(n, n + 1)], f"{tmp}/one{n}")
        os.makedirs(f"{tmp}/src", exist_ok=True)
        for name in os.listdir(f"{tmp}/one{n}"):
            os.link(f"{tmp}/one{n}/{name}", f"{tmp}/src/{n}-{name}")
        found = watch.stream_silent_cells(spark, f"{tmp}/src", f"{tmp}/out", min_silence_hours=6).collect()
        logs.append(sorted((r.square_id, round(r.hours, 2), r.silent_until is None) for r in found))
    assert logs == [[(1, 20.0, True)], [(1, 9.83, False), (1, 10.0, True)], []]


def test_delivery_times_match_whichever_side_comes_first(spark, sf0001):
    arrivals = rd.read_table(spark, sf0001, "activity_arrivals")
    tmp = tempfile.mkdtemp()
    log = gather(split_into_files(arrivals, 2, tmp, "l"), os.path.join(tmp, "log"))
    matched = _in_two_runs(spark, rd.activity(spark, sf0001), lambda source, out: watch.stream_delivery_times(spark, source, log, out))
    assert_same_rows(matched, duck(sf0001), DELIVERY_TIMES_SQL)


def test_deliveries_add_up_over_batches_and_a_repeated_batch(spark, tmp_path):
    # Made-up rows of cell 1 and their deliveries: the log runs ahead, and one row comes in two values.
    rows = [[], [(1, START, 39, 1.0), (1, START + HOUR, None, 1.0)], [(1, START, 39, 1.0), (1, START, 39, 2.0)], []]
    log = [[(0, START + 5, 1, START, 39), (1, START + 3, 1, START, 39)], [], [(2, START + 9, 1, START, 39)],
           [(3, START + HOUR, 1, START + HOUR, None)]]
    out = str(tmp_path / "out")

    def run():
        found = watch.stream_delivery_times(spark, str(tmp_path / "rows"), str(tmp_path / "log"), out).withColumns(
            {c: F.unix_millis(c) - START for c in ("first_arrived_at", "last_arrived_at")})
        return sorted((r.time_interval - START, r.sms_in_activity, r.first_arrived_at, r.last_arrived_at, r.deliveries) for r in found.collect())

    results = []
    for some, arrived in zip(rows, log):
        activity = spark.createDataFrame(some, "square_id int, time_interval bigint, country_code int, sms_in_activity float")
        activity.coalesce(1).write.mode("append").parquet(str(tmp_path / "rows"))
        spark.createDataFrame(arrived, ARRIVALS_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        results.append(run())
        last = max((tmp_path / "out" / "_checkpoint" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
        for noted in (last, last.with_name(f".{last.name}.crc")):
            noted.unlink()  # as if the stream had stopped before it noted the batch as done
        assert run() == results[-1]
    assert results == [
        [], [(0, 1.0, 3, 5, 2), (HOUR, 1.0, None, None, 0)],
        [(0, 1.0, 3, 9, 3), (0, 2.0, 3, 9, 3), (HOUR, 1.0, None, None, 0)],
        [(0, 1.0, 3, 9, 3), (0, 2.0, 3, 9, 3), (HOUR, 1.0, HOUR, HOUR, 1)],
    ]


def test_deliveries_are_matched_in_one_shuffle_and_one_sort(spark, tmp_path):
    seen = spark.range(1000).selectExpr(
        "int(id % 7) square_id", f"{START} + id * 600000 time_interval", "39 country_code",
        *(f"float(id) {c}" for c in ACTIVITY_CHANNELS), "id % 2 = 0 received", "id first", "id last", "bigint(null) deliveries")
    matched = watch.match_deliveries(seen, F.lit(0))
    matched.collect()
    plan = matched._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange rangepartitioning") == plan.count("Exchange ") == plan.count(" Sort [") == 1


def alarms(series):
    """The alarm rule with means and deviations worked out anew for every value."""
    seen, up, down, found = [], 0.0, 0.0, []
    for time, x in series:
        s = statistics.stdev(seen) if len(seen) >= 20 else 0
        if s > 1e-9:
            z = (x - statistics.fmean(seen)) / s
            up, down = max(0, up + z - 0.5), max(0, down - z - 0.5)
            if max(up, down) > 5:
                found.append((time, "up" if up > 5 else "down", round(max(up, down), 6)))
                seen, up, down = [], 0.0, 0.0
                continue
        seen.append(x)
    return found


def test_drift_alarms_follow_the_rule():
    rng = random.Random(6)
    series = [(i, rng.gauss(10 + (i // 60) * 4 * (-1) ** (i // 120), 2)) for i in range(600)] + [(600 + i, 5.0) for i in range(50)]
    found = [(t, d, round(s, 6)) for t, d, s in watch.drift_alarms(*zip(*series))]
    assert found == alarms(series) and {d for _, d, _ in found} == {"up", "down"}


@pytest.mark.parametrize("dataset", ["sf001", "odd_dir"])
def test_drift_of_late_and_repeated_readings(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    readings, legend = rd.readings(spark, data_dir), rd.legend(spark, data_dir)
    found = _in_two_runs(spark, readings.unionByName(readings.where(F.col("sensor_id") % 3 == 0)),
                         lambda source, out: watch.stream_sensor_drift(spark, source, legend, out), parts=4)
    series = {}
    for r in q.ingest_sensor_readings(spark, data_dir).collect():
        series.setdefault(r.sensor_id, {}).setdefault(r.reading_time, []).append(r.value)
    expected = {(sensor, *alarm) for sensor, at in series.items()
                for alarm in alarms([(t, statistics.fmean(at[t])) for t in sorted(at)])}
    assert {(r.sensor_id, r.reading_time, r.direction, round(r.score, 6)) for r in found.collect()} == expected != set()
