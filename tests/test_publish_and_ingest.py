"""Publication is repeatable and ingestion quarantines exactly the invalid rows."""

import os
import tempfile

from zonelytics import queries as q
from zonelytics.plans import ingest
from zonelytics.plans.zones import FACT_TABLE, REPORT_ORDER, TOP_POLLUTED_WORK
from zonelytics.sources.sinks import replace_table

ACT_COLS = ("square_id int, time_interval bigint, country_code int, sms_in_activity float, sms_out_activity float, "
            "call_in_activity float, call_out_activity float, inet_traffic_activity float")


def test_republishing_leaves_the_same_tables(spark, sf0001):
    out = tempfile.mkdtemp()
    stored = lambda: {t: sorted(map(str, spark.read.parquet(f"{out}/{t}").collect())) for t in REPORT_ORDER}
    published = q.zone_pollution_reports(spark, sf0001, out_dir=out)
    before, rows = stored(), published.count()
    q.zone_pollution_reports(spark, sf0001, out_dir=out)
    assert stored() == before
    assert sorted(os.listdir(out)) == sorted((*REPORT_ORDER, FACT_TABLE))
    counts = {r.table_name: r.rows_written for r in q.publish_reports(spark, sf0001, out_dir=out).collect()}
    assert counts == {t: len(before[t]) for t in REPORT_ORDER}
    assert rows == sum(counts.values())


def test_a_report_table_keeps_its_declared_types(spark, sf0001):
    out = tempfile.mkdtemp()
    first = q.top_polluted_work(spark, sf0001, out_dir=out)
    types, rows = first.dtypes, first.collect()
    wider = spark.createDataFrame([(7, [1.0], 5, 1, "x")], "square_id bigint, coordinates array<double>, "
                                  "total_concentration int, sensors_count int, sensors_type string")
    refilled = replace_table(wider, out, TOP_POLLUTED_WORK, "square_id string")
    assert refilled.dtypes == types and [r.square_id for r in refilled.collect()] == [7]
    again = q.top_polluted_work(spark, sf0001, out_dir=out)
    assert (again.dtypes, again.collect()) == (types, rows)


def test_ingest_quarantines_invalid_rows_with_reasons(spark):
    nan = float("nan")
    rows = [
        (5, 1575158400000, 39, 1.0, None, None, None, None),      # valid
        (5, 1575158400000, 39, 1.0, None, None, None, None),      # exact copy, kept once
        (5, 1575158400000, 39, 2.0, None, None, None, None),      # same key, other values: kept
        (0, 1575158400000, 39, 1.0, None, None, None, None),      # unknown cell
        (10001, 1575158400000, 39, 1.0, None, None, None, None),  # unknown cell
        (6, 1575158400001, 39, 1.0, None, None, None, None),      # not on a slot
        (7, 1575158400000, 39, -1.0, None, None, None, None),     # negative
        (8, 1575158400000, 39, nan, None, None, None, None),      # NaN
    ]
    df = spark.createDataFrame(rows, ACT_COLS)
    out = tempfile.mkdtemp()
    stored = sorted(map(tuple, ingest.ingest_activity(df, out).collect()))
    assert sorted((r[0], r[3]) for r in stored) == [(5, 1.0), (5, 2.0)]
    reasons = sorted((r.square_id, r.reason) for r in spark.read.parquet(os.path.join(out, "activity_quarantine")).collect())
    assert reasons == [(0, "unknown_cell"), (6, "bad_slot"), (7, "bad_value"), (8, "bad_value"), (10001, "unknown_cell")]
    # Running again over the same input rewrites the same table.
    again = ingest.ingest_activity(df, out)
    assert sorted(map(tuple, again.collect())) == stored


def test_readings_ingest_uses_each_sensors_format(spark):
    legend = spark.createDataFrame(
        [(1, "S", 45.0, 9.0, "Ozone", "ug/m3", "YYYY/MM/DD"), (2, "S", 45.0, 9.0, "Ozone", "ug/m3", "YYYY/MM/DD HH24:MI")],
        "sensor_id bigint, sensor_street_name string, sensor_lat float, sensor_long float, sensor_type string, "
        "uom string, time_instant_format string",
    )
    readings = spark.createDataFrame(
        [(1, "2019/12/01", " 5 "), (1, "2019/12/01 10:00", "5"), (2, "2019/12/01 10:00", "1.5"),
         (2, "2019/12/01", "3"), (3, "2019/12/02 24:00", "1"), (3, "2019/12/02 23:00", "-2"), (3, "2019/12/02 22:00", "4")],
        "sensor_id bigint, time_instant string, measurement string",
    )
    out = tempfile.mkdtemp()
    got = sorted((r.sensor_id, str(r.reading_time), r.value) for r in ingest.ingest_readings(readings, legend, out).collect())
    assert got == [(1, "2019-12-01 00:00:00", 5.0), (2, "2019-12-01 10:00:00", 1.5), (3, "2019-12-02 22:00:00", 4.0)]
    bad = sorted((r.sensor_id, r.reason) for r in spark.read.parquet(os.path.join(out, "readings_quarantine")).collect())
    assert bad == [(1, "bad_time"), (2, "bad_time"), (3, "bad_time"), (3, "negative_value")]
