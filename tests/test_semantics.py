"""Edge cases of windows, the work-zone rule, reading parsing, rankings and publication."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from zonelytics.operators import activity as act
from zonelytics.operators import pollution as pol
from zonelytics.plans import analysis, publish, zones
from zonelytics.sources.sinks import replace_table

ACT_COLS = ("square_id int, time_interval bigint, country_code int, sms_in_activity float, sms_out_activity float, "
            "call_in_activity float, call_out_activity float, inet_traffic_activity float")
READ_COLS = "sensor_id bigint, time_instant string, measurement string"
FACT_COLS = "square_id int, is_work_square boolean, coordinates array<float>, sum_measurement bigint, sensor_type string"


def ms(*args):
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_working_window_bounds(spark):
    times = [ms(2019, 12, 2, 8, 59, 59), ms(2019, 12, 2, 9), ms(2019, 12, 2, 16, 59, 59), ms(2019, 12, 2, 17)]
    df = spark.createDataFrame([(i + 1, t, 39, 1.0, 1.0, 1.0, 1.0, 1.0) for i, t in enumerate(times)], ACT_COLS)
    got = {r.square_id: r.is_working_time for r in act.window_sums(df).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False}


def test_working_window_follows_time_zone(spark):
    # 08:30 UTC is 09:30 in a UTC+1 zone.
    df = spark.createDataFrame([(1, ms(2019, 12, 2, 8, 30), 39, 1.0, 1.0, 1.0, 1.0, 1.0)], ACT_COLS)
    assert act.window_sums(df, "UTC").first().is_working_time is False
    row = act.window_sums(df, "Europe/Rome").first()
    assert row.is_working_time is True and row.window_start == dt.datetime(2019, 12, 2, 9)


def test_channel_null_in_whole_window_nulls_the_total(spark):
    t = ms(2019, 12, 2, 10)
    df = spark.createDataFrame(
        [(1, t, 39, 1.0, 1.0, 1.0, 1.0, None), (1, t + 600000, 39, 1.0, 1.0, 1.0, 1.0, None),
         (2, t, 39, 1.0, 1.0, 1.0, 1.0, None), (2, t + 600000, 39, 1.0, 1.0, 1.0, 1.0, 2.0)], ACT_COLS)
    got = {r.square_id: r.total_activity for r in act.window_sums(df).collect()}
    assert got == {1: None, 2: 10.0}


def test_work_rule_is_inclusive_and_null_is_residential(spark):
    totals = spark.createDataFrame(
        [(1, 10.0, 10.0), (2, 0.0, 30.0), (3, None, 20.0)],
        "square_id int, total_worktime_activity double, total_activity double",
    )
    got = {r.square_id: r.is_work_square for r in act.classify(totals).collect()}
    # Mean of totals is 20: 10 < 20 is residential; nothing reaches the mean except none here.
    assert got == {1: False, 2: False, 3: False}
    totals2 = spark.createDataFrame(
        [(1, 20.0, 20.0), (2, 0.0, 20.0), (3, None, 20.0)],
        "square_id int, total_worktime_activity double, total_activity double",
    )
    got2 = {r.square_id: r.is_work_square for r in act.classify(totals2).collect()}
    assert got2 == {1: True, 2: False, 3: False}


def test_decembers_of_all_years_merge_and_bad_rows_drop(spark):
    legend = spark.createDataFrame([(1, "S", 45.0, 9.0, "Ozone", "ug/m3", "YYYY/MM/DD HH24:MI")],
                                   "sensor_id bigint, sensor_street_name string, sensor_lat float, sensor_long float, "
                                   "sensor_type string, uom string, time_instant_format string")
    readings = spark.createDataFrame(
        [(1, "2012/12/01 10:00", "2"), (1, "2013/11/30 10:00", "100"), (1, "2013/12/31 23:00", "3"),
         (1, "2013/12/25", "50"), (1, "2013/12/25 24:00", "50"), (1, "x", "50"), (1, None, "50"),
         (1, "2013/12/02 01:00", "1.5"), (1, "2013/12/02 02:00", ""), (1, "2013/12/02 03:00", "7 "),
         (1, "2013/12/02 04:00", "-1")], READ_COLS)
    row = pol.sensor_pollution_stats(legend, readings).first()
    assert row.sum_measurement == 2 + 3 - 1


def test_whole_number_and_decimal_parsers(spark):
    from zonelytics.functions.parsing import parse_decimal_number, parse_whole_number

    df = spark.createDataFrame([("7",), ("1.5",), ("",), (" 12 ",), ("-999",), ("n/a",), (None,)], "v string")
    got = df.select(parse_whole_number(F.col("v")).alias("w"), parse_decimal_number(F.col("v")).alias("d")).collect()
    assert [r.w for r in got] == [7, None, None, None, -999, None, None]
    assert [r.d for r in got] == [7.0, 1.5, None, 12.0, -999.0, None, None]


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT_COLS)


def test_rollup_sums_substances_and_lists_types_in_code_point_order(spark):
    f = fact(spark, [(1, True, [1.0], 2, "b"), (1, True, [1.0], 3, "a "), (1, True, [1.0], 4, None),
                     (1, True, [1.0], 1, "b")])
    row = zones.zone_rollup(f).first()
    assert (row.total_concentration, row.sensors_count, row.sensors_type) == (10, 3, "a ,b,b")


def test_ties_at_the_cut_go_to_the_smaller_id_and_short_lists_stay_short(spark):
    rows = [(i, True, [float(i)], t, "x") for i, t in [(9, 5), (3, 5), (4, 9), (5, 8), (6, 7), (7, 6), (8, 5)]]
    top = [r.square_id for r in zones.top_zones(zones.zone_rollup(fact(spark, rows)), True, True, 5).collect()]
    assert top == [4, 5, 6, 7, 3]
    few = fact(spark, [(i, False, [1.0], i, "x") for i in (1, 2, 3)])
    assert [r.square_id for r in zones.top_zones(zones.zone_rollup(few), False, False, 5).collect()] == [1, 2, 3]


def test_undefined_rows_repeat_per_null_sensor_and_measured_cell_still_ranks(spark):
    f = fact(spark, [(1, False, [1.0], None, "a"), (1, False, [1.0], None, "b"), (1, False, [1.0], 4, "c"),
                     (2, False, [2.0], None, None)])
    undefined = sorted(r.square_id for r in zones.undefined_zones(f).collect())
    assert undefined == [1, 1, 2]
    assert [r.square_id for r in zones.top_zones(zones.zone_rollup(f), False, True, 5).collect()] == [1]


def test_second_write_replaces_the_first(spark):
    root = tempfile.mkdtemp()
    replace_table(spark.createDataFrame([(1,), (2,)], "square_id int"), root, "T", "square_id int")
    stored = replace_table(spark.createDataFrame([(3,)], "square_id int"), root, "T", "square_id int")
    assert [r.square_id for r in stored.collect()] == [3]


def test_contract_check_counts_overflow_duplicates_and_nulls(spark):
    ranked = spark.createDataFrame(
        [(40000, [9.0], 1, 1, "x"), (5, [100.0], 2, 1, "x"), (5, None, None, 1, None)],
        "square_id int, coordinates array<float>, total_concentration bigint, sensors_count bigint, sensors_type string",
    )
    undefined = spark.createDataFrame([(1, [1.0, None])], "square_id int, coordinates array<float>")
    got = {(r.table_name, r.rule): r.violations for r in
           publish.contract_check({"R": ranked, zones.UNDEFINED: undefined}).collect()}
    assert got[("R", "range_square_id")] == 1
    assert got[("R", "unique_square_id")] == 2
    assert got[("R", "range_coordinates")] == 1
    assert got[("R", "not_null_coordinates")] == 1
    assert got[("R", "not_null_total_concentration")] == 1
    assert got[("R", "not_null_sensors_type")] == 1
    assert got[(zones.UNDEFINED, "range_coordinates")] == 1
    assert got[(zones.UNDEFINED, "unique_square_id")] == 0
    assert len([k for k in got if k[0] == zones.UNDEFINED]) == 5
    assert len([k for k in got if k[0] == "R"]) == 10


def test_exact_median_from_value_counts(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 10, 2), (2, 3, 3)], "k int, v int, w int")
    got = {r.k: r.median for r in pol.weighted_median(df, ["k"], "v", "w").collect()}
    assert got == {1: 6.0, 2: 3.0}


def test_values_with_a_final_line_break_are_reported_as_failures(spark):
    values = {"7": None, "7\n": "value_padded", " 7": "value_padded", "1.5": "value_decimal", "1.5\n": "value_other", "\n": "value_empty"}
    rows = spark.createDataFrame([(i, "2019/12/01 10:00", v) for i, v in enumerate(values)],
                                 "sensor_id bigint, time_instant string, measurement string")
    found = {r.sensor_id: r.reason for r in pol.readings_parse_failures(rows).collect()}
    assert found == {i: reason for i, reason in enumerate(values.values()) if reason}


def test_correlation_is_null_where_all_cells_have_the_same_value(spark):
    totals = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 4.0, 7.0)],
                                   "square_id int, total_activity double, total_worktime_activity double")
    conc = spark.createDataFrame(
        [(cell, True, substance, "ug", value) for substance, values in (("Ozono", (5, 5, 5)), ("Benzene", (3, 5, 9)))
         for cell, value in enumerate(values, 1)],
        "square_id int, is_work_square boolean, sensor_type string, uom string, total_concentration bigint")
    found = {r.substance: r for r in analysis.activity_pollution_correlation(totals, conc).collect()}
    assert found["ozono"][1:] == (3, None, None)
    assert found["benzene"].pearson_total == pytest.approx(1.0) and found["benzene"].pearson_work is None
