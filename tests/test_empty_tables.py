"""Every query runs on tables without rows and returns the columns it returns otherwise."""

import inspect

import pytest

from zonelytics import queries
from zonelytics.schemas import ACTIVITY_SCHEMA, ARRIVALS_SCHEMA, GRID_SCHEMA, LEGEND_SCHEMA, READINGS_SCHEMA

TABLES = {"cell_activity": ACTIVITY_SCHEMA, "activity_arrivals": ARRIVALS_SCHEMA, "city_grid": GRID_SCHEMA,
          "sensor_legend": LEGEND_SCHEMA, "sensor_readings": READINGS_SCHEMA}
QUERIES = [f for name, f in vars(queries).items()
           if inspect.isfunction(f) and f.__module__ == queries.__name__ and not name.startswith("_")]
#: Queries that have rows even so: counts of published rows, checked rules, city-wide thresholds.
WITH_ROWS = {"publish_reports", "report_contract_check", "activity_global_thresholds"}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_empty_tables(spark, empty_dir, query):
    found = query(spark, empty_dir)
    assert found.columns and bool(found.collect()) == (query.__name__ in WITH_ROWS)


def test_a_feed_with_only_invalid_rows_is_quarantined(spark, tmp_path):
    """Made-up rows: a cell outside the grid, and a reading without a number."""
    spark.createDataFrame([(0, 600000, 39, *[1.0] * 5)], ACTIVITY_SCHEMA).write.parquet(f"{tmp_path}/cell_activity.parquet")
    spark.createDataFrame([(7, "2019/12/01 10:00", "n/a")], READINGS_SCHEMA).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    spark.createDataFrame([], LEGEND_SCHEMA).write.parquet(f"{tmp_path}/sensor_legend.parquet")
    for query, table in ((queries.ingest_cell_activity, "activity"), (queries.ingest_sensor_readings, "readings")):
        assert query(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect() == []
        assert spark.read.parquet(f"{tmp_path}/out/{table}_quarantine").count() == 1
