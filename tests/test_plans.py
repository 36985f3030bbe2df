"""Physical-plan properties the jobs rely on at scale, and invariance under repartitioning."""

from pyspark.sql import functions as F

from tests.compare import _close, _norm
from zonelytics import queries as q
from zonelytics.operators import activity as act
from zonelytics.plans import ingest
from zonelytics.schemas import LEGEND_SCHEMA
from zonelytics.sources import readers as rd


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_classification_has_no_python_udf_and_no_unpartitioned_window(spark, sf001):
    plan = plan_text(q.classify_zones(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    assert "SinglePartition" not in plan.split("Subquery")[0]


def test_classification_subqueries_reuse_the_main_shuffle(spark, sf001):
    df = q.classify_zones(spark, sf001)
    df.collect()
    full = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReusedExchange" in full or "ReusedSubquery" in full


def scanned_tables(spark, df) -> list:
    """Files scanned by the final (adaptive) main plan, one entry per scan node."""
    import re

    df.collect()
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    tree = text.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    ids = re.findall(r"Scan parquet\s+\((\d+)\)", tree)
    out = []
    for i in ids:
        detail = text.split(f"({i}) Scan parquet")[1]
        out.append(re.search(r"Location: [^\[]*\[([^\]]*)\]", detail).group(1).rsplit("/", 1)[-1])
    return out


def test_fact_table_scans_activity_once(spark, sf001):
    # The plan whose rows the query writes as the fact table.
    df = q.zones.zone_sensor_fact(*q._fact_inputs(spark, sf001, q.DEFAULT_TZ, q.DECEMBER))
    tables = scanned_tables(spark, df)
    # The per-cell totals are snapshotted first, so the fact plan itself reads no activity.
    assert tables.count("cell_activity.parquet") <= 1, tables
    plan = plan_text(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(q.country_activity_totals(spark, sf001))
    assert "square_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def _rows(df):
    cols = df.columns
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=lambda r: tuple(_norm(v) for v in r))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    activity = rd.activity(spark, sf001)
    one = _rows(act.classify_zones(activity.coalesce(1)))
    many = _rows(act.classify_zones(activity.repartition(13)))
    assert one == many
    w1 = _rows(act.window_sums(activity.coalesce(1)))
    w2 = _rows(act.window_sums(activity.repartition(7, "country_code")))
    assert len(w1) == len(w2) and all(all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(w1, w2))


def test_a_busy_month_is_written_by_many_tasks(spark, tmp_path):
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    readings = spark.range(100_000, numPartitions=8).select(  # made-up readings of one month
        (F.col("id") % 50).alias("sensor_id"), F.lit("2019/12/01 10:00").alias("time_instant"),
        F.col("id").cast("string").alias("measurement"))
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        ingest.ingest_readings(readings, spark.createDataFrame([], LEGEND_SCHEMA), str(tmp_path))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(list((tmp_path / "readings" / "year=2019" / "month=12").glob("*.parquet"))) >= 4
