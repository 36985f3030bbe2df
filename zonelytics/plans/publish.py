"""Publishing the zone reports and checking them against their table contracts.

The fact table is written first, so the five reports all read one consistent
snapshot and a lost executor never forces the activity scan to rerun. Each report then replaces its table, in a
fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.plans.zones import (
    RANKED_DDL,
    RANKED_REPORTS,
    REPORT_ORDER,
    UNDEFINED,
    UNDEFINED_DDL,
    top_zones,
    undefined_zones,
    zone_rollup,
)
from zonelytics.sources.sinks import replace_table, write_jdbc_table

UNION_COLUMNS = (
    "report", "position", "square_id", "coordinates", "total_concentration", "sensors_count", "sensors_type",
)


def report_tables(fact: DataFrame, k: int = 5) -> dict[str, DataFrame]:
    """The five report frames, keyed by table name in publication order."""
    # One row per measured cell: stored once, so the four rankings don't each roll the fact up.
    rolled = zone_rollup(fact).checkpoint(eager=True)
    out = {name: top_zones(rolled, is_work, polluted, k) for name, is_work, polluted in RANKED_REPORTS}
    out[UNDEFINED] = undefined_zones(fact)
    return {name: out[name] for name in REPORT_ORDER}


def publish(fact: DataFrame, out_dir: str | None = None, jdbc_url: str | None = None,
            jdbc_properties: dict | None = None, k: int = 5) -> dict[str, DataFrame]:
    """Write the five reports, each replacing its table, and return the stored tables.

    With ``jdbc_url`` the tables go to that database (``truncate`` keeps each
    table's declared column types); otherwise to catalog tables under ``out_dir``.
    """
    spark = fact.sparkSession
    stored = {}
    for name, df in report_tables(fact, k).items():
        if jdbc_url:
            write_jdbc_table(df, jdbc_url, name, jdbc_properties)
            stored[name] = spark.read.jdbc(jdbc_url, name, properties=jdbc_properties or {})
        else:
            stored[name] = replace_table(df, out_dir, name, UNDEFINED_DDL if name == UNDEFINED else RANKED_DDL)
    return stored


def reports_union(stored: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """All five reports as one frame; ranked rows carry their 1-based position."""
    parts = []
    polluted = {name: p for name, _, p in RANKED_REPORTS}
    for name, df in stored.items():
        if name == UNDEFINED:
            parts.append(
                df.select(
                    F.lit(name).alias("report"),
                    F.lit(None).cast("int").alias("position"),
                    F.col("square_id").cast("int"),
                    F.col("coordinates").cast("array<float>"),
                    F.lit(None).cast("bigint").alias("total_concentration"),
                    F.lit(None).cast("bigint").alias("sensors_count"),
                    F.lit(None).cast("string").alias("sensors_type"),
                )
            )
        else:
            order = F.desc("total_concentration") if polluted[name] else F.asc("total_concentration")
            # A stored ranked report holds at most k rows.
            pos = F.row_number().over(Window.orderBy(order, F.asc("square_id"))).cast("int")
            parts.append(
                df.select(
                    F.lit(name).alias("report"),
                    pos.alias("position"),
                    F.col("square_id").cast("int"),
                    F.col("coordinates").cast("array<float>"),
                    F.col("total_concentration").cast("bigint"),
                    F.col("sensors_count").cast("bigint"),
                    F.col("sensors_type").cast("string"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and how many rows it holds."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(n).alias("table_name"), "rows_written")
             for n, df in stored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared ranges of the report tables' integer columns.
SMALLINT = (-32768, 32767)
INTEGER = (-2147483648, 2147483647)
COORDINATE_LIMIT = 100  # numeric(9, 7) holds absolute values below 100


def contract_check(stored: dict[str, DataFrame]) -> DataFrame:
    """Violations per report table and contract rule (zeros included)."""
    parts = []
    for name, df in stored.items():
        ranked = name != UNDEFINED
        sq = F.col("square_id")
        coords = F.col("coordinates")
        bad_elem = F.exists(coords, lambda e: e.isNull() | (F.abs(F.round(e.cast("double"), 7)) >= COORDINATE_LIMIT))
        rules = {
            "not_null_square_id": sq.isNull(),
            "range_square_id": ~sq.between(*SMALLINT),
            "not_null_coordinates": coords.isNull(),
            "range_coordinates": bad_elem,
        }
        if ranked:
            tc, sc, st = F.col("total_concentration"), F.col("sensors_count"), F.col("sensors_type")
            rules.update({
                "not_null_total_concentration": tc.isNull(),
                "range_total_concentration": ~tc.between(*INTEGER),
                "not_null_sensors_count": sc.isNull(),
                "range_sensors_count": ~sc.between(*SMALLINT),
                "not_null_sensors_type": st.isNull(),
            })
        counts = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(r) for r, c in rules.items()])
        dup = (
            df.where(sq.isNotNull()).groupBy("square_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unique_square_id"))
        )
        rule_names = list(rules) + ["unique_square_id"]
        # Two one-row aggregates stacked and summed: no join needed.
        both = counts.unionByName(dup, allowMissingColumns=True)
        summed = both.agg(*[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r in rule_names])
        parts.append(
            summed.select(
                F.lit(name).alias("table_name"),
                F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rule_names])),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
