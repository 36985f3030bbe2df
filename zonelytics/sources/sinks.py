"""Writers for published tables.

A report is replaced on every write, never appended to. Tables go either to a
JDBC database (``truncate`` keeps the declared table and its column types) or
to a database of the Spark catalog kept in a folder, whose tables are declared
once and refilled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     truncate: bool = True) -> None:
    """Replace the rows of a database table; with ``truncate`` its DDL survives."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true" if truncate else "false")
        .jdbc(url, table, properties=properties or {})
    )


def replace_table(df: DataFrame, root: str, table: str, columns: str) -> DataFrame:
    """Replace the rows of a catalog table and return the table.

    The table lies in ``<root>/<table>`` and belongs to a database named after
    ``root``. It is declared with ``columns`` when it is first written; later
    writes keep those types and cast rows to them.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    database = f"zonelytics_{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    location = root.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    name = f"{database}.{table}"
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=f"{root}/{table}", source="parquet", schema=StructType.fromDDL(columns))
    df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    return spark.table(name)


def work_folder(spark: SparkSession, name: str) -> str:
    """A folder for job outputs under the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder) from the
    session, so every executor sees the same storage.
    """
    import uuid

    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError(
            "set spark.checkpoint.dir to a shared folder, or pass an output path"
        )
    return f"{base.rstrip('/')}/zonelytics/{name}-{uuid.uuid4().hex[:12]}"
