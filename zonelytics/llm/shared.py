"""Helpers the corpus operators share: stored intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.sources.sinks import work_folder

#: Narrow rows (a key and a few numbers) that may be sent to every executor: about 25 MB.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    What follows starts from the files, so a lost executor repeats no earlier
    work and every reader sees the same rows.
    """
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored, narrow table only when it has at most ``rows`` rows.

    A larger one is returned as it is and joins by shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df
