"""From raw documents to packed training sequences, one stored stage after another.

Stages, each working on all that the one before kept:

1. quality: documents that the line classifier rejects go.
2. shared lines: lines that many documents repeat stay in one of them.
3. near duplicates: one document of every group stays.
4. benchmark passages: documents that hold one go.
5. packing: the rest becomes sequences of 1024 tokens, related documents together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.llm import decontamination, line_dedup, packing, quality, simhash
from zonelytics.llm.shared import stored
from zonelytics.sources.readers import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return quality.score(docs, model, into="_quality").where(F.col("_quality") >= 0.5).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return line_dedup.drop_shared_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each is written as Parquet and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
