"""Removal of lines that many documents share, over levelled sorted runs of line hashes.

Every batch of documents adds one run: a table sorted by line hash with the
number of documents that hold the line and the largest document key among
them. When a level has collected ``fanout`` runs they are merged into one run
of the next level, so a line is rewritten only a logarithmic number of times
however many batches arrive. Documents are then merge-joined with the runs:
a line held by enough documents goes from all of them but the one with the
largest key.

A line's identity is the line without white space at either end and with A-Z
in lower case; lines shorter than ``min_chars`` always stay. A null text counts
as one empty line and stays null. Rows that share a key are one document; rows
without a key keep every line and count for none.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from zonelytics.llm.shared import broadcast_if_small, stored

SPACE = " \t\n\v\f\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of a line's identity; None for a line too short to judge."""
    bare = line.strip(SPACE)
    return xxh3_128_digest(bare.encode().lower()) if len(bare) >= min_chars else None


def line_hashes(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 20) -> DataFrame:
    """One row (doc, line) for every document and distinct line hash in it."""

    def split(batches):
        for batch in batches:
            owners, lines = [], []
            for i, whole in enumerate(batch.column(1).to_pylist()):
                found = {line_key(x, min_chars) for x in whole.split("\n")} - {None}
                owners += [i] * len(found)
                lines += found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(lines, pa.binary())], ["doc", "line"])

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).dropna()
    schema = T.StructType([T.StructField("doc", docs.schema[key].dataType), T.StructField("line", T.BinaryType())])
    return rows.mapInArrow(split, schema)


class LineRuns:
    """Levelled sorted runs of (line, docs, last): how many documents hold a line, and the largest key."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    @staticmethod
    def _run(entries: DataFrame) -> DataFrame:
        merged = entries.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
        return stored(merged.sortWithinPartitions("line"), "line-run")

    def add(self, lines: DataFrame, level: int = 0) -> None:
        """Add the lines of new documents (columns doc, line) as a run; merge levels that are full.

        Repeated rows count once; all rows of a document must come in one call.
        """
        self._place(self._run(lines.select("doc", "line").distinct().select("line", F.lit(1).cast("long").alias("docs"), F.col("doc").alias("last"))), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(run)
        if len(runs) == self.fanout:
            self.levels[level] = []
            self._place(self._run(_union(runs)), level + 1)

    def shared(self, min_docs: int) -> DataFrame:
        """Lines held by at least ``min_docs`` documents over all runs: (line, last)."""
        runs = [run for level in self.levels for run in level]
        entries = runs[0] if len(runs) == 1 else _union(runs).groupBy("line").agg(
            F.sum("docs").alias("docs"), F.max("last").alias("last"))
        return entries.where(F.col("docs") >= min_docs).select("line", "last")


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for f in rest:
        first = first.unionByName(f)
    return first


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 3,
                      min_chars: int = 20, batches: int = 4) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    The documents enter the runs in ``batches`` deliveries, dealt by a hash of
    their key. A column called n_lines or n_dropped is replaced.
    """
    lines = stored(line_hashes(docs, key, text, min_chars), "line-hashes")
    runs = LineRuns()
    for n in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc"), F.lit(batches)) == n))
    common = broadcast_if_small(stored(runs.shared(min_docs), "shared-lines"))
    gone = stored(
        lines.join(common, "line").where(F.col("doc") < F.col("last"))
        .groupBy("doc").agg(F.collect_list("line").alias("_gone")), "dropped-lines")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, drop in zip(texts, gone):
            if whole is None or drop is None:
                rows.append((whole, 1 if whole is None else whole.count("\n") + 1, 0))
                continue
            every, drop = whole.split("\n"), set(drop)
            kept = [x for x in every if line_key(x, min_chars) not in drop]
            rows.append(("\n".join(kept), len(every), len(every) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    # Always a merge join: the volume shuffled grows in step with the documents.
    joined = docs.join(gone.withColumnRenamed("doc", "_doc").hint("merge"), F.col(key) == F.col("_doc"), "left")
    return joined.withColumn("_clean", clean(F.col(text), F.col("_gone"))).withColumns({
        text: F.col("_clean.text"), "n_lines": F.col("_clean.n_lines"), "n_dropped": F.col("_clean.n_dropped"),
    }).drop("_clean", "_gone", "_doc")
