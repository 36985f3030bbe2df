"""Training shards that all have the mixture of the whole corpus.

Proportional stratified interleaving: the rows of every source are shuffled by
a seeded hash and ranked; a row's fractional rank is its place within its
source between 0 and 1. Sorting all rows by fractional rank interleaves the
sources in proportion everywhere, so the sorted order can be cut into shards
whose row counts differ by one at most and whose mixtures agree.

No rank is taken over a whole source or the whole table in one task. Ranks are
taken inside hash ranges of a source and fractional ranks inside equal slices
of the order; how many rows come before each follows from counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.llm.shared import broadcast_if_small, stored


def interleave(docs: DataFrame, shards: int, source: str = "source", seed: int = 0, rows_per_task: int = 5000) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard, without gaps from 0.

    Rows without a source form a source of their own. The shuffle is a hash of
    all columns, so that a repeated task gives the same ranks and rows that
    share an id do not pile up. Columns named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    mixed = F.xxhash64(F.lit(seed), *columns)
    shuffled = F.shiftrightunsigned(mixed, 32)  # 0 to 2^32 - 1
    n = docs.count()
    slices = max(1, math.ceil(n / rows_per_task))
    rows = docs.withColumns({"_of": F.xxhash64(F.lit(seed), F.col(source)), "_at": mixed,
                             "_range": F.shiftright(shuffled * slices, 32)})

    sizes = stored(rows.groupBy("_of", "_range").agg(F.count("*").alias("n")), "source-ranges")
    of = Window.partitionBy("_of")
    before = sizes.select("_of", "_range", (F.sum("n").over(of.orderBy("_range")) - F.col("n")).alias("_before"),
                          F.sum("n").over(of).alias("_total"))
    ranked = rows.join(broadcast_if_small(stored(before, "range-offsets")), ["_of", "_range"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(Window.partitionBy("_of", "_range").orderBy("_at")))

    # Rank r of T rows has fractional rank (2r - 1) / 2T; slice b of the order starts at b / slices.
    sliced = ranked.withColumn("_slice", F.expr(f"(2 * _rank - 1) * {slices} div (2 * _total)"))
    below = "(2 * _total * ({b}) + {s} - 1) div {s} div 2"  # ranks of a source in the slices before b
    held = F.expr(f"{below.format(b='_slice + 1', s=slices)} - {below.format(b='_slice', s=slices)}")
    # A source with fewer rows than there are slices lists only the slices that hold its rows.
    listed = F.expr(f"if(_total < {slices}, transform(sequence(1L, _total), r -> (2 * r - 1) * {slices} div (2 * _total)), "
                    f"sequence(0L, {slices - 1}L))")
    in_slice = (
        sizes.groupBy("_of").agg(F.sum("n").alias("_total")).select("_total", F.explode(listed).alias("_slice"))
        .groupBy("_slice").agg(F.sum(held).alias("n"))
    )
    # One narrow row for every ``rows_per_task`` rows.
    ahead = in_slice.select("_slice", (F.sum("n").over(Window.orderBy("_slice")) - F.col("n")).alias("_ahead"))
    order = Window.partitionBy("_slice").orderBy((F.col("_rank") - 0.5) / F.col("_total"), "_of", "_rank")
    placed = sliced.join(broadcast_if_small(stored(ahead, "slice-offsets")), "_slice").withColumn(
        "_place", F.col("_ahead") + F.row_number().over(order) - 1)
    return placed.withColumn("shard", F.expr(f"int(_place * {shards} div {max(n, 1)})")).select(
        *columns, "shard", F.expr(f"_place - (shard * {n}L + {shards - 1}) div {shards}").alias("slot"))
