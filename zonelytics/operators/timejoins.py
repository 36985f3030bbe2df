"""Joins of two tables along time: the latest earlier row, and overlapping intervals.

Times are epoch milliseconds. Both joins cut time into tiles and work tile by
tile, so one busy key is spread over many tasks and no row meets all rows of
its key. The columns of the two sides must differ in name, except for ``on``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
#: Tile lengths for intervals; each interval is dealt out by the shortest that is no shorter than itself.
TILES = (2 * HOUR_MS, 16 * HOUR_MS, 6 * DAY_MS, 48 * DAY_MS, 400 * DAY_MS)


def asof_join(left: DataFrame, right: DataFrame, on: list[str], left_time: str, right_time: str,
              block_ms: int = 7 * DAY_MS) -> DataFrame:
    """Every row of ``left`` with the row of ``right`` that is latest at or before it, or nulls if there is none.

    Both sides are put in one order within blocks of ``block_ms``, where each
    left row takes the last right row before it. Where its block has none yet,
    it takes the last one of the key's earlier blocks, found among one row per
    block. Of several right rows with one key and time, the largest counts.
    Rows whose key or time is null match nothing.
    """
    key = [F.col(c) for c in on]
    given = F.struct(*(F.col(c) for c in right.columns if c not in on))
    keyed = right.where(F.col(right_time).isNotNull())
    for c in on:
        keyed = keyed.where(F.col(c).isNotNull())
    events = keyed.select(*key, F.col(right_time).alias("_at"), F.lit(None).alias("_left"), given.alias("_right")).unionByName(
        left.select(*key, F.col(left_time).alias("_at"), F.struct(*left.columns).alias("_left"), F.lit(None).alias("_right")))
    # One shuffle serves the windows, the blocks' last rows and their join.
    events = events.withColumn("_block", F.floor(F.col("_at") / block_ms)).repartition(*on, "_block")
    order = Window.partitionBy(*on, "_block").orderBy("_at", F.col("_left").isNotNull(), "_right")
    here = F.last("_right", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    lasts = events.groupBy(*on, "_block").agg(F.max(F.when(F.col("_right").isNotNull(), F.struct("_at", "_right"))).alias("_last"))
    earlier = Window.partitionBy(*on).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*on, "_block", F.last("_last", ignorenulls=True).over(earlier)["_right"].alias("_carried"))
    matched = events.withColumn("_here", here).where(F.col("_left").isNotNull()).join(carried, [*on, "_block"], "left")
    return matched.withColumn("_found", F.coalesce("_here", "_carried")).select("_left.*", *(
        F.col("_found")[c].alias(c) for c in right.columns if c not in on))


def _tiles(start: Column, end: Column, length: Column) -> Column:
    """Tiles of ``length`` that the interval from ``start`` to ``end``, end not included, reaches."""
    return F.sequence(F.floor(start / length), F.floor((end - 1) / length))


def _own_level(start: Column, end: Column) -> Column:
    fits = [F.when(end - start <= tile, F.lit(level)) for level, tile in enumerate(TILES)]
    return F.coalesce(*fits, F.lit(len(TILES) - 1))


def overlap_join(left: DataFrame, right: DataFrame, on: list[str], left_span: tuple[str, str],
                 right_span: tuple[str, str]) -> DataFrame:
    """All pairs of rows with equal ``on`` whose intervals share more than a moment.

    A span names the columns with an interval's start and end; the end isn't
    part of it, and an interval without length matches nothing. An interval
    belongs to the tile length that suits its own length. It meets shorter
    intervals in its own tiles and longer ones in theirs, so a long interval
    costs no more rows than a short one, and short ones never meet in tiles
    much longer than they are. A pair is kept only in the tile where the later
    of the two begins.
    """
    length = F.element_at(F.array(*map(F.lit, TILES)), F.col("_level") + 1)

    def dealt(rows: DataFrame, span: tuple[str, str], levels) -> DataFrame:
        start, end = F.col(span[0]), F.col(span[1])
        raised = rows.where(start < end).withColumn("_own", _own_level(start, end))
        return raised.withColumn("_level", F.explode(levels(F.col("_own")))).withColumn(
            "_tile", F.explode(_tiles(start, end, length))).drop("_own")

    top = F.lit(len(TILES) - 1)
    own = lambda level: F.array(level)
    upwards = lambda level: F.sequence(level, top)
    above = lambda level: F.when(level < top, F.sequence(level + 1, top)).otherwise(F.array().cast("array<int>"))
    at = [*on, "_level", "_tile"]
    pairs = dealt(left, left_span, own).join(dealt(right, right_span, upwards), at).unionByName(
        dealt(left, left_span, above).join(dealt(right, right_span, own), at))
    later = F.greatest(left_span[0], right_span[0])
    return pairs.where(
        (later < F.least(left_span[1], right_span[1])) & (F.floor(later / length) == F.col("_tile"))).drop("_level", "_tile")
