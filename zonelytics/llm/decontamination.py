"""Benchmark decontamination by spaced-seed hashing, tolerant of replaced words.

Texts become lower-cased words (runs of letters and digits). A seed is the hash
of the words that a fixed mask selects from a short window; the positions that
the mask leaves out may differ. Two masks together find every passage of 16
words with at most three words replaced; shorter items have further masks, so
that each is found with up to a fifth of its words replaced. Documents and
benchmark items meet on equal seeds; around each hit the aligned words are
compared, and an overlap counts when some window of ``window`` words (or the
whole item, if shorter) agrees in at least ``similarity`` of its words.

Texts and items that repeat a word or a phrase over and over meet on the same
seed at every position. Positions whose surrounding words are equal would be
compared with equal results, so each is compared once per document and item.

Everything runs as built-in Spark expressions. The benchmark's seeds go to the
executors in blocks of a fixed number of rows, however large the benchmark is.
Null and empty texts match nothing. An item of one to four words matches every
exact copy, common phrases included.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.shared import broadcast_if_small, stored

#: Word positions that count, 1, or are ignored, 0, with the words of the longest item that needs the mask.
MASKS = {
    "11100010011": math.inf, "11010111": math.inf, "111011": 15, "1100111": 14, "11111": 14,
    "1111": 9, "11011": 7, "10111": 5, "11101": 5, "111": 3, "11": 2, "1": 1,
}
SEEDS_PER_BLOCK = 500_000


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _needed_masks(items: DataFrame) -> dict[str, float]:
    """The masks that ``items`` need by their lengths; texts are not searched for the others."""
    longest = max(n for n in MASKS.values() if n < math.inf)
    lengths = [r[0] for r in items.select(F.size("words")).where(F.size("words") <= longest).distinct().collect()]
    return {mask: most for mask, most in MASKS.items() if most == math.inf or any(len(mask) <= n <= most for n in lengths)}


def _seeds(words: DataFrame, masks: dict[str, float], *keep: str) -> DataFrame:
    """Every seed of column ``words``: (*keep, words, at, seed); the mask is part of the hash.

    A mask is left out for rows of more words than its number in ``masks``.
    """
    shortest = min(map(len, masks))
    at = words.where(F.size("words") >= shortest).select(
        *keep, "words", F.explode(F.sequence(F.lit(0), F.size("words") - shortest)).alias("at"))
    by_mask = [
        F.when((F.col("at") + len(mask) <= F.size("words")) & (F.size("words") <= F.lit(most)), F.xxhash64(
            F.lit(n), *(F.get("words", F.col("at") + i) for i, c in enumerate(mask) if c == "1")))
        for n, (mask, most) in enumerate(masks.items())
    ]
    return at.select(*keep, "words", "at", F.explode(F.array(*by_mask)).alias("seed")).where(F.col("seed").isNotNull())


def _around(window: int) -> dict[str, Column]:
    """``near``, the words from ``window`` before ``at`` to ``window`` after it; ``lack`` of them are missing at the start."""
    return {"lack": F.greatest(F.lit(window) - F.col("at"), F.lit(0)),
            "near": F.slice("words", F.greatest(F.col("at") - window, F.lit(0)) + 1, 2 * window)}


def find_leaks(docs: DataFrame, benchmark: DataFrame, keys: tuple[str, ...] = ("doc_id",), text: str = "text",
               item: str = "item_id", item_text: str = "text", window: int = 16, similarity: float = 0.8) -> DataFrame:
    """(*keys, ``item``, overlap): the best share of equal words between a document and an item it holds."""
    items = stored(
        benchmark.where(F.col(item).isNotNull())
        .select(F.col(item).alias("_item"), word_hashes(F.col(item_text)).alias("words")).distinct(), "benchmark-words")
    masks = _needed_masks(items)
    seeds = stored(
        _seeds(items, masks, "_item").withColumns(_around(window)).groupBy("seed", "_item", "lack", "near")
        .agg(F.min("at").alias("item_at")).select("seed", "_item", "item_at"), "benchmark-seeds")
    blocks = max(1, math.ceil(seeds.count() / SEEDS_PER_BLOCK))
    if blocks > 1:
        seeds = seeds.withColumn("block", F.pmod(F.hash("seed", "_item", "item_at"), F.lit(blocks)))

    rows = docs.select(*(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)), word_hashes(F.col(text)).alias("words"))
    owner = [f"_key{i}" for i in range(len(keys))]
    found = None
    for block in range(blocks):
        part = seeds.where(F.col("block") == block).drop("block") if blocks > 1 else seeds
        places = (
            _seeds(rows, dict.fromkeys(masks, math.inf), *owner)
            .join(F.broadcast(part.select("seed").distinct()), "seed", "left_semi")
            .select(*owner, "seed", *(c.alias(n) for n, c in _around(window).items())).distinct()
        )
        hits = places.join(F.broadcast(part), "seed").drop("seed")
        found = hits if found is None else found.unionByName(hits)

    n = F.least(F.lit(window), F.size("words"))
    compared = found.join(items, "_item").select(
        *owner, "_item", n.alias("n"),
        F.transform(F.sequence(F.lit(0), F.lit(2 * window - 1)), lambda i: F.coalesce(
            (F.get("near", i - F.col("lack")) == F.get("words", i - window + F.col("item_at"))).cast("int"), F.lit(0))
        ).alias("equal"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.lit(2 * window + 1) - F.col("n")),
        lambda i: F.aggregate(F.slice("equal", i, F.col("n")), F.lit(0), lambda a, b: a + b)))
    overlaps = compared.select(*owner, "_item", (best / F.col("n")).alias("overlap")).where(F.col("overlap") >= similarity)
    return overlaps.groupBy(*owner, "_item").agg(F.max("overlap").alias("overlap")).select(
        *(F.col(o).alias(k) for o, k in zip(owner, keys)), F.col("_item").alias(item), "overlap")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage. Equal texts share one verdict."""
    name = {"_text1": F.xxhash64(text), "_text2": F.hash(text)}
    leaks = stored(
        find_leaks(docs.select(text).withColumns(name), benchmark, tuple(name), text, **options)
        .select(*name).distinct(), "leaking-texts")
    return docs.withColumns(name).join(broadcast_if_small(leaks), list(name), "left_anti").drop(*name)
