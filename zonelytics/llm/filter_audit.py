"""What each text filter removes, alone and behind the others, in every order they can be applied.

A document's filters are a mask of those it fails. Every mask is mapped to one
big integer whose 64-bit fields hold what happens to such a document at every
step of every order: kept, removed, or failing but removed before. The
integers of a part's documents add up to its whole audit, field by field; a
field counts documents, so it can't run over into the next.

Documents are counted per part, mask and label before their integers are
added, so a part of any size is a few hundred rows by then.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.shared import stored

#: What a field counts, for every step of every order.
OUTCOMES = ("kept", "removed", "redundant")


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: short, repetitive, capitals, symbols. Words end at ASCII white space."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def packed_outcomes(mask: int, orders: list[tuple[int, ...]]) -> int:
    """One integer with a field for every order, step and outcome; bit f of ``mask`` says that filter f fails."""
    fields = np.zeros((len(orders), len(orders[0]), len(OUTCOMES)), "<i8")
    for o, order in enumerate(orders):
        there = True
        for step, f in enumerate(order):
            fails = bool(mask >> f & 1)
            fields[o, step] = there and not fails, there and fails, fails and not there
            there = there and not fails
    return int.from_bytes(fields.tobytes(), "little")


def unpacked(total: int, orders: list[tuple[int, ...]]) -> np.ndarray:
    """Counts by order, step and outcome."""
    shape = len(orders), len(orders[0]), len(OUTCOMES)
    return np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<i8").reshape(shape)


def failed(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], key: str, text: str, part: str) -> DataFrame:
    """(part, mask, good, toxic, n): documents by the filters they fail, the last bit for copies.

    A copy is a document whose text a smaller ``key`` has, anywhere in the table.
    """
    content = F.coalesce(text, F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    seen = docs.select(F.col(key).alias("id"), F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.sha2(content.cast("binary"), 256)).alias("text"))
    known = labels.groupBy(F.col(key).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    rows = stored(seen.join(known, "id", "left").fillna(False, ["good", "toxic"]), "filter-masks")
    # Every document counts as a copy at first; the first of each text is then moved.
    first = rows.groupBy("text").agg(F.min(F.struct("id", *kind)).alias("first")).select("first.*").groupBy(*kind).agg(
        F.count("*").alias("n"))
    copy = F.col("mask") + (1 << len(filters))
    moved = first.withColumn("n", -F.col("n")).withColumn("mask", copy)
    every = rows.groupBy(*kind).agg(F.count("*").alias("n")).withColumn("mask", copy)
    return every.unionByName(moved).unionByName(first).groupBy(*kind).agg(F.sum("n").alias("n")).where("n > 0")


def audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).

    One row for every part, order of the filters A to E and step. E fails copies
    of a text with a smaller ``key``; a row repeated under one key is a copy of
    the first. A null text is empty, a null part is the empty string, and
    documents without a label are neither good nor toxic. ``shapley`` sums what
    the step's filter removes over all orders.
    """
    filters = text_filters(F.coalesce(text, F.lit("")))
    names = [*filters, "E"]
    orders = list(permutations(range(len(names))))
    packed = [packed_outcomes(mask, orders) for mask in range(1 << len(names))]

    def count(group: pd.DataFrame) -> pd.DataFrame:
        whole = good = toxic = 0
        for mask, n, is_good, is_toxic in zip(*(group[c].tolist() for c in ("mask", "n", "good", "toxic"))):
            added = n * packed[mask]
            whole, good, toxic = whole + added, good + added * is_good, toxic + added * is_toxic
        kept, removed, redundant = np.moveaxis(unpacked(whole, orders), 2, 0)
        applied = np.array(orders)
        alone = np.array([group.loc[group["mask"] == 1 << f, "n"].sum() for f in range(len(names))])
        shapley = np.bincount(applied.ravel(), removed.ravel(), len(names)).astype(np.int64)
        columns = {
            "kept": kept, "removed": removed, "redundant": redundant, "unique_fails": alone[applied],
            "good_lost": unpacked(good, orders)[:, :, 1], "toxic_lost": unpacked(toxic, orders)[:, :, 1], "shapley": shapley[applied]}
        return pd.DataFrame({
            "part": group["part"].iloc[0], "filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], len(names)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)), **{name: c.ravel() for name, c in columns.items()}})

    return failed(docs, labels, filters, key, text, part).groupBy("part").applyInPandas(
        count, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
               "good_lost long, toxic_lost long, shapley long")
