"""Near-duplicate embeddings by collision counting over one-dimensional projections.

Every vector is scaled to length one and projected onto random directions. Two
vectors within the wanted cosine fall within a window of each other in most
projections, unrelated ones in few. Pairs are counted window by window, centred
on one vector of the pair, and only those with enough collisions are checked by
their cosine in double precision. The window and the count follow from the
cosine: a pair exactly at the limit passes with probability ``recall``.

Vectors are counted against each other only where they meet: where they lie in
the same cells of several further projections at once. There are many such
keys, so that a pair at the limit shares one with probability ``recall``, and
the more vectors a label has, the more projections make up a key. A pair that
meets on several keys counts on the first. Equal vectors are reduced to one
beforehand, crowded keys are worked on in blocks of bounded size, and a block
yields link counts and a spanning set of links, never its pairs.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.shared import broadcast_if_small, stored
from zonelytics.operators.graph import connected_components

PROJECTIONS = 24
#: Half a window, in standard deviations of the difference of a pair at the limit.
WINDOW = 1.5
#: A cell of a key's projections, in distances of a pair at the limit.
CELL = 5.0
#: Projections that make up a key, at least; unrelated vectors then meet in about one of 16 pairs.
LEAST_CELLS = 7


def least_collisions(recall: float, projections: int = PROJECTIONS, window: float = WINDOW) -> int:
    """The largest count that a pair at the limit reaches with probability ``recall`` or more."""
    p, tail = math.erf(window / math.sqrt(2)), 0.0
    for count in range(projections, -1, -1):
        tail += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if tail >= recall:
            return count
    return 0


def same_cell(width: float) -> float:
    """Probability that two values lie in one cell of ``width`` standard deviations of their difference."""
    return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (1 - math.exp(-(width**2) / 2))


def key_sizes(vectors: int, apart: float, recall: float, block: int) -> tuple[int, int]:
    """(cells to a key, number of keys) for labels of up to ``vectors``.

    Unrelated vectors fill a key's group to about one ``block`` at most.
    """
    unrelated = same_cell(CELL * apart / math.sqrt(2))
    cells = max(LEAST_CELLS, math.ceil(math.log(max(vectors / block, 1)) / -math.log(unrelated)))
    return cells, math.ceil(math.log(1 - recall) / math.log(1 - same_cell(CELL) ** cells))


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(size).normal(size=(size, PROJECTIONS))


@lru_cache(8)
def _key_directions(size: int, cells: int, keys: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions, offsets in cells, and odd factors that turn the cells of a key into one number."""
    rng = np.random.default_rng([size, cells, keys])
    factors = rng.integers(0, 2**62, size=cells * keys) * 2 + 1
    return rng.normal(size=(size, cells * keys)), rng.random(cells * keys), factors


def meeting_keys(vector: np.ndarray, cells: int, keys: int, apart: float) -> np.ndarray:
    """The keys of a vector of length one."""
    to, offset, factors = _key_directions(len(vector), cells, keys)
    at = np.floor(vector @ to / (CELL * apart) + offset).astype(np.int64)
    return (at * factors).reshape(keys, cells).sum(axis=1)


def collisions(left: np.ndarray, right: np.ndarray, window: float) -> np.ndarray:
    """In how many projections, one a row, each value on the right lies within ``window`` of each on the left."""
    count = np.zeros((left.shape[1], right.shape[1]), np.int8)
    for a, b in zip(left, right):
        order = np.argsort(b)
        low, high = np.searchsorted(b[order], a - window), np.searchsorted(b[order], a + window)
        rank = np.argsort(order)
        count += (rank >= low[:, None]) & (rank < high[:, None])
    return count


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few (row, column) pairs that connect all that the true cells of a matrix connect."""
    reached = np.full(linked.shape[1], -1)  # the row whose tree a column belongs to
    links = []
    for row in np.flatnonzero(linked.any(axis=1)).tolist():
        columns = np.flatnonzero(linked[row])
        trees, first = np.unique(reached[columns], return_index=True)
        new = columns[reached[columns] < 0]
        links += [(row, int(c)) for c in new]
        links += [(row, int(columns[f])) for t, f in zip(trees, first) if t >= 0]
        reached[np.isin(reached, trees[trees >= 0])] = row
        reached[new] = row
    return links


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and not all zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    cosine: float = 0.93, recall: float = 0.99, block: int = 1000) -> DataFrame:
    """(``key``, n_links, component_id, kept) for every row.

    Only vectors with the same label and size are compared. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest key that
    links reach, and ``kept`` marks the row that has it. Rows without a label or
    a usable vector link with nothing.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    valid = F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
    apart = math.sqrt(2 - 2 * cosine)  # distance of two vectors of length one at the limit
    enough = least_collisions(recall)

    distinct = stored(rows.where(valid).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n")), "vector-classes")
    crowd = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    cells, keys = key_sizes(crowd, apart, recall, block)

    @F.pandas_udf("array<long>")
    def keys_of(column: pd.Series) -> pd.Series:
        return pd.Series([meeting_keys(v / np.linalg.norm(v), cells, keys, apart) for v in (np.asarray(v, float) for v in column)], dtype=object)

    classes = distinct.withColumn("size", F.size("vector")).withColumn("keys", keys_of("vector"))
    keyed = stored(classes.select("label", "size", "id", F.posexplode("keys").alias("at", "key")), "vector-keys")
    of = ["label", "size", "at", "key"]
    groups = broadcast_if_small(stored(
        keyed.groupBy(*of).agg(F.count("*").alias("members")).where(F.col("members") > 1)
        .select(*of, F.ceil(F.col("members") / block).alias("blocks")), "key-groups"))

    # Within a group, a vector meets the members of its own block and of all other blocks.
    own = F.pmod(F.xxhash64("id", "at"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.struct(
        F.least(b, own).alias("a"), F.greatest(b, own).alias("b"), (own > b).cast("int").alias("side")))
    meeting = (
        classes.select("label", "size", "id", "n", "vector", "keys", F.posexplode("keys").alias("at", "key"))
        .join(groups, of).select(*of, "id", "n", "vector", "keys", "blocks", F.inline(pairs)))
    # Most groups are small, so a task's call gets many of them at once.
    share = F.when(F.col("blocks") == 1, F.pmod("key", F.lit(math.ceil(crowd / block) or 1))).otherwise(F.col("key"))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["key", "id"], ignore_index=True)
        at, same = int(batch["at"].iloc[0]), batch["a"].iloc[0] == batch["b"].iloc[0]
        unit = np.array(batch["vector"].tolist(), float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        projected = np.ascontiguousarray((unit @ directions(unit.shape[1])).T, np.float32)
        earlier = np.array(batch["keys"].tolist(), np.int64)[:, :at]
        ids, n, second = (batch[c].to_numpy() for c in ("id", "n", "side"))
        links, trees = np.zeros(len(batch), np.int64), []
        border = np.flatnonzero(np.diff(batch["key"], prepend=batch["key"].iloc[0] - 1, append=batch["key"].iloc[-1] + 1))
        for begin, end in zip(border, border[1:]):
            left = right = np.arange(begin, end)
            if not same:
                left, right = left[second[left] == 0], right[second[right] == 1]
            pairs = collisions(projected[:, left], projected[:, right], WINDOW * apart) >= enough
            a, b = np.nonzero(np.triu(pairs, 1) if same else pairs)
            linked = np.zeros_like(pairs)
            for i in range(0, len(a), 10_000):
                x, y = left[a[i:i + 10_000]], right[b[i:i + 10_000]]
                near = np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine
                linked[a[i:i + 10_000], b[i:i + 10_000]] = near & ~(earlier[x] == earlier[y]).any(axis=1)
            if linked.any():
                np.add.at(links, left, linked @ n[right])
                np.add.at(links, right, n[left] @ linked)
                trees += [(left[x], right[y]) for x, y in spanning_links(linked)]
        tree = np.array(trees, int).reshape(-1, 2)
        counted = pd.DataFrame({"id": ids, "links": links, "other": pd.array([None] * len(ids), "Int64")})[links > 0]
        return pd.concat([counted, pd.DataFrame({"id": ids[tree[:, 0]], "links": 0, "other": pd.array(ids[tree[:, 1]], "Int64")})])

    found = stored(meeting.groupBy("label", "size", "at", share, "a", "b").applyInPandas(compare, "id long, links long, other long"), "vector-links")
    edges = found.where(F.col("other").isNotNull()).select(F.col("id").alias("src"), F.col("other").alias("dst"))
    joined = connected_components(edges.selectExpr("explode(array(src, dst)) AS id"), edges)
    members = (
        distinct
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(joined, "id", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    linked = rows.where(valid).join(members, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~valid).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
