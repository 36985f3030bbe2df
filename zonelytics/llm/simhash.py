"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
all runs of ``words`` consecutive words. Two fingerprints link when at most
``max_bits`` bits differ.

The 64 bits are laid out as a ring of segments, three more than ``max_bits``.
The pigeonring principle says that two fingerprints within ``max_bits`` have a
segment from which every chain of consecutive segments stays within its
proportional budget: over l segments at most l * max_bits / segments bits
differ. Each such chain leaves three segments equal, so fingerprints meet on
those three, and a pair is followed only while its chain stays in budget; what
is left gets the full Hamming check.

Equal fingerprints are reduced to one before anything is paired, and a group
that meets on a key yields a spanning set of links, fewer than its members,
never all its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from zonelytics.llm.shared import broadcast_if_small, stored
from zonelytics.operators.graph import connected_components

SEED = 42
EQUAL_SEGMENTS = 3


def fingerprint(text: str, words: int) -> int:
    """Majority bits over the XXH64 hashes of all ``words``-word shingles; 0 without words.

    Words are split at ASCII white space and A-Z is lower-cased; a text with
    fewer words is one shingle.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = sum(
        np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for i in range(0, n, 65536)
    )
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


class Ring:
    """Segment masks, and for every way of leaving three segments equal the chain that it starts."""

    def __init__(self, max_bits: int):
        self.max_bits = max_bits
        self.segments = m = max_bits + EQUAL_SEGMENTS
        edges = [round(64 * i / m) for i in range(m + 1)]
        self.masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
        self.keys: list[tuple[int, list[tuple[int, int]]]] = []
        for equal in combinations(range(m), EQUAL_SEGMENTS):
            start = next(i for i in equal if all(
                sum((i + j) % m not in equal for j in range(n)) <= n * max_bits // m for n in range(1, m + 1)))
            chain, mask = [], 0
            for n in range(1, m + 1):
                mask |= self.masks[(start + n - 1) % m]
                chain.append((mask, n * max_bits // m))
            self.keys.append((sum(self.masks[i] for i in equal), chain))

    def near(self, key: int, one: np.uint64, others: np.ndarray) -> np.ndarray:
        """Positions in ``others`` that stay within the key's chain budgets and ``max_bits`` overall."""
        differ = one ^ others
        at = np.arange(len(others))
        for mask, budget in self.keys[key][1]:
            inside = np.bitwise_count(differ & np.uint64(mask)) <= budget
            at, differ = at[inside], differ[inside]
        return at[np.bitwise_count(differ) <= self.max_bits]

    def spanning(self, key: int, prints: np.ndarray):
        """Links that connect what is near within one group, each member reached once."""
        rest = prints
        while len(rest) > 1:
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                one = queue.pop()
                at = self.near(key, one, rest)
                if len(at):
                    queue.extend(rest[at])
                    yield one, rest[at]
                    rest = np.delete(rest, at)


def _as_long(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _sorted_groups(batches):
    """(key, fingerprints) of every group with two members or more, from rows sorted by (key, part)."""
    held: list[np.ndarray] = []
    last = None
    for batch in batches:
        key, part, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        if not len(key):
            continue
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
        bounds = [0, *cuts.tolist(), len(key)]
        sizes = np.diff(bounds)
        for i in np.flatnonzero((sizes > 1) | (np.arange(len(sizes)) == 0) | (np.arange(len(sizes)) == len(sizes) - 1)):
            a, b = bounds[i], bounds[i + 1]
            own = (int(key[a]), int(part[a]))
            if own != last:
                if sum(map(len, held)) > 1:
                    yield last[0], np.concatenate(held)
                held, last = [], own
            held.append(prints[a:b].view(np.uint64))
    if sum(map(len, held)) > 1:
        yield last[0], np.concatenate(held)


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints (column ``fingerprint``) within ``max_bits``."""
    ring = Ring(max_bits)

    def links(batches):
        for key, group in _sorted_groups(batches):
            for one, others in ring.spanning(key, group):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(others), one).view(np.int64)), pa.array(others.view(np.int64))], ["src", "dst"])

    keys = F.array(*(F.struct(F.lit(i).alias("key"), F.col("fingerprint").bitwiseAND(F.lit(_as_long(mask))).alias("part"))
                     for i, (mask, _) in enumerate(ring.keys)))
    return (
        prints.select("fingerprint", F.explode(keys).alias("k")).select("k.key", "k.part", "fingerprint")
        .repartition("key", "part").sortWithinPartitions("key", "part", "fingerprint")
        .mapInArrow(links, "src long, dst long")
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(``key``, fingerprint, component_id) for every document that has a key.

    ``component_id`` is the smallest key that chains of links reach, the
    document itself included. Null and empty texts have fingerprint 0 and link
    like any other.
    """

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", words) for t in texts], np.uint64).view(np.int64))

    rows = stored(docs.where(F.col(key).isNotNull()).select(key, prints(F.col(text)).alias("fingerprint")), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min(key).alias("first"))
    edges = stored(link_fingerprints(distinct.select("fingerprint"), max_bits), "fingerprint-links")
    joined = connected_components(edges.selectExpr("explode(array(src, dst)) AS id"), edges)
    linked = stored(distinct.join(broadcast_if_small(stored(joined, "fingerprint-groups")),
                                  F.col("id") == F.col("fingerprint"), "left")
                    .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")), "groups")
    smallest = linked.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(linked.join(smallest, "group").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, the one with the smallest key.

    Rows without a key belong to no group and stay.
    """
    found = near_duplicates(docs, key, text, words, max_bits)
    extra = stored(found.where(F.col(key) != F.col("component_id")).select(key).distinct(), "near-copies")
    return docs.join(broadcast_if_small(extra), key, "left_anti")
