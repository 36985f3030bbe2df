import random
from itertools import product

import numpy as np
import xxhash

from tests.llm.corpus import documents, odd_texts, prose
from zonelytics.llm import simhash


def fingerprint_by_hand(text, words):
    parts = text.encode().lower().split()
    if not parts:
        return 0
    runs = [b" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def components_by_hand(prints, max_bits):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in prints}


def test_every_difference_within_the_limit_meets_on_a_chain():
    for max_bits in (0, 1, 3, 4):
        ring = simhash.Ring(max_bits)
        for bits in product(range(max_bits + 1), repeat=ring.segments):
            if sum(bits) <= max_bits:
                x = sum(1 << b for mask, n in zip(ring.masks, bits) for b in [b for b in range(64) if mask >> b & 1][:n])
                assert any(not x & mask and len(ring.near(i, np.uint64(0), np.array([x], np.uint64)))
                           for i, (mask, _) in enumerate(ring.keys))


def test_groups_equal_brute_force(spark):
    rng = random.Random(7)
    texts = odd_texts(rng) + [prose(rng, 3)]
    for _ in range(12):
        words = prose(rng, 300).split(" ")
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    docs = documents(spark, texts, first=100).withColumnRenamed("lang", "fingerprint")
    rows = simhash.near_duplicates(docs).collect()
    prints = {100 + i: fingerprint_by_hand(t or "", 4) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    want = components_by_hand(prints, 4)
    assert {r.doc_id: r.component_id for r in rows} == want
    assert len(set(want.values())) < len(want)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == ["doc_id", "text", "fingerprint", "source", "n_chars"]
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_large_group_yields_fewer_links_than_members():
    rng = np.random.default_rng(0)
    near = np.unique(np.array([sum(1 << int(b) for b in rng.choice(20, 2)) for _ in range(400)], np.uint64))
    links = [len(b) for _, b in simhash.Ring(4).spanning(34, near)]
    assert sum(links) < len(near)


def test_groups_span_batches():
    import pyarrow as pa

    rows = [(0, 5, 1), (0, 5, 2), (0, 5, 3), (0, 6, 4), (1, 6, 5), (1, 6, 6), (1, 7, 7)]
    for size in (1, 2, 3, 7):
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[i:i + size])], ["k", "p", "f"])
                   for i in range(0, 7, size)]
        assert [(k, g.tolist()) for k, g in simhash._sorted_groups(batches)] == [(0, [1, 2, 3]), (1, [5, 6])]


def test_missing_keys_and_empty_tables(spark):
    docs = documents(spark, ["same text here now", "same text here now"])
    missing = spark.createDataFrame([(None, "same text here now", "en", "s", None)], docs.schema)
    assert sorted(str(r.doc_id) for r in simhash.drop_near_duplicates(docs.unionByName(missing)).collect()) == ["0", "None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
