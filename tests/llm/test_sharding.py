import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, odd_texts
from zonelytics.llm.sharding import interleave


def rows(spark, sizes):
    names = [s for s, n in sizes.items() for _ in range(n)]
    random.Random(0).shuffle(names)
    return spark.createDataFrame([(i, f"text {i}", s) for i, s in enumerate(names)], "doc_id long, text string, source string")


@pytest.mark.parametrize("per_task", [7, 100, 10_000])
def test_shards_have_equal_counts_and_the_mixture(spark, per_task):
    sizes = {"hot": 700, "b": 200, "c": 99, None: 1}
    found = interleave(rows(spark, sizes), 8, rows_per_task=per_task).collect()
    assert len({r.doc_id for r in found}) == len(found) == 1000
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in found:
        slots[r.shard].append(r.slot)
        mixture[r.shard][r.source] += 1
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(125)) for s in slots.values())
    for shard in mixture.values():
        assert all(abs(shard[s] - n / 8) <= 1.5 for s, n in sizes.items())


def test_same_seed_gives_same_shards_whatever_the_order(spark):
    docs = rows(spark, {"a": 60, "b": 41})
    place = lambda d, **o: {r.doc_id: (r.shard, r.slot) for r in interleave(d, 4, rows_per_task=9, **o).collect()}
    first = place(docs)
    assert first == place(docs.repartition(5)) != place(docs, seed=1)
    sizes = Counter(shard for shard, _ in first.values())
    assert max(sizes.values()) - min(sizes.values()) == 1


def test_odd_rows(spark):
    odd = documents(spark, odd_texts(random.Random(1))).withColumnRenamed("lang", "slot")
    repeated = odd.unionByName(odd).unionByName(spark.createDataFrame([(None, None, None, None, None)], odd.schema))
    found = interleave(repeated, 3, rows_per_task=4)
    assert sorted((r.shard, r.slot) for r in found.collect()) == [(s, i) for s in range(3) for i in range(7)]
    assert interleave(odd.limit(0), 3).count() == 0
    assert {r.shard for r in interleave(odd.limit(2), 40).collect()} == {0, 20}


def test_many_sources_and_one_id_for_all_rows(spark):
    """A source for every three rows, as with one per web host, and rows told apart by their texts only."""
    docs = rows(spark, {f"host{i}": 3 for i in range(200)} | {"hot": 400}).withColumn("doc_id", F.lit(None).cast("long"))
    found = interleave(docs, 10, rows_per_task=20).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(10) for i in range(100)]
    assert len({r.text for r in found}) == 1000
