"""Joins along time against comparing every pair of rows, on made-up rows with ties, nulls and all lengths."""

import random

import pytest

from zonelytics.operators import timejoins

HOUR = timejoins.HOUR_MS


def _sorted(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("block_hours", [1, 24, 10_000])
def test_asof_equals_brute_force(spark, block_hours):
    rng = random.Random(block_hours)
    some = lambda *values: rng.choice(values)
    left = [(some(1, 2, 3, None), rng.choice([None, rng.randrange(-50, 400)]), i) for i in range(120)] + [(1, 7, 0), (1, 7, 0)]
    right = [(some(1, 2, None), some(None, *range(0, 300, 7)), some(None, 1.5, 2.5)) for _ in range(60)]
    ms = lambda hours: None if hours is None else hours * HOUR
    found = timejoins.asof_join(
        spark.createDataFrame([(k, ms(t), i) for k, t, i in left], "k int, at long, n int"),
        spark.createDataFrame([(k, ms(t), v) for k, t, v in right], "k int, seen long, v double"),
        ["k"], "at", "seen", block_hours * HOUR)
    assert found.columns == ["k", "at", "n", "seen", "v"]

    def latest(k, t):
        before = [(s, v is not None, v) for j, s, v in right if None not in (j, s, k, t) and j == k and s <= t]
        s, _, v = max(before, default=(None, None, None))
        return ms(s), v

    assert _sorted(map(tuple, found.collect())) == _sorted((k, ms(t), i, *latest(k, t)) for k, t, i in left)


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(3)

    def spans(n):
        lengths = [0, 1, HOUR, 2 * HOUR, 3 * HOUR, 40 * HOUR, 3000 * HOUR, 30_000 * HOUR]
        starts = [rng.choice([rng.randrange(-10**10, 10**10), rng.randrange(-9, 9) * 2 * HOUR]) for _ in range(n)]
        return [(rng.choice([1, 2, None]), i, s, s + rng.choice(lengths)) for i, s in enumerate(starts)]

    left, right = spans(150), spans(150)
    found = timejoins.overlap_join(
        spark.createDataFrame(left, "k int, a int, a_from long, a_to long"),
        spark.createDataFrame(right, "k int, b int, b_from long, b_to long"), ["k"], ("a_from", "a_to"), ("b_from", "b_to"))
    expected = [(a, b) for k, a, s, e in left for j, b, f, t in right if k is not None and k == j and max(s, f) < min(e, t)]
    assert _sorted((r.a, r.b) for r in found.collect()) == _sorted(expected) and len(expected) > 100


def test_empty_sides(spark):
    left = spark.createDataFrame([(1, 5, 9)], "k int, a long, b long")
    none = spark.createDataFrame([], "k int, c long, d long")
    assert [tuple(r) for r in timejoins.asof_join(left, none, ["k"], "a", "c").collect()] == [(1, 5, 9, None, None)]
    assert timejoins.overlap_join(left, none, ["k"], ("a", "b"), ("c", "d")).count() == 0
