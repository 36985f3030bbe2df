import math

import numpy as np
import pytest

from zonelytics.llm.embeddings import key_sizes, least_collisions, meeting_keys, near_duplicates, spanning_links

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def by_hand(rows, cosine=0.93):
    """(id, links, smallest reachable id) by comparing every pair."""
    def unit(v):
        if v is None or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, float)
        return v / np.linalg.norm(v)

    units = {i: (unit(v), label) for i, v, label in rows}
    links = {i: set() for i in units}
    ids = sorted(units)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            (x, s), (y, t) = units[a], units[b]
            if x is not None and y is not None and s == t is not None and len(x) == len(y) and x @ y >= cosine:
                links[a].add(b)
                links[b].add(a)
    least = {}
    for i in ids:
        todo = [i] if i not in least else []
        while todo:
            j = todo.pop()
            if j not in least:
                least[j] = i
                todo += links[j]
    return {i: (len(links[i]), least[i]) for i in ids}


@pytest.mark.parametrize("block", [7, 1000])
def test_groups_and_counts_equal_brute_force(spark, block):
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1):
        for centre in rng.normal(size=(12, 32)):
            rows += [((centre + rng.normal(size=32) * 0.05).tolist(), label) for _ in range(5)]
    rows += [rows[0]] * 9 + [(rows[0][0], 1), (rows[0][0], None), (None, 0), ([0.0] * 32, 0), ([0.0] * 32, 0),
                            ([float("nan")] + [1.0] * 31, 0), ([None] + [1.0] * 31, 0), ([float("inf")] * 32, 0), ([], 0), ([2.0], 0)]
    table = spark.createDataFrame([(i, v, label, "x") for i, (v, label) in enumerate(rows)], SCHEMA)
    found = near_duplicates(table, block=block).collect()
    want = by_hand([(r.vec_id, r.embedding, r.label) for r in table.collect()])
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_recall_of_pairs_close_to_the_limit(spark):
    rng = np.random.default_rng(9)
    rows = []
    for _ in range(500):
        a, b = rng.normal(size=(2, 64))
        a /= np.linalg.norm(a)
        b -= (a @ b) * a
        cosine = rng.uniform(0.9, 0.97)
        rows += [a, cosine * a + math.sqrt(1 - cosine**2) * b / np.linalg.norm(b)]
    table = spark.createDataFrame([(i, v.tolist(), i % 1000 // 200, "x") for i, v in enumerate(rows)], SCHEMA)
    found = {r.vec_id: r.n_links for r in near_duplicates(table).collect()}
    want = {i: n for i, (n, _) in by_hand([tuple(r)[:3] for r in table.collect()]).items()}
    assert all(found[i] <= n for i, n in want.items())
    assert sum(found.values()) >= 0.98 * sum(want.values()) > 0


def test_few_unrelated_vectors_meet_and_most_near_ones_do():
    rng = np.random.default_rng(2)
    apart = math.sqrt(2 - 2 * 0.93)
    a, b = rng.normal(size=(2, 400, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    near = 0.93 * a + math.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for vectors in (100, 10**7):
        cells, keys = key_sizes(vectors, apart, 0.99, 1000)
        x, y = (np.array([meeting_keys(v, cells, keys, apart) for v in side]) for side in (a, near))
        assert (x == y).any(axis=1).mean() >= 0.97
        meet = (x[:, None] == x[None]).any(axis=2)
        assert meet[np.triu_indices(400, 1)].mean() < (0.1 if vectors == 100 else 0.01)


def test_spanning_links_connect_what_the_matrix_connects():
    rng = np.random.default_rng(5)
    for _ in range(200):
        linked = rng.random((9, 7)) < 0.2
        links = spanning_links(linked)
        assert len(links) < 16 and all(linked[a, b] for a, b in links)
        full, few = np.eye(16, dtype=bool), np.eye(16, dtype=bool)
        full[:9, 9:] = linked
        for a, b in links:
            few[a, 9 + b] = True
        reach = lambda m: np.linalg.matrix_power((m | m.T).astype(float), 16) > 0
        assert (reach(full) == reach(few)).all()


def test_least_collisions_keeps_the_recall():
    rng = np.random.default_rng(1)
    inside = (np.abs(rng.normal(size=(20_000, 24))) <= 1.5).sum(axis=1)
    assert (inside >= least_collisions(0.99)).mean() >= 0.985


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
