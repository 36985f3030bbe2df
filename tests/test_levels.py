"""Level shifts against trying every split, and loads from stored summaries against exact ranks."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from tests.compare import duck
from zonelytics import queries as q
from zonelytics.operators import levels
from zonelytics.operators.activity_sql import INGEST_ACTIVITY_SQL

AMOUNT = " + ".join(f"coalesce({c}_activity::DOUBLE, 0)" for c in ("sms_in", "sms_out", "call_in", "call_out", "inet_traffic"))


def split_cost(x, starts):
    v = np.square(np.diff(x)).mean() / 2
    parts = np.split(x, starts[1:])
    return sum(np.square(p - p.mean()).sum() for p in parts) + 3 * v * math.log(len(x)) * len(parts)


def cheapest(x):
    """The least cost over all last periods of all beginnings, without leaving any out."""
    n, v = len(x), np.square(np.diff(x)).mean() / 2
    best = [0.0]
    for t in range(1, n + 1):
        best.append(min(best[s] + np.square(x[s:t] - x[s:t].mean()).sum() for s in range(t)) + 3 * v * math.log(n))
    return best[-1]


def test_split_costs_least_of_all():
    rng = np.random.default_rng(1)
    for n in [2, 3, 8, 11] * 8:
        x = rng.normal(size=n) * 0.3 + np.repeat(rng.integers(0, 3, n), rng.integers(1, 6, n))[:n] * rng.choice([0, 1, 4])
        every = (split_cost(x, [0, *cut]) for k in range(n) for cut in combinations(range(1, n), k))
        assert math.isclose(split_cost(x, levels.best_split(x)), min(every), rel_tol=1e-9)
    for _ in range(5):
        x = rng.normal(size=300) + np.repeat(rng.integers(0, 5, 10), 30)
        assert math.isclose(split_cost(x, levels.best_split(x)), cheapest(x), rel_tol=1e-9)
    assert levels.best_split(np.zeros(5)) == levels.best_split(np.ones(1)) == [0]


@pytest.mark.parametrize("dataset", ["sf001", "odd_dir"])
def test_level_shifts_of_the_feed(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    days = duck(data_dir).sql(f"""
        WITH a AS ({INGEST_ACTIVITY_SQL}), d AS (SELECT square_id, day, sum({AMOUNT}) AS a FROM a GROUP BY ALL)
        SELECT square_id, day, a, ln(1 + a) - avg(ln(1 + a)) OVER (PARTITION BY square_id, dayofweek(day)) FROM d ORDER BY 1, 2""").fetchall()
    found = {}
    for r in q.activity_level_shifts(spark, data_dir).collect():
        found.setdefault(r.square_id, []).append(r)
    assert set(found) == {cell for cell, *_ in days}
    for cell, periods in found.items():
        periods.sort(key=lambda r: r.first_day)
        day, a, x = zip(*(d[1:] for d in days if d[0] == cell))
        starts = [day.index(p.first_day) for p in periods]
        assert starts[0] == 0 and [p.last_day for p in periods] == [day[s - 1] for s in starts[1:]] + [day[-1]]
        assert sum(p.days for p in periods) == len(day)
        x = np.array(x)
        if len(x) > 1:
            assert math.isclose(split_cost(x, starts), cheapest(x), rel_tol=1e-9)
        means = [part.mean() for part in np.split(x, starts[1:])]
        assert periods[0].shift is None and np.allclose([p.shift for p in periods[1:]], np.diff(means))
        assert np.allclose([p.mean_activity for p in periods], [part.mean() for part in np.split(np.array(a), starts[1:])])


def test_loads_from_summaries_are_near_exact_ranks(spark, sf001):
    periods = [(dt.date(2019, 11, 5), dt.date(2019, 12, 20)), (dt.date(2019, 12, 1), dt.date(2019, 12, 1)),
               (dt.date(2018, 1, 1), dt.date(2018, 2, 1))]
    slots = duck(sf001).sql(f"""WITH a AS ({INGEST_ACTIVITY_SQL})
        SELECT square_id, day, sum({AMOUNT}) FROM a GROUP BY square_id, slot_start, day""").fetchall()
    months = [(dt.date(2019, 10, 1), dt.date(2019, 10, 31)), (dt.date(2019, 11, 1), dt.date(2019, 11, 30)),
              (dt.date(2019, 12, 1), dt.date(2019, 12, 31))]
    for given, spans in ((periods, periods), (None, months)):
        found = {tuple(r[:3]): r for r in q.cell_load_percentiles(spark, sf001, given).collect()}
        expected = {}
        for first, last in spans:
            for cell, day, load in slots:
                if first <= day <= last:
                    expected.setdefault((first, last, cell), []).append(load)
        assert set(found) == set(expected)
        for key, loads in expected.items():
            n, row = len(loads), found[key]
            loads.sort()
            assert row.slots == n
            for value, rank in ((row.p50, 0.5), (row.p95, 0.95)):
                at, off = math.ceil(rank * n), math.ceil(0.01 * n)
                low, high = loads[max(at - off, 1) - 1], loads[min(at + off, n) - 1]
                assert low - 1e-9 <= value <= high + 1e-9


def test_later_days_join_the_stored_summaries(spark, sf0001, tmp_path):
    """Summaries written day by day answer like those written at once; a day written again is replaced."""
    rows = spark.read.parquet(f"{sf0001}/cell_activity.parquet").where("square_id between 1 and 10000")
    early = rows.where("time_interval < 1575158400000")
    for delivery in (early, rows.where("time_interval >= 1575158400000"), early):
        stored = levels.store_load_summaries(delivery, str(tmp_path / "parts"))
    once = levels.store_load_summaries(rows, str(tmp_path / "once"))
    answers = [{tuple(r[:4]) for r in levels.load_percentiles(s).collect()} for s in (stored, once)]
    assert answers[0] == answers[1] != set()
