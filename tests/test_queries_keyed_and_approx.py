"""Queries checked against SQL with label keys, numpy least squares, exact ranks and union-find."""

import math
import os
import re
import unicodedata

import numpy as np
import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_root
from zonelytics import queries as q
from zonelytics.operators import activity_sql as A
from zonelytics.operators import pollution_sql as P
from zonelytics.plans import exposure_sql as E
from zonelytics.plans import zones_sql as Z

DATASETS = ["sf0.01", "odd"]


def _substance(s):
    return re.sub(r"\s+", "", unicodedata.normalize("NFKC", s).lower())


def _unit(s):
    return unicodedata.normalize("NFKC", s).lower().replace("μ", "u")


def _station(s):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", s).strip()).lower()


def keyed_duck(data_dir):
    con = duck(data_dir)
    for name, fn in (("substance_key", _substance), ("unit_key", _unit), ("station_key", _station)):
        con.create_function(name, fn, ["VARCHAR"], "VARCHAR")
    return con


KEYED = [
    (q.sensor_type_variants, P.SENSOR_TYPE_VARIANTS_SQL),
    (q.sensor_station_registry, P.STATION_REGISTRY_SQL),
    (q.station_substance_pivot, P.STATION_SUBSTANCE_PIVOT_SQL),
    (q.substance_daily_city_mean, P.SUBSTANCE_DAILY_CITY_MEAN_SQL),
    (q.ingest_sensor_legend, P.INGEST_LEGEND_SQL),
    (q.undefined_zone_estimates, E.UNDEFINED_ZONE_ESTIMATES_SQL),
    (q.zone_guideline_exceedances, E.ZONE_GUIDELINE_EXCEEDANCES_SQL),
    (q.zone_pollution_exposure, E.ZONE_POLLUTION_EXPOSURE_SQL),
    (q.class_pollution_summary, Z.CLASS_POLLUTION_SUMMARY_SQL),
    (q.activity_pollution_correlation, Z.ACTIVITY_POLLUTION_CORRELATION_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query,sql", KEYED, ids=[k[0].__name__ for k in KEYED])
def test_keyed_query_matches_sql(spark, query, sql, dataset):
    data_dir = os.path.join(data_root(), dataset)
    assert_same_rows(query(spark, data_dir), keyed_duck(data_dir), sql)


@pytest.mark.parametrize("dataset", DATASETS)
def test_regression_matches_numpy_least_squares(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    pairs = keyed_duck(data_dir).sql(Z.REGRESSION_PAIRS_SQL).fetchall()
    by_sub = {}
    for sub, y, x1, x2 in pairs:
        by_sub.setdefault(sub, []).append((y, x1, x2))
    got = {r.substance: r for r in q.pollution_activity_regression(spark, data_dir).collect()}
    expected = {s: rows for s, rows in by_sub.items() if len(rows) >= 4}
    assert set(got) == set(expected)
    for sub, rows in expected.items():
        y = np.array([r[0] for r in rows])
        X = np.array([[1.0, r[1], r[2]] for r in rows])
        r = got[sub]
        assert r.n == len(rows)
        if np.linalg.matrix_rank(X) < 3:
            assert r.b1 is None
            continue
        coef, *_ = np.linalg.lstsq(X, y, rcond=None)
        fitted = X @ coef
        for a, b in zip((r.b0, r.b1, r.b2), coef):
            assert a == pytest.approx(b, rel=1e-5, abs=1e-6)
        sst = ((y - y.mean()) ** 2).sum()
        if sst > 0:
            assert r.r2 == pytest.approx(1 - ((y - fitted) ** 2).sum() / sst, rel=1e-6, abs=1e-9)


def _position_ok(values, returned, q_, n):
    """Returned value's position range in the sorted values is within 1% of n of ceil(q n)."""
    s = sorted(values)
    target = math.ceil(q_ * n)
    lo = s.index(returned) + 1
    hi = len(s) - s[::-1].index(returned)
    tol = max(1, 0.01 * n)
    return lo - tol <= target <= hi + tol


@pytest.mark.parametrize("dataset", DATASETS)
def test_window_quantiles_within_rank_error(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    windows = duck(data_dir).sql(A.WINDOW_SUMS_SQL + " WHERE total_activity IS NOT NULL").fetchall()
    per = {}
    for row in windows:
        per.setdefault(row[0], []).append(row[8])
    got = {r.square_id: r for r in q.approx_window_total_quantiles(spark, data_dir).collect()}
    assert set(got) == set(per)
    for cell, vals in per.items():
        r = got[cell]
        assert r.windows == len(vals)
        assert _position_ok(vals, r.p50, 0.5, len(vals)) and _position_ok(vals, r.p90, 0.9, len(vals))


@pytest.mark.parametrize("dataset", DATASETS)
def test_reading_percentiles_within_rank_error(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    sql = "WITH " + P.PARSED_BY_FORMAT_CTE + ", lab AS (SELECT DISTINCT sensor_id, substance_key(sensor_type) AS s FROM leg) SELECT s, value FROM ok JOIN lab USING (sensor_id)"
    per = {}
    for s, v in keyed_duck(data_dir).sql(sql).fetchall():
        per.setdefault(s, []).append(v)
    got = {r.substance: r for r in q.approx_reading_percentiles(spark, data_dir).collect()}
    assert set(got) == set(per)
    for s, vals in per.items():
        r = got[s]
        assert r.n == len(vals)
        for qq, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _position_ok(vals, v, qq, len(vals))


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_country_estimates_within_error(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    exact = {(c, d): (n, k) for c, d, n, k in duck(data_dir).sql(
        "SELECT square_id, CAST(make_timestamp(time_interval * 1000) AS DATE), count(*), count(DISTINCT country_code) "
        "FROM cell_activity GROUP BY ALL").fetchall()}
    got = {(r.square_id, r.day): (r.rows, r.countries_est) for r in q.approx_distinct_countries_per_cell(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, (n, k) in exact.items():
        rows, est = got[key]
        assert rows == n
        assert abs(est - k) <= (1 if k < 20 else round(0.05 * k))


def _binomial_interval(n, p, mass=0.999):
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log(1 - p)
            for k in range(n + 1)]
    pmf = [math.exp(v) for v in logs]
    tail = (1 - mass) / 2
    acc, lo = 0.0, 0
    for k, v in enumerate(pmf):
        acc += v
        if acc > tail:
            lo = k
            break
    acc, hi = 0.0, n
    for k in range(n, -1, -1):
        acc += pmf[k]
        if acc > tail:
            hi = k
            break
    return lo, hi


def test_sample_is_per_row_bernoulli_and_repeatable(spark, sf001):
    counts = {c: n for c, n in duck(sf001).sql("SELECT square_id, count(*) FROM cell_activity GROUP BY 1").fetchall()}
    a = q.sample_activity_by_cell(spark, sf001, 0.01, 42)
    kept = {}
    for r in a.collect():
        kept[r.square_id] = kept.get(r.square_id, 0) + 1
    for cell, n in counts.items():
        lo, hi = _binomial_interval(n, 0.01)
        assert lo <= kept.get(cell, 0) <= hi, (cell, n, kept.get(cell, 0))
    again = q.sample_activity_by_cell(spark, sf001, 0.01, 42)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


@pytest.mark.parametrize("dataset", DATASETS)
def test_districts_match_union_find(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    work = sorted(c for c, w in duck(data_dir).sql(A.CLASSIFY_ZONES_SQL).fetchall() if w and 1 <= c <= 10000)
    parent = {c: c for c in work}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c in work:
        col, row = (c - 1) % 100, (c - 1) // 100
        for nb, ok in ((c + 1, col < 99), (c + 100, row < 99)):
            if ok and nb in parent:
                a, b = find(c), find(nb)
                parent[max(a, b)] = min(a, b)
    members = {}
    for c in work:
        members.setdefault(find(c), []).append(c)
    expected = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r.square_id: (r.district_id, r.district_size) for r in q.work_zone_districts(spark, data_dir).collect()}
    assert got == expected


def test_districts_follow_long_chains(spark):
    from zonelytics.operators.graph import work_zone_districts

    # A snake through the grid: one district of 250 cells needing many propagation steps.
    cells = [r * 100 + (c if r % 2 == 0 else 9 - c) + 1 for r in range(25) for c in range(10)]
    cells = [x for x in cells]
    zones = spark.createDataFrame([(c, True) for c in cells] + [(9999, True), (5000, False)],
                                  "square_id int, is_work_square boolean")
    got = {r.square_id: (r.district_id, r.district_size) for r in work_zone_districts(zones).collect()}
    # Rows of the snake touch through column 0/9 turns, so all 250 cells form one district.
    assert {v for k, v in got.items() if k != 9999} == {(1, 250)}
    assert got[9999] == (9999, 1) and 5000 not in got


@pytest.mark.parametrize("dataset", DATASETS)
def test_contract_check_counts_rules_on_published_reports(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    rows = duck(data_dir).sql(Z.ZONE_POLLUTION_REPORTS_SQL).fetchall()
    got = {(r.table_name, r.rule): r.violations for r in q.report_contract_check(spark, data_dir).collect()}
    tables = ["Top5pollutedWorkingSquares", "Top5pollutedNonWorkingSquares", "Top5cleanNonWorkingSquares",
              "Top5cleanWorkingSquares", "UndefinedSquares"]
    for t in tables:
        part = [r for r in rows if r[0] == t]
        ids = [r[2] for r in part if r[2] is not None]
        dup = sum(1 for i in ids if ids.count(i) > 1)
        assert got[(t, "unique_square_id")] == dup
        assert got[(t, "not_null_square_id")] == sum(r[2] is None for r in part)
        assert got[(t, "range_square_id")] == sum(r[2] is not None and not -32768 <= r[2] <= 32767 for r in part)
        bad = sum(r[3] is not None and any(v is None or abs(round(v, 7)) >= 100 for v in r[3]) for r in part)
        assert got[(t, "range_coordinates")] == bad
    assert len(got) == 4 * 10 + 5
