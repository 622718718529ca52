"""Jobs without a SQL statement of their result, checked against exact brute force."""

import math
import os

import numpy as np
import pytest

from ratepanel.plans import dashboard, distribution, etl, trends


@pytest.fixture(scope="module")
def panel_rows(spark, sf001):
    return etl.panel(spark, sf001).collect()


def _by(rows, *keys):
    out = {}
    for r in rows:
        out.setdefault(tuple(r[k] for k in keys), []).append(r.tb_incidence)
    return out


def _rank_ok(values, picked, p, tol=0.01):
    """``picked`` is a value whose 1-based ascending rank lies within tol*n of p*n."""
    v = sorted(values)
    n = len(v)
    lo = np.searchsorted(v, picked, side="left") + 1
    hi = np.searchsorted(v, picked, side="right")
    assert picked in v
    return lo - tol * n - 1 <= p * n <= hi + tol * n + 1


def test_approx_map_cap(spark, sf001, panel_rows):
    years = _by(panel_rows, "year")
    rows = distribution.approx_map_cap(spark, sf001).collect()
    assert len(rows) == len(years)
    for r in rows:
        values = years[(r.year,)]
        assert r.n == len(values)
        assert _rank_ok(values, r.cap, 0.95)


def test_approx_box_stats(spark, sf001, panel_rows):
    groups = _by(panel_rows, "year", "continent")
    rows = distribution.approx_box_stats(spark, sf001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.year, r.continent)]
        assert (r.n, r.min_value, r.max_value) == (len(values), min(values), max(values))
        assert r.q1 <= r.median <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(values, q, p)


def test_approx_entity_count(spark, sf001, panel_rows):
    exact = {}
    for r in panel_rows:
        exact.setdefault(r.year, set())
        if r.Country is not None:
            exact[r.year].add(r.Country)
    rows = distribution.approx_entity_count(spark, sf001).collect()
    good = sum(1 for r in rows
               if abs(r.n_countries_approx - len(exact[r.year])) <= 0.05 * len(exact[r.year]))
    assert good >= 0.95 * len(rows)
    assert all(r.n_countries_approx >= 0 for r in rows)


def test_heatmap_pivot_matches_cells(spark, sf001):
    cells = {(r.continent, r.year): r.avg_value
             for r in dashboard.group_heatmap_cells(spark, sf001).collect()}
    wide = dashboard.group_heatmap(spark, sf001)
    years = [c for c in wide.columns if c != "continent"]
    assert years == sorted(years)
    for row in wide.collect():
        for y in years:
            value = row[y]
            key = (row.continent, int(y))
            if key in cells:
                assert value == pytest.approx(cells[key])
            else:
                assert value is None


def test_clusters_cover_every_place_once(spark, sf001, panel_rows):
    codes = {r.country_code for r in panel_rows}
    first = trends.entity_clusters(spark, sf001, k=3).collect()
    second = trends.entity_clusters(spark, sf001, k=3).collect()
    assert sorted(r.country_code or "" for r in first) == sorted(c or "" for c in codes)
    assert {r.cluster for r in first} <= {0, 1, 2}
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    for r in first:
        assert not math.isnan(r.avg_value)


def test_browse_table_orders_and_searches(spark, sf001):
    rows = dashboard.browse_table(spark, sf001).collect()
    keys = [(r.Year, r["TB Incidence per 100,000"]) for r in rows]
    assert keys == sorted(keys, reverse=True)
    some = next(r.Country for r in rows if r.Country)
    regex = dashboard.browse_table(spark, sf001, search=some[:3].upper(), regex=True).count()
    literal = dashboard.browse_table(spark, sf001, search=some[:3].upper()).count()
    assert regex == literal > 0
    assert os.path.isdir(sf001)
