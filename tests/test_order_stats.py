"""Exact order statistics against a brute-force sort, with one very hot group."""

import random

import numpy as np
from pyspark.sql import functions as F

from ratepanel.operators.distribution import box_stats
from ratepanel.operators.order_stats import interpolated_quantiles


def _box_brute(values):
    v = sorted(values)
    n = len(v)

    def q(p):
        pos = min(max(p * n - 0.5, 0), n - 1)
        lo, hi = int(np.floor(pos)), int(np.ceil(pos))
        return v[lo] + (v[hi] - v[lo]) * (pos - lo)

    q1, med, q3 = q(0.25), q(0.5), q(0.75)
    iqr = q3 - q1
    lw = min(q1, min(x for x in v if x >= q1 - 1.5 * iqr))
    uw = max(q3, max(x for x in v if x <= q3 + 1.5 * iqr))
    return n, v[0], q1, med, q3, v[-1], lw, uw


def test_box_stats_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    # One group holds most rows (a hot key); others are tiny; repeats and a one-row group.
    rows += [("hot", round(rng.lognormvariate(4, 1), 2)) for _ in range(5000)]
    rows += [("hot", 42.0)] * 300
    rows += [("small", float(x)) for x in (1, 2, 3, 4, 5, 100)]
    rows += [("one", 7.5)]
    rows += [("same", 3.0)] * 4
    rows += [(None, float(x)) for x in (9, 8, 7)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in box_stats(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        r = got[g]
        expect = _box_brute(values)
        actual = (r.n, r.min_value, r.q1, r.median, r.q3, r.max_value, r.lower_whisker,
                  r.upper_whisker)
        assert np.allclose(actual, expect, rtol=1e-12), (g, actual, expect)


def test_percentile_matches_numpy(spark):
    rng = random.Random(5)
    rows = [(y, rng.random() * 1000) for y in (2000, 2001) for _ in range(1000 + y % 7)]
    df = spark.createDataFrame(rows, "year int, v double")
    caps = interpolated_quantiles(df, ["year"], "v", {"cap": F.lit(0.95) * (F.col("n") - 1)})
    for r in caps.collect():
        values = [v for y, v in rows if y == r.year]
        assert r.cap == np.percentile(values, 95)


def test_more_buckets_than_values_change_nothing(spark):
    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 5000))) for _ in range(6000)]
    rows += [("cold", float(x)) for x in (3, 1, 2)]
    df = spark.createDataFrame(rows, "g string, v double")
    middle = {"m": F.lit(0.5) * (F.col("n") - 1)}
    for buckets in (2, 32, 1000):
        got = {r.g: r.m for r in interpolated_quantiles(df, ["g"], "v", middle, buckets).collect()}
        assert got == {g: np.median([v for k, v in rows if k == g]) for g in ("hot", "cold")}


def test_ordered_positions_match_sorting(spark):
    from ratepanel.operators.positions import ordered_positions

    rng = random.Random(17)
    rows = [("big", f"name{rng.randint(0, 10**6):07d}") for _ in range(3000)]
    rows += [("small", v) for v in ("b", "a", "c")] + [(None, "z"), (None, "y")]
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "kind string, value string")
    got = {(r.kind, r.value): r.position
           for r in ordered_positions(df, ["kind"], ["value"], partitions=7).collect()}
    for kind in ("big", "small", None):
        values = sorted(v for k, v in rows if k == kind)
        assert [got[(kind, v)] for v in values] == list(range(1, len(values) + 1))
