"""Edge cases: label rounding, empty selections, degenerate groups, random inputs."""

import random
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from ratepanel.functions import labels
from ratepanel.operators import views
from ratepanel.operators.distribution import box_stats
from tests.test_order_stats import _box_brute

SCHEMA = "continent string, country_code string, year int, tb_incidence double, Country string"


def test_label_formats(spark):
    df = spark.createDataFrame([(80.5, 0.15, -92.06666, 1234567, datetime(2024, 3, 5, 7, 8, 9))],
                               "a double, b double, c double, n long, t timestamp")
    row = df.select(labels.fixed("a", 0), labels.fixed("b", 1), labels.signed("c", 1),
                    labels.signed(F.lit(0.0), 1), labels.thousands("n"),
                    labels.refresh_time("t")).first()
    assert tuple(row) == ("80", "0.1", "-92.1", "+0.0", "1,234,567", "05 Mar 2024 at 07:08:09")


def test_empty_selections(spark):
    p = spark.createDataFrame([("N", "A", 2020, 1.0, "Alpha")], SCHEMA)
    assert views.group_trend(p, []).count() == 0
    assert views.entity_comparison(p, []).count() == 0
    assert views.entity_comparison(p, ["Alpha"], 2021, 2022).count() == 0
    assert views.present_candidates(p, []).count() == 0


def test_comparison_of_named_places(spark):
    rows = [("N", "A", 2019, 1.0, "India"), ("N", "A", 2020, 2.0, "India"), ("N", "A", 2020, 2.0, "India"), ("S", "B", 2020, 3.0, "Brazil"),
            ("S", "C", 2020, 4.0, "Alpha"), ("S", "D", 2020, 5.0, None), ("S", "B", 2022, 6.0, "Brazil")]
    p = spark.createDataFrame(rows, SCHEMA)
    got = views.entity_comparison(p, ["India", "Alpha", "Nowhere"], 2020, 2021).collect()
    assert sorted(map(tuple, got)) == [("Alpha", 2020, 4.0), ("India", 2020, 2.0), ("India", 2020, 2.0)]
    # Without a list the preferred names that occur are compared.
    assert sorted(map(tuple, views.entity_comparison(p, lo=2020).collect())) == [
        ("Brazil", 2020, 3.0), ("Brazil", 2022, 6.0), ("India", 2020, 2.0), ("India", 2020, 2.0)]


def test_one_row_and_constant_groups(spark):
    p = spark.createDataFrame([("one", 7.5), ("flat", 3.0), ("flat", 3.0), ("flat", 3.0)],
                              "continent string, tb_incidence double")
    rows = {r.continent: r for r in box_stats(p, ["continent"], "tb_incidence").collect()}
    assert tuple(rows["one"])[1:] == (1, 7.5, 7.5, 7.5, 7.5, 7.5, 7.5, 7.5)
    assert tuple(rows["flat"])[1:] == (3, 3.0, 3.0, 3.0, 3.0, 3.0, 3.0, 3.0)


def test_box_stats_random(spark):
    rng = random.Random(5)
    # Fifty tables of up to three groups each, in one job.
    values = [(table, rng.choice("abc"), rng.randint(-50, 50) / 4)
              for table in range(50) for _ in range(rng.randint(1, 60))]
    df = spark.createDataFrame(values, "t int, g string, v double")
    got = {(r.t, r.g): tuple(r)[2:] for r in box_stats(df, ["t", "g"], "v").collect()}
    groups = {}
    for table, g, v in values:
        groups.setdefault((table, g), []).append(v)
    assert set(got) == set(groups)
    for key, vs in groups.items():
        assert np.allclose(got[key], _box_brute(vs), rtol=1e-12)


def test_rank_ties(spark):
    rows = [("N", "A", 2020, 5.0, "Bee"), ("N", "B", 2020, 5.0, "Ant"),
            ("N", "C", 2020, 1.0, "Cat"), ("N", "D", 2020, 9.0, None)]
    p = spark.createDataFrame(rows, SCHEMA)
    # Equal means: the name decides, and ties never add rows; null names are left out.
    top = views.entity_ranking_by_group(p, n=2).orderBy("rank").collect()
    assert [(r.rank, r.Country) for r in top] == [(1, "Ant"), (2, "Bee")]
    low = views.entity_ranking_by_group(p, n=1, highest=False).collect()
    assert [(r.rank, r.Country) for r in low] == [(1, "Cat")]


def test_failed_refresh_leaves_the_snapshot_and_reports(spark, tmp_path):
    from ratepanel.plans import snapshot

    row = snapshot.refresh_snapshot(spark, str(tmp_path / "nothing-here"), root=str(tmp_path / "snap")).first()
    assert row.status == "failed" and row.error and row.n_rows is None and row.refreshed_at is None
