"""The small hand-built feed: 15 observations and a 6-row place dimension.

All rows are invented for the test. Expected values follow the rules the
jobs document (ties, half-even labels, dropped junk, null names).
"""


import pytest
from pyspark.sql import functions as F

from ratepanel.operators import kpi, views
from ratepanel.operators.distribution import box_stats, density_curves
from ratepanel.operators.panel import clean_table, join_place_titles, type_panel

FEED = [
    ("AAA", "North", "2020", "100.0"), ("AAA", "North", "2021", "90.0"),
    ("AAA", "North", "2022", "80.5"), ("AAA", "North", "n/a", "70.0"),
    ("BBB", "North", "2020", "10.0"), ("BBB", "North", "2021", None),
    ("BBB", "North", "2022", "2.5"), ("CCC", "South", "2020", "300.0"),
    ("CCC", "South", "2021", "310.0"), ("CCC", "South", "2022", "320.0"),
    ("DDD", "South", "2021", "310.0"), ("DDD", "South", "2022", "320.0"),
    ("EEE", "South", "2022", "0.0"), ("FFF", "East", "2020", "50.0"),
    ("GLOBAL", None, "2022", "130.0"),
]
DIMENSION = [("AAA", "Alphaland"), ("BBB", "Béta, Republic of"), ("CCC", "Gamma (State of)"),
             ("DDD", "Delta"), ("FFF", 'Phi "Isles"'), ("ZZZ", "Unused")]


@pytest.fixture(scope="module")
def panel(spark):
    feed = spark.createDataFrame(FEED, "SpatialDim string, ParentLocation string, "
                                       "TimeDimensionValue string, NumericValue string")
    dim = spark.createDataFrame(DIMENSION, "Code string, Title string")
    clean = clean_table(join_place_titles(feed, dim))
    assert clean.count() == 14
    p = type_panel(clean).cache()
    assert p.count() == 12
    return p


def test_kpi_summary(panel):
    row = kpi.kpi_summary(panel).first()
    assert (row.min_year, row.max_year) == (2020, 2022)
    assert row.n_countries == 4
    assert row.global_avg == pytest.approx(144.6)
    assert row.avg_delta == pytest.approx(144.6 - 236.666666667)
    assert (row.highest_country, row.highest_value) == ("Gamma (State of)", 320.0)
    assert (row.lowest_country, row.lowest_value) == (None, 0.0)


def test_kpi_without_previous_year(panel):
    row = kpi.kpi_summary(panel.where(F.col("year") != 2021)).first()
    assert row.avg_delta == 0


def test_empty_panel_gives_one_row(panel):
    row = kpi.kpi_summary(panel.limit(0)).collect()
    assert len(row) == 1 and row[0].n_countries == 0 and row[0].global_avg is None


def test_group_averages_and_positions(panel):
    rows = views.group_averages(panel).orderBy("position").collect()
    assert [(r.continent, r.position) for r in rows] == [("South", 1), ("North", 2)]
    assert rows[0].avg_value == pytest.approx(640 / 3)
    assert rows[1].avg_value == pytest.approx(41.5)


def test_trend_means(panel):
    got = {(r.year, r.continent): r.avg_value for r in views.group_trend(panel).collect()}
    assert got[(2020, "North")] == 55 and got[(2021, "North")] == 90
    assert got[(2020, "East")] == 50 and (2021, "East") not in got
    assert got[(2022, "South")] == pytest.approx(640 / 3)
    assert views.group_trend(panel, []).count() == 0


def test_rankings(panel):
    top = views.entity_ranking(panel, 2020, 2022, 3, True).orderBy("rank").collect()
    assert [(r.Country, r.display_order) for r in top] == [
        ("Delta", 3), ("Gamma (State of)", 2), ("Alphaland", 1)]
    assert top[2].avg_value == pytest.approx(90.1666666667)
    assert top[2].label == 90.0
    bottom = views.entity_ranking(panel, 2020, 2022, 3, False).orderBy("rank").collect()
    assert [r.Country for r in bottom] == ["Béta, Republic of", 'Phi "Isles"', "Alphaland"]
    one = views.entity_ranking(panel, 2021, 2022, 1, True).collect()
    assert [r.Country for r in one] == ["Delta"]
    assert views.entity_ranking(panel, n=20).count() == 5


def test_half_even_labels(spark):
    df = spark.createDataFrame([(2.5,), (80.5,), (3.5,)], "avg_value double")
    got = [r[0] for r in df.select(views.whole_label("avg_value")).collect()]
    assert got == [2.0, 80.0, 4.0]


def test_box_stats(panel):
    rows = {r.continent: r for r in box_stats(panel.where("year = 2022"), ["continent"],
                                             "tb_incidence").collect()}
    n, s = rows["North"], rows["South"]
    assert (n.q1, n.median, n.q3) == (2.5, 41.5, 80.5)
    assert (s.q1, s.median, s.q3) == (80.0, 320.0, 320.0)
    assert (n.lower_whisker, n.upper_whisker) == (2.5, 80.5)
    assert (s.lower_whisker, s.upper_whisker) == (0.0, 320.0)


def test_box_outlier_example(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 5, 100)],
                               "continent string, tb_incidence double")
    r = box_stats(df, ["continent"], "tb_incidence").first()
    assert (r.q1, r.q3, r.lower_whisker, r.upper_whisker) == (2.0, 5.0, 1.0, 5.0)


def test_density(panel):
    curves = density_curves(panel.where("year = 2022"), ["continent"], "tb_incidence")
    rows = curves.collect()
    by = {}
    for r in rows:
        by.setdefault(r.continent, []).append(r)
    assert set(by) == {"North", "South"}
    assert by["North"][0].bandwidth == pytest.approx(50.847495, rel=1e-6)
    assert by["South"][0].bandwidth == pytest.approx(151.241509, rel=1e-6)
    assert max(r.density for r in by["North"]) == pytest.approx(0.005844, abs=1e-6)
    assert max(r.density for r in by["South"]) == pytest.approx(0.001866, abs=1e-6)
    for group in by.values():
        xs = sorted(group, key=lambda r: r.i)
        area = sum(r.density for r in xs) * (xs[1].x - xs[0].x)
        assert 0.95 < area < 1.01


def test_constant_group_has_no_density(spark):
    df = spark.createDataFrame([("g", 5.0), ("g", 5.0), ("h", 1.0)],
                               "continent string, tb_incidence double")
    assert density_curves(df, ["continent"], "tb_incidence").count() == 0


def test_search_literal(panel):
    assert views.search_name_literal(panel, "ALPHA").count() == 3
    assert views.search_name_literal(panel, "BÉTA").count() == 2
    assert views.search_name_literal(panel, "Gamma (State of)").count() == 3
    assert views.search_name_literal(panel, "").count() == 12


def test_search_regex(panel):
    assert views.search_name(panel, "ALPHA").count() == 3
    assert views.search_name(panel, "BÉTA").count() == 2
    assert views.search_name(panel, ".").count() == 11
    assert views.search_name(panel, "Gamma (State of)").count() == 0
    assert views.search_name(panel, "").count() == 12


def test_extreme_rows(panel):
    rows = {r.which: r for r in views.extreme_rows(panel, 2022).collect()}
    assert rows["highest"].country_code == "CCC"
    assert rows["lowest"].country_code == "EEE" and rows["lowest"].Country is None


def test_second_dimension_row_doubles(spark):
    feed = spark.createDataFrame(FEED, "SpatialDim string, ParentLocation string, "
                                       "TimeDimensionValue string, NumericValue string")
    dim = spark.createDataFrame(DIMENSION + [("AAA", "Alphaland again"), (None, "No code")],
                                "Code string, Title string")
    joined = join_place_titles(feed, dim)
    assert joined.where("SpatialDim = 'AAA'").count() == 8
    nulls = spark.createDataFrame([(None, "X", "2020", "1")], feed.schema)
    assert join_place_titles(nulls, dim).first().Title == "No code"


def test_present_candidates(panel):
    rows = views.present_candidates(panel, ["Zed", "Delta", "Alphaland", "Delta", "Phi \"Isles\"",
                                            "Gamma (State of)", "Béta, Republic of"]).collect()
    assert [(r.pos, r.Country) for r in rows] == [
        (1, "Delta"), (2, "Alphaland"), (3, 'Phi "Isles"'), (4, "Gamma (State of)")]


def test_shuffle_join_fallback_gives_same_rows(spark, sf001):
    """A dimension too large to broadcast is joined with a shuffle, same result."""
    from ratepanel.operators.panel import indicator_feed
    from ratepanel.sources import tables
    from tests.compare import assert_same_rows

    feed = indicator_feed(tables.observations(spark, sf001), "HX_INC_0020")
    places = tables.places(spark, sf001)
    broadcast = join_place_titles(feed, places).collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_df = join_place_titles(feed, places, max_broadcast_rows=0)
        plan = shuffled_df._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert_same_rows(shuffled_df.collect(), broadcast)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
