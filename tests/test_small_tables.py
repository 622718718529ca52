"""Jobs run end to end on tiny landed tables written by the test (all rows invented)."""

from datetime import datetime

import pytest

from ratepanel.plans import trends
from ratepanel.schemas import OBSERVATIONS, PLACES


def _obs(id_, place, year, value):
    t = datetime(2024, 1, 1)
    return (id_, "HX_INC_0020", "COUNTRY", place, "N1", "North", "YEAR", year, None, None,
            None, None, value, None, None, None, None, t, t)


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landed")
    rows = [_obs(1, "AAA", "2000", "5"), _obs(2, "AAA", "2002", "5"),
            _obs(3, "AAA", "2010", "1"), _obs(4, "BBB", "2000", "5"),
            _obs(5, "BBB", "2001", "9"), _obs(6, "CCC", "2000", "1"),
            _obs(7, None, "2000", "2"), _obs(8, None, "2003", "2")]
    spark.createDataFrame(rows, OBSERVATIONS).coalesce(1).write.parquet(
        str(root / "observations.parquet"))
    places = [("AAA", "Bee", "COUNTRY", "REGION", "N1", "North"),
              ("BBB", "Ant", "COUNTRY", "REGION", "N1", "North"),
              ("CCC", "Cat", "COUNTRY", "REGION", "N1", "North")]
    spark.createDataFrame(places, PLACES).coalesce(1).write.parquet(
        str(root / "places.parquet"))
    return str(root)


def test_year_gaps_between_reported_years(spark, small_dir):
    got = sorted((r.country_code or "", r.missing_year)
                 for r in trends.entity_year_gaps(spark, small_dir).collect())
    expected = [("", 2001), ("", 2002), ("AAA", 2001)] + [("AAA", y) for y in range(2003, 2010)]
    assert got == sorted(expected)


def test_rank_history_shares_ranks(spark, small_dir):
    rows = {r.Country: (r.rank, r.n_ranked)
            for r in trends.entity_rank_history(spark, small_dir).where("year = 2000").collect()}
    assert rows == {"Bee": (1, 3), "Ant": (1, 3), "Cat": (3, 3)}


def test_snapshot_changes_between_moments(spark, tmp_path):
    from ratepanel.plans import records

    def rec(id_, place, value, changed, landed):
        return (id_, "X", "COUNTRY", place, None, "North", "YEAR", "2020", None, None, None,
                None, value, None, None, None, None, changed, landed)

    rows = [
        rec(1, "AAA", "1", datetime(2024, 1, 1), datetime(2024, 1, 2)),
        rec(2, "AAA", "2", datetime(2024, 3, 1), datetime(2024, 3, 2)),   # revision after t1
        rec(3, "BBB", "5", datetime(2024, 1, 1), datetime(2024, 1, 2)),
        rec(4, "BBB", "4", datetime(2023, 6, 1), datetime(2024, 3, 3)),   # older, arrives late
        rec(5, "CCC", "7", datetime(2024, 3, 1), datetime(2024, 3, 2)),   # new key after t1
        rec(6, "DDD", "8", datetime(2024, 5, 1), datetime(2024, 5, 2)),   # after t2
    ]
    spark.createDataFrame(rows, OBSERVATIONS).coalesce(1).write.parquet(
        str(tmp_path / "observations.parquet"))
    got = {r.SpatialDim: (r.change, r.old_id, r.new_id, r.old_value, r.new_value)
           for r in records.snapshot_changes(spark, str(tmp_path), datetime(2024, 2, 1),
                                             datetime(2024, 4, 1)).collect()}
    assert got == {"AAA": ("updated", 1, 2, "1", "2"), "CCC": ("inserted", None, 5, None, "7")}
