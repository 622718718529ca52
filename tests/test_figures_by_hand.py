"""Published area figures, uncertain ranks and past projections on small made-up tables, worked out by hand."""

from datetime import datetime

import pytest

from ratepanel.plans import feed, series, trends
from ratepanel.schemas import OBSERVATIONS, PLACES

AREAS = [("N", "North"), ("S", "South"), ("GLB", "Global")]


@pytest.fixture()
def landed(spark, tmp_path):
    """Writes made-up records as landed tables; each names what differs from a plain total of one indicator."""
    def write(records):
        plain = {"IndicatorCode": "X", "SpatialDimType": "COUNTRY", "ParentLocation": "North", "ParentLocationCode": "N",
                 "Date": datetime(2024, 1, 1), "ingested_at": datetime(2024, 1, 2)}
        rows = [{**plain, "Id": n, **record} for n, record in enumerate(records)]
        spark.createDataFrame(rows, OBSERVATIONS).write.parquet(f"{tmp_path}/observations.parquet")
        spark.createDataFrame([{"Code": "A", "Title": "Alpha"}], PLACES).write.parquet(f"{tmp_path}/places.parquet")
        spark.createDataFrame(AREAS, "Code string, Title string").write.parquet(f"{tmp_path}/area_groups.parquet")
        return str(tmp_path)
    return write


def test_area_figures(spark, landed):
    def place(code, value, area="N", **other):
        return {"SpatialDim": code, "NumericValue": value, "TimeDimensionValue": "2020", "ParentLocationCode": area, **other}

    def area(code, value, **other):
        return {"SpatialDimType": "GLOBAL" if code == "GLB" else "REGION", "SpatialDim": code, "NumericValue": value,
                "TimeDimensionValue": " 2020.0", "ParentLocationCode": None, **other}

    data = landed([place("A", "2"), place("B", "4"), place("B", "5", Date=datetime(2024, 2, 1)), place("C", "9", "S"),
                   place("D", "99", Dim1="SEX_MLE"), area("N", "7"), area("N", "5", Date=datetime(2024, 3, 1)), area("GLB", "9.5"),
                   area("S", "9"), area("S", "1", TimeDimensionValue="2021"), area("S", "8", Dim2="AGE")])
    got = sorted(tuple(r)[1:] for r in series.area_figure_check(spark, data).collect())
    assert got == [("GLB", 2020, 9.5, 3, 16 / 3, 2.0, 9.0, False), ("N", 2020, 5.0, 2, 3.5, 2.0, 5.0, True),
                   ("S", 2020, 9.0, 1, 9.0, 9.0, 9.0, True), ("S", 2021, 1.0, 0, None, None, None, None)]


def test_uncertain_ranks(spark, landed):
    figures = [("A", "10", 8.0, 12.0), ("B", "9", 8.5, 9.5), ("C", "9", None, float("nan")), ("D", "5", 6.0, 7.0), ("E", "1", 0.5, 5.0)]
    data = landed([{"SpatialDim": c, "NumericValue": v, "Low": lo, "High": hi, "TimeDimensionValue": "2020"} for c, v, lo, hi in figures]
                  + [{"SpatialDim": "A", "NumericValue": "3", "TimeDimensionValue": "2021"}])
    got = {(r.country_code, r.year): (r.low, r.high, r.rank, r.best_rank, r.worst_rank) for r in series.rank_uncertainty(spark, data).collect()}
    assert got == {("A", 2020): (8.0, 12.0, 1, 1, 3), ("B", 2020): (8.5, 9.5, 2, 1, 3), ("C", 2020): (9.0, 9.0, 2, 1, 3),
                   ("D", 2020): (5.0, 7.0, 4, 4, 4), ("E", 2020): (0.5, 5.0, 5, 4, 5), ("A", 2021): (3.0, 3.0, 1, 1, 1)}


def test_past_projections(spark, landed):
    means = [(2000, 1), (2001, 2), (2002, 3), (2005, 8), (2006, 8)]
    data = landed([{"IndicatorCode": "HX_INC_0020", "SpatialDim": "A", "NumericValue": str(v), "TimeDimensionValue": str(y)} for y, v in means]
                  + [{"IndicatorCode": "HX_INC_0020", "SpatialDim": "B", "NumericValue": "1", "TimeDimensionValue": str(y)} for y in (1, 2, 3)])
    (row,) = trends.trend_backtest(spark, data).collect()
    # 2005: the line reads 6, the nearest point 3. 2006: through (0, 1), (1, 2), (2, 3), (5, 8) it reads 3.5 + 10/7 (6 - 2).
    line = 3.5 + 20 / 14 * 4
    assert (row.country_code, row.n_forecasts) == ("A", 2)
    assert abs(row.mean_abs_error - (2 + abs(line - 8)) / 2) < 1e-9 and row.naive_abs_error == 2.5


def test_feed_scan_fails_as_a_whole_and_names_the_address(spark, tmp_path):
    # Made-up responses; two files with equal content both count.
    body = '{"value": [{"Id": 1, "SpatialDim": "\\u00c9\\ud83d\\ude00", "NumericValue": 1.50}]}'
    for name, text in (("a", body), ("b", body), ("empty", '{"value": []}'), ("bad", '{"value": null}')):
        (tmp_path / name).write_text(text, encoding="utf-8")
    address = {name: (tmp_path / name).as_uri() for name in ("a", "b", "empty", "bad", "missing")}
    rows = feed.feed_scan(spark, [address["a"], address["b"], address["empty"]], [7, 8, 9]).collect()
    assert sorted((r.page_id, r.SpatialDim, r.NumericValue) for r in rows) == [(7, "É\U0001f600", "1.50"), (8, "É\U0001f600", "1.50")]
    for name in ("bad", "missing"):
        with pytest.raises(Exception, match=f"feed address {address[name]}"):
            feed.feed_scan(spark, [address["a"], address[name]]).collect()
