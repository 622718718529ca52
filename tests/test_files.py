"""CSV round trips and snapshot publishing, on small rows built here."""

from datetime import datetime

from ratepanel.plans import etl
from ratepanel.plans.snapshot import current_snapshot, refresh
from ratepanel.session import fresh_work_path
from ratepanel.sources import csv_io
from tests.compare import assert_same_rows

ROWS = [
    ("North", "AAA", 2020, 1.5, 'Phi "Isles"'),
    ("North", "BBB", 2020, 2.0, "Béta, Republic of"),
    ("South ", "CCC", 2021, 1e-7, "  spaced  "),
    ("South", "DDD", 2021, 123456789.125, None),
    ("South", "EEE", 2021, 0.0, "NA"),
    ("South", "FFF", 2022, 3.0, ""),
    ("South", None, 2022, 4.0, "Gamma (State of)"),
    ("East", "GGG", 2022, 5.0, "line\nbreak"),
]
SCHEMA = "continent string, country_code string, year int, tb_incidence double, Country string"


def test_panel_csv_round_trip(spark):
    path = fresh_work_path(spark, "test-csv")
    csv_io.write_csv(spark.createDataFrame(ROWS, SCHEMA), path)
    back = etl.load_panel_csv(spark, path).collect()
    expected = [r if r[4] not in ("NA", "") else r[:4] + (None,) for r in ROWS]
    assert_same_rows(back, expected)


def test_text_round_trip_keeps_empty_and_null(spark):
    path = fresh_work_path(spark, "test-csv-text")
    rows = [("a", "", None, "x,y", '"q"'), (" b ", None, "", "ü", "NA")]
    df = spark.createDataFrame(rows, "continent string, country_code string, year string, "
                                     "tb_incidence string, Country string")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_text(spark, path, list(df.columns)).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_read_by_header_name(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text("Country,year,tb_incidence,country_code,continent\n"
                    "Alphaland,2020,1e3,AAA,North\nX,2020,5,BBB,NA\n", encoding="utf-8")
    rows = etl.load_panel_csv(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("North", "AAA", 2020, 1000.0, "Alphaland")]


def test_failed_refresh_keeps_previous_snapshot(spark):
    root = fresh_work_path(spark, "test-snap")
    first = spark.createDataFrame([("North", "AAA", "2020", "1", "A")],
                                  "continent string, country_code string, year string, "
                                  "tb_incidence string, Country string")
    ok = refresh(spark, lambda: first, root, datetime(2024, 1, 1)).first()
    assert (ok.status, ok.n_rows, ok.error) == ("ok", 1, None)
    before = current_snapshot(spark, root).collect()

    def broken():
        return spark.read.parquet(root + "/does-not-exist")

    bad = refresh(spark, broken, root, datetime(2024, 2, 1)).first()
    assert bad.status == "failed" and bad.n_rows is None and bad.error
    assert current_snapshot(spark, root).collect() == before


def test_rebuilt_indicators_lose_vanished_years_and_others_stay(spark):
    """A feed without some years replaces its indicator whole; an indicator it lacks is untouched."""
    from ratepanel.schemas import OBSERVATIONS, PLACES

    def feed(rows):
        folder = fresh_work_path(spark, "test-corrected")
        records = [{"IndicatorCode": i, "SpatialDim": "AAA", "ParentLocation": "North", "TimeDimensionValue": y,
                    "NumericValue": "1.5"} for i, y in rows]
        spark.createDataFrame(records, OBSERVATIONS).write.parquet(f"{folder}/observations.parquet")
        spark.createDataFrame([{"Code": "AAA", "Title": "Alphaland"}], PLACES).write.parquet(f"{folder}/places.parquet")
        return folder

    path = fresh_work_path(spark, "test-ind-panels")
    etl.indicator_panels_build(spark, feed([("X", "2010"), ("X", "2011"), ("Y", "2010")]), output_path=path)
    got = etl.indicator_panels_build(spark, feed([("X", "2011"), ("X", "2012")]), output_path=path)
    assert sorted((r.IndicatorCode, r.year) for r in got.collect()) == [("X", 2011), ("X", 2012), ("Y", 2010)]
