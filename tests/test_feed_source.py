"""Fetching feed pages from URLs (local files only: no server, no network)."""

import json
import pickle

import pytest

from ratepanel.plans import feed
from ratepanel.session import fresh_work_path
from ratepanel.sources.feed_source import FeedUrlReader, dimension_from_pages, fetch_pages


def test_fetch_and_ingest(spark, tmp_path):
    # Made-up feed responses saved as files.
    good = tmp_path / "page1.json"
    good.write_text(json.dumps({"value": [
        {"Id": 10, "IndicatorCode": "X", "SpatialDim": "AAA", "NumericValue": 1.25,
         "TimeDimensionValue": "2020", "Date": "2024-01-01T00:00:00Z"}]}), encoding="utf-8")
    broken = tmp_path / "page2.json"
    broken.write_text("<html>gateway timeout</html>", encoding="utf-8")
    urls = [good.as_uri(), broken.as_uri(), (tmp_path / "missing.json").as_uri()]
    pages = fetch_pages(spark, urls, first_page_id=100)
    got = {r.url: (r.page_id, r.http_status) for r in pages.collect()}
    assert got[urls[0]] == (100, 200) and got[urls[1]] == (101, 200)
    assert got[urls[2]][1] == 0
    store = fresh_work_path(spark, "test-fetch")
    feed.ingest_pages(spark, pages, store)
    recs = feed.read_records(spark, store).collect()
    assert [(r.page_id, r.Id, r.NumericValue) for r in recs] == [(100, 10, "1.25")]
    reasons = {r.page_id: r.reason for r in feed.read_quarantine(spark, store).collect()}
    assert reasons == {101: "bad_json", 102: "http_error"}


def test_many_urls_share_tasks(spark, tmp_path):
    page = tmp_path / "page.json"
    page.write_text('{"value": []}', encoding="utf-8")  # made up
    reader = FeedUrlReader({"urls": json.dumps([page.as_uri()] * 2_500), "first_page_id": "5"})
    parts = reader.partitions()
    assert len(parts) == 1_000
    assert sorted(row[0] for part in parts for row in part.value) == list(range(5, 2_505))
    assert len(pickle.dumps(reader)) < 1_000  # no task carries the URLs of the others
    table = spark.range(2_500).selectExpr("id AS page_id", f"'{page.as_uri()}' AS url")
    pages = fetch_pages(spark, table)
    assert pages.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert pages.where("http_status = 200").agg({"page_id": "sum"}).first()[0] == sum(range(2_500))


def test_dimension_pages(spark, tmp_path):
    # Made-up dimension listing.
    page = tmp_path / "dim.json"
    page.write_text(json.dumps({"value": [{"Code": "AAA", "Title": " Alphaland ", "Extra": 1},
                                          {"Code": None, "Title": "No code"}]}), encoding="utf-8")
    dim = dimension_from_pages(fetch_pages(spark, [page.as_uri()])).collect()
    assert [tuple(r) for r in dim] == [("AAA", " Alphaland "), (None, "No code")]
    bad = tmp_path / "bad.json"
    bad.write_text('{"other": []}', encoding="utf-8")
    with pytest.raises(Exception, match="no record array"):
        dimension_from_pages(fetch_pages(spark, [bad.as_uri()])).collect()


def test_refresh_from_urls_publishes_only_on_success(spark, tmp_path):
    from datetime import datetime

    from ratepanel.plans.snapshot import current_snapshot, refresh_snapshot_from_urls

    # Made-up feed and dimension responses.
    feed_page = tmp_path / "feed.json"
    feed_page.write_text(json.dumps({"value": [
        {"Id": 1, "IndicatorCode": "X", "SpatialDim": "AAA", "ParentLocation": "North",
         "TimeDimensionValue": 2020, "NumericValue": 5.5},
        {"Id": 2, "IndicatorCode": "X", "SpatialDim": "BBB", "ParentLocation": None,
         "TimeDimensionValue": 2020, "NumericValue": 1}]}), encoding="utf-8")
    dim_page = tmp_path / "dim.json"
    dim_page.write_text(json.dumps({"value": [{"Code": "AAA", "Title": "Alphaland"}]}),
                        encoding="utf-8")
    root = fresh_work_path(spark, "test-url-snap")
    ok = refresh_snapshot_from_urls(spark, [feed_page.as_uri()], [dim_page.as_uri()], root,
                                    datetime(2024, 5, 1)).first()
    assert (ok.status, ok.n_rows) == ("ok", 1)
    rows = [tuple(r) for r in current_snapshot(spark, root).collect()]
    assert rows == [("North", "AAA", "2020", "5.5", "Alphaland")]
    empty = tmp_path / "empty.json"
    empty.write_text('{"value": null}', encoding="utf-8")
    bad = refresh_snapshot_from_urls(spark, [feed_page.as_uri(), empty.as_uri()],
                                     [dim_page.as_uri()], root, datetime(2024, 6, 1)).first()
    assert bad.status == "failed" and "no record array" in bad.error
    assert [tuple(r) for r in current_snapshot(spark, root).collect()] == rows
