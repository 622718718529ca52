"""Tables built from raw responses agree with a plain reading of the same pages."""

import json
import os
from collections import Counter
from datetime import datetime

import pytest

from ratepanel.config import DEFAULT_INDICATOR
from ratepanel.plans import feed, responses
from ratepanel.schemas import FEED_PAGES, FEED_RECORD
from ratepanel.sources import tables


class Number(str):
    """A JSON number as written."""


def usable(spark, data_dir, name):
    """The usable responses as ``(url, fetched_at, page_id, elements)``."""
    for page in tables.read_table(spark, data_dir, name).collect():
        try:
            body = json.loads(page.body, parse_int=Number, parse_float=Number)
        except ValueError:
            continue
        if page.http_status == 200 and isinstance(body, dict) and isinstance(body.get("value"), list):
            yield page.url, page.fetched_at, page.page_id, body["value"]


def latest(pages):
    best = {}
    for url, fetched_at, page_id, elements in pages:
        best[url] = max(best.get(url, (fetched_at, page_id, elements)), (fetched_at, page_id, elements), key=lambda p: p[:2])
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_table_from_responses(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    titles = {}
    for _, _, elements in latest(usable(spark, data_dir, "place_pages")).values():
        for place in elements:
            titles.setdefault(place.get("Code"), []).append(place.get("Title"))
    expected = Counter()
    for _, _, elements in latest(usable(spark, data_dir, "feed_pages")).values():
        for r in elements:
            if r.get("IndicatorCode") == DEFAULT_INDICATOR and r.get("ParentLocation") is not None:
                for title in titles.get(r.get("SpatialDim"), [None]):
                    expected[(r["ParentLocation"], r.get("SpatialDim"), r.get("TimeDimensionValue"),
                              r.get("NumericValue"), title)] += 1
    assert expected
    assert Counter(map(tuple, responses.clean_table_from_responses(spark, data_dir).collect())) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_place_name_history(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    pages = list(usable(spark, data_dir, "place_pages"))
    current = latest(pages)
    expected = {}
    for url, fetched_at, page_id, elements in pages:
        for place in elements:
            key = (place.get("Code"), place.get("Title"), place.get("ParentTitle"))
            first, last, now = expected.get(key, (fetched_at, fetched_at, False))
            expected[key] = (min(first, fetched_at), max(last, fetched_at), now or current[url][:2] == (fetched_at, page_id))
    assert expected
    rows = responses.place_name_history(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {tuple(row[:3]): tuple(row[3:]) for row in rows} == expected


def landed(spark, folder, feed, places):
    """Write made-up responses: ``(url, day, status, body)``."""
    for name, pages in (("feed_pages", feed), ("place_pages", places)):
        rows = [(i, url, datetime(2024, 1, day), status, "application/json", body)
                for i, (url, day, status, body) in enumerate(pages)]
        spark.createDataFrame(rows, FEED_PAGES).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_failed_refetch_and_missing_urls(spark, tmp_path):
    record = {"IndicatorCode": DEFAULT_INDICATOR, "SpatialDim": "A", "ParentLocation": "North", "TimeDimensionValue": 2016}
    page = json.dumps({"value": [record]})[:-3] + ', "NumericValue": 1.50}]}'
    feed = [("f1", 1, 200, '{"value": []}'), ("f1", 2, 200, page), ("f1", 3, 500, page), ("f2", 1, 200, "{"), ("f2", 2, 404, "")]
    places = [("p1", 1, 200, '{"value": [{"Code": "A", "Title": " Old"}]}'),
              ("p1", 2, 200, '{"value": [{"Code": "A", "Title": "New"}]}'), ("p1", 3, 200, '{"value": null}')]
    landed(spark, tmp_path, feed, places)
    root = str(tmp_path / "published")
    table = responses.clean_table_from_responses(spark, str(tmp_path), root=root)
    assert [tuple(r) for r in table.collect()] == [("North", "A", "2016", "1.50", "New")]
    report = spark.read.parquet(f"{root}/urls_without_response").collect()
    assert [(r.source, r.url, r.n_fetches, r.reason) for r in report] == [("feed_pages", "f2", 2, "http_error")]
    history = responses.place_name_history(spark, str(tmp_path)).orderBy("first_seen").collect()
    assert [(r.Title, r.is_current) for r in history] == [(" Old", False), ("New", True)]


def _hands_over_few_pages(rows) -> bool:
    """Whether pages go to Python a hundred at a time; Arrow would hand over ten thousand."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_latest_elements_need_few_pages_at_a_time(spark, sf001):
    assert _hands_over_few_pages(responses.latest_elements(tables.read_table(spark, sf001, "feed_pages"), FEED_RECORD))


def test_urls_without_response_need_few_pages_at_a_time(spark, sf001):
    assert _hands_over_few_pages(responses.urls_without_response(spark, sf001))


def test_latest_fetches_need_few_pages_at_a_time(spark, sf001):
    assert _hands_over_few_pages(feed.feed_records_latest_fetch(spark, sf001))
