"""Feed page acceptance, record extraction and restart safety on made-up responses."""

import json
from datetime import datetime

from ratepanel.plans import feed
from ratepanel.session import fresh_work_path
from ratepanel.sources.feed_pages import classify, explode_records

SCHEMA = ("page_id bigint, url string, fetched_at timestamp, http_status int, "
          "content_type string, body string")


def _pages(spark):
    # Made-up responses of a paged indicator feed, including broken ones.
    rec = {"Id": 1, "IndicatorCode": "X", "SpatialDim": "AAA", "ParentLocation": "North",
           "TimeDimensionValue": 2020, "NumericValue": 12.5, "Dim1": None,
           "Date": "2024-01-02T03:04:05+02:00", "Extra": {"ignored": True}}
    ok = json.dumps({"@odata.context": "x", "value": [rec, {"Id": 2, "NumericValue": "n/a"}]})
    t = datetime(2024, 1, 1)
    rows = [
        (1, "u1", t, 200, "application/json", ok),
        (2, "u2", t, 500, "text/html", "<html>error</html>"),
        (3, "u3", t, 200, "text/html", "<html>oops</html>"),
        (4, "u4", t, 200, "application/json", '{"value": null}'),
        (5, "u5", t, 200, "application/json", '{"other": []}'),
        (6, "u6", t, 200, "application/json", '{"value": []}'),
        (7, "u7", t, 200, "application/json", '{"value": [{"Id": 3'),
        (8, "u1", datetime(2024, 2, 1), 200, "application/json", ok),
        (9, "u3", datetime(2024, 2, 1), 200, "application/json", '{"value": []}'),
        (10, "u8", t, 200, "application/json", ""),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_classification(spark):
    got = {r.page_id: (r.accepted, r.reason) for r in classify(_pages(spark)).collect()}
    assert got == {1: (True, None), 2: (False, "http_error"), 3: (False, "bad_json"),
                   4: (False, "no_records"), 5: (False, "no_records"), 6: (True, None),
                   7: (False, "bad_json"), 8: (True, None), 9: (True, None),
                   10: (False, "bad_json")}


def test_records(spark):
    rows = explode_records(classify(_pages(spark))).orderBy("page_id", "Id").collect()
    assert [(r.page_id, r.Id) for r in rows] == [(1, 1), (1, 2), (8, 1), (8, 2)]
    first = rows[0]
    assert first.NumericValue == "12.5" and first.TimeDimensionValue == "2020"
    assert first.Date == datetime(2024, 1, 2, 1, 4, 5)
    assert rows[1].NumericValue == "n/a" and rows[1].SpatialDim is None


def test_ingest_is_restart_safe(spark):
    store = fresh_work_path(spark, "test-feed")
    pages = _pages(spark)
    feed.ingest_pages(spark, pages.where("page_id <= 5"), store)
    feed.ingest_pages(spark, pages, store)
    feed.ingest_pages(spark, pages, store)
    assert feed.read_records(spark, store).count() == 4
    rejected = {r.page_id: r.reason for r in feed.read_quarantine(spark, store).collect()}
    assert rejected == {2: "http_error", 3: "bad_json", 4: "no_records", 5: "no_records",
                        7: "bad_json", 10: "bad_json"}


def test_number_text_survives_and_stray_text_is_rejected(spark):
    # Made-up bodies with numbers that a JSON reader would print differently.
    numbers = ["1.50", "12345678.9", "1e3", "0.1234567890123456789", "-0.0"]
    body = '{"value": [' + ", ".join(f'{{"Id": {n}, "NumericValue": {x}}}' for n, x in enumerate(numbers)) + "]}"
    t = datetime(2024, 1, 1)
    pages = spark.createDataFrame([(1, "u", t, 200, "j", body), (2, "u", t, 200, "j", body + " stray")], SCHEMA)
    classified = classify(pages)
    assert {r.page_id: r.reason for r in classified.collect()} == {1: None, 2: "bad_json"}
    got = explode_records(classified).orderBy("Id").collect()
    assert [r.NumericValue for r in got] == numbers


def test_batch_that_was_not_logged_is_loaded_again(spark):
    store = fresh_work_path(spark, "test-stopped")
    pages = _pages(spark)
    # A run that stopped after writing its files and before logging them.
    feed._store(spark, store)._write(spark.createDataFrame([("record", 1)], "kind string, page_id long"), None)
    feed.ingest_pages(spark, pages, store)
    assert feed.read_records(spark, store).count() == 4


def test_half_an_emoji_and_deep_nesting_pass_next_to_good_pages(spark):
    # Made-up bodies: a cut surrogate pair, and unread members nested deeper than any parser follows.
    deep = '{"value": [{"Id": 5, "Extra": ' + "[" * 200_000 + '"]"' + "]" * 200_000 + ', "Dim1": "after"}]}'
    bodies = ['{"value": [{"Id": 4, "SpatialDim": "\\ud83d", "Dim1": "\\ud83d\\ude00"}]}', deep, deep[:-2] + "}}", '{"value": [{"Id": 6}]}']
    t = datetime(2024, 1, 1)
    pages = spark.createDataFrame([(n, f"u{n}", t, 200, "j", body) for n, body in enumerate(bodies)], SCHEMA)
    store = fresh_work_path(spark, "test-odd-pages")
    feed.ingest_pages(spark, pages, store)
    assert {r.page_id: r.reason for r in feed.read_quarantine(spark, store).collect()} == {2: "bad_json"}
    got = {r.Id: (r.SpatialDim, r.Dim1) for r in feed.read_records(spark, store).collect()}
    assert got == {4: ("?", "\U0001f600"), 5: (None, "after"), 6: (None, None)}


def test_workers_hold_few_pages_at_a_time(spark):
    plan = explode_records(classify(_pages(spark)))._jdf.queryExecution().executedPlan().toString()
    # Arrow would hand over ten thousand pages at once.
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
