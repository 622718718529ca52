"""Feed-page jobs on the landed tables against a plain-Python JSON parse."""

import json
import os

import duckdb
import pytest

from ratepanel.plans import feed
from ratepanel.plans.etl import CLEAN_TABLE_SQL
from ratepanel.plans.snapshot import current_snapshot, refresh_snapshot
from ratepanel.session import fresh_work_path
from ratepanel.streaming import jobs as streaming
from tests.compare import assert_same_rows, duck


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _expected(data_dir):
    rows = duckdb.sql(f"SELECT page_id, url, fetched_at, http_status, body "
                      f"FROM '{data_dir}/feed_pages.parquet'").fetchall()
    pages, records = {}, []
    for page_id, url, fetched_at, status, body in rows:
        try:
            doc = json.loads(body, parse_float=str, parse_int=str)
        except ValueError:
            doc = None
        if status != 200:
            reason = "http_error"
        elif not isinstance(doc, dict):
            reason = "bad_json"
        elif not isinstance(doc.get("value"), list):
            reason = "no_records"
        else:
            reason = None
        pages[page_id] = (url, fetched_at, reason)
        if reason is None:
            for rec in doc["value"]:
                rec = rec if isinstance(rec, dict) else {}
                records.append((page_id, None if rec.get("Id") is None else int(rec["Id"]),
                                _text(rec.get("SpatialDim")), _text(rec.get("NumericValue")),
                                _text(rec.get("TimeDimensionValue"))))
    return pages, records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_jobs_match_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    pages, records = _expected(data_dir)
    cols = ["page_id", "Id", "SpatialDim", "NumericValue", "TimeDimensionValue"]
    got = feed.feed_page_ingest(spark, data_dir, store=fresh_work_path(spark, "bf")).select(*cols)
    assert_same_rows(got.collect(), records)
    assert_same_rows(feed.feed_records(spark, data_dir).select(*cols).collect(), records)
    streamed = streaming.run_feed_page_ingest(
        spark, streaming.landed_files(data_dir, "feed_pages"),
        store=fresh_work_path(spark, "bf-s"), checkpoint=fresh_work_path(spark, "bf-ck"))
    assert_same_rows(streamed.select(*cols).collect(), records)
    errors = {r.page_id: (r.reason, r.refetched_ok)
              for r in feed.feed_page_errors(spark, data_dir).collect()}
    for page_id, (url, fetched_at, reason) in pages.items():
        if reason is None:
            assert page_id not in errors
            continue
        later_ok = any(u == url and r is None and t > fetched_at for u, t, r in pages.values())
        assert errors[page_id] == (reason, later_ok)
    latest = {}
    for page_id, (url, fetched_at, reason) in pages.items():
        if reason is None:
            latest[url] = max(latest.get(url, (fetched_at, page_id)), (fetched_at, page_id))
    keep = {p for _, p in latest.values()}
    got_latest = feed.feed_records_latest_fetch(spark, data_dir).select(*cols)
    assert_same_rows(got_latest.collect(), [r for r in records if r[0] in keep])


def test_refresh_snapshot_publishes_clean_table(spark, sf001):
    root = fresh_work_path(spark, "bf-snap")
    row = refresh_snapshot(spark, sf001, root=root).first()
    expected = duck(sf001).execute(CLEAN_TABLE_SQL).fetchall()
    assert row.status == "ok" and row.n_rows == len(expected) and row.error is None
    assert_same_rows(current_snapshot(spark, root).collect(), expected)
