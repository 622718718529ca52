"""Restart safety of merges and streams: deliveries split into several landed files."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ratepanel.operators import kpi
from ratepanel.operators.latest import latest_per_key
from ratepanel.plans import etl, records
from ratepanel.session import fresh_work_path
from ratepanel.sources import tables
from ratepanel.streaming import jobs as streaming
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def deliveries(spark, sf001):
    """The observations split by delivery quarter into four landed files."""
    landing = fresh_work_path(spark, "test-landing")
    obs = tables.observations(spark, sf001)
    quarter = F.quarter("ingested_at")
    for q in range(1, 5):
        (obs.where(quarter == q).coalesce(1).write
         .parquet(f"{landing}/part{q}"))
    return landing, obs


def test_merge_is_batching_invariant(spark, sf001):
    obs = tables.observations(spark, sf001)
    expected = latest_per_key(obs).collect()
    store = fresh_work_path(spark, "test-upsert")
    records.merge_deliveries(spark, obs, store, until=datetime(2024, 3, 31))
    records.merge_deliveries(spark, obs, store, until=datetime(2024, 8, 15))
    table = records.merge_deliveries(spark, obs, store)
    v = table.current_version()
    records.merge_deliveries(spark, obs, store)
    assert table.current_version() == v
    assert_same_rows(table.read().collect(), expected)


def test_panel_stream_restarts_without_loss(spark, sf001, deliveries):
    landing, _ = deliveries
    source = fresh_work_path(spark, "test-stream-src")
    sink = fresh_work_path(spark, "test-stream-sink")
    ck = fresh_work_path(spark, "test-stream-ck")
    places = tables.places(spark, sf001)
    # First run sees two deliveries; the stream stops; two more land; it resumes.
    for q in (1, 2):
        spark.read.parquet(f"{landing}/part{q}").write.mode("append").parquet(source)
    streaming.run_panel_ingest(spark, source, places, sink=sink, checkpoint=ck,
                               max_files_per_trigger=1)
    for q in (3, 4):
        spark.read.parquet(f"{landing}/part{q}").write.mode("append").parquet(source)
    got = streaming.run_panel_ingest(spark, source, places, sink=sink, checkpoint=ck,
                                     max_files_per_trigger=1)
    again = streaming.run_panel_ingest(spark, source, places, sink=sink, checkpoint=ck)
    assert_same_rows(got.collect(), etl.panel(spark, sf001).collect())
    assert again.count() == got.count()


def test_group_means_and_upsert_streams(spark, sf001, deliveries):
    landing, obs = deliveries
    places = tables.places(spark, sf001)
    source = fresh_work_path(spark, "test-stream-src2")
    sink, ck = fresh_work_path(spark, "gm-sink"), fresh_work_path(spark, "gm-ck")
    store, ck2 = fresh_work_path(spark, "up-store"), fresh_work_path(spark, "up-ck")
    kpi_sink, kpi_ck = fresh_work_path(spark, "kpi-sink"), fresh_work_path(spark, "kpi-ck")
    dd_sink, dd_ck = fresh_work_path(spark, "dd-sink"), fresh_work_path(spark, "dd-ck")
    # Each delivery lands, then every stream restarts from its checkpoint.
    for q in (1, 2, 3, 4):
        spark.read.parquet(f"{landing}/part{q}").write.mode("append").parquet(source)
        means = streaming.run_group_means(spark, source, places, sink=sink, checkpoint=ck)
        current = streaming.run_upsert(spark, source, store=store, checkpoint=ck2)
        summary = streaming.run_kpi_summary(spark, source, places, sink=kpi_sink,
                                            checkpoint=kpi_ck)
        deduped = streaming.run_dedup(spark, source, sink=dd_sink, checkpoint=dd_ck)
    p = etl.panel(spark, sf001)
    expected = p.groupBy("year", "continent").agg(F.count(F.lit(1)), F.avg("tb_incidence"))
    assert_same_rows(means.collect(), expected.collect())
    want = latest_per_key(obs).select(*streaming.UPSERT_COLUMNS)
    assert_same_rows(current.collect(), want.collect())
    assert_same_rows(summary.collect(), kpi.kpi_summary(p).collect())
    assert_same_rows(deduped.collect(),
                     obs.dropDuplicates(["Id"]).select(*streaming.DEDUP_COLUMNS).collect())


@pytest.mark.parametrize("split", ["Id % 2 = 0", "hash(SpatialDim) % 3 = 0", "ingested_at > timestamp'2024-07-01'"])
def test_merge_does_not_depend_on_how_deliveries_are_split(spark, sf001, split):
    obs = tables.observations(spark, sf001)
    store = fresh_work_path(spark, "test-split")
    rest = f"NOT coalesce({split}, false)"
    for part in (split, rest, split):  # the later half first, and one half again
        table = records.merge_deliveries(spark, obs.where(part), store)
    assert_same_rows(table.read().collect(), latest_per_key(obs).collect())


def test_small_delivery_leaves_the_table_in_place(spark, sf001):
    obs = tables.observations(spark, sf001)
    table = records.merge_deliveries(spark, obs, fresh_work_path(spark, "test-small"))
    (large,) = table.state()[1]
    few = latest_per_key(obs).limit(3).withColumn("Date", F.expr("Date + interval 1 day"))
    few = few.union(obs.limit(1).withColumn("Dim2", F.lit("new key"))).cache()
    assert table.merge(few) == 2 and table.merge(few) is None
    assert [(layer == large, layer["rows"]) for layer in table.state()[1]] == [(True, large["rows"]), (False, 4)]
    assert_same_rows(table.read().collect(), latest_per_key(obs.union(few)).collect())


def test_run_after_a_stop_reads_new_files_only(spark, deliveries, monkeypatch):
    landing, obs = deliveries
    data_dir, store = fresh_work_path(spark, "test-files"), fresh_work_path(spark, "test-files-store")
    merged = []
    merge = records.CurrentRecords.merge
    monkeypatch.setattr(records.CurrentRecords, "merge", lambda self, df, labels: merged.append(df.count()) or merge(self, df, labels))
    for q in (2, 1, 4, 3):
        spark.read.parquet(f"{landing}/part{q}").coalesce(1).write.mode("append").parquet(f"{data_dir}/observations.parquet")
        got = records.panel_upsert(spark, data_dir, store)
        records.panel_upsert(spark, data_dir, store)
    assert merged == [obs.where(F.quarter("ingested_at") == q).count() for q in (2, 1, 4, 3)]
    assert_same_rows(got.collect(), latest_per_key(obs).collect())


def test_new_checkpoint_on_existing_table_loses_nothing(spark, deliveries):
    landing, obs = deliveries
    store = fresh_work_path(spark, "up-store2")
    for q in (4, 1, 2, 3):
        current = streaming.run_upsert(spark, f"{landing}/part{q}", store=store,
                                       checkpoint=fresh_work_path(spark, "up-ck2"))
    assert_same_rows(current.collect(), latest_per_key(obs).select(*streaming.UPSERT_COLUMNS).collect())
