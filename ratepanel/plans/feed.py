"""Feed-page jobs: incremental ingest with quarantine, error report, latest fetch."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.session import data_key, work_path
from ratepanel.sources import tables
from ratepanel.sources.feed_pages import (
    RECORD_COLUMNS, classify, explode_records, record_struct, typed_record_columns,
)
from ratepanel.sources.feed_source import DEFAULT_TIMEOUT, fetch_pages
from ratepanel.sources.layered import LayeredTable

# Columns of the page ledger: every processed page, with the reason when rejected.
LEDGER_COLUMNS = ("page_id", "url", "fetched_at", "http_status", "reason")



def _store(spark: SparkSession, store: str) -> LayeredTable:
    return LayeredTable(spark, store, partition_by=("kind",))


def _kind(rows: DataFrame | None, kind: str) -> DataFrame | None:
    return None if rows is None else rows.where(F.col("kind") == kind).drop("kind")


def ingest_pages(spark: SparkSession, pages: DataFrame, store: str) -> None:
    """Add the records and ledger rows of pages not loaded before to ``store``.

    ``kind=record`` holds the records, ``kind=page`` one ledger row per processed
    page (rejected pages carry their reason: the quarantine). A batch counts only
    once it is committed, so wherever a run stops, all of a batch is loaded or none,
    and a rerun loads nothing twice. If another run commits first, the pages are
    compared with its ledger again.
    """
    table = _store(spark, store)
    while True:
        version, layers = table.state()
        ledger = _kind(table.rows_of(layers), "page")
        fresh = pages if ledger is None else pages.join(ledger.select("page_id"), "page_id", "left_anti")
        if fresh.isEmpty() or table.add(_batch(fresh), after=version):
            return


def _batch(fresh: DataFrame) -> DataFrame:
    """The records and ledger rows of some pages."""
    classified = classify(fresh)
    rec = F.transform(
        F.coalesce(F.when(F.col("accepted"), F.col("_records")), F.array().cast("array<string>")),
        lambda raw: F.struct(F.lit("record").alias("kind"), record_struct(raw).alias("_rec")))
    page_row = F.struct(F.lit("page").alias("kind"), F.lit(None).alias("_rec"))
    rows = classified.select(*LEDGER_COLUMNS, F.explode(F.concat(rec, F.array(page_row))).alias("_o"))
    return rows.select(
        "page_id", F.col("_o.kind").alias("kind"),
        *[F.when(F.col("_o.kind") == "page", F.col(c)).alias(c) for c in LEDGER_COLUMNS[1:]],
        *typed_record_columns("_o._rec"))


def read_records(spark: SparkSession, store: str) -> DataFrame:
    recs = _kind(_store(spark, store).read(), "record")
    if recs is None:
        return explode_records(classify(spark.createDataFrame(
            [], "page_id bigint, url string, fetched_at timestamp, http_status int, "
                "content_type string, body string")))
    return recs.select(*RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    pages = _kind(_store(spark, store).read(), "page")
    return pages.where(F.col("reason").isNotNull()).select("page_id", "url", "http_status",
                                                           "reason")


def feed_page_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load every not-yet-loaded page of ``feed_pages``; return all records loaded so far."""
    store = store or work_path(spark, "feed_ingest", data_key(data_dir))
    ingest_pages(spark, tables.read_table(spark, data_dir, "feed_pages"), store)
    return read_records(spark, store)


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every accepted page, without any ingest state (a refetched
    page contributes its records again)."""
    return explode_records(classify(tables.read_table(spark, data_dir, "feed_pages")))


def feed_scan(spark: SparkSession, addresses: list[str] | DataFrame, page_ids: list[int] | None = None,
              timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """The records found at a list of feed addresses, or a table of them (``page_id, url``), each fetched whole.

    An address that cannot be read within ``timeout`` seconds, answers with an error or
    holds no ``value`` array fails the job, which then names it. Pages are numbered from
    1 unless ``page_ids`` or the table gives their numbers.
    """
    pages = classify(fetch_pages(spark, addresses, timeout=timeout, page_ids=page_ids))
    failure = F.concat(F.lit("feed address "), F.col("url"), F.lit(" has no record array: "), F.col("reason"))
    checked = pages.withColumn("_records", F.when(F.col("accepted"), F.col("_records")).otherwise(F.raise_error(failure)))
    return explode_records(checked.withColumn("accepted", F.lit(True)))


def feed_page_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page that cannot be loaded, with its reason and whether a later fetch worked."""
    classified = classify(tables.read_table(spark, data_dir, "feed_pages")) \
        .select("page_id", "url", "fetched_at", "http_status", "accepted", "reason")
    last_ok = (classified.where("accepted").groupBy("url")
               .agg(F.max("fetched_at").alias("_last_ok")))
    rejected = classified.where(~F.col("accepted")).join(last_ok, "url", "left")
    return rejected.select(
        "page_id", "url", "fetched_at", "http_status", "reason",
        F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("refetched_ok"))


def feed_records_latest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each URL's latest accepted fetch only (ties to the greatest page id)."""
    pages = tables.read_table(spark, data_dir, "feed_pages")
    flags = classify(pages).where("accepted").select("page_id", "url", "fetched_at")
    winners = flags.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")).select("page_id")
    kept = pages.join(winners, "page_id", "left_semi")
    return explode_records(classify(kept))
