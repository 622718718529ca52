"""Tables built straight from raw responses of the feed and of the place listing.

Every URL counts with its latest usable response: HTTP status 200 and a JSON
object whose ``value`` is an array. Pages that were fetched again do not double
the data, and a failed refetch does not lose what an earlier fetch brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.config import DEFAULT_INDICATOR
from ratepanel.operators.keys import null_safe_join
from ratepanel.operators.order_stats import materialize
from ratepanel.operators.panel import FEED_FIELDS, clean_table, join_place_titles
from ratepanel.plans.etl import clean_csv_table
from ratepanel.schemas import FEED_RECORD, LISTED_PLACE
from ratepanel.session import data_key, work_path
from ratepanel.sources import tables
from ratepanel.sources.feed_pages import classify

PAGE_TABLES = ("feed_pages", "place_pages")


def latest_elements(pages: DataFrame, schema) -> DataFrame:
    """The array elements of each URL's latest usable response, read with ``schema``."""
    latest = classify(pages).where("accepted").groupBy("url").agg(
        F.max_by("_records", F.struct("fetched_at", "page_id")).alias("elements"))
    return latest.select(F.explode("elements").alias("element")).select(F.from_json("element", schema).alias("e")).select("e.*")


def urls_without_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URLs that never gave a usable response: ``source`` table, ``url``, fetches and last failure."""
    def missing(name: str) -> DataFrame:
        pages = classify(tables.read_table(spark, data_dir, name))
        last = F.max(F.struct("fetched_at", "page_id", "reason"))
        return (pages.groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"), last.alias("last"),
                                         F.max("accepted").alias("answered"))
                .where("not answered")
                .select(F.lit(name).alias("source"), "url", "n_fetches",
                        F.col("last.fetched_at").alias("last_fetched_at"), "last.reason"))

    return missing(PAGE_TABLES[0]).union(missing(PAGE_TABLES[1]))


def clean_table_from_responses(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                               root: str | None = None) -> DataFrame:
    """Build one indicator's clean table from raw responses, publish it as CSV and read it back.

    The new table is written aside and becomes current only when it is complete;
    if anything fails before, the error is raised and the previous table stays.
    URLs that add nothing are reported in ``<root>/urls_without_response``.
    """
    root = root or work_path(spark, "clean_from_responses", data_key(data_dir), indicator)
    records = latest_elements(tables.read_table(spark, data_dir, "feed_pages"), FEED_RECORD)
    places = latest_elements(tables.read_table(spark, data_dir, "place_pages"), LISTED_PLACE)
    feed = records.where(F.col("IndicatorCode") == indicator).select(*FEED_FIELDS)
    urls_without_response(spark, data_dir).write.mode("overwrite").parquet(f"{root}/urls_without_response")
    table = clean_csv_table(spark, f"{root}/table")
    # Written first: the size of the listing is checked before it is broadcast.
    table.commit(clean_table(join_place_titles(feed, materialize(places))))
    return table.read()


def place_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title and area group that a place was listed under, when, and whether it still is.

    A version is current when the latest usable response of some URL lists it.
    """
    version = LISTED_PLACE.names
    pages = materialize(classify(tables.read_table(spark, data_dir, "place_pages")).where("accepted").select(
        "url", "fetched_at", "page_id", F.transform("_records", lambda r: F.from_json(r, LISTED_PLACE)).alias("places")))
    fetch = F.struct("fetched_at", "page_id")
    latest = pages.groupBy("url").agg(F.max(fetch).alias("latest"))
    listed = (pages.select("url", fetch.alias("fetch"), F.explode("places").alias("place")).select("url", "fetch", "place.*")
              .groupBy("url", *version).agg(F.min("fetch.fetched_at").alias("first_seen"), F.max("fetch").alias("last")))
    return null_safe_join(listed, latest, ["url"]).groupBy(*version).agg(
        F.min("first_seen").alias("first_seen"), F.max("last.fetched_at").alias("last_seen"),
        F.max(F.col("last") == F.col("latest")).alias("is_current"))
