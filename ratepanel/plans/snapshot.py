"""Refresh the published clean table: rebuild, write aside, switch only on success."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.config import DEFAULT_INDICATOR
from ratepanel.plans.etl import clean_csv_table, clean_text, panel_cte
from ratepanel.functions.timeparts import delivery_month
from ratepanel.operators.panel import clean_table, indicator_feed, join_place_titles
from ratepanel.plans.feed import feed_scan
from ratepanel.plans.series import MONTHS_SQL, delivery_months
from ratepanel.session import data_key, fresh_work_path, work_path
from ratepanel.sources import tables
from ratepanel.sources.feed_source import dimension_from_pages, fetch_pages

RESULT_SCHEMA = "status string, n_rows bigint, refreshed_at timestamp, error string"

# Panels cached per snapshot location, dropped when a newer snapshot is published.
_CACHED: dict[str, tuple[int, DataFrame]] = {}


def current_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The current snapshot, cached until a refresh publishes a newer one."""
    table = clean_csv_table(spark, root)
    version = table.current_version()
    if version is None:
        return None
    cached = _CACHED.get(root)
    if cached is not None and cached[0] == version:
        return cached[1]
    df = table.read(version).persist()
    _CACHED[root] = (version, df)
    return df


def _drop_cached(root: str) -> None:
    cached = _CACHED.pop(root, None)
    if cached is not None:
        cached[1].unpersist()


def refresh(spark: SparkSession, build, root: str, refreshed_at: datetime | Callable[[], datetime]) -> DataFrame:
    """Publish ``build()`` (a DataFrame of the clean table) as the new current snapshot.

    The snapshot is written and counted before it becomes current.
    ``refreshed_at`` is a time or a function that finds it.

    Any failure -- an unreadable source, a malformed feed -- returns a
    ``failed`` row and leaves the previous snapshot current and unchanged.
    """
    table = clean_csv_table(spark, root)
    try:
        at = refreshed_at() if callable(refreshed_at) else refreshed_at
        folder = table.write(build())
        n_rows = table.read_folder(folder).count()
        table.publish(folder, at.isoformat(sep=" "))
    except Exception as exc:
        message = (str(exc).strip().splitlines() or [type(exc).__name__])[0] or type(exc).__name__
        return spark.createDataFrame([("failed", None, None, message)], RESULT_SCHEMA)
    _drop_cached(root)
    return spark.createDataFrame([("ok", n_rows, at, None)], RESULT_SCHEMA)



def refresh_snapshot(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                     refreshed_at: datetime | None = None, root: str | None = None) -> DataFrame:
    """Rebuild the clean table from the landed feed and publish it as the current snapshot.

    ``refreshed_at`` defaults to the latest delivery time of the indicator.
    """
    root = root or work_path(spark, "snapshots", data_key(data_dir), indicator)

    def latest_delivery() -> datetime:
        records = tables.observations(spark, data_dir).where(F.col("IndicatorCode") == indicator)
        return records.agg(F.max("ingested_at")).first()[0] or datetime(1970, 1, 1)

    return refresh(spark, lambda: clean_text(spark, data_dir, indicator), root, refreshed_at or latest_delivery)


def refresh_snapshot_from_urls(spark: SparkSession, feed_urls: list[str],
                               dimension_urls: list[str], root: str, refreshed_at: datetime,
                               indicator: str | None = None) -> DataFrame:
    """Fetch the feed and the place dimension, rebuild the clean table, publish it.

    Every page must be a successful response with a record array; otherwise
    the refresh fails and the previous snapshot stays current.
    """
    def build() -> DataFrame:
        records = feed_scan(spark, feed_urls)
        if indicator is not None:
            records = records.where(F.col("IndicatorCode") == indicator)
        feed = records.select("SpatialDim", "ParentLocation", "TimeDimensionValue",
                              "NumericValue")
        dimension = dimension_from_pages(
            fetch_pages(spark, dimension_urls, first_page_id=len(feed_urls) + 1))
        return clean_table(join_place_titles(feed, dimension))

    return refresh(spark, build, root, refreshed_at)


def snapshot_retention(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR, keep: int = 2) -> DataFrame:
    """Publish the clean table as it stood after each month of deliveries, keeping the newest ``keep`` versions.

    Each version is written and counted, then published; only then do outdated
    versions and leftovers of unfinished writes go, so a failed publication
    removes nothing. Every run publishes into a folder of its own. One row per
    version ever published.
    """
    observations, places = tables.observations(spark, data_dir), tables.places(spark, data_dir)
    table = clean_csv_table(spark, fresh_work_path(spark, "monthly_snapshots"))
    published = []
    for month in delivery_months(observations):
        delivered = observations.where(delivery_month("ingested_at") <= F.lit(month))
        folder = table.write(clean_table(join_place_titles(indicator_feed(delivered, indicator), places)))
        n_rows = table.read_folder(folder).count()
        version = table.publish(folder, month.isoformat())
        table.prune(keep)
        published.append((version, month, n_rows))
    stored = table.stored_versions()
    return spark.createDataFrame([(*row, row[0] in stored) for row in published],
                                 "version int, month date, n_rows long, is_kept boolean")


SNAPSHOT_RETENTION_SQL = panel_cte() + f"""
, months AS ({MONTHS_SQL})
, dated AS (
  SELECT o.ingested_at AT TIME ZONE 'UTC' AS delivered_at FROM observations o
  LEFT JOIN places p ON o.SpatialDim IS NOT DISTINCT FROM p.Code
  WHERE o.IndicatorCode = '{DEFAULT_INDICATOR}' AND o.ParentLocation IS NOT NULL)
SELECT row_number() OVER (ORDER BY month)::INTEGER AS version, month,
       (SELECT count(*) FROM dated WHERE delivered_at < month + INTERVAL 1 MONTH) AS n_rows,
       row_number() OVER (ORDER BY month DESC) <= 2 AS is_kept
FROM months"""
