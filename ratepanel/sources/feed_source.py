"""Fetch feed pages from their URLs as a Spark data source.

URLs are dealt to at most ``MOST_TASKS`` input partitions, so pages are fetched in
parallel by the executors, never by the driver. URLs in a table stay there. A fetch records the HTTP status instead of
raising: error responses and unreachable URLs become rows whose status is
not 200 (0 when nothing answered), and the ingest sets them aside with a
reason. The rows have the landed ``feed_pages`` schema, so the same ingest,
error report and latest-fetch jobs apply.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ratepanel.schemas import FEED_PAGES

# Seconds to wait for one response.
DEFAULT_TIMEOUT = 30.0

# Tasks that a list of URLs is dealt to; each takes several pages if there are more.
MOST_TASKS = 1_000

FETCHED = "fetched_at timestamp, http_status int, content_type string, body string"

SOURCE_NAME = "ratepanel_feed_urls"


def fetch(url: str, timeout: float) -> tuple[datetime, int, str | None, str]:
    """When ``url`` was fetched, its status, content type and body."""
    fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            content_type = response.headers.get("Content-Type")
            body = response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        status = err.code
        content_type = err.headers.get("Content-Type") if err.headers else None
        body = err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError, ValueError) as err:
        status, content_type, body = 0, None, str(err)
    return fetched_at, status, content_type, body


class FeedUrlReader(DataSourceReader):
    def __init__(self, options):
        urls = json.loads(options["urls"])
        first = int(options.get("first_page_id", "1"))
        page_ids = json.loads(options.get("page_ids", "null")) or range(first, first + len(urls))
        self.pages = list(zip(page_ids, urls, strict=True))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT))

    def __getstate__(self):
        return {"timeout": self.timeout}  # a task gets its own pages with its partition

    def partitions(self):
        tasks = min(len(self.pages), MOST_TASKS)
        return [InputPartition(self.pages[n::tasks]) for n in range(tasks)]

    def read(self, partition):
        for page_id, url in partition.value:
            yield (page_id, url, *fetch(url, self.timeout))


class FeedUrlSource(DataSource):
    """``spark.read.format('ratepanel_feed_urls').option('urls', json_list).load()``."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return FEED_PAGES

    def reader(self, schema):
        return FeedUrlReader(self.options)


def fetch_pages(spark: SparkSession, urls: list[str] | DataFrame, first_page_id: int = 1,
                timeout: float = DEFAULT_TIMEOUT, page_ids: list[int] | None = None) -> DataFrame:
    """Fetch every URL once (in parallel on the executors) as ``feed_pages`` rows.

    Pages are numbered from ``first_page_id`` on, or as ``page_ids`` says. A table of URLs
    has its own ``page_id`` beside ``url``.
    """
    if isinstance(urls, DataFrame):
        # Not deterministic: a page is fetched once, whatever is asked of it. Without Arrow, a worker holds a hundred pages at most.
        fetched = F.udf(lambda url: fetch(url, timeout), FETCHED, useArrow=False).asNondeterministic()
        dealt = urls.select("page_id", "url").repartition(4 * spark.sparkContext.defaultParallelism)
        return dealt.withColumn("_page", fetched("url")).select("page_id", "url", "_page.*")
    spark.dataSource.register(FeedUrlSource)
    return (spark.read.format(SOURCE_NAME).option("urls", json.dumps(list(urls)))
            .option("first_page_id", str(first_page_id)).option("page_ids", json.dumps(page_ids)).option("timeout", str(timeout))
            .load())


# The place dimension listing: an envelope whose ``value`` holds {Code, Title, ...}.
DIMENSION_ENVELOPE = StructType([StructField("value", ArrayType(StructType([
    StructField("Code", StringType()), StructField("Title", StringType())])))])


def dimension_from_pages(pages: DataFrame) -> DataFrame:
    """``Code, Title`` of every entry of accepted dimension pages, unchanged.

    A page without a ``value`` array raises: a dimension must never be
    silently empty.
    """
    parsed = pages.select(
        "page_id", "http_status",
        F.from_json("body", DIMENSION_ENVELOPE)["value"].alias("_v"))
    checked = parsed.select(
        F.when((F.col("http_status") == 200) & F.col("_v").isNotNull(), F.col("_v"))
        .otherwise(F.raise_error(F.concat(F.lit("dimension page "), F.col("page_id").cast("string"),
                                          F.lit(" has no record array"))))
        .alias("_v"))
    return checked.select(F.inline("_v"))
