"""Streaming jobs over landed observations and feed pages."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.config import DEFAULT_INDICATOR
from ratepanel.operators import kpi
from ratepanel.operators.panel import clean_table, indicator_feed, join_place_titles, type_panel
from ratepanel.plans.etl import panel_cte
from ratepanel.plans.feed import ingest_pages, read_records
from ratepanel.schemas import FEED_PAGES, OBSERVATIONS, PANEL
from ratepanel.session import data_key, work_path
from ratepanel.sources import tables
from ratepanel.sources.keyed import CurrentRecords
from ratepanel.sources.versioned import VersionedTable

DEDUP_COLUMNS = ("Id", "IndicatorCode", "SpatialDim", "ParentLocation", "TimeDimensionValue",
                 "Dim1", "Dim2", "NumericValue", "Date", "ingested_at")


def landed_files(data_dir: str, name: str) -> str:
    """Stream source path of a landed table: a single file or a folder of deliveries.

    File streams watch a folder or a glob; the glob also matches files that
    land later next to the first one (``observations.parquet.2``, ...).
    """
    return f"{data_dir.rstrip('/')}/{name}.parquet*"



def _locations(spark: SparkSession, source: str, job: str, *extra: str) -> tuple[str, str]:
    base = work_path(spark, "streams", data_key(source), job, *extra)
    return f"{base}/sink", f"{base}/_checkpoint"


def observation_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed observation files as a stream; each new file is a new delivery."""
    reader = spark.readStream.schema(OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def typed_panel_stream(spark: SparkSession, source: str, places: DataFrame, indicator: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The panel rules applied record by record (stream-static join to the places)."""
    feed = indicator_feed(observation_stream(spark, source, max_files_per_trigger), indicator)
    return type_panel(clean_table(join_place_titles(feed, places)))


def _drain(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_panel_ingest(spark: SparkSession, source: str, places: DataFrame,
                     indicator: str = DEFAULT_INDICATOR, sink: str | None = None,
                     checkpoint: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append typed panel rows to a Parquet sink (exactly once via the sink's commit log)."""
    default_sink, default_ck = _locations(spark, source, "panel_ingest", indicator)
    sink, checkpoint = sink or default_sink, checkpoint or default_ck
    stream = typed_panel_stream(spark, source, places, indicator, max_files_per_trigger)
    _drain(stream.writeStream.format("parquet").outputMode("append")
           .option("path", sink).option("checkpointLocation", checkpoint))
    return spark.read.schema(PANEL).parquet(sink)


def _publish_each_batch(table: VersionedTable, transform):
    """Each batch's result becomes the table's next version; readers keep the last one until then."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(transform(batch), f"batch-{batch_id}")
    return write


def run_group_means(spark: SparkSession, source: str, places: DataFrame,
                    indicator: str = DEFAULT_INDICATOR, sink: str | None = None,
                    checkpoint: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row count and mean rate per (year, continent), state checkpointed."""
    default_sink, default_ck = _locations(spark, source, "group_means", indicator)
    sink, checkpoint = sink or default_sink, checkpoint or default_ck
    running = (typed_panel_stream(spark, source, places, indicator, max_files_per_trigger)
               .groupBy("year", "continent")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("tb_incidence").alias("_sum")))
    table = VersionedTable(spark, sink)
    result = _publish_each_batch(table, lambda b: b.select(
        "year", "continent", "n_rows", (F.col("_sum") / F.col("n_rows")).alias("avg_value")))
    _drain(running.writeStream.outputMode("complete").foreachBatch(result)
           .option("checkpointLocation", checkpoint))
    return table.read()


def run_kpi_summary(spark: SparkSession, source: str, places: DataFrame,
                    indicator: str = DEFAULT_INDICATOR, sink: str | None = None,
                    checkpoint: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Headline figures over all panel rows received so far, refreshed every batch.

    The streaming state is the (year, Country) partials of the batch KPI
    computation; each batch turns them into the one-row summary.
    """
    default_sink, default_ck = _locations(spark, source, "kpi_summary", indicator)
    sink, checkpoint = sink or default_sink, checkpoint or default_ck
    partials = kpi.year_partials(
        typed_panel_stream(spark, source, places, indicator, max_files_per_trigger))

    table = VersionedTable(spark, sink)

    def summarize(batch: DataFrame) -> DataFrame:
        return kpi.latest_year_summary(kpi.kpi_rows(kpi.per_year_from_partials(batch)))

    _drain(partials.writeStream.outputMode("complete")
           .foreachBatch(_publish_each_batch(table, summarize))
           .option("checkpointLocation", checkpoint))
    return table.read()


def run_dedup(spark: SparkSession, source: str, sink: str | None = None,
              checkpoint: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each record the first time its Id is seen; later copies are dropped.

    The set of seen Ids is streaming state in the checkpoint; it is not
    expired, because a repeat may arrive arbitrarily late.
    """
    default_sink, default_ck = _locations(spark, source, "dedup")
    sink, checkpoint = sink or default_sink, checkpoint or default_ck
    stream = observation_stream(spark, source, max_files_per_trigger) \
        .select(*DEDUP_COLUMNS).dropDuplicates(["Id"])
    _drain(stream.writeStream.format("parquet").outputMode("append")
           .option("path", sink).option("checkpointLocation", checkpoint))
    return spark.read.parquet(sink).select(*DEDUP_COLUMNS)


UPSERT_COLUMNS = ("Id", "IndicatorCode", "SpatialDim", "TimeDimensionValue", "Dim1", "Dim2",
                  "NumericValue", "Date", "ingested_at")


def run_upsert(spark: SparkSession, source: str, store: str | None = None,
               checkpoint: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each micro-batch into the versioned current-records table.

    Merging a record again changes nothing, so a batch replayed after a stop,
    or a new checkpoint on an existing table, neither loses nor repeats one.
    """
    default_sink, default_ck = _locations(spark, source, "upsert")
    store, checkpoint = store or default_sink, checkpoint or default_ck
    table = CurrentRecords(spark, store)
    stream = observation_stream(spark, source, max_files_per_trigger).select(*UPSERT_COLUMNS)
    _drain(stream.writeStream.foreachBatch(lambda batch, _: table.merge(batch) and None).option("checkpointLocation", checkpoint))
    current = table.read()
    if current is None:
        return spark.createDataFrame([], OBSERVATIONS).select(*UPSERT_COLUMNS)
    return current


def run_feed_page_ingest(spark: SparkSession, source: str, store: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse feed pages as they land; records and quarantine go to the ingest store."""
    default_sink, default_ck = _locations(spark, source, "feed_pages")
    store, checkpoint = store or default_sink, checkpoint or default_ck
    reader = spark.readStream.schema(FEED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(source)
    _drain(pages.writeStream.foreachBatch(lambda b, i: ingest_pages(spark, b, store))
           .option("checkpointLocation", checkpoint))
    return read_records(spark, store)


# ---------------------------------------------------------------- (spark, data_dir) jobs

def streaming_panel_ingest(spark: SparkSession, data_dir: str,
                           indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    return run_panel_ingest(spark, landed_files(data_dir, "observations"),
                            tables.places(spark, data_dir), indicator)


def streaming_group_means(spark: SparkSession, data_dir: str,
                          indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    return run_group_means(spark, landed_files(data_dir, "observations"),
                           tables.places(spark, data_dir), indicator)


def streaming_kpi_summary(spark: SparkSession, data_dir: str,
                          indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    return run_kpi_summary(spark, landed_files(data_dir, "observations"),
                           tables.places(spark, data_dir), indicator)


def streaming_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_dedup(spark, landed_files(data_dir, "observations"))


def streaming_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_upsert(spark, landed_files(data_dir, "observations"))


def streaming_feed_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_feed_page_ingest(spark, landed_files(data_dir, "feed_pages"))


# ---------------------------------------------------------------- result statements in DuckDB SQL
# What each stream's sink holds once every landed file has been consumed.

STREAMING_GROUP_MEANS_SQL = panel_cte() + """
SELECT year, continent, count(*) AS n_rows, avg(tb_incidence) AS avg_value
FROM panel GROUP BY year, continent"""

STREAMING_DEDUP_SQL = """
SELECT DISTINCT Id, IndicatorCode, SpatialDim, ParentLocation, TimeDimensionValue, Dim1, Dim2,
       NumericValue, Date, ingested_at
FROM observations"""

STREAMING_UPSERT_SQL = """
SELECT Id, IndicatorCode, SpatialDim, TimeDimensionValue, Dim1, Dim2, NumericValue, Date,
       ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY IndicatorCode, SpatialDim, TimeDimensionValue,
                                   Dim1, Dim2 ORDER BY Date DESC, ingested_at DESC, Id DESC) AS r
      FROM observations) WHERE r = 1"""
