"""Current-records table: merge feed deliveries by natural key, and diff two moments."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.config import NATURAL_KEY
from ratepanel.functions.timeparts import delivery_month, utc_literal
from ratepanel.operators.latest import version_order
from ratepanel.operators.order_stats import materialize
from ratepanel.plans.series import delivery_months
from ratepanel.schemas import OBSERVATIONS
from ratepanel.session import data_key, fresh_work_path, work_path
from ratepanel.sources import tables
from ratepanel.sources.keyed import CurrentRecords
from ratepanel.sources.layered import LABELS


def merge_deliveries(spark: SparkSession, records: DataFrame, store: str,
                     until: datetime | None = None) -> CurrentRecords:
    """Merge the records delivered up to ``until`` (default: all) into ``store``.

    Records merged before change nothing, whatever their delivery time, so the
    table depends only on which records were merged, not on how or how often.
    """
    table = CurrentRecords(spark, store)
    table.merge(records if until is None else records.where(F.col("ingested_at") <= utc_literal(until)))
    return table


def panel_upsert(spark: SparkSession, data_dir: str, store: str | None = None,
                 until: datetime | None = None) -> DataFrame:
    """Merge the observations' deliveries into the current-records table and return it.

    The table remembers which files it holds, in the same commit as their records, so a
    run reads new files only and one that follows a stop goes on after the last commit.
    With ``until`` all files are read, as a later run needs the rest of their records.
    """
    store = store or work_path(spark, "current_records", data_key(data_dir))
    if until is None:
        table = CurrentRecords(spark, store)
        files = materialize(tables.source_files(spark, data_dir, ("observations",)).join(table.labels(), "label", "left_anti"))
        paths = [row.path for row in files.select("path").collect()]
        if paths:
            table.merge(spark.read.schema(OBSERVATIONS).parquet(*paths), files)
    else:
        table = merge_deliveries(spark, tables.observations(spark, data_dir), store, until)
    current = table.read()
    if current is None:
        return tables.observations(spark, data_dir).limit(0)
    return current


def concurrent_merges(spark: SparkSession, data_dir: str, writers: int = 4, store: str | None = None) -> DataFrame:
    """Let ``writers`` sessions merge the monthly deliveries into one table at the same time.

    One row per month of deliveries: its records, how many of them are current in the
    end, and the version that its merge committed. The store is a new one by default; a
    month merged into it before is left out of the result.
    """
    observations = tables.observations(spark, data_dir)
    store = store or fresh_work_path(spark, "shared_records")
    months = delivery_months(observations)

    def merge(share: list[date]) -> list[tuple[date, int | None]]:
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
        table, records = CurrentRecords(session, store), tables.observations(session, data_dir)
        done = []
        for month in share:
            delivered = (F.col("ingested_at") >= utc_literal(datetime(month.year, month.month, 1))) \
                & (F.col("ingested_at") < utc_literal(datetime(month.year + month.month // 12, month.month % 12 + 1, 1)))
            done.append((month, table.merge(records.where(delivered), session.createDataFrame([(str(month),)], LABELS))))
        return done

    with ThreadPoolExecutor(writers) as pool:
        versions = [row for rows in pool.map(merge, [months[n::writers] for n in range(writers)]) for row in rows if row[1]]
    committed = spark.createDataFrame(versions, "month date, version int")
    month = delivery_month("ingested_at").alias("month")
    current = CurrentRecords(spark, store).versions()
    n_current = (observations.limit(0) if current is None else current).groupBy(month).agg(F.count(F.lit(1)).alias("n_current"))
    return (observations.groupBy(month).agg(F.count(F.lit(1)).alias("n_rows")).join(committed, "month")
            .join(n_current, "month", "left")
            .select("month", "n_rows", F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"), "version"))


# Default moments of the change report: mid-year and year end of the delivery year.
DEFAULT_T1 = datetime(2024, 6, 30, 23, 59, 59)
DEFAULT_T2 = datetime(2024, 12, 31, 23, 59, 59)


def snapshot_changes(spark: SparkSession, data_dir: str, t1: datetime = DEFAULT_T1,
                     t2: datetime = DEFAULT_T2) -> DataFrame:
    """Keys whose current record differs between moments ``t1 < t2`` (one pass).

    Both states come from the same aggregation: the latest version among the
    records delivered by ``t1`` and among those delivered by ``t2``.
    """
    obs = tables.observations(spark, data_dir).select(*NATURAL_KEY, "Id", "NumericValue",
                                                      "Date", "ingested_at")
    payload = F.struct("Id", "NumericValue")

    def state_at(t: datetime):
        seen = F.col("ingested_at") <= utc_literal(t)
        return F.max_by(F.when(seen, payload), F.when(seen, version_order()))

    states = obs.where(F.col("ingested_at") <= utc_literal(t2)).groupBy(*NATURAL_KEY).agg(
        state_at(t1).alias("_old"), state_at(t2).alias("_new"))
    changed = states.where(F.col("_old").isNull()
                           | (F.col("_old.Id") != F.col("_new.Id")))
    return changed.select(
        *NATURAL_KEY,
        F.when(F.col("_old").isNull(), "inserted").otherwise("updated").alias("change"),
        F.col("_old.Id").alias("old_id"), F.col("_new.Id").alias("new_id"),
        F.col("_old.NumericValue").alias("old_value"),
        F.col("_new.NumericValue").alias("new_value"))


# ---------------------------------------------------------------- result statements in DuckDB SQL

PANEL_UPSERT_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY IndicatorCode, SpatialDim, TimeDimensionValue, Dim1,
                                            Dim2 ORDER BY Date DESC, ingested_at DESC, Id DESC) AS r
  FROM observations) WHERE r = 1"""

_STATE = """
  SELECT * FROM (
    SELECT IndicatorCode, SpatialDim, TimeDimensionValue, Dim1, Dim2, Id, NumericValue,
           row_number() OVER (PARTITION BY IndicatorCode, SpatialDim, TimeDimensionValue, Dim1,
                              Dim2 ORDER BY Date DESC, ingested_at DESC, Id DESC) AS r
    FROM observations WHERE ingested_at <= TIMESTAMPTZ '{t}+00') WHERE r = 1"""

SNAPSHOT_CHANGES_SQL = f"""
WITH s1 AS ({_STATE.format(t=DEFAULT_T1.isoformat(sep=' '))}),
     s2 AS ({_STATE.format(t=DEFAULT_T2.isoformat(sep=' '))})
SELECT s2.IndicatorCode, s2.SpatialDim, s2.TimeDimensionValue, s2.Dim1, s2.Dim2,
       CASE WHEN s1.Id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       s1.Id AS old_id, s2.Id AS new_id, s1.NumericValue AS old_value,
       s2.NumericValue AS new_value
FROM s2 LEFT JOIN s1
  ON s1.IndicatorCode IS NOT DISTINCT FROM s2.IndicatorCode
 AND s1.SpatialDim IS NOT DISTINCT FROM s2.SpatialDim
 AND s1.TimeDimensionValue IS NOT DISTINCT FROM s2.TimeDimensionValue
 AND s1.Dim1 IS NOT DISTINCT FROM s2.Dim1 AND s1.Dim2 IS NOT DISTINCT FROM s2.Dim2
WHERE s1.Id IS NULL OR s1.Id <> s2.Id"""
