"""Data-quality reports over the raw feed and the place dimension.

They explain what the panel silently absorbs: codes the dimension lacks,
codes it lists twice, continents that disagree, repeated keys and
deliveries, revised figures and late records. Heavy inputs are aggregated
per key first (map-side partial aggregation), so a place holding a large
share of the records costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.config import DEFAULT_INDICATOR, NATURAL_KEY, PANEL_COLUMNS
from ratepanel.operators.enrich import broadcast_if_small
from ratepanel.operators.keys import null_safe_join
from ratepanel.plans.etl import INDICATOR_PANELS_SQL, LOAD_PANEL_SQL, PANEL_SQL, all_indicator_panels, load_panel, panel
from ratepanel.sources import tables

MICROS_PER_DAY = 86_400_000_000


def join_miss_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes in the feed with no place-dimension row, with their record counts."""
    obs = tables.observations(spark, data_dir).where(F.col("SpatialDimType") == "COUNTRY")
    per_indicator = obs.groupBy("SpatialDim", "IndicatorCode").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"))
    per_code = per_indicator.groupBy("SpatialDim").agg(
        F.sum("_n").alias("n_records"), F.count("IndicatorCode").alias("n_indicators"),
        F.min("_first").alias("first_ingested"), F.max("_last").alias("last_ingested"))
    codes = broadcast_if_small(tables.places(spark, data_dir).select(
        F.col("Code").alias("SpatialDim")).distinct())
    return null_safe_join(per_code, codes, ["SpatialDim"], "left_anti")


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes listed more than once in the place dimension, with their distinct titles."""
    places = tables.places(spark, data_dir)
    return (places.groupBy("Code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("Title").alias("n_titles"),
        F.array_sort(F.collect_set("Title")).alias("titles"))
        .where(F.col("n_rows") >= 2))


def continent_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed continents that disagree with the dimension's parent area (exact text)."""
    obs = (tables.observations(spark, data_dir)
           .where((F.col("SpatialDimType") == "COUNTRY") & F.col("ParentLocation").isNotNull())
           .groupBy("SpatialDim", "ParentLocation").agg(F.count(F.lit(1)).alias("_n")))
    parents = broadcast_if_small(tables.places(spark, data_dir)
                                 .where(F.col("ParentTitle").isNotNull())
                                 .select(F.col("Code").alias("SpatialDim"), "ParentTitle"))
    joined = null_safe_join(obs, parents, ["SpatialDim"])
    return (joined.where(F.col("ParentTitle") != F.col("ParentLocation"))
            .groupBy("SpatialDim", "ParentLocation", "ParentTitle")
            .agg(F.sum("_n").alias("n_records")))


def late_arrivals(spark: SparkSession, data_dir: str, lag_days: float = 30) -> DataFrame:
    """Per UTC delivery day: records, records landing more than ``lag_days`` late, max lag."""
    obs = tables.observations(spark, data_dir)
    lag = (F.unix_micros("ingested_at") - F.unix_micros("Date")) / F.lit(MICROS_PER_DAY)
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(MICROS_PER_DAY))
                                .cast("int"))
    return obs.groupBy(day.alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(lag > F.lit(lag_days), 1)).alias("n_late"),
        F.max(lag).alias("max_lag_days"))


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per natural key with two or more versions: count, date span, first and last figure."""
    order = F.struct("Date", "ingested_at", "Id")
    obs = tables.observations(spark, data_dir).select(*NATURAL_KEY, "Id", "Date", "ingested_at",
                                                      "NumericValue")
    # Rows sharing an Id are copies: collapse them first, then count versions.
    versions = obs.distinct()
    return (versions.groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.min_by("NumericValue", order).alias("first_value"),
        F.max_by("NumericValue", order).alias("last_value"))
        .where(F.col("n_versions") >= 2))


def observation_dedup(spark: SparkSession, data_dir: str, ids_identify_copies: bool = False
                      ) -> DataFrame:
    """One row per distinct full record (nulls equal); revised figures all stay.

    A hash aggregate over all columns (copies collapse map-side). Where rows
    sharing an ``Id`` are known to be exact copies, ``ids_identify_copies=True``
    deduplicates on ``Id`` alone instead; it measured no faster here, since
    keeping the other columns then needs a sort-based aggregate.
    """
    obs = tables.observations(spark, data_dir)
    return obs.dropDuplicates(["Id"]) if ids_identify_copies else obs.distinct()


def unknown_indicator_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator codes in the feed that the catalogue does not list, with record counts.

    ``indicator_coverage`` reports catalogued indicators only; these codes are
    the feed records it cannot account for.
    """
    per_code = tables.observations(spark, data_dir).groupBy("IndicatorCode").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("SpatialDim").alias("n_places"),
        F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"))
    catalogue = broadcast_if_small(
        tables.read_table(spark, data_dir, "indicators").select("IndicatorCode"))
    return null_safe_join(per_code, catalogue, ["IndicatorCode"], "left_anti")


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued indicator: records, usable panel rows, places and year span."""
    obs = tables.observations(spark, data_dir)
    records = obs.groupBy("IndicatorCode").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("SpatialDim").alias("n_places"))
    usable = all_indicator_panels(spark, data_dir).groupBy("IndicatorCode").agg(
        F.count(F.lit(1)).alias("n_panel_rows"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))
    catalogue = tables.read_table(spark, data_dir, "indicators").select("IndicatorCode",
                                                                        "IndicatorName")
    out = catalogue.join(records, "IndicatorCode", "left").join(usable, "IndicatorCode", "left")
    return out.select(
        "IndicatorCode", "IndicatorName",
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.coalesce("n_panel_rows", F.lit(0)).alias("n_panel_rows"),
        F.coalesce("n_places", F.lit(0)).alias("n_places"),
        "first_year", "last_year")


def extract_reconciliation(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Which places and years a refresh adds, removes or changes: the saved extract against the new panel.

    Equal rows are counted on both sides first, so repeats count and the order of
    rows does not; a place and year is the ``same`` when every row occurs equally
    often on both sides.
    """
    old, new = F.lit(1).alias("_old"), F.lit(0).alias("_old")
    both = load_panel(spark, data_dir).select(*PANEL_COLUMNS, old).union(
        panel(spark, data_dir, indicator, published=False).select(*PANEL_COLUMNS, new))
    rows = both.groupBy(*PANEL_COLUMNS).agg(F.sum("_old").alias("_o"), F.sum(1 - F.col("_old")).alias("_n"))
    value = F.col("tb_incidence")
    sides = rows.groupBy("country_code", "year").agg(
        F.sum("_o").alias("n_old"), F.sum("_n").alias("n_new"), F.min(F.col("_o") == F.col("_n")).alias("_same"),
        F.sum(value * F.col("_o")).alias("_sum_old"), F.sum(value * F.col("_n")).alias("_sum_new"))
    change = (F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed")
              .when(F.col("_same"), "same").otherwise("changed"))
    return sides.select("country_code", "year", change.alias("change"), "n_old", "n_new",
                        F.try_divide("_sum_old", "n_old").alias("old_avg"), F.try_divide("_sum_new", "n_new").alias("new_avg"))


# ---------------------------------------------------------------- result statements in DuckDB SQL

JOIN_MISS_CODES_SQL = """
SELECT SpatialDim, count(*) AS n_records, count(DISTINCT IndicatorCode) AS n_indicators,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM observations o
WHERE SpatialDimType = 'COUNTRY'
  AND NOT EXISTS (SELECT 1 FROM places p WHERE p.Code IS NOT DISTINCT FROM o.SpatialDim)
GROUP BY SpatialDim"""

DIMENSION_CONFLICTS_SQL = """
SELECT Code, count(*) AS n_rows, count(DISTINCT Title) AS n_titles,
       coalesce(list_sort(list(DISTINCT Title) FILTER (WHERE Title IS NOT NULL)), []) AS titles
FROM places GROUP BY Code HAVING count(*) >= 2"""

CONTINENT_MISMATCH_SQL = """
SELECT o.SpatialDim, o.ParentLocation, p.ParentTitle, count(*) AS n_records
FROM observations o JOIN places p ON o.SpatialDim IS NOT DISTINCT FROM p.Code
WHERE o.SpatialDimType = 'COUNTRY' AND o.ParentLocation IS NOT NULL
  AND p.ParentTitle IS NOT NULL AND p.ParentTitle <> o.ParentLocation
GROUP BY ALL"""

LATE_ARRIVALS_SQL = """
SELECT CAST(ingested_at AS DATE) AS ingest_day, count(*) AS n_records,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(Date)) / 86400000000.0 > 30)
         AS n_late,
       max((epoch_us(ingested_at) - epoch_us(Date)) / 86400000000.0) AS max_lag_days
FROM observations GROUP BY 1"""

REVISION_SUMMARY_SQL = """
SELECT IndicatorCode, SpatialDim, TimeDimensionValue, Dim1, Dim2,
       count(DISTINCT Id) AS n_versions, min(Date) AS first_date, max(Date) AS last_date,
       arg_min_null(NumericValue, (Date, ingested_at, Id)) AS first_value,
       arg_max_null(NumericValue, (Date, ingested_at, Id)) AS last_value
FROM observations GROUP BY ALL HAVING count(DISTINCT Id) >= 2"""

OBSERVATION_DEDUP_SQL = "SELECT DISTINCT * FROM observations"

INDICATOR_COVERAGE_SQL = """
SELECT i.IndicatorCode, i.IndicatorName, coalesce(r.n_records, 0) AS n_records,
       coalesce(u.n_panel_rows, 0) AS n_panel_rows, coalesce(r.n_places, 0) AS n_places,
       u.first_year, u.last_year
FROM indicators i
LEFT JOIN (SELECT IndicatorCode, count(*) AS n_records, count(DISTINCT SpatialDim) AS n_places
           FROM observations GROUP BY 1) r USING (IndicatorCode)
LEFT JOIN (SELECT IndicatorCode, count(*) AS n_panel_rows, min(year) AS first_year,
                  max(year) AS last_year
           FROM (""" + INDICATOR_PANELS_SQL + """) GROUP BY 1) u USING (IndicatorCode)"""

UNKNOWN_INDICATOR_CODES_SQL = """
SELECT IndicatorCode, count(*) AS n_records, count(DISTINCT SpatialDim) AS n_places,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM indicators i WHERE i.IndicatorCode IS NOT DISTINCT FROM o.IndicatorCode)
GROUP BY IndicatorCode"""

EXTRACT_RECONCILIATION_SQL = f"""
WITH o AS ({LOAD_PANEL_SQL}), n AS ({PANEL_SQL}),
     both_sides AS (SELECT *, 1 AS old FROM o UNION ALL SELECT *, 0 FROM n),
     per_key AS (
       SELECT country_code, year, count(*) FILTER (WHERE old = 1) AS n_old, count(*) FILTER (WHERE old = 0) AS n_new,
              avg(tb_incidence) FILTER (WHERE old = 1) AS old_avg, avg(tb_incidence) FILTER (WHERE old = 0) AS new_avg,
              list_sort(list({{'a': continent, 'b': tb_incidence, 'c': Country}}) FILTER (WHERE old = 1)) AS old_rows,
              list_sort(list({{'a': continent, 'b': tb_incidence, 'c': Country}}) FILTER (WHERE old = 0)) AS new_rows
       FROM both_sides GROUP BY ALL)
SELECT country_code, year,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed'
            WHEN old_rows IS NOT DISTINCT FROM new_rows THEN 'same' ELSE 'changed' END AS change,
       n_old, n_new, old_avg, new_avg
FROM per_key"""
