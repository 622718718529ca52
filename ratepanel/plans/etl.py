"""The panel ETL: feed records + place dimension -> clean table -> typed panel.

``panel(spark, data_dir)`` is the typed panel every view starts from, published
per data folder on first use.
The jobs registered here also persist what they build (CSV clean table,
year-partitioned panel, quarantine table) below the shared work folder and
return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratepanel.config import (
    BROADCAST_MAX_ROWS, DEFAULT_INDICATOR, MISSING_TOKENS, NUMERIC_PATTERN, PANEL_COLUMNS,
)
from ratepanel.operators.panel import (
    clean_columns, clean_table, indicator_feed, join_place_titles, panel_from_saved_text,
    rejection_reason, type_panel, unfiltered_table,
)
from ratepanel.schemas import PANEL, PLACES
from ratepanel.session import application_id, data_key, work_path
from ratepanel.sources import csv_io, tables
from ratepanel.sources.versioned import VersionedTable

CLEAN_TEXT_COLUMNS = list(PANEL_COLUMNS)


# ---------------------------------------------------------------- building blocks

def joined_feed(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One indicator's feed records with the place titles joined on."""
    feed = indicator_feed(tables.observations(spark, data_dir), indicator)
    return join_place_titles(feed, tables.places(spark, data_dir), max_broadcast_rows)


def clean_text(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """The clean table (text) of one indicator, lazily."""
    return clean_table(joined_feed(spark, data_dir, indicator))


# Published panels in use, by application, data folder and indicator ("*": all).
_PANELS: dict[tuple[str, str, str], VersionedTable] = {}

# The state of the source files and the panel that each of them gave last.
_LAST_READ: dict[tuple[str, str, str], tuple[str, DataFrame]] = {}


def _published(spark: SparkSession, data_dir: str, indicator: str, build, open_table) -> DataFrame:
    """The panel published for the present source files; builds and publishes it if there is none.

    The tag of each version names the source files it was built from, so new or
    changed files are noticed, and a later session reuses what an earlier one built.
    """
    key = (application_id(spark), data_dir, indicator)
    if key not in _PANELS:
        _PANELS[key] = open_table(spark, work_path(spark, "view_panels", data_key(data_dir), indicator.replace("*", "all")))
    table = _PANELS[key]
    stamp = tables.source_stamp(spark, data_dir, ("observations", "places"))
    if key not in _LAST_READ or _LAST_READ[key][0] != stamp:
        source = tables.files_version(spark, data_dir, ("observations", "places"))
        head = table.head()
        if head is None or head.tag != source:
            version = table.commit(build(), source)
            table.prune(2)  # a view that was planned on the version before can still finish
        else:
            version = head.version
        _LAST_READ[key] = stamp, table.read(version)
    return _LAST_READ[key][1]


def panel_table(spark: SparkSession, path: str) -> VersionedTable:
    """Published panels of one indicator; filters on year prune folders."""
    return VersionedTable(spark, path, writer=write_panel, reader=read_panel)


def panel(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
          published: bool = True) -> DataFrame:
    """The typed panel of one indicator: the input of every view.

    By default views read the published panel, which is partitioned by year, so a
    view of one year reads that year's files only. The feed is joined and parsed
    again only when its files change.
    """
    def build() -> DataFrame:
        return type_panel(clean_text(spark, data_dir, indicator))

    return _published(spark, data_dir, indicator, build, panel_table) if published else build()


# ---------------------------------------------------------------- jobs

def build_clean_table(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                      output_path: str | None = None) -> DataFrame:
    """Build the clean table, publish it as the next version of a CSV table and read it back.

    The version before stays current until the new one is complete.
    """
    table = clean_csv_table(spark, output_path or work_path(spark, "clean_table", data_key(data_dir), indicator))
    return table.read(table.commit(clean_text(spark, data_dir, indicator)))


def clean_csv_table(spark: SparkSession, root: str) -> VersionedTable:
    """Published clean tables, each version a folder of CSV files."""
    return VersionedTable(spark, root, writer=csv_io.write_csv,
                          reader=lambda s, path: csv_io.read_csv_text(s, path, CLEAN_TEXT_COLUMNS))


def build_unfiltered_table(spark: SparkSession, data_dir: str,
                           indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """The ETL variant that keeps rows without continent; nothing is saved."""
    return unfiltered_table(joined_feed(spark, data_dir, indicator))


def build_panel(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                output_path: str | None = None) -> DataFrame:
    """Build the typed panel, write it partitioned by year and read it back.

    Views that filter on a year or a year range then read only the matching
    partitions.
    """
    path = output_path or work_path(spark, "panel", data_key(data_dir), indicator)
    write_panel(panel(spark, data_dir, indicator, published=False), path)
    return read_panel(spark, path)


def write_panel(df: DataFrame, path: str) -> None:
    """Write partitioned by year, each task a few year folders.

    Rebalancing needs no sampling pass and splits a large year, or one place that
    fills a year, over several tasks and files.
    """
    (df.hint("rebalance", "year").write.mode("overwrite")
     .partitionBy("year").parquet(path))


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """A published panel (written by :func:`build_panel`); year filters prune partitions."""
    return spark.read.schema(PANEL).parquet(path).select(*PANEL_COLUMNS)


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type a saved clean-table extract (the ``panel_extract`` table, all text)."""
    return panel_from_saved_text(tables.read_table(spark, data_dir, "panel_extract"))


def load_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved clean-table CSV by header names and type it."""
    return panel_from_saved_text(csv_io.read_csv_text(spark, path, CLEAN_TEXT_COLUMNS))


def panel_csv_round_trip(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                         output_path: str | None = None) -> DataFrame:
    """Save the typed panel as CSV and return what a later session loads from it."""
    path = output_path or work_path(spark, "panel_csv", data_key(data_dir), indicator)
    csv_io.write_csv(panel(spark, data_dir, indicator), path)
    return load_panel_csv(spark, path)


def preview(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
            n: int = 5) -> DataFrame:
    """The first ``n`` clean-table rows in (country_code, year, ...) order, with ``pos``.

    A top-k, not a full sort: each task keeps its own first ``n`` rows.
    """
    order = [F.col(c).asc_nulls_last() for c in
             ("country_code", "year", "continent", "tb_incidence", "Country")]
    head = clean_text(spark, data_dir, indicator).orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order))
    return head.select(pos.alias("pos"), *CLEAN_TEXT_COLUMNS)


def rejected_rows(spark: SparkSession, data_dir: str,
                  indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Joined feed rows the panel does not keep, with the first reason."""
    return _with_reason(spark, data_dir, indicator).where(F.col("reason").isNotNull())


def _with_reason(spark: SparkSession, data_dir: str, indicator: str) -> DataFrame:
    """Joined rows with their first rejection reason, evaluated once per row."""
    rows = clean_columns(joined_feed(spark, data_dir, indicator))
    return rows.select(*CLEAN_TEXT_COLUMNS,
                       F.inline(F.array(F.struct(rejection_reason().alias("reason")))))


def quarantine_rows(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                    output_path: str | None = None) -> DataFrame:
    """Write the rejected rows to a quarantine table and return it."""
    path = output_path or work_path(spark, "quarantine", data_key(data_dir), indicator)
    rejected_rows(spark, data_dir, indicator).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


OUTCOMES = ("kept", "no_continent", "bad_year", "bad_value", "no_place_name")


def validation_report(spark: SparkSession, data_dir: str,
                      indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Counts of joined feed rows kept and rejected by first reason (one pass)."""
    rows = _with_reason(spark, data_dir, indicator)
    reason = F.col("reason")
    counts = rows.agg(
        F.count(F.when(reason.isNull(), 1)).alias("kept"),
        F.count(F.when(reason == "no_continent", 1)).alias("no_continent"),
        F.count(F.when(reason == "bad_year", 1)).alias("bad_year"),
        F.count(F.when(reason == "bad_value", 1)).alias("bad_value"),
        F.count(F.when(reason.isNull() & F.col("Country").isNull(), 1)).alias("no_place_name"),
    )
    stacked = ", ".join(f"'{o}', {o}" for o in OUTCOMES)
    return counts.selectExpr(f"stack({len(OUTCOMES)}, {stacked}) AS (outcome, n_rows)")


def dimension_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place dimension as listed, code and title only, read with its schema."""
    return spark.read.schema(PLACES).parquet(tables.table_path(data_dir, "places")) \
        .select("Code", "Title")


def all_indicator_panels(spark: SparkSession, data_dir: str,
                         max_broadcast_rows: int = BROADCAST_MAX_ROWS,
                         published: bool = True) -> DataFrame:
    """The typed panel of every indicator in one pass, with ``IndicatorCode``.

    Published like :func:`panel` unless ``published=False``.
    """
    def build() -> DataFrame:
        return indicator_panels(tables.observations(spark, data_dir), tables.places(spark, data_dir), max_broadcast_rows)

    return _published(spark, data_dir, "*", build, indicator_panels_table) if published else build()


def indicator_panels(observations: DataFrame, places: DataFrame,
                     max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The typed panels of all indicators that ``observations`` hold."""
    fields = observations.select("IndicatorCode", "SpatialDim", "ParentLocation", "TimeDimensionValue", "NumericValue")
    joined = join_place_titles(fields, places, max_broadcast_rows)
    return type_panel(_clean_with_indicator(joined), keep=("IndicatorCode",)).select("IndicatorCode", *PANEL_COLUMNS)


def _clean_with_indicator(joined: DataFrame) -> DataFrame:
    return joined.where(F.col("ParentLocation").isNotNull()).select(
        "IndicatorCode",
        F.col("ParentLocation").alias("continent"),
        F.col("SpatialDim").alias("country_code"),
        F.col("TimeDimensionValue").alias("year"),
        F.col("NumericValue").alias("tb_incidence"),
        F.col("Title").alias("Country"),
    )


def indicator_panels_build(spark: SparkSession, data_dir: str,
                           output_path: str | None = None) -> DataFrame:
    """Write every indicator's panel partitioned by indicator and year.

    An indicator in the feed is replaced as a whole, so years that a corrected
    feed no longer has vanish; indicators that the feed lacks stay as they were.
    The new table is written aside and then published.
    """
    path = output_path or work_path(spark, "indicator_panels", data_key(data_dir))
    table = indicator_panels_table(spark, path)
    panels = all_indicator_panels(spark, data_dir, published=False)
    delivered = tables.observations(spark, data_dir).select("IndicatorCode").distinct()

    def replaced(before: DataFrame | None) -> DataFrame:
        return panels if before is None else panels.unionByName(before.join(delivered, "IndicatorCode", "left_anti"))

    return table.read(table.update(replaced))


def indicator_panels_table(spark: SparkSession, path: str) -> VersionedTable:
    """The published panels of all indicators; filters on indicator and year prune folders."""
    schema = ("continent string, country_code string, tb_incidence double, Country string, "
              "IndicatorCode string, year int")
    return VersionedTable(
        spark, path,
        writer=lambda df, to: df.hint("rebalance", "IndicatorCode", "year").write.mode("overwrite")
        .partitionBy("IndicatorCode", "year").parquet(to),
        reader=lambda s, at: s.read.schema(schema).parquet(at).select("IndicatorCode", *PANEL_COLUMNS))


# ---------------------------------------------------------------- result statements in DuckDB SQL
# DuckDB SQL over the landed tables (as views of the same names) stating what
# the jobs above return, used by the tests as an independent second engine.

def numeric_sql(x: str) -> str:
    """DuckDB expression: the DOUBLE value of numeric text, else NULL."""
    return (f"CASE WHEN regexp_matches({x}, '{NUMERIC_PATTERN}') "
            f"THEN TRY_CAST(regexp_extract({x}, '{NUMERIC_PATTERN}', 1) AS DOUBLE) END")


def panel_cte(indicator: str = DEFAULT_INDICATOR, suffix: str = "", first: bool = True) -> str:
    """DuckDB ``WITH`` clauses defining ``clean`` (text) and ``panel`` (typed).

    ``suffix`` renames the clauses (``panel_b`` ...) so two indicators can
    share one query; ``first=False`` continues an existing ``WITH``.
    """
    s = suffix
    lead = "WITH" if first else ","
    return f"""
{lead} joined{s} AS (
  SELECT o.SpatialDim, o.ParentLocation, o.TimeDimensionValue, o.NumericValue, p.Title
  FROM (SELECT * FROM observations WHERE IndicatorCode = '{indicator}') o
  LEFT JOIN places p ON o.SpatialDim IS NOT DISTINCT FROM p.Code
), clean{s} AS (
  SELECT ParentLocation AS continent, SpatialDim AS country_code, TimeDimensionValue AS year,
         NumericValue AS tb_incidence, Title AS Country
  FROM joined{s} WHERE ParentLocation IS NOT NULL
), parsed{s} AS (
  SELECT continent, country_code, {numeric_sql('year')} AS yv, {numeric_sql('tb_incidence')} AS v,
         Country
  FROM clean{s}
), panel{s} AS (
  SELECT continent, country_code, TRY_CAST(yv AS INTEGER) AS year, v AS tb_incidence, Country
  FROM parsed{s}
  WHERE yv IS NOT NULL AND yv % 1 = 0 AND TRY_CAST(yv AS INTEGER) IS NOT NULL
    AND v IS NOT NULL AND isfinite(v)
)"""


CLEAN_TABLE_SQL = panel_cte() + "\nSELECT * FROM clean"

UNFILTERED_TABLE_SQL = panel_cte() + """
SELECT SpatialDim AS country_code, ParentLocation AS continent, TimeDimensionValue AS year,
       NumericValue AS TB_incidence, Title AS country
FROM joined"""

PANEL_SQL = panel_cte() + "\nSELECT * FROM panel"

PREVIEW_SQL = panel_cte() + """
SELECT row_number() OVER (ORDER BY country_code, year, continent, tb_incidence, Country)::INTEGER
         AS pos, *
FROM (SELECT * FROM clean
      ORDER BY country_code NULLS LAST, year NULLS LAST, continent NULLS LAST,
               tb_incidence NULLS LAST, Country NULLS LAST
      LIMIT 5)"""

DIMENSION_SCAN_SQL = "SELECT Code, Title FROM places"

VALIDATION_REPORT_SQL = panel_cte() + """
, reasons AS (
  SELECT Country,
         CASE WHEN continent IS NULL THEN 'no_continent'
              WHEN NOT coalesce(yv IS NOT NULL AND yv % 1 = 0
                                AND TRY_CAST(yv AS INTEGER) IS NOT NULL, false) THEN 'bad_year'
              WHEN v IS NULL OR NOT isfinite(v) THEN 'bad_value' END AS reason
  FROM (SELECT ParentLocation AS continent, Title AS Country,
               """ + numeric_sql("TimeDimensionValue") + """ AS yv,
               """ + numeric_sql("NumericValue") + """ AS v FROM joined)
)
SELECT 'kept' AS outcome, count(*) FILTER (WHERE reason IS NULL) AS n_rows FROM reasons
UNION ALL SELECT 'no_continent', count(*) FILTER (WHERE reason = 'no_continent') FROM reasons
UNION ALL SELECT 'bad_year', count(*) FILTER (WHERE reason = 'bad_year') FROM reasons
UNION ALL SELECT 'bad_value', count(*) FILTER (WHERE reason = 'bad_value') FROM reasons
UNION ALL SELECT 'no_place_name', count(*) FILTER (WHERE reason IS NULL AND Country IS NULL)
          FROM reasons"""

QUARANTINE_ROWS_SQL = panel_cte() + """
SELECT * FROM (
  SELECT ParentLocation AS continent, SpatialDim AS country_code, TimeDimensionValue AS year,
         NumericValue AS tb_incidence, Title AS Country,
         CASE WHEN ParentLocation IS NULL THEN 'no_continent'
              WHEN NOT coalesce(yv IS NOT NULL AND yv % 1 = 0
                                AND TRY_CAST(yv AS INTEGER) IS NOT NULL, false) THEN 'bad_year'
              WHEN v IS NULL OR NOT isfinite(v) THEN 'bad_value' END AS reason
  FROM (SELECT *, """ + numeric_sql("TimeDimensionValue") + """ AS yv,
               """ + numeric_sql("NumericValue") + """ AS v FROM joined))
WHERE reason IS NOT NULL"""

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

LOAD_PANEL_SQL = f"""
WITH nulled AS (
  SELECT CASE WHEN continent IN ({_TOKENS}) THEN NULL ELSE continent END AS continent,
         CASE WHEN country_code IN ({_TOKENS}) THEN NULL ELSE country_code END AS country_code,
         CASE WHEN year IN ({_TOKENS}) THEN NULL ELSE year END AS year,
         CASE WHEN tb_incidence IN ({_TOKENS}) THEN NULL ELSE tb_incidence END AS tb_incidence,
         CASE WHEN Country IN ({_TOKENS}) THEN NULL ELSE Country END AS Country
  FROM panel_extract
), parsed AS (
  SELECT continent, country_code, {numeric_sql('year')} AS yv, {numeric_sql('tb_incidence')} AS v,
         Country
  FROM nulled
)
SELECT continent, country_code, TRY_CAST(yv AS INTEGER) AS year, v AS tb_incidence, Country
FROM parsed
WHERE continent IS NOT NULL AND yv IS NOT NULL AND yv % 1 = 0
  AND TRY_CAST(yv AS INTEGER) IS NOT NULL AND v IS NOT NULL AND isfinite(v)"""

INDICATOR_PANELS_SQL = """
WITH joined AS (
  SELECT o.IndicatorCode, o.SpatialDim, o.ParentLocation, o.TimeDimensionValue, o.NumericValue,
         p.Title
  FROM observations o LEFT JOIN places p ON o.SpatialDim IS NOT DISTINCT FROM p.Code
  WHERE o.ParentLocation IS NOT NULL
), parsed AS (
  SELECT IndicatorCode, ParentLocation AS continent, SpatialDim AS country_code,
         """ + numeric_sql("TimeDimensionValue") + """ AS yv,
         """ + numeric_sql("NumericValue") + """ AS v, Title AS Country
  FROM joined
)
SELECT IndicatorCode, continent, country_code, TRY_CAST(yv AS INTEGER) AS year,
       v AS tb_incidence, Country
FROM parsed
WHERE yv IS NOT NULL AND yv % 1 = 0 AND TRY_CAST(yv AS INTEGER) IS NOT NULL
  AND v IS NOT NULL AND isfinite(v)"""

ENRICHED_FEED_SQL = panel_cte() + "\nSELECT * FROM joined"
