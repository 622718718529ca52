"""Dashboard jobs: headline figures, map, averages, trends, rankings, listings.

Each job reads the landed tables below ``data_dir``, builds the typed panel
of one indicator and returns the table behind one dashboard view.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.config import (
    DEFAULT_CANDIDATE_LIMIT, DEFAULT_CANDIDATES, DEFAULT_INDICATOR, DEFAULT_TOP_N,
)
from ratepanel.functions import labels
from ratepanel.functions.timeparts import utc_literal
from ratepanel.operators import kpi, rank_index, views
from ratepanel.operators.enrich import broadcast_if_small
from ratepanel.operators.keys import null_safe_join
from ratepanel.operators.panel import join_place_titles, type_panel
from ratepanel.plans import etl as etl_sql
from ratepanel.plans.etl import panel, panel_cte
from ratepanel.plans.summaries import latest_year, rate_ranks, view_totals
from ratepanel.sources import tables


def kpi_summary(spark: SparkSession, data_dir: str,
                indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """The five headline figures for the latest year (one row, also when empty)."""
    return kpi.kpi_summary(view_totals(spark, data_dir, indicator))


def kpi_by_year(spark: SparkSession, data_dir: str,
                indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """The headline figures of every year as if it were the latest."""
    return kpi.kpi_by_year(view_totals(spark, data_dir, indicator)).drop("n_rows")


def indicator_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures of every indicator, each over its own latest year."""
    totals = view_totals(spark, data_dir)
    summary = kpi.latest_year_summary(kpi.kpi_by_year(totals, ("IndicatorCode",)), ("IndicatorCode",))
    codes = tables.observations(spark, data_dir).select("IndicatorCode").distinct()
    joined = codes.join(summary, "IndicatorCode", "left")
    return joined.withColumn("n_countries", F.coalesce("n_countries", F.lit(0)).cast("bigint"))


def format_labels(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                  refreshed_at: datetime | None = None) -> DataFrame:
    """The text of the headline cards and the table's row count.

    ``refreshed_at`` defaults to the latest delivery time of the indicator's
    records, i.e. when the data was last refreshed.
    """
    summary = kpi.latest_year_summary(kpi.kpi_by_year(view_totals(spark, data_dir, indicator)),
                                      with_total=True)
    if refreshed_at is None:
        t = (tables.observations(spark, data_dir)
             .where(F.col("IndicatorCode") == indicator)
             .select(F.max("ingested_at")).scalar())
    else:
        t = utc_literal(refreshed_at)
    row = summary.withColumn("t", t)
    per_100k = F.lit(" per 100k")
    return row.select(
        F.col("n_countries").cast("string").alias("countries_label"),
        F.concat(labels.thousands("n_rows"), F.lit(" rows shown.")).alias("rows_label"),
        F.concat(F.col("min_year").cast("string"), F.lit(" – "),
                 F.col("max_year").cast("string")).alias("span_label"),
        F.concat(labels.fixed("global_avg", 1), per_100k).alias("avg_label"),
        F.concat(labels.signed("avg_delta", 1), F.lit(" vs "),
                 (F.col("max_year") - 1).cast("string")).alias("delta_label"),
        F.concat(labels.fixed("highest_value", 0), per_100k).alias("highest_label"),
        F.concat(labels.fixed("lowest_value", 1), per_100k).alias("lowest_label"),
        labels.refresh_time("t").alias("refreshed_label"))


def latest_year_rows(spark: SparkSession, data_dir: str,
                     indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """The panel rows of the table-wide latest year (not each place's own latest)."""
    return views.year_slice(panel(spark, data_dir, indicator), None)


def year_span(spark: SparkSession, data_dir: str,
              indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """First and last year of the panel (one row; nulls when it is empty)."""
    return panel(spark, data_dir, indicator).agg(F.min("year").alias("min_year"),
                                                 F.max("year").alias("max_year"))


def map_layer(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
              year: int | None = None) -> DataFrame:
    year = latest_year(spark, data_dir, indicator) if year is None else year
    return views.map_layer(panel(spark, data_dir, indicator), year, _caps(rate_ranks(spark, data_dir, indicator, year)))


def map_caps_by_year(spark: SparkSession, data_dir: str,
                     indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    return _caps(rate_ranks(spark, data_dir, indicator))


def _caps(index: DataFrame) -> DataFrame:
    return rank_index.quantiles(index, ["year"], {"cap": views.p95_position()}, "n_up_to_all").select("year", "n", "cap")


def group_averages(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                   year: int | None = None) -> DataFrame:
    year = latest_year(spark, data_dir, indicator, "view_totals") if year is None else year
    return views.group_averages(view_totals(spark, data_dir, indicator, year), year)


def group_trend(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                continents: Sequence[str] | None = None) -> DataFrame:
    return views.group_trend(view_totals(spark, data_dir, indicator), continents)


def group_heatmap(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                  labels_only: bool = False) -> DataFrame:
    return views.group_heatmap(view_totals(spark, data_dir, indicator), labels_only)


def group_heatmap_cells(spark: SparkSession, data_dir: str,
                        indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    return views.group_heatmap_cells(view_totals(spark, data_dir, indicator))


def mean_by_entity(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                   lo: int | None = None, hi: int | None = None) -> DataFrame:
    return views.mean_by_entity(view_totals(spark, data_dir, indicator), lo, hi)


def entity_ranking(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                   lo: int | None = None, hi: int | None = None, n: int = DEFAULT_TOP_N,
                   highest: bool = True) -> DataFrame:
    """The ``n`` places with the highest (or lowest) mean rate over a year range."""
    return views.entity_ranking(view_totals(spark, data_dir, indicator), lo, hi, n, highest)


def entity_ranking_by_group(spark: SparkSession, data_dir: str,
                            indicator: str = DEFAULT_INDICATOR, lo: int | None = None,
                            hi: int | None = None, n: int = DEFAULT_TOP_N,
                            highest: bool = True) -> DataFrame:
    return views.entity_ranking_by_group(view_totals(spark, data_dir, indicator), lo, hi, n, highest)


def present_candidates(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                       candidates: Sequence[str] = DEFAULT_CANDIDATES,
                       limit: int = DEFAULT_CANDIDATE_LIMIT) -> DataFrame:
    return views.present_candidates(panel(spark, data_dir, indicator), candidates, limit)


def entity_comparison(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                      countries: Sequence[str] | None = None, lo: int | None = None,
                      hi: int | None = None) -> DataFrame:
    return views.entity_comparison(panel(spark, data_dir, indicator), countries, lo, hi)


def distinct_values(spark: SparkSession, data_dir: str,
                    indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    return views.distinct_values(panel(spark, data_dir, indicator))


def search_name_literal(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                        text: str = "") -> DataFrame:
    return views.search_name_literal(panel(spark, data_dir, indicator), text)


def search_name(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                pattern: str = "") -> DataFrame:
    """Panel rows whose place name matches a case-insensitive regular expression."""
    return views.search_name(panel(spark, data_dir, indicator), pattern)


def browse_table(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                 search: str = "", regex: bool = False) -> DataFrame:
    return views.browse_table(panel(spark, data_dir, indicator), search, regex)


def browse_page(spark: SparkSession, data_dir: str, size: int, after: Sequence | None = None, seen: int = 1,
                indicator: str = DEFAULT_INDICATOR, search: str = "", regex: bool = False) -> DataFrame:
    """One page of :func:`browse_table`, from the last row shown on."""
    return views.browse_page(panel(spark, data_dir, indicator), size, after, seen, search, regex)


def extreme_rows(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                 year: int | None = None) -> DataFrame:
    return views.extreme_rows(panel(spark, data_dir, indicator), year)


def coverage_by_group_year(spark: SparkSession, data_dir: str,
                           indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    return views.coverage_by_group_year(panel(spark, data_dir, indicator))


def group_trend_by_area(spark: SparkSession, data_dir: str,
                        indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Yearly mean rate per area group, keyed by the catalogue's area code.

    The feed's continent text is not reliable (trailing spaces, other case),
    which splits one continent into several series. Here each panel record
    is grouped by its ``ParentLocationCode`` and named from the area-group
    catalogue (a fixed, small table, broadcast); codes missing from the
    catalogue keep a null title. Otherwise the panel rules apply.
    """
    obs = tables.observations(spark, data_dir).where(F.col("IndicatorCode") == indicator)
    feed = obs.select("SpatialDim", "ParentLocation", "ParentLocationCode",
                      "TimeDimensionValue", "NumericValue")
    joined = join_place_titles(feed, tables.places(spark, data_dir))
    typed = type_panel(joined.where(F.col("ParentLocation").isNotNull()).select(
        "ParentLocationCode",
        F.col("ParentLocation").alias("continent"), F.col("SpatialDim").alias("country_code"),
        F.col("TimeDimensionValue").alias("year"), F.col("NumericValue").alias("tb_incidence"),
        F.col("Title").alias("Country")), keep=("ParentLocationCode",))
    areas = broadcast_if_small(tables.read_table(spark, data_dir, "area_groups").select(
        F.col("Code").alias("ParentLocationCode"), F.col("Title").alias("area_title")))
    means = typed.groupBy("year", "ParentLocationCode").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("tb_incidence").alias("avg_value"),
        F.count_distinct("continent").alias("n_spellings"))
    return (null_safe_join(means, areas, ["ParentLocationCode"], "left")
            .select("year", F.col("ParentLocationCode").alias("area_code"), "area_title",
                    "n_rows", "avg_value", "n_spellings"))


def duplicate_key_report(spark: SparkSession, data_dir: str,
                         indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    return views.duplicate_keys(panel(spark, data_dir, indicator))


# ---------------------------------------------------------------- result statements in DuckDB SQL

_P = panel_cte()

_KPI_BY_YEAR_CORE = """
, per_year AS (
  SELECT year, count(DISTINCT Country) AS n_countries, avg(tb_incidence) AS avg
  FROM panel GROUP BY year
), hi AS (
  SELECT year, Country AS highest_country, tb_incidence AS highest_value FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY tb_incidence DESC,
           country_code ASC NULLS LAST, Country ASC NULLS LAST) AS r FROM panel) WHERE r = 1
), lo AS (
  SELECT year, Country AS lowest_country, tb_incidence AS lowest_value FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY tb_incidence ASC,
           country_code ASC NULLS LAST, Country ASC NULLS LAST) AS r FROM panel) WHERE r = 1
), by_year AS (
  SELECT y.year, y.n_countries, y.avg, y.avg - coalesce(p.avg, y.avg) AS avg_delta,
         hi.highest_country, hi.highest_value, lo.lowest_country, lo.lowest_value
  FROM per_year y LEFT JOIN per_year p ON p.year = y.year - 1
  JOIN hi ON hi.year = y.year JOIN lo ON lo.year = y.year
)"""

KPI_BY_YEAR_SQL = _P + _KPI_BY_YEAR_CORE + "\nSELECT * FROM by_year"

KPI_SUMMARY_SQL = _P + _KPI_BY_YEAR_CORE + """
SELECT coalesce(b.n_countries, 0) AS n_countries, s.min_year, s.max_year,
       b.avg AS global_avg, b.avg_delta, b.highest_country, b.highest_value,
       b.lowest_country, b.lowest_value
FROM (SELECT min(year) AS min_year, max(year) AS max_year FROM panel) s
LEFT JOIN by_year b ON b.year = s.max_year"""

MAP_CAPS_BY_YEAR_SQL = _P + """
SELECT year, count(*) AS n, quantile_cont(tb_incidence, 0.95) AS cap FROM panel GROUP BY year"""

MAP_LAYER_SQL = _P + """
, y AS (SELECT max(year) AS year FROM panel)
, c AS (SELECT quantile_cont(tb_incidence, 0.95) AS cap FROM panel WHERE year = (SELECT year FROM y))
SELECT continent, country_code, year, tb_incidence, Country, cap,
       greatest(0.0, least(tb_incidence, cap)) AS colour_value
FROM panel, c WHERE year = (SELECT year FROM y)"""

GROUP_AVERAGES_SQL = _P + """
SELECT continent, avg_value,
       row_number() OVER (ORDER BY avg_value DESC, continent ASC)::INTEGER AS position
FROM (SELECT continent, avg(tb_incidence) AS avg_value FROM panel
      WHERE year = (SELECT max(year) FROM panel) GROUP BY continent)"""

GROUP_TREND_SQL = _P + """
SELECT year, continent, avg(tb_incidence) AS avg_value FROM panel GROUP BY year, continent"""

GROUP_HEATMAP_CELLS_SQL = _P + """
SELECT continent, year, avg(tb_incidence) AS avg_value, round_even(avg(tb_incidence), 0) AS label
FROM panel GROUP BY continent, year"""

MEAN_BY_ENTITY_SQL = _P + """
SELECT Country, continent, avg(tb_incidence) AS avg_value, count(*) AS n_rows,
       min(year) AS first_year, max(year) AS last_year
FROM panel WHERE Country IS NOT NULL GROUP BY Country, continent"""

ENTITY_RANKING_SQL = _P + """
SELECT rank::INTEGER AS rank, (count(*) OVER () + 1 - rank)::INTEGER AS display_order,
       Country, continent, avg_value, round_even(avg_value, 0) AS label
FROM (SELECT *, row_number() OVER (ORDER BY avg_value DESC, Country, continent) AS rank
      FROM (SELECT Country, continent, avg(tb_incidence) AS avg_value FROM panel
            WHERE Country IS NOT NULL GROUP BY Country, continent))
WHERE rank <= 10"""

ENTITY_RANKING_BY_GROUP_SQL = _P + """
SELECT continent, rank::INTEGER AS rank, Country, avg_value FROM (
  SELECT *, row_number() OVER (PARTITION BY continent ORDER BY avg_value DESC, Country) AS rank
  FROM (SELECT Country, continent, avg(tb_incidence) AS avg_value FROM panel
        WHERE Country IS NOT NULL GROUP BY Country, continent))
WHERE rank <= 10"""

DISTINCT_VALUES_SQL = _P + """
SELECT kind, value, row_number() OVER (PARTITION BY kind ORDER BY value)::INTEGER AS position
FROM (SELECT DISTINCT 'continent' AS kind, continent AS value FROM panel
      UNION SELECT DISTINCT 'country', Country FROM panel WHERE Country IS NOT NULL)"""

SEARCH_NAME_LITERAL_SQL = _P + "\nSELECT * FROM panel"

SEARCH_NAME_SQL = _P + "\nSELECT * FROM panel"

EXTREME_ROWS_SQL = _P + """
, y AS (SELECT * FROM panel WHERE year = (SELECT max(year) FROM panel))
SELECT * FROM (SELECT 'highest' AS which, continent, country_code, year, tb_incidence, Country
               FROM y ORDER BY tb_incidence DESC, country_code NULLS LAST, Country NULLS LAST,
                        continent NULLS LAST LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'lowest', continent, country_code, year, tb_incidence, Country
               FROM y ORDER BY tb_incidence ASC, country_code NULLS LAST, Country NULLS LAST,
                        continent NULLS LAST LIMIT 1)"""

COVERAGE_BY_GROUP_YEAR_SQL = _P + """
SELECT continent, year, count(*) AS n_rows, count(DISTINCT Country) AS n_countries,
       count(DISTINCT country_code) AS n_codes, count(*) FILTER (WHERE Country IS NULL) AS n_unnamed
FROM panel GROUP BY continent, year"""

DUPLICATE_KEY_REPORT_SQL = _P + """
SELECT country_code, year, count(*) AS n_rows, count(DISTINCT tb_incidence) AS n_values,
       min(tb_incidence) AS min_value, max(tb_incidence) AS max_value
FROM panel GROUP BY country_code, year HAVING count(*) >= 2"""

ENTITY_COMPARISON_SQL = _P + """
, prefs AS (SELECT * FROM (VALUES (1, 'India'), (2, 'Nigeria'), (3, 'South Africa'),
                                  (4, 'China'), (5, 'Brazil'), (6, 'Indonesia')) t(pos, Country))
, chosen AS (SELECT Country FROM prefs WHERE Country IN (SELECT Country FROM panel)
             ORDER BY pos LIMIT 4)
SELECT Country, year, tb_incidence FROM panel WHERE Country IN (SELECT Country FROM chosen)"""

PRESENT_CANDIDATES_SQL = _P + """
, prefs AS (SELECT * FROM (VALUES (1, 'India'), (2, 'Nigeria'), (3, 'South Africa'),
                                  (4, 'China'), (5, 'Brazil'), (6, 'Indonesia')) t(pos, Country))
SELECT row_number() OVER (ORDER BY pos)::INTEGER AS pos, Country FROM (
  SELECT * FROM prefs WHERE Country IN (SELECT Country FROM panel) ORDER BY pos LIMIT 4)"""

INDICATOR_KPI_SUMMARY_SQL = """
WITH ip AS (""" + etl_sql.INDICATOR_PANELS_SQL + """),
per_year AS (
  SELECT IndicatorCode, year, count(DISTINCT Country) AS n_countries, avg(tb_incidence) AS avg
  FROM ip GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY IndicatorCode, year ORDER BY tb_incidence DESC,
              country_code ASC NULLS LAST, Country ASC NULLS LAST) AS rh,
            row_number() OVER (PARTITION BY IndicatorCode, year ORDER BY tb_incidence ASC,
              country_code ASC NULLS LAST, Country ASC NULLS LAST) AS rl
  FROM ip
), span AS (
  SELECT IndicatorCode, min(year) AS min_year, max(year) AS max_year FROM ip GROUP BY ALL
)
SELECT c.IndicatorCode, coalesce(y.n_countries, 0) AS n_countries, s.min_year, s.max_year,
       y.avg AS global_avg, y.avg - coalesce(p.avg, y.avg) AS avg_delta,
       h.Country AS highest_country, h.tb_incidence AS highest_value,
       l.Country AS lowest_country, l.tb_incidence AS lowest_value
FROM (SELECT DISTINCT IndicatorCode FROM observations) c
LEFT JOIN span s USING (IndicatorCode)
LEFT JOIN per_year y ON y.IndicatorCode = c.IndicatorCode AND y.year = s.max_year
LEFT JOIN per_year p ON p.IndicatorCode = c.IndicatorCode AND p.year = s.max_year - 1
LEFT JOIN ranked h ON h.IndicatorCode = c.IndicatorCode AND h.year = s.max_year AND h.rh = 1
LEFT JOIN ranked l ON l.IndicatorCode = c.IndicatorCode AND l.year = s.max_year AND l.rl = 1"""

FORMAT_LABELS_SQL = KPI_SUMMARY_SQL.replace("\nSELECT coalesce(b.n_countries", """
, k AS (
SELECT coalesce(b.n_countries""", 1) + """
), n AS (SELECT count(*) AS n_rows FROM panel)
, t AS (SELECT max(ingested_at) AS t FROM observations WHERE IndicatorCode = '""" + \
    DEFAULT_INDICATOR + """')
SELECT CAST(n_countries AS VARCHAR) AS countries_label,
       format('{:,}', n_rows) || ' rows shown.' AS rows_label,
       CAST(min_year AS VARCHAR) || ' – ' || CAST(max_year AS VARCHAR) AS span_label,
       printf('%.1f', global_avg) || ' per 100k' AS avg_label,
       printf('%+.1f', avg_delta) || ' vs ' || CAST(max_year - 1 AS VARCHAR) AS delta_label,
       printf('%.0f', highest_value) || ' per 100k' AS highest_label,
       printf('%.1f', lowest_value) || ' per 100k' AS lowest_label,
       strftime(t, '%d %b %Y at %H:%M:%S') AS refreshed_label
FROM k, n, t"""

GROUP_TREND_BY_AREA_SQL = f"""
WITH joined AS (
  SELECT o.ParentLocationCode, o.ParentLocation, o.TimeDimensionValue, o.NumericValue
  FROM (SELECT * FROM observations WHERE IndicatorCode = '{DEFAULT_INDICATOR}') o
  LEFT JOIN places p ON o.SpatialDim IS NOT DISTINCT FROM p.Code
  WHERE o.ParentLocation IS NOT NULL
), parsed AS (
  SELECT ParentLocationCode, ParentLocation,
         {etl_sql.numeric_sql('TimeDimensionValue')} AS yv,
         {etl_sql.numeric_sql('NumericValue')} AS v
  FROM joined
), typed AS (
  SELECT ParentLocationCode, ParentLocation, TRY_CAST(yv AS INTEGER) AS year, v
  FROM parsed
  WHERE yv IS NOT NULL AND yv % 1 = 0 AND TRY_CAST(yv AS INTEGER) IS NOT NULL
    AND v IS NOT NULL AND isfinite(v)
)
SELECT t.year, t.ParentLocationCode AS area_code, a.Title AS area_title, count(*) AS n_rows,
       avg(t.v) AS avg_value, count(DISTINCT t.ParentLocation) AS n_spellings
FROM typed t LEFT JOIN area_groups a ON a.Code IS NOT DISTINCT FROM t.ParentLocationCode
GROUP BY t.year, t.ParentLocationCode, a.Title"""

LATEST_YEAR_ROWS_SQL = _P + "\nSELECT * FROM panel WHERE year = (SELECT max(year) FROM panel)"

YEAR_SPAN_SQL = _P + "\nSELECT min(year) AS min_year, max(year) AS max_year FROM panel"
