"""One figure per indicator, place and year, and the series built on it.

The feed holds breakdowns, revisions and repeated deliveries of the same figure.
Means over its raw rows count such a place several times. Here each place counts
once a year, with its latest total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratepanel.config import BOTH_SEXES, DEFAULT_INDICATOR
from ratepanel.functions.parse import parse_number, parse_whole_year
from ratepanel.functions.timeparts import delivery_month
from ratepanel.operators.enrich import broadcast_if_small
from ratepanel.operators.keys import null_safe_join
from ratepanel.operators.order_stats import materialize
from ratepanel.operators.running import running_totals
from ratepanel.plans.etl import numeric_sql
from ratepanel.sources import tables

FIGURE = ["IndicatorCode", "country_code", "year"]


def _whole_figures(observations: DataFrame, *carried: str) -> DataFrame:
    """Feed records that are not a breakdown, with their parsed ``year`` and ``value``, both present."""
    whole = observations.where(F.col("SpatialDim").isNotNull() & F.col("Dim2").isNull()
                               & (F.col("Dim1").isNull() | (F.col("Dim1") == BOTH_SEXES)))
    # Parsed inside a one-element inline, so that the null filters do not repeat the parsing.
    parsed = F.inline(F.array(F.struct(parse_whole_year("TimeDimensionValue").alias("year"),
                                       parse_number("NumericValue").alias("value"))))
    typed = whole.select("IndicatorCode", F.col("SpatialDim").alias("country_code"), "Date", "ingested_at", "Id", *carried, parsed)
    return typed.where(F.col("year").isNotNull() & F.col("value").isNotNull())


def totals(observations: DataFrame, area_groups: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Feed records that state a place's total: figure key, delivery month and ``version``.

    ``version`` orders the records of one figure, by change date, delivery and
    id, and carries ``value``, ``continent`` and the ``carried`` fields along.
    """
    groups = broadcast_if_small(area_groups.select(F.col("Code").alias("ParentLocationCode"),
                                                   F.col("Title").alias("continent")))
    return _whole_figures(observations, "ParentLocationCode", *carried).join(groups, "ParentLocationCode").select(
        *FIGURE, delivery_month("ingested_at").alias("month"),
        F.struct("Date", "ingested_at", "Id", "value", "continent", *carried).alias("version"))


def latest_totals(spark: SparkSession, data_dir: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """The latest total of every indicator, place and year, with its ``continent`` and ``carried`` fields."""
    records = totals(tables.observations(spark, data_dir), tables.read_table(spark, data_dir, "area_groups"), carried)
    return records.groupBy(*FIGURE).agg(F.max("version").alias("latest")).select(
        *FIGURE, *[f"latest.{field}" for field in ("value", "continent", *carried)])


def place_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest total of every indicator, place and year, with the place's least title."""
    names = (tables.places(spark, data_dir).where(F.col("Code").isNotNull()).groupBy(F.col("Code").alias("country_code"))
             .agg(F.min("Title").alias("Country")))
    return latest_totals(spark, data_dir).join(broadcast_if_small(names), "country_code", "left").select(
        *FIGURE, "value", "continent", "Country")


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series of :func:`place_year_panel` without holes between its first and last year.

    A missing year lies on the straight line between its neighbours and has
    ``is_filled`` true.
    """
    series = Window.partitionBy("IndicatorCode", "country_code").orderBy("year")
    spans = latest_totals(spark, data_dir).select(
        *FIGURE, "value", F.lead("year").over(series).alias("next_year"), F.lead("value").over(series).alias("next_value"))
    years = F.sequence("year", F.coalesce(F.col("next_year") - 1, F.col("year")))
    step = (F.col("next_value") - F.col("value")) * (F.col("at") - F.col("year")) / (F.col("next_year") - F.col("year"))
    filled = F.col("at") > F.col("year")
    return spans.select("*", F.explode(years).alias("at")).select(
        "IndicatorCode", "country_code", F.col("at").alias("year"),
        F.when(filled, F.col("value") + step).otherwise(F.col("value")).alias("value"), filled.alias("is_filled"))


def area_figure_check(spark: SparkSession, data_dir: str, world: str = "GLB") -> DataFrame:
    """The figures published for areas and the ``world`` next to those of their places.

    A mean over the places lies between the least and the greatest of them, whatever its
    weights; ``in_range`` is false for a published figure that does not.
    """
    areas = tables.read_table(spark, data_dir, "area_groups").select(F.col("Code").alias("area_code"), F.col("Title").alias("continent"))
    figures = _whole_figures(tables.observations(spark, data_dir).where(F.col("SpatialDimType").isin("REGION", "GLOBAL")))
    key = ["IndicatorCode", "area_code", "year"]
    published = (figures.withColumnRenamed("country_code", "area_code").groupBy(*key)
                 .agg(F.max(F.struct("Date", "ingested_at", "Id", "value"))["value"].alias("published"))
                 .join(broadcast_if_small(areas), "area_code"))
    by_area = latest_totals(spark, data_dir).groupBy("IndicatorCode", "year", "continent").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.min("value").alias("lowest"), F.max("value").alias("highest"))
    # The places of an area are known under its title; those of all areas together make up the world.
    groups = by_area.select("*", F.explode(F.array(F.struct(F.lit(False).alias("is_world"), F.col("continent").alias("of")),
                                                   F.struct(F.lit(True).alias("is_world"), F.lit(None).alias("of")))).alias("g"))
    places = groups.groupBy("IndicatorCode", "year", "g.is_world", "g.of").agg(
        F.sum("n").alias("n_places"), (F.sum("total") / F.sum("n")).alias("places_avg"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    is_world = F.col("area_code") == world
    wanted = published.select(*key, "published", is_world.alias("is_world"), F.when(~is_world, F.col("continent")).alias("of"))
    return null_safe_join(wanted, places, ["IndicatorCode", "year", "is_world", "of"], "left").select(
        *key, "published", F.coalesce("n_places", F.lit(0)).cast("long").alias("n_places"), "places_avg", "lowest", "highest",
        F.col("published").between(F.col("lowest"), F.col("highest")).alias("in_range"))


def rank_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's rank in its year, and the best and worst one that the bounds of the figures allow.

    Places are not compared in pairs: of each year, running counts over the sorted values
    and bounds tell how many others certainly lie above, and how many possibly do.
    """
    bounds = latest_totals(spark, data_dir, ("Low", "High"))

    def known(bound: str) -> Column:
        return F.coalesce(F.nanvl(bound, F.col("value")), F.col("value"))

    figures = materialize(bounds.select(*FIGURE, "value", F.least(known("Low"), "value").alias("low"),
                                        F.greatest(known("High"), "value").alias("high")))
    # What is counted, and up to which of its own figures each place needs the count.
    counts = {"value": "value", "low": "high", "high": "low"}
    points = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(at).alias("at"), F.lit(n).alias("n"))
                                 for kind, needed in counts.items() for at, n in ((kind, 1), (needed, 0))]))
    distinct = (figures.select("IndicatorCode", "year", points.alias("p")).groupBy("IndicatorCode", "year", "p.kind", "p.at")
                .agg(F.sum("p.n").alias("n")))
    up_to = materialize(running_totals(distinct, ["IndicatorCode", "year", "kind"], "at", "n", "up_to"))
    ranked = figures.join(up_to.groupBy("IndicatorCode", "year").agg(F.max("up_to").alias("n")), ["IndicatorCode", "year"])
    for kind, needed in counts.items():
        count = up_to.where(F.col("kind") == kind).select("IndicatorCode", "year", F.col("at").alias(needed),
                                                          F.col("up_to").alias(f"{kind}_up_to"))
        ranked = ranked.join(count, ["IndicatorCode", "year", needed])
    itself = (F.col("high") > F.col("low")).cast("int")
    return ranked.select(*FIGURE, "value", "low", "high", *[
        (1 + F.col("n") - above).cast("int").alias(name) for name, above in (
            ("rank", F.col("value_up_to")), ("best_rank", F.col("low_up_to")), ("worst_rank", F.col("high_up_to") + itself))])


def delivery_months(observations: DataFrame) -> list[date]:
    """The calendar months (UTC) in which anything was delivered, in order; a short list."""
    months = observations.select(delivery_month("ingested_at").alias("month")).where("month is not null").distinct()
    return sorted(row.month for row in months.collect())


def restated_averages(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """What each continent's yearly mean read at the end of every delivery month.

    A figure is known from the month that delivered it until a later version
    replaces it. Figures with the same span of months are added up first, so only
    these sums are repeated for each month, not the figures.
    """
    observations = tables.observations(spark, data_dir)
    months = delivery_months(observations)
    if not months:
        return spark.createDataFrame([], "known_month date, continent string, year int, n_places long, avg_value double")
    figure = Window.partitionBy("country_code", "year").orderBy("month")  # at most one row a month
    known = (totals(observations.where(F.col("IndicatorCode") == indicator), tables.read_table(spark, data_dir, "area_groups"))
             .groupBy("country_code", "year", "month").agg(F.max("version").alias("version"))
             .select("year", "month", F.max("version").over(figure).alias("latest"), F.lead("month").over(figure).alias("until")))
    sums = known.groupBy("latest.continent", "year", "month", "until").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latest.value").alias("total"))

    def within(month: Column) -> Column:
        return (month >= F.col("month")) & (F.col("until").isNull() | (month < F.col("until")))

    each = sums.select("*", F.explode(F.filter(F.array(*map(F.lit, months)), within)).alias("known_month"))
    return each.groupBy("known_month", "continent", "year").agg(
        F.sum("n").alias("n_places"), (F.sum("total") / F.sum("n")).alias("avg_value"))


# ---------------------------------------------------------------- result statements in DuckDB SQL

def _latest_totals_sql(records: str = "observations", month: str = "NULL") -> str:
    """The latest total of each figure, with the bounds of its record."""
    return f"""
  SELECT month, IndicatorCode, country_code, TRY_CAST(yv AS INTEGER) AS year, v AS value, continent, Low, High FROM (
    SELECT {month} AS month, o.IndicatorCode, o.SpatialDim AS country_code, {numeric_sql('TimeDimensionValue')} AS yv,
           {numeric_sql('NumericValue')} AS v, a.Title AS continent, o.Date, o.ingested_at, o.Id, o.Low, o.High
    FROM {records} o JOIN area_groups a ON a.Code = o.ParentLocationCode
    WHERE o.SpatialDim IS NOT NULL AND o.Dim2 IS NULL AND (o.Dim1 IS NULL OR o.Dim1 = '{BOTH_SEXES}'))
  WHERE yv % 1 = 0 AND TRY_CAST(yv AS INTEGER) IS NOT NULL AND isfinite(v)
  QUALIFY row_number() OVER (PARTITION BY month, IndicatorCode, country_code, yv
                             ORDER BY Date DESC, ingested_at DESC, Id DESC) = 1"""


PLACE_YEAR_PANEL_SQL = f"""
WITH k AS ({_latest_totals_sql()})
SELECT IndicatorCode, country_code, year, value, continent,
       (SELECT min(Title) FROM places p WHERE p.Code = k.country_code) AS Country
FROM k"""

GAP_FILLED_SERIES_SQL = f"""
WITH k AS ({_latest_totals_sql()}),
     spans AS (SELECT IndicatorCode, country_code, min(year) AS lo, max(year) AS hi FROM k GROUP BY ALL),
     s AS (SELECT IndicatorCode, country_code, unnest(range(lo, hi + 1)) AS y FROM spans)
SELECT s.IndicatorCode, s.country_code, y::INTEGER AS year,
       CASE WHEN a.year = y THEN a.value
            ELSE a.value + (b.value - a.value) * (y - a.year) / (b.year - a.year) END AS value,
       a.year < y AS is_filled
FROM s ASOF JOIN k a ON a.IndicatorCode = s.IndicatorCode AND a.country_code = s.country_code AND a.year <= s.y
       ASOF JOIN k b ON b.IndicatorCode = s.IndicatorCode AND b.country_code = s.country_code AND b.year >= s.y"""

AREA_FIGURE_CHECK_SQL = f"""
WITH k AS ({_latest_totals_sql()}),
     f AS (SELECT IndicatorCode, SpatialDim AS area_code, a.Title, {numeric_sql('TimeDimensionValue')} AS yv,
                  {numeric_sql('NumericValue')} AS v, Date, ingested_at, Id
           FROM observations JOIN area_groups a ON a.Code = SpatialDim
           WHERE SpatialDimType IN ('REGION', 'GLOBAL') AND Dim2 IS NULL AND (Dim1 IS NULL OR Dim1 = '{BOTH_SEXES}')),
     p AS (SELECT *, TRY_CAST(yv AS INTEGER) AS year FROM f
           WHERE yv % 1 = 0 AND TRY_CAST(yv AS INTEGER) IS NOT NULL AND isfinite(v)
           QUALIFY row_number() OVER (PARTITION BY IndicatorCode, area_code, yv ORDER BY Date DESC, ingested_at DESC, Id DESC) = 1)
SELECT p.IndicatorCode, area_code, p.year, p.v AS published, count(k.value) AS n_places, avg(k.value) AS places_avg,
       min(k.value) AS lowest, max(k.value) AS highest, p.v BETWEEN min(k.value) AND max(k.value) AS in_range
FROM p LEFT JOIN k ON k.IndicatorCode = p.IndicatorCode AND k.year = p.year AND (area_code = 'GLB' OR k.continent = p.Title)
GROUP BY p.IndicatorCode, area_code, p.year, p.v"""

RANK_UNCERTAINTY_SQL = f"""
WITH k AS ({_latest_totals_sql()}),
     b AS (SELECT IndicatorCode, country_code, year, value,
                  least(value, CASE WHEN isnan(Low) THEN value ELSE coalesce(Low, value) END) AS low,
                  greatest(value, CASE WHEN isnan(High) THEN value ELSE coalesce(High, value) END) AS high FROM k)
SELECT a.*, (1 + count(*) FILTER (o.value > a.value))::INTEGER AS rank, (1 + count(*) FILTER (o.low > a.high))::INTEGER AS best_rank,
       (1 + count(*) FILTER (o.high > a.low AND o.country_code <> a.country_code))::INTEGER AS worst_rank
FROM b a JOIN b o USING (IndicatorCode, year) GROUP BY ALL"""

MONTHS_SQL = "SELECT DISTINCT date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS month FROM observations"

RESTATED_AVERAGES_SQL = f"""
WITH m AS ({MONTHS_SQL}),
     seen AS (SELECT m.month AS known_month, o.* FROM m JOIN observations o
              ON (o.ingested_at AT TIME ZONE 'UTC') < m.month + INTERVAL 1 MONTH
              WHERE o.IndicatorCode = '{DEFAULT_INDICATOR}'),
     k AS ({_latest_totals_sql('seen', 'o.known_month')})
SELECT month AS known_month, continent, year, count(*) AS n_places, avg(value) AS avg_value
FROM k GROUP BY ALL"""
