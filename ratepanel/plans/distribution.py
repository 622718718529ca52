"""Distribution jobs: box statistics, outliers, violin outlines, approximate sketches.

Quartiles are looked up in the stored rank index (:mod:`ratepanel.plans.summaries`); the ``approx_*`` jobs use Spark's
mergeable sketches (quantile summaries, HyperLogLog++) for very large panels
where a stated rank or relative error is acceptable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.config import DEFAULT_INDICATOR
from ratepanel.operators import distribution as dist
from ratepanel.operators import rank_index
from ratepanel.operators.views import year_slice
from ratepanel.plans.etl import panel, panel_cte
from ratepanel.plans.summaries import latest_year, rate_ranks

V = "tb_incidence"

# Sketch accuracy: quantile rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def box_stats(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
              year: int | None = None) -> DataFrame:
    """Per continent for one year: n, min, quartiles, max and whiskers."""
    return rank_index.box_stats(_ranks_of_year(spark, data_dir, indicator, year), ["continent"])


def _ranks_of_year(spark: SparkSession, data_dir: str, indicator: str, year: int | None) -> DataFrame:
    return rate_ranks(spark, data_dir, indicator, latest_year(spark, data_dir, indicator) if year is None else year)


def box_stats_by_year(spark: SparkSession, data_dir: str,
                      indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Box statistics for every (year, continent) pair at once."""
    return rank_index.box_stats(rate_ranks(spark, data_dir, indicator), ["year", "continent"])


def group_distribution(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                       year: int | None = None) -> DataFrame:
    """One year's points, each with its continent's box statistics and an outlier flag."""
    rows = year_slice(panel(spark, data_dir, indicator), year)
    return dist.with_box_stats(rows, ["continent"], V, box_stats(spark, data_dir, indicator, year)).select(
        "continent", "country_code", "Country", V, *dist.BOX_COLUMNS, "is_outlier")


def outlier_points(spark: SparkSession, data_dir: str,
                   indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Every panel row outside its continent-year whiskers, with the side it falls on."""
    rows = panel(spark, data_dir, indicator)
    flagged = dist.with_box_stats(rows, ["year", "continent"], V, box_stats_by_year(spark, data_dir, indicator))
    return flagged.where("is_outlier").select(
        "continent", "country_code", "year", V, "Country",
        F.when(F.col(V) < F.col("lower_whisker"), "low").otherwise("high").alias("side"),
        "lower_whisker", "upper_whisker")


def density_curve(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                  year: int | None = None) -> DataFrame:
    """The violin outline of every continent for one year."""
    rows = year_slice(panel(spark, data_dir, indicator), year).select("continent", V)
    return dist.density_curves(rows, ["continent"], V).select(
        "continent", "i", "x", "density", "bandwidth")


def density_curve_by_year(spark: SparkSession, data_dir: str,
                          indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    rows = panel(spark, data_dir, indicator).select("year", "continent", V)
    return dist.density_curves(rows, ["year", "continent"], V) \
        .select("year", "continent", "i", "x", "density", "bandwidth")


def approx_map_cap(spark: SparkSession, data_dir: str,
                   indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Per year: exact row count and a 95th-percentile value within 1/accuracy rank error."""
    return panel(spark, data_dir, indicator).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(V, 0.95, QUANTILE_ACCURACY).alias("cap"))


def approx_box_stats(spark: SparkSession, data_dir: str,
                     indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Per (year, continent): exact n, min, max and sketched quartiles."""
    q = F.percentile_approx(V, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    stats = panel(spark, data_dir, indicator).groupBy("year", "continent").agg(
        F.count(F.lit(1)).alias("n"), F.min(V).alias("min_value"), q.alias("_q"),
        F.max(V).alias("max_value"))
    return stats.select("year", "continent", "n", "min_value", F.col("_q")[0].alias("q1"),
                        F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
                        "max_value")


def approx_entity_count(spark: SparkSession, data_dir: str,
                        indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Per year: exact row count and a HyperLogLog++ estimate of distinct named places."""
    return panel(spark, data_dir, indicator).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("Country", DISTINCT_RSD).alias("n_countries_approx"))


# ---------------------------------------------------------------- result statements in DuckDB SQL

def _box_sql(keys: str, where: str = "") -> str:
    def q(p: str) -> str:
        return (f"vs[floor({p})::BIGINT + 1] + (vs[ceil({p})::BIGINT + 1] - "
                f"vs[floor({p})::BIGINT + 1]) * ({p} - floor({p}))")
    return panel_cte() + f"""
, g AS (
  SELECT {keys}, count(*) AS n, min(tb_incidence) AS min_value, max(tb_incidence) AS max_value,
         list_sort(list(tb_incidence)) AS vs, stddev_samp(tb_incidence) AS sd
  FROM panel {where} GROUP BY {keys}
), p AS (
  SELECT *, greatest(0, least(0.25 * n - 0.5, n - 1)) AS p1,
            greatest(0, least(0.5 * n - 0.5, n - 1)) AS p2,
            greatest(0, least(0.75 * n - 0.5, n - 1)) AS p3
  FROM g
), q AS (
  SELECT *, {q('p1')} AS q1, {q('p2')} AS median, {q('p3')} AS q3 FROM p
), box AS (
  SELECT {keys}, n, min_value, q1, median, q3, max_value,
         least(q1, list_min(list_filter(vs, lambda x: x >= q1 - 1.5 * (q3 - q1)))) AS lower_whisker,
         greatest(q3, list_max(list_filter(vs, lambda x: x <= q3 + 1.5 * (q3 - q1))))
           AS upper_whisker,
         sd
  FROM q
)"""


_LATEST = "WHERE year = (SELECT max(year) FROM panel)"

BOX_STATS_SQL = _box_sql("continent", _LATEST) + """
SELECT continent, n, min_value, q1, median, q3, max_value, lower_whisker, upper_whisker FROM box"""

BOX_STATS_BY_YEAR_SQL = _box_sql("year, continent") + """
SELECT year, continent, n, min_value, q1, median, q3, max_value, lower_whisker, upper_whisker
FROM box"""

GROUP_DISTRIBUTION_SQL = _box_sql("continent", _LATEST) + """
SELECT p.continent, p.country_code, p.Country, p.tb_incidence, b.n, b.min_value, b.q1, b.median,
       b.q3, b.max_value, b.lower_whisker, b.upper_whisker,
       p.tb_incidence < b.lower_whisker OR p.tb_incidence > b.upper_whisker AS is_outlier
FROM panel p JOIN box b ON p.continent = b.continent
WHERE p.year = (SELECT max(year) FROM panel)"""

OUTLIER_POINTS_SQL = _box_sql("year, continent") + """
SELECT p.continent, p.country_code, p.year, p.tb_incidence, p.Country,
       CASE WHEN p.tb_incidence < b.lower_whisker THEN 'low' ELSE 'high' END AS side,
       b.lower_whisker, b.upper_whisker
FROM panel p JOIN box b ON p.continent = b.continent AND p.year = b.year
WHERE p.tb_incidence < b.lower_whisker OR p.tb_incidence > b.upper_whisker"""


def _density_sql(keys: str, where: str = "") -> str:
    join = " AND ".join(f"v.{k.strip()} = g.{k.strip()}" for k in keys.split(","))
    return _box_sql(keys, where) + f"""
, params AS (
  SELECT {keys}, n, min_value, max_value,
         greatest(1.059 * least(sd, (q3 - q1) / 1.349) * pow(n, -0.2),
                  (max_value - min_value) / 100) AS h
  FROM box WHERE max_value > min_value
), grid AS (
  SELECT params.*, i::INTEGER AS i, (min_value - 2 * h) + i * (max_value - min_value + 4 * h) / 63
         AS x
  FROM params, range(64) t(i)
)
SELECT {', '.join('g.' + k.strip() for k in keys.split(','))}, g.i, g.x,
       avg(exp(-0.5 * pow((g.x - v.tb_incidence) / g.h, 2))) / (g.h * sqrt(2 * pi())) AS density,
       g.h AS bandwidth
FROM grid g JOIN (SELECT * FROM panel {where}) v ON {join}
GROUP BY {', '.join('g.' + k.strip() for k in keys.split(','))}, g.i, g.x, g.h"""


DENSITY_CURVE_SQL = _density_sql("continent", _LATEST)
DENSITY_CURVE_BY_YEAR_SQL = _density_sql("year, continent")
