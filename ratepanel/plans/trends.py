"""Change over time: year-over-year deltas, latest values, gaps, ranks, fitted trends.

Yearly means are aggregated first (one row per place or continent and year);
the previous year is then found with an equi-join on ``year - 1`` of that
small table, so a missing year is never bridged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratepanel.config import DEFAULT_INDICATOR, DEFAULT_PAIR_INDICATOR
from ratepanel.operators.keys import null_safe_join
from ratepanel.operators.order_stats import materialize
from ratepanel.operators.positions import ordered_positions
from ratepanel.plans.etl import panel, panel_cte

V = "tb_incidence"


def _yearly_means(p: DataFrame, entity: str) -> DataFrame:
    return p.groupBy(entity, "year").agg(F.avg(V).alias("avg_value"),
                                         F.count(F.lit(1)).alias("n_rows"))


def _with_previous(means: DataFrame, entity: str) -> DataFrame:
    prev = means.select(entity, (F.col("year") + 1).alias("year"),
                        F.col("avg_value").alias("prev_avg"))
    return null_safe_join(means, prev, [entity, "year"], "left")


def group_year_over_year(spark: SparkSession, data_dir: str,
                         indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Each continent's yearly mean with the change from the calendar year before."""
    joined = _with_previous(_yearly_means(panel(spark, data_dir, indicator), "continent"),
                            "continent")
    return joined.select("continent", "year", "avg_value", "prev_avg",
                         (F.col("avg_value") - F.col("prev_avg")).alias("delta"))


def entity_year_over_year(spark: SparkSession, data_dir: str,
                          indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Each place's yearly mean with absolute and relative change from the year before."""
    joined = _with_previous(_yearly_means(panel(spark, data_dir, indicator), "country_code"),
                            "country_code")
    delta = F.col("avg_value") - F.col("prev_avg")
    return joined.select(
        "country_code", "year", "avg_value", "prev_avg", delta.alias("delta"),
        F.when(F.col("prev_avg") != 0, delta / F.col("prev_avg")).alias("pct_change"))


def entity_latest_value(spark: SparkSession, data_dir: str,
                        indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Each place's own latest year, its mean that year, row count and least name."""
    # Grouped by name first: sums and counts of the full input then fit a hash aggregate.
    per_name = panel(spark, data_dir, indicator).groupBy("country_code", "year", "Country").agg(
        F.sum(V).alias("total"), F.count(F.lit(1)).alias("n"))
    per_year = per_name.groupBy("country_code", "year").agg(
        (F.sum("total") / F.sum("n")).alias("avg_value"), F.sum("n").alias("n_rows"), F.min("Country").alias("Country"))
    latest = per_year.groupBy("country_code").agg(
        F.max_by(F.struct("year", "avg_value", "n_rows", "Country"), "year").alias("r"))
    return latest.select("country_code", F.col("r.year").alias("latest_year"),
                         "r.avg_value", "r.n_rows", "r.Country")


def entity_year_gaps(spark: SparkSession, data_dir: str,
                     indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Years missing strictly inside each place's reported span.

    Only the holes between consecutive reported years are generated, so the
    work is proportional to the result rather than to the span.
    """
    years = panel(spark, data_dir, indicator).select("country_code", "year").distinct()
    prev = F.lag("year").over(Window.partitionBy("country_code").orderBy("year"))
    steps = years.select("country_code", "year", prev.alias("_prev")) \
        .where(F.col("year") - F.col("_prev") >= 2)
    return steps.select(
        "country_code",
        F.explode(F.sequence(F.col("_prev") + 1, F.col("year") - 1)).alias("missing_year"))


def entity_rank_history(spark: SparkSession, data_dir: str,
                        indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Each named place's rank within its continent in every year (ties share a rank)."""
    means = (panel(spark, data_dir, indicator).where(F.col("Country").isNotNull())
             .groupBy("year", "continent", "Country").agg(F.avg(V).alias("avg_value")))
    group = ["year", "continent"]
    # Equal means share the rank of the first; places grow with the data, so no task ranks a whole group.
    placed = materialize(ordered_positions(means.withColumn("_down", -F.col("avg_value")), group, ["_down"]))
    ranks = placed.groupBy(*group, "_down").agg(F.min("position").alias("rank"))
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("n_ranked"))
    return placed.join(ranks, [*group, "_down"]).join(sizes, group).select(
        "year", "continent", "Country", "avg_value", "rank", "n_ranked")


def entity_trend_projection(spark: SparkSession, data_dir: str,
                            indicator: str = DEFAULT_INDICATOR, min_points: int = 3) -> DataFrame:
    """Least-squares line of each place's yearly means, projected one year ahead.

    Built from Spark's streaming regression aggregates, so each place is one
    mergeable aggregation rather than a gathered series.
    """
    points = _yearly_means(panel(spark, data_dir, indicator), "country_code") \
        .withColumn("x", F.col("year").cast("double"))
    fit = points.groupBy("country_code").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.max("year").alias("last_year"),
        F.regr_slope("avg_value", "x").alias("slope"),
        F.regr_intercept("avg_value", "x").alias("intercept"),
        F.regr_r2("avg_value", "x").alias("_r2"),
        F.var_pop("avg_value").alias("_var_y"))
    return fit.where(F.col("n_years") >= min_points).select(
        "country_code", "n_years", "last_year", "slope", "intercept",
        (F.col("intercept") + F.col("slope") * (F.col("last_year") + 1)).alias("projected"),
        F.when(F.col("_var_y") > 0, F.col("_r2")).alias("r2"))


def trend_backtest(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR, min_points: int = 3) -> DataFrame:
    """How far :func:`entity_trend_projection` would have missed each place's past means.

    Each yearly mean with at least ``min_points`` earlier ones is forecast by the line
    through those, and by the nearest of them alone (naive).
    """
    points = _yearly_means(panel(spark, data_dir, indicator), "country_code").withColumn("x", F.col("year").cast("double"))
    order = Window.partitionBy("country_code").orderBy("year")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    line = F.regr_intercept("avg_value", "x").over(earlier) + F.regr_slope("avg_value", "x").over(earlier) * F.col("x")
    forecasts = points.select("country_code", "avg_value", F.count(F.lit(1)).over(earlier).alias("n"), line.alias("line"),
                              F.lag("avg_value").over(order).alias("naive")).where(F.col("n") >= min_points)
    return forecasts.groupBy("country_code").agg(
        F.count(F.lit(1)).cast("int").alias("n_forecasts"),
        F.avg(F.abs(F.col("line") - F.col("avg_value"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("naive") - F.col("avg_value"))).alias("naive_abs_error"))


def indicator_pair_correlation(spark: SparkSession, data_dir: str,
                               a: str = DEFAULT_INDICATOR,
                               b: str = DEFAULT_PAIR_INDICATOR) -> DataFrame:
    """Pearson correlation of two indicators' (place, year) means where both exist."""
    def means(code: str, name: str) -> DataFrame:
        return (panel(spark, data_dir, code).where(F.col("country_code").isNotNull())
                .groupBy("country_code", "year").agg(F.avg(V).alias(name)))

    pairs = means(a, "va").join(means(b, "vb"), ["country_code", "year"])
    stats = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.corr("va", "vb").alias("_r"),
                      F.var_pop("va").alias("_xa"), F.var_pop("vb").alias("_xb"))
    return stats.select(
        F.lit(a).alias("a"), F.lit(b).alias("b"), "n_pairs",
        F.when((F.col("n_pairs") >= 2) & (F.col("_xa") > 0) & (F.col("_xb") > 0),
               F.col("_r")).alias("pearson"))


def entity_clusters(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                    k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster places by their yearly rate profiles (k-means on log rates).

    Each place's profile holds its mean rate per year of the panel's span on
    a log scale; a year the place did not report takes the place's own mean,
    so gaps do not pull it toward zero. Spark ML's distributed k-means does
    the fitting; the list of years (one small distinct query) fixes the
    profile's width.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    means = _yearly_means(panel(spark, data_dir, indicator), "country_code")
    years = sorted(r[0] for r in means.select("year").distinct().collect())
    if not years:
        return spark.createDataFrame([], "country_code string, cluster int, n_years int, "
                                         "avg_value double")
    wide = means.groupBy("country_code").pivot("year", years).agg(
        F.first(F.log1p(F.greatest(F.col("avg_value"), F.lit(0.0)))))
    level = means.groupBy("country_code").agg(
        F.avg(F.log1p(F.greatest(F.col("avg_value"), F.lit(0.0)))).alias("_level"),
        F.avg("avg_value").alias("avg_value"), F.count(F.lit(1)).cast("int").alias("n_years"))
    profile = null_safe_join(wide, level, ["country_code"])
    cols = [str(y) for y in years]
    filled = profile.select("country_code", "avg_value", "n_years",
                            *[F.coalesce(F.col(f"`{c}`"), F.col("_level")).alias(f"y{c}")
                              for c in cols])
    features = VectorAssembler(inputCols=[f"y{c}" for c in cols], outputCol="features") \
        .transform(filled)
    n_entities = features.count()
    model = KMeans(k=max(1, min(k, n_entities)), seed=seed, maxIter=max_iter,
                   featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select(
        "country_code", F.col("cluster").cast("int").alias("cluster"), "n_years", "avg_value")


# ---------------------------------------------------------------- result statements in DuckDB SQL

_P = panel_cte()

GROUP_YEAR_OVER_YEAR_SQL = _P + """
, m AS (SELECT continent, year, avg(tb_incidence) AS avg_value FROM panel GROUP BY ALL)
SELECT m.continent, m.year, m.avg_value, p.avg_value AS prev_avg, m.avg_value - p.avg_value AS delta
FROM m LEFT JOIN m p ON p.continent = m.continent AND p.year = m.year - 1"""

ENTITY_YEAR_OVER_YEAR_SQL = _P + """
, m AS (SELECT country_code, year, avg(tb_incidence) AS avg_value FROM panel GROUP BY ALL)
SELECT m.country_code, m.year, m.avg_value, p.avg_value AS prev_avg,
       m.avg_value - p.avg_value AS delta,
       CASE WHEN p.avg_value <> 0 THEN (m.avg_value - p.avg_value) / p.avg_value END AS pct_change
FROM m LEFT JOIN m p ON p.country_code IS NOT DISTINCT FROM m.country_code
                    AND p.year = m.year - 1"""

ENTITY_LATEST_VALUE_SQL = _P + """
, l AS (SELECT country_code, max(year) AS latest_year FROM panel GROUP BY ALL)
SELECT l.country_code, l.latest_year, avg(p.tb_incidence) AS avg_value, count(*) AS n_rows,
       min(p.Country) AS Country
FROM l JOIN panel p ON p.country_code IS NOT DISTINCT FROM l.country_code
                   AND p.year = l.latest_year
GROUP BY l.country_code, l.latest_year"""

ENTITY_YEAR_GAPS_SQL = _P + """
, s AS (SELECT country_code, min(year) AS lo, max(year) AS hi FROM panel GROUP BY ALL)
, g AS (SELECT country_code, unnest(range(lo + 1, hi)) AS missing_year FROM s)
SELECT country_code, missing_year::INTEGER AS missing_year FROM g
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.country_code IS NOT DISTINCT FROM g.country_code
                  AND p.year = g.missing_year)"""

ENTITY_RANK_HISTORY_SQL = _P + """
, m AS (SELECT year, continent, Country, avg(tb_incidence) AS avg_value FROM panel
        WHERE Country IS NOT NULL GROUP BY ALL)
SELECT year, continent, Country, avg_value,
       rank() OVER (PARTITION BY year, continent ORDER BY avg_value DESC)::INTEGER AS rank,
       count(*) OVER (PARTITION BY year, continent) AS n_ranked
FROM m"""

ENTITY_TREND_PROJECTION_SQL = _P + """
, m AS (SELECT country_code, year, avg(tb_incidence) AS y FROM panel GROUP BY ALL)
, f AS (SELECT country_code, count(*)::INTEGER AS n_years, max(year) AS last_year,
               regr_slope(y, year) AS slope, regr_intercept(y, year) AS intercept,
               regr_r2(y, year) AS r2, var_pop(y) AS vy
        FROM m GROUP BY ALL)
SELECT country_code, n_years, last_year, slope, intercept,
       intercept + slope * (last_year + 1) AS projected, CASE WHEN vy > 0 THEN r2 END AS r2
FROM f WHERE n_years >= 3"""

INDICATOR_PAIR_CORRELATION_SQL = (
    panel_cte(DEFAULT_INDICATOR) + panel_cte(DEFAULT_PAIR_INDICATOR, "_b", first=False) + f"""
, a AS (SELECT country_code, year, avg(tb_incidence) AS va FROM panel
        WHERE country_code IS NOT NULL GROUP BY ALL)
, b AS (SELECT country_code, year, avg(tb_incidence) AS vb FROM panel_b
        WHERE country_code IS NOT NULL GROUP BY ALL)
, s AS (SELECT count(*) AS n, corr(va, vb) AS r, var_pop(va) AS xa, var_pop(vb) AS xb
        FROM a JOIN b USING (country_code, year))
SELECT '{DEFAULT_INDICATOR}' AS a, '{DEFAULT_PAIR_INDICATOR}' AS b, n AS n_pairs,
       CASE WHEN n >= 2 AND xa > 0 AND xb > 0 THEN r END AS pearson
FROM s""")


TREND_BACKTEST_SQL = panel_cte() + """
, p AS (SELECT country_code, year, avg(tb_incidence) AS y FROM panel GROUP BY ALL),
  f AS (SELECT a.country_code, a.year, a.y, max_by(b.y, b.year) AS naive,
               regr_intercept(b.y, b.year) + regr_slope(b.y, b.year) * a.year AS line
        FROM p a JOIN p b ON b.country_code IS NOT DISTINCT FROM a.country_code AND b.year < a.year
        GROUP BY a.country_code, a.year, a.y HAVING count(*) >= 3)
SELECT country_code, count(*)::INTEGER AS n_forecasts, avg(abs(line - y)) AS mean_abs_error, avg(abs(naive - y)) AS naive_abs_error
FROM f GROUP BY country_code"""
