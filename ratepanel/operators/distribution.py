"""Distribution statistics per group: box, whiskers, outliers, kernel density.

Quartiles sit at zero-based position ``p*n - 0.5`` clamped to ``[0, n-1]``
and interpolate linearly between neighbours (the box of a violin chart).
Whiskers reach the furthest values within 1.5 IQR of the box, never inside
it. All statistics come from :mod:`ratepanel.operators.order_stats`, so no
group is ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepanel.operators.keys import null_safe_join
from ratepanel.operators.order_stats import interpolated_quantiles, materialize, value_counts

BOX_COLUMNS = ("n", "min_value", "q1", "median", "q3", "max_value", "lower_whisker",
               "upper_whisker")

# Grid points of the density outline.
GRID_POINTS = 64


def box_position(p: float):
    """Zero-based position of a quartile among ``n`` sorted values."""
    n = F.col("n")
    return F.greatest(F.lit(0.0), F.least(F.lit(p) * n - F.lit(0.5), n - F.lit(1)))


def quartiles(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys..., n, min_value, max_value, q1, median, q3`` per group."""
    return interpolated_quantiles(
        df, keys, value,
        {"q1": box_position(0.25), "median": box_position(0.5), "q3": box_position(0.75)})


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Box statistics with whiskers, one row per group (small, materialized)."""
    q = materialize(quartiles(df, keys, value)).withColumn("_iqr", F.col("q3") - F.col("q1"))
    fences = q.select(*keys, (F.col("q1") - 1.5 * F.col("_iqr")).alias("_lo_fence"),
                      (F.col("q3") + 1.5 * F.col("_iqr")).alias("_hi_fence"))
    v = F.col(value)
    reach = null_safe_join(df.where(v.isNotNull()).select(*keys, value), fences, keys) \
        .groupBy(*keys).agg(
            F.min(F.when(v >= F.col("_lo_fence"), v)).alias("_lo_reach"),
            F.max(F.when(v <= F.col("_hi_fence"), v)).alias("_hi_reach"))
    out = null_safe_join(q, reach, keys)
    return materialize(out.select(
        *keys, "n", "min_value", "q1", "median", "q3", "max_value",
        F.least("q1", "_lo_reach").alias("lower_whisker"),
        F.greatest("q3", "_hi_reach").alias("upper_whisker")))


def with_box_stats(df: DataFrame, keys: list[str], value: str, stats: DataFrame | None = None) -> DataFrame:
    """Every row of ``df`` with its group's box statistics and an outlier flag.

    ``stats`` is the result of :func:`box_stats`, if it is known already.
    """
    stats = box_stats(df, keys, value) if stats is None else stats
    v = F.col(value)
    return null_safe_join(df.where(v.isNotNull()), stats, keys).withColumn(
        "is_outlier", (v < F.col("lower_whisker")) | (v > F.col("upper_whisker")))


def density_curves(df: DataFrame, keys: list[str], value: str,
                   points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of each group's values on a fixed grid.

    Bandwidth ``h = max(1.059 * min(sd, IQR/1.349) * n^(-1/5), (max-min)/100)``;
    grid ``x_i = (min - 2h) + i * (max - min + 4h) / (points - 1)``. Groups
    whose values are all equal give no rows. Repeats are collapsed to
    ``(value, count)`` first, so each grid point costs one term per distinct
    value; the grid expansion is aggregated inside the same task.
    """
    v = F.col(value)
    base = df.where(v.isNotNull())
    q = quartiles(base, keys, value)
    sd = base.groupBy(*keys).agg(F.stddev_samp(value).alias("_sd"))
    params = null_safe_join(q, sd, keys).where(F.col("max_value") > F.col("min_value"))
    h = F.greatest(
        F.lit(1.059) * F.least(F.col("_sd"), (F.col("q3") - F.col("q1")) / F.lit(1.349))
        * F.pow(F.col("n").cast("double"), F.lit(-0.2)),
        (F.col("max_value") - F.col("min_value")) / F.lit(100.0))
    params = params.select(*keys, "n", "min_value", "max_value", h.alias("bandwidth"))
    params = params.select(
        *keys, "n", "bandwidth",
        (F.col("min_value") - 2 * F.col("bandwidth")).alias("_x0"),
        ((F.col("max_value") - F.col("min_value") + 4 * F.col("bandwidth"))
         / F.lit(points - 1)).alias("_step"))
    counts = value_counts(base, keys, value)
    grid = null_safe_join(counts, params, keys).select(
        *keys, value, "_c", "n", "bandwidth", "_x0", "_step",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.col("_x0") + F.col("i") * F.col("_step")
    z = (x - v) / F.col("bandwidth")
    norm = F.col("n") * F.col("bandwidth") * F.lit(math.sqrt(2 * math.pi))
    return (grid.groupBy(*keys, "i").agg(
        F.first(x).alias("x"),
        F.sum(F.col("_c") * F.exp(-z * z / 2) / norm).alias("density"),
        F.first("bandwidth").alias("bandwidth")))
