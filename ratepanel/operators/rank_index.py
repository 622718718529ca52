"""Quantiles and box statistics looked up in an index of rates.

The index has one row per year, continent and rate with ``n_up_to`` (rows of the
continent and year up to that rate) and ``n_up_to_all`` (the same over all continents).
The value at a place in the sorted order is the least rate whose count exceeds it, so a
quantile is one aggregation over the index and nothing is ranked again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratepanel.operators.distribution import BOX_COLUMNS, box_position
from ratepanel.operators.keys import null_safe_join

RATE = "tb_incidence"


def quantiles(index: DataFrame, keys: list[str], positions: dict[str, Column], counted: str = "n_up_to") -> DataFrame:
    """``keys..., n, min_value, max_value`` and a linearly interpolated value at each zero-based position.

    ``positions`` are expressions of ``n``; ``counted`` is the running count that belongs to ``keys``.
    """
    groups = index.groupBy(*keys).agg(F.max(counted).alias("n"), F.min(RATE).alias("min_value"), F.max(RATE).alias("max_value"))
    at = groups.select("*", *[place.alias(f"_{name}") for name, place in positions.items()])
    rate, extra = F.col(RATE), [c for c in at.columns if c not in keys]
    found = null_safe_join(index.select(*keys, RATE, counted), at, keys).groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in extra],
        *[F.min(F.when(F.col(counted) > side(f"_{name}"), rate)).alias(f"_{name}_{label}")
          for name in positions for label, side in (("low", F.floor), ("high", F.ceil))])
    low, high = (lambda name, label=label: F.col(f"_{name}_{label}") for label in ("low", "high"))
    return found.select(*keys, "n", "min_value", "max_value", *[
        (low(name) + (high(name) - low(name)) * (F.col(f"_{name}") - F.floor(f"_{name}"))).alias(name) for name in positions])


def box_stats(index: DataFrame, keys: list[str]) -> DataFrame:
    """Quartiles and whiskers of each group of ``keys``, which include the continent."""
    box = quantiles(index, keys, {"q1": box_position(0.25), "median": box_position(0.5), "q3": box_position(0.75)})
    reach, rate = 1.5 * (F.col("q3") - F.col("q1")), F.col(RATE)
    stats = [c for c in box.columns if c not in keys]
    return null_safe_join(index.select(*keys, RATE), box, keys).groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in stats],
        F.min(F.when(rate >= F.col("q1") - reach, rate)).alias("_low"),
        F.max(F.when(rate <= F.col("q3") + reach, rate)).alias("_high")).select(
        *keys, *BOX_COLUMNS[:6], F.least("q1", "_low").alias("lower_whisker"), F.greatest("q3", "_high").alias("upper_whisker"))
