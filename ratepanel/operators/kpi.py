"""Headline figures of a panel, per year, in steps that each cut the data down.

First, numbers are added up by place and year, which takes hashing only (stored totals
are there already). Then the places of a year and name are combined, and last the names
of a year. The extreme rows ride along as ``min`` of a struct whose leading fields encode
the order: greatest (or least) rate, then least ``country_code``, then least ``Country``,
nulls last. Such a ``min`` sorts its input, which by then is one row per place and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepanel.operators.keys import null_safe_join

KPI_FIELDS = ("n_countries", "avg", "avg_delta", "highest_country", "highest_value",
              "lowest_country", "lowest_value")


def place_totals(panel: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Row count, sum and extreme rates of each place and year; stored totals stay as they are."""
    if "total" in panel.columns:
        return panel
    return panel.groupBy(*keys, "year", "country_code", "Country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("tb_incidence").alias("total"),
        F.max("tb_incidence").alias("highest"), F.min("tb_incidence").alias("lowest"))


def _order_key(rate: str, sign: int) -> F.Column:
    return F.struct(
        (sign * F.col(rate)).alias("k"),
        F.col("country_code").isNull().alias("code_null"), F.col("country_code").alias("code"),
        F.col("Country").isNull().alias("name_null"), F.col("Country").alias("name"),
        F.col(rate).alias("value"))


def year_partials(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., year, Country, _n, _sum, _hi, _lo`` from place totals, or from panel rows (as in a stream)."""
    n, total, highest, lowest = ((F.sum("n_rows"), "total", "highest", "lowest") if "total" in rows.columns
                                 else (F.count(F.lit(1)), *["tb_incidence"] * 3))
    return rows.groupBy(*keys, "year", "Country").agg(
        n.alias("_n"), F.sum(total).alias("_sum"),
        F.min(_order_key(highest, -1)).alias("_hi"), F.min(_order_key(lowest, 1)).alias("_lo"))


def per_year_from_partials(partials: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., year, n_countries, n_rows, avg, _hi, _lo``."""
    return partials.groupBy(*keys, "year").agg(
        F.count("Country").alias("n_countries"),
        F.sum("_n").alias("n_rows"),
        (F.sum("_sum") / F.sum("_n")).alias("avg"),
        F.min("_hi").alias("_hi"),
        F.min("_lo").alias("_lo"))


def kpi_rows(per_year: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Each year's figures as if it were the latest, with the change on year - 1.

    The previous year's mean comes from a join on ``year - 1`` of the small
    per-year table; a missing previous year gives a change of 0.
    """
    prev = per_year.select(*keys, (F.col("year") + 1).alias("year"),
                           F.col("avg").alias("_prev_avg"))
    joined = null_safe_join(per_year, prev, list(keys) + ["year"], "left")
    return joined.select(
        *keys, "year", "n_countries", "n_rows", "avg",
        (F.col("avg") - F.coalesce(F.col("_prev_avg"), F.col("avg"))).alias("avg_delta"),
        F.col("_hi.name").alias("highest_country"), F.col("_hi.value").alias("highest_value"),
        F.col("_lo.name").alias("lowest_country"), F.col("_lo.value").alias("lowest_value"))


def kpi_by_year(panel: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return kpi_rows(per_year_from_partials(year_partials(place_totals(panel, keys), keys), keys), keys)


def latest_year_summary(by_year: DataFrame, keys: tuple[str, ...] = (),
                        with_total: bool = False) -> DataFrame:
    """Pick the latest year's figures (one row per ``keys`` group, or one row overall).

    ``with_total`` adds ``n_rows``, the row count over all years.
    """
    latest = F.max_by(F.struct(*KPI_FIELDS), F.col("year"))
    agg = [F.min("year").alias("min_year"), F.max("year").alias("max_year"),
           latest.alias("_cur"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("_total_rows")]
    grouped = by_year.groupBy(*keys).agg(*agg) if keys else by_year.agg(*agg)
    return grouped.select(
        *keys,
        F.coalesce(F.col("_cur.n_countries"), F.lit(0)).cast("bigint").alias("n_countries"),
        "min_year", "max_year",
        F.col("_cur.avg").alias("global_avg"),
        F.col("_cur.avg_delta").alias("avg_delta"),
        F.col("_cur.highest_country").alias("highest_country"),
        F.col("_cur.highest_value").alias("highest_value"),
        F.col("_cur.lowest_country").alias("lowest_country"),
        F.col("_cur.lowest_value").alias("lowest_value"),
        *([] if not with_total else [F.col("_total_rows").alias("n_rows")]))


def kpi_summary(panel: DataFrame) -> DataFrame:
    return latest_year_summary(kpi_by_year(panel))
