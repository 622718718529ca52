"""Stored summaries of all panels, kept current as records arrive.

Means, trends and rankings need sums and counts, map caps and boxes need ranks. Both are
kept in tables that the views read instead of aggregating or ranking the panel again. A
month of deliveries rewrites only the indicators and years that it touches.

Each table remembers which months it holds, with a fingerprint of their records. New
months are added; if a month that it holds or the place dimension has changed, the table
is built anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.functions.timeparts import delivery_month
from ratepanel.operators.running import running_totals
from ratepanel.plans.etl import INDICATOR_PANELS_SQL, indicator_panels
from ratepanel.session import application_id, data_key, work_path
from ratepanel.sources import tables
from ratepanel.sources.sliced import SlicedTable

V = "tb_incidence"

TOTALS_KEY = ["IndicatorCode", "year", "continent", "country_code", "Country"]
TOTALS = ("IndicatorCode string, year int, continent string, country_code string, Country string, "
          "n_rows bigint, total double, lowest double, highest double")

RANKS_KEY = ["IndicatorCode", "year", "continent", V]
RANKS = ("IndicatorCode string, year int, continent string, tb_incidence double, n_rows bigint, "
         "n_up_to bigint, n_up_to_all bigint")


def _totals(panels: DataFrame, stored: DataFrame) -> DataFrame:
    rate = F.col(V)
    rows = panels.select("slice", *TOTALS_KEY, F.lit(1).cast("long").alias("n_rows"), rate.alias("total"),
                         rate.alias("lowest"), rate.alias("highest"))
    return rows.unionByName(stored).groupBy("slice", *TOTALS_KEY).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))


def _ranks(panels: DataFrame, stored: DataFrame) -> DataFrame:
    rows = panels.select("slice", *RANKS_KEY, F.lit(1).cast("long").alias("n_rows"))
    counts = rows.unionByName(stored.select(*rows.columns)).groupBy("slice", *RANKS_KEY).agg(F.sum("n_rows").alias("n_rows"))
    by_continent = running_totals(counts, ["IndicatorCode", "year", "continent"], V, "n_rows", "n_up_to")
    return running_totals(by_continent, ["IndicatorCode", "year"], V, "n_rows", "n_up_to_all")


def _indicator_slice(indicator: Column) -> Column:
    return F.substring(F.sha2(indicator, 256), 1, 16)


def _marks(observations: DataFrame) -> dict[str, str]:
    """A fingerprint of the records of each month of deliveries, which needs their ids and times only."""
    rows = observations.groupBy(delivery_month("ingested_at").cast("string").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("Id", "Date", "ingested_at").cast("decimal(38,0)")).alias("sum"))
    return {row.month or "none": f"{row.n} {row.sum}" for row in rows.collect()}


def update(table: SlicedTable, observations: DataFrame, places: DataFrame, dimension: str,
           combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Bring ``table`` up to date with all ``observations``; ``dimension`` names the state of ``places``."""
    marks = _marks(observations)
    while True:
        version, state = table.state()
        known = (state["note"] or {}).get("months", {})
        goes_on = state["note"] is not None and state["note"]["dimension"] == dimension and all(
            marks.get(month) == mark for month, mark in known.items())
        pending = sorted(marks.keys() - known.keys()) if goes_on else sorted(marks)
        if goes_on and not pending:
            return
        month = F.coalesce(delivery_month("ingested_at").cast("string"), F.lit("none"))
        panels = indicator_panels(observations.where(month.isin(pending)) if goes_on else observations, places)
        panels = panels.withColumn("slice", F.concat_ws("_", _indicator_slice(F.col("IndicatorCode")), "year"))
        touched = {row.slice for row in panels.select("slice").distinct().collect()}
        before = table.read(touched if goes_on else set(), state)
        gone = set() if goes_on else state["slices"].keys() - touched
        if table.replace(combine(panels, before), touched, {"months": marks, "dimension": dimension}, version, gone) is not None:
            return


# The tables in use: the source files that each was last compared with, its state, and the parts read so far.
_CURRENT: dict[tuple[str, str, str], tuple[str, SlicedTable, dict, dict]] = {}


def _current(spark: SparkSession, data_dir: str, name: str) -> tuple[SlicedTable, dict, dict]:
    """A summary table that holds all present records, with its state and the parts read so far."""
    schema, combine = {"view_totals": (TOTALS, _totals), "rate_ranks": (RANKS, _ranks)}[name]
    key, source = (application_id(spark), data_dir, name), tables.source_stamp(spark, data_dir, ("observations", "places"))
    if key not in _CURRENT or _CURRENT[key][0] != source:
        table = SlicedTable(spark, work_path(spark, name, data_key(data_dir)), schema)
        update(table, tables.observations(spark, data_dir), tables.places(spark, data_dir),
               tables.files_version(spark, data_dir, ("places",)), combine)
        _CURRENT[key] = source, table, table.state()[1], {}
    return _CURRENT[key][1:]


def _years(state: dict, indicator: str) -> dict[int, str]:
    """The slices of one indicator by year."""
    prefix = hashlib.sha256(indicator.encode()).hexdigest()[:16] + "_"
    return {int(name[len(prefix):]): name for name in state["slices"] if name.startswith(prefix)}


def _read(spark: SparkSession, data_dir: str, name: str, indicator: str | None, year: int | None = None) -> DataFrame:
    table, state, parts = _current(spark, data_dir, name)
    if (indicator, year) not in parts:  # listing the files again would take longer than most views
        wanted = None if indicator is None else {at for y, at in _years(state, indicator).items() if year in (None, y)}
        parts[indicator, year] = table.read(wanted, state).drop("slice")
    return parts[indicator, year]


def latest_year(spark: SparkSession, data_dir: str, indicator: str, name: str = "rate_ranks") -> int | None:
    """The last year of one indicator's panel, known from the state of a summary without reading it."""
    return max(_years(_current(spark, data_dir, name)[1], indicator), default=None)


def view_totals(spark: SparkSession, data_dir: str, indicator: str | None = None, year: int | None = None) -> DataFrame:
    """Row count, sum, least and greatest rate of every indicator, year, continent and place.

    With an indicator, or an indicator and a year, only their part is read.
    """
    return _read(spark, data_dir, "view_totals", indicator, year)


def rate_ranks(spark: SparkSession, data_dir: str, indicator: str | None = None, year: int | None = None) -> DataFrame:
    """Every distinct rate of an indicator, year and continent with the number of panel rows up to it."""
    return _read(spark, data_dir, "rate_ranks", indicator, year)


# ---------------------------------------------------------------- result statements in DuckDB SQL

VIEW_TOTALS_SQL = f"""
SELECT IndicatorCode, year, continent, country_code, Country, count(*) AS n_rows, sum(tb_incidence) AS total,
       min(tb_incidence) AS lowest, max(tb_incidence) AS highest
FROM ({INDICATOR_PANELS_SQL}) GROUP BY ALL"""

RATE_RANKS_SQL = f"""
WITH p AS ({INDICATOR_PANELS_SQL}),
     c AS (SELECT IndicatorCode, year, continent, tb_incidence + 0 AS tb_incidence, count(*) AS n_rows FROM p GROUP BY ALL)
SELECT *, (sum(n_rows) OVER (PARTITION BY IndicatorCode, year, continent ORDER BY tb_incidence))::BIGINT AS n_up_to,
       (sum(n_rows) OVER (PARTITION BY IndicatorCode, year ORDER BY tb_incidence))::BIGINT AS n_up_to_all
FROM c"""
