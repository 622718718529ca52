"""The tables behind the dashboard's charts, computed from a typed panel.

Every function takes the panel (``continent, country_code, year,
tb_incidence, Country``) and returns a lazy DataFrame; those that only need means
also take stored totals (``n_rows, total`` instead of the rate). A default year is the
panel's latest year, computed inside the same plan as a scalar subquery.
Means are unweighted and count repeated rows as many times as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratepanel.config import DEFAULT_CANDIDATE_LIMIT, DEFAULT_CANDIDATES
from ratepanel.functions.labels import whole_label
from ratepanel.functions.text import contains_casefolded
from ratepanel.operators.order_stats import interpolated_quantiles
from ratepanel.operators.positions import ordered_positions

V = "tb_incidence"


def year_or_latest(panel: DataFrame, year: int | None) -> Column:
    """``year`` as a literal, or the panel's latest year as a scalar subquery."""
    if year is not None:
        return F.lit(year)
    return panel.select(F.max("year")).scalar()


def year_slice(panel: DataFrame, year: int | None) -> DataFrame:
    return panel.where(F.col("year") == year_or_latest(panel, year))


def year_range(panel: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Rows with ``lo <= year <= hi``; a missing end is open (the full span)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("year") >= lo)
    if hi is not None:
        cond = cond & (F.col("year") <= hi)
    return panel.where(cond)


def mean_rate(rows: DataFrame) -> Column:
    """The mean rate of panel rows, or of stored totals of such rows."""
    return F.sum("total") / F.sum("n_rows") if "total" in rows.columns else F.avg(V)


def p95_position() -> Column:
    """Zero-based position of the 95th percentile among ``n`` sorted values."""
    return F.lit(0.95) * (F.col("n") - F.lit(1))


def map_caps(panel: DataFrame) -> DataFrame:
    """``year, n, cap``: the exact, linearly interpolated 95th percentile per year."""
    return interpolated_quantiles(panel, ["year"], V, {"cap": p95_position()}) \
        .select("year", "n", "cap")


def map_layer(panel: DataFrame, year: int | None = None, caps: DataFrame | None = None) -> DataFrame:
    """One year's rows with the colour cap and the value clamped to ``[0, cap]``.

    ``caps`` (``year, cap``) is computed from the rows if it is not known already.
    """
    rows = year_slice(panel, year)
    caps = map_caps(rows) if caps is None else caps
    joined = rows.join(caps.select("year", "cap"), "year")
    return joined.select(
        "continent", "country_code", "year", V, "Country", "cap",
        F.greatest(F.lit(0.0), F.least(F.col(V), F.col("cap"))).alias("colour_value"))


def group_averages(panel: DataFrame, year: int | None = None) -> DataFrame:
    """Mean rate per continent for one year, with its position (highest first)."""
    means = year_slice(panel, year).groupBy("continent").agg(mean_rate(panel).alias("avg_value"))
    order = Window.orderBy(F.col("avg_value").desc(), F.col("continent").asc())
    return means.select("continent", "avg_value",
                        F.row_number().over(order).alias("position"))


def group_trend(panel: DataFrame, continents: Sequence[str] | None = None) -> DataFrame:
    """Mean rate per (year, continent) for the chosen continents (default: all)."""
    rows = panel if continents is None else panel.where(F.col("continent").isin(list(continents)))
    return rows.groupBy("year", "continent").agg(mean_rate(panel).alias("avg_value"))


def group_heatmap_cells(panel: DataFrame) -> DataFrame:
    """The continent x year matrix in long form with whole-number labels."""
    cells = panel.groupBy("continent", "year").agg(mean_rate(panel).alias("avg_value"))
    return cells.withColumn("label", whole_label("avg_value"))


def group_heatmap(panel: DataFrame, labels: bool = False) -> DataFrame:
    """One row per continent, one column per year (named by the year), holes null.

    The list of years (one small distinct query) is passed to ``pivot`` so
    the pivot itself needs no discovery pass.
    """
    years = sorted(r[0] for r in panel.select("year").distinct().collect())
    cells = panel.groupBy("continent", "year").agg(mean_rate(panel).alias("avg_value"))
    value = whole_label(F.first("avg_value")) if labels else F.first("avg_value")
    return cells.groupBy("continent").pivot("year", years).agg(value)


def mean_by_entity(panel: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Mean rate, row count and year span of every named (Country, continent)."""
    rows = year_range(panel, lo, hi).where(F.col("Country").isNotNull())
    return rows.groupBy("Country", "continent").agg(
        mean_rate(panel).alias("avg_value"),
        (F.sum("n_rows") if "n_rows" in panel.columns else F.count(F.lit(1))).alias("n_rows"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def ranking_order(highest: bool) -> list[Column]:
    first = F.col("avg_value").desc() if highest else F.col("avg_value").asc()
    return [first, F.col("Country").asc(), F.col("continent").asc()]


def entity_ranking(panel: DataFrame, lo: int | None = None, hi: int | None = None,
                   n: int = 10, highest: bool = True) -> DataFrame:
    """The ``n`` named places with the highest (or lowest) mean over a year range.

    A top-k (each task keeps its own best ``n``), then rank, display order
    (highest shown ascending, lowest descending) and a whole-number label.
    """
    order = ranking_order(highest)
    top = (year_range(panel, lo, hi).where(F.col("Country").isNotNull())
           .groupBy("Country", "continent").agg(mean_rate(panel).alias("avg_value"))
           .orderBy(*order).limit(n))
    rank = F.row_number().over(Window.orderBy(*order))
    k = F.count(F.lit(1)).over(Window.partitionBy())
    return top.select(rank.alias("rank"), "Country", "continent", "avg_value", k.alias("_k")) \
        .select("rank", (F.col("_k") + 1 - F.col("rank")).cast("int").alias("display_order"),
                "Country", "continent", "avg_value", whole_label("avg_value").alias("label"))


def entity_ranking_by_group(panel: DataFrame, lo: int | None = None, hi: int | None = None,
                            n: int = 10, highest: bool = True) -> DataFrame:
    """Top ``n`` named places by mean rate within each continent."""
    means = (year_range(panel, lo, hi).where(F.col("Country").isNotNull())
             .groupBy("Country", "continent").agg(mean_rate(panel).alias("avg_value")))
    first = F.col("avg_value").desc() if highest else F.col("avg_value").asc()
    w = Window.partitionBy("continent").orderBy(first, F.col("Country").asc())
    return (means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("continent", "rank", "Country", "avg_value"))


def candidates_frame(spark: SparkSession, candidates: Sequence[str]) -> DataFrame:
    """The caller's preference list as ``(pos, Country)``; repeats keep their first place."""
    unique = list(dict.fromkeys(candidates))
    return spark.createDataFrame([(i + 1, name) for i, name in enumerate(unique)],
                                 "pos int, Country string")


def present_candidates(panel: DataFrame, candidates: Sequence[str] = DEFAULT_CANDIDATES,
                       limit: int = DEFAULT_CANDIDATE_LIMIT) -> DataFrame:
    """The first ``limit`` preferred names that occur as a Country, in preference order."""
    prefs = candidates_frame(panel.sparkSession, candidates)
    present = prefs.join(panel.select("Country"), "Country", "left_semi")
    top = present.orderBy("pos").limit(limit)
    return top.select(F.row_number().over(Window.orderBy("pos")).alias("pos"), "Country")


def entity_comparison(panel: DataFrame, countries: Sequence[str] | None = None,
                      lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Unaggregated (Country, year, rate) rows of the chosen places over a year range.

    Without a list, the default selection of :func:`present_candidates` applies.
    """
    rows = year_range(panel, lo, hi)
    if countries is None:
        chosen = present_candidates(panel).select("Country")
        rows = rows.join(chosen, "Country", "left_semi")
    else:
        rows = rows.where(F.col("Country").isin(list(countries)))
    return rows.select("Country", "year", V)


def distinct_values(panel: DataFrame) -> DataFrame:
    """Selector options: sorted distinct continents and non-null place names."""
    continents = panel.select(F.lit("continent").alias("kind"), F.col("continent").alias("value"))
    names = panel.where(F.col("Country").isNotNull()) \
        .select(F.lit("country").alias("kind"), F.col("Country").alias("value"))
    options = continents.union(names).distinct()
    return ordered_positions(options, ["kind"], ["value"]).select("kind", "value", "position")


def search_name_literal(panel: DataFrame, text: str = "") -> DataFrame:
    """Rows whose Country contains ``text`` literally under Unicode case folding.

    Empty text keeps every row (null names included). The fold runs once per
    distinct name, and matching rows are found with a semi-join.
    """
    if text == "":
        return panel
    names = panel.select("Country").where(F.col("Country").isNotNull()).distinct()
    matching = names.where(contains_casefolded("Country", text))
    return panel.join(matching, "Country", "left_semi").select(*panel.columns)


def search_name(panel: DataFrame, pattern: str = "") -> DataFrame:
    """Rows whose Country matches ``pattern`` as a case-insensitive regular expression.

    Matching folds case for all of Unicode; null names never match; an empty
    pattern keeps every row, null names included. The pattern is Java regex
    syntax, so a name with parentheses does not match itself literally (use
    :func:`search_name_literal` for that).
    """
    if pattern == "":
        return panel
    return panel.where(F.coalesce(F.col("Country").rlike("(?iu)" + pattern), F.lit(False)))


BROWSE_COLUMNS = ("Continent", "Year", "TB Incidence per 100,000", "Country")


def _browse_order() -> list[Column]:
    return [F.col("Year").desc(), F.col("TB Incidence per 100,000").desc(), F.col("Country").asc_nulls_last(), F.col("Continent").asc()]


def _browsed(panel: DataFrame, search: str, regex: bool) -> DataFrame:
    if search == "":
        rows = panel
    elif regex:
        rows = search_name(panel, search)
    else:
        rows = search_name_literal(panel, search)
    return rows.select(F.col("continent").alias("Continent"), F.col("year").alias("Year"),
                       F.col(V).alias("TB Incidence per 100,000"), "Country")


def browse_table(panel: DataFrame, search: str = "", regex: bool = False) -> DataFrame:
    """The searchable data table: display columns, sorted by year then rate, descending.

    ``regex=True`` treats ``search`` as a case-insensitive regular expression. The whole
    table is sorted; to show it page by page use :func:`browse_page`.
    """
    return _browsed(panel, search, regex).orderBy(*_browse_order())


def browse_page(panel: DataFrame, size: int, after: Sequence | None = None, seen: int = 1, search: str = "",
                regex: bool = False) -> DataFrame:
    """The next ``size`` rows of :func:`browse_table` after the row ``after`` (default: from the top).

    ``after`` is the last row shown and ``seen`` how many rows equal to it were shown, as
    repeated rows can fall on both sides of a page's end. Each task keeps its best rows
    only, so a page needs no sort of the table.
    """
    rows = _browsed(panel, search, regex)
    if after is None:
        return rows.orderBy(*_browse_order()).limit(size)
    continent, year, rate, country = after
    y, r, c = F.col("Year"), F.col("TB Incidence per 100,000"), F.col("Country")
    same_name = c.eqNullSafe(F.lit(country).cast("string"))
    later_name = F.lit(False) if country is None else c.isNull() | (c > country)
    rest = (y < year) | ((y == year) & ((r < rate) | ((r == rate) & (later_name | (same_name & (F.col("Continent") >= continent))))))
    return rows.where(rest).orderBy(*_browse_order()).limit(size + seen).offset(seen)


def extreme_rows(panel: DataFrame, year: int | None = None) -> DataFrame:
    """The whole row with the highest rate and the one with the lowest, for one year."""
    rows = year_slice(panel, year)
    cols = ["continent", "country_code", "year", V, "Country"]

    def key(rate: Column) -> Column:
        return F.struct(rate.alias("k"),
                        F.col("country_code").isNull(), F.col("country_code"),
                        F.col("Country").isNull(), F.col("Country"),
                        F.col("continent").isNull(), F.col("continent"),
                        F.struct(*cols).alias("row"))

    picked = rows.agg(F.min(key(-F.col(V))).alias("hi"), F.min(key(F.col(V))).alias("lo"))
    both = picked.select(F.explode(F.array(
        F.struct(F.lit("highest").alias("which"), F.col("hi.row").alias("row")),
        F.struct(F.lit("lowest").alias("which"), F.col("lo.row").alias("row")))).alias("e"))
    return both.where(F.col("e.row").isNotNull()).select("e.which", *[f"e.row.{c}" for c in cols])


def coverage_by_group_year(panel: DataFrame) -> DataFrame:
    """Rows, distinct named places, distinct codes and unnamed rows per continent-year."""
    return panel.groupBy("continent", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("Country").alias("n_countries"),
        F.count_distinct("country_code").alias("n_codes"),
        F.count(F.when(F.col("Country").isNull(), 1)).alias("n_unnamed"))


def duplicate_keys(panel: DataFrame) -> DataFrame:
    """(country_code, year) pairs carried by more than one panel row."""
    return (panel.groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(V).alias("n_values"),
        F.min(V).alias("min_value"), F.max(V).alias("max_value"))
        .where(F.col("n_rows") >= 2))

