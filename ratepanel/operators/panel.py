"""From feed records to the clean table and the typed panel.

The clean table keeps the feed's text untouched and only renames columns; the
typed panel parses year and rate and drops incomplete rows. Every analytic
view reads the typed panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepanel.config import BROADCAST_MAX_ROWS
from ratepanel.functions.parse import (
    is_whole_number_text, null_if_missing_token, parse_number,
    parse_whole_year,
)
from ratepanel.operators.enrich import left_join_dimension

FEED_FIELDS = ("SpatialDim", "ParentLocation", "TimeDimensionValue", "NumericValue")


def indicator_feed(observations: DataFrame, indicator: str) -> DataFrame:
    """The four feed fields the panel uses, for one indicator (pushed into the scan)."""
    return (observations
            .where(F.col("IndicatorCode") == F.lit(indicator))
            .select(*FEED_FIELDS))


def join_place_titles(feed: DataFrame, places: DataFrame,
                      max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add the place title of every dimension row whose code equals the record's place.

    Null codes match each other; a duplicated code multiplies the record; a
    miss leaves ``Title`` null.
    """
    dim = places.select("Code", "Title")
    joined = left_join_dimension(feed, dim, "SpatialDim", "Code", max_broadcast_rows)
    return joined.drop("Code")


def clean_columns(joined: DataFrame) -> DataFrame:
    """Rename joined feed fields to the clean-table columns, in saved order."""
    return joined.select(
        F.col("ParentLocation").alias("continent"),
        F.col("SpatialDim").alias("country_code"),
        F.col("TimeDimensionValue").alias("year"),
        F.col("NumericValue").alias("tb_incidence"),
        F.col("Title").alias("Country"),
    )


def clean_table(joined: DataFrame) -> DataFrame:
    """The clean table: joined records that have a continent, values as text."""
    return clean_columns(joined.where(F.col("ParentLocation").isNotNull()))


def unfiltered_table(joined: DataFrame) -> DataFrame:
    """The variant that keeps rows without continent and uses other names and order."""
    return joined.select(
        F.col("SpatialDim").alias("country_code"),
        F.col("ParentLocation").alias("continent"),
        F.col("TimeDimensionValue").alias("year"),
        F.col("NumericValue").alias("TB_incidence"),
        F.col("Title").alias("country"),
    )


def type_panel(clean_text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse whole years and numeric rates; drop rows missing either or the continent.

    ``keep`` names extra columns carried in front of the panel columns. The
    parsed values come out of a one-element ``inline`` so that the null
    filters on them stay above it: pushed below, the optimizer would repeat
    the text parsing inside every filter and join condition.
    """
    parsed = F.inline(F.array(F.struct(
        parse_whole_year("year").alias("year"),
        parse_number("tb_incidence").alias("tb_incidence"))))
    typed = (clean_text.where(F.col("continent").isNotNull())
             .select(*keep, "continent", "country_code", parsed, "Country"))
    return typed.where(F.col("year").isNotNull() & F.col("tb_incidence").isNotNull())


def panel_from_saved_text(text: DataFrame) -> DataFrame:
    """Type a saved clean table read back as text (a CSV extract).

    Fields that are exactly a missing-value token become null first, so a
    continent of ``NA`` drops the row and a name of ``NA`` reads as null.
    Fields are taken by name.
    """
    nulled = text.select(*[null_if_missing_token(c).alias(c)
                           for c in ("continent", "country_code", "year", "tb_incidence",
                                     "Country")])
    return type_panel(nulled)


def rejection_reason(continent: str = "continent", year: str = "year",
                     rate: str = "tb_incidence"):
    """First reason the panel rejects a clean-table row, or null when it keeps it."""
    return (F.when(F.col(continent).isNull(), F.lit("no_continent"))
            .when(~is_whole_number_text(year), F.lit("bad_year"))
            .when(parse_number(rate).isNull(), F.lit("bad_value")))

