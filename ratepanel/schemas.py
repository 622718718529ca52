"""Explicit schemas of every input, so no job depends on schema inference."""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


OBSERVATIONS = StructType([
    StructField("Id", LongType()),
    *_strings("IndicatorCode", "SpatialDimType", "SpatialDim", "ParentLocationCode",
              "ParentLocation", "TimeDimType", "TimeDimensionValue", "Dim1Type", "Dim1",
              "Dim2Type", "Dim2", "NumericValue", "Value"),
    StructField("Low", DoubleType()),
    StructField("High", DoubleType()),
    StructField("Comments", StringType()),
    StructField("Date", TimestampType()),
    StructField("ingested_at", TimestampType()),
])

PLACES = StructType(_strings("Code", "Title", "Dimension", "ParentDimension",
                             "ParentCode", "ParentTitle"))

INDICATORS = StructType(_strings("IndicatorCode", "IndicatorName", "Language"))

AREA_GROUPS = StructType(_strings("Code", "Title", "Dimension"))

FEED_PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("content_type", StringType()),
    StructField("body", StringType()),
])

# A saved clean table read back as text, the way a CSV reader returns it.
CLEAN_TABLE_TEXT = StructType(_strings("continent", "country_code", "year",
                                       "tb_incidence", "Country"))

PANEL = StructType([
    StructField("continent", StringType()),
    StructField("country_code", StringType()),
    StructField("year", IntegerType()),
    StructField("tb_incidence", DoubleType()),
    StructField("Country", StringType()),
])

# One record inside a feed page's ``value`` array. Every member but the id
# and the change date is read as text; numbers keep their literal JSON text.
FEED_RECORD = StructType([
    StructField("Id", LongType()),
    *_strings("IndicatorCode", "SpatialDimType", "SpatialDim", "ParentLocationCode",
              "ParentLocation", "TimeDimensionValue", "Dim1", "NumericValue"),
    StructField("Date", StringType()),
])

# One place in a page of the place listing.
LISTED_PLACE = StructType(_strings("Code", "Title", "ParentTitle"))

TABLES = {
    "observations": OBSERVATIONS,
    "places": PLACES,
    "indicators": INDICATORS,
    "area_groups": AREA_GROUPS,
    "feed_pages": FEED_PAGES,
    "place_pages": FEED_PAGES,
    "panel_extract": CLEAN_TABLE_TEXT,
}
