"""Parse raw feed responses (paged JSON envelopes) into observation records.

A page is accepted when its HTTP status is 200 and its body is a JSON object
whose member ``value`` is an array (an empty array is accepted and yields no
records). Rejected pages carry the first applicable reason: ``http_error``,
``bad_json`` (not a JSON object) or ``no_records`` (``value`` missing, null or
not an array). Records are read by member name with an explicit schema;
unknown members are ignored and absent ones are null. ``Id`` is a BIGINT,
``Date`` an ISO-8601 timestamp with offset, every other field text (a JSON
number gives its text).

Each body is parsed on the executor that reads it; parallelism comes from
the number of pages.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from ratepanel.schemas import FEED_RECORD


# Levels of nesting that are read, and the tokens that open and close them (texts are passed over whole).
DEEPEST = 100
BRACKETS = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}]', re.DOTALL)


class NumberText(str):
    """A JSON number as it was written."""


RECORD_COLUMNS = ("page_id", "Id", "IndicatorCode", "SpatialDimType", "SpatialDim",
                  "ParentLocationCode", "ParentLocation", "TimeDimensionValue", "Dim1",
                  "NumericValue", "Date")


def _not_json(token: str):
    raise ValueError(f"{token} is not JSON")


def _shallow(body: str) -> str:
    """``body`` with null for every value nested deeper than ``DEEPEST``, whose brackets must match."""
    parts, open_, start = [], [], 0
    for found in BRACKETS.finditer(body):
        sign = found[0]
        if sign in "[{":
            open_.append(sign)
            if len(open_) == DEEPEST + 1:
                parts.append(body[start:found.start()])
        elif sign in "]}":
            if not open_ or open_.pop() + sign not in ("[]", "{}"):
                raise ValueError("brackets do not match")
            if len(open_) == DEEPEST:
                parts.append("null")
                start = found.end()
    if open_:
        raise ValueError("a bracket is not closed")
    return "".join(parts) + body[start:]


def _page(body: str | None) -> tuple[bool, list[str] | None]:
    """Whether a body is one JSON object, and the elements of its ``value`` array as JSON texts.

    Numbers in records become strings of their literal text, but for a whole
    ``Id``; a JSON reader that parses and prints them would turn 1.50 into 1.5.
    """
    def parsed(text: str):
        return json.loads(text, parse_float=NumberText, parse_int=NumberText, parse_constant=_not_json)

    try:
        try:
            page = parsed(body or "")
        except RecursionError:
            page = parsed(_shallow(body))
    except ValueError:
        return False, None
    if not isinstance(page, dict):
        return False, None
    records = page.get("value")
    if not isinstance(records, list):
        return True, None
    return True, [_text({k: int(v) if k == "Id" and isinstance(v, NumberText) and v.lstrip("-").isdigit() else v
                         for k, v in record.items()} if isinstance(record, dict) else None) for record in records]


def _text(record: dict | None) -> str:
    """A record as JSON; ASCII escapes carry every character on, also half of an emoji's pair."""
    text = json.dumps(record)
    return text if text.count("[") + text.count("{") <= DEEPEST else _shallow(text)


# Without Arrow, rows go to Python a hundred at a time instead of ten thousand: pages are
# large, and a worker's memory must not grow with their number.
parsed_pages = F.udf(_page, StructType([StructField("is_object", BooleanType()), StructField("records", ArrayType(StringType()))]),
                     useArrow=False)


def classify(pages: DataFrame) -> DataFrame:
    """Pages with ``accepted``, ``reason`` and the raw record texts ``_records``."""
    records = F.col("_page.records")
    accepted = (F.col("http_status") == 200) & records.isNotNull()
    reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(~F.col("_page.is_object"), F.lit("bad_json"))
              .otherwise(F.lit("no_records")))
    return (pages.withColumn("_page", parsed_pages("body"))
            .withColumn("_records", records)
            .withColumn("accepted", F.coalesce(accepted, F.lit(False)))
            .withColumn("reason", F.when(~F.col("accepted"), reason)).drop("_page"))


def record_struct(raw: Column) -> Column:
    return F.from_json(raw, FEED_RECORD)


def typed_record_columns(rec: str = "_rec") -> list[Column]:
    """Record fields in output order, ``Date`` parsed to a timestamp."""
    cols = []
    for name in RECORD_COLUMNS[1:]:
        c = F.col(f"{rec}.{name}")
        cols.append((c.try_cast("timestamp") if name == "Date" else c).alias(name))
    return cols


def explode_records(classified: DataFrame) -> DataFrame:
    """One row per record of every accepted page, with its ``page_id``."""
    rows = classified.where("accepted").select(
        "page_id", F.explode("_records").alias("_raw"))
    return rows.select("page_id", record_struct(F.col("_raw")).alias("_rec")) \
        .select("page_id", *typed_record_columns())
