"""Save and load the clean table as CSV without losing text.

Writing doubles embedded quotes, keeps leading and trailing spaces, writes a
null as an empty field and an empty string as ``""``. Reading takes fields by
header name and keeps every field as text; typing happens afterwards in one
place (:func:`ratepanel.operators.panel.panel_from_saved_text`). Output is a
folder of part files, so reading it back is parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# A quoted empty field ("") reads as this marker and is turned back into an
# empty string, so empty strings and nulls (unquoted empty fields) stay apart.
_EMPTY_MARK = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing whatever is at ``path``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Read a CSV folder by header names; every field stays text.

    Columns may appear in any order in the file; a column the file lacks
    reads as null.
    """
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    present = set(raw.columns)

    def field(c: str):
        if c not in present:
            return F.lit(None).cast("string").alias(c)
        col = F.col(f"`{c}`")
        return F.when(col == F.lit(_EMPTY_MARK), F.lit("")).otherwise(col).alias(c)

    return raw.select(*[field(c) for c in columns])
