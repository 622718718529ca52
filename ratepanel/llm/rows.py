"""Rows written once with a stable number, so that decisions made on narrow
columns can be applied to the whole rows later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratepanel.operators.order_stats import materialize


def staged(docs: DataFrame, carried: tuple[str, ...] = ("*",), **features: Column) -> DataFrame:
    """``row`` (unique number), ``doc`` (the ``carried`` input columns as a struct) and ``features``.

    The struct keeps the input's columns apart from the feature columns, so
    equal names never clash; Parquet still reads only the fields that are used.
    """
    return materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*carried).alias("doc"),
        *[column.alias(name) for name, column in features.items()]))


def only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The input rows of :func:`staged` ``rows`` whose number is in ``chosen``."""
    return rows.join(chosen.select("row"), "row", "left_semi").select("doc.*")
