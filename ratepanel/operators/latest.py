"""Latest version of each feed record by natural key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratepanel.config import NATURAL_KEY


def version_order() -> Column:
    """Later ``Date`` wins, then later ``ingested_at``, then greater ``Id``."""
    return F.struct("Date", "ingested_at", "Id")


def latest_per_key(records: DataFrame, key: tuple[str, ...] = NATURAL_KEY) -> DataFrame:
    """One row per natural key (nulls equal): the record with the greatest version order.

    Exact repeats collapse; the result does not depend on how the input was
    split into deliveries, so merging ``current + delivery`` is idempotent.
    """
    order = ("Date", "ingested_at", "Id")
    # One struct holds the order and the other columns, so that no column is shuffled twice.
    others = [c for c in records.columns if c not in key and c not in order]
    best = records.groupBy(*key).agg(F.max(F.struct(*order, *others)).alias("_r"))
    return best.select(*[c if c in key else F.col(f"_r.{c}").alias(c) for c in records.columns])
