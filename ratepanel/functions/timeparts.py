"""Time-zone-independent timestamp helpers (all feed times are UTC)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_literal(t: datetime) -> Column:
    """A timestamp literal for ``t``; a naive ``t`` is taken as UTC.

    Spark would otherwise read a naive Python datetime in the local zone of
    the Python process.
    """
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return F.lit(t.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")) \
        .cast("timestamp")


def as_utc_wall_clock(c: str | Column) -> Column:
    """The timestamp shifted so that formatting it shows its UTC wall-clock time."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_utc_timestamp(col, F.current_timezone())


def delivery_month(c: str | Column) -> Column:
    """The first day of the timestamp's calendar month in UTC."""
    return F.trunc(as_utc_wall_clock(c), "month")
