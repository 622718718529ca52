"""Text labels of the dashboard, rounded half to even on the binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratepanel.functions.timeparts import as_utc_wall_clock


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_label(c: str | Column) -> Column:
    """Rounded to a whole number, halves to even (2.5 -> 2, 80.5 -> 80), as DOUBLE."""
    return F.bround(c, 0)


def fixed(c: str | Column, decimals: int) -> Column:
    """Fixed decimals without grouping separators ('1234.5')."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", _col(c), F.lit(pattern))


def signed(c: str | Column, decimals: int) -> Column:
    """Fixed decimals with an explicit sign ('+1.5', '-92.1')."""
    body = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", _col(c), F.lit(f"+{body};-{body}"))


def thousands(c: str | Column) -> Column:
    """Whole number with comma thousands separators ('1,234')."""
    return F.format_number(c, 0)


def refresh_time(c: str | Column) -> Column:
    """'dd Mon yyyy at HH:MM:SS' in UTC with an English month abbreviation."""
    return F.date_format(as_utc_wall_clock(c), "dd MMM yyyy 'at' HH:mm:ss")
