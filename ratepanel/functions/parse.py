"""Turn feed text into typed values.

The feed delivers numbers as text: ``123.456``, ``1.2346e+02``, ``1,234.5``,
``NaN``, ``Infinity``, ``n/a``, blanks. A text counts as numeric only when it
matches :data:`ratepanel.config.NUMERIC_PATTERN`; everything else is null.
Years must be whole numbers (``2016``, `` 2016 ``, ``2016.0``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratepanel.config import MISSING_TOKENS, NUMERIC_PATTERN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (null text gives false)."""
    return F.coalesce(_col(c).rlike(NUMERIC_PATTERN), F.lit(False))


def parse_number(c: str | Column) -> Column:
    """The decimal value of numeric text as DOUBLE, else null (one regex pass)."""
    core = F.regexp_extract(_col(c), NUMERIC_PATTERN, 1)
    value = F.when(core != F.lit(""), core.try_cast("double"))
    # A huge exponent such as 1e999 overflows to infinity: not a usable number.
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_whole_year(c: str | Column) -> Column:
    """The value of numeric text as INT when it is a whole number, else null."""
    value = parse_number(c)
    return F.when(value % 1 == 0, value.try_cast("int"))


def is_whole_number_text(c: str | Column) -> Column:
    return F.coalesce(parse_whole_year(c).isNotNull(), F.lit(False))


def null_if_missing_token(c: str | Column) -> Column:
    """Null when the whole field is one of the CSV missing-value tokens."""
    col = _col(c)
    return F.when(~col.isin(*MISSING_TOKENS), col)
