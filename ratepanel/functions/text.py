"""Literal, case-insensitive name matching."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def casefold(s: pd.Series) -> pd.Series:
    """Unicode case folding (``'Straße'`` folds to ``'strasse'``), vectorized."""
    return s.str.casefold()


def contains_casefolded(c: str | Column, text: str) -> Column:
    """True when the column contains ``text`` literally under case folding."""
    col = F.col(c) if isinstance(c, str) else c
    return casefold(col).contains(F.lit(text.casefold()))
