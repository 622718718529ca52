"""Join feed records to the place dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepanel.config import BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count.

    The count of a Parquet dimension comes from file footers and is cheap.
    Beyond ``max_rows`` the frame is returned unmarked, so the join shuffles
    both sides and adaptive execution splits skewed keys.
    """
    if max_rows > 0 and df.count() <= max_rows:
        return F.broadcast(df)
    return df


def left_join_dimension(fact: DataFrame, dimension: DataFrame, fact_key: str,
                        dim_key: str, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join every dimension row whose key equals the fact's key.

    A null fact key matches a null dimension key. A fact row with k matching
    dimension rows yields k rows; with none, one row with null dimension
    columns. The dimension is neither deduplicated nor trimmed.
    """
    dim = broadcast_if_small(dimension, max_broadcast_rows)
    joined = fact.join(dim, fact[fact_key].eqNullSafe(dim[dim_key]), "left")
    return joined
