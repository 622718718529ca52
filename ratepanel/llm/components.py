"""Connected components of a link table by alternating star contractions.

Every contraction links the neighbours of a node to the smallest node among
them. Aggregations and joins do the work, so no component is ever gathered in
one task, and components of any shape end as stars around their smallest node
after a number of steps logarithmic in the number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepanel.operators.order_stats import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    around = links.select("a", "b").union(links.select("b", "a"))
    low = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return around.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (a > b throughout)."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").union(low.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (two columns of node numbers).

    ``component`` is the smallest node that links reach from ``node``, itself
    included. Null ends and links of a node to itself are ignored; repeated
    links and links in both directions do no harm. No links give no rows.
    """
    left, right = links.columns
    current = materialize(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        current = materialize(_small_star(_large_star(current).distinct()).distinct())
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b").distinct()))
