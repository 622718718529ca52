"""Running totals within groups, without sending a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepanel.operators.keys import null_safe_join
from ratepanel.operators.order_stats import materialize


def running_totals(df: DataFrame, keys: list[str], order: str, amount: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the sum of ``amount`` over the group's rows up to this ``order``, ties included.

    Rows are cut into ranges of group and order, so a large group spreads over many
    tasks; each range adds up its own rows and starts from the sum of those before it.
    The ranges are written once, so that both steps see the same ones.
    """
    ranged = materialize(df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()))
    sums = ranged.groupBy(*keys, "_range").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_range").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(amount).over(within))
    return null_safe_join(local, starts, [*keys, "_range"]).withColumn(name, F.col("_start") + F.col("_local")).drop(
        "_range", "_start", "_local")
