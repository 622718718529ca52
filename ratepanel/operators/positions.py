"""Row numbers within groups under a total order, without a one-task window.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside a single
task. Here the rows are range-partitioned by (group, order) -- Spark samples
the keys, so a large group spreads over many tasks -- and sorted within each
partition. Each row's place inside its partition, plus the number of rows of
its group in earlier partitions (a table of at most partitions + groups
rows), gives its position. The ranged rows are written once so partition ids
and row numbers stay fixed for both uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepanel.operators.keys import null_safe_join
from ratepanel.operators.order_stats import materialize


def ordered_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` plus a 1-based INT ``name``: the row's place in its group, ascending."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = materialize(
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()))
    local = ranged.withColumn(
        "_local", F.col("_row") - F.shiftleft(F.col("_pid").cast("long"), 33))
    firsts = local.groupBy("_pid", *group_cols).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = null_safe_join(local, offsets, ["_pid", *group_cols])
    position = F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1)
    return out.withColumn(name, position.cast("int")).drop(
        "_pid", "_row", "_local", "_first", "_n", "_offset")
