"""Exact order statistics per group without sending a group to one task.

Spark's exact ``percentile`` aggregate and a window partitioned by the group
both hold a whole group in a single task; when one place or year carries a
large share of the rows that task becomes the job. Here the work is spread:

1. repeats collapse to ``(group, value, count)`` rows, hash-partitioned by
   group *and* value, so a hot group spreads over many tasks;
2. approximate quantiles of each group's distinct values cut it into value
   buckets of similar size (used only for load balancing -- results stay exact);
3. per-bucket counts give each bucket's first rank (a small table);
4. only the buckets holding a requested rank are scanned, each by its own
   window task, to find the value at that rank.

The collapsed counts and the small per-group results are written to the
shared checkpoint folder: later steps read them instead of re-deriving the
input, and a lost executor does not send the job back to the source tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratepanel.operators.keys import null_safe_join
from ratepanel.session import fresh_work_path

# Buckets per group and the accuracy of the sketch that places their cuts
# (cuts only balance the work, so a coarse sketch is enough).
DEFAULT_BUCKETS = 32
SKETCH_ACCURACY = 1_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared checkpoint folder and read it back.

    One job computes and writes it; everything after reads the written files,
    so the plan (and any recovery after a lost executor) starts there.
    """
    path = fresh_work_path(df.sparkSession, "stages")
    df.write.option("compression", "zstd").parquet(path)  # a third smaller than the default for texts
    return df.sparkSession.read.parquet(path)


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys..., value, _c``: how often each non-null value occurs in its group."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))


def values_at_ranks(counts: DataFrame, keys: list[str], value: str, targets: DataFrame,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The value at each requested 0-based rank of its group's ascending order.

    ``counts`` is the output of :func:`value_counts`; ``targets`` holds
    ``keys...`` and a LONG ``rank`` (repeats count toward rank). Returns
    ``keys..., rank, value`` for ranks that exist.
    """
    keys = list(keys)
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx(value, fractions, SKETCH_ACCURACY)).alias("_cuts"))
    bucketed = null_safe_join(counts, cuts, keys).select(
        *keys, value, "_c",
        F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_b"))
    sizes = bucketed.groupBy(*keys, "_b").agg(F.sum("_c").alias("_nb"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_start", F.coalesce(F.sum("_nb").over(before), F.lit(0)))
    located = (null_safe_join(targets.select(*keys, "rank"), offsets, keys)
               .where((F.col("rank") >= F.col("_start"))
                      & (F.col("rank") < F.col("_start") + F.col("_nb")))
               .select(*keys, "rank", "_b", "_start"))
    wanted = null_safe_join(bucketed, located.select(*keys, "_b").distinct(), keys + ["_b"],
                            "left_semi")
    running = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    spans = wanted.withColumn("_hi", F.sum("_c").over(running))
    matched = null_safe_join(spans, located, keys + ["_b"]).where(
        (F.col("rank") >= F.col("_start") + F.col("_hi") - F.col("_c"))
        & (F.col("rank") < F.col("_start") + F.col("_hi")))
    return matched.select(*keys, "rank", F.col(value).alias("value"))


def interpolated_quantiles(df: DataFrame, keys: list[str], value: str,
                           positions: dict[str, Column],
                           buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linearly interpolated quantiles per group, plus ``n``, ``min_value``, ``max_value``.

    ``positions`` maps an output name to a Column expression of ``n`` (the
    group's row count) giving the zero-based fractional position in the
    ascending order; the result is ``v[floor] + (v[ceil] - v[floor]) * frac``.
    The returned table is small (one row per group); callers that read it
    several times should materialize it.
    """
    keys = list(keys)
    counts = materialize(value_counts(df, keys, value))
    stats = counts.groupBy(*keys).agg(
        F.sum("_c").alias("n"), F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    with_pos = stats.select("*", *[expr.alias(f"_pos_{name}") for name, expr in positions.items()])
    ranks = with_pos.select(*keys, F.explode(F.array_distinct(F.flatten(F.array(*[
        F.array(F.floor(F.col(f"_pos_{name}")), F.ceil(F.col(f"_pos_{name}")))
        for name in positions])))).alias("rank"))
    found = values_at_ranks(counts, keys, value, ranks, buckets)
    # At most two ranks per quantile per group: a small map joined back once.
    lookup = found.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("_at"))
    out = null_safe_join(with_pos, lookup, keys, "left")
    for name in positions:
        pos = F.col(f"_pos_{name}")
        lo_v = F.element_at("_at", F.floor(pos))
        hi_v = F.element_at("_at", F.ceil(pos))
        out = out.withColumn(name, lo_v + (hi_v - lo_v) * (pos - F.floor(pos)))
    return out.drop("_at", *[f"_pos_{name}" for name in positions])
