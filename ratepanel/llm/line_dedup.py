"""Remove boilerplate lines that spread over many sites.

How far a line spreads is the number of distinct sites it occurs on. A small
HyperLogLog sketch per line estimates that; sketches from all tasks merge in one
aggregation, so a line that fills the corpus costs no more than a rare one. Only
lines whose estimate lies near the threshold are counted exactly. Of a boilerplate
line the first occurrence stays, so its text is not lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.operators.order_stats import materialize
from ratepanel.sources.tables import read_table

# Sites from which on a line is boilerplate.
MIN_SITES = 5

# Sketch size (its base-2 logarithm) and the relative error it stays within.
SKETCH_BITS = 10
SKETCH_ERROR = 0.1

# Characters that do not count at the ends of a line, carriage returns among them.
BLANKS = " \t\x0b\x0c\r"

LINE = ["line_hash", "line_check"]


def _lines(docs: DataFrame) -> DataFrame:
    """One narrow row per line that is not blank, known by 96 bits of hashes."""
    line = F.btrim("line", F.lit(BLANKS))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("source", F.lit("\0")).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("position", "line"))
            .where(F.col("line").rlike(r"\S"))
            .select("doc_id", "text_hash", "site", "position", F.xxhash64(line).alias("line_hash"),
                    F.hash(line).alias("line_check")))


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines, by hash, that occur on at least ``min_sites`` distinct sites."""
    spread = materialize(lines.groupBy(*LINE).agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
                                                  .alias("sites")).where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR) - 1))
    near = F.col("sites") <= min_sites * (1 + SKETCH_ERROR) + 1
    counted = (lines.join(spread.where(near).select(*LINE), LINE).select(*LINE, "site").distinct()
               .groupBy(*LINE).agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(~near).select(*LINE).union(counted.select(*LINE))


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``doc, text, n_lines, n_removed`` for every row of ``docs`` (``doc_id``, ``text``, ``source`` as the site).

    ``doc`` is the input row and ``text`` its text without boilerplate lines.
    Lines are compared without blanks, tabs and carriage returns at their ends; blank lines stay. A line's first occurrence, by
    ``doc_id`` and place in the text, stays. Null sources are one site; a null text
    stays null and has no lines; rows repeated whole are treated alike.
    """
    lines = materialize(_lines(docs))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "position")).alias("first")
    spread = materialize(lines.join(boilerplate(lines, min_sites), LINE))
    firsts = materialize(spread.groupBy(*LINE).agg(first))
    repeated = spread.join(firsts, LINE).where(
        ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
          & (F.col("position") == F.col("first.position"))))
    removed = repeated.groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("removed")).select(
        F.col("doc_id").alias("removed_id"), "text_hash", "removed")

    def kept(text: Column, removed: Column) -> Column:
        # The outer lambda splits a text once; each line that stays is then picked by its place.
        def picked(lines: Column) -> Column:
            stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
            return F.array_join(F.transform(stay, lambda n: lines[n]), "\n")
        return F.transform(F.array(F.split(text, "\n")), picked)[0]

    whole = docs.select(F.struct("*").alias("doc"))
    # Only the narrow side is held in memory, so the texts need no sorting.
    joined = whole.join(removed.hint("shuffle_hash"), F.col("doc.doc_id").eqNullSafe(F.col("removed_id"))
                        & (F.xxhash64("doc.text") == F.col("text_hash")), "left")
    lines_of = F.split("doc.text", "\n")
    return joined.select(
        "doc", F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(kept(F.col("doc.text"), F.col("removed"))).alias("text"),
        F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(lines_of)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its text without cross-site boilerplate, and how many lines went."""
    cleaned = without_boilerplate(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return cleaned.select("doc.doc_id", "text", "n_lines", F.greatest("n_removed", F.lit(0)).alias("n_removed"))
