"""Mix sources to target weights by repeating or leaving out whole documents.

A source's target over its size is the expected number of copies of each of its
documents. The whole part is taken outright; the fraction is settled by pivotal
dependent rounding: two documents with fractional probabilities meet and trade
expected words, in a random direction with fair odds, until one of them is
certainly in or certainly out. The other carries the remainder on. Expected
words are kept at every step, so a source ends within one document of its target.

The trades run as a reduction tree: groups of bounded size settle their documents
in parallel and pass one remainder each to the next level, until every source has
one left.
"""

from __future__ import annotations

import random
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratepanel.llm.rows import staged
from ratepanel.operators.keys import null_safe_join
from ratepanel.operators.order_stats import materialize
from ratepanel.sources.tables import read_table

# Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)

# A source gives at most this many times its own words.
MAX_COPIES = 3

# Documents (or remainders) that one group settles.
GROUP_ROWS = 4_096

SEED = 42

# Fractions closer than this to a whole number are rounding noise.
TINY = 1e-9


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line breaks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target``: the words that the mix wants of each source.

    Sources share all words by weight. A source whose share exceeds
    ``max_copies`` times its size stops there, and the excess is shared anew by
    weight among the others until none is above. A source without words gets 0.

    Ordered by size over weight, the sources that stop come first. Each stops
    exactly if the words that the ones before it leave, shared by weight, still
    exceed its limit; the first that does not stop sets the rate for the rest.
    The windows run over one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "n")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("n") % len(weights) + 1)
    shared = (sizes.withColumn("n", F.row_number().over(in_order) - 1)
              .withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * float(max_copies))
              .withColumn("left", F.sum("source_size").over(Window.partitionBy())
                          - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("rate", F.col("left") / F.sum("weight").over(onwards))
              .withColumn("stops", F.col("rate") * F.col("weight") >= F.col("limit"))
              .withColumn("rate", F.max(F.when(~F.col("stops"), F.col("rate"))).over(Window.partitionBy())))
    return shared.select("source", "source_size", F.when(F.col("stops"), F.col("limit"))
                         .otherwise(F.col("rate") * F.col("weight")).alias("target"))


def settle(documents: list[tuple[int, int, float]], rng: random.Random) -> list[tuple[int, int, float]]:
    """Trade expected words among ``(row, size, fraction)`` until at most one fraction is not 0 or 1."""
    out, held = [], None
    for row, size, fraction in documents:
        if size == 0 or fraction < TINY or fraction > 1 - TINY:
            out.append((row, size, float(round(fraction))))
            continue
        if held is None:
            held = (row, size, fraction)
            continue
        other, other_size, other_fraction = held
        # Words that can move to this document from the held one, and back.
        gain = min((1 - fraction) * size, other_fraction * other_size)
        loss = min(fraction * size, (1 - other_fraction) * other_size)
        moved = gain if rng.random() * (gain + loss) < loss else -loss
        pair = [(row, size, fraction + moved / size), (other, other_size, other_fraction - moved / other_size)]
        held = None
        for document in pair:
            if held is None and TINY < document[2] < 1 - TINY:
                held = document
            else:
                out.append((*document[:2], float(round(document[2]))))
    return out + ([held] if held else [])


def _settled_groups(undecided: DataFrame, level: int, last: bool, seed: int) -> DataFrame:
    """One level of the reduction tree: each ``(source, branch)`` keeps at most one fraction."""
    def settled(group: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that the remainder ends with a small one.
        group = group.sort_values(["size", "lot", "row"], ascending=[False, True, True])
        rng = random.Random(f"{seed} {level} {group.source.iloc[0]} {group.branch.iloc[0]}")
        done = settle(list(zip(group.row, group["size"], group.fraction)), rng)
        lots = dict(zip(group.row, group.lot))
        return pd.DataFrame([(row, lots[row], group.source.iloc[0], size, float(round(fraction)) if last else fraction)
                             for row, size, fraction in done], columns=["row", "lot", "source", "size", "fraction"])

    return undecided.groupBy("source", "branch").applyInPandas(
        settled, "row long, lot long, source string, size long, fraction double")


def mixed(docs: DataFrame, carried: tuple[str, ...] = ("*",), weights: tuple[int, ...] = WEIGHTS,
          max_copies: int = MAX_COPIES, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``, any others).

    Returns the numbered rows with their ``carried`` columns (see
    :func:`~ratepanel.llm.rows.staged`) and, by ``row``: ``doc_id``, ``size`` in
    words, ``source_size``, ``target`` (of the row's source) and ``copies``, at
    most ``max_copies``. Null sources form a source of their own. Texts without
    a word add nothing and are not taken. The same rows give the same mix.
    """
    # The lot decides where a row trades. It takes in the text, so that rows without an id spread too.
    rows = staged(docs, carried, doc_id=F.col("doc_id").cast("long"), source=F.col("source"),
                  size=word_count(F.col("text")), lot=F.xxhash64(F.col("doc_id").cast("long"), "text"))
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    wanted = materialize(null_safe_join(targets(per_source.drop("documents"), weights, max_copies), per_source
                                        .select("source", "documents"), ["source"]))
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = materialize(null_safe_join(rows.drop("doc"), wanted, ["source"])
                        .withColumn("whole", F.floor(expected + TINY))
                        .withColumn("fraction", F.greatest(expected - F.col("whole"), F.lit(0.0))))

    undecided = drawn.where(F.col("fraction") > TINY)
    largest = wanted.agg(F.max("documents")).first()[0] or 0
    branches = F.ceil(F.col("documents") / GROUP_ROWS)
    undecided = undecided.withColumn("branch", F.pmod("lot", branches))
    decided, level = [], 0
    while True:
        last = largest <= GROUP_ROWS ** (level + 1)
        settled = materialize(_settled_groups(undecided, level, last, seed))
        decided.append(settled.where("fraction in (0, 1)").select("row", "fraction"))
        if last:
            break
        level += 1
        # Remainders of one level meet by the thousands in the next.
        left = settled.where("fraction not in (0, 1)")
        branches = F.ceil(F.lit(largest) / GROUP_ROWS ** (level + 1))
        undecided = left.withColumn("branch", F.pmod("lot", branches))
    extra = reduce(DataFrame.union, decided).withColumnRenamed("fraction", "extra")
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0.0))).cast("long").alias("copies")
    return rows, drawn.join(extra, "row", "left").select("row", "doc_id", "size", "source_size", "target", copies)


def repeat_to_weights(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, all columns kept."""
    rows, taken = mixed(docs, weights=weights, max_copies=max_copies)
    return (rows.select("row", "doc").join(taken.where("copies > 0").select("row", "copies"), "row")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words that the mix takes of it."""
    _, taken = mixed(read_table(spark, data_dir, "documents"), carried=("doc_id",))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
