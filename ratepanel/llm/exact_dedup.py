"""Exact deduplication with an extendible-hash index.

Texts count as equal when they are identical after deleting blanks, tabs and
line breaks. Every text gets a hash key. A directory over the leading key bits
doubles wherever a bucket holds too many keys, so that each bucket of the index
stays of bounded size however the keys fall. The tasks that own a bucket's key
range chain the texts that meet under one key and compare them byte by byte.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.llm.rows import only, staged
from ratepanel.operators.order_stats import materialize
from ratepanel.sources.tables import read_table

# Distinct keys that a bucket of the index may hold before it is split.
BUCKET_CAPACITY = 1_000_000

# The directory doubles at most this often: 4,096 entries, whatever the input.
MAX_DEPTH = 12

BLANKS = " \t\n\x0b\x0c\r"


def without_blanks(text: Column) -> Column:
    """``text`` (null counts as empty) without blanks, tabs and line breaks."""
    return reduce(lambda kept, blank: F.replace(kept, F.lit(blank), F.lit("")), BLANKS, F.coalesce(text, F.lit("")))


def directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``cell, bucket``: the bucket that each cell of the doubled directory points to.

    A cell is one value of the leading ``max_depth`` bits of the non-negative
    column ``key``. A bucket covers all cells that share its leading bits; it is
    split for as long as it holds more than ``capacity`` distinct keys. Buckets
    are numbered by their first cell, so they are ranges of keys.
    """
    cells = materialize(keys.distinct()
                        .groupBy(cell_of(F.col("key"), max_depth).alias("cell")).agg(F.count(F.lit(1)).alias("n")))
    prefix = F.expr(f"shiftleft(shiftright(cell, {max_depth} - depth), {max_depth} - depth)")
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth)))).withColumn("prefix", prefix)
    fits = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("n")).where(
        (F.col("n") <= capacity) | (F.col("depth") == max_depth))
    return (levels.join(fits.select("depth", "prefix"), ["depth", "prefix"])
            .groupBy("cell").agg(F.min_by("prefix", "depth").alias("bucket")))


def cell_of(key: Column, max_depth: int = MAX_DEPTH) -> Column:
    return F.shiftright(key, 63 - max_depth)


def hash_key(plain: Column, bits: int = 63) -> Column:
    """A hash whose ``bits`` leading bits below the sign bit vary; never negative, so they order the keys."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(plain), 64 - bits), 63 - bits)


def duplicate_groups(docs: DataFrame, carried: tuple[str, ...] = ("*",), capacity: int = BUCKET_CAPACITY,
                     key_bits: int = 63) -> tuple[DataFrame, DataFrame]:
    """The group of equal texts of every row of ``docs`` (``doc_id``, ``text``, any others).

    Returns the numbered rows with their ``carried`` columns (see
    :func:`~ratepanel.llm.rows.staged`) and, by ``row``: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without blanks). In each group one row stays: the longest original text in
    code points, then the smallest ``doc_id`` (null last); of rows repeated
    whole, any one. Null texts are empty texts, and all empty texts form one
    group. An empty table gives no groups. ``key_bits`` shortens the hash keys,
    which makes more texts meet under one key and changes nothing else.
    """
    plain = without_blanks(F.col("text"))
    rows = staged(docs, carried, id=F.col("doc_id"), key=hash_key(plain, key_bits),
                  text_sha256=F.sha2(plain.cast("binary"), 256),
                  code_points=F.length(F.coalesce(F.col("text"), F.lit(""))))
    buckets = directory(rows.select("key"), capacity)  # at most 2 ** MAX_DEPTH rows

    # Copies of a text collapse before they move. Each owner of a key then holds a
    # chain with one entry for every different text; comparing their bytes is what
    # tells the entries apart.
    chains = (docs.select(plain.alias("plain")).withColumn("key", hash_key(F.col("plain"), key_bits))
              .groupBy("key", "plain").agg(F.count(F.lit(1)).alias("group_size"))
              .withColumn("cell", cell_of(F.col("key"))).join(F.broadcast(buckets), "cell")
              .select("bucket", "key", F.sha2(F.col("plain").cast("binary"), 256).alias("text_sha256"), "group_size"))
    order = F.struct("code_points", F.col("id").isNotNull(), F.bitwise_not("id").alias("low_id"), "row")
    best = rows.groupBy("key", "text_sha256").agg(F.max(order).alias("best"))
    index = materialize(
        chains.join(best, ["key", "text_sha256"])
        .select("bucket", "key", "text_sha256", "group_size", F.bitwise_not("best.low_id").alias("keep_id"),
                F.col("best.row").alias("keep_row"))
        .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"))
    found = rows.select("row", "id", "key", "text_sha256").join(index.drop("bucket"), ["key", "text_sha256"])
    return rows, found.select("row", F.col("id").alias("doc_id"), "keep_id", "group_size",
                              (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept."""
    rows, groups = duplicate_groups(docs)
    return only(rows, groups.where("kept"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: ``doc_id``, the document that stays for it, and its group's size."""
    _, groups = duplicate_groups(read_table(spark, data_dir, "documents"), carried=("doc_id",))
    return groups.drop("row")
