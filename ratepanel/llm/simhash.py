"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Each bit is the majority vote of that bit in the
hashes of the document's word shingles, so texts that share most shingles get
fingerprints that differ in few bits. To find all fingerprints within ``d`` bits
of each other without comparing every pair, the 64 bits are split into more
than ``d`` blocks: ``d`` differing bits touch at most ``d`` blocks, so a close
pair agrees on the rest. Fingerprints are joined on every choice of agreeing
blocks, and each pair that meets is verified by its Hamming distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratepanel.llm.components import connected_components
from ratepanel.llm.rows import only, staged
from ratepanel.operators.order_stats import materialize
from ratepanel.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Blocks beyond the maximum distance. Two agreeing blocks of four make 32-bit join keys.
SPARE_BLOCKS = 2

# Join keys that more fingerprints than this share are split by finer blocks.
CROWDED_KEY = 1_000
FINE_BLOCKS = 16

# Shingle hashes voted on at a time, which bounds the memory for very long texts.
VOTE_BATCH = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 if it has no word.

    Words are what blanks, tabs and line breaks separate, with A-Z in lower
    case. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles), "<u8", n)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, VOTE_BATCH):
        batch = hashes[start:start + VOTE_BATCH]
        votes += np.unpackbits(batch.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column; null texts count as empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")
    return of(F.coalesce(text, F.lit("")).cast("binary"))


def _on_blocks(prints: DataFrame, blocks: int, max_distance: int) -> DataFrame:
    """A row for each ``fingerprint`` and each choice of blocks that a close one may agree on."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(blocks), blocks - max_distance)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    return prints.select("fingerprint", F.inline(F.array(*keys)))


def _verified(keyed: DataFrame, max_distance: int) -> DataFrame:
    """Pairs under one key that differ in at most ``max_distance`` bits."""
    left = keyed.select("choice", "bits", F.col("fingerprint").alias("a"))
    right = keyed.select("choice", "bits", F.col("fingerprint").alias("b"))
    return (left.join(right, ["choice", "bits"])
            .where((F.col("a") < F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).select("a", "b"))


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a < b`` of the distinct ``fingerprint`` column within ``max_distance`` bits.

    Keys that very many fingerprints share, as large families of near copies
    make them, are not compared pair by pair: their fingerprints are split
    again into more and narrower blocks, which leaves at most a few hundred
    possible fingerprints under one key. No pair is lost either way.
    """
    keyed = materialize(_on_blocks(prints, max_distance + SPARE_BLOCKS, max_distance))
    sizes = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(keyed.join(sizes, ["choice", "bits"]))
    crowded = shared.where(F.col("n") > CROWDED_KEY).select("fingerprint").distinct()
    fine = _on_blocks(crowded, FINE_BLOCKS, max_distance)
    return (_verified(shared.where(F.col("n") <= CROWDED_KEY), max_distance)
            .union(_verified(fine, max_distance)).distinct())


def near_duplicate_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint, root, component_id`` for each distinct fingerprint of ``prints`` (``doc_id, fingerprint``).

    ``root`` is the smallest fingerprint of the group and tells groups apart.
    ``component_id`` is the smallest ``doc_id`` reachable over close
    fingerprints; null only where every reachable ``doc_id`` is null.
    """
    members = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("member")))
    found = connected_components(close_pairs(members.select("fingerprint"), max_distance))
    rooted = (members.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("component", "fingerprint")))
    lowest = rooted.groupBy("root").agg(F.min("member").alias("component_id"))
    return materialize(rooted.join(lowest, "root").select("fingerprint", "root", "component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of every group of near duplicates, all columns kept.

    The row with the smallest ``doc_id`` stays (null last; of repeated rows any
    one). Texts without a word have one fingerprint and so form a group.
    """
    rows = staged(docs, fingerprint=fingerprints(F.col("text"), shingle_words))
    prints = rows.select("row", "fingerprint", F.col("doc.doc_id").alias("doc_id"))
    groups = near_duplicate_groups(prints, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    # The first of each fingerprint, then of each group: copies collapse before they move.
    by_print = materialize(prints.groupBy("fingerprint").agg(first))
    grouped = by_print.join(groups, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    return only(rows, grouped.select("first.row"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``."""
    docs = read_table(spark, data_dir, "documents")
    prints = materialize(docs.select("doc_id", fingerprints(F.col("text")).alias("fingerprint")))
    return (prints.join(near_duplicate_groups(prints), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
