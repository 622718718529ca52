"""Pack documents into training sequences of fixed length by best fit.

Every document goes to the fullest open sequence that has room for it and no
conflict with it. The pieces of one source may fill at most half of a sequence
together; only a single piece may be longer than that. A sequence holds at most
one member of each cluster of duplicates, so it never repeats a text. Open
sequences are kept in order of their room and carry the sources and clusters
closed to them as bitmaps; the search starts at the tightest fit and moves to the
next roomier sequence until one is compatible.

Groups of a few thousand documents are packed independently of each other, each
in one task; a group leaves at most a few sequences part-filled.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.llm.exact_dedup import without_blanks
from ratepanel.llm.mixing import word_count
from ratepanel.llm.rows import staged
from ratepanel.sources.tables import read_table

# Words in one training sequence.
SEQUENCE_WORDS = 2_048

# Pieces of documents that one group packs.
GROUP_PIECES = 4_096


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[tuple[int, int]]:
    """``(sequence, offset)`` for each ``(size, source, cluster)``, largest pieces first.

    ``source`` and ``cluster`` are small numbers: positions in the bitmaps.
    """
    room = []  # (free words, sequence), in order

    def conflict(sequence: int) -> int:
        closed = (sources[sequence] >> source | clusters[sequence] >> cluster) & 1
        before = filled[sequence].get(source, 0)
        return closed or before and 2 * (before + size) > capacity

    sources, clusters, filled = [], [], []
    placed = []
    for size, source, cluster in pieces:
        at = bisect_left(room, (size, 0))
        while at < len(room) and conflict(room[at][1]):
            at += 1
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            free, sequence = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
            filled.append({})
        placed.append((sequence, capacity - free))
        clusters[sequence] |= 1 << cluster
        filled[sequence][source] = filled[sequence].get(source, 0) + size
        if 2 * filled[sequence][source] >= capacity:
            sources[sequence] |= 1 << source
        if free > size:
            insort(room, (free - size, sequence))
    return placed


def packed(docs: DataFrame, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Where the words of every row of ``docs`` (``doc_id``, ``text``, ``source``) go.

    One row per piece: ``doc_id``, ``piece`` (0, 1, ...), ``first_word`` in the
    document, ``words``, ``sequence_id`` and ``position`` (first word in the
    sequence). Texts longer than a sequence are cut into full pieces and a rest.
    Texts that are equal but for blanks are one duplicate cluster; so are
    repeated rows. A text without a word has one piece of 0 words and no
    sequence. Null sources count as one source.
    """
    rows = staged(docs, ("doc_id",), source=F.col("source"), cluster=F.xxhash64(without_blanks(F.col("text"))),
                  size=word_count(F.col("text")))
    last = F.greatest(F.ceil(F.col("size") / capacity), F.lit(1)) - 1
    pieces = (rows.select("row", "doc.doc_id", "source", "cluster", "size",
                          F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
              .withColumn("first_word", F.col("piece") * capacity)
              .withColumn("words", F.least(F.lit(capacity), F.col("size") - F.col("first_word"))).drop("size"))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["words", "row", "piece"], ascending=[False, True, True])
        sized = group[group.words > 0]
        sources, clusters = pd.factorize(sized.source, use_na_sentinel=False)[0], pd.factorize(sized.cluster)[0]
        placed = best_fit(list(zip(sized.words.tolist(), sources.tolist(), clusters.tolist())), capacity)
        first = int(group["group"].iloc[0]) * GROUP_PIECES * 4
        group = group.assign(sequence_id=pd.array([first + s for s, _ in placed] + [None] * (len(group) - len(placed)), "Int64"),
                             position=pd.array([p for _, p in placed] + [None] * (len(group) - len(placed)), "Int64"))
        return group[["doc_id", "piece", "first_word", "words", "sequence_id", "position"]]

    return (pieces.withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups))).groupBy("group")
            .applyInPandas(pack, "doc_id long, piece long, first_word long, words long, sequence_id long, position long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 words."""
    return packed(read_table(spark, data_dir, "documents"))
