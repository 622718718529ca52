"""Passages of test items in training documents, found by suffix arrays.

A model that has read its test questions scores too well. Each task sorts the suffixes
of the words it holds (a shard of the training documents) into a suffix array and looks
up every suffix of every test item by binary search. All places that share at least
``MATCH_WORDS`` words with a suffix lie next to each other there. Places that follow each
other in document and item join into the longest verbatim matches.

Test items are sent to the tasks in blocks of bounded size, and every block is searched
against all documents. Words are runs of ASCII letters, digits and non-ASCII characters;
A to Z count as a to z. A shorter item must occur as a whole; one without words never does.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ratepanel.sources.tables import read_table

# Shared words from which a passage counts as copied.
MATCH_WORDS = 10

# Text of test items that is sent to the tasks at a time.
BLOCK_BYTES = 32 << 20

# Words in a task's suffix array (a longer document has one of its own), and matches gathered at a time.
SHARD_WORDS = 1 << 20
GATHERED = 1 << 22

MATCH = StructType([StructField("item_id", StringType()), StructField("item_start", LongType()),
                    StructField("start", LongType()), StructField("length", LongType())])
FOUND = StructType([StructField("n_words", IntegerType()), StructField("matches", ArrayType(MATCH))])

# Each byte as the search reads it: a letter of a word, or a blank.
LETTERS = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i], ..., starts[i] + lengths[i] - 1`` of all ``i``, one after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Items:
    """Test items as numbered words, with the suffixes to look for."""

    def __init__(self, ids: list[str], texts: list[bytes], match_words: int = MATCH_WORDS):
        split = [split_words(text) for text in texts]
        self.ids = ids
        self.numbers: dict[bytes, int] = {}
        flat = [self.numbers.setdefault(word, len(self.numbers) + 1) if word else 0 for words in split for word in (*words, b"")]
        self.words = np.array(flat + [0], np.int64)
        counts = np.array([len(words) for words in split], np.int64)
        begins = np.cumsum(counts + 1) - counts - 1
        searched = np.where(counts > 0, np.maximum(counts - match_words + 1, 1), 0)
        self.at = _spans(begins, searched)
        self.item = np.repeat(np.arange(len(ids)), searched)
        self.offset = self.at - begins[self.item]
        self.width = np.minimum(match_words, counts)[self.item]
        self.longest, self.shortest = int(counts.max(initial=0)), int(self.width.min(initial=match_words))
        self.neighbours = np.unique(self._pairs(self.words))

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        """A number for each two neighbouring words; 0 if one is not in any item."""
        return np.where((words[1:] > 0) & (words[:-1] > 0), words[:-1] * (len(self.numbers) + 1) + words[1:], 0)

    def possible(self, words: np.ndarray) -> np.ndarray:
        """Where in ``words`` a match can lie: stretches whose neighbours all stand together in some item."""
        joined = self._pairs(words)
        if not len(self.neighbours):  # no item has words
            return np.zeros(0, np.int64)
        joined = (joined > 0) & (self.neighbours[np.searchsorted(self.neighbours[:-1], joined)] == joined)
        first = np.flatnonzero((words > 0) & ~np.concatenate([[False], joined]))
        last = np.flatnonzero((words > 0) & ~np.concatenate([joined, [False]]))
        enough = last - first + 1 >= self.shortest
        return _spans(first[enough], (last - first + 1)[enough])


class SuffixArray:
    """The places of ``words`` in the order of the text that follows, as far as ``depth`` words."""

    def __init__(self, words: np.ndarray, depth: int):
        self.words = np.concatenate([words, np.full(depth + 1, -1)])
        rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
        known = 1
        while known < depth and len(rank) and rank.max() < len(rank):
            after = np.zeros_like(rank)
            after[:-known] = rank[known:]
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1] + 1
            known *= 2
        self.places = np.argsort(rank, kind="stable")

    def search(self, items: Items, after: bool) -> np.ndarray:
        """For each suffix of the items the first place that does not sort before it, or the first that sorts after it."""
        low, high = np.zeros(len(items.at), np.int64), np.full(len(items.at), len(self.places))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            before = self._before(self.places[middle], items.at[open_], items.width[open_], items.words, after)
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        return low

    def _before(self, places: np.ndarray, at: np.ndarray, width: np.ndarray, wanted: np.ndarray, equal: bool) -> np.ndarray:
        """Whether the text at each place sorts before the wanted words; ``equal`` if all ``width`` words agree."""
        result, undecided = np.full(len(places), equal), np.arange(len(places))
        for n in range(int(width.max())):
            undecided = undecided[width[undecided] > n]
            here, there = self.words[places[undecided] + n], wanted[at[undecided] + n]
            differ = here != there
            result[undecided[differ]] = (here < there)[differ]
            undecided = undecided[~differ]
        return result


def shard_matches(texts: list[bytes], items: Items) -> tuple[list[int], list[list[dict]]]:
    """The word count and all longest matches of each text."""
    split = [split_words(text) for text in texts]
    counts = [len(words) for words in split]
    found: list[list[dict]] = [[] for _ in texts]
    ends = np.cumsum(np.array(counts, np.int64) + 1)
    numbers = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
    for words, end in zip(split, ends.tolist()):
        numbers[end - len(words) - 1:end - 1] = np.fromiter(map(items.numbers.get, words, repeat(0)), np.int64, len(words))
    origin = items.possible(numbers)
    if not len(origin) or not len(items.at):
        return counts, found
    # A zero, which no item holds, stands where words were left out.
    breaks = np.cumsum(np.diff(origin, prepend=origin[0] - 1) != 1)
    sparse = np.zeros(len(origin) + int(breaks[-1]) + 1, np.int64)
    back = np.zeros_like(sparse)
    sparse[np.arange(len(origin)) + breaks] = numbers[origin]
    back[np.arange(len(origin)) + breaks] = origin
    array = SuffixArray(sparse, items.longest)
    first, behind = array.search(items, False), array.search(items, True)
    places = behind - first
    # Whole items at a time, so that no match is cut.
    group = np.cumsum(np.bincount(items.item, places, len(items.ids))).astype(np.int64) // GATHERED
    for part in np.unique(group[items.item[places > 0]]):
        hit = np.flatnonzero((group[items.item] == part) & (places > 0))
        suffix = np.repeat(hit, places[hit])
        place = back[array.places[_spans(first[hit], places[hit])]]
        item, offset = items.item[suffix], items.offset[suffix]
        order = np.lexsort((place, place - offset, item))
        suffix, place, item, offset = suffix[order], place[order], item[order], offset[order]
        new = np.flatnonzero((np.diff(place, prepend=-9) != 1) | (np.diff(offset, prepend=-9) != 1) | (np.diff(item, prepend=-1) != 0))
        lengths = np.diff(new, append=len(place)) - 1 + items.width[suffix[new]]
        text = np.searchsorted(ends, place[new], side="right")
        begin = place[new] - ends[text] + np.array(counts)[text] + 1
        for t, i, o, s, n in zip(text.tolist(), item[new].tolist(), offset[new].tolist(), begin.tolist(), lengths.tolist()):
            found[t].append({"item_id": items.ids[i], "item_start": o, "start": s, "length": n})
    return counts, found


def _blocks(benchmark: DataFrame, match_words: int) -> list[Items]:
    """The distinct test items in blocks of about ``BLOCK_BYTES``."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()
    total = items.agg(F.sum(F.length("text") + F.length("id"))).first()[0] or 0
    parts = 1 + total // BLOCK_BYTES
    for part in range(parts):
        rows = sorted(items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect())
        yield Items([row.id for row in rows], [bytes(row.text) for row in rows], match_words)


def _search(spark: SparkSession, items: Items):
    sent = spark.sparkContext.broadcast(items)

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        counts, found, shard, size = [], [], [], 0
        for text in (*texts, None):
            if shard and (text is None or size + len(text) // 5 > SHARD_WORDS):
                part = shard_matches(shard, sent.value)
                counts += part[0]
                found += part[1]
                shard, size = [], 0
            if text is not None:
                shard.append(text)
                size += len(text) // 5
        return pd.DataFrame({"n_words": counts, "matches": found})

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, match_words: int = MATCH_WORDS) -> DataFrame:
    """``doc`` (the row of ``docs``), its ``n_words`` and all ``matches`` with items of ``benchmark``.

    A match names the item, the first word in item and document (from 0) and its length
    in words; it cannot be longer on either side. A null text has no words; an item
    without an id has the id ''. Repeated items count once, repeated documents each.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    found = [_search(docs.sparkSession, items)(text).alias(f"found{n}") for n, items in enumerate(_blocks(benchmark, match_words))]
    rows = docs.select(F.struct("*").alias("doc"), *found)
    return rows.select("doc", F.col("found0.n_words").cast("long").alias("n_words"),
                       F.concat(*[F.col(f"found{n}.matches") for n in range(len(found))]).alias("matches"))


def words_covered(matches: Column) -> Column:
    """How many words of the document lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end")),
        lambda done, span: F.struct(
            (done["total"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("total"),
            F.greatest(done["end"], span["end"]).alias("end")),
        lambda done: done["total"])


def decontaminated(docs: DataFrame, benchmark: DataFrame, match_words: int = MATCH_WORDS) -> DataFrame:
    """The rows of ``docs`` that share no passage with an item of ``benchmark``."""
    return benchmark_matches(docs, benchmark, match_words).where(F.size("matches") == 0).select("doc.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its words, those in passages of test items, and the items found.

    ``items_sha256`` is the checksum of the item ids, sorted as text and joined by commas.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc.doc_id", "n_words", words_covered(F.col("matches")).alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
