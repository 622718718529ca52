"""Stretches of a text that repeat the same words over and over.

Looping generators, broken scrapers and padded pages write one phrase many times in
a row. A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that holds at least four whole periods and cannot grow on either side.

Words become numbers, and each dyadic scale ``B`` finds the periods from ``B`` to
``2B - 1``. The text is cut into blocks of ``B`` words, and a block is compared with
every place of the window after it at once: the sums of squared differences are a
convolution, computed by an exact number-theoretic transform. A sum of zero means that
the block occurs there again, and the distance seeds an extension to both sides, word
by word, which settles the run. A run holds two neighbouring blocks of its scale, so
none is missed.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

# A run has at least this many words and this many periods.
SHORTEST_RUN = 6
PERIODS = 4

# Words that are searched at a time (a longer text is searched alone), and numbers per transform.
BATCH_WORDS = 1 << 19
TRANSFORM_NUMBERS = 1 << 19

# A prime with roots of unity of every order up to 2^30, and a generator of its units.
PRIME = np.uint64(3 * 2 ** 30 + 1)
GENERATOR = 5


@cache
def roots(size: int, inverse: bool = False) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``, or of its inverse."""
    prime = int(PRIME)
    root = pow(GENERATOR, (prime - 1) // size * (-1 if inverse else 1), prime)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), prime)) % PRIME])
    return powers


def _reduced(sums: np.ndarray) -> np.ndarray:
    return np.minimum(sums, sums - PRIME)  # below zero wraps round to a large number


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    size = half = rows.shape[1]
    while half > 1:
        half //= 2
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([_reduced(left + right), _reduced(left + PRIME - right) * roots(2 * half) % PRIME], axis=2)
    return rows.reshape(-1, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1] * roots(2 * half, True) % PRIME
        rows = np.stack([_reduced(left + right), _reduced(left + PRIME - right)], axis=2)
        half *= 2
    return rows.reshape(-1, size) * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def recurrences(words: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks occur again: positions in ``blocks`` and distances from ``size`` to ``2 * size - 1``.

    ``words`` goes on for three blocks after the last one.
    """
    found = []
    step = max(1, TRANSFORM_NUMBERS // (2 * size))
    for first in range(0, len(blocks), step):
        at = blocks[first:first + step, None] * size
        block = words[at + np.arange(size)]
        window = words[at + size + np.arange(2 * size)]
        mirrored = np.zeros_like(window)
        mirrored[:, -np.arange(size)] = block
        products = inverse_transform(transform(mirrored) * transform(window) % PRIME)[:, :size]
        squares = np.cumsum(np.pad(window * window % PRIME, ((0, 0), (1, 0))), axis=1)
        squares = squares[:, size:2 * size] - squares[:, :size] + (block * block % PRIME).sum(1, keepdims=True)
        which, offset = np.nonzero(squares % PRIME == products * np.uint64(2) % PRIME)
        found.append((which + first, offset + size))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def _equal_words(words: np.ndarray, at: int, distance: int, way: int) -> int:
    """How many words from ``at`` on (``way`` 1) or before it (-1) equal those ``distance`` further."""
    total, step = 0, 64
    while True:
        first, last = (at + total, at + total + step) if way > 0 else (max(0, at - total - step), at - total)
        here, there = words[first:last], words[first + distance:last + distance]
        differ = np.flatnonzero(here[:len(there)] != there)
        if len(differ):
            return total + (int(differ[0]) if way > 0 else len(here) - 1 - int(differ[-1]))
        total += len(there)
        if len(there) < step:
            return total
        step *= 2


def runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows ``start, length, period``, by start, then period.

    ``words`` holds numbers from 1 on; no run is longer than ``longest``.
    """
    n, words = len(words), words.astype(np.int64)
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n + 1)  # to the next place of the same word
    same = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][same]] = (order[1:] - order[:-1])[same]
    found: dict[tuple[int, int], int] = {}
    inside = np.zeros(n, np.int64)  # the end of a known run around each word
    padded = np.zeros(0, np.uint64)
    size, farthest = 1, gap
    while PERIODS * size <= longest:
        # Only a block whose words all come back soon enough, like those of a neighbour, can be part of a run.
        open_ = farthest < 2 * size
        open_[1:-1] &= open_[:-2] | open_[2:]
        blocks = np.flatnonzero(open_)
        blocks = blocks[inside[blocks * size] < (blocks + 3) * size]  # else only multiples of a known period
        if len(blocks):
            if len(padded) < n + 3 * size:
                padded = np.concatenate([words.astype(np.uint64), np.zeros(4 * size, np.uint64)])
            which, distance = recurrences(padded, blocks, size)
            _extend(words, blocks[which], distance, size, found, inside)
        even = len(farthest) // 2 * 2
        farthest = np.maximum(farthest[:even:2], farthest[1:even:2])
        size *= 2
    rows = [(start, end - start, period) for (start, end), period in found.items()]
    return np.array(sorted(rows, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _extend(words: np.ndarray, blocks: np.ndarray, distances: np.ndarray, size: int,
            found: dict[tuple[int, int], int], inside: np.ndarray) -> None:
    """Add the runs around blocks that come back at some distance to ``found`` and ``inside``."""
    order = np.lexsort((blocks, distances))
    blocks, distances = blocks[order], distances[order]
    new = np.flatnonzero(np.diff(blocks, prepend=-9) != 1)
    new = np.union1d(new, np.flatnonzero(np.diff(distances, prepend=0)))
    counts = np.diff(new, append=len(blocks))
    # Neighbouring blocks with one distance; less than a block can follow on either side.
    enough = (counts > 1) & ((counts + 2) * size > (PERIODS - 1) * distances[new])
    for first, count in zip(new[enough].tolist(), counts[enough].tolist()):
        at, period = int(blocks[first]) * size, int(distances[first])
        # Sums are taken modulo the prime, so the words themselves have the last say.
        stretch = words[at:at + count * size], words[at + period:at + period + count * size]
        breaks = np.flatnonzero(stretch[0][:len(stretch[1])] != stretch[1])
        for seed in (at, *(at + 1 + breaks).tolist()):
            start = seed - _equal_words(words, seed, period, -1)
            end = seed + _equal_words(words, seed, period, 1) + period
            if end - start >= max(SHORTEST_RUN, PERIODS * period) and (start, end) not in found:
                found[start, end] = period
                inside[start:end] = end


def _batches(counts: list[int]):
    """Ranges of neighbouring texts with about ``BATCH_WORDS`` words each."""
    first = total = 0
    for i, n in enumerate(counts):
        if total and total + n > BATCH_WORDS:
            yield range(first, i)
            first, total = i, 0
        total += n
    if first < len(counts):
        yield range(first, len(counts))


RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
RESULT = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", BinaryType())])


def _searched(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without the repeats."""
    split = [text.split() for text in texts]
    ids: dict[bytes, int] = {}
    numbers = [ids.setdefault(word, len(ids) + 1) for words in split for word in (*words, b"")]
    ends = np.cumsum([len(words) + 1 for words in split])
    words = np.array(numbers, np.int64)
    words[ends - 1] = len(ids) + 1 + np.arange(len(split))  # no run reaches from one text into the next
    rows = runs(words, max(map(len, split)))
    text_of = np.searchsorted(ends, rows[:, 0], side="right")
    found: list[list[dict]] = [[] for _ in texts]
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, rows[:, 0] + rows[:, 2], 1)
    np.add.at(dropped, rows[:, 0] + rows[:, 1], -1)
    dropped = np.cumsum(dropped) > 0
    for text, (start, length, period) in zip(text_of.tolist(), rows.tolist()):
        found[text].append({"start": start - int(ends[text]) + len(split[text]) + 1, "length": length, "period": period})
    for text in set(text_of.tolist()):
        kept = ~dropped[ends[text] - len(split[text]) - 1:ends[text] - 1]
        split[text] = [word for word, keep in zip(split[text], kept.tolist()) if keep]
    return found, [b" ".join(words) for words in split]


@F.pandas_udf(RESULT)
def _repeats(texts: pd.Series) -> pd.DataFrame:
    texts, found, collapsed = texts.tolist(), [], []
    for batch in _batches([len(text) // 5 for text in texts]):
        part = _searched([texts[i] for i in batch])
        found += part[0]
        collapsed += part[1]
    return pd.DataFrame({"runs": found, "collapsed": collapsed})


def repeats(text: Column) -> Column:
    """``runs`` (start, length and period in words, by start, then period) and ``collapsed`` of a text.

    Words are separated by ASCII white space and compared byte by byte. ``collapsed`` is
    the text in UTF-8 without the words that repeat a run's first period, joined by one
    blank. A null or empty text has no runs and collapses to an empty text.
    """
    return _repeats(F.coalesce(text, F.lit("")).cast("binary"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each run cut to its first period; texts without a run stay as they are."""
    rows = docs.select(F.struct("*").alias("doc"), repeats(F.col("text")).alias("found"))
    text = F.when(F.size("found.runs") > 0, F.col("found.collapsed").cast("string")).otherwise(F.col("doc.text"))
    return rows.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_runs``, its longest run and checksums of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one with the smaller period;
    without a run its columns are null. ``exponent_milli`` is the number of periods
    in thousandths. Every row of ``docs`` gives one row, also with a null or repeated id.
    """
    rows = docs.select("doc_id", repeats(F.col("text")).alias("found"))
    best = F.array_min(F.transform("found.runs", lambda run: F.struct(
        (-run["length"]).alias("order"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.transform("found.runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size(lines) > 0, "\n").otherwise(""))
    longest = rows.select("doc_id", "found", best.alias("best"), text.alias("listed"))
    length, period = -F.col("best.order"), F.col("best.period")
    return longest.select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
