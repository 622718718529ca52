"""Which tokens of one tokenizer stand where tokens of another do.

To move embeddings or scores from a byte-level tokenizer (A) to a piece tokenizer (B),
one needs to know which of their tokens cover the same text. Both tokenizers encode
every document. Where a token of A and one of B end at the same byte, the two are
linked; these places also cut the document into groups of tokens that cover the same text.

Two tokens can only be linked if one's bytes end with the other's, so the pairs that can
occur follow from the two vocabularies and are few. A minimal perfect hash numbers them
without gaps, each task counts its links in one dense vector, and the vectors are added
up in a tree. A second pass aligns the documents again and looks the counts up.

No token of either tokenizer reaches from a visible character over a following blank.
Texts are therefore cut there, and each distinct segment is encoded once by a task.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratepanel.llm.token_counts import byte_letters
from ratepanel.operators.order_stats import materialize
from ratepanel.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Vectors that one task adds up.
FAN_IN = 16

# Characters of text aligned at a time, and of segments remembered before a task starts afresh.
BATCH_CHARS = 4 << 20
REMEMBERED_CHARS = 16 << 20

SEGMENT_ENDS = re.compile(r"(?<=\S) ")
BLANK = "▁"  # stands for a blank in pieces


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit numbers, different ones at each level."""
    keys = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


class PerfectHash:
    """Gives n distinct keys the numbers 0 to n - 1; other keys get -1.

    On each level the keys that share their place with no other are settled; the
    rest go on to the next, smaller level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        settled = [np.empty(0, np.uint64)]
        done = 0
        while len(keys):
            places = _mixed(keys, len(self.levels)) % np.uint64(2 * len(keys))
            alone = np.bincount(places.astype(np.int64), minlength=2 * len(keys))[places] == 1
            numbers = np.full(2 * len(keys), -1, np.int32)
            numbers[places[alone]] = done + np.arange(alone.sum())
            self.levels.append(numbers)
            settled.append(keys[alone])
            done += int(alone.sum())
            keys = keys[~alone]
        self.keys = np.concatenate(settled)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1, np.int64)
        for level, table in enumerate(self.levels):
            open_ = np.flatnonzero(numbers < 0)
            numbers[open_] = table[_mixed(keys[open_], level) % np.uint64(len(table))]
        known = numbers >= 0
        known[known] = self.keys[numbers[known]] == keys[known]
        return np.where(known, numbers, -1)


class Vocabularies:
    """Both tokenizers with the bytes of their tokens, and the number of every pair that can be linked."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.byte_definition, self.piece_model = byte_definition, piece_model
        self.open()
        letters = byte_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            known = all(c in letters for c in token)
            self.bytes_a[number] = bytes(letters[c] for c in token) if known else token.encode()
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace(BLANK, " ").encode()
                        for number, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.pairs = PerfectHash(np.array(sorted(self._possible_pairs()), np.uint64))

    def open(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
        self.a = Tokenizer.from_str(self.byte_definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    def __getstate__(self):
        return {name: value for name, value in self.__dict__.items() if name not in "ab"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.open()

    def _possible_pairs(self) -> set[int]:
        by_bytes = defaultdict(list)
        for number, token in enumerate(self.bytes_b):
            by_bytes[token].append(number)
        whole = defaultdict(list)
        for number, token in enumerate(self.bytes_a):
            whole[token].append(number)
        pairs = {a << 32 | b for a, token in enumerate(self.bytes_a) for i in range(len(token)) for b in by_bytes.get(token[i:], ())}
        return pairs | {a << 32 | b for b, token in enumerate(self.bytes_b) for i in range(len(token)) for a in whole.get(token[i:], ())}

    def encoded(self, segments: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The tokens of each segment and the blank before it."""
        blank = self.b.piece_to_id(BLANK)
        return ([e.ids for e in self.a.encode_batch_fast([" " + s for s in segments], add_special_tokens=False)],
                [ids or [blank] for ids in self.b.encode(segments, num_threads=1)])


class Segments(dict):
    """Numbers of segments; those not yet aligned are listed in ``new``."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, segment: str) -> int:
        self.new.append(segment)
        self[segment] = number = len(self)
        return number


class Aligner:
    """Aligns texts segment by segment; ``pair_counts`` may hold how often each pair is linked."""

    def __init__(self, vocabularies: Vocabularies, pair_counts: np.ndarray | None = None):
        self.vocabularies = vocabularies
        self.length_a, self.length_b = (np.array(list(map(len, tokens))) for tokens in (vocabularies.bytes_a, vocabularies.bytes_b))
        self.counts = np.zeros(len(vocabularies.pairs.keys), np.int64) if pair_counts is None else pair_counts
        b = (vocabularies.pairs.keys & np.uint64(2 ** 32 - 1)).astype(np.int64)
        most = np.zeros(len(vocabularies.bytes_b), np.int64)
        np.maximum.at(most, b, self.counts)
        self.is_best = self.counts == most[b]
        # Numbers of tokens as they are written inside a group, at the end of its A part, and at its end.
        self.written = np.array([[f"{n}{sign}" for n in range(max(len(self.length_a), len(self.length_b)))] for sign in ",|;"], object)
        self.forget()

    def forget(self) -> None:
        self.segments, self.chars = Segments(), 0
        self.groups: list[str] = []
        # Of each segment: whether its bytes survive both tokenizers, tokens of A and B, links, best links, sum of counts.
        self.figures = np.empty((0, 6), np.int64)
        self.links = np.empty((2, 0), np.int64)  # number of the pair, number of the segment

    def batches(self, texts: list[str | None]) -> Iterator[tuple[range, list[np.ndarray]]]:
        """Neighbouring texts with the numbers of their segments; the numbers hold until the next batch."""
        first, size = 0, 0
        for i in range(len(texts) + 1):
            if i == len(texts) or (size and size + len(texts[i] or "") > BATCH_CHARS):
                if self.chars > REMEMBERED_CHARS:
                    self.forget()
                yield range(first, i), self._numbered(texts[first:i])
                first, size = i, 0
            if i < len(texts):
                size += len(texts[i] or "")

    def _numbered(self, texts: list[str | None]) -> list[np.ndarray]:
        number = self.segments.__getitem__
        rows = [np.array(list(map(number, SEGMENT_ENDS.split(text))) if text else [], np.int64) for text in texts]
        new, self.segments.new = self.segments.new, []
        if new:
            self.chars += sum(map(len, new)) + 20 * len(new)
            self._align(new)
        return [row if self.figures[row, 0].all() else row[:0] for row in rows]

    def _align(self, segments: list[str]) -> None:
        bytes_a, bytes_b = self.vocabularies.bytes_a, self.vocabularies.bytes_b
        first, texts = len(self.groups), [(" " + segment).encode() for segment in segments]
        tokens = list(zip(*self.vocabularies.encoded(segments)))
        intact = [b"".join(map(bytes_a.__getitem__, a)) == text == b"".join(map(bytes_b.__getitem__, b))
                  for text, (a, b) in zip(texts, tokens)]
        tokens = [both if kept else ((), ()) for both, kept in zip(tokens, intact)]
        # All segments in a row; each ends with a token of A and one of B, so links never cross from one into the next.
        (a, of_a), (b, of_b) = map(self._flat, zip(*tokens))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ended = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
        ended[0, ends_a], ended[1, ends_b] = True, True
        last_a, last_b = ended[1, ends_a], ended[0, ends_b]
        links = self.vocabularies.pairs[a[last_a].astype(np.uint64) << np.uint64(32) | b[last_b].astype(np.uint64)]
        of_link = of_a[last_a]

        def total(of: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
            sums = np.zeros(len(segments), np.int64)
            np.add.at(sums, of, 1 if values is None else values)
            return sums

        self.figures = np.concatenate([self.figures, np.stack([
            np.array(intact, np.int64), total(of_a), total(of_b), total(of_link), total(of_link, self.is_best[links]),
            total(of_link, self.counts[links])], axis=1)])
        self.links = np.concatenate([self.links, np.stack([links, of_link + first])], axis=1)
        self.groups += self._written(a, b, last_a, last_b, total(of_a) + total(of_b))

    @staticmethod
    def _flat(rows: tuple) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all rows one after another, and the row of each."""
        counts = np.array(list(map(len, rows)), np.int64)
        return np.fromiter(chain.from_iterable(rows), np.int64, int(counts.sum())), np.repeat(np.arange(len(rows)), counts)

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, counts: np.ndarray) -> list[str]:
        """The groups of each segment as ``a1,a2|b1;a3|b2,b3``; ``counts`` holds its number of tokens."""
        group = np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1])
        signs = np.concatenate([self.written[last_a.astype(int), a], self.written[2 * last_b.astype(int), b]])
        signs = signs[np.argsort(group, kind="stable")].tolist()
        ends = np.cumsum(counts).tolist()
        return ["".join(signs[start:end])[:-1] for start, end in zip([0, *ends], ends)]

    def count(self, texts: list[str | None], counts: np.ndarray) -> None:
        """Add the links of ``texts`` to ``counts``, by pair number."""
        for _, rows in self.batches(texts):
            if rows:
                times = np.bincount(np.concatenate(rows), minlength=len(self.groups))
                np.add.at(counts, self.links[0], times[self.links[1]])


def vocabularies(folder: str) -> Vocabularies:
    """The two tokenizers whose files lie in ``folder``."""
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as byte_file, \
            open(os.path.join(folder, PIECE_TOKENIZER), "rb") as piece_file:
        return Vocabularies(byte_file.read(), piece_file.read())


def pair_counts(docs: DataFrame, both: Vocabularies) -> np.ndarray:
    """How many links of all ``docs`` hold each pair, by pair number.

    The vector is as long as there are pairs that can be linked, whatever the number of documents.
    """
    sent, size = docs.sparkSession.sparkContext.broadcast(both), len(both.pairs.keys)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, counts = Aligner(sent.value), np.zeros(size, np.int64)
        for batch in batches:
            aligner.count(batch.text.tolist(), counts)
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "counts": [counts.tobytes()]})

    def added(key: tuple, vectors: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(vector, np.int64) for vector in vectors.counts)
        return pd.DataFrame({"part": [key[0]], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    vectors = materialize(docs.select("text").mapInPandas(counted, schema))
    left = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while left > 1:
        vectors = vectors.groupBy(F.floor(F.col("part") / FAN_IN).alias("part")).applyInPandas(added, schema)
        left = -(-left // FAN_IN)
    total = vectors.first()
    return np.zeros(size, np.int64) if total is None else np.frombuffer(total.counts, np.int64)


def linked_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``a_id, b_id, n_links``: every pair of tokens that is linked in ``docs``, as a table to map one vocabulary to the other."""
    both = vocabularies(tokenizer_dir)
    counts, keys = pair_counts(docs, both), both.pairs.keys
    seen = np.flatnonzero(counts)
    return docs.sparkSession.createDataFrame(pd.DataFrame({
        "a_id": (keys[seen] >> np.uint64(32)).astype(np.int64), "b_id": (keys[seen] & np.uint64(2 ** 32 - 1)).astype(np.int64),
        "n_links": counts[seen]}), "a_id long, b_id long, n_links long")


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def aligned(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per document: its token ``groups`` as ``a1,a2|b1;a3|b2,b3`` and how common its links are.

    ``count_sum`` adds up how often all documents link the pair of each link; ``n_best``
    counts the links whose pair is the most common one of its B token, ties included. A
    text that is null, empty or changed by a tokenizer has no tokens and the groups ''.
    """
    both = vocabularies(tokenizer_dir)
    sent = docs.sparkSession.sparkContext.broadcast((both, pair_counts(docs, both)))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*sent.value)
        for batch in batches:
            for part, rows in aligner.batches(batch.text.tolist()):
                sums = np.array([aligner.figures[row].sum(0) for row in rows], np.int64).reshape(-1, 6)
                group = aligner.groups.__getitem__
                yield pd.DataFrame({
                    "doc_id": batch.doc_id.iloc[part.start:part.stop].to_numpy(), "n_a": sums[:, 1], "n_b": sums[:, 2],
                    "n_groups": sums[:, 3], "n_links": sums[:, 3], "n_best": sums[:, 4], "count_sum": sums[:, 5],
                    "groups": [";".join(map(group, row.tolist())) for row in rows]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(described, ALIGNED)


def alignment_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """:func:`aligned` for the ``documents`` table, with a checksum instead of the groups ('' without tokens).

    The tokenizers' folder defaults to the environment variable ``TOKENIZER_DIR``.
    """
    rows = aligned(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rows.select(*[c for c in rows.columns if c != "groups"], digest.alias("groups_sha256"))
