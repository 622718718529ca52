"""Token counts of whole texts by a compiled byte-pair tokenizer.

A byte-level BPE vocabulary is compiled, as far as the texts need it, into a
deterministic transducer over bytes. Its state holds what the encoding so far
still allows, and each transition carries the change in the number of tokens, so
a word costs one step per byte and no merge is ever replayed.

Long texts are cut into chunks that different tasks count. No token crosses from
a visible character into white space, so what a chunk does to the count depends
on its neighbours only up to its first such place and after its last one. A chunk
is therefore summed up as (head, tokens between, tail). These summaries compose
associatively and are combined pairwise, level by level.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Characters of text that one task counts in one piece.
CHUNK_CHARS = 1 << 16

# Words and transducer states remembered by a worker before it starts afresh.
REMEMBERED_WORDS = 1 << 19
REMEMBERED_STATES = 1 << 18

# How the vocabulary's texts were split into words: contractions, letters,
# digits, other signs (each with a leading blank) and runs of white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+" \
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
SEGMENTS = r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if it prints, else one from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does, without begin or end tokens."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters = byte_letters()
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in parsed["model"]["merges"]]
        self.ranks = {tuple(bytes(letters[c] for c in part) for part in pair): n for n, pair in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.prefixes = {token[:n] for token in self.tokens for n in range(1, len(token) + 1)}
        special = [regex.escape(token["content"]) for token in parsed["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.words = regex.compile(WORDS)
        self.segments = regex.compile(SEGMENTS)
        self.halves = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self.edges: tuple[dict, dict] = {}, {}
        self.counts: dict[str, int] = {}
        self.forget_states()

    def forget_states(self) -> None:
        self.start = ((b"", None, 0),)
        self.states = {self.start: 0}
        self.histories = [self.start]
        self.transitions: dict[int, tuple[int, int]] = {}

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The pieces that stand at one end of a token while it is merged, smallest first.

        Each comes with the rank of the merge that takes it up; the whole token stays.
        """
        known = self.edges[side].get(token)
        if known is None:
            pieces, piece, rank = [], token, len(self.ranks)
            while piece:
                pieces.append((piece, rank))
                halves = self.halves.get(piece)
                piece, rank = (halves[side], self.ranks[halves]) if halves else (b"", 0)
            known = self.edges[side][token] = pieces[::-1]
        return known

    def may_follow(self, left: bytes | None, right: bytes) -> bool:
        """Whether the two tokens side by side stay apart.

        Merges happen by rank, so they stay apart unless two pieces that meet at
        the border can merge before either is taken up by its own token.
        """
        if left is None:
            return True
        before, after, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            piece, taken = before[i]
            other, other_taken = after[j]
            rank = self.ranks.get((piece, other))
            if rank is not None and rank < taken and rank <= other_taken:
                return False
            if taken <= other_taken:
                if i == len(before) - 1:
                    return True
                i += 1
            else:
                j += 1

    def compile_transition(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the tokens that this byte adds, which may be negative.

        A history lists the places from which a token may still grow: the bytes
        since then, the last token before them, and the tokens up to there
        relative to the count so far.
        """
        letter, token, added, grown = bytes([byte]), None, 0, []
        for since, last, tokens in self.histories[state]:
            since += letter
            if since in self.prefixes:
                grown.append((since, last, tokens))
                if token is None and since in self.tokens and self.may_follow(last, since):
                    token, added = since, tokens + 1
        history = (*[(since, last, tokens - added) for since, last, tokens in grown], (b"", token, 0))
        following = self.states.setdefault(history, len(self.histories))
        if following == len(self.histories):
            self.histories.append(history)
        self.transitions[state << 8 | byte] = following, added
        return following, added

    def count_word(self, word: str) -> int:
        if len(self.histories) > REMEMBERED_STATES:
            self.forget_states()
        state = total = 0
        for byte in word.encode():
            state, added = self.transitions.get(state << 8 | byte) or self.compile_transition(state, byte)
            total += added
        return total

    def count_segment(self, segment: str) -> int:
        parts = self.special.split(segment) if self.special else [segment]
        return len(parts) - 1 + sum(self.count_word(word) for part in parts for word in self.words.findall(part))

    def count(self, text: str) -> int:
        """Tokens of ``text``; segments between white space and white space recur, so they are remembered."""
        total, counts = 0, self.counts
        for segment in self.segments.findall(text):
            known = counts.get(segment)
            if known is None:
                if len(counts) > REMEMBERED_WORDS:
                    counts.clear()
                known = counts[segment] = self.count_segment(segment)
            total += known
        return total

    def summary(self, chunk: str) -> tuple[str, int | None, str]:
        """``(head, tokens, tail)`` of a chunk, or ``(chunk, None, "")`` if no token border is certain in it."""
        cuts = regex.search(r"(?<=\P{White_Space})(?=\p{White_Space})", chunk)
        if not cuts:
            return chunk, None, ""
        last = regex.search(r"(?r)(?<=\P{White_Space})(?=\p{White_Space})", chunk).start()
        return chunk[:cuts.start()], self.count(chunk[cuts.start():last]), chunk[last:]

    def composed(self, left: tuple, right: tuple) -> tuple:
        if left[1] is None:
            return left[0] + right[0], right[1], right[2]
        if right[1] is None:
            return left[0], left[1], left[2] + right[0]
        return left[0], left[1] + self.count(left[2] + right[0]) + right[1], right[2]

    def total(self, summaries: list[tuple]) -> int:
        """Tokens of the text whose chunks have these summaries, in order."""
        while len(summaries) > 1:
            pairs = [self.composed(*summaries[n:n + 2]) for n in range(0, len(summaries) - 1, 2)]
            summaries = pairs + summaries[2 * len(pairs):]
        head, tokens, tail = summaries[0]
        return self.count(head) + (tokens or 0) + self.count(tail)


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """One counter per worker process and vocabulary, so that what it compiled serves later tasks."""
    return TokenCounter(definition)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT,
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer. Strings of
    its special tokens inside a text count as that token. A null text is empty
    and has no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("head string, tokens long, tail string")
    def summed_up(chunks: pd.Series, whole: pd.Series) -> pd.DataFrame:
        own = counter(definition)
        rows = [("", own.count(chunk), "") if alone else own.summary(chunk) for chunk, alone in zip(chunks, whole)]
        return pd.DataFrame({"head": [r[0] for r in rows], "tokens": pd.array([r[1] for r in rows], "Int64"),
                             "tail": [r[2] for r in rows]})

    @F.pandas_udf("long")
    def combined(chunks: pd.Series) -> pd.Series:
        return pd.Series([counter(definition).total([(c["head"], c["tokens"], c["tail"]) for c in parts])
                          for parts in chunks], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    last = F.greatest(F.ceil(F.length(text) / chunk_chars), F.lit(1)) - 1
    chunks = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
              .select("row", "doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"),
                      (last == 0).alias("whole"), F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk"))
              .withColumn("text", F.when(F.col("whole"), F.col("text")).otherwise(
                  F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars)))))
    per_text = (chunks.select("row", "doc_id", "n_bytes", "chunk", summed_up("text", "whole").alias("summary"))
                .groupBy("row", "doc_id", "n_bytes")
                .agg(F.sort_array(F.collect_list(F.struct("chunk", "summary.*"))).alias("chunks")))
    return (per_text.select("doc_id", "n_bytes", combined("chunks").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the vocabulary folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts(read_table(spark, data_dir, "documents"), path)
