"""Language identification that follows switches of language inside a text.

A linear-chain conditional random field labels every word. A word's evidence is
the learned weight of its prefix and suffix, of its character trigrams and of
its entry in a lexicon of frequent words; learned transitions carry evidence from
word to word. Forward-backward gives each word's language probabilities, and a
document gets the language with the largest share of its words.

Everything works on arrays over a few megabytes of text at a time, whole texts
included, so memory stays bounded whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.llm.folds import bounded_sample, held_out
from ratepanel.sources.tables import read_table

# Labelled documents per language that the model is fitted on.
TRAINING_ROWS = 400

# Words that occur this often in the training texts enter the lexicon.
LEXICON_COUNT = 5

# Training texts are cut into spans of up to this many words, and spans of all
# languages are strung together, so that the model sees switches.
SPAN_WORDS = 40
SEQUENCE_WORDS = 64

EPOCHS = 8
LEARNING_RATE = 0.3
HASH_BITS = 16

# Bytes of text labelled at a time.
BATCH_BYTES = 1 << 22

UNDETERMINED = "und"

# A-Z in lower case; other ASCII characters than letters separate words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass
class Words:
    """The words of a text buffer and the features that they show."""
    starts: np.ndarray
    lengths: np.ndarray
    trigrams: np.ndarray   # a table row for each byte of each word
    prefixes: np.ndarray   # and for each word
    suffixes: np.ndarray
    keys: np.ndarray       # the first eight bytes and the length, for the lexicon


def words_of(text: bytes) -> Words:
    """Split UTF-8 ``text`` into words; the features of a word include its borders."""
    buffer = b" " * 8 + text.translate(LETTERS) + b" " * 8
    letters = np.frombuffer(buffer, np.uint8) != 32
    edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def bucket(three_bytes: np.ndarray, table: int) -> np.ndarray:
        mixed = (three_bytes & np.uint64(0xFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int32) + (table << HASH_BITS)

    mask = np.array([(1 << 8 * n) - 1 for n in range(9)], "<u8")[np.minimum(lengths, 8)]
    keys = (eight[starts] & mask) ^ (lengths.astype("<u8") << np.uint64(56))
    return Words(starts, lengths, bucket(eight[np.flatnonzero(letters) - 1], 0),
                 bucket(eight[starts], 1), bucket(eight[starts + lengths - 3], 2), keys)


def chain(evidence: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Forward-backward over sequences of words laid end to end.

    ``evidence`` holds a row of positive scores for each word. Returns the
    label probabilities of each word and the scaled forward and backward
    scores. All sequences advance together, word by word.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # sequences longer than each step
    forward, backward = np.empty_like(evidence), np.ones_like(evidence)
    at = starts[:active[0]] if steps else starts
    if steps:
        forward[at] = evidence[at] / evidence[at].sum(1, keepdims=True)
    for step in range(1, steps):
        at = starts[:active[step]] + step
        scores = forward[at - 1] @ transitions * evidence[at]
        forward[at] = scores / scores.sum(1, keepdims=True)
    for step in range(steps - 1, 0, -1):
        at = starts[:active[step]] + step
        scores = (backward[at] * evidence[at]) @ transitions.T
        backward[at - 1] = scores / scores.sum(1, keepdims=True)
    marginals = forward * backward
    return marginals / marginals.sum(1, keepdims=True), forward, backward


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: np.ndarray      # sorted word keys
    weights: np.ndarray      # a row for each trigram, prefix, suffix and lexicon entry
    transitions: np.ndarray  # log scores from language to language

    def lexicon_rows(self, keys: np.ndarray) -> np.ndarray:
        """The weight row of each word's lexicon entry; the last row is for words outside it."""
        place = np.minimum(np.searchsorted(self.lexicon, keys), max(len(self.lexicon) - 1, 0))
        known = self.lexicon[place] == keys if len(self.lexicon) else np.zeros(len(keys), bool)
        return np.where(known, place, len(self.lexicon)).astype(np.int32) + (3 << HASH_BITS)

    def evidence(self, words: Words) -> np.ndarray:
        scores = np.add.reduceat(self.weights[words.trigrams], np.cumsum(words.lengths) - words.lengths, axis=0)
        scores += self.weights[words.prefixes] + self.weights[words.suffixes]
        scores += self.weights[self.lexicon_rows(words.keys)]
        return np.exp(scores - scores.max(1, keepdims=True)) + 1e-30

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """The share of each language in the words of each text; zeros for a text without words."""
        words = words_of(b" ".join(texts))
        out = np.zeros((len(texts), len(self.languages)))
        if not len(words.starts):
            return out
        ends = np.cumsum([len(text) + 1 for text in texts]) + 8
        last = np.searchsorted(words.starts, ends)
        counts = np.diff(last, prepend=0)
        has = counts > 0
        marginals = chain(self.evidence(words), np.exp(self.transitions), (last - counts)[has], counts[has])[0]
        out[has] = np.add.reduceat(marginals, (last - counts)[has], axis=0) / counts[has, None]
        return out


def train(texts: list[str], languages: list[str], epochs: int = EPOCHS, seed: int = 7) -> LanguageModel:
    """Fit the field by stochastic gradient ascent on the likelihood of the word labels."""
    names = sorted(set(languages))
    words = words_of("\n".join(texts).encode())
    ends = np.cumsum([len(text.encode()) + 1 for text in texts]) + 8
    document = np.searchsorted(ends, words.starts, side="right")
    labels = np.array([names.index(language) for language in languages])[document]
    keys, counts = np.unique(words.keys, return_counts=True)
    lexicon = keys[counts >= LEXICON_COUNT]
    model = LanguageModel(names, lexicon, np.zeros(((3 << HASH_BITS) + len(lexicon) + 1, len(names)), np.float32),
                          np.zeros((len(names), len(names))))

    rng = np.random.default_rng(seed)
    first_letter = np.cumsum(words.lengths) - words.lengths
    lexicon_rows = model.lexicon_rows(words.keys)
    squares, transition_squares = np.full_like(model.weights, 1e-2), np.full_like(model.transitions, 1.0)
    for _ in range(epochs):
        cuts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(document)) + 1, np.sort(rng.integers(
            0, len(labels), 2 * len(labels) // SPAN_WORDS))]))
        spans = np.split(np.arange(len(labels)), cuts[1:])
        strung = np.concatenate([spans[i] for i in rng.permutation(len(spans))])
        for batch in np.array_split(strung, max(1, len(strung) // 50_000)):
            letters = np.repeat(first_letter[batch] - np.cumsum(words.lengths[batch]) + words.lengths[batch],
                                words.lengths[batch]) + np.arange(words.lengths[batch].sum())
            own = Words(batch, words.lengths[batch], words.trigrams[letters], words.prefixes[batch],
                        words.suffixes[batch], words.keys[batch])
            starts = np.arange(0, len(batch), SEQUENCE_WORDS)
            evidence, transitions = model.evidence(own), np.exp(model.transitions)
            marginals, forward, backward = chain(evidence, transitions, starts, np.diff(starts, append=len(batch)))
            truth = np.eye(len(names))[labels[batch]]
            gain = (truth - marginals).astype(np.float32)

            step = np.zeros_like(model.weights)
            for column in range(len(names)):
                for rows, value in ((own.trigrams, np.repeat(gain[:, column], own.lengths)), (own.prefixes, gain[:, column]),
                                    (own.suffixes, gain[:, column]), (lexicon_rows[batch], gain[:, column])):
                    step[:, column] += np.bincount(rows, value, len(step))
            squares += step ** 2
            model.weights += LEARNING_RATE * step / np.sqrt(squares)

            inner = np.setdiff1d(np.arange(1, len(batch)), starts)
            onward = evidence[inner] * backward[inner]
            scale = ((forward[inner - 1] @ transitions) * onward).sum(1, keepdims=True)
            expected = transitions * ((forward[inner - 1] / scale).T @ onward)
            change = truth[inner - 1].T @ truth[inner] - expected
            transition_squares += change ** 2
            model.transitions += LEARNING_RATE * change / np.sqrt(transition_squares)
    return model


def fitted(docs: DataFrame, rows_per_language: int = TRAINING_ROWS) -> LanguageModel | None:
    """A model of the languages in ``docs`` (``doc_id``, ``text``, ``lang``), or None without labelled text.

    Learns from a sample of at most about ``rows_per_language`` documents of
    each language that are not held out.
    """
    labelled = docs.select("doc_id", "text", "lang").where(
        ~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = bounded_sample(labelled, "lang", rows_per_language).toPandas().sort_values("doc_id")
    return train(sample.text.tolist(), sample.lang.tolist()) if len(sample) else None


def identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` as a struct ``doc``, with ``lang_pred`` and ``score`` of each row's ``text``.

    ``score`` is the share of the words that the predicted language covers. A
    text that is null or has no letter is undetermined with score 0, and so is
    every text without a model.
    """
    letter = regex.compile(r"\p{L}")

    def predict(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in columns:
            found = [(UNDETERMINED, 0.0)] * len(texts)
            readable = [i for i, text in enumerate(texts) if model and text is not None and letter.search(text)]
            batch, size = [], 0
            for n, i in enumerate(readable):
                batch.append(i)
                size += len(texts[i])
                if size >= BATCH_BYTES or n == len(readable) - 1:
                    shares = model.shares([texts[j].encode() for j in batch])
                    for j, share in zip(batch, shares):
                        best = int(share.argmax())
                        found[j] = (model.languages[best], min(float(share[best]), 1.0))
                    batch, size = [], 0
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.select(F.struct("*").alias("doc"), guess("text").alias("guess")).select("doc", "guess.*")


def keep_identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose language is determined, texts that switch between several languages included."""
    return identified(docs, model).where(F.col("lang_pred") != UNDETERMINED).select("doc.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``."""
    docs = read_table(spark, data_dir, "documents")
    return (identified(docs.select("doc_id", "text"), fitted(docs))
            .select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score"))
