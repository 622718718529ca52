"""Text quality scored from raw bytes by a small convolutional network.

Learned filters look at every window of a few bytes. The text is covered by
chunks whose windows overlap; each filter's strongest answer in a chunk is kept,
the answers are averaged over all chunks, and a logistic unit turns them into one
probability. As a filter over single bytes is a table from byte to score for each
place in its window, the network runs as table look-ups in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.llm.folds import held_out
from ratepanel.sources.tables import read_table

# Labelled documents that the network is fitted on.
TRAINING_ROWS = 2_000

FILTERS = 16
WIDTH = 4
CHUNK_BYTES = 512
EPOCHS = 12
LEARNING_RATE = 0.02

# Chunks scored at a time, which bounds the memory for very long texts.
BATCH_CHUNKS = 512

THRESHOLD = 0.3


def chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts as rows of bytes, and the first chunk of each text.

    A chunk runs a window's width less one byte into the next one. The end of a
    text is filled up with zero bytes; an empty text has one chunk.
    """
    counts = np.array([max(1, -(-len(text) // CHUNK_BYTES)) for text in texts])
    flat = np.frombuffer(b"".join(text.ljust(n * CHUNK_BYTES, b"\0") for text, n in zip(texts, counts)), np.uint8)
    rows = flat.reshape(-1, CHUNK_BYTES)
    starts = np.cumsum(counts) - counts
    overlap = np.zeros((len(rows), WIDTH - 1), np.uint8)
    overlap[:-1] = rows[1:, :WIDTH - 1]
    overlap[starts[1:] - 1] = 0
    return np.hstack([rows, overlap]), starts


@dataclass
class QualityNet:
    filters: np.ndarray  # place in the window, byte, filter
    output: np.ndarray
    bias: float

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """The answer of each filter at each window: chunk, place, filter."""
        pairs = chunks[:, :-1].astype(np.intp) << 8 | chunks[:, 1:]
        two = [(first[:, None] + second[None]).reshape(-1, FILTERS)
               for first, second in zip(self.filters[::2], self.filters[1::2])]
        total = two[0].take(pairs[:, :CHUNK_BYTES], axis=0)
        for n, table in enumerate(two[1:], 1):
            total += table.take(pairs[:, 2 * n:2 * n + CHUNK_BYTES], axis=0)
        return total

    def scores(self, texts: list[bytes]) -> np.ndarray:
        chunks, starts = chunked(texts)
        strongest = np.concatenate([self.responses(chunks[n:n + BATCH_CHUNKS]).max(1)
                                    for n in range(0, len(chunks), BATCH_CHUNKS)])
        counts = np.diff(starts, append=len(chunks))
        pooled = np.add.reduceat(np.maximum(strongest, 0), starts, axis=0) / counts[:, None]
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 3) -> QualityNet:
    """Fit the network by Adam on the logistic loss; gradients pass through the strongest windows."""
    rng = np.random.default_rng(seed)
    net = QualityNet(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
                     rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    moments, step = [(0.0, 0.0)] * 3, 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            chunks, starts = chunked([texts[i] for i in batch])
            counts = np.diff(starts, append=len(chunks))
            found = [(r.argmax(1), r.max(1)) for r in (net.responses(chunks[n:n + BATCH_CHUNKS])
                                                       for n in range(0, len(chunks), BATCH_CHUNKS))]
            where, strongest = (np.concatenate(part) for part in zip(*found))
            pooled = np.add.reduceat(np.maximum(strongest, 0), starts, axis=0) / counts[:, None]
            error = (1 / (1 + np.exp(-np.clip(pooled @ net.output + net.bias, -30, 30))) - labels[batch]) / len(batch)
            passed = np.repeat(error / counts, counts)[:, None] * net.output * (strongest > 0)
            filters = np.zeros_like(net.filters)
            for place in range(WIDTH):
                seen = np.take_along_axis(chunks, where + place, 1)
                np.add.at(filters[place], (seen, np.arange(FILTERS)), passed)
            step += 1
            changes = []
            for n, gradient in enumerate((filters, pooled.T @ error, error.sum())):
                first, second = moments[n]
                moments[n] = first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
                changes.append(LEARNING_RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8))
            net.filters -= changes[0].astype(np.float32)
            net.output -= changes[1].astype(np.float32)
            net.bias -= float(changes[2])
    return net


def fitted(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityNet | None:
    """A network that has learned ``labels`` (``doc_id``, ``quality``) from the texts of ``docs``.

    It sees at most about ``rows`` labelled documents, none of them held out; the
    choice does not depend on how the tables are split. None without labels.
    """
    known = labels.select("doc_id", "quality").where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    share = F.lit(rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share).limit(2 * rows)
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
              .join(F.broadcast(chosen), "doc_id").limit(2 * rows).toPandas())
    sample = sample.sort_values(["doc_id", "text"])
    return train([bytes(text) for text in sample.text], sample.quality.to_numpy(float)) if len(sample) else None


def scored(docs: DataFrame, net: QualityNet | None) -> DataFrame:
    """``docs`` as a struct ``doc`` with the ``score`` of each row's whole ``text``.

    Null texts count as empty. Without a network every score is 0.5.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if net is None or not len(texts):
            return pd.Series(0.5, index=texts.index)
        size = np.cumsum([len(text) for text in texts]) // (BATCH_CHUNKS * CHUNK_BYTES)
        batches = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size)) + 1)
        return pd.Series(np.concatenate([net.scores([texts.iloc[i] for i in batch]) for batch in batches]))

    return docs.select(F.struct("*").alias("doc"),
                       score(F.coalesce("text", F.lit("")).cast("binary")).cast("double").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    net = fitted(docs, read_table(spark, data_dir, "labels"))
    return scored(docs, net).select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
