"""The byte network separates made-up noise from prose, wherever in the text it stands."""

import random

import numpy as np

from ratepanel.llm import quality


def sample(rng, n):
    out = []
    for i in range(n):
        words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 400))]
        out.append(((" " if i % 2 else " ##|## ").join(words).encode(), i % 2))
    return out


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(8)
    texts, labels = zip(*sample(rng, 400))
    net = quality.train(list(texts), np.array(labels, float))
    fresh, truth = zip(*sample(rng, 200))
    assert np.mean((net.scores(list(fresh)) > 0.5) == np.array(truth)) > 0.97
    rows = [(1, None, 2.0), (2, "", None), (3, "a", 0.0), (4, "tone " * 300_000, 0.0), (None, "tone rate\x00", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    scores = [r.score for r in quality.scored(docs, net).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    assert quality.fitted(docs, labels.limit(0)) is None
    assert quality.scored(docs.limit(0), net).count() == 0
    assert {r.score for r in quality.scored(docs, None).collect()} == {0.5}


def test_chunks_overlap_and_cover_everything():
    text = bytes(range(1, 251)) * 9
    chunks, starts = quality.chunked([text, b"", b"ab"])
    assert starts.tolist() == [0, 5, 6]
    windows = {bytes(row[i:i + quality.WIDTH]) for row in chunks[:5] for i in range(quality.CHUNK_BYTES)}
    assert {text[i:i + quality.WIDTH] for i in range(len(text) - quality.WIDTH + 1)} <= windows
