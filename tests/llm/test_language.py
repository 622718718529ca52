"""The word field learns from made-up languages and follows switches inside a text."""

import random

import numpy as np

from ratepanel.llm import language

SYLLABLES = {"aa": ["ka", "mo", "ti", "ra"], "bb": ["sch", "ung", "ver", "ö"], "cc": ["eau", "oi", "ç", "que"]}


def text(name, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 4))) for _ in range(words))


def labelled(rng, n=60):
    return [(text(name, rng.randint(1, 80), rng), name) for name in SYLLABLES for _ in range(n)]


def test_held_out_accuracy_and_switches():
    rng = random.Random(2)
    model = language.train(*map(list, zip(*labelled(rng))))
    fresh = labelled(rng, 100)
    shares = model.shares([t.encode() for t, _ in fresh])
    right = [model.languages[int(s.argmax())] == name for s, (_, name) in zip(shares, fresh)]
    assert np.mean(right) > 0.97
    mixed = model.shares([(text("aa", 60, rng) + " " + text("cc", 40, rng)).encode()])[0]
    assert abs(mixed[0] - 0.6) < 0.06 and abs(mixed[2] - 0.4) < 0.06


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    evidence, transitions = rng.random((9, 3)) + 0.1, rng.random((3, 3)) + 0.1
    starts, lengths = np.array([0, 4, 5]), np.array([4, 1, 4])
    got = language.chain(evidence, transitions, starts, lengths)[0]
    for start, length in zip(starts, lengths):
        want = np.zeros((length, 3))
        for path in np.ndindex(*[3] * length):
            weight = np.prod([evidence[start + t, k] for t, k in enumerate(path)])
            weight *= np.prod([transitions[a, b] for a, b in zip(path, path[1:])])
            want[range(length), path] += weight
        assert np.allclose(got[start:start + length], want / want.sum(1, keepdims=True))


def test_odd_texts_and_rejection(spark):
    rng = random.Random(3)
    model = language.train(*map(list, zip(*labelled(rng))))
    rows = [(1, text("aa", 30, rng), "bb", 0.5), (2, None, "aa", None), (3, "12 + 3 \U0001f600", None, 1.0), (4, "", "x", 1.0),
            (5, text("bb", 200_000, rng), None, 1.0), (5, "ka mo", None, 1.0), (None, "çeau oi", "cc", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = language.identified(docs, model).collect()
    assert [r.lang_pred for r in got] == ["aa", "und", "und", "und", "bb", "aa", "cc"]
    assert all(0 <= r.score <= 1 for r in got)
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == 4
    switching = spark.createDataFrame([(1, " ".join(text(name, 200, rng) for name in SYLLABLES))], "doc_id long, text string")
    assert language.identified(switching, model).first().score < 0.35
    assert language.keep_identified(switching, model).count() == 1
    assert language.fitted(docs.limit(0)) is None
    assert language.identified(docs, None).where("lang_pred = 'und'").count() == len(rows)
