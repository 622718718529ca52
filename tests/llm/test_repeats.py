"""Runs equal those of a brute-force search over all periods, and the collapsed text follows from them."""

import hashlib
import random

import numpy as np

from ratepanel.llm import repeats


def brute_force(words):
    """Every maximal stretch with some period, kept under its smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q), q)
            start = max(end, start) + 1
    return sorted([(s, e - s, q) for (s, e), q in found.items()], key=lambda r: (r[0], r[2]))


def sample(rng):
    """Made-up words: repeated phrases of all sizes, nested and side by side, between random words."""
    words = []
    for _ in range(rng.randint(1, 5)):
        phrase = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.4:
            phrase = phrase * rng.randint(2, 6) + [rng.choice("abx")]
        words += phrase * rng.randint(1, 7)
        words += rng.choices("abcdefgh", k=rng.randint(0, 4))
        if rng.random() < 0.5 and words:
            words[rng.randrange(len(words))] = "y"
    return words


def collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_against_brute_force():
    rng = random.Random(4)
    texts = [sample(rng) for _ in range(1_500)] + [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 7, list("abababab")]
    found, short = repeats._searched([" ".join(words).encode() for words in texts])
    assert sum(map(len, found)) > 1_500
    for words, got, text in zip(texts, found, short):
        want = brute_force(words)
        assert [(r["start"], r["length"], r["period"]) for r in got] == want, words
        assert text.decode() == collapsed(words, want)


def test_transform_counts_exact_sums():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, int(repeats.PRIME), (3, 64)).astype(np.uint64)
    assert (repeats.inverse_transform(repeats.transform(rows)) == rows).all()
    words = np.array([1, 2, 1, 2, 3, 1, 2, 9] + [0] * 12, np.uint64)
    which, distance = repeats.recurrences(words, np.array([0, 1]), 2)
    assert list(zip(which.tolist(), distance.tolist())) == [(0, 2), (1, 3)]


def test_long_periods():
    rng = random.Random(2)
    phrase = [str(rng.randrange(10 ** 9)) for _ in range(70_001)]
    words = ["x"] * 3 + phrase * 4 + phrase[:5] + ["end"]
    (got,), _ = repeats._searched([" ".join(words).encode()])
    assert got == [{"start": 3, "length": 4 * 70_001 + 5, "period": 70_001}]


def test_table(spark):
    texts = [None, "", " \t ", "la " * 9, "one\vtwo\x0cthree", "a a " * 6 + "b", "a b " * 4 + "a a a a a a", "la " * 9]
    docs = spark.createDataFrame([(i if i < 7 else None, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in repeats.run_report(docs).collect()}
    assert len(rows) == 8
    digest = {"": hashlib.sha256(b"").hexdigest(), "la": hashlib.sha256(b"la").hexdigest()}
    for empty in (0, 1, 2):
        assert rows[empty][1:] == (0, None, None, None, None, digest[""], digest[""])
    listed = hashlib.sha256(b"0,9,1\n").hexdigest()
    assert rows[3][1:] == rows[None][1:] == (1, 0, 9, 1, 9000, listed, digest["la"])
    assert rows[5][1:6] == (1, 0, 6, 1, 6000)  # only ASCII blanks part words
    assert rows[6][1:6] == (2, 0, 9, 2, 4500)
    kept = {r.runs: r.text for r in repeats.without_repeats(docs).collect()}
    assert kept[0] is None and kept[2] == " \t " and kept[3] == "la" and kept[6] == "a b"
    assert repeats.run_report(docs.limit(0)).count() == 0
