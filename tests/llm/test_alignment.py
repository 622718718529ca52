"""Alignments equal those of whole texts encoded by both libraries and compared token by token."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from ratepanel.llm import alignment

PIECES = ["a", "the", "ing", " ", "  ", "   ", "\n", "\t", "\n ", "é", "　", "\x85", "\x1c", "​", "1", "²", "<|endoftext|>",
          "!", "\U0001f600", "的", "的中", "\xa0", "A", "0000", "\x00", "́", "<s>", "<0x41>", " word", " and", ".", "▁", "ﬁ"]


@pytest.fixture(scope="module")
def both():
    return alignment.vocabularies(os.environ["TOKENIZER_DIR"])


def whole(both, text):
    """Groups and links of a text, found without cutting it."""
    if not text:
        return [], []
    a = both.a.encode(" " + text, add_special_tokens=False).ids
    b = both.b.encode(text)
    if any(b"".join(table[i] for i in ids) != (" " + text).encode() for table, ids in ((both.bytes_a, a), (both.bytes_b, b))):
        return [], []
    ends_a = dict(zip(np.cumsum([len(both.bytes_a[i]) for i in a]).tolist(), a))
    ends_b = dict(zip(np.cumsum([len(both.bytes_b[i]) for i in b]).tolist(), b))
    groups, left_a, left_b = [], [], []
    for end in sorted(ends_a.keys() | ends_b.keys()):
        left_a += [ends_a[end]] if end in ends_a else []
        left_b += [ends_b[end]] if end in ends_b else []
        if end in ends_a and end in ends_b:
            groups.append((left_a, left_b))
            left_a, left_b = [], []
    return groups, [(a[-1], b[-1]) for a, b in groups]


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 2 ** 62, 30_000).astype(np.uint64))
    table = alignment.PerfectHash(keys)
    assert sorted(table[keys].tolist()) == list(range(len(keys)))
    assert (table.keys[table[keys]] == keys).all()
    assert (table[keys + np.uint64(1)] == -1).sum() >= len(keys) - 5
    assert alignment.PerfectHash(keys[:0])[keys[:3]].tolist() == [-1] * 3


def test_table_against_whole_texts(spark, both):
    rng = random.Random(5)
    texts = [None, "", " ", "a ", "word " * 400, "的" * 300] + ["".join(rng.choices(PIECES, k=rng.randrange(1, 25))) for _ in range(1_500)]
    docs = spark.createDataFrame([(i or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(40)
    want = {i: whole(both, text) for i, text in enumerate(texts)}
    count = Counter(link for _, links in want.values() for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    rows = {r.doc_id or 0: r for r in alignment.aligned(docs, os.environ["TOKENIZER_DIR"]).collect()}
    assert len(rows) == len(texts) and sum(not links for _, links in want.values()) > 20
    for i, (groups, links) in want.items():
        r = rows[i]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), repr(texts[i])
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert r.n_groups == r.n_links == len(links)
        assert r.n_best == sum(count[link] == most[link[1]] for link in links)
        assert r.count_sum == sum(count[link] for link in links)
    table = alignment.linked_tokens(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert {(r.a_id, r.b_id): r.n_links for r in table} == dict(count)
    assert alignment.aligned(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_forgetting_changes_nothing(both, monkeypatch):
    texts = ["one two", "two three", None, "three one two"] * 3
    counts = np.zeros((2, len(both.pairs.keys)), np.int64)
    alignment.Aligner(both).count(texts, counts[0])
    monkeypatch.setattr(alignment, "BATCH_CHARS", 8)
    monkeypatch.setattr(alignment, "REMEMBERED_CHARS", 10)
    alignment.Aligner(both).count(texts, counts[1])
    assert (counts[0] == counts[1]).all() and counts[0].sum() > 20
