"""Passages of test items equal those of a direct search for every window of ten words."""

import random
import re
from hashlib import sha256

import pytest

from ratepanel.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    """Words of the text inside an occurrence of some window, and the items found."""
    own, hit, found = words(text), set(), set()
    for item, content in items:
        w = words(content)
        width = min(10, len(w))
        windows = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if w else set()
        for i in range(len(own) - width + 1 if w else 0):
            if tuple(own[i:i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(str(item))
    return len(own), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def made_up(rng):
    """Test items and documents that quote them, in part or whole, over few words."""
    letters = ["a", "b", "É", "é", "B", "c3"]
    items = [(n, " ".join(rng.choices(letters, k=rng.choice([0, 1, 3, 9, 10, 11, 30])))) for n in range(1, 13)]
    items = [(n, t) for n, t in items if len(words(t)) != 1] + [(2, "a b b a " * 6), (20, None), (None, "q r s t"), (21, "a b b a " * 6)]
    texts = [None, "", "..", "a b b a " * 40]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 4)):
            quoted = (rng.choice(items)[1] or "").split()
            first = rng.randrange(len(quoted) + 1)
            parts += quoted[first:first + rng.randint(0, 40)] + rng.choices(letters + ["x"], k=rng.randint(0, 5))
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    return items, texts


@pytest.mark.parametrize("block_bytes", [d.BLOCK_BYTES, 300])
def test_report_against_direct_search(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(d, "BLOCK_BYTES", block_bytes)
    items, texts = made_up(random.Random(7))
    docs = [(i if i else None, t) for i, t in enumerate(texts)] + [(3, texts[3])]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted((r.doc_id or 0, *r[1:]) for r in d.contamination_report(spark, str(tmp_path)).collect())
    named = [("" if n is None else n, t) for n, t in items]
    assert got == sorted((i or 0, *brute_force(t, named)) for i, t in docs)
    assert sum(r[-1] for r in got) > 50


def test_shards_and_gathering_in_parts(monkeypatch):
    items, texts = made_up(random.Random(3))
    wanted = d.Items([str(i) for i, _ in items], [(t or "").encode() for _, t in items])
    texts = [(t or "").encode() for t in texts]
    whole = d.shard_matches(texts, wanted)
    monkeypatch.setattr(d, "GATHERED", 40)
    parts = [d.shard_matches([text], wanted) for text in texts]

    def plain(found):
        return [sorted(tuple(m.values()) for m in matches) for matches in found]

    assert plain(whole[1]) == plain([found[0] for _, found in parts]) and whole[0] == [n[0] for n, _ in parts]


def test_longest_matches_and_removal(spark):
    item = " ".join(f"w{i}" for i in range(40))
    text = "before " + " ".join(f"W{i}" for i in range(5, 30)) + "; after " + " ".join(f"w{i}" for i in range(9))
    docs = spark.createDataFrame([(1, text, 5), (2, "clean text", 6), (3, None, 7)], "doc_id long, text string, matches int")
    benchmark = spark.createDataFrame([(8, item)], "item_id int, text string")
    (found,) = d.benchmark_matches(docs, benchmark).where("size(matches) > 0").collect()
    assert [tuple(m) for m in found.matches] == [("8", 5, 1, 25)]
    assert [tuple(r) for r in d.decontaminated(docs, benchmark).collect()] == [(2, "clean text", 6), (3, None, 7)]
    assert d.decontaminated(docs, benchmark.limit(0)).count() == 3
    assert d.decontaminated(docs.limit(0), benchmark).count() == 0
