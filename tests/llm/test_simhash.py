"""SimHash groups against brute force over all pairs."""

import itertools
import random
import re

import pytest
from xxhash import xxh64_intdigest

from ratepanel.llm import simhash
from ratepanel.llm.components import connected_components


def slow_fingerprint(text):
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
             for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance):
    """Smallest id reachable over close fingerprints, for each (id, fingerprint)."""
    best = {f: min((i for i, g in prints if g == f and i is not None), default=None) for _, f in prints}
    links = [(a, b) for a, b in itertools.combinations(best, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    changed = True
    while changed:
        changed = False
        for a, b in links + [(b, a) for a, b in links]:
            if best[b] is not None and (best[a] is None or best[b] < best[a]):
                best[a], changed = best[b], True
    return best


@pytest.mark.parametrize("text", [
    "", None, " \n\t", "One", "one two", "ONE two Three", "É é İ   x y", "a b c d e f g " * 40_000,
    "Straße A b C d", "x\x1cy z\x85w q"])
def test_fingerprint_follows_rule(text):
    assert simhash.fingerprint((text or "").encode()) % (1 << 64) == slow_fingerprint(text)


@pytest.mark.parametrize("crowded", [simhash.CROWDED_KEY, 2])
def test_close_pairs_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED_KEY", crowded)
    rng = random.Random(5)
    prints = []
    for base in (rng.getrandbits(64) for _ in range(12)):
        for _ in range(12):
            f = base
            for bit in rng.sample(range(64), rng.randrange(4)):
                f ^= 1 << bit
            prints.append((rng.randrange(10_000), f - (1 << 64) if f >> 63 else f))
    prints += [(None, 0), (3, 0), (4, 1), (None, -1)]
    df = spark.createDataFrame(prints, "doc_id long, fingerprint long")
    got = {r.fingerprint: r.component_id for r in simhash.near_duplicate_groups(df).collect()}
    assert got == slow_groups(prints, 2)


def test_one_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(400)]
    near = [*words[:399], "other"]
    rows = [(4, " ".join(words), 1), (2, " ".join(near), 2), (9, "something else entirely here", 3), (5, None, 4),
            (6, "", 5), (7, "\n", 6), (9, "something else entirely here", 3), (None, "one more text", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    close = (simhash.fingerprint(rows[0][1].encode()) ^ simhash.fingerprint(rows[1][1].encode())) % (1 << 64)
    expected = {2, 5, 9, None} | ({4} if close.bit_count() > 2 else set())
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(expected, key=str)
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_different_texts_with_null_or_repeated_ids_stay(spark):
    rows = [(None, "the harbour froze over in early spring"), (None, "nobody had counted the lamps before"),
            (7, "a letter arrived from the northern islands"), (7, "bread is baked twice a week here"),
            (None, "nobody had counted the lamps before")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted({text for _, text in rows})


def test_components_of_chain_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(7, k) for k in range(200, 230)] + [(1, 1), (5, 6), (6, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {k: 7 for k in [7, *range(200, 230)]} | {5: 5, 6: 5}
    assert got == want
